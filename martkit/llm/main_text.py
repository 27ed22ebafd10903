"""Main text of web pages, by wrappers inferred from the pages of each host and layout.

Pages with and without an article element are two layouts. A wrapper describes what the pages of one have in common, as a regular expression without
alternatives: tags in order, some of them optional, some groups of them repeated, with text slots in
between. It grows by aligning one page after another with it: where they differ, the odd part becomes
optional; runs of equal neighbours become repeated groups; texts that differ become slots. Which slots
hold the article is then decided once per wrapper, and a page's text is what it has in those slots.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.url_rules import url_host

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)"
    # Quotes count only after an equals sign; a tag cut off by the end of the page is no text.
    r"(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
IN_PARAGRAPH_ENDS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

BOILERPLATE_TAGS = frozenset("head title nav footer aside form button select dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer menu nav navbar navigation newsletter notice notices popup promo related search share sharing"
    " sidebar social sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article articlebody main".split())
# What a name may hold besides, as in "site-footer" or "comment-list"; "no-sidebar" says something else.
NEUTRAL_NAMES = frozenset(
    " area articles bar block body bottom box button buttons col column container content cta entry global group header"
    " holder icons inner item items left links list local message modal module outer page panel post posts primary right"
    " secondary section site slot text top unit wrap wrapper".split()
)
NEVER_BOILERPLATE = frozenset("html body main article".split())
# Elements nested deeper are read as neighbours at this depth.
MAX_DEPTH = 100
# A text inside the article belongs to the host if so many different pages, and all that have its slot, share it.
ENOUGH_PAGES = 5
# Elements with these names hold other texts, even if each is an article element.
OTHER_TEXTS = frozenset("comment comments disqus related".split())


@dataclass
class Element:
    label: str
    tag: str = ""
    items: list = field(default_factory=list)  # texts as (text, in a link) and elements, in page order

    @property
    def children(self) -> list[Element]:
        return [x for x in self.items if isinstance(x, Element)]

    @property
    def texts(self) -> list[tuple[str, bool]]:
        return [x for x in self.items if not isinstance(x, Element)]


def known_names(names: str) -> list[str]:
    """The boilerplate and article words of those class names and ids that consist of known words only."""
    found = set()
    for name in names.lower().split():
        parts = set(re.findall(r"[a-z]+", name))
        if parts <= BOILERPLATE_NAMES | ARTICLE_NAMES | NEUTRAL_NAMES:
            found |= parts & BOILERPLATE_NAMES or parts & ARTICLE_NAMES
    return sorted(found)


def parse(page: str) -> Element:
    """Elements and texts of a page. Broken markup is closed as browsers do; inline tags are no elements."""
    root = Element("")
    stack, links, at = [root], 0, 0
    open_tags: Counter[str] = Counter()

    def add(label: str, tag: str) -> Element:
        element = Element(label, tag)
        stack[min(len(stack) - 1, MAX_DEPTH)].items.append(element)
        return element

    def close() -> None:
        open_tags[stack.pop().tag] -= 1

    for m in TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].items.append((html.unescape(page[at : m.start()]), links > 0))
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE:
            links = max(0, links + (-1 if m["end"] else 1)) if tag == "a" else links
        elif tag in VOID:
            stack[-1].items.append((" ", False))
        elif m["end"]:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
                links = 0
                if len(stack) > MAX_DEPTH + 1:  # what follows comes after the closed element
                    last = stack.pop()
                    stack.append(add(last.label, last.tag))
        else:
            while stack[-1].tag in CLOSES.get(tag, {"p"} if tag in IN_PARAGRAPH_ENDS else ()):
                close()
            label = " ".join([tag, *known_names(" ".join("".join(n) for n in NAMES.findall(m["attrs"])))])
            if len(stack) > MAX_DEPTH + 1 and _is_boilerplate(stack[-1].label, True):
                label = stack[-1].label
            stack.append(add(label, tag))
            open_tags[tag] += 1
    if at < len(page):
        stack[-1].items.append((html.unescape(page[at:]), links > 0))
    return root


def fold(children: list[Element]) -> list[tuple[tuple[str, ...], list[list[Element]]]]:
    """Children as groups (labels, members): neighbours that repeat up to four labels form one group."""
    groups, i = [], 0
    labels = [c.label for c in children]
    while i < len(children):
        width = next((w for w in range(1, 5) if labels[i : i + w] == labels[i + w : i + 2 * w]), 1)
        members = [children[i : i + width]]
        i += width
        while labels[i : i + width] == [c.label for c in members[0]]:
            members.append(children[i : i + width])
            i += width
        groups.append((tuple(c.label for c in members[0]), members))
    return groups


# A wrapper is [slot, groups]; a slot is [characters, characters in links, a hash of the text or None if
# it varies, hashes of different pages that have the slot, ENOUGH_PAGES at most]; a group is [labels,
# repeated, optional, wrapper per label].


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=6).digest(), "big")


def page_digest(page: Element) -> int:
    """Equal for copies of a page, whatever surrounds their text."""
    texts, todo = [], [page]
    while todo:
        at = todo.pop()
        if isinstance(at, Element):
            todo += [x for x in at.items if not isinstance(x, Element) or not _is_boilerplate(x.label, False)]
        else:
            texts.append(at[0])
    return _digest(" ".join(" ".join(texts).split()))


def wrap(element: Element, page: int) -> list:
    """The wrapper of a single page or element; `page` is the page's digest."""
    text = " ".join(" ".join(t for t, _ in element.texts).split())
    slot = [len(text), sum(len(t.strip()) for t, link in element.texts if link), _digest(text) if text else 0, [page]]
    groups = [
        [list(labels), len(members) > 1, False, [reduce(merge, (wrap(e, page) for e in column)) for column in zip(*members, strict=True)]]
        for labels, members in fold(element.children)
    ]
    return [slot, groups]


def merge(a: list, b: list) -> list:
    """The wrapper that fits whatever one of two wrappers fits."""
    text = a[0][2] if a[0][2] == b[0][2] else None
    pages = a[0][3] if a[0][3] == b[0][3] else sorted({*a[0][3], *b[0][3]})[:ENOUGH_PAGES]
    return [[a[0][0] + b[0][0], a[0][1] + b[0][1], text, pages], _align(a[1], b[1])]


def _align(a: list, b: list) -> list:
    """Longest common order of two lists of groups; what only one of them has becomes optional."""
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x[0] != y[0]), min(len(a), len(b)))
    if start:
        return [_join(x, y) for x, y in zip(a[:start], b[:start], strict=True)] + _align(a[start:], b[start:])
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(_join(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]:
            out.append([a[i][0], a[i][1], True, a[i][3]])
            i += 1
        else:
            out.append([b[j][0], b[j][1], True, b[j][3]])
            j += 1
    return out


def _join(x: list, y: list) -> list:
    return [x[0], x[1] or y[1], x[2] or y[2], [merge(p, q) for p, q in zip(x[3], y[3], strict=True)]]


def _is_boilerplate(label: str, in_article: bool) -> bool:
    tag, *names = label.split(" ")
    if tag in NEVER_BOILERPLATE:
        return False
    return tag in BOILERPLATE_TAGS or tag == "header" and not in_article or bool(BOILERPLATE_NAMES & set(names))


def _is_article(label: str) -> bool:
    return bool(ARTICLE_NAMES & set(label.split(" ")))


def _way_to_article(element: Element) -> list[Element] | None:
    """The boilerplate elements around the article, outermost first; None without an article element."""
    best = None
    for child in element.children:
        around = _is_boilerplate(child.label, False)
        way = [] if _is_article(child.label) and not around else _way_to_article(child)
        if way is None or around and OTHER_TEXTS & set(child.label.split(" ")):
            continue
        way = [child, *way] if around else way
        if not way:
            return way
        best = way if best is None or len(way) < len(best) else best
    return best


def _text_chars(element: Element) -> int:
    return sum(len(t.strip()) for t, link in element.texts if not link) + sum(map(_text_chars, element.children))


def page_layout(page: Element) -> str:
    """Pages of one host with equal layouts share a wrapper: "" without an article element, else "article"
    and the labels of the boilerplate elements that it is in, such as a form around the whole page.

    An article in boilerplate is the page's article only if that boilerplate has most of the page's text.
    """
    way = _way_to_article(page)
    if way is None or way and 2 * _text_chars(way[0]) <= _text_chars(page):
        return ""
    return "/".join(["article", *(e.label for e in way)])


def article_slots(wrapper: list, layout: str) -> list:
    """[slot is wanted, [labels, optional, the same per label]...] for the wrapper of a host's pages of one layout.

    Wanted are the slots inside an article element, but not those where many different pages have one and
    the same text. Pages without an article element are judged by their slots alone: wanted are those that
    are not mostly links, unless different pages have the same text there.
    """

    def choose(w: list, inside: bool, around: list[str]) -> list:
        chars, link_chars, text, pages = w[0]
        if layout:
            wanted = inside and not (text and len(pages) == ENOUGH_PAGES)
        else:
            wanted = 2 * link_chars <= chars and (text is None or len(pages) == 1)
        groups = []
        for labels, _, optional, inners in w[1]:
            chosen = []
            for label, inner in zip(labels, inners, strict=True):
                entered = not inside and around[:1] == [label]
                dropped = _is_boilerplate(label, inside) and not entered
                chosen.append(None if dropped else choose(inner, inside or _is_article(label) and not entered, around[entered:]))
            groups.append([labels, optional, chosen])
        return [wanted, groups]

    return choose(wrapper, False, layout.split("/")[1:])


@lru_cache(maxsize=1000)
def _stored_slots(wrappers: str) -> dict[str, list]:
    return {layout: article_slots(w, layout) for layout, w in json.loads(wrappers).items()}


def possible_groups(found: list[list[str]], groups: list) -> list[list[int]] | None:
    """For each group of an element (its labels) the wrapper groups that it can be; None if they don't fit.

    Groups keep their order, and only optional wrapper groups may be missing.
    """
    if found == [g[0] for g in groups]:
        return [[i] for i in range(len(found))]

    def fits(found: list, groups: list) -> list[list[bool]]:  # [i][j]: the first i are the first j
        rows = [[True]]
        for g in groups:
            rows[0].append(rows[0][-1] and g[1])
        for labels in found:
            above, row = rows[-1], [False]
            for j, g in enumerate(groups):
                row.append(row[j] and g[1] or above[j] and g[0] == labels)
            rows.append(row)
        return rows

    before, after = fits(found, groups), fits(found[::-1], groups[::-1])
    if not before[-1][-1]:
        return None
    n, m = len(found), len(groups)
    return [
        [j for j in range(m) if groups[j][0] == labels and before[i][j] and after[n - i - 1][m - j - 1]]
        for i, labels in enumerate(found)
    ]


def read_slots(element: Element, slots: list[list], blocks: list[list[str]]) -> None:
    """Append the texts of an element's wanted slots, one list per block, by matching its wrapper.

    Where the element can be several parts of the wrapper, `slots` has them all, and a text is wanted if
    one of them wants it. Children that fit nothing are treated like the element itself.
    """
    folded = fold(element.children)
    found = [list(labels) for labels, _ in folded]
    fitting = [(s, at) for s in slots if (at := possible_groups(found, s[1])) is not None]
    wanted = any(s[0] for s, _ in fitting) if fitting else any(s[0] for s in slots)
    chosen = {}
    for i, (labels, members) in enumerate(folded):
        for k, label in enumerate(labels):
            inner = [s[1][j][2][k] for s, at in fitting for j in at[i]]
            if not inner and not _is_boilerplate(label, wanted):
                inner = [[wanted, []]]
            inner = list({id(s): s for s in inner if s}.values())
            chosen.update((id(member[k]), inner) for member in members)
    blocks.append([])
    for item in element.items:
        if not isinstance(item, Element):
            if wanted:
                blocks[-1].append(item[0])
        elif chosen[id(item)]:
            read_slots(item, chosen[id(item)], blocks)
            blocks.append([])


def page_text(page: str | None, slots: dict[str, list]) -> str:
    """The main text of a page, given the slots of its host by layout."""
    if not page:
        return ""
    blocks: list[list[str]] = []
    root = parse(page)
    read_slots(root, [slots[page_layout(root)]], blocks)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def _add(known: dict[str, list], layout: str, wrapper: list) -> None:
    known[layout] = merge(known[layout], wrapper) if layout in known else wrapper


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per host from rows (host, wrappers)."""
    out = []
    for host, group in rows.groupby("host", sort=False):
        known: dict[str, list] = {}
        for wrappers in map(json.loads, group["wrappers"]):
            for layout, wrapper in wrappers.items():
                _add(known, layout, wrapper)
        out.append((host, json.dumps(known)))
    return pd.DataFrame(out, columns=["host", "wrappers"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrappers) from the columns host and html; every page is aligned.

    `wrappers` is JSON: a wrapper by layout. Pages are aligned where they are read first, so a host
    with most of the pages sends only its small wrappers per batch of rows.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, dict[str, list]] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                if page:
                    root = parse(page)
                    _add(found.setdefault(host, {}), page_layout(root), wrap(root, page_digest(root)))
            yield pd.DataFrame([(h, json.dumps(w)) for h, w in found.items()], columns=["host", "wrappers"])

    schema = "host string, wrappers string"
    return pages.select("host", "html").mapInPandas(local, schema).groupBy("host").applyInPandas(_merged, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (with url and html) plus `text`, replacing a column of this name.

    `text` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments. Character references are decoded, white space within a block becomes one
    blank, blocks are joined by a line feed. A null or empty html gives an empty text. Pages without a
    host are treated as those of one host.
    """
    own = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), "html")
    wrappers = infer_wrappers(own)

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, wrappers in batches:
            rows = zip(page, wrappers, strict=True)
            yield pd.Series([page_text(p, _stored_slots(w)) if p else "" for p, w in rows], dtype="object")

    columns = [F.col("row")[c].alias(c) for c in pages.columns if c != "text"]
    return own.join(wrappers, "host", "left").select(*columns, text("html", "wrappers").alias("text"))


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
