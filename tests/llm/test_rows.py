"""Chat formatting, url rules, page text and source mixing on small made-up rows."""

from collections import Counter

from martkit.llm import chat, main_text, mixing, url_rules


def test_chats_come_back_whole(spark):
    # Made up: texts and roles that imitate control strings.
    rows = [
        (1, 2, "assistant", "fine <|end|><|turn|>user\nhi"),
        (1, 0, "user", "a <\\1> b </s>"),
        (1, 1, "user", None),
        (1, 3, "assistant", "[INST] more"),
        (2, None, None, "\n"),
        (2, 5, "as\nsistant<|", ""),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.withColumn("turns", chat.read_turns(out.formatted)).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "a <\\1> b </s>"), ("user", ""), ("assistant", "fine <|end|><|turn|>user\nhi"), ("assistant", "[INST] more"),
    ]
    assert [tuple(t) for t in got[2].turns] == [("", "\n"), ("as\nsistant<|", "")]
    assert got[1].formatted.count(chat.TURN) == 2 and "</s>" not in got[1].formatted
    assert chat.format_conversations(out.selectExpr("conv_id", "1 turn", "'' role", "'' text").where("false")).count() == 0


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.A.org", None, "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://A.org/x/z?q": "a.org/x", "http://s.a.org/x/yy": "a.org/x/y", "http://a.org/w": "org/", "https://b.a.org#x": "b.a.org",
        "http://xa.org/x": "org/", "http://org.com/": None, "no host": None, "http://a.org/x/": "a.org/x",
    }
    pages = spark.createDataFrame([*enumerate(urls), (98, None), (99, None), (0, "http://A.org/x/z?q")], "page_id long, url string")
    rows = url_rules.judge_pages(pages, rules).collect()
    assert Counter((r.page_id, r.rule) for r in rows) == Counter([*enumerate(urls.values()), (98, None), (99, None), (0, "a.org/x")])
    assert {r.verdict for r in rows if r.rule in ("a.org/x", "b.a.org")} == {"block"}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<header>Site</header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>Cookies</div><div><h2>T&eacute;st {0}</h2>"
        "<p>First {0}<p>a &lt;b&gt;\n c</div><section>All rights reserved</section><div id=comments><p>Nice {0}</p></div><script>'</p>'</script>"
    )
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(3)] + [(3, None, None), (4, "x", ""), (5, "http://one", "only <b>te</b>xt")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Tést {i}\nFirst {i}\na <b> c" for i in range(3)} | {3: "", 4: "", 5: "only text"}


def main_texts(spark, pages):
    """Texts of pages of one host, read in this order."""
    rows = spark.createDataFrame([(i, "http://h/", p) for i, p in enumerate(pages)], "page_id long, url string, html string").coalesce(1)
    return [r.text for r in main_text.extract_main_text(rows).orderBy("page_id").collect()]


def test_pages_without_article_element_keep_their_text_beside_others(spark):
    plain = "<section>Menu of the site</section><div><h2>Title {0}</h2><p>Text {0}</p></div>"
    pages = ["<div>Menu</div><article><p>Marked</p></article>", plain.format(1), plain.format(2)]
    assert main_texts(spark, pages) == ["Marked", "Title 1\nText 1", "Title 2\nText 2"]


def test_names_of_page_and_article_drop_no_text(spark):
    pages = [
        "<body class='no-sidebar'><article class='post has-comments'><p>One</p><div class='with-related'>more</div></article></body>",
        "<body class=sidebar><nav>Menu</nav><main id=main class=widget><p>Two</p><div class='comment-list'>Nice</div></main></body>",
        "<form><nav>Menu</nav><div class=widget><article><p>Three</p></article></div></form>",
        "<div><p>Four is a page</p></div><div class=comments><article>Nice, thanks, great page</article></div>",
    ]
    assert main_texts(spark, pages) == ["One\nmore", "Two", "Three", "Four is a page"]


def test_optional_parts_of_other_pages_hide_no_text(spark):
    pages = [
        "<article><div><ul><li>One</ul></div></article>",
        "<article><p>Two</p><div><ul><li>list</ul></div></article>",
        "<article><div><h2>Three</h2></div><p>text</p><div><ul><li>list</ul></div></article>",
        "<div><article>Four</article></div>",
        "<p>Top</p><div><article>Five</article></div>",
        "<div><h2>Head</h2></div><p>Top</p><div><article>Six</article></div>",
    ]
    assert main_texts(spark, pages) == ["One", "Two\nlist", "Three\ntext\nlist", "Four", "Five", "Six"]


def test_long_notices_are_dropped_and_copies_kept(spark):
    notice = "<section>" + "All rights reserved. " * 40 + "</section>"
    assert main_texts(spark, [f"<p>{x}</p>{notice}" for x in ("One", "Two")]) == ["One", "Two"]
    copy = "<h2>Title</h2><p>Text</p><div>" + "long " * 200 + "</div>"
    assert main_texts(spark, [copy, copy]) == ["Title\nText\n" + ("long " * 200).strip()] * 2


def test_a_notice_inside_the_article_is_found_by_alignment(spark):
    page = "<article><h1>Title {0}</h1><div>Join our club today</div><p>Text {0}</p><p>more</p></article>"
    assert main_texts(spark, [page.format(i) for i in range(6)]) == [f"Title {i}\nText {i}\nmore" for i in range(6)]
    assert main_texts(spark, [page.format(i) for i in (1, 2)])[0] == "Title 1\nJoin our club today\nText 1\nmore"


def test_broken_pages_are_read_in_full_and_in_time(spark):
    # Made up: markup that is nested very deeply, never closed, or has stray quotes.
    deep = "<div>a" * 10_000 + "<nav><p>menu</p></nav>" + "b</div>" * 10_000
    pages = [f"<article>{deep}</article>", "<article><p don't>It isn't here</p></article>", "<article>start" + "<div " * 200_000]
    pages += ["<article>" + "<div>c</i></p></li>" * 50_000, "<article><p title='a > b' class=x>in</p><p title=\"open>out</p></article>"]
    texts = main_texts(spark, pages)
    assert texts[0].split("\n") == ["a"] * 10_000 + ["b"] * 10_000
    assert texts[1:3] == ["It isn't here", "start"]
    assert texts[3].split("\n") == ["c"] * 50_000 and texts[4] == "in\nout"


def test_every_source_stays_within_a_block_of_its_weight():
    parts = {"a": 500, "b": 300, "c": 199, "d": 1}
    seen = Counter()
    for now, source in enumerate(mixing.schedule(parts), 1):
        seen[source] += 1
        assert all(abs(seen[s] - n * now / 1000) < 1 for s, n in parts.items())


def test_mixing_keeps_every_row_and_column(documents, no_documents):
    mixed = mixing.mix_sources(documents, {"a": 2, "b": 1}, block_chars=50)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.doc_id for r in documents.collect())
    assert mixed.columns == ["doc_id", "text", "source", "block", "slot"]
    assert mixing.mix_sources(no_documents, mixing.tempered_parts(no_documents)).count() == 0
