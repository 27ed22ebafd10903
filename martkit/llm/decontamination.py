"""Benchmark decontamination: find where documents repeat runs of words from test items.

Multi-pattern search after Wu and Manber, on words instead of characters. A table says for every word pair
of the test items how far the search may move on when a run would have to end with that pair; after a pair
that no item has, it skips almost a whole run. Where it may not move on, a run could end: the bucket of
test runs with the same last words is looked up, and those found are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import LETTERS_AND_DIGITS, chunks, hash_windows, hash_windows_at, hash_words, split_words

WINDOW = 10
ITEM_BLOCK_CHARS = 4_000_000
# Places that one cursor of the search covers.
STRETCH = 256


@dataclass
class Patterns:
    """The windows of some test items that have one length in words."""

    width: int
    items: list[tuple[str | None, list[bytes]]] = field(default_factory=list)  # id and words of each item
    hashes: list[np.ndarray] = field(default_factory=list)

    @property
    def block(self) -> int:
        return min(2, self.width)

    @property
    def reach(self) -> int:
        """From the begin of a window to that of its last block."""
        return self.width - self.block

    def add(self, item: str | None, words: list[bytes], hashes: np.ndarray) -> None:
        self.items.append((item, words))
        self.hashes.append(hashes)

    def close(self) -> Patterns:
        """Build the shift table and the buckets."""
        blocks = [hash_windows(h, self.block) for h in self.hashes]
        # A block this far into an item lies at most so far into a window.
        shifts = np.concatenate([np.maximum(self.reach - np.arange(len(b)), 0) for b in blocks])
        blocks = np.concatenate(blocks)
        order = np.lexsort((shifts, blocks))
        self.blocks, first = np.unique(blocks[order], return_index=True)
        self.shifts = shifts[order][first]
        begins = [np.arange(len(h) - self.width + 1) for h in self.hashes]
        keys = np.concatenate([self._bucket_keys(h, b) for h, b in zip(self.hashes, begins, strict=True)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.begins = keys[order], np.concatenate(begins)[order]
        self.owners = np.repeat(np.arange(len(begins)), [len(b) for b in begins])[order]
        self.hashes = []
        return self

    def _bucket_keys(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Order of the buckets: the hash of a window's last block, then that of the whole window."""
        last, whole = hash_windows_at(hashes, begins + self.reach, self.block), hash_windows_at(hashes, begins, self.width)
        return (last >> np.uint64(32) << np.uint64(32)) | (whole >> np.uint64(32))

    def possible_begins(self, hashes: np.ndarray) -> np.ndarray:
        """Where windows may begin, by the shift table. Stretches of the text are searched side by side."""
        n = len(hashes) - self.block + 1
        at = np.arange(self.reach, n, STRETCH)
        stop, found = np.minimum(at + STRETCH, n), [np.empty(0, dtype=np.int64)]
        while len(at):
            blocks = hash_windows_at(hashes, at, self.block)
            known = np.minimum(np.searchsorted(self.blocks, blocks), len(self.blocks) - 1)
            shifts = np.where(self.blocks[known] == blocks, self.shifts[known], self.reach + 1)
            found.append(at[shifts == 0] - self.reach)
            at = at + np.maximum(shifts, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(found)

    def candidates(self, hashes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, range]]:
        """(begin in the text, places in the buckets) of runs that lie within one text and may be a window."""
        begins = self.possible_begins(hashes)
        begins = begins[text_of[begins] == text_of[begins + self.width - 1]]
        keys = self._bucket_keys(hashes, begins)
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(first < last):
            yield int(begins[i]), range(first[i], last[i])

    def matching_items(self, words: list[bytes], places: range) -> list[str | None]:
        """Ids of the items that hold exactly these words at one of the places."""
        found = []
        for place in places:
            item, own = self.items[self.owners[place]]
            begin = self.begins[place]
            if own[begin : begin + self.width] == words:
                found.append(item)
        return found


def build_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """The windows of test items (id, text), grouped by length; shorter items are one window each."""
    found: dict[int, Patterns] = {}
    for first, texts in chunks([text for _, text in items]):
        joined, starts, ends, counts = split_words(texts, LETTERS_AND_DIGITS)
        hashes, raw, at = hash_words(joined, starts, ends), joined.tobytes(), 0
        for k, n in enumerate(counts):
            if n:
                words = [raw[s:e] for s, e in zip(starts[at : at + n], ends[at : at + n], strict=True)]
                width = min(window, int(n))
                found.setdefault(width, Patterns(width)).add(items[first + k][0], words, hashes[at : at + n])
            at += n
    return [p.close() for p in found.values()]


def _search(patterns: list[Patterns], batch: pd.DataFrame) -> pd.DataFrame:
    n_words, spans, items = [], [], []
    for first, texts in chunks(batch["text"].tolist()):
        joined, starts, ends, counts = split_words(texts, LETTERS_AND_DIGITS)
        hashes, text_of = hash_words(joined, starts, ends), np.repeat(np.arange(len(counts)), counts)
        begins = np.cumsum(counts) - counts
        hits = [list(batch["hit_spans"].iloc[first + k]) for k in range(len(texts))]
        names = [set(batch["items"].iloc[first + k]) for k in range(len(texts))]
        for p in patterns:
            for at, places in p.candidates(hashes, text_of):
                matching = p.matching_items([joined[starts[i] : ends[i]].tobytes() for i in range(at, at + p.width)], places)
                if matching:
                    k = text_of[at]
                    begin = int(at - begins[k])
                    hits[k].append((begin, begin + p.width))
                    names[k].update(item for item in matching if item is not None)
        n_words += counts.tolist()
        spans += [_merged(h) for h in hits]
        items += [sorted(x) for x in names]
    return batch.assign(n_words=n_words, hit_spans=spans, items=items)


def _merged(spans: list) -> list[tuple[int, int]]:
    """Sorted spans with touching and overlapping ones joined."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s[0], s[1]) for s in (tuple(s.values()) if isinstance(s, dict) else s for s in spans)):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str | None, str | None]]]:
    held, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if held and size + len(item.text or "") > most:
            yield held
            held, size = [], 0
        held.append((item.item_id, item.text))
        size += len(item.text or "")
    if held:
        yield held


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = ITEM_BLOCK_CHARS) -> DataFrame:
    """`docs` plus n_words, hit_spans and items, replacing columns of these names.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. `hit_spans` are the
    stretches (begin, end) of a document's words that lie in a run of `window` words of a test item;
    `items` are the ids of those items as text, sorted. An item with fewer words is looked for as a
    whole; one without words never occurs, and one without an id marks words but is not listed.
    A null text has no words. Test items are searched for in blocks of at most `block_chars`
    characters (or one item), one pass over the documents each, so any number of items will do.
    """
    spans = F.array().cast("array<struct<begin:int,end:int>>")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": spans, "items": F.array().cast("array<string>")})
    for block in [*_blocks(benchmark, block_chars)] or [[]]:
        patterns = build_patterns(block, window)
        found = found.mapInPandas(lambda batches, patterns=patterns: (_search(patterns, b) for b in batches), found.schema)
    return found


def hit_words(spans: str = "hit_spans"):
    """Number of a document's words that lie in any hit span."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids), contaminated."""
    return find_benchmark_text(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark run, with their own columns."""
    own = docs.select(F.struct("*").alias("row"), "text")
    return find_benchmark_text(own, benchmark).where(F.size("hit_spans") == 0).select("row.*")


def contamination_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    read = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet")
    return contamination_report(read("documents"), read("benchmark"))
