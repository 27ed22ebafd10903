"""The search for benchmark text against a word-by-word comparison."""

import random
import re

from martkit.llm.decontamination import contamination_report, find_benchmark_text


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparison(text, items, window):
    """Hit words and found items of one text."""
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        width = min(window, len(own))
        runs = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in runs:
                hit |= set(range(i, i + width))
                found |= {name} - {None}
    return len(words), hit, sorted(found)


def test_search_equals_comparison_of_all_runs(spark):
    # Made up: few different words, so that runs overlap, repeat and almost match.
    draw = random.Random(5)
    text = lambda n, kinds: " ".join(draw.choice(["Ab", "b-c", "ç", "d4", "é"][:kinds]) for _ in range(n))
    items = [(str(i), text(draw.choice([1, 2, 3, 6, 9, 14, 30]), 5)) for i in range(12, 40)] + [(None, text(11, 3)), ("0", None), ("1", " - ")]
    items = [i for i in items if len(split(i[1])) > 3 or not i[1]]
    docs = [(i, text(draw.choice([0, 3, 10, 40, 700]), draw.choice([2, 5]))) for i in range(60)] + [(60, None), (61, items[3][1]), (61, items[4][1])]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    for window in (5, 10):
        for row in find_benchmark_text(table, benchmark, window).collect():
            n, hit, found = by_comparison(row.text, items, window)
            got = {k for s in row.hit_spans for k in range(s.begin, s.end)}
            assert (row.n_words, got, row["items"]) == (n, hit, found)


def test_report_without_items(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = contamination_report(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False), (0, 0, False)]
