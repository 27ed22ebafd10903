"""Document quality: rules on text statistics, tried in the order that rejects most for least work."""

from __future__ import annotations

import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.stages import materialize
from martkit.session import run_folder

SPACES = "[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 5

# A document goes if one of these holds for its statistics. The first two are the base rules.
BASE_RULES = {
    "too_short": lambda s: s["n_words"] < 10,
    "repeats_itself": lambda s: 100 * s["n_repeat_words"] > 20 * s["n_words"],
}
QUALITY_RULES = BASE_RULES | {
    "symbols": lambda s: 10 * s["n_symbols"] > 3 * s["n_words"],
    "repeated_lines": lambda s: 2 * s["n_dup_lines"] > s["n_lines"],
    "odd_words": lambda s: (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 40 * s["n_words"]),
    "few_letters": lambda s: 2 * s["n_letter_words"] < s["n_words"],
    "bullet_list": lambda s: (s["n_lines"] > 4) & (10 * s["n_bullet_lines"] > 9 * s["n_lines"]),
    "cut_off_lines": lambda s: (s["n_lines"] > 4) & (10 * s["n_cut_lines"] > 3 * s["n_lines"]),
}


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it in `body` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words found twice or more in the text."""
    width = REPEAT_WINDOW
    hashes = lambda ws: F.transform(ws, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])
    )

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda s: F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])
        )
        starts = _let(placed, lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["i"])))
        lengths = lambda at: F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width))))
        return _let(starts, lambda at: F.aggregate(lengths(at), F.lit(0), lambda total, n: total + n))

    found = _let(
        _let(hashes(words), windows),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)),
    )
    return F.when(F.size(words) < width + 1, F.lit(0)).otherwise(found)


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """What the rules read, as expressions: only those that a query uses are worked out.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (of those, equal to an earlier one), n_repeat_words, n_letter_words (words with a letter),
    n_bullet_lines (lines that begin with a bullet) and n_cut_lines (lines that end in an ellipsis).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^ \t-\r]")))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    having = lambda values, pattern: F.size(F.filter(values, lambda v: F.rlike(v, F.lit(pattern))))
    found = {
        "n_words": F.size(words),
        "word_chars": without(SPACES),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))),
        "n_repeat_words": _repeated_words(words),
        "n_letter_words": having(words, r"\p{L}"),
        "n_bullet_lines": having(lines, r"^[ \t]*[-*\u2022\u25cf\u25e6]"),
        "n_cut_lines": having(lines, r"(\.\.\.|\u2026)[ \t-\r]*$"),
    }
    return {name: value.cast("long") for name, value in found.items()}


def first_broken(rules: dict, text: Column) -> Column:
    """Name of the first rule that rejects a text, null if none does.

    The text is split into words once, and what only later rules need is then not worked out.
    """
    text = F.coalesce(text, F.lit(""))

    def cascade(words: Column) -> Column:
        own, name = statistics(text, words), F.lit(None).cast("string")
        for rule in reversed(rules):
            name = F.when(rules[rule](own), F.lit(rule)).otherwise(name)
        return name

    return _let(_words(text), cascade)


def cheapest_first(docs: DataFrame, rules: dict, sample_rows: int = 500) -> dict:
    """The rules, most rejections per second first, as measured on documents from all over the table.

    A rule's cost is what it takes beyond splitting the words, which all rules share. Costs too small to
    measure count as equal. The order never changes which documents are rejected, only the work.
    """
    spark = docs.sparkSession
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = materialize(docs.select("text").sample(share, seed=1), run_folder(spark, "quality-sample"))

    def run(some: dict) -> tuple[float, int]:
        took = []
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = sample.agg(F.count(first_broken(some, F.col("text")))).first()[0]
            took.append(time.perf_counter() - began)
        return min(took), rejected

    shared, _ = run({"none": lambda s: s["n_words"] < 0})
    gain = {}
    for name, rule in rules.items():
        took, rejected = run({name: rule})
        gain[name] = rejected / max(took - shared, shared / 4)
    return {name: rules[name] for name in sorted(rules, key=gain.get, reverse=True)}


def keep_good(docs: DataFrame, rules: dict = QUALITY_RULES) -> DataFrame:
    """The documents that no rule rejects, with their own columns; a null or empty text is rejected."""
    return docs.where(first_broken(cheapest_first(docs, rules), F.col("text")).isNull())


def judge_quality(docs: DataFrame, rules: dict = QUALITY_RULES) -> DataFrame:
    """Per document its statistics, base_failed and kept (false if any rule rejects it).

    A null text has no words and no lines. What no column shows is worked out only where the rules get to it.
    """
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = cheapest_first(docs, {name: rule for name, rule in rules.items() if name not in BASE_RULES})
    text = F.coalesce("text", F.lit(""))

    def judge(words: Column) -> Column:
        own = statistics(text, words)
        return F.struct(*[own[c].alias(c) for c in shown])

    judged = docs.select("doc_id", "text", _let(_words(text), judge).alias("own")).select("doc_id", "text", "own.*")
    base_failed = reduce(or_, [rule({c: F.col(c) for c in shown}) for rule in BASE_RULES.values()])
    kept = F.when(base_failed, F.lit(False)).otherwise(first_broken(order, F.col("text")).isNull())
    return judged.select("doc_id", *shown, base_failed.alias("base_failed"), kept.alias("kept"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
