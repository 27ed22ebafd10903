"""Personal data in texts: identifiers of known form, and others that stand in the same contexts.

Emails, IP addresses, card and phone numbers are found by their form. They are the seeds of a search for
identifiers that no form covers: words that keep standing right before known identifiers make a pattern, a
pattern is trusted as far as its occurrences lead to identifiers that are believed, and what a trusted
pattern leads to is believed in turn. After a few rounds, the identifiers behind patterns of high
confidence are added.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.sizing import bounded_broadcast
from martkit.plans.stages import materialize
from martkit.session import run_folder

SPACE = "[ \t-\r]"
DIGITS_FROM = "(?:\\G|(?<![0-9]))"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Forms of the known kinds. Runs are taken whole and started only once, so that long runs cost linear time.
FORMS = {
    "email": "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": f"{DIGITS_FROM}[0-9]++(?:\\.[0-9]++)(?:\\.[0-9]++)(?:\\.[0-9]++)",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# A word with a digit, and the groups of digits after it.
IDENTIFIER = f"(?<![^ \t-\r])[^ \t-\r0-9]*+[0-9][^ \t-\r]*+(?: [0-9(][0-9()./-]*+)*+"
LEAST_DIGITS = 5

CONTEXT_WORDS = 2
CONTEXT_CHARS = 200
# A pattern needs this many different identifiers after it, and this share of its occurrences before believed ones.
LEAST_SUPPORT = 5
CONFIDENCE = 0.8
ROUNDS = 3
BROADCAST_PATTERNS = 200_000
# Where the parts of the texts begin in which contexts are counted, in 64ths.
COUNTING_PARTS = [0, 1, 8, 64]


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it in `body` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    doubled = lambda c, i: c.cast("int") * (1 + i % 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(c, i) - F.when(doubled(c, i) > 9, 9).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    """Whether a text of a kind's form is one of that kind."""
    count = F.length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": F.rlike(found, F.lit(f"^{BYTE}(?:\\.{BYTE}){{3}}$")),
        "card": F.when(count.between(14, 19), _luhn(_digits(found))).otherwise(False),
        "phone": count.between(10, 15),
        "other": count >= LEAST_DIGITS,
    }[kind]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def _context(before: Column, opens_text: Column) -> Column:
    """The last words before an identifier, lower-cased; null if it has too few or is joined to them.

    What stands before may begin inside a word, after an earlier identifier or where it is cut to its last
    characters. The rest of such a word is none.
    """
    tail = F.right(before, F.lit(CONTEXT_CHARS))
    whole = (opens_text & (F.length(before) <= CONTEXT_CHARS)) | F.rlike(tail, F.lit(f"^{SPACE}"))
    last = _let(_words(tail), lambda w: F.when(
        F.size(w) >= CONTEXT_WORDS + F.when(whole, 0).otherwise(1), F.array_join(F.slice(w, -CONTEXT_WORDS, CONTEXT_WORDS), " ")
    ))
    return F.when(F.rlike(tail, F.lit(f"{SPACE}$")), F.lower(last))


def _matches(text: Column, kind: str, form: str) -> Column:
    """All matches of a form in text order: how far each is from the one before, its length and context."""
    own = lambda m: F.regexp_replace(m, "[^A-Za-z0-9]+$", "") if kind == "other" else m
    one = lambda before, m, i: F.struct(
        F.lit(kind).alias("kind"),
        F.length(before).alias("gap"),
        F.length(m).alias("taken"),
        F.length(own(m)).alias("size"),
        _passes(kind, m).alias("passes"),
        _context(before, i == 0).alias("context"),
        F.xxhash64(F.lower(own(m))).alias("identifier"),
    )
    between = F.split(text, form, -1)
    placed = lambda ms: _let(between, lambda bs: F.transform(ms, lambda m, i: one(F.get(bs, i), m, i)))
    return _let(F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda ms: F.when(F.size(ms) > 0, placed(ms)))


def find_identifiers(texts: DataFrame) -> DataFrame:
    """(row, kind, start, end, context, identifier): all that has a known form, and as `other` what else
    looks like an identifier and shares no character with those. `texts` has row and matches."""
    every = texts.select("row", F.posexplode("matches").alias("at", "m")).select("row", "at", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    start = F.sum(F.col("gap") + F.col("taken")).over(before) - F.col("taken")
    placed = every.withColumn("start", start).withColumn("end", F.col("start") + F.col("size")).where("passes")
    known = lambda c: F.when(F.col("kind") != "other", F.col(c))
    in_row = Window.partitionBy("row").orderBy("start", "end")
    earlier = F.max(known("end")).over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(known("start")).over(in_row.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    placed = placed.withColumn("free", free | (F.col("kind") != "other")).where("free")
    return placed.select("row", "kind", "start", "end", "context", "identifier")


def context_totals(docs: DataFrame, contexts: DataFrame, folder: str) -> DataFrame:
    """(context, places, total): how often a context occurs in all texts, whatever follows.

    `contexts` says in how many `places` an identifier follows. Texts are counted in three parts, the
    smallest first, and a context whose count alone already rules out the confidence is given up: it is
    missing from the result.
    """
    pairs = lambda w: F.when(F.size(w) >= CONTEXT_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - CONTEXT_WORDS),
        lambda i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(CONTEXT_WORDS)]),
    ))
    left = contexts.withColumn("total", F.lit(0).cast("long"))
    part = F.pmod(F.xxhash64("text"), F.lit(COUNTING_PARTS[-1]))
    for start, stop in pairwise(COUNTING_PARTS):
        texts = docs.where((part >= start) & (part < stop))
        said = texts.select(F.explode(_let(_words(F.lower("text")), pairs)).alias("context"))
        said = said.join(bounded_broadcast(left.select("context"), BROADCAST_PATTERNS), "context", "left_semi")
        more = said.groupBy("context").agg(F.count(F.lit(1)).alias("more"))
        total = F.col("total") + F.coalesce("more", F.lit(0))
        left = left.join(more, "context", "left").select("context", "places", total.alias("total"))
        left = materialize(left.where(F.col("places") >= CONFIDENCE * F.col("total")), f"{folder}/totals-{stop}")
        if left.isEmpty():
            break
    return left


def trusted_patterns(docs: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """(context, kind) of the patterns that end with a high confidence, each with its most likely kind."""
    places = found.where("context is not null").groupBy("context", "identifier").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("kind") != "other", F.col("kind"))).alias("seed")
    )
    support = places.groupBy("context").agg(F.count(F.lit(1)).alias("support"), F.sum("n").alias("places"))
    contexts = materialize(support.where(F.col("support") >= LEAST_SUPPORT).select("context", "places"), f"{folder}/contexts")
    totals = context_totals(docs, contexts, folder)
    graph = materialize(places.join(totals, "context"), f"{folder}/graph")
    belief = graph.where("seed is not null").select("identifier", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    seeds = belief
    for turn in range(ROUNDS):
        scores = graph.join(belief, "identifier").groupBy("context", "kind").agg(
            (F.sum(F.col("n") * F.col("belief")) / F.max("total")).alias("confidence")
        )
        scores = materialize(scores, f"{folder}/patterns-{turn}")
        doubt = F.sum(F.log1p(-F.least("confidence", F.lit(0.999))))
        led_to = graph.where("seed is null").join(scores, "context").groupBy("identifier", "kind").agg((1 - F.exp(doubt)).alias("belief"))
        belief = seeds.union(led_to)
    best = scores.groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence"))
    return best.where(F.col("confidence") >= CONFIDENCE).select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document doc_id, counts per known kind, base_sha256 and spans.

    Spans are written `kind:start:end`, in code points with an open end, by start and then kind, joined by
    commas. `spans` holds all of them, `base_sha256` is the digest of those that were found by their form.
    A null or empty text has none. Every row is a document of its own, also without or with a repeated
    doc_id; columns other than doc_id and text are ignored.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    forms = FORMS | {"other": IDENTIFIER}
    every = F.array(*[_matches(F.col("text"), kind, form) for kind, form in forms.items()])
    matches = F.flatten(F.filter(every, lambda m: m.isNotNull())).alias("matches")
    texts = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), matches), f"{folder}/texts")
    found = materialize(find_identifiers(texts), f"{folder}/found")
    patterns = trusted_patterns(docs, found, folder)

    base = found.where("kind <> 'other'").withColumn("is_base", F.lit(True))
    more = found.where("kind = 'other'").drop("kind").join(patterns, "context").withColumn("is_base", F.lit(False))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", F.concat_ws(":", "kind", "start", "end").alias("span"), "is_base", "kind")
    spans = base.unionByName(more, allowMissingColumns=True).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    per_text = texts.select("doc_id", "row").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    in_base = F.filter("spans", lambda s: s["is_base"])
    count = lambda kind: F.size(F.filter(in_base, lambda s: s["kind"] == kind)).cast("long")
    return per_text.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(in_base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
