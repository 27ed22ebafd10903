"""Mixing sources to target weights: which block of which source comes when.

Time runs in slots of one block each. The k-th block of a source with weight w may start at slot
floor(k / w) and must be done by ceil((k + 1) / w); always taking the startable block with the earliest
deadline keeps every source within one block of its weight at all times. With weights of the form
parts / period the schedule repeats, so one period is planned and applied to all blocks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
PERIOD = 1000


def schedule(parts: dict[str, int]) -> list[str]:
    """Source of each slot of one period, whose length is the sum of the parts."""
    period = sum(parts.values())
    release = lambda source, k: k * period // parts[source]
    deadline = lambda source, k: -(-(k + 1) * period // parts[source])
    waiting = [(0, source, 0) for source in parts if parts[source] > 0]
    heapq.heapify(waiting)
    startable, slots = [], []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, source, k = heapq.heappop(waiting)
            heapq.heappush(startable, (deadline(source, k), source, k))
        _, source, k = heapq.heappop(startable)
        slots.append(source)
        if k + 1 < parts[source]:
            heapq.heappush(waiting, (release(source, k + 1), source, k + 1))
    return slots


def tempered_parts(docs: DataFrame, power: float = 0.5, period: int = PERIOD) -> dict[str, int]:
    """Weights in parts per period, by each source's characters to a power below 1.

    That lifts small sources and holds back large ones. Every source gets at least one part. One row
    per source reaches the driver.
    """
    chars = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1)
    sizes = {r.source: float(r.chars) ** power for r in docs.groupBy(_source()).agg(chars.alias("chars")).collect()}
    return {source: max(1, round(period * size / sum(sizes.values()))) for source, size in sizes.items()}


def _source():
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def mix_sources(docs: DataFrame, parts: dict[str, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` plus `block` and `slot`: sorted by slot, sources appear in proportion to their parts.

    A source's documents, in a fixed random order, are cut into blocks of `block_chars` characters; a
    document belongs to the block that it begins in. Every document is kept: once a source runs out,
    the others go on in proportion. A null source counts as an empty name, and sources without parts
    get one. Columns named block or slot are replaced. A large source is ordered in many lanes at once.
    """
    spark = docs.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.drop("block", "slot")
    rows = own.select(
        F.struct("*").alias("row"),
        _source(),
        F.xxhash64("doc_id").alias("place"),
        (F.length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
    ).withColumn("lane", F.pmod("place", F.lit(lanes)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lane_starts = rows.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    lane_starts = lane_starts.select("source", "lane", before(Window.partitionBy("source").orderBy("lane")).alias("lane_start"))
    placed = rows.withColumn("start", before(Window.partitionBy("source", "lane").orderBy("place", "row.doc_id", "size")))
    placed = placed.join(lane_starts, ["source", "lane"]).withColumn(
        "block", F.floor((F.col("lane_start") + F.col("start")) / block_chars)
    )
    slots, turn = schedule(parts), dict.fromkeys(parts, 0)
    plan = []
    for slot, source in enumerate(slots):
        plan.append((source, turn[source], parts[source], slot))
        turn[source] += 1
    plan = spark.createDataFrame(plan, "source string, turn long, parts long, slot_in_period long")
    shares = F.broadcast(plan.select("source", "parts").distinct())  # one period bounds both tables
    return (
        placed.join(shares, "source", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("turn", F.col("block") % F.col("parts"))
        .join(F.broadcast(plan.drop("parts")), ["source", "turn"], "left")
        .select(
            "row.*",
            "block",
            (F.floor(F.col("block") / F.col("parts")) * max(1, len(slots)) + F.coalesce("slot_in_period", F.lit(0))).alias("slot"),
        )
    )


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, source, block and slot of every document, mixed to tempered weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = docs.select("doc_id", "source", "text")
    return mix_sources(sizes, tempered_parts(docs)).select("doc_id", "source", "block", "slot")
