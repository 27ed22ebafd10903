"""Column-level operators: selection, renaming, header normalisation, ids and dense row numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.sizing import collect_bounded
from martkit.session import workspace

# Header names of the ingest file as exported: a blank index header and a hyphenated score.
INGEST_HEADER_RENAMES = {"_c0": "id", "nutrition-score-fr_100g": "nutrition_score_fr_100g"}


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; others are left alone."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_headers(df: DataFrame, mapping: Mapping[str, str] = INGEST_HEADER_RENAMES) -> DataFrame:
    """Rename all of ``mapping`` only when every old name is present; otherwise rename nothing."""
    if all(old in df.columns for old in mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df


def surrogate_id(df: DataFrame, out: str = "id") -> DataFrame:
    """A unique, non-consecutive 64-bit id per row, computed without a shuffle."""
    return df.withColumn(out, F.monotonically_increasing_id())


def dense_row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 0..n-1 without gaps in ``order``; rows tied on it get consecutive numbers.

    Rows are range-partitioned on the order and sorted within each partition, so
    no single task sees more than its range. By default there are as many ranges
    as the shuffle setting allows but no more than the input has partitions, so a
    range is never smaller than an input split. Each row's position in its partition
    comes from ``monotonically_increasing_id`` (partition index in the high bits);
    a one-row-per-partition table of counts gives every partition its offset.

    The range bounds come from sampling that is seeded per execution, so the
    tagged rows are checkpointed once to the shared checkpoint folder; counting
    and numbering then read the same partitions, also after an executor loss.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if partitions is None:
        configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(1, min(configured, df.rdd.getNumPartitions()))
    n = partitions
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    workspace(df.sparkSession)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    rows = collect_bounded(counts, max_rows=1_000_000, what="partition counts")
    offsets, running = {}, 0
    for row in sorted(rows, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    offset = F.coalesce(offset_map[F.col("_part")], F.lit(0)) if offset_map is not None else F.lit(0)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.withColumn(out, (offset + local).cast("long")).drop("_part", "_mono")

