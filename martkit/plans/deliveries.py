"""A series of delivery files, each taken through the whole chain once, with a log of what it changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.loading import once, prediction_table, raw_table, read_ingest_file, run_chain, to_raw_rows
from martkit.schemas import RAW_KEY, RAW_PRODUCTS
from martkit.sources.tables import KeyedTable, reduce_to_key

COUNTS = ["file_rows", "inserted", "changed", "unchanged", "mart_rows", "published_rows"]
DELIVERY_LOG = T.StructType([T.StructField("month", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])


def delivery_log(spark: SparkSession, store: str) -> KeyedTable:
    """One row per file that went through the whole chain."""
    log = KeyedTable(spark, f"{store}/deliveries", DELIVERY_LOG, ["month"], parts=1)
    log.create_if_absent()
    return log


def compare_delivery(table: KeyedTable, file_rows: DataFrame) -> DataFrame:
    """One row: the products in the file, and how many are new to the table, differ from it or equal it.

    NULL equals NULL and NaN equals NaN. Repeated rows of a product count once.
    """
    delivered = to_raw_rows(file_rows)
    rows = reduce_to_key(delivered, RAW_KEY)
    values = [c for c in RAW_PRODUCTS.fieldNames() if c not in RAW_KEY]
    stored = table.read_near(delivered).select("id", F.struct(*values).alias("stored"))
    same = F.struct(*values).eqNullSafe(F.col("stored"))
    return rows.join(stored, "id", "left").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_if(F.col("stored").isNull()).alias("inserted"),
        F.count_if(F.col("stored").isNotNull() & ~same).alias("changed"),
        F.count_if(F.col("stored").isNotNull() & same).alias("unchanged"),
    )


def take_deliveries(spark: SparkSession, store: str, files: Mapping[dt.date, str], file_format: str = "csv") -> DataFrame:
    """Load, cluster and publish every file that the log does not name yet, oldest month first; returns the log.

    The raw table must exist in ``store``. Each file has a run folder of its own there, so that a series
    which stopped goes on with the unfinished stage of the unfinished file.
    """
    log, raw = delivery_log(spark, store), raw_table(spark, store)
    done = {r["month"] for r in log.read().select("month").collect()}  # a row per file
    for month in sorted(set(files) - done):
        run = f"{store}/_deliveries/{month:%Y-%m-%d}"
        rows = read_ingest_file(spark, files[month], file_format)
        counted = once(spark, run, "counted", lambda folder, rows=rows: compare_delivery(raw, rows).write.parquet(folder))
        mart = run_chain(spark, store, files[month], run, file_format=file_format)
        log.upsert(
            spark.read.parquet(counted).select(
                F.lit(month).alias("month"),
                "*",
                F.lit(mart.count()).alias("mart_rows"),
                F.lit(prediction_table(spark, store).read().count()).alias("published_rows"),
            )
        )
    return log.read()
