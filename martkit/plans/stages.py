"""Stage folders: write a result once, read it back, and report its size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from martkit.sources.files import csv_sink

log = logging.getLogger("martkit")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the scan of it, cutting lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, what: str) -> int:
    """Write ``df`` as a headed CSV stage folder and report its row count."""
    csv_sink(df, path)
    n = df.count()
    log.info("%s: %d rows written to %s", what, n, path)
    return n
