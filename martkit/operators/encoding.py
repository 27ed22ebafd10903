"""Category encoders backed by ranked dictionaries.

A dictionary is one row per distinct value with its row count and code. Codes
come from :func:`dense_row_index` over the dictionary, so no label list is held
on the driver (``StringIndexer`` would keep every label there). Rows pick up
their code by joining the dictionary, broadcast only when its counted size is
small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.columns import dense_row_index
from martkit.operators.sizing import bounded_broadcast


# Vocabularies up to this size are ranked from one bounded collect; larger ones stay distributed.
SMALL_DICTIONARY_ROWS = 100_000


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def _ranked(counts: DataFrame, col: str, code: str, by_frequency: bool) -> DataFrame:
    """Codes 0..n-1 over the distinct values, by count (largest first) or by value.

    Ties and value order use code points, which is both Spark's string order and
    Python's. A vocabulary above ``SMALL_DICTIONARY_ROWS`` is numbered with
    :func:`dense_row_index` and never reaches the driver.
    """
    rows = counts.limit(SMALL_DICTIONARY_ROWS + 1).collect()
    if len(rows) > SMALL_DICTIONARY_ROWS:
        order = [F.desc("row_count"), F.col(col)] if by_frequency else [F.col(col)]
        ranked = dense_row_index(counts, order, out=code)
        return ranked.withColumn(code, F.col(code).cast("int"))
    key = (lambda r: (-r["row_count"], r[col])) if by_frequency else (lambda r: r[col])
    ordered = sorted(rows, key=key)
    schema = T.StructType(
        [counts.schema[col], T.StructField("row_count", T.LongType()), T.StructField(code, T.IntegerType())]
    )
    return counts.sparkSession.createDataFrame(
        [(r[col], r["row_count"], i) for i, r in enumerate(ordered)], schema
    )


def frequency_dictionary(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """``(col, row_count, code)``: codes 0..n-1 by row count, largest first, ties by code point. NULL not coded."""
    return _ranked(_value_counts(df, col), col, code, by_frequency=True)


def alphabetical_dictionary(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """``(col, row_count, code)``: codes 0..n-1 in ascending code-point order; NULL not coded."""
    return _ranked(_value_counts(df, col), col, code, by_frequency=False)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, col: str, code: str, missing: int | None = None):
    """Add ``code`` to every row by joining the dictionary on ``col``; uncoded values get ``missing``."""
    small = bounded_broadcast(dictionary.select(col, code))
    out = df.join(small, on=col, how="left")
    if missing is not None:
        out = out.withColumn(code, F.coalesce(F.col(code), F.lit(missing)))
    return out


def encode_frequency(df: DataFrame, col: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Code ``col`` by frequency into ``out``; returns the coded rows and the dictionary."""
    dictionary = frequency_dictionary(df, col, code=out)
    return apply_dictionary(df, dictionary, col, out), dictionary


def encode_alphabetical(df: DataFrame, col: str, out: str, missing: int = -1) -> tuple[DataFrame, DataFrame]:
    """Code ``col`` in sorted order into ``out``, NULL as ``missing``; returns rows and dictionary."""
    dictionary = alphabetical_dictionary(df, col, code=out)
    return apply_dictionary(df, dictionary, col, out, missing=missing), dictionary
