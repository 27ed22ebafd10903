"""Frequency tables, modes, ranks and the cleaning steps built on them.

All counting is a ``groupBy`` with partial aggregation, so a value that holds a
large share of the rows (the NULL group of a sparse column, a hot location) is
combined on the map side and never lands whole in one task. Modes and ranks are
aggregates or distributed top-k, not sorts of whole frequency tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.sizing import collect_bounded


def stack_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, values as text."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_v")).select("_v.*")


def value_counts(df: DataFrame, cols: Sequence[str], include_null: bool = True) -> DataFrame:
    """Rows per exact value of each column: ``(column_name, value, row_count)``; NULL is a group."""
    stacked = stack_columns(df, cols)
    if not include_null:
        stacked = stacked.where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column with its count; ties to the smallest value.

    A column without non-null values gives a NULL mode and count 0.
    """
    counts = value_counts(df, cols, include_null=False)
    spark = df.sparkSession
    sentinel = spark.createDataFrame(
        [(c, None, 0) for c in cols],
        T.StructType(
            [
                T.StructField("column_name", T.StringType()),
                T.StructField("value", T.StringType()),
                T.StructField("row_count", T.LongType()),
            ]
        ),
    )
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("row_count")).alias("neg"), F.col("value"))))
    return (
        counts.unionByName(sentinel)
        .groupBy("column_name")
        .agg(best.alias("_m"))
        .select(
            "column_name",
            F.col("_m.value").alias("mode_value"),
            F.coalesce(-F.col("_m.neg"), F.lit(0)).cast("long").alias("mode_count"),
        )
    )


def nth_frequent(df: DataFrame, cols: Sequence[str], rank: int = 2) -> DataFrame:
    """The group at frequency ``rank`` per column, NULL counted as a group.

    Groups rank by row count, largest first; ties rank NULL first, then values in
    ascending code-point order. Columns with fewer than ``rank`` groups give no row.
    """
    counts = value_counts(df, cols, include_null=True)
    picks = []
    for c in cols:
        picks.append(
            sort_by_count(counts.where(F.col("column_name") == c), ascending=False).offset(rank - 1).limit(1)
        )
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out


def mode_values(df: DataFrame, cols: Sequence[str], rule: str = "mode") -> dict[str, str | None]:
    """Fill values per column: the non-null mode, or with ``rule='rank2'`` the literal rank-two group."""
    table = column_modes(df, cols) if rule == "mode" else nth_frequent(df, cols, 2)
    value = "mode_value" if rule == "mode" else "value"
    rows = collect_bounded(table, max_rows=len(cols), what="fill values")
    found = {r["column_name"]: r[value] for r in rows}
    return {c: found.get(c) for c in cols}


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column with a constant; a ``None`` constant leaves the column as is."""
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None}
    return df.withColumns(filled) if filled else df


def impute_modes(
    df: DataFrame,
    cols: Sequence[str],
    first_token_of: Sequence[str] = (),
    rule: str = "mode",
) -> tuple[DataFrame, dict[str, str | None]]:
    """Fill NULLs of ``cols`` with their fill values, cut to the first comma token for ``first_token_of``.

    Returns the filled rows and the fill values used. Empty strings are values and stay.
    """
    values = mode_values(df, cols, rule)
    for c in first_token_of:
        if values.get(c) is not None:
            values[c] = values[c].split(",")[0]
    return fill_nulls(df, values), values


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating column, in any of ``subset`` (default all)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def row_count(df: DataFrame) -> int:
    return df.count()


def sort_by_count(counts: DataFrame, count_col: str = "row_count", value_col: str = "value", ascending=True):
    """Order a frequency table by its count, ascending or descending; ties by value, NULL first."""
    order = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return counts.orderBy(order, F.col(value_col))


def preview(df: DataFrame, key: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest key: a distributed top-k, not a full sort."""
    return df.orderBy(*key).limit(n)


__all__ = [
    "column_modes",
    "drop_incomplete",
    "fill_nulls",
    "impute_modes",
    "mode_values",
    "nth_frequent",
    "preview",
    "row_count",
    "sort_by_count",
    "stack_columns",
    "value_counts",
]
