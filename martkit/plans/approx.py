"""Cheap estimates over the dump and raw table: distinct counts, quantiles and frequent values.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both are single aggregation
passes with bounded state. Frequent values use one ``freqItems`` pass, which
returns every value above a support threshold (plus possibly some false
positives) with bounded memory, followed by an exact recount of just those
candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.sizing import collect_bounded
from martkit.sources.files import read_table

# HyperLogLog++ relative standard deviation: 2% keeps 95% of estimates within about 4%.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
NUTRIENTS = [
    "fat_100g",
    "carbohydrates_100g",
    "proteins_100g",
    "sugars_100g",
    "salt_100g",
    "energy_100g",
    "nutrition_score_fr_100g",
]


def approx_distinct_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dump = read_table(spark, data_dir, "product_dump")
    return dump.agg(F.approx_count_distinct("code", DISTINCT_RSD).cast("double").alias("distinct_codes"))


def approx_distinct_codes_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dump = read_table(spark, data_dir, "product_dump")
    return dump.groupBy("main_category").agg(
        F.approx_count_distinct("code", DISTINCT_RSD).cast("double").alias("est_products")
    )


def approx_quantiles(df: DataFrame, cols: list[str], qs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles per column over values that are neither NULL nor NaN."""
    aggs = [
        F.percentile_approx(F.when(~F.isnan(c), F.col(c)), list(qs), QUANTILE_ACCURACY).alias(c) for c in cols
    ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.get(F.col(c), i).cast("double").alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)],
        )
        for c in cols
    ]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_nutrient_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(read_table(spark, data_dir, "product_dump"), NUTRIENTS)


def frequent_candidates(df: DataFrame, col: str, support: float) -> list:
    """Values that may exceed ``support`` of the rows: every true heavy hitter is among them."""
    items = df.select(col).freqItems([col], support=support).collect()[0][0]
    return [v for v in items if v is not None]


def candidate_counts(df: DataFrame, col: str, candidates: list) -> DataFrame:
    """Exact row counts of the candidate values only (a small ``isin`` filter and a groupBy)."""
    return df.where(F.col(col).isin(candidates)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


# Support of the frequent-items pass: half the count error (0.01 of the rows) that top values may carry.
TOP_SUPPORT = 0.005


def approx_top_values(df: DataFrame, col: str, k: int = 20, support: float = TOP_SUPPORT) -> DataFrame:
    """Up to ``k`` most common non-null values with their counts.

    Any value more frequent than ``support`` of the rows is a candidate, and the
    candidates are recounted exactly; values rarer than that may be missed.
    """
    candidates = frequent_candidates(df, col, support)
    if not candidates:
        return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("est_rows")) \
            .orderBy(F.desc("est_rows"), F.col(col)).limit(k)
    counts = candidate_counts(df, col, candidates)
    return counts.orderBy(F.desc("n"), F.col(col)).limit(k).select(col, F.col("n").cast("double").alias("est_rows"))


def approx_top_packaging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_values(read_table(spark, data_dir, "product_dump"), "packaging")


# Tolerance of a near-most-frequent fill value, as a share of the rows.
FILL_SUPPORT = 0.01


def approx_fill_value(df: DataFrame, col: str, support: float = FILL_SUPPORT) -> str | None:
    """A non-null value whose count is within ``support`` of the rows of the most frequent one.

    When some value exceeds ``support`` of the rows it is among the candidates and
    the recount finds the exact mode; otherwise every non-null value is within
    tolerance and any one will do.
    """
    candidates = frequent_candidates(df, col, support)
    if candidates:
        rows = collect_bounded(
            candidate_counts(df, col, candidates).orderBy(F.desc("n"), F.col(col)).limit(1), 1, "fill value"
        )
        if rows:
            return rows[0][col]
    first = df.where(F.col(col).isNotNull()).select(col).limit(1).collect()
    return first[0][0] if first else None


def approx_fill_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_products")
    cols = ["packaging", "first_packaging_code_geo"]
    values = [(c, approx_fill_value(raw, c)) for c in cols]
    return spark.createDataFrame(values, "column_name string, fill_value string")
