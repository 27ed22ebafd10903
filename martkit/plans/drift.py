"""How far the clustering features have moved since the labels were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans.loading import to_prediction_rows
from martkit.plans.mart import BUILD_MART_SQL, build_mart
from martkit.sources.files import read_table

# The packaging code is left out: every mart numbers packaging anew.
FEATURES = ["fat_g", "carbohydrates_g", "proteins_g", "nutrition_score", "fp_lan", "fp_lon"]
RANGES = 200


def feature_drift(published: DataFrame, current: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature both means and the largest distance between the two cumulative distributions.

    Only finite values count. The distance (Kolmogorov-Smirnov) is exact: distinct values are counted
    first, then summed up within ranges of values, so that no task has to order a whole feature.
    """
    spark = published.sparkSession

    def values(df: DataFrame, side: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
        sides = [F.lit(int(side == s)).cast("long").alias(s) for s in ("published", "current")]
        return df.select(each.alias("f"), *sides).select("f.*", *sides).where("abs(value) < double('infinity')")

    counts = values(published, "published").unionByName(values(current, "current"))
    counts = counts.groupBy("feature", "value").agg(F.sum("published").alias("published"), F.sum("current").alias("current"))
    mean = lambda side: F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))
    totals = counts.groupBy("feature").agg(
        mean("published").alias("published_mean"),
        mean("current").alias("current_mean"),
        F.sum("published").alias("all_published"),
        F.sum("current").alias("all_current"),
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("bounds"),
    )
    placed = counts.join(F.broadcast(totals.select("feature", "bounds")), "feature").select(
        *counts.columns, F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("range")
    )
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("feature", "range").agg(F.sum("published").alias("p"), F.sum("current").alias("c")).select(
        "feature", "range", *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("p", "c")]
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("feature", "range", F.sum("published").over(up_to).alias("p"), F.sum("current").over(up_to).alias("c"))
    shares = summed.join(F.broadcast(offsets), ["feature", "range"]).join(F.broadcast(totals.drop("bounds")), "feature")
    share = lambda x, side: (F.col(x) + F.col(f"{x}_before")) / F.nullif(F.col(f"all_{side}"), F.lit(0))
    distance = shares.groupBy("feature").agg(F.max(F.abs(share("p", "published") - share("c", "current"))).alias("distance"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(totals, "feature", "left").join(distance, "feature", "left").select(
        "feature", "published_mean", "current_mean", "distance"
    )


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = build_mart(read_table(spark, data_dir, "raw_products")).rows
    current = to_prediction_rows(mart.withColumn("prediction", F.lit(0)))
    return feature_drift(read_table(spark, data_dir, "published_predictions"), current)


_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, 1 AS p, 0 AS c FROM published_predictions UNION ALL "
    f"SELECT '{c}', {f'trunc({c})' if c == 'nutrition_score' else f'{c}::FLOAT'}::DOUBLE, 0, 1 FROM mart"
    for c in FEATURES
)
FEATURE_DRIFT_SQL = f"""
WITH mart AS ({BUILD_MART_SQL}),
counted AS (SELECT feature, value, sum(p) AS p, sum(c) AS c FROM ({_VALUES}) WHERE isfinite(value) GROUP BY ALL),
shares AS (
  SELECT *, sum(p) OVER up_to / nullif(sum(p) OVER every, 0) AS ps, sum(c) OVER up_to / nullif(sum(c) OVER every, 0) AS cs
  FROM counted WINDOW up_to AS (PARTITION BY feature ORDER BY value), every AS (PARTITION BY feature))
SELECT feature, sum(value * p) / nullif(sum(p), 0) AS published_mean, sum(value * c) / nullif(sum(c), 0) AS current_mean,
  max(abs(ps - cs)) AS distance
FROM shares GROUP BY feature
"""
