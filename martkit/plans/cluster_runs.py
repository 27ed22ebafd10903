"""Comparing clusterings: choosing the number of clusters, and following clusters from run to run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.features import feature_array
from martkit.operators.kmeans import DEFAULT_SEED, prepare_features, train_kmeans
from martkit.operators.silhouette import silhouettes
from martkit.plans.mart import load_mart
from martkit.plans.stages import materialize
from martkit.schemas import MART_FEATURES
from martkit.session import run_folder
from martkit.sources.files import read_table


def choose_cluster_count(rows: DataFrame, ks: Sequence[int] = range(2, 11), seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit k-means on the centred mart features for every k: k, centroids, silhouette, chosen.

    The k with the highest silhouette is chosen, ties to the smallest. Without rows there are no centroids,
    no silhouette and no choice.
    """
    prepared = prepare_features(rows, MART_FEATURES, center=True)
    try:
        centroids = {k: train_kmeans(prepared, k, seed=seed, max_iter=300).centroids for k in ks}
        scores = silhouettes(prepared.vectors.select(vector_to_array("scaled").alias("x")), centroids)
    finally:
        prepared.release()
    best = max((k for k in ks if scores[k] is not None), key=lambda k: (scores[k], -k), default=None)
    found = [(k, centroids[k], scores[k], k == best) for k in ks]
    return rows.sparkSession.createDataFrame(found, "k int, centroids array<array<double>>, silhouette double, chosen boolean")


def choose_cluster_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(load_mart(spark, data_dir).rows, f"{run_folder(spark, 'choose_clusters')}/mart")
    return choose_cluster_count(rows)


def cluster_centroid_history(history: DataFrame) -> DataFrame:
    """Centroids of successive runs, each with the nearest one of the run before and how far it moved.

    Repeated rows count once, and only rows with seven finite features count. Runs number their clusters
    anew, so clusters are matched by distance alone (ties to the smallest number); two may have the same
    origin. Clusters of the first run have none.
    """
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in MART_FEATURES]  # neither NULL nor NaN passes
    rows = history.distinct()
    for test in finite:
        rows = rows.where(test)
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in MART_FEATURES]
    clusters = rows.groupBy("run_at", "prediction").agg(F.count(F.lit(1)).alias("products"), *means)
    clusters = clusters.select("run_at", "prediction", "products", feature_array(MART_FEATURES).alias("centroid"))

    runs = clusters.select("run_at").distinct()
    runs = runs.withColumn("previous_run", F.lag("run_at").over(Window.orderBy("run_at")))  # a row per run
    previous = clusters.select(
        F.col("run_at").alias("previous_run"), F.col("prediction").alias("p"), F.col("centroid").alias("c")
    )
    squares = F.zip_with("centroid", "c", lambda a, b: (a - b) * (a - b))
    moved = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    pairs = clusters.join(runs, "run_at").join(previous, "previous_run", "left")
    nearest = F.min(F.when(F.col("p").isNotNull(), F.struct(moved.alias("moved"), "p", "c"))).alias("from")
    return pairs.groupBy("run_at", "prediction", "products", "centroid").agg(nearest).select(
        "run_at",
        "prediction",
        "products",
        "centroid",
        F.col("from.p").alias("previous_prediction"),
        F.col("from.c").alias("previous_centroid"),
        F.col("from.moved").alias("moved"),
    )


def cluster_centroid_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_centroid_history(read_table(spark, data_dir, "prediction_history"))


# Reference SQL (DuckDB dialect) over views named like the input tables.
_FINITE = " AND ".join(f"isfinite({c}::DOUBLE)" for c in MART_FEATURES)
_SQUARES = " + ".join(f"(c.centroid[{i}] - b.centroid[{i}]) ** 2" for i in range(1, 8))
CLUSTER_CENTROID_HISTORY_SQL = f"""
WITH clusters AS (
  SELECT run_at, prediction, count(*) AS products, [{", ".join(f"avg({c}::DOUBLE)" for c in MART_FEATURES)}] AS centroid
  FROM (SELECT DISTINCT * FROM prediction_history) WHERE {_FINITE} GROUP BY run_at, prediction)
SELECT c.run_at, c.prediction, c.products, c.centroid, b.prediction AS previous_prediction,
       b.centroid AS previous_centroid, sqrt({_SQUARES}) AS moved
FROM clusters c LEFT JOIN clusters b ON b.run_at = (SELECT max(run_at) FROM clusters e WHERE e.run_at < c.run_at)
QUALIFY row_number() OVER (PARTITION BY c.run_at, c.prediction ORDER BY sqrt({_SQUARES}), b.prediction) = 1
"""
