"""Cluster numbers that keep their meaning when the mart is clustered anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.kmeans import DEFAULT_SEED
from martkit.plans.clustering import cluster_products
from martkit.plans.loading import prediction_table, publish
from martkit.plans.mart import Mart, build_mart
from martkit.plans.stages import materialize
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable

CLUSTERS = 4


def best_renumbering(kept: dict[tuple[int, int], int], k: int) -> list[int]:
    """The old number for each of `k` fresh clusters, one-to-one, that lets most products keep theirs.

    `kept` counts products by (fresh, old) number. The best choice for the first clusters is worked out for
    every set of old numbers that they can use up, so the work doubles with each cluster. Ties go to the
    smallest numbers.
    """
    best = {0: (0, [])}
    for fresh in range(k):
        longer: dict[int, tuple[int, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for old in range(k):
                if not used >> old & 1:
                    option = (total - kept.get((fresh, old), 0), [*chosen, old])
                    now = used | 1 << old
                    longer[now] = min(longer.get(now, option), option)
        best = longer
    return best[2**k - 1][1]


def keep_numbers(labelled: DataFrame, published: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """`labelled` with its clusters 0 to k - 1 renumbered after the published ones."""
    old = published.select("id", F.col("prediction").alias("old"))
    pairs = labelled.select("id", "prediction").join(old, "id").where(F.col("old").between(0, k - 1))
    kept = {(r["prediction"], r["old"]): r["count"] for r in pairs.groupBy("prediction", "old").count().collect()}
    numbers = F.array(*map(F.lit, best_renumbering(kept, k)))
    return labelled.withColumn("prediction", F.get(numbers, F.col("prediction")).cast("int"))


def publish_stable_labels(table: KeyedTable, mart: Mart, folder: str, k: int = CLUSTERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster the mart and upsert the labels into the prediction table, under the numbers in use there."""
    labelled, _ = cluster_products(mart, k, seed)
    labelled = materialize(labelled, f"{folder}/labelled")
    mart.rows.unpersist()
    table.create_if_absent()
    return publish(table, keep_numbers(labelled, table.read(), k))


def publish_stable_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stable_labels")
    table = prediction_table(spark, folder)
    table.overwrite(read_table(spark, data_dir, "published_predictions"))
    return publish_stable_labels(table, build_mart(read_table(spark, data_dir, "raw_products")), folder)
