"""Clustering jobs: MLlib k-means on the mart, fixed-start Lloyd rounds, elbow curves and
scoring against published cluster labels."""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.features import Scaling
from martkit.operators.kmeans import (
    DEFAULT_SEED,
    ClusterModel,
    cluster_summary,
    feature_sql,
    fit_kmeans,
    lloyd_first_k,
    nearest,
    prepare_features,
    sse_by_k,
    train_kmeans,
)
from martkit.operators.sizing import collect_bounded
from martkit.plans.dump import clean_dump
from martkit.plans.mart import Mart, load_mart
from martkit.plans.stages import export_csv, materialize
from martkit.schemas import DUMP_FEATURES, MART_FEATURES
from martkit.session import run_folder
from martkit.sources.files import read_table

log = logging.getLogger("martkit")

# Published labels never number more clusters than this; their centroids travel to the driver.
MAX_PUBLISHED_CLUSTERS = 10_000


def save_model(spark: SparkSession, model: ClusterModel, path: str, extra: dict | None = None) -> str:
    """Store the feature order, scaling and centroids as a one-row JSON document."""
    doc = {
        "features": model.features,
        "means": model.scaling.means,
        "scales": model.scaling.scales,
        "centroids": model.centroids,
        "seed": model.seed,
        **(extra or {}),
    }
    spark.createDataFrame([(json.dumps(doc),)], "model string").write.mode("errorifexists").text(path)
    return path


def load_model(spark: SparkSession, path: str) -> tuple[ClusterModel, dict]:
    doc = json.loads(spark.read.text(path).first()[0])
    model = ClusterModel(
        features=doc["features"],
        scaling=Scaling(means=doc["means"], scales=doc["scales"]),
        centroids=doc["centroids"],
        seed=doc.get("seed", DEFAULT_SEED),
    )
    return model, doc


def fit_mart_clusters(rows: DataFrame, k: int = 4, seed: int = DEFAULT_SEED, scale: bool = False) -> ClusterModel:
    return fit_kmeans(rows, MART_FEATURES, k, seed=seed, center=True, scale=scale)


def label_mart(rows: DataFrame, model: ClusterModel) -> DataFrame:
    """Mart rows with their cluster, uncentred features as doubles, and their id."""
    scored = model.assign(rows, MART_FEATURES)
    return scored.select(
        "prediction",
        F.col("packaging_label").cast("int").alias("packaging_label"),
        *[F.col(c).cast("double").alias(c) for c in MART_FEATURES[1:]],
        "id",
    )


def cluster_products(mart: Mart, k: int = 4, seed: int = DEFAULT_SEED) -> tuple[DataFrame, ClusterModel]:
    rows = mart.rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_mart_clusters(rows, k, seed)
    return label_mart(rows, model), model


def cluster_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every mart product with one of four clusters and stage the labelled rows as CSV."""
    run = run_folder(spark, "cluster_products")
    mart = load_mart(spark, data_dir)
    labelled, _ = cluster_products(mart)
    staged = materialize(labelled, f"{run}/predictions")
    mart.rows.unpersist()
    export_csv(staged, f"{run}/predictions_csv", "labelled products")
    return staged


def kmeans_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four centroids on the centred mart with each cluster's size and cost; the model is saved."""
    run = run_folder(spark, "kmeans_fit")
    rows = load_mart(spark, data_dir).rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_mart_clusters(rows)
    save_model(spark, model, f"{run}/model")
    return cluster_summary(rows, model, MART_FEATURES)


def kmeans_standardized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_mart(spark, data_dir).rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_mart_clusters(rows, scale=True)
    labelled = label_mart(rows, model)
    return labelled.select("id", "prediction", "packaging_label", *MART_FEATURES[1:])


def kmeans_first_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-start k-means on the uncentred mart: four smallest ids, ten rounds, exact to check."""
    rows = load_mart(spark, data_dir).rows
    cents = lloyd_first_k(rows, MART_FEATURES, "id", ks=[4], rounds=10)[4]
    best = nearest(feature_sql(MART_FEATURES), cents)
    return rows.select("id", best["c"].cast("int").alias("prediction"), best["d"].alias("distance_sq"))


def elbow_first_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_mart(spark, data_dir).rows.persist(StorageLevel.MEMORY_AND_DISK)
    ks = list(range(2, 11))
    cents = lloyd_first_k(rows, MART_FEATURES, "id", ks=ks, rounds=10)
    sse = sse_by_k(rows, feature_sql(MART_FEATURES), cents)
    rows.unpersist()
    return spark.createDataFrame([(k, sse[k]) for k in ks], "k int, sse double")


def clustering_input(dump: DataFrame) -> DataFrame:
    """The cleaned dump without rows whose coordinates could not be read."""
    return clean_dump(dump).rows.where(F.col("fp_lat").isNotNull() & F.col("fp_lon").isNotNull())


def elbow_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib k-means cost for k = 2..10 (up to 300 rounds) on the cleaned dump's centred features."""
    run = run_folder(spark, "elbow_sweep")
    rows = materialize(clustering_input(read_table(spark, data_dir, "product_dump")), f"{run}/input")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    ks = list(range(2, 11))
    prepared = prepare_features(rows, DUMP_FEATURES, center=True)
    try:
        models = {k: train_kmeans(prepared, k, max_iter=300) for k in ks}
    finally:
        prepared.release()
    centred = models[ks[0]].scaled()
    sse = sse_by_k(rows, centred, {k: m.centroids for k, m in models.items()})
    rows.unpersist()
    return spark.createDataFrame([(k, sse[k]) for k in ks], "k int, sse double")


def embedding_rows(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Embeddings without NULL or NaN entries and of the most common length, with that length."""
    clean = embeddings.where(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    )
    lengths = clean.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("c"))
    top = lengths.orderBy(F.desc("c"), F.asc("n")).limit(1).collect()
    if not top:
        return clean, 0
    d = int(top[0]["n"])
    return clean.where(F.size("embedding") == d), d


def kmeans_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters over the embedding vectors, widened to double and not centred."""
    rows, d = embedding_rows(read_table(spark, data_dir, "embeddings"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    features = [F.col("embedding")[i] for i in range(d)]
    model = fit_kmeans(rows, features, 10, center=False, names=[f"embedding[{i}]" for i in range(d)])
    return model.assign(rows).select("vec_id", "prediction")


def published_centroids(published: DataFrame) -> dict[int, list[float]]:
    """Mean of the seven features per published cluster, over rows with all seven present."""
    present = published.dropna(subset=MART_FEATURES)
    means = present.groupBy("prediction").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in MART_FEATURES])
    rows = collect_bounded(means, MAX_PUBLISHED_CLUSTERS, "published clusters")
    return {int(r["prediction"]): [float(r[c]) for c in MART_FEATURES] for r in rows}


def assign_to_centroids(rows: DataFrame, centroids: dict[int, list[float]]) -> DataFrame:
    """Nearest published centroid (ties to the smallest label) and the squared distance to it."""
    labels = sorted(centroids)
    best = nearest(feature_sql(MART_FEATURES), [centroids[p] for p in labels])
    label_of = F.element_at(F.array(*[F.lit(p) for p in labels]), best["c"] + 1)
    return rows.withColumn("_b", best).select(
        "*", label_of.cast("int").alias("prediction"), F.col("_b.d").alias("distance_sq")
    ).drop("_b")


def assign_to_published_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = published_centroids(read_table(spark, data_dir, "published_predictions"))
    rows = load_mart(spark, data_dir).rows
    return assign_to_centroids(rows, centroids).select("id", "prediction", "distance_sq")


def published_cluster_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the published labelling, per cluster (two passes, no join)."""
    published = read_table(spark, data_dir, "published_predictions")
    centroids = published_centroids(published)
    present = published.dropna(subset=MART_FEATURES)
    if not centroids:
        return spark.createDataFrame([], "prediction int, rows bigint, sse double")
    dist = None
    for i, c in enumerate(MART_FEATURES):
        means = F.create_map(*[x for p, cs in centroids.items() for x in (F.lit(p), F.lit(cs[i]))])
        diff = F.col(c).cast("double") - means[F.col("prediction")]
        dist = diff * diff if dist is None else dist + diff * diff
    return present.groupBy("prediction").agg(F.count(F.lit(1)).alias("rows"), F.sum(dist).alias("sse"))


def cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    published = read_table(spark, data_dir, "published_predictions")
    total = published.select(F.count(F.lit(1))).scalar()

    def avg(c: str):
        return F.avg(F.col(c).cast("double"))

    return published.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("products"),
        (F.count(F.lit(1)) / total).alias("share"),
        avg("fat_g").alias("avg_fat"),
        avg("carbohydrates_g").alias("avg_carbohydrates"),
        avg("proteins_g").alias("avg_proteins"),
        avg("nutrition_score").alias("avg_nutrition_score"),
        avg("fp_lan").alias("avg_lat"),
        avg("fp_lon").alias("avg_lon"),
    )


def cluster_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per pair of published and fresh cluster, over ids labelled by both runs."""
    labelled, _ = cluster_products(load_mart(spark, data_dir))
    published = read_table(spark, data_dir, "published_predictions").select(
        "id", F.col("prediction").alias("old_prediction")
    )
    pairs = labelled.select("id", F.col("prediction").alias("new_prediction")).join(published, "id")
    return pairs.groupBy("old_prediction", "new_prediction").agg(F.count(F.lit(1)).alias("products"))


# Reference SQL (DuckDB dialect) over views named like the input tables.
_PUBLISHED_CENTROIDS_CTE = (
    "centroids AS (SELECT prediction, "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS c_{c}" for c in MART_FEATURES)
    + " FROM published_predictions WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in MART_FEATURES)
    + " GROUP BY prediction)"
)

PUBLISHED_CLUSTER_COST_SQL = (
    f"WITH {_PUBLISHED_CENTROIDS_CTE}\nSELECT p.prediction, count(*) AS rows, sum("
    + " + ".join(f"(CAST(p.{c} AS DOUBLE) - c_{c}) * (CAST(p.{c} AS DOUBLE) - c_{c})" for c in MART_FEATURES)
    + ") AS sse\nFROM published_predictions p JOIN centroids USING (prediction)\nWHERE "
    + " AND ".join(f"p.{c} IS NOT NULL" for c in MART_FEATURES)
    + "\nGROUP BY p.prediction"
)

CLUSTER_PROFILE_SQL = """
SELECT prediction, count(*) AS products, count(*) / sum(count(*)) OVER () AS share,
       avg(CAST(fat_g AS DOUBLE)) AS avg_fat, avg(CAST(carbohydrates_g AS DOUBLE)) AS avg_carbohydrates,
       avg(CAST(proteins_g AS DOUBLE)) AS avg_proteins, avg(CAST(nutrition_score AS DOUBLE)) AS avg_nutrition_score,
       avg(CAST(fp_lan AS DOUBLE)) AS avg_lat, avg(CAST(fp_lon AS DOUBLE)) AS avg_lon
FROM published_predictions GROUP BY prediction
"""


def _assign_sql() -> str:
    from martkit.plans.mart import BUILD_MART_SQL

    dist = " + ".join(f"(CAST(m.{c} AS DOUBLE) - c_{c}) * (CAST(m.{c} AS DOUBLE) - c_{c})" for c in MART_FEATURES)
    return (
        f"WITH mart AS ({BUILD_MART_SQL}),\n{_PUBLISHED_CENTROIDS_CTE},\n"
        f"scored AS (SELECT m.id, c.prediction, {dist} AS distance_sq,\n"
        "  row_number() OVER (PARTITION BY m.id ORDER BY " + dist + ", c.prediction) AS rk\n"
        "  FROM mart m, centroids c)\n"
        "SELECT id, prediction, distance_sq FROM scored WHERE rk = 1"
    )


ASSIGN_TO_PUBLISHED_CLUSTERS_SQL = _assign_sql()
