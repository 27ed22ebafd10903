"""Missing nutrition scores, predicted from a product's other values."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.features import feature_array
from martkit.plans.dump import latest_versions
from martkit.plans.stages import materialize
from martkit.session import run_folder
from martkit.sources.files import read_table

SCORE = "nutrition_score_fr_100g"
NUTRIENTS = ["energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g", "sugars_100g", "salt_100g"]
# Stands for a missing value; trees can set it apart from all real ones.
MISSING = -1e9
# A category's mean score counts as much as its products, the overall mean as much as this many.
PRIOR_PRODUCTS = 20
TREES, DEPTH, SEED = 20, 8, 42


def finite_or_null(c: str) -> Column:
    return F.when(F.abs(F.col(c)) < float("inf"), F.col(c))  # neither NULL nor NaN passes


def predict_scores(products: DataFrame, teaching: Column) -> DataFrame:
    """`products` plus predicted_score, by a forest of regression trees on nutrients and category.

    Only rows for which `teaching` holds are learned from; they must have a score. Without any, 0 is predicted.
    """
    taught = products.where(teaching)
    mean = taught.agg(F.avg(SCORE)).first()[0]
    if mean is None:
        return products.withColumn("predicted_score", F.lit(0.0))
    usual = (F.sum(SCORE) + PRIOR_PRODUCTS * mean) / (F.count(SCORE) + PRIOR_PRODUCTS)
    categories = taught.where("main_category is not null").groupBy("main_category").agg(usual.alias("_usual"))
    values = [F.coalesce(finite_or_null(c), F.lit(MISSING)) for c in NUTRIENTS]
    vector = array_to_vector(feature_array([*values, F.coalesce("_usual", F.lit(mean))]))
    rows = products.join(categories, "main_category", "left").withColumn("_features", vector)
    # One order of the rows, so that the same products always grow the same trees.
    parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lessons = rows.where(teaching).select("code", "_features", SCORE).repartition(parts, "code").sortWithinPartitions("code")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol=SCORE, predictionCol="predicted_score", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
        featureSubsetStrategy="0.7",
    )
    return forest.fit(lessons).transform(rows).select(*products.columns, "predicted_score")


def fill_missing_scores(dump: DataFrame, folder: str) -> DataFrame:
    """Write the latest versions with missing scores filled in to `folder`/products; report the predictions.

    A score that is NULL, NaN or infinite is missing. Scored products whose code ends in 0 teach nothing, so that
    the report shows how good the predictions are: code, held_out, score, predicted_score for these
    and for the products without a score.
    """
    latest = latest_versions(dump).withColumn(SCORE, finite_or_null(SCORE))
    latest = materialize(latest.withColumn("held_out", F.col(SCORE).isNotNull() & F.col("code").endswith("0")), f"{folder}/latest")
    predicted = materialize(predict_scores(latest, F.col(SCORE).isNotNull() & ~F.col("held_out")), f"{folder}/predicted")
    filled = F.coalesce(SCORE, "predicted_score").alias(SCORE)
    predicted.select(*[filled if c == SCORE else c for c in dump.columns]).write.parquet(f"{folder}/products")
    return predicted.where(F.col("held_out") | F.col(SCORE).isNull()).select(
        "code", "held_out", F.col(SCORE).alias("score"), "predicted_score"
    )


def fill_missing_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_scores(read_table(spark, data_dir, "product_dump"), run_folder(spark, "missing_scores"))
