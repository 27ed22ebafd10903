"""Healthier alternatives: similar products of the same cluster with a better nutrition score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.nearest import nearest_lower
from martkit.session import run_folder
from martkit.sources.files import read_table

NUTRIENTS = ["fat_g", "carbohydrates_g", "proteins_g"]


def healthier_alternatives(labelled: DataFrame, folder: str) -> DataFrame:
    """For each labelled product the product of its cluster with the nearest nutrients and a lower score.

    Rows without a score or with a nutrient that is not finite take no part. Products with the best
    score of their cluster have no alternative and give no row.
    """
    finite = [F.abs(F.col(c)) < float("inf") for c in NUTRIENTS]  # neither NULL nor NaN passes
    rows = labelled.where(F.col("nutrition_score").isNotNull())
    for test in finite:
        rows = rows.where(test)
    found = nearest_lower(rows, folder, group="prediction", axes=NUTRIENTS, score="nutrition_score")
    return found.withColumnsRenamed({"alternative": "alternative_id", "gain": "score_gain"})


def healthier_alternatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "published_predictions")
    return healthier_alternatives(labelled, run_folder(spark, "alternatives"))


# Reference SQL (DuckDB dialect) over views named like the input tables: compares all pairs.
_DISTANCE = " + ".join(f"(p.{c}::DOUBLE - q.{c}::DOUBLE) * (p.{c}::DOUBLE - q.{c}::DOUBLE)" for c in NUTRIENTS)
HEALTHIER_ALTERNATIVES_SQL = f"""
WITH part AS (
  SELECT * FROM published_predictions
  WHERE nutrition_score IS NOT NULL AND isfinite(fat_g) AND isfinite(carbohydrates_g) AND isfinite(proteins_g)),
best AS (
  SELECT p.id, min({{'d': {_DISTANCE}, 'id': q.id, 'score': q.nutrition_score}}) AS b, any_value(p.nutrition_score) AS score
  FROM part p JOIN part q ON p.prediction = q.prediction AND q.nutrition_score < p.nutrition_score
  GROUP BY p.id)
SELECT id, b.id AS alternative_id, b.d AS distance_sq, score - b.score AS score_gain FROM best
"""
