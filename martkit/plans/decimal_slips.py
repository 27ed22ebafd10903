"""Nutrient values with a slipped decimal point, found by comparing them with the energy value.

A product's energy follows from its nutrients: 37 kJ per gram of fat, 17 per gram of carbohydrates or
protein. Where both disagree and moving the point of a single value mends it, that value is repaired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.dump import DUMP_LATEST_VERSIONS_SQL, latest_versions
from martkit.plans.stages import materialize
from martkit.session import run_folder
from martkit.sources.files import read_table

CHECKED = ["energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g"]
DIVISORS = [10, 100, 1000]
MAX_GAP_KJ = 200


def energy_gap(energy: Column, fat: Column, carbohydrates: Column, proteins: Column) -> Column:
    """How far the stated energy is from what the nutrients give, in kJ."""
    return F.abs(energy - (37 * fat + 17 * (carbohydrates + proteins)))


def find_slips(products: DataFrame) -> DataFrame:
    """`products` plus `sound` and `repair` (gap, place of the column in CHECKED, divisor).

    `sound` is NULL for products that lack one of the checked values; `repair` is NULL unless dividing one
    value leaves a small gap. The smallest gap wins, then the first column, then the smallest divisor.
    """
    own = [F.col(c) for c in CHECKED]
    complete = reduce(lambda a, b: a & b, [F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in own])
    tries = [
        F.struct(
            energy_gap(*[c / d if j == i else c for j, c in enumerate(own)]).alias("gap"),
            F.lit(i).alias("place"),
            F.lit(d).alias("divisor"),
        )
        for i in range(len(own))
        for d in DIVISORS
    ]
    best = F.array_min(F.array(*tries))
    judged = products.withColumn("sound", F.when(complete, energy_gap(*own) <= MAX_GAP_KJ))
    return judged.withColumn("repair", F.when(~F.col("sound") & (best["gap"] <= MAX_GAP_KJ), best))


def apply_repairs(judged: DataFrame) -> DataFrame:
    """The products of `find_slips` with repaired values and without its two columns."""
    mended = {
        c: F.when(F.col("repair.place") == i, F.col(c) / F.col("repair.divisor")).otherwise(F.col(c))
        for i, c in enumerate(CHECKED)
    }
    return judged.withColumns(mended).drop("sound", "repair")


def repair_report(judged: DataFrame) -> DataFrame:
    """One row per product that is not sound: its repaired column with both values, or NULLs."""
    old = F.get(F.array(*CHECKED), F.col("repair.place"))
    return judged.where("not sound").select(
        "code",
        F.get(F.array(*map(F.lit, CHECKED)), F.col("repair.place")).alias("column_name"),
        old.alias("old_value"),
        (old / F.col("repair.divisor")).alias("new_value"),
    )


def repair_decimal_slips(dump: DataFrame, folder: str) -> DataFrame:
    """Write the latest versions with repaired values to `folder`/products and those that stay
    contradictory to `folder`/review; returns the report."""
    judged = materialize(find_slips(latest_versions(dump)), f"{folder}/judged")
    apply_repairs(judged).write.parquet(f"{folder}/products")
    judged.where("not sound and repair is null").drop("sound", "repair").write.parquet(f"{folder}/review")
    return repair_report(judged)


def repair_decimal_slips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_decimal_slips(read_table(spark, data_dir, "product_dump"), run_folder(spark, "decimal_slips"))


REPAIR_DECIMAL_SLIPS_SQL = f"""
WITH latest AS ({DUMP_LATEST_VERSIONS_SQL}),
product AS (
  SELECT code, [energy_100g, fat_100g, carbohydrates_100g, proteins_100g] AS v FROM latest
  WHERE isfinite(energy_100g) AND isfinite(fat_100g) AND isfinite(carbohydrates_100g) AND isfinite(proteins_100g)
    AND abs(energy_100g - (37 * fat_100g + 17 * (carbohydrates_100g + proteins_100g))) > {MAX_GAP_KJ}),
tried AS (
  SELECT code, v, i, d, [CASE WHEN i = j THEN v[j] / d ELSE v[j] END FOR j IN [1, 2, 3, 4]] AS w
  FROM product CROSS JOIN (VALUES (1), (2), (3), (4)) AS places(i) CROSS JOIN (VALUES (10), (100), (1000)) AS divisors(d)),
ranked AS (
  SELECT *, abs(w[1] - (37 * w[2] + 17 * (w[3] + w[4]))) AS gap,
    row_number() OVER (PARTITION BY code ORDER BY abs(w[1] - (37 * w[2] + 17 * (w[3] + w[4]))), i, d) AS place
  FROM tried)
SELECT code,
  CASE WHEN gap <= {MAX_GAP_KJ} THEN ['energy_100g', 'fat_100g', 'carbohydrates_100g', 'proteins_100g'][i] END AS column_name,
  CASE WHEN gap <= {MAX_GAP_KJ} THEN v[i] END AS old_value,
  CASE WHEN gap <= {MAX_GAP_KJ} THEN w[i] END AS new_value
FROM ranked WHERE place = 1
"""
