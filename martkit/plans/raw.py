"""Jobs over the keyed raw product table: profiling, filling, parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import DECIMAL_PATTERN, parse_decimal, round_half_even, split_item, split_once
from martkit.operators.frequency import (
    column_modes,
    drop_incomplete,
    impute_modes,
    nth_frequent,
    preview,
    value_counts,
)
from martkit.schemas import RAW_KEY, RAW_PRODUCTS
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable

GEO = "first_packaging_code_geo"
PACKAGING = "packaging"
FILLED = [PACKAGING, GEO]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_products")


def _ratio(df: DataFrame, count_col: str, out: str) -> Column:
    """``count_col`` over the sum of ``count_col``, as a scalar subquery rather than a global window."""
    total = df.select(F.sum(count_col)).scalar()
    return (F.col(count_col) / total).alias(out)


def impute_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL location becomes the most frequent location; NULL packaging the first token of its mode."""
    raw = _raw(spark, data_dir)
    filled, _ = impute_modes(raw, FILLED, first_token_of=[PACKAGING])
    return filled.select(*RAW_PRODUCTS.fieldNames())


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_raw(spark, data_dir))


def column_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_modes(_raw(spark, data_dir), FILLED)


def fill_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_raw(spark, data_dir), FILLED, include_null=True)


def second_frequent_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nth_frequent(_raw(spark, data_dir), FILLED, rank=2)


def preview_first_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(_raw(spark, data_dir), RAW_KEY, 20)


def parse_packager_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude from the first two comma elements; absent or unreadable gives NULL."""
    raw = _raw(spark, data_dir)
    return raw.select(
        "id",
        GEO,
        parse_decimal(split_item(GEO, 0)).alias("fp_lan"),
        parse_decimal(split_item(GEO, 1)).alias("fp_lon"),
    )


def notebook_coordinates(df: DataFrame, geo: str = GEO) -> tuple[Column, Column]:
    """Split once at the first comma, read each side as a decimal and round half to even at 2 places."""
    lat, lon = split_once(geo)
    return round_half_even(parse_decimal(lat), 2), round_half_even(parse_decimal(lon), 2)


def notebook_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    lat, lon = notebook_coordinates(raw)
    return raw.select("id", GEO, lat.alias("fp_lat"), lon.alias("fp_lon"))


def geo_class(geo: str = GEO) -> Column:
    """The first matching class of a location text, from missing through valid."""
    g = F.col(geo)
    parts = F.split(g, ",")
    commas = F.size(parts) - 1
    trimmed = F.trim(g)
    lat_text, lon_text = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    lat, lon = lat_text.try_cast("double"), lon_text.try_cast("double")
    both_numbers = lat_text.rlike(DECIMAL_PATTERN) & lon_text.rlike(DECIMAL_PATTERN)
    return (
        F.when(g.isNull(), "missing")
        .when(g.rlike(r"^\s*$"), "blank")
        .when(commas >= 2, "extra_parts")
        .when((commas == 0) & trimmed.rlike(DECIMAL_PATTERN), "lat_only")
        .when((commas == 0) | ~both_numbers, "unparseable")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .otherwise("valid")
    )


def coordinate_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    counts = raw.groupBy(geo_class().alias("geo_class")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("geo_class", "row_count", _ratio(counts, "row_count", "share"))


# Physical ranges a raw row must respect; nutrients are grams per 100 g.
NUTRIENT_RANGE = (0.0, 100.0)
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
NUTRIENT_RULES = ["fat_100g", "carbohydrates_100g", "proteins_100g"]


def failed_rules(geo: str = GEO) -> Column:
    """Array of the rules a row breaks: nutrient column names and ``coordinates``."""
    lo, hi = NUTRIENT_RANGE
    checks = []
    for c in NUTRIENT_RULES:
        x = F.col(c)
        fails = x.isNotNull() & (F.isnan(x) | (x < lo) | (x > hi))
        checks.append(F.when(fails, F.lit(c)))
    parts = F.split(F.col(geo), ",")
    lat_text, lon_text = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    two_numbers = (F.size(parts) == 2) & lat_text.rlike(DECIMAL_PATTERN) & lon_text.rlike(DECIMAL_PATTERN)
    lat, lon = lat_text.try_cast("double"), lon_text.try_cast("double")
    out_of_range = (
        (lat < LATITUDE_RANGE[0]) | (lat > LATITUDE_RANGE[1]) | (lon < LONGITUDE_RANGE[0]) | (lon > LONGITUDE_RANGE[1])
    )
    checks.append(F.when(F.coalesce(two_numbers, F.lit(False)) & out_of_range, F.lit("coordinates")))
    return F.array_compact(F.array(*checks))


def quarantine_invalid_products(raw: DataFrame, folder: str) -> tuple[KeyedTable, DataFrame]:
    """Split raw rows into a clean table and a quarantine of failing rows with their rules.

    One pass: rows are tagged with their failed rules and written once,
    partitioned by status, so both outputs come from a single scan and write.
    Returns the clean table and the quarantine rows ``(id, rule)``.
    """
    tagged = raw.withColumn("rules", failed_rules()).withColumn(
        "status", F.when(F.size("rules") == 0, "valid").otherwise("quarantine")
    )
    tagged.write.mode("errorifexists").partitionBy("status").parquet(f"{folder}/checked")
    spark = raw.sparkSession
    checked = spark.read.parquet(f"{folder}/checked")
    clean = KeyedTable(spark, f"{folder}/clean_products", RAW_PRODUCTS, RAW_KEY)
    clean.overwrite(checked.where(F.col("status") == "valid").select(*RAW_PRODUCTS.fieldNames()))
    quarantined = checked.where(F.col("status") == "quarantine")
    quarantined.select(*RAW_PRODUCTS.fieldNames(), "rules").write.parquet(f"{folder}/quarantine")
    rules = spark.read.parquet(f"{folder}/quarantine").select("id", F.explode("rules").alias("rule"))
    return clean, rules


def quarantine_invalid_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rules = quarantine_invalid_products(_raw(spark, data_dir), run_folder(spark, "quarantine"))
    return rules


def csv_stage_roundtrip(raw: DataFrame, folder: str, parts: int | None = None) -> DataFrame:
    """Write rows as a folder of headed CSV parts and read every part back with the raw types."""
    from martkit.sources.files import csv_sink, dataset_scan

    path = csv_sink(raw.select(*RAW_PRODUCTS.fieldNames()), f"{folder}/raw_csv", parts=parts)
    return dataset_scan(raw.sparkSession, path, RAW_PRODUCTS)


def csv_stage_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = max(2, spark.sparkContext.defaultParallelism)
    return csv_stage_roundtrip(_raw(spark, data_dir), run_folder(spark, "csv_stage"), parts=parts)


# Reference SQL (DuckDB dialect) over views named like the input tables.
_MODES_CTE = """
modes AS (
  SELECT (SELECT packaging FROM raw_products WHERE packaging IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pack,
         (SELECT first_packaging_code_geo FROM raw_products WHERE first_packaging_code_geo IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS geo)"""

IMPUTE_MODES_SQL = f"""
WITH {_MODES_CTE}
SELECT id, carbohydrates_100g, fat_100g, coalesce(first_packaging_code_geo, geo) AS first_packaging_code_geo,
       nutrition_score_fr_100g, coalesce(packaging, split_part(pack, ',', 1)) AS packaging, proteins_100g
FROM raw_products, modes
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM raw_products
WHERE id IS NOT NULL AND first_packaging_code_geo IS NOT NULL AND packaging IS NOT NULL
  AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)
  AND fat_100g IS NOT NULL AND NOT isnan(fat_100g)
  AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g)
  AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)
"""

_STACKED_CTE = """
stacked AS (
  SELECT 'packaging' AS column_name, packaging AS value FROM raw_products
  UNION ALL
  SELECT 'first_packaging_code_geo', first_packaging_code_geo FROM raw_products)"""

COLUMN_MODES_SQL = f"""
WITH {_STACKED_CTE},
counted AS (SELECT column_name, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counted)
SELECT names.column_name, ranked.value AS mode_value, coalesce(ranked.n, 0) AS mode_count
FROM (VALUES ('packaging'), ('first_packaging_code_geo')) AS names(column_name)
LEFT JOIN ranked ON ranked.column_name = names.column_name AND ranked.rk = 1
"""

FILL_VALUE_COUNTS_SQL = f"""
WITH {_STACKED_CTE}
SELECT column_name, value, count(*) AS row_count FROM stacked GROUP BY 1, 2
"""

SECOND_FREQUENT_VALUES_SQL = f"""
WITH {_STACKED_CTE},
counted AS (SELECT column_name, value, count(*) AS row_count FROM stacked GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name
                                        ORDER BY row_count DESC, value IS NOT NULL, value) AS rk FROM counted)
SELECT column_name, value, row_count FROM ranked WHERE rk = 2
"""

PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM raw_products ORDER BY id LIMIT 20"

_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"

PARSE_PACKAGER_COORDINATES_SQL = f"""
WITH p AS (SELECT id, first_packaging_code_geo,
                  trim(split_part(first_packaging_code_geo, ',', 1)) AS a,
                  trim(split_part(first_packaging_code_geo, ',', 2)) AS b
           FROM raw_products)
SELECT id, first_packaging_code_geo,
       CASE WHEN regexp_full_match(a, {_DECIMAL}) THEN CAST(a AS DOUBLE) END AS fp_lan,
       CASE WHEN regexp_full_match(b, {_DECIMAL}) THEN CAST(b AS DOUBLE) END AS fp_lon
FROM p
"""

NOTEBOOK_COORDINATES_SQL = f"""
WITH p AS (
  SELECT id, first_packaging_code_geo AS g, instr(first_packaging_code_geo, ',') AS pos FROM raw_products),
t AS (
  SELECT id, g,
         trim(CASE WHEN pos > 0 THEN substring(g, 1, pos - 1) ELSE g END) AS a,
         trim(CASE WHEN pos > 0 THEN substring(g, pos + 1) END) AS b
  FROM p)
SELECT id, g AS first_packaging_code_geo,
       round_even(CASE WHEN regexp_full_match(a, {_DECIMAL}) THEN CAST(a AS DOUBLE) END * 100, 0) / 100 AS fp_lat,
       round_even(CASE WHEN regexp_full_match(b, {_DECIMAL}) THEN CAST(b AS DOUBLE) END * 100, 0) / 100 AS fp_lon
FROM t
"""

COORDINATE_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT first_packaging_code_geo AS g,
         length(first_packaging_code_geo) - length(replace(first_packaging_code_geo, ',', '')) AS commas,
         trim(split_part(first_packaging_code_geo, ',', 1)) AS a,
         trim(split_part(first_packaging_code_geo, ',', 2)) AS b
  FROM raw_products),
c AS (
  SELECT CASE
    WHEN g IS NULL THEN 'missing'
    WHEN regexp_full_match(g, '\\s*') THEN 'blank'
    WHEN commas >= 2 THEN 'extra_parts'
    WHEN commas = 0 AND regexp_full_match(trim(g), {_DECIMAL}) THEN 'lat_only'
    WHEN commas = 0 OR NOT regexp_full_match(a, {_DECIMAL}) OR NOT regexp_full_match(b, {_DECIMAL}) THEN 'unparseable'
    WHEN CAST(a AS DOUBLE) NOT BETWEEN -90 AND 90 OR CAST(b AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'out_of_range'
    ELSE 'valid' END AS geo_class
  FROM p)
SELECT geo_class, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY 1
"""

QUARANTINE_INVALID_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT *, trim(split_part(first_packaging_code_geo, ',', 1)) AS a,
         trim(split_part(first_packaging_code_geo, ',', 2)) AS b,
         length(first_packaging_code_geo) - length(replace(first_packaging_code_geo, ',', '')) AS commas
  FROM raw_products)
SELECT id, 'fat_100g' AS rule FROM p WHERE fat_100g IS NOT NULL AND (isnan(fat_100g) OR fat_100g < 0 OR fat_100g > 100)
UNION ALL
SELECT id, 'carbohydrates_100g' FROM p WHERE carbohydrates_100g IS NOT NULL
  AND (isnan(carbohydrates_100g) OR carbohydrates_100g < 0 OR carbohydrates_100g > 100)
UNION ALL
SELECT id, 'proteins_100g' FROM p WHERE proteins_100g IS NOT NULL
  AND (isnan(proteins_100g) OR proteins_100g < 0 OR proteins_100g > 100)
UNION ALL
SELECT id, 'coordinates' FROM p
WHERE commas = 1 AND regexp_full_match(a, {_DECIMAL}) AND regexp_full_match(b, {_DECIMAL})
  AND (CAST(a AS DOUBLE) NOT BETWEEN -90 AND 90 OR CAST(b AS DOUBLE) NOT BETWEEN -180 AND 180)
"""

CSV_STAGE_ROUNDTRIP_SQL = "SELECT * FROM raw_products"


def location_cell_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per packager-location cell: coordinates rounded to two decimals as the notebook does.

    Rows whose location does not give both numbers are left out. A cell is about
    a kilometre across, which is the resolution a map of packagers uses.
    """
    raw = _raw(spark, data_dir)
    lat, lon = notebook_coordinates(raw)
    cells = raw.select(lat.alias("fp_lat"), lon.alias("fp_lon")).where(
        F.col("fp_lat").isNotNull() & F.col("fp_lon").isNotNull()
    )
    return cells.groupBy("fp_lat", "fp_lon").agg(F.count(F.lit(1)).alias("products"))


LOCATION_CELL_COUNTS_SQL = (
    "WITH cells AS ("
    + NOTEBOOK_COORDINATES_SQL
    + ")\nSELECT fp_lat, fp_lon, count(*) AS products FROM cells\n"
    + "WHERE fp_lat IS NOT NULL AND fp_lon IS NOT NULL GROUP BY 1, 2\n"
)
