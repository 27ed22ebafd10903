"""The product mart: raw keyed rows turned into complete numeric feature rows.

Order of steps (it changes the result): fill values are taken over all raw rows
before any change; NULL location becomes the most frequent location and NULL
packaging the first comma token of the most frequent packaging; the location is
split into two decimals; rows with NULL or NaN anywhere are dropped; packaging
is lower-cased and coded by frequency over the kept rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import lowercase, parse_decimal, split_item
from martkit.operators.encoding import apply_dictionary, frequency_dictionary
from martkit.operators.features import center_features, feature_array, feature_statistics, standardize_features
from martkit.operators.frequency import drop_incomplete, fill_nulls, mode_values
from martkit.plans.stages import export_csv, materialize
from martkit.schemas import MART_FEATURES
from martkit.session import run_folder
from martkit.sources.files import read_table

GEO = "first_packaging_code_geo"
PACKAGING = "packaging"

MART_COLUMNS = ["id", "fat_g", "carbohydrates_g", "proteins_g", "nutrition_score", "fp_lan", "fp_lon"]


@dataclass
class MartFill:
    """Fill values of a mart build: the location mode and the packaging mode's first token."""

    geo: str | None
    packaging: str | None


def mart_fill_values(raw: DataFrame, rule: str = "mode") -> MartFill:
    """Fill values over all raw rows; ``rule='rank2'`` takes the literal second-largest group instead."""
    values = mode_values(raw, [GEO, PACKAGING], rule)
    pack = values[PACKAGING]
    return MartFill(geo=values[GEO], packaging=None if pack is None else pack.split(",")[0])


def parse_location(df: DataFrame, geo: str = GEO, lat: str = "fp_lan", lon: str = "fp_lon") -> DataFrame:
    """Latitude and longitude from the first two comma elements of ``geo``; no range check."""
    return df.withColumns({lat: parse_decimal(split_item(geo, 0)), lon: parse_decimal(split_item(geo, 1))})


def filled_mart_rows(raw: DataFrame, fill: MartFill) -> DataFrame:
    """Raw rows after filling and parsing, before the row drop: mart columns plus packaging text."""
    filled = fill_nulls(raw, {GEO: fill.geo, PACKAGING: fill.packaging})
    parsed = parse_location(filled)
    return parsed.select(
        "id",
        F.col("fat_100g").alias("fat_g"),
        F.col("carbohydrates_100g").alias("carbohydrates_g"),
        F.col("proteins_100g").alias("proteins_g"),
        F.col("nutrition_score_fr_100g").alias("nutrition_score"),
        "fp_lan",
        "fp_lon",
        PACKAGING,
    )


def kept_mart_rows(raw: DataFrame, fill: MartFill) -> DataFrame:
    """Complete rows with lower-cased packaging text, ready for coding."""
    complete = drop_incomplete(filled_mart_rows(raw, fill))
    return complete.withColumn(PACKAGING, lowercase(PACKAGING))


@dataclass
class Mart:
    rows: DataFrame
    """Mart rows: id, four nutrients, fp_lan, fp_lon, packaging_label."""
    labelled: DataFrame
    """Mart rows with the packaging text each label was coded from."""
    dictionary: DataFrame
    """``(packaging, row_count, packaging_label)`` over kept rows."""
    fill: MartFill


def build_mart(raw: DataFrame, rule: str = "mode") -> Mart:
    fill = mart_fill_values(raw, rule)
    kept = kept_mart_rows(raw, fill)
    dictionary = frequency_dictionary(kept, PACKAGING, code="packaging_label")
    labelled = apply_dictionary(kept, dictionary, PACKAGING, "packaging_label")
    rows = labelled.select(*MART_COLUMNS, "packaging_label")
    return Mart(rows=rows, labelled=labelled, dictionary=dictionary, fill=fill)


def load_mart(spark: SparkSession, data_dir: str) -> Mart:
    return build_mart(read_table(spark, data_dir, "raw_products"))


def build_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of ``raw_products``, staged once as Parquet and exported as headed CSV."""
    run = run_folder(spark, "build_mart")
    mart = materialize(load_mart(spark, data_dir).rows, f"{run}/mart")
    export_csv(mart, f"{run}/mart_csv", "mart")
    return mart


def mart_loss_report(raw: DataFrame, rule: str = "mode") -> DataFrame:
    """Rows the mart drops, per column that is NULL or NaN there, plus ``any`` for the total."""
    rows = filled_mart_rows(raw, mart_fill_values(raw, rule))
    cols = MART_COLUMNS + [PACKAGING]

    def bad(c: str):
        col = F.col(c)
        dtype = rows.schema[c].dataType.typeName()
        return (col.isNull() | F.isnan(col)) if dtype in ("float", "double") else col.isNull()

    aggs = [F.count_if(bad(c)).alias(c) for c in cols]
    any_bad = None
    for c in cols:
        any_bad = bad(c) if any_bad is None else (any_bad | bad(c))
    wide = rows.agg(*aggs, F.count_if(any_bad).alias("any"))
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("dropped_rows")) for c in cols + ["any"]]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def mart_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_loss_report(read_table(spark, data_dir, "raw_products"))


def packaging_score_summary(mart: Mart) -> DataFrame:
    """Per packaging label: its text, product count and mean score and nutrients."""
    return mart.labelled.groupBy("packaging_label", PACKAGING).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.col("nutrition_score").cast("double")).alias("avg_nutrition_score"),
        F.avg(F.col("fat_g").cast("double")).alias("avg_fat"),
        F.avg(F.col("carbohydrates_g").cast("double")).alias("avg_carbohydrates"),
        F.avg(F.col("proteins_g").cast("double")).alias("avg_proteins"),
    )


def packaging_score_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return packaging_score_summary(load_mart(spark, data_dir))


def packaging_frequency_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased packaging texts of the raw table coded by frequency, most common first."""
    raw = read_table(spark, data_dir, "raw_products")
    lowered = raw.select(lowercase(PACKAGING).alias(PACKAGING))
    return frequency_dictionary(lowered, PACKAGING, code="packaging_label")


def mart_feature_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_statistics(load_mart(spark, data_dir).rows, MART_FEATURES)


def assemble_mart_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart row's seven features as one array of doubles."""
    mart = load_mart(spark, data_dir).rows
    return mart.select("id", feature_array(MART_FEATURES).alias("features"))


def center_mart_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = load_mart(spark, data_dir).rows
    return center_features(mart, MART_FEATURES, out="centred").select("id", "centred")


def standardize_mart_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = load_mart(spark, data_dir).rows
    return standardize_features(mart, MART_FEATURES, out="scaled").select("id", "scaled")


# Reference SQL (DuckDB dialect) for the mart over a view ``raw_products``, as composable CTEs.
_MART_FILLED_CTES = r"""
modes AS (
  SELECT (SELECT packaging FROM raw_products WHERE packaging IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pack,
         (SELECT first_packaging_code_geo FROM raw_products WHERE first_packaging_code_geo IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS geo),
parts AS (
  SELECT r.*,
         trim(split_part(coalesce(first_packaging_code_geo, geo), ',', 1)) AS lat_text,
         trim(split_part(coalesce(first_packaging_code_geo, geo), ',', 2)) AS lon_text,
         coalesce(packaging, split_part(pack, ',', 1)) AS pack_filled
  FROM raw_products r, modes),
filled AS (
  SELECT id, fat_100g AS fat_g, carbohydrates_100g AS carbohydrates_g,
         proteins_100g AS proteins_g, nutrition_score_fr_100g AS nutrition_score,
         CASE WHEN regexp_full_match(lat_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(lat_text AS DOUBLE) END AS fp_lan,
         CASE WHEN regexp_full_match(lon_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(lon_text AS DOUBLE) END AS fp_lon,
         pack_filled
  FROM parts)"""

_MART_KEPT_CTES = _MART_FILLED_CTES + r""",
kept AS (
  SELECT id, fat_g, carbohydrates_g, proteins_g, nutrition_score, fp_lan, fp_lon,
         lower(pack_filled) AS category
  FROM filled
  WHERE id IS NOT NULL AND pack_filled IS NOT NULL
    AND fat_g IS NOT NULL AND NOT isnan(fat_g)
    AND carbohydrates_g IS NOT NULL AND NOT isnan(carbohydrates_g)
    AND proteins_g IS NOT NULL AND NOT isnan(proteins_g)
    AND nutrition_score IS NOT NULL AND NOT isnan(nutrition_score)
    AND fp_lan IS NOT NULL AND NOT isnan(fp_lan)
    AND fp_lon IS NOT NULL AND NOT isnan(fp_lon)),
codes AS (
  SELECT category,
         CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INT) AS packaging_label
  FROM kept GROUP BY category)"""

BUILD_MART_SQL = (
    "WITH"
    + _MART_KEPT_CTES
    + """
SELECT id, fat_g, carbohydrates_g, proteins_g, nutrition_score, fp_lan, fp_lon, packaging_label
FROM kept JOIN codes USING (category)
"""
)

MART_LOSS_REPORT_SQL = (
    "WITH"
    + _MART_FILLED_CTES
    + r""",
flags AS (
  SELECT id IS NULL AS id, fat_g IS NULL OR isnan(fat_g) AS fat_g,
         carbohydrates_g IS NULL OR isnan(carbohydrates_g) AS carbohydrates_g,
         proteins_g IS NULL OR isnan(proteins_g) AS proteins_g,
         nutrition_score IS NULL OR isnan(nutrition_score) AS nutrition_score,
         fp_lan IS NULL OR isnan(fp_lan) AS fp_lan, fp_lon IS NULL OR isnan(fp_lon) AS fp_lon,
         pack_filled IS NULL AS packaging
  FROM filled)
SELECT 'id' AS column_name, count(*) FILTER (WHERE id) AS dropped_rows FROM flags
UNION ALL SELECT 'fat_g', count(*) FILTER (WHERE fat_g) FROM flags
UNION ALL SELECT 'carbohydrates_g', count(*) FILTER (WHERE carbohydrates_g) FROM flags
UNION ALL SELECT 'proteins_g', count(*) FILTER (WHERE proteins_g) FROM flags
UNION ALL SELECT 'nutrition_score', count(*) FILTER (WHERE nutrition_score) FROM flags
UNION ALL SELECT 'fp_lan', count(*) FILTER (WHERE fp_lan) FROM flags
UNION ALL SELECT 'fp_lon', count(*) FILTER (WHERE fp_lon) FROM flags
UNION ALL SELECT 'packaging', count(*) FILTER (WHERE packaging) FROM flags
UNION ALL SELECT 'any', count(*) FILTER (WHERE id OR fat_g OR carbohydrates_g OR proteins_g OR nutrition_score
                                         OR fp_lan OR fp_lon OR packaging) FROM flags
"""
)

PACKAGING_SCORE_SUMMARY_SQL = (
    "WITH"
    + _MART_KEPT_CTES
    + """
SELECT packaging_label, category AS packaging, count(*) AS products,
       avg(CAST(nutrition_score AS DOUBLE)) AS avg_nutrition_score, avg(CAST(fat_g AS DOUBLE)) AS avg_fat,
       avg(CAST(carbohydrates_g AS DOUBLE)) AS avg_carbohydrates, avg(CAST(proteins_g AS DOUBLE)) AS avg_proteins
FROM kept JOIN codes USING (category) GROUP BY 1, 2
"""
)

PACKAGING_FREQUENCY_CODES_SQL = """
SELECT lower(packaging) AS packaging, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, lower(packaging)) - 1 AS INT) AS packaging_label
FROM raw_products WHERE packaging IS NOT NULL GROUP BY 1
"""

_FEATURE_LIST = ", ".join(f"CAST({c} AS DOUBLE)" for c in MART_FEATURES)

MART_FEATURE_STATISTICS_SQL = (
    f"WITH mart AS ({BUILD_MART_SQL}),\nlong_form AS (\n"
    + "\n  UNION ALL\n".join(f"  SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM mart" for c in MART_FEATURES)
    + """)
SELECT feature, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value,
       var_pop(x) * count(x) AS total_ss
FROM long_form GROUP BY feature
"""
)

ASSEMBLE_MART_FEATURES_SQL = f"WITH mart AS ({BUILD_MART_SQL})\nSELECT id, [{_FEATURE_LIST}] AS features FROM mart"

CENTER_MART_FEATURES_SQL = (
    f"WITH mart AS ({BUILD_MART_SQL})\nSELECT id, ["
    + ", ".join(f"CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()" for c in MART_FEATURES)
    + "] AS centred FROM mart"
)

STANDARDIZE_MART_FEATURES_SQL = (
    f"WITH mart AS ({BUILD_MART_SQL})\nSELECT id, ["
    + ", ".join(
        f"CASE WHEN coalesce(stddev_samp(CAST({c} AS DOUBLE)) OVER (), 0) = 0 THEN 0.0 "
        f"ELSE (CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()) / stddev_samp(CAST({c} AS DOUBLE)) OVER () END"
        for c in MART_FEATURES
    )
    + "] AS scaled FROM mart"
)


def packaging_code_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published packaging codes against the codes a fresh mart gives the same products.

    Frequency codes shift whenever packaging counts change, so labels published
    from an older mart may no longer mean the same packaging. One row per pair
    of published and fresh code, over products in both, with their count.
    """
    fresh = load_mart(spark, data_dir).rows.select("id", F.col("packaging_label").alias("new_label"))
    published = read_table(spark, data_dir, "published_predictions").where(F.col("packaging_label").isNotNull())
    pairs = published.select("id", F.col("packaging_label").alias("old_label")).join(fresh, "id")
    return pairs.groupBy("old_label", "new_label").agg(F.count(F.lit(1)).alias("products"))


PACKAGING_CODE_DRIFT_SQL = (
    "WITH"
    + _MART_KEPT_CTES
    + """,
fresh AS (SELECT id, packaging_label AS new_label FROM kept JOIN codes USING (category))
SELECT p.packaging_label AS old_label, f.new_label, count(*) AS products
FROM published_predictions p JOIN fresh f USING (id)
WHERE p.packaging_label IS NOT NULL
GROUP BY 1, 2
"""
)
