"""Jobs over the wide product dump: versions, profiles, numbering and the notebook-style clean.

The dump is the largest table. Per-code reductions are aggregates (``max`` over a
struct led by the edit time) so partial aggregation absorbs codes with many
versions; no job sorts or windows the whole dump in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import is_blank, lowercase, nfc, parse_decimal, round_half_even, split_once
from martkit.operators.columns import dense_row_index, surrogate_id
from martkit.operators.encoding import alphabetical_dictionary, apply_dictionary
from martkit.operators.frequency import drop_incomplete, fill_nulls, mode_values
from martkit.plans.stages import materialize
from martkit.schemas import DUMP_USED, PRODUCT_DUMP
from martkit.session import run_folder
from martkit.sources.files import csv_sink_indexed, read_table, tsv_scan, tsv_sink

log = logging.getLogger("martkit")

GEO = "first_packaging_code_geo"
DUMP_ORDER = ["code", "last_modified_t", "created_t"]


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_dump")


def latest_versions(dump: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per code: the largest ``last_modified_t``, then the largest ``created_t``.

    Rows still tied compare on their remaining columns, so the pick is deterministic. Name the
    ``columns`` that are needed: the whole row is one aggregated value, from which Spark can't prune.
    """
    others = [c for c in columns or dump.columns if c not in ("code", "last_modified_t", "created_t")]
    row = F.struct("last_modified_t", "created_t", *others)
    best = dump.groupBy("code").agg(F.max(row).alias("_r"))
    return best.select("code", *[F.col(f"_r.{c}").alias(c) for c in others], "_r.created_t", "_r.last_modified_t")


def dump_latest_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(_dump(spark, data_dir)).select(*PRODUCT_DUMP.fieldNames())


def _avg_present(c: str) -> Column:
    x = F.col(c)
    return F.avg(F.when(~F.isnan(x), x))


def category_nutrient_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nutrients = ["fat_100g", "carbohydrates_100g", "proteins_100g", "nutrition_score_fr_100g"]
    latest = latest_versions(_dump(spark, data_dir), ["main_category", *nutrients])
    return latest.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("products"),
        _avg_present("fat_100g").alias("avg_fat"),
        _avg_present("carbohydrates_100g").alias("avg_carbohydrates"),
        _avg_present("proteins_100g").alias("avg_proteins"),
        _avg_present("nutrition_score_fr_100g").alias("avg_nutrition_score"),
    )


def packager_location_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(_dump(spark, data_dir), [GEO, "emb_codes"])
    return latest.groupBy(GEO).agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("emb_codes").alias("packager_codes")
    )


def packaging_material_counts(products: DataFrame) -> DataFrame:
    """``(material, products)``: comma pieces trimmed, lower-cased and NFC-composed, empties dropped.

    A product has one packaging text, so products are counted per text first; each distinct text is
    then split and normalised once (in Python, as Spark has no NFC) and passes its count on.
    """
    texts = products.where(F.col("packaging").isNotNull()).groupBy("packaging").agg(F.count(F.lit(1)).alias("n"))
    pieces = texts.select("packaging", "n", F.explode(F.split("packaging", ",")).alias("piece"))
    material = nfc(lowercase(F.regexp_replace("piece", r"^\s+|\s+$", "")))
    pairs = pieces.select("packaging", "n", material.alias("material")).where(F.length("material") > 0).distinct()
    return pairs.groupBy("material").agg(F.sum("n").alias("products"))


def packaging_material_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return packaging_material_counts(latest_versions(_dump(spark, data_dir), ["packaging"]))


def duplicate_codes_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes found more than once, with their row and distinct-version counts and edit range."""
    dump = _dump(spark, data_dir)
    versions = dump.groupBy(*dump.columns).agg(F.count(F.lit(1)).alias("_n"))
    report = versions.groupBy("code").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("last_modified_t").alias("first_modified"),
        F.max("last_modified_t").alias("last_modified"),
    )
    return report.where(F.col("rows") > 1)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (floating columns) and blank strings, in one aggregation pass."""
    aggs, rows = [F.count(F.lit(1)).alias("_rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}") if floating else F.lit(0).cast("long").alias(f"x{i}"))
        text = isinstance(field.dataType, T.StringType)
        aggs.append(F.count_if(is_blank(c)).alias(f"b{i}") if text else F.lit(0).cast("long").alias(f"b{i}"))
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"x{i}").alias("nans"),
                F.col(f"b{i}").alias("blanks"),
            )
        )
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dump_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_dump(spark, data_dir))


def dense_row_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed = dense_row_index(_dump(spark, data_dir).select(*DUMP_ORDER), DUMP_ORDER, out="row_index")
    return indexed.select("row_index", "code", "last_modified_t")


def surrogate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_id(_dump(spark, data_dir).select("code", "last_modified_t"), out="surrogate_id")


def packaging_alphabetical_codes(df: DataFrame) -> DataFrame:
    """Lower-cased packaging texts coded in code-point order, plus a NULL row coded -1 when present."""
    lowered = df.select(lowercase("packaging").alias("packaging"))
    coded = alphabetical_dictionary(lowered, "packaging", code="packaging_code")
    missing = lowered.where(F.col("packaging").isNull()).agg(F.count(F.lit(1)).alias("row_count"))
    missing = missing.where(F.col("row_count") > 0).select(
        F.lit(None).cast("string").alias("packaging"), "row_count", F.lit(-1).alias("packaging_code")
    )
    return coded.select("packaging", "packaging_code", "row_count").unionByName(missing)


def packaging_alphabetical_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return packaging_alphabetical_codes(_dump(spark, data_dir))


def hash_uniform(seed: int, *cols: str) -> Column:
    """A deterministic value in [0, 1) per key, independent of partitioning and reruns."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, fraction: float, seed: int, key: str = "code") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its key.

    The decision ignores the stratum, so every stratum (category) is sampled at
    the same rate with no per-stratum table or shuffle.
    """
    return df.where(hash_uniform(seed, key) < fraction)


def stratified_product_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(_dump(spark, data_dir)).select(*PRODUCT_DUMP.fieldNames())
    return stratified_sample(latest, 0.01, seed=20240601)


@dataclass
class CleanDump:
    positioned: DataFrame
    """Filled, complete rows with their positions among all dump rows (``position``, with gaps)."""
    rows: DataFrame
    """Final rows: ``_c0, packaging, nutrition_score, fat_g, carbohydrates_g, proteins_g, fp_lat, fp_lon``."""
    fill: dict


def clean_dump(dump: DataFrame) -> CleanDump:
    """The notebook's cleaning of the whole dump, as distributed steps.

    Modes are taken over every dump row (whole text); NULL packaging and location
    take them; rows with NULL or NaN in any kept column go; kept rows are
    renumbered in dump order (code, last edit, creation); the location splits
    once and rounds to two decimals half to even (unreadable gives NULL, the row
    stays); the score truncates toward zero; packaging is coded alphabetically.
    """
    kept_cols = DUMP_USED.fieldNames()
    used = dump.select(*DUMP_ORDER, *kept_cols)
    fill = mode_values(used, ["packaging", GEO])
    positioned = dense_row_index(used, DUMP_ORDER, out="position")
    complete = drop_incomplete(fill_nulls(positioned, fill), subset=kept_cols)
    renamed = complete.select(
        "position",
        *DUMP_ORDER,
        "product_name",
        "packaging",
        "main_category",
        F.col("nutrition_score_fr_100g").alias("nutrition_score"),
        F.col("fat_100g").alias("fat_g"),
        F.col("carbohydrates_100g").alias("carbohydrates_g"),
        F.col("proteins_100g").alias("proteins_g"),
        GEO,
    )
    numbered = dense_row_index(renamed, ["position"], out="_c0")
    lat, lon = split_once(GEO)
    shaped = numbered.select(
        "_c0",
        lowercase("packaging").alias("packaging_text"),
        F.col("nutrition_score").cast("int").alias("nutrition_score"),
        "fat_g",
        "carbohydrates_g",
        "proteins_g",
        round_half_even(parse_decimal(lat), 2).alias("fp_lat"),
        round_half_even(parse_decimal(lon), 2).alias("fp_lon"),
    )
    dictionary = alphabetical_dictionary(shaped, "packaging_text", code="packaging")
    coded = apply_dictionary(shaped, dictionary, "packaging_text", "packaging", missing=-1)
    rows = coded.select(
        "_c0", "packaging", "nutrition_score", "fat_g", "carbohydrates_g", "proteins_g", "fp_lat", "fp_lon"
    )
    return CleanDump(positioned=renamed.drop(*DUMP_ORDER), rows=rows, fill=fill)


def clean_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the dump, export both indexed CSV stages and report their row counts."""
    run = run_folder(spark, "clean_dump")
    cleaned = clean_dump(_dump(spark, data_dir))
    first = materialize(cleaned.positioned, f"{run}/filled")
    csv_sink_indexed(first, f"{run}/filled_csv", "position")
    log.info("filled complete rows: %d", first.count())
    final = materialize(cleaned.rows, f"{run}/cleaned")
    csv_sink_indexed(final, f"{run}/cleaned_csv", "_c0")
    log.info("cleaned rows: %d", final.count())
    return final


def tsv_dump_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump as tab-separated text and read the eight used columns back with their types."""
    run = run_folder(spark, "tsv_dump")
    path = tsv_sink(_dump(spark, data_dir), f"{run}/dump_tsv")
    return tsv_scan(spark, path, DUMP_USED)


# Reference SQL (DuckDB dialect) over a view ``product_dump``.
_OTHER_DUMP_COLUMNS = [c for c in PRODUCT_DUMP.fieldNames() if c not in ("code", "last_modified_t", "created_t")]

_LATEST_CTE = (
    "latest AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["last_modified_t", "created_t", *_OTHER_DUMP_COLUMNS])
    + ") AS rk FROM product_dump) WHERE rk = 1)"
)

DUMP_LATEST_VERSIONS_SQL = f"WITH {_LATEST_CTE}\nSELECT * FROM latest"

CATEGORY_NUTRIENT_PROFILE_SQL = f"""
WITH {_LATEST_CTE}
SELECT main_category, count(*) AS products,
       avg(fat_100g) FILTER (WHERE NOT isnan(fat_100g)) AS avg_fat,
       avg(carbohydrates_100g) FILTER (WHERE NOT isnan(carbohydrates_100g)) AS avg_carbohydrates,
       avg(proteins_100g) FILTER (WHERE NOT isnan(proteins_100g)) AS avg_proteins,
       avg(nutrition_score_fr_100g) FILTER (WHERE NOT isnan(nutrition_score_fr_100g)) AS avg_nutrition_score
FROM latest GROUP BY 1
"""

PACKAGER_LOCATION_COUNTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT first_packaging_code_geo, count(*) AS products, count(DISTINCT emb_codes) AS packager_codes
FROM latest GROUP BY 1
"""

PACKAGING_MATERIAL_COUNTS_SQL = rf"""
WITH {_LATEST_CTE},
pieces AS (SELECT code, unnest(string_split(packaging, ',')) AS piece FROM latest WHERE packaging IS NOT NULL),
materials AS (SELECT code, nfc_normalize(lower(regexp_replace(piece, '^\s+|\s+$', '', 'g'))) AS material FROM pieces)
SELECT material, count(DISTINCT code) AS products FROM materials WHERE length(material) > 0 GROUP BY 1
"""

DUPLICATE_CODES_REPORT_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM product_dump GROUP BY ALL)
SELECT code, sum(n) AS rows, count(*) AS versions, min(last_modified_t) AS first_modified,
       max(last_modified_t) AS last_modified
FROM versions GROUP BY code HAVING sum(n) > 1
"""


def _null_profile_sql(schema: T.StructType, table: str) -> str:
    parts = []
    for f in schema.fields:
        nans = f"count(*) FILTER (WHERE isnan({f.name}))" if isinstance(f.dataType, T.DoubleType) else "0"
        blanks = (
            f"count(*) FILTER (WHERE regexp_full_match({f.name}, '[ \\t\\n\\r]*'))"
            if isinstance(f.dataType, T.StringType)
            else "0"
        )
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
            f"{nans} AS nans, {blanks} AS blanks FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


DUMP_NULL_PROFILE_SQL = _null_profile_sql(PRODUCT_DUMP, "product_dump")

DENSE_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY code, last_modified_t, created_t) - 1 AS row_index, code, last_modified_t
FROM product_dump
"""

PACKAGING_ALPHABETICAL_CODES_SQL = """
SELECT lower(packaging) AS packaging,
       CAST(row_number() OVER (ORDER BY lower(packaging)) - 1 AS INT) AS packaging_code, count(*) AS row_count
FROM product_dump WHERE packaging IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, -1, count(*) FROM product_dump WHERE packaging IS NULL HAVING count(*) > 0
"""

_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"

CLEAN_DUMP_SQL = f"""
WITH modes AS (
  SELECT (SELECT packaging FROM product_dump WHERE packaging IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS pack,
         (SELECT first_packaging_code_geo FROM product_dump WHERE first_packaging_code_geo IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS geo),
filled AS (
  SELECT code, last_modified_t, created_t, product_name, main_category,
         coalesce(packaging, pack) AS packaging, coalesce(first_packaging_code_geo, geo) AS g,
         nutrition_score_fr_100g, fat_100g, carbohydrates_100g, proteins_100g
  FROM product_dump, modes),
kept AS (
  SELECT * FROM filled
  WHERE product_name IS NOT NULL AND main_category IS NOT NULL AND packaging IS NOT NULL AND g IS NOT NULL
    AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g)
    AND fat_100g IS NOT NULL AND NOT isnan(fat_100g)
    AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)
    AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY code, last_modified_t, created_t) - 1 AS _c0, instr(g, ',') AS pos,
         lower(packaging) AS packaging_text
  FROM kept),
split AS (
  SELECT *, trim(CASE WHEN pos > 0 THEN substring(g, 1, pos - 1) ELSE g END) AS a,
         trim(CASE WHEN pos > 0 THEN substring(g, pos + 1) END) AS b
  FROM numbered),
codes AS (
  SELECT packaging_text, CAST(row_number() OVER (ORDER BY packaging_text) - 1 AS INT) AS packaging_code
  FROM numbered GROUP BY 1)
SELECT _c0, packaging_code AS packaging, CAST(trunc(nutrition_score_fr_100g) AS INT) AS nutrition_score,
       fat_100g AS fat_g, carbohydrates_100g AS carbohydrates_g, proteins_100g AS proteins_g,
       round_even(CASE WHEN regexp_full_match(a, {_DECIMAL}) THEN CAST(a AS DOUBLE) END * 100, 0) / 100 AS fp_lat,
       round_even(CASE WHEN regexp_full_match(b, {_DECIMAL}) THEN CAST(b AS DOUBLE) END * 100, 0) / 100 AS fp_lon
FROM split JOIN codes USING (packaging_text)
"""

TSV_DUMP_SCAN_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN {f.name} IN ('NA', 'n/a', 'null', '') THEN NULL ELSE {f.name} END AS {f.name}"
        if isinstance(f.dataType, T.StringType)
        else f.name
        for f in DUMP_USED.fields
    )
    + " FROM product_dump"
)


def category_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many of its latest products break a nutrient range or lack location or packaging.

    Nutrient ranges are the raw-table rules: fat, carbohydrates and proteins NULL
    or within 0..100 g (NaN fails). Categories compare as exact text, NULL a group.
    """
    nutrients = ["fat_100g", "carbohydrates_100g", "proteins_100g"]
    latest = latest_versions(_dump(spark, data_dir), ["main_category", "packaging", GEO, *nutrients])
    bad = None
    for c in nutrients:
        x = F.col(c)
        fails = x.isNotNull() & (F.isnan(x) | (x < 0) | (x > 100))
        bad = fails if bad is None else (bad | fails)
    return latest.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(bad).alias("invalid_nutrients"),
        F.count_if(F.col(GEO).isNull()).alias("missing_location"),
        F.count_if(F.col("packaging").isNull()).alias("missing_packaging"),
    )


CATEGORY_QUALITY_REPORT_SQL = f"""
WITH {_LATEST_CTE}
SELECT main_category, count(*) AS products,
       count(*) FILTER (WHERE (fat_100g IS NOT NULL AND (isnan(fat_100g) OR fat_100g < 0 OR fat_100g > 100))
                           OR (carbohydrates_100g IS NOT NULL AND (isnan(carbohydrates_100g)
                               OR carbohydrates_100g < 0 OR carbohydrates_100g > 100))
                           OR (proteins_100g IS NOT NULL AND (isnan(proteins_100g)
                               OR proteins_100g < 0 OR proteins_100g > 100))) AS invalid_nutrients,
       count(*) FILTER (WHERE first_packaging_code_geo IS NULL) AS missing_location,
       count(*) FILTER (WHERE packaging IS NULL) AS missing_packaging
FROM latest GROUP BY 1
"""
