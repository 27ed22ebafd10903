"""Loading jobs: files into the keyed raw table, labelled rows into the prediction table,
and the whole chain from the ingest file to published cluster labels.

Tables live under ``<store>/<namespace>/<table>`` as :class:`KeyedTable`.
Loads are upserts by ``id``: a loaded row replaces the stored row whole, NULLs
included, and rows of ids not loaded stay. A load that stopped part-way left an
uncommitted version; the rerun ignores it and commits a complete one, so no row
is lost, doubled or half written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.columns import normalize_headers, surrogate_id
from martkit.operators.frequency import preview
from martkit.operators.kmeans import DEFAULT_SEED
from martkit.plans.changes import apply_changes
from martkit.operators.kmeans import fit_kmeans
from martkit.plans.clustering import assign_to_centroids, cluster_products, clustering_input, published_centroids
from martkit.plans.mart import Mart, build_mart
from martkit.plans.stages import export_csv
from martkit.schemas import (
    DUMP_CLUSTERS,
    DUMP_FEATURES,
    PREDICTIONS,
    PREDICTIONS_KEY,
    RAW_KEY,
    RAW_PRODUCTS,
)
from martkit.session import run_folder
from martkit.sources.files import csv_scan, read_table
from martkit.sources.tables import KeyedTable, conform_schema

log = logging.getLogger("martkit")

DEFAULT_NAMESPACE = "data_k_means"
RAW_TABLE = "raw_data"
PREDICTION_TABLE = "prediction"


def raw_table(spark: SparkSession, store: str, namespace: str = DEFAULT_NAMESPACE, name: str = RAW_TABLE):
    return KeyedTable(spark, f"{store}/{namespace}/{name}", RAW_PRODUCTS, RAW_KEY)


def prediction_table(
    spark: SparkSession, store: str, namespace: str = DEFAULT_NAMESPACE, name: str = PREDICTION_TABLE
) -> KeyedTable:
    return KeyedTable(spark, f"{store}/{namespace}/{name}", PREDICTIONS, PREDICTIONS_KEY)


def read_ingest_file(spark: SparkSession, path: str, fmt: str = "csv", multiline: bool = True) -> DataFrame:
    """The ingest file with the table's column names (blank and hyphenated headers renamed).

    A CSV file whose texts hold no line breaks can be read with ``multiline=False``: several tasks then
    share one large file.
    """
    df = csv_scan(spark, path, multiline=multiline) if fmt == "csv" else spark.read.format(fmt).load(path)
    return normalize_headers(df)


def to_raw_rows(file_rows: DataFrame) -> DataFrame:
    """File rows in the raw table's types: 32-bit nutrients, a non-NULL in-range id."""
    return conform_schema(file_rows, RAW_PRODUCTS, not_null=RAW_KEY)


def conform_to_raw_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_raw_rows(read_table(spark, data_dir, "selected_products"))


def ingest(table: KeyedTable, file_rows: DataFrame, show: int = 20) -> DataFrame:
    """Create the table if absent, upsert the file by id, and return the table read back.

    Repeated file rows are identical and count once; rerunning the same load gives
    the same table. Unfinished versions of a stopped attempt are reported and skipped.
    """
    pending = table.unfinished()
    if pending:
        log.warning("previous load of %s stopped part-way; its versions are ignored: %s", table.path, pending)
    table.create_if_absent()
    table.upsert(to_raw_rows(normalize_headers(file_rows)))
    loaded = table.read()
    log.info("first rows of %s:\n%s", table.path, preview(loaded, table.key, show).collect())
    return loaded


def ingest_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_folder(spark, "ingest")
    table = raw_table(spark, store)
    table.create_if_absent()
    table.overwrite(read_table(spark, data_dir, "raw_products"))
    return ingest(table, read_table(spark, data_dir, "selected_products"))


def to_prediction_rows(labelled: DataFrame) -> DataFrame:
    """Labelled mart rows in the prediction table's types (score truncated toward zero)."""
    return conform_schema(labelled, PREDICTIONS, not_null=PREDICTIONS_KEY)


def publish(table: KeyedTable, labelled: DataFrame, show: int = 20) -> DataFrame:
    table.create_if_absent()
    table.upsert(to_prediction_rows(labelled))
    published = table.read()
    log.info("first rows of %s:\n%s", table.path, preview(published, table.key, show).collect())
    return published


def publish_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_folder(spark, "publish")
    table = prediction_table(spark, store)
    table.overwrite(read_table(spark, data_dir, "published_predictions"))
    labelled, _ = cluster_products(build_mart(read_table(spark, data_dir, "raw_products")))
    return publish(table, labelled)


def _stage_done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def once(spark: SparkSession, run: str, stage: str, write: Callable[[str], None]) -> str:
    """Folder that a stage has written completely, running ``write`` unless an earlier call finished it.

    Every attempt writes to a folder of its own and is recorded after all of its writes, so
    what a stopped attempt left is never read and never in the way.
    """
    record = f"{run}/{stage}-finished"
    if not _stage_done(spark, record):
        folder = f"{run}/{stage}-{uuid.uuid4().hex[:12]}"
        write(folder)
        spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder")).write.mode("append").json(record)
        return folder
    return spark.read.schema("folder string").json(record).first()["folder"]


def run_chain(
    spark: SparkSession,
    store: str,
    file: str,
    run: str,
    *,
    file_format: str = "csv",
    multiline: bool = True,
    table: str = RAW_TABLE,
    namespace: str = DEFAULT_NAMESPACE,
    predictions: str = PREDICTION_TABLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load the file, build the mart, cluster it and publish the labels; returns the mart rows of this run.

    Stages that ``run`` records as finished are skipped, and the first unfinished one starts over.
    """
    raw = raw_table(spark, store, namespace, table)
    out = prediction_table(spark, store, namespace, predictions)

    def write_mart(folder: str) -> None:
        build_mart(raw.read()).rows.write.parquet(f"{folder}/rows")
        export_csv(spark.read.parquet(f"{folder}/rows"), f"{folder}/csv", "mart")

    def write_labelled(folder: str) -> None:
        rows = spark.read.parquet(f"{mart}/rows")
        labelled, _ = cluster_products(Mart(rows=rows, labelled=rows, dictionary=rows, fill=None), seed=seed)
        labelled.write.parquet(f"{folder}/rows")
        rows.unpersist()
        export_csv(spark.read.parquet(f"{folder}/rows"), f"{folder}/csv", "labelled products")

    once(spark, run, "loaded", lambda _: ingest(raw, read_ingest_file(spark, file, file_format, multiline)))
    mart = once(spark, run, "mart", write_mart)
    labelled = once(spark, run, "labelled", write_labelled)
    once(spark, run, "published", lambda _: publish(out, spark.read.parquet(f"{labelled}/rows")))
    return spark.read.parquet(f"{mart}/rows")


def load_cluster_publish(
    spark: SparkSession,
    store: str,
    file: str,
    *,
    table: str = RAW_TABLE,
    namespace: str = DEFAULT_NAMESPACE,
    predictions: str = PREDICTION_TABLE,
    run: str | None = None,
    **options,
) -> DataFrame:
    """The whole chain from a file to the published labels, restartable by stage.

    Every call loads its file anew, unless ``run`` names the run folder of a stopped call:
    then finished stages are skipped and the first unfinished one starts over. The mart and
    the labels are also written as CSV, next to their Parquet rows. ``options`` are those of
    `run_chain`.
    """
    run = run or f"{store}/_runs/{namespace}-{table}-{uuid.uuid4().hex[:12]}"
    run_chain(spark, store, file, run, table=table, namespace=namespace, predictions=predictions, **options)
    return prediction_table(spark, store, namespace, predictions).read()


def load_cluster_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_folder(spark, "load_cluster_publish")
    raw_table(spark, store).overwrite(read_table(spark, data_dir, "raw_products"))
    prediction_table(spark, store).overwrite(read_table(spark, data_dir, "published_predictions"))
    return load_cluster_publish(
        spark, store, f"{data_dir.rstrip('/')}/selected_products.parquet", file_format="parquet"
    )


RESULTS_NAMESPACE = "k_means_results"
RESULTS_TABLE = "spark1"


def cluster_to_table(spark: SparkSession, store: str, dump: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster the cleaned dump into four groups and write the labelled rows keyed by new ids."""
    rows = clustering_input(dump)
    model = fit_kmeans(rows, DUMP_FEATURES, 4, seed=seed)
    labelled = model.assign(rows, DUMP_FEATURES).select(
        "prediction", "packaging", "fat_g", "carbohydrates_g", "proteins_g", "nutrition_score", "fp_lat", "fp_lon"
    )
    labelled = surrogate_id(labelled, "id")
    table = KeyedTable(spark, f"{store}/{RESULTS_NAMESPACE}/{RESULTS_TABLE}", DUMP_CLUSTERS, ["id"])
    table.create_if_absent()
    table.upsert(labelled)
    written = table.read()
    log.info("first rows of %s:\n%s", table.path, preview(written, ["id"], 20).collect())
    return written


def cluster_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_to_table(spark, run_folder(spark, "cluster_to_table"), read_table(spark, data_dir, "product_dump"))


def rescore_changed_products(
    spark: SparkSession, store: str, raw: DataFrame, updates: DataFrame, published: DataFrame
) -> DataFrame:
    """Apply the feed by event time, rebuild the mart and re-label changed products.

    Centroids come from the published labels before the run; re-labelled rows
    replace or insert their ids in the prediction table, other rows stay.
    """
    centroids = published_centroids(published)
    raw_out = raw_table(spark, store)
    raw_out.overwrite(apply_changes(raw, updates))
    mart = build_mart(raw_out.read())
    changed = updates.select("id").distinct()
    rows = mart.rows.join(changed, "id", "left_semi")
    scored = assign_to_centroids(rows, centroids).drop("distance_sq")
    out = prediction_table(spark, store)
    out.overwrite(published)
    out.upsert(to_prediction_rows(scored))
    return out.read()


def rescore_changed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rescore_changed_products(
        spark,
        run_folder(spark, "rescore"),
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "product_updates"),
        read_table(spark, data_dir, "published_predictions"),
    )


__all__ = [
    "cluster_to_table",
    "ingest",
    "load_cluster_publish",
    "publish",
    "read_ingest_file",
    "rescore_changed_products",
]


def ingest_file_rows(file_rows: DataFrame) -> DataFrame:
    """Ingest-file rows with the file's declared types (text columns read from CSV become numbers)."""
    from martkit.schemas import INGEST_FILE

    return conform_schema(file_rows, INGEST_FILE, not_null=RAW_KEY)


# Reference SQL (DuckDB dialect) over views named like the input tables.
CONFORM_TO_RAW_SCHEMA_SQL = """
SELECT id, CAST(carbohydrates_100g AS FLOAT) AS carbohydrates_100g, CAST(fat_100g AS FLOAT) AS fat_100g,
       first_packaging_code_geo, CAST(nutrition_score_fr_100g AS FLOAT) AS nutrition_score_fr_100g, packaging,
       CAST(proteins_100g AS FLOAT) AS proteins_100g
FROM selected_products
"""

INGEST_PRODUCTS_SQL = f"""
WITH loaded AS (SELECT DISTINCT * FROM ({CONFORM_TO_RAW_SCHEMA_SQL}))
SELECT * FROM raw_products WHERE id NOT IN (SELECT id FROM loaded)
UNION ALL SELECT * FROM loaded
"""
