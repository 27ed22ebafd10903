"""Streaming jobs over the change feed: dedupe, event-time upserts, quarantine, counts and scoring.

The feed is read as a file stream with its declared schema. Redeliveries are dropped
by ``seq``, with no limit on how late a change may come: the seen numbers are kept for
good, so long-running streams should use the RocksDB state store. Sinks are either the
exactly-once file sink or ``foreachBatch`` writes that are idempotent per micro-batch,
so a restart from the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import lowercase
from martkit.operators.frequency import drop_incomplete, fill_nulls
from martkit.operators.sizing import bounded_broadcast
from martkit.plans.changes import is_late
from martkit.plans.clustering import fit_mart_clusters, load_model, save_model
from martkit.plans.mart import MART_COLUMNS, build_mart, parse_location
from martkit.schemas import MART_FEATURES, PRODUCT_UPDATES, RAW_KEY, RAW_PRODUCTS
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable, reduce_to_key

log = logging.getLogger("martkit")

RAW_COLUMNS = RAW_PRODUCTS.fieldNames()

# The raw table as maintained by a stream: raw columns plus the event order of the change that wrote the row.
STREAM_RAW = T.StructType(
    RAW_PRODUCTS.fields
    + [T.StructField("_updated_at", T.TimestampType(), True), T.StructField("_seq", T.LongType(), True)]
)
STREAM_ORDER = ["_updated_at", "_seq"]


def read_feed(spark: SparkSession, folder: str, pattern: str = "product_updates.parquet", max_files: int | None = None):
    """The change feed as a stream of what matches ``pattern`` in ``folder``: Parquet files, or folders of them."""
    reader = spark.readStream.schema(PRODUCT_UPDATES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")  # in braces, as only a pattern may name single files


def dedupe(stream: DataFrame) -> DataFrame:
    """Each ``seq`` once, however late; redeliveries are identical rows, so any copy may pass."""
    return stream.dropDuplicates(["seq"])


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now from the checkpointed position, then stop.

    A new checkpoint records the session's shuffle partitions as its number of state
    partitions, and restarts keep it; set it for the cluster that the stream will need.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_raw_table(spark: SparkSession, path: str, base: DataFrame | None = None) -> KeyedTable:
    """A raw table for streamed upserts; ``base`` rows carry no event order, so any change beats them."""
    table = KeyedTable(spark, path, STREAM_RAW, RAW_KEY)
    if base is not None and not table.exists():
        seeded = base.select(
            *RAW_COLUMNS, F.lit(None).cast("timestamp").alias("_updated_at"), F.lit(None).cast("long").alias("_seq")
        )
        table.overwrite(seeded)
    return table


def as_table_rows(changes: DataFrame) -> DataFrame:
    return changes.select(*RAW_COLUMNS, F.col("updated_at").alias("_updated_at"), F.col("seq").alias("_seq"))


def upsert_by_event_time(table: KeyedTable, changes: DataFrame) -> None:
    """Latest-made change per id wins against the stored row too, so a late change never overwrites a newer one."""
    table.upsert(as_table_rows(changes), order_by=STREAM_ORDER)


def stream_ingest_updates(
    spark: SparkSession, table: KeyedTable, feed: DataFrame, checkpoint: str
) -> DataFrame:
    """Upsert each micro-batch of distinct changes into ``table`` by event time; returns raw columns."""

    def apply(batch: DataFrame, epoch: int) -> None:
        upsert_by_event_time(table, batch)

    run_to_end(dedupe(feed).writeStream.foreachBatch(apply), checkpoint)
    return table.read().select(*RAW_COLUMNS)


def stream_ingest_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_ingest")
    table = stream_raw_table(spark, f"{run}/data_k_means/raw_data", read_table(spark, data_dir, "raw_products"))
    return stream_ingest_updates(spark, table, read_feed(spark, data_dir), f"{run}/_checkpoint")


def stream_distinct_changes(
    spark: SparkSession, feed: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Pass each change of ``feed`` on once into an exactly-once Parquet sink at ``out``.

    Seen ``seq`` values live in the checkpointed dedupe state, so a redelivery
    that arrives after a restart is still dropped.
    """
    run_to_end(dedupe(feed).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(PRODUCT_UPDATES).parquet(out)


def stream_dedupe_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_dedupe")
    return stream_distinct_changes(spark, read_feed(spark, data_dir), f"{run}/changes", f"{run}/_chk")


QUARANTINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("delay_seconds", T.LongType()),
    ]
)


def delay_seconds() -> F.Column:
    micros = F.unix_micros("ingested_at") - F.unix_micros("updated_at")
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def stream_late_changes(
    spark: SparkSession,
    feed: DataFrame,
    quarantine: KeyedTable,
    table: KeyedTable,
    checkpoint: str,
) -> DataFrame:
    """Late changes go to ``quarantine`` keyed by seq; the others are upserted into ``table`` by event time.

    Both writes are idempotent per micro-batch (keyed replace, event-order
    upsert), so a batch replayed after a stop changes nothing twice.
    """

    def route(batch: DataFrame, epoch: int) -> None:
        late = is_late()
        quarantine.upsert(
            batch.where(late).select("seq", "id", "updated_at", "ingested_at", delay_seconds().alias("delay_seconds"))
        )
        upsert_by_event_time(table, batch.where(~late))

    run_to_end(dedupe(feed).writeStream.foreachBatch(route), checkpoint)
    return quarantine.read()


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    table = KeyedTable(spark, path, QUARANTINE, ["seq"])
    table.create_if_absent()
    return table


def stream_late_change_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_quarantine")
    quarantine = quarantine_table(spark, f"{run}/data_k_means/quarantine")
    table = stream_raw_table(spark, f"{run}/data_k_means/raw_data", read_table(spark, data_dir, "raw_products"))
    return stream_late_changes(spark, read_feed(spark, data_dir), quarantine, table, f"{run}/_chk")


HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("changes", T.LongType()),
    ]
)


def hourly_pairs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Keyed table of running change counts per (event hour, product)."""
    pairs = KeyedTable(spark, path, HOURLY, ["window_start", "id"])
    pairs.create_if_absent()
    return pairs


def stream_hourly_counts(
    spark: SparkSession, feed: DataFrame, pairs: KeyedTable, checkpoint: str
) -> DataFrame:
    """Distinct changes and products per event-time hour, late changes counted in their hour.

    The stream keeps a running count per (hour, product) after dedupe; each
    update replaces that pair's row in ``pairs``, and the hourly totals are its
    sums and pair counts. Counts are kept for good, as a change may come at any time.
    """
    counted = (
        dedupe(feed)
        .groupBy(F.window("updated_at", "1 hour").alias("w"), "id")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "changes")
    )
    run_to_end(
        counted.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: pairs.upsert(batch)),
        checkpoint,
    )
    return pairs.read().groupBy("window_start", "window_end").agg(
        F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("products")
    )


def stream_hourly_change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_hourly")
    pairs = hourly_pairs_table(spark, f"{run}/hourly_pairs")
    return stream_hourly_counts(spark, read_feed(spark, data_dir), pairs, f"{run}/_chk")


COUNTS = T.StructType(
    [
        T.StructField("group_key", T.StringType()),
        T.StructField("is_null", T.BooleanType()),
        T.StructField("packaging", T.StringType()),
        T.StructField("products", T.LongType()),
        T.StructField("_epoch", T.LongType()),
    ]
)


def _count_keys(df: DataFrame, col: str = "packaging") -> list[F.Column]:
    return [F.coalesce(F.col(col), F.lit("")).alias("group_key"), F.col(col).isNull().alias("is_null"), F.col(col)]


def stream_live_packaging_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per packaging value of the raw table, kept current while changes stream in.

    Each micro-batch turns the changes that actually replace a row into +1 for
    the new value and -1 for the replaced one, and adds those deltas to a small
    keyed counts table before the raw table is upserted. The counts rows carry
    the micro-batch that last changed them, written in the same version, so a
    replayed batch whose deltas were already committed skips them; the raw-table
    upsert is idempotent under event order and simply runs again.
    """
    run = run_folder(spark, "stream_counts")
    raw = read_table(spark, data_dir, "raw_products")
    table = stream_raw_table(spark, f"{run}/data_k_means/raw_data", raw)
    counts = KeyedTable(spark, f"{run}/packaging_counts", COUNTS, ["group_key", "is_null"])
    initial = raw.groupBy(*_count_keys(raw)).agg(F.count(F.lit(1)).alias("products"))
    counts.overwrite(initial.withColumn("_epoch", F.lit(-1).cast("long")))

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = reduce_to_key(as_table_rows(batch), RAW_KEY, STREAM_ORDER).persist()
        last = counts.read().agg(F.max("_epoch")).first()[0]
        if last is None or last < epoch:
            stored = table.read().select(
                "id", F.col("packaging").alias("old"), F.struct(*STREAM_ORDER).alias("old_order")
            )
            joined = rows.join(stored, "id", "left")
            new_order = F.struct(*STREAM_ORDER)
            replaces = (
                F.col("old_order").isNull()
                | F.col("old_order._updated_at").isNull()
                | (new_order > F.col("old_order"))
            )
            applied = joined.where(replaces)
            plus = applied.select(*_count_keys(applied), F.lit(1).alias("d"))
            minus = applied.where(F.col("old_order").isNotNull()).select(
                *_count_keys(applied, "old"), F.lit(-1).alias("d")
            )
            delta = plus.unionByName(minus.withColumnRenamed("old", "packaging")).groupBy("group_key", "is_null").agg(
                F.first("packaging", ignorenulls=True).alias("packaging"), F.sum("d").alias("d")
            )
            current = counts.read().select("group_key", "is_null", F.col("products").alias("was"))
            merged = delta.join(current, ["group_key", "is_null"], "left").select(
                "group_key",
                "is_null",
                "packaging",
                (F.coalesce("was", F.lit(0)) + F.col("d")).alias("products"),
                F.lit(epoch).cast("long").alias("_epoch"),
            )
            counts.upsert(merged)
        table.upsert(rows, order_by=STREAM_ORDER)
        rows.unpersist()

    run_to_end(dedupe(read_feed(spark, data_dir)).writeStream.foreachBatch(apply), f"{run}/_chk")
    return counts.read().where(F.col("products") > 0).select("packaging", "products")


def mart_rows_with(changes: DataFrame, fill: dict, dictionary: DataFrame) -> DataFrame:
    """Changes converted as the mart converts raw rows, with kept fill values and packaging codes.

    Rows the mart would drop, and packaging without a kept code, give no row.
    """
    filled = fill_nulls(changes, fill)
    parsed = parse_location(filled).select(
        "seq",
        "id",
        F.col("fat_100g").alias("fat_g"),
        F.col("carbohydrates_100g").alias("carbohydrates_g"),
        F.col("proteins_100g").alias("proteins_g"),
        F.col("nutrition_score_fr_100g").alias("nutrition_score"),
        "fp_lan",
        "fp_lon",
        "packaging",
    )
    complete = drop_incomplete(parsed, subset=MART_COLUMNS + ["packaging"]).withColumn("packaging", lowercase("packaging"))
    return complete.join(dictionary.select("packaging", "packaging_label"), "packaging")


def stream_score_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mart clusters, save the model, then label each streamed distinct change."""
    run = run_folder(spark, "stream_score")
    mart = build_mart(read_table(spark, data_dir, "raw_products"))
    model = fit_mart_clusters(mart.rows.persist())
    fill = {"first_packaging_code_geo": mart.fill.geo, "packaging": mart.fill.packaging}
    mart.dictionary.select("packaging", "packaging_label").write.parquet(f"{run}/model/dictionary")
    save_model(spark, model, f"{run}/model/centroids", extra={"fill": fill})
    saved, doc = load_model(spark, f"{run}/model/centroids")
    dictionary = bounded_broadcast(spark.read.parquet(f"{run}/model/dictionary"))
    rows = mart_rows_with(dedupe(read_feed(spark, data_dir)), doc["fill"], dictionary)
    scored = saved.assign(rows, MART_FEATURES).select("seq", "id", "prediction")
    out = f"{run}/scores"
    run_to_end(scored.writeStream.format("parquet").option("path", out), f"{run}/_chk")
    return spark.read.schema(scored.schema).parquet(out)


# Reference SQL (DuckDB dialect) over views named like the input tables.
_RAW_LIST = ", ".join(RAW_COLUMNS)
_CHANGES = "changes AS (SELECT DISTINCT * FROM product_updates)"

STREAM_INGEST_UPDATES_SQL = f"""
WITH {_CHANGES},
winners AS (SELECT {_RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) AS rk FROM changes) WHERE rk = 1)
SELECT {_RAW_LIST} FROM raw_products WHERE id NOT IN (SELECT id FROM winners)
UNION ALL SELECT * FROM winners
"""

STREAM_DEDUPE_CHANGES_SQL = "SELECT DISTINCT * FROM product_updates"

STREAM_LATE_CHANGE_QUARANTINE_SQL = f"""
WITH {_CHANGES}
SELECT seq, id, updated_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM changes WHERE ingested_at > updated_at + INTERVAL 24 HOUR
"""

STREAM_HOURLY_CHANGE_COUNTS_SQL = f"""
WITH {_CHANGES}
SELECT date_trunc('hour', updated_at) AS window_start, date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT seq) AS changes, count(DISTINCT id) AS products
FROM changes GROUP BY 1, 2
"""

STREAM_LIVE_PACKAGING_COUNTS_SQL = f"""
WITH final AS ({STREAM_INGEST_UPDATES_SQL})
SELECT packaging, count(*) AS products FROM final GROUP BY packaging
"""
