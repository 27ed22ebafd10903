"""Products that vanish at the source: keeping the stored tables in line, and a history of all versions.

Two feeds tell what happened to a product: changes, each a full new image of its row, and
removals. Both count by the time at which they were made, however late they arrive; at the
same moment a removal beats a change, and of several changes the largest ``seq`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.loading import prediction_table
from martkit.schemas import RAW_KEY, RAW_PRODUCTS
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable

RAW_COLUMNS = RAW_PRODUCTS.fieldNames()

# The event that wrote a row, in the order in which events of one product beat each other.
EVENT_ORDER = ["_made_at", "_removed", "_seq"]
# The raw table with the event behind each row. A removed product keeps a row without values, so that an
# older change which arrives later cannot bring it back.
SYNCED_RAW = (
    T.StructType(list(RAW_PRODUCTS.fields)).add("_made_at", "timestamp").add("_removed", "boolean").add("_seq", "long")
)


def product_events(changes: DataFrame, removals: DataFrame) -> DataFrame:
    """Changes and removals as rows of the synced raw table."""
    changed = changes.select(
        *RAW_COLUMNS, F.col("updated_at").alias("_made_at"), F.lit(False).alias("_removed"), F.col("seq").alias("_seq")
    )
    removed = removals.select(
        "id", F.col("removed_at").alias("_made_at"), F.lit(True).alias("_removed"), F.col("seq").alias("_seq")
    )
    return changed.unionByName(removed, allowMissingColumns=True)


def synced_raw_table(spark: SparkSession, path: str, base: DataFrame | None = None) -> KeyedTable:
    """A raw table for `sync_products`; ``base`` rows carry no event, so any event beats them."""
    table = KeyedTable(spark, path, SYNCED_RAW, RAW_KEY)
    if base is not None and not table.exists():
        nothing = {f.name: F.lit(None).cast(f.dataType) for f in SYNCED_RAW.fields if f.name in EVENT_ORDER}
        table.overwrite(base.select(*RAW_COLUMNS).withColumns(nothing))
    return table


def present_products(table: KeyedTable) -> DataFrame:
    """The raw rows of a synced table, without those of removed products."""
    return table.read().where(~F.coalesce("_removed", F.lit(False))).select(*RAW_COLUMNS)


def sync_products(table: KeyedTable, labels: KeyedTable, changes: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply both feeds to the raw table, withdraw the labels of removed products, return the raw rows.

    Feeds may come in any order and in any number of runs, with repeats. A run that stops
    between the two writes is completed by running it again.
    """
    table.upsert(product_events(changes, removals), order_by=EVENT_ORDER)
    removed = table.read().where("_removed").select("id")
    labels.delete(labels.read().select("id").join(removed, "id", "left_semi"))
    return present_products(table)


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("raw_products", "product_updates", "product_removals")]


def sync_removed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table in line with the source, deletions included."""
    run = run_folder(spark, "sync_products")
    raw, changes, removals = _tables(spark, data_dir)
    labels = prediction_table(spark, run)
    labels.overwrite(read_table(spark, data_dir, "published_predictions"))
    return sync_products(synced_raw_table(spark, f"{run}/raw_data", raw), labels, changes, removals)


def version_history(raw: DataFrame, changes: DataFrame, removals: DataFrame) -> DataFrame:
    """Every version of every product with its period of validity: ``[valid_from, valid_to)``.

    The row in ``raw`` is a product's first version, from the beginning; each later change starts one, and a
    removal only ends one. A product's events are first ordered within each day and then joined to the next day
    that has any, so that a product with very many events is not ordered by one task.
    """
    image = F.struct(*[c for c in RAW_COLUMNS if c != "id"])
    events = product_events(changes, removals).groupBy("id", "_made_at").agg(
        F.max_by(F.struct("_removed", image.alias("image")), F.struct("_removed", "_seq")).alias("e")
    )
    first = raw.select("id", F.lit(None).cast("timestamp").alias("_made_at"), F.lit(False).alias("_removed"), image.alias("image"))
    events = events.select("id", "_made_at", "e._removed", "e.image").unionByName(first)
    events = events.withColumn("day", F.coalesce(F.to_date("_made_at"), F.lit("0001-01-01").cast("date")))

    in_day = Window.partitionBy("id", "day").orderBy("_made_at")
    starts = F.when(~F.col("_removed"), 1)
    placed = events.withColumns({"next": F.lead("_made_at").over(in_day), "place": F.count(starts).over(in_day)})
    days = events.groupBy("id", "day").agg(F.min("_made_at").alias("begins"), F.count(starts).alias("n"))
    of_id = Window.partitionBy("id").orderBy("day")
    days = days.select(
        "id", "day", F.lead("begins").over(of_id).alias("later"), (F.sum("n").over(of_id) - F.col("n")).alias("before")
    )
    return placed.where("not _removed").join(days, ["id", "day"]).select(
        "id",
        (F.col("before") + F.col("place")).cast("int").alias("version"),
        F.col("_made_at").alias("valid_from"),
        F.coalesce("next", "later").alias("valid_to"),
        "image.*",
    )


def product_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_history(*_tables(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named like the input tables.
_VALUES = ", ".join(c for c in RAW_COLUMNS if c != "id")
_EVENTS_CTE = f"""
events AS (
  SELECT id, updated_at AS made_at, false AS removed, seq, {_VALUES} FROM product_updates
  UNION ALL BY NAME SELECT id, removed_at AS made_at, true AS removed, seq FROM product_removals),
counting AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY id, made_at ORDER BY removed DESC, seq DESC) = 1)"""

SYNC_REMOVED_PRODUCTS_SQL = f"""
WITH {_EVENTS_CTE},
last_event AS (SELECT * FROM counting QUALIFY row_number() OVER (PARTITION BY id ORDER BY made_at DESC) = 1)
SELECT id, {_VALUES} FROM raw_products WHERE id NOT IN (SELECT id FROM last_event)
UNION ALL SELECT id, {_VALUES} FROM last_event WHERE NOT removed
"""

PRODUCT_VERSION_HISTORY_SQL = f"""
WITH {_EVENTS_CTE},
line AS (
  SELECT id, made_at, removed, {_VALUES} FROM counting
  UNION ALL SELECT id, NULL, false, {_VALUES} FROM raw_products),
ended AS (SELECT *, lead(made_at) OVER (PARTITION BY id ORDER BY made_at NULLS FIRST) AS valid_to FROM line)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY made_at NULLS FIRST) AS INT) AS version,
       made_at AS valid_from, valid_to, {_VALUES}
FROM ended WHERE NOT removed
"""
