"""Change-feed jobs: applying product changes by delivery or event order, history and conflicts.

A change is a full new image of a raw row. Redeliveries are identical rows with
the same ``seq`` and count once. Per-product reductions are aggregates, so the
product that receives a large share of all changes is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.sizing import bounded_broadcast
from martkit.schemas import RAW_KEY, RAW_PRODUCTS
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable, reduce_to_key

RAW_COLUMNS = RAW_PRODUCTS.fieldNames()
EVENT_ORDER = ["updated_at", "seq"]
LATE_AFTER = dt.timedelta(hours=24)


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Each change once: redelivered rows are identical, so one row per ``seq`` remains."""
    return updates.dropDuplicates(["seq"])


def is_late(delay: dt.timedelta = LATE_AFTER):
    """Changes whose arrival is more than ``delay`` after they were made."""
    return F.col("ingested_at") > F.col("updated_at") + F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")


def apply_changes(base: DataFrame, changes: DataFrame, order: list[str] = EVENT_ORDER) -> DataFrame:
    """The table after the changes: per id the change with the largest ``order`` replaces the row whole.

    Stored rows of ids without a change stay; new ids are inserted.
    """
    winners = reduce_to_key(changes.select(*RAW_COLUMNS, *[o for o in order if o not in RAW_COLUMNS]), RAW_KEY, order)
    winners = winners.select(*RAW_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    keys = bounded_broadcast(winners.select("id"))
    return base.select(*RAW_COLUMNS).join(keys, "id", "left_anti").unionByName(winners)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_products"), read_table(spark, data_dir, "product_updates")


def keyed_upsert(table: KeyedTable, updates: DataFrame) -> int:
    """Apply a batch of changes by delivery order: per id the largest ``seq`` replaces the row."""
    batch = reduce_to_key(distinct_changes(updates).select(*RAW_COLUMNS, "seq"), RAW_KEY, ["seq"])
    return table.upsert(batch.select(*RAW_COLUMNS))


def keyed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, updates = _tables(spark, data_dir)
    table = KeyedTable(spark, f"{run_folder(spark, 'keyed_upsert')}/data_k_means/raw_data", RAW_PRODUCTS, RAW_KEY)
    table.overwrite(raw)
    keyed_upsert(table, updates)
    return table.read()


# The moment the raw table is rebuilt for by default.
DEFAULT_AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def state_as_of(base: DataFrame, updates: DataFrame, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The raw table as it stood at ``moment``: changes made by then, latest made winning."""
    made = distinct_changes(updates.where(F.col("updated_at") <= F.lit(moment)))
    return apply_changes(base, made)


def state_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, updates = _tables(spark, data_dir)
    return state_as_of(raw, updates)


def change_history_per_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = distinct_changes(read_table(spark, data_dir, "product_updates"))
    return changes.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.count_if(is_late()).alias("late_changes"),
    )


# Products holding at least this share of all distinct changes are reported as hot.
HOT_SHARE = 0.01


def hot_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = distinct_changes(read_table(spark, data_dir, "product_updates"))
    total = changes.select(F.count(F.lit(1))).scalar()
    per_id = changes.groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    return per_id.select("id", "changes", (F.col("changes") / total).alias("share")).where(
        F.col("share") >= HOT_SHARE
    )


def late_overwrite_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose last delivered change is not their latest-made change."""
    changes = distinct_changes(read_table(spark, data_dir, "product_updates"))
    per_id = changes.groupBy("id").agg(
        F.max(F.struct("seq", "updated_at")).alias("delivered"),
        F.max(F.struct("updated_at", "seq")).alias("made"),
    )
    return per_id.where(F.col("delivered.seq") != F.col("made.seq")).select(
        "id",
        F.col("delivered.seq").alias("last_delivered_seq"),
        F.col("made.seq").alias("latest_made_seq"),
        F.col("delivered.updated_at").alias("last_delivered_updated_at"),
        F.col("made.updated_at").alias("latest_made_updated_at"),
    )


def stale_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published labels whose raw row vanished or whose nutrients changed (exact 32-bit comparison)."""
    published = read_table(spark, data_dir, "published_predictions")
    raw = read_table(spark, data_dir, "raw_products").select(
        F.col("id").alias("rid"), "fat_100g", "carbohydrates_100g", "proteins_100g"
    )
    joined = published.join(raw, published["id"] == raw["rid"], "left")
    same = (
        F.col("fat_g").eqNullSafe(F.col("fat_100g"))
        & F.col("carbohydrates_g").eqNullSafe(F.col("carbohydrates_100g"))
        & F.col("proteins_g").eqNullSafe(F.col("proteins_100g"))
    )
    reason = F.when(F.col("rid").isNull(), "missing").when(~same, "changed")
    return joined.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect) over views named like the input tables.
_RAW_LIST = ", ".join(RAW_COLUMNS)
_DISTINCT_CTE = "changes AS (SELECT DISTINCT * FROM product_updates)"

KEYED_UPSERT_SQL = f"""
WITH {_DISTINCT_CTE},
winners AS (SELECT {_RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM changes) WHERE rk = 1)
SELECT {_RAW_LIST} FROM raw_products WHERE id NOT IN (SELECT id FROM winners)
UNION ALL SELECT * FROM winners
"""

STATE_AS_OF_SQL = f"""
WITH {_DISTINCT_CTE},
winners AS (SELECT {_RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) AS rk FROM changes
  WHERE updated_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE rk = 1)
SELECT {_RAW_LIST} FROM raw_products WHERE id NOT IN (SELECT id FROM winners)
UNION ALL SELECT * FROM winners
"""

CHANGE_HISTORY_PER_PRODUCT_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT id, count(*) AS changes, min(updated_at) AS first_update, max(updated_at) AS last_update,
       count(*) FILTER (WHERE ingested_at > updated_at + INTERVAL 24 HOUR) AS late_changes
FROM changes GROUP BY id
"""

HOT_PRODUCTS_SQL = f"""
WITH {_DISTINCT_CTE},
per_id AS (SELECT id, count(*) AS changes, count(*) / sum(count(*)) OVER () AS share FROM changes GROUP BY id)
SELECT * FROM per_id WHERE share >= 0.01
"""

LATE_OVERWRITE_CONFLICTS_SQL = f"""
WITH {_DISTINCT_CTE},
delivered AS (SELECT id, seq, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM changes) WHERE rk = 1),
made AS (SELECT id, seq, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) AS rk FROM changes) WHERE rk = 1)
SELECT d.id, d.seq AS last_delivered_seq, m.seq AS latest_made_seq,
       d.updated_at AS last_delivered_updated_at, m.updated_at AS latest_made_updated_at
FROM delivered d JOIN made m USING (id) WHERE d.seq <> m.seq
"""

STALE_PREDICTIONS_SQL = """
SELECT p.id, CASE WHEN r.id IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM published_predictions p LEFT JOIN raw_products r ON p.id = r.id
WHERE r.id IS NULL OR p.fat_g IS DISTINCT FROM r.fat_100g
   OR p.carbohydrates_g IS DISTINCT FROM r.carbohydrates_100g OR p.proteins_g IS DISTINCT FROM r.proteins_100g
"""
