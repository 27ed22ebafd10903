"""Taking a faulty day of deliveries back out of the stored raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.changes import RAW_COLUMNS, distinct_changes, keyed_upsert
from martkit.plans.loading import raw_table
from martkit.plans.stages import materialize
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable

ARRIVAL_DAY = "unix_seconds(ingested_at) div 86400"  # days since 1970 in UTC, whatever the session's zone


def busiest_day(updates: DataFrame) -> int | None:
    """The arrival day with the most changes, the earliest of equal ones; None without changes."""
    days = distinct_changes(updates).groupBy(F.expr(ARRIVAL_DAY).alias("day")).count()
    found = days.orderBy(F.desc("count"), "day").first()
    return found and found["day"]


def images_without_day(base: DataFrame, updates: DataFrame, day: int | None) -> DataFrame:
    """(id, action, the other columns) for each id that changed on `day`: its row as if that day had not been.

    `base` is the table before all `updates`. `action` is kept where a later delivery already replaced the
    day's change, else restored, or deleted where nothing else is known of the id.
    """
    faulty = F.expr(ARRIVAL_DAY).eqNullSafe(F.lit(day))
    image = F.struct("seq", *RAW_COLUMNS)
    ids = distinct_changes(updates).groupBy("id").agg(
        F.max(F.struct("seq", faulty.alias("faulty")))["faulty"].alias("undone"),
        F.max(F.when(~faulty, image)).alias("other"),
        F.bool_or(faulty).alias("touched"),
    )
    stored = base.select("id", F.struct(F.lit(None).cast("long").alias("seq"), *RAW_COLUMNS).alias("stored"))
    found = ids.where("touched").join(stored, "id", "left").withColumn("row", F.coalesce("other", "stored"))
    action = F.when(~F.col("undone"), "kept").when(F.col("row").isNotNull(), "restored").otherwise("deleted")
    return found.select("id", action.alias("action"), *[F.col(f"row.{c}").alias(c) for c in RAW_COLUMNS if c != "id"])


def withdraw_day(table: KeyedTable, base: DataFrame, updates: DataFrame, day: int | None, folder: str) -> DataFrame:
    """Undo a day's changes in the stored table in one version; returns what became of each id.

    Parts of the table without a restored or deleted id keep their files. Doing it again changes nothing.
    """
    images = materialize(images_without_day(base, updates, day), f"{folder}/images")
    table.upsert(images.where("action = 'restored'").select(*RAW_COLUMNS), removed=images.where("action = 'deleted'"))
    return images


def withdraw_faulty_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "withdraw")
    raw, updates = read_table(spark, data_dir, "raw_products"), read_table(spark, data_dir, "product_updates")
    table = raw_table(spark, folder)
    table.overwrite(raw)
    keyed_upsert(table, updates)
    return withdraw_day(table, raw, updates, busiest_day(updates), folder)


_OTHERS = [c for c in RAW_COLUMNS if c != "id"]
WITHDRAW_FAULTY_DELIVERY_SQL = f"""
WITH change AS (SELECT DISTINCT *, date_trunc('day', ingested_at) AS day FROM product_updates),
faulty AS (SELECT day FROM change GROUP BY day ORDER BY count(*) DESC, day LIMIT 1),
touched AS (
  SELECT id, arg_max(day, seq) = (FROM faulty) AS undone FROM change
  GROUP BY id HAVING bool_or(day = (FROM faulty))),
other AS (SELECT * FROM change WHERE day <> (FROM faulty) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT t.id,
  CASE WHEN NOT undone THEN 'kept' WHEN o.id IS NULL AND r.id IS NULL THEN 'deleted' ELSE 'restored' END AS action,
  {", ".join(f"CASE WHEN o.id IS NULL THEN r.{c} ELSE o.{c} END AS {c}" for c in _OTHERS)}
FROM touched t LEFT JOIN other o ON o.id = t.id LEFT JOIN raw_products r ON r.id = t.id
"""
