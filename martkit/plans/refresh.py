"""A stored mart that is kept current from the change feed without being built anew.

Fill values and packaging codes stay as they were when the mart was first built, so rows of unchanged
products keep their exact values; packaging texts that appear later get the next free codes. The mart
remembers which change wrote each row, also for products that it had to leave out, so that changes may
arrive in any order, late and repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.encoding import frequency_dictionary
from martkit.plans.mart import MART_COLUMNS, PACKAGING, MartFill, build_mart, kept_mart_rows
from martkit.plans.stages import materialize
from martkit.schemas import RAW_KEY, RAW_PRODUCTS
from martkit.session import run_folder
from martkit.sources.files import read_table
from martkit.sources.tables import KeyedTable, reduce_to_key

CODE = "packaging_label"
CHANGE_ORDER = ["_updated_at", "_seq"]
STORED_MART = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.FloatType()) for c in MART_COLUMNS[1:5]]
    + [T.StructField(c, T.DoubleType()) for c in MART_COLUMNS[5:]]
    + [T.StructField(CODE, T.IntegerType()), T.StructField("_updated_at", T.TimestampType()), T.StructField("_seq", T.LongType())]
)
CODES = T.StructType([T.StructField(PACKAGING, T.StringType()), T.StructField(CODE, T.IntegerType())])
FILL = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("value", T.StringType())])


@dataclass
class StoredMart:
    """The tables of a mart below one folder: its rows, its packaging codes and its fill values."""

    rows: KeyedTable
    codes: KeyedTable
    fill: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> StoredMart:
        return cls(
            KeyedTable(spark, f"{folder}/rows", STORED_MART, RAW_KEY),
            KeyedTable(spark, f"{folder}/codes", CODES, [PACKAGING]),
            KeyedTable(spark, f"{folder}/fill", FILL, ["column_name"], parts=1),
        )

    def publish(self, raw: DataFrame) -> None:
        """Build the mart of ``raw`` and store it with its codes and fill values."""
        mart = build_mart(raw)
        values = [("geo", mart.fill.geo), ("packaging", mart.fill.packaging)]
        self.fill.overwrite(raw.sparkSession.createDataFrame(values, FILL))
        self.codes.overwrite(mart.dictionary.select(PACKAGING, CODE))
        untouched = {"_updated_at": F.lit(None).cast("timestamp"), "_seq": F.lit(None).cast("long")}
        self.rows.overwrite(mart.rows.withColumns(untouched))

    def read(self) -> DataFrame:
        """The mart rows; products that the mart leaves out are stored without a code."""
        return self.rows.read().where(F.col(CODE).isNotNull()).drop(*CHANGE_ORDER)

    def refresh(self, changes: DataFrame, folder: str) -> DataFrame:
        """Apply changes to the products that they name and return the mart.

        Of a product's changes the latest made one counts, against the stored one too. ``folder`` must not
        exist yet; the changes that count are written there. After a stop, running again completes it.
        """
        image = changes.select(
            *RAW_PRODUCTS.fieldNames(), F.col("updated_at").alias("_updated_at"), F.col("seq").alias("_seq")
        )
        latest = materialize(reduce_to_key(image, RAW_KEY, CHANGE_ORDER), f"{folder}/latest")
        stored = self.rows.read_near(latest).select("id", F.struct(*CHANGE_ORDER).alias("stored"))
        is_newer = F.col("stored._updated_at").isNull() | (F.struct(*CHANGE_ORDER) > F.col("stored"))
        newer = latest.join(stored, "id", "left").where(is_newer).drop("stored")

        fill = {r["column_name"]: r["value"] for r in self.fill.read().collect()}  # two rows
        entering = kept_mart_rows(newer, MartFill(geo=fill["geo"], packaging=fill["packaging"]))
        entering = newer.select("id", *CHANGE_ORDER).join(entering, "id", "left")
        entering = materialize(entering, f"{folder}/entering")

        unknown = entering.join(self.codes.read(), PACKAGING, "left_anti")
        next_code = self.codes.read().agg(F.coalesce(F.max(CODE) + 1, F.lit(0))).first()[0]
        added = frequency_dictionary(unknown, PACKAGING, CODE).withColumn(CODE, (F.col(CODE) + next_code).cast("int"))
        self.codes.upsert(added.select(PACKAGING, CODE))
        self.rows.upsert(entering.join(self.codes.read(), PACKAGING, "left"), order_by=CHANGE_ORDER)
        return self.read()


def incremental_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of the raw table, stored and then refreshed from the change feed."""
    run = run_folder(spark, "mart_refresh")
    mart = StoredMart.at(spark, f"{run}/mart")
    mart.publish(read_table(spark, data_dir, "raw_products"))
    return mart.refresh(read_table(spark, data_dir, "product_updates"), f"{run}/refresh")


def _refresh_sql() -> str:
    from martkit.plans.mart import BUILD_MART_SQL, _MART_KEPT_CTES

    # The kept rows of the winning changes: the same steps over another table, with the raw table's modes.
    entering = _MART_KEPT_CTES[_MART_KEPT_CTES.index("parts AS") : _MART_KEPT_CTES.index(",\ncodes AS")]
    for name in ("parts", "filled", "kept"):
        entering = entering.replace(f"{name} AS (", f"new_{name} AS (").replace(f"FROM {name}", f"FROM new_{name}")
    entering = entering.replace("FROM raw_products r, modes", "FROM winners r, modes")
    return f"""
WITH {_MART_KEPT_CTES},
winners AS (SELECT * FROM product_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1),
{entering},
new_codes AS (
  SELECT category, (SELECT count(*) FROM codes) + row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS packaging_label
  FROM new_kept WHERE category NOT IN (SELECT category FROM codes) GROUP BY category),
all_codes AS (SELECT * FROM codes UNION ALL SELECT * FROM new_codes)
SELECT * FROM ({BUILD_MART_SQL}) WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT id, fat_g, carbohydrates_g, proteins_g, nutrition_score, fp_lan, fp_lon, CAST(packaging_label AS INT)
FROM new_kept JOIN all_codes USING (category)
"""


# Reference SQL (DuckDB dialect) over views named like the input tables.
INCREMENTAL_MART_REFRESH_SQL = _refresh_sql()
