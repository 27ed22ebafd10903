"""A refreshed mart keeps codes and unchanged rows, whatever the order in which changes arrive."""

from pyspark.sql import functions as F

from martkit.plans.mart import build_mart
from martkit.plans.refresh import INCREMENTAL_MART_REFRESH_SQL, StoredMart, incremental_mart_refresh_job
from martkit.sources.files import read_table
from tests.oracle import assert_same_rows


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_job_matches_reference_sql(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same_rows(incremental_mart_refresh_job(spark, folder), INCREMENTAL_MART_REFRESH_SQL, folder)


def test_codes_and_unchanged_rows_survive_refreshes_in_any_order(spark, odd_tables, scratch):
    raw, changes = read_table(spark, odd_tables, "raw_products"), read_table(spark, odd_tables, "product_updates")
    mart = StoredMart.at(spark, f"{scratch}/mart")
    mart.publish(raw)
    first = build_mart(raw).rows
    assert rows(mart.read()) == rows(first)
    assert rows(mart.refresh(changes.where("false"), f"{scratch}/0")) == rows(first)
    codes = {r["packaging"]: r["packaging_label"] for r in mart.codes.read().collect()}
    half = changes.approxQuantile("seq", [0.5], 0.0)[0]
    for turn, part in enumerate([F.col("seq") > half, F.col("seq") <= half, F.lit(True)]):
        refreshed = mart.refresh(changes.where(part), f"{scratch}/{turn + 1}")
        later = {r["packaging"]: r["packaging_label"] for r in mart.codes.read().collect()}
        assert codes.items() <= later.items() and sorted(later.values()) == list(range(len(later)))
        codes = later
    in_one_go = incremental_mart_refresh_job(spark, odd_tables).drop("packaging_label")
    assert rows(refreshed.drop("packaging_label")) == rows(in_one_go)
    unchanged = lambda df: rows(df.join(changes, "id", "left_anti"))
    assert unchanged(refreshed) == unchanged(first)
