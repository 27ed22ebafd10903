"""Repairs of stored products, withdrawn deliveries and feature drift."""

import pytest

from martkit.plans import changes, decimal_slips, drift, loading, withdrawal
from martkit.sources.files import read_table
from tests.oracle import assert_same_rows

CASES = {
    "repair_decimal_slips": (decimal_slips.repair_decimal_slips_job, decimal_slips.REPAIR_DECIMAL_SLIPS_SQL),
    "feature_drift": (drift.feature_drift_job, drift.FEATURE_DRIFT_SQL),
    "withdraw_faulty_delivery": (withdrawal.withdraw_faulty_delivery_job, withdrawal.WITHDRAW_FAULTY_DELIVERY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_job_matches_reference_sql(spark, request, name, folder):
    job, sql = CASES[name]
    folder = request.getfixturevalue(folder)
    assert_same_rows(job(spark, folder), sql, folder)


def test_repaired_products_are_sound(spark, odd_tables, tmp_path):
    report = decimal_slips.repair_decimal_slips(read_table(spark, odd_tables, "product_dump"), f"{tmp_path}/out")
    repaired = report.where("column_name is not null").select("code")
    products = decimal_slips.find_slips(spark.read.parquet(f"{tmp_path}/out/products"))
    assert repaired.count() == products.join(repaired, "code").where("sound").count() > 0
    assert products.where("not sound").count() == spark.read.parquet(f"{tmp_path}/out/review").count()


def test_equal_features_have_no_distance(spark, odd_tables):
    published = read_table(spark, odd_tables, "published_predictions")
    twice = published.union(published)
    assert {r.distance for r in drift.feature_drift(published, twice).collect()} == {0.0}
    assert [tuple(r)[1:] for r in drift.feature_drift(published.limit(0), published.limit(0)).collect()] == [(None,) * 3] * 6


def test_withdrawn_table_equals_one_without_the_day(spark, odd_tables, tmp_path):
    raw, updates = read_table(spark, odd_tables, "raw_products"), read_table(spark, odd_tables, "product_updates")
    day = withdrawal.busiest_day(updates)
    table, other = (loading.raw_table(spark, f"{tmp_path}/{name}") for name in ("all", "without"))
    for t, some in ((table, updates), (other, updates.where(f"{withdrawal.ARRIVAL_DAY} <> {day}"))):
        t.overwrite(raw)
        changes.keyed_upsert(t, some)
    for turn in ("first", "again"):
        withdrawal.withdraw_day(table, raw, updates, day, f"{tmp_path}/{turn}")
        assert table.read().exceptAll(other.read()).count() == other.read().exceptAll(table.read()).count() == 0
