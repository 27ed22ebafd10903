"""Laws of removals: arrival order, repeats and late changes make no difference."""

import os

from pyspark.sql import functions as F

from martkit.plans.loading import prediction_table
from martkit.plans.removals import (
    PRODUCT_VERSION_HISTORY_SQL,
    SYNC_REMOVED_PRODUCTS_SQL,
    present_products,
    product_version_history_job,
    sync_products,
    sync_removed_products_job,
    synced_raw_table,
    version_history,
)
from martkit.sources.files import read_table
from tests.oracle import assert_same_rows


def rows(df):
    """Rows as text, so NaN values compare equal."""
    return sorted(str(tuple(r)) for r in df.collect())


def test_jobs_match_reference_sql(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same_rows(sync_removed_products_job(spark, folder), SYNC_REMOVED_PRODUCTS_SQL, folder)
        assert_same_rows(product_version_history_job(spark, folder), PRODUCT_VERSION_HISTORY_SQL, folder)


def test_newest_first_and_repeated_runs_give_the_same_tables(spark, tables, scratch):
    raw, changes, removals, published = (
        read_table(spark, tables, n) for n in ("raw_products", "product_updates", "product_removals", "published_predictions")
    )
    results = []
    for name, early_first in (("forward", True), ("backward", False)):
        table = synced_raw_table(spark, os.path.join(scratch, name), raw)
        labels = prediction_table(spark, os.path.join(scratch, name))
        labels.overwrite(published)
        half = changes.approxQuantile("seq", [0.5], 0.0)[0]
        early = F.col("seq") <= half
        for part in [early, ~early] if early_first else [~early, early, early]:
            sync_products(table, labels, changes.where(part), removals.where(part))
        again = labels.read().count()
        sync_products(table, labels, changes, removals)
        present = present_products(table)
        results.append(rows(present))
        # Withdrawn labels do not come back with their product; all others stay, unless it was removed.
        assert labels.read().count() == again < published.count()
        assert labels.read().join(table.read().where("_removed"), "id").count() == 0
    assert results[0] == results[1]
    open_versions = version_history(raw, changes, removals).where("valid_to is null").select(*raw.columns)
    assert rows(open_versions) == results[0]


def test_a_late_older_change_does_not_bring_a_product_back(spark, scratch):
    # made-up events of one product: removed on day 2; a change of day 1 arrives later, one of day 3 last
    def change(seq, day, packaging):
        return spark.sql(
            f"select {seq}L seq, 1L id, 1f carbohydrates_100g, 1f fat_100g, '1,2' first_packaging_code_geo,"
            f" 1f nutrition_score_fr_100g, '{packaging}' packaging, 1f proteins_100g, timestamp'2026-01-0{day}' updated_at"
        )

    removal = spark.sql("select 1L seq, 1L id, timestamp'2026-01-02' removed_at")
    table = synced_raw_table(spark, os.path.join(scratch, "raw"), change(0, 1, "first"))
    labels = prediction_table(spark, scratch)
    labels.create_if_absent()
    none = removal.where("false")
    assert sync_products(table, labels, change(1, 1, "x").where("false"), removal).count() == 0
    assert sync_products(table, labels, change(2, 1, "late"), none).count() == 0
    assert sync_products(table, labels, change(3, 2, "same moment"), none).count() == 0
    assert [r["packaging"] for r in sync_products(table, labels, change(4, 3, "back"), none).collect()] == ["back"]
