"""Laws of the jobs whose labels come from k-means, checked against the tables they read."""

import os

import numpy as np
import pytest

from martkit.plans import clustering, loading
from martkit.plans.mart import build_mart
from martkit.schemas import DUMP_FEATURES, MART_FEATURES
from martkit.sources.files import read_table


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def assert_mart_rows_published(out, mart_rows, published):
    for i, m in mart_rows.items():
        r = out[i]
        assert 0 <= r["prediction"] <= 3
        assert r["packaging_label"] == m["packaging_label"]
        assert r["nutrition_score"] == int(m["nutrition_score"])
        for c in ("fat_g", "carbohydrates_g", "proteins_g"):
            assert r[c] == m[c]
        assert r["fp_lan"] == np.float32(m["fp_lan"]) and r["fp_lon"] == np.float32(m["fp_lon"])
    for i, p in published.items():
        if i not in mart_rows:
            assert out[i] == p


def test_publish_replaces_mart_ids_and_keeps_others(spark, odd_tables):
    out = by_id(loading.publish_predictions_job(spark, odd_tables))
    mart_rows = by_id(build_mart(read_table(spark, odd_tables, "raw_products")).rows)
    published = by_id(read_table(spark, odd_tables, "published_predictions"))
    assert set(out) == set(mart_rows) | set(published)
    assert_mart_rows_published(out, mart_rows, published)


def test_chain_restarts_from_finished_stages(spark, odd_tables, scratch):
    store = os.path.join(scratch, "store")
    loading.raw_table(spark, store).overwrite(read_table(spark, odd_tables, "raw_products"))
    loading.prediction_table(spark, store).overwrite(read_table(spark, odd_tables, "published_predictions"))
    run = os.path.join(scratch, "run")
    file = os.path.join(odd_tables, "selected_products.parquet")
    first = by_id(loading.load_cluster_publish(spark, store, file, file_format="parquet", run=run))
    version = loading.prediction_table(spark, store).version()
    again = by_id(loading.load_cluster_publish(spark, store, file, file_format="parquet", run=run))
    assert loading.prediction_table(spark, store).version() == version
    assert again == first
    mart_rows = by_id(spark.read.parquet(os.path.join(run, "mart-*", "rows")))
    published = by_id(read_table(spark, odd_tables, "published_predictions"))
    assert_mart_rows_published(first, mart_rows, published)


def test_chain_resumes_a_half_written_stage_and_loads_the_next_file(spark, odd_tables, scratch, monkeypatch):
    store, run = os.path.join(scratch, "store"), os.path.join(scratch, "run")
    loading.raw_table(spark, store).overwrite(read_table(spark, odd_tables, "raw_products"))
    file = os.path.join(odd_tables, "selected_products.parquet")
    export, calls = loading.export_csv, []

    def stopped(df, path, what):
        calls.append(path)
        raise KeyboardInterrupt

    monkeypatch.setattr(loading, "export_csv", stopped)
    with pytest.raises(KeyboardInterrupt):
        loading.load_cluster_publish(spark, store, file, file_format="parquet", run=run)
    monkeypatch.setattr(loading, "export_csv", export)
    resumed = by_id(loading.load_cluster_publish(spark, store, file, file_format="parquet", run=run))
    assert len(calls) == 1 and resumed
    assert spark.read.option("header", True).csv(os.path.join(run, "labelled-*", "csv")).count() > 0
    # a made-up next file with one new product, loaded by a plain second call
    one = spark.read.parquet(file).dropna().limit(1).selectExpr("-5L as id", "* except (id)")
    one.write.parquet(os.path.join(scratch, "next"))
    assert -5 in by_id(loading.load_cluster_publish(spark, store, os.path.join(scratch, "next"), file_format="parquet"))


def test_cluster_to_table_laws(spark, tables, scratch):
    out = loading.cluster_to_table(spark, os.path.join(scratch, "store"), read_table(spark, tables, "product_dump"))
    rows = out.collect()
    assert len({r["id"] for r in rows}) == len(rows) > 0
    assert {r["prediction"] for r in rows} <= {0, 1, 2, 3}
    x = np.array([[float(r[c]) for c in DUMP_FEATURES] for r in rows])
    centred = x - x.mean(axis=0)
    labels = np.array([r["prediction"] for r in rows])
    sse = sum(((centred[labels == j] - centred[labels == j].mean(axis=0)) ** 2).sum() for j in set(labels))
    assert sse <= (centred**2).sum()


def test_standardized_cost_bound(spark, tables):
    rows = clustering.kmeans_standardized_job(spark, tables).collect()
    x = np.array([[float(r[c]) for c in MART_FEATURES] for r in rows])
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = np.array([r["prediction"] for r in rows])
    sse = sum(((z[labels == j] - z[labels == j].mean(axis=0)) ** 2).sum() for j in set(labels))
    assert sse <= 7 * (len(rows) - 1) + 1e-6


def test_rescore_relabels_only_changed_ids(spark, odd_tables):
    out = by_id(loading.rescore_changed_products_job(spark, odd_tables))
    published = by_id(read_table(spark, odd_tables, "published_predictions"))
    changed = {r[0] for r in read_table(spark, odd_tables, "product_updates").select("id").distinct().collect()}
    for i, p in published.items():
        if i not in changed:
            assert out[i] == p
    assert {r["prediction"] for r in out.values()} <= set(
        r[0] for r in read_table(spark, odd_tables, "published_predictions").select("prediction").distinct().collect()
    )


def test_chain_reads_an_export_file_with_its_headers(spark, odd_tables, scratch):
    from pyspark.sql import functions as F

    from martkit.sources.files import csv_sink

    selected = read_table(spark, odd_tables, "selected_products")
    # the export's header line as the exporting tool writes it: blank index name, hyphenated score
    renamed = {"id": "", "nutrition_score_fr_100g": "nutrition-score-fr_100g"}
    export = csv_sink(selected.select(*[F.col(c).alias(renamed.get(c, c)) for c in selected.columns]), os.path.join(scratch, "export"))
    results = []
    for name, file, fmt in (("csv", export, "csv"), ("parquet", os.path.join(odd_tables, "selected_products.parquet"), "parquet")):
        store = os.path.join(scratch, name)
        loading.raw_table(spark, store).overwrite(read_table(spark, odd_tables, "raw_products"))
        loading.load_cluster_publish(spark, store, file, file_format=fmt, run=os.path.join(scratch, f"run-{name}"))
        results.append(sorted(str(tuple(r)) for r in loading.raw_table(spark, store).read().collect()))
    assert results[0] == results[1]
