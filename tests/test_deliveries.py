"""Deliveries are taken once each, and a stopped series goes on where it stopped."""

import datetime as dt
import os

import pytest

from martkit.plans import loading
from martkit.plans.deliveries import take_deliveries
from martkit.sources.files import read_table


def test_a_stopped_series_resumes_and_takes_each_file_once(spark, odd_tables, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    raw = read_table(spark, odd_tables, "raw_products")
    loading.raw_table(spark, store).overwrite(raw)
    loading.prediction_table(spark, store).create_if_absent()
    # Made-up deliveries: some stored rows as they are, some altered, and products of the ingest file.
    same = raw.where("id % 3 = 0")
    altered = raw.where("id % 3 = 1").withColumn("packaging", raw["id"].cast("string"))
    new = read_table(spark, odd_tables, "selected_products").join(raw, "id", "left_anti").select(*raw.columns)
    files = {}
    for month, rows in ((1, same.union(altered)), (2, altered.union(altered).union(new))):
        files[dt.date(2026, month, 1)] = os.path.join(scratch, f"file-{month}")
        rows.write.parquet(files[dt.date(2026, month, 1)])

    loads, ingest, publish = [], loading.ingest, loading.publish
    monkeypatch.setattr(loading, "ingest", lambda table, rows: loads.append(1) or ingest(table, rows))

    def stopped(table, labelled):
        raise KeyboardInterrupt

    monkeypatch.setattr(loading, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        take_deliveries(spark, store, files, "parquet")
    monkeypatch.setattr(loading, "publish", publish)
    log = take_deliveries(spark, store, files, "parquet").orderBy("month").collect()
    assert len(loads) == 2  # the first file was loaded before the stop and not again

    n_same, n_altered, n_new = same.count(), altered.count(), new.select("id").distinct().count()
    assert [tuple(r)[1:5] for r in log] == [
        (n_same + n_altered, 0, n_altered, n_same),
        (n_altered + n_new, n_new, 0, n_altered),
    ]
    assert log[0]["published_rows"] <= log[1]["published_rows"] == loading.prediction_table(spark, store).read().count()
    assert all(0 < r["mart_rows"] <= r["published_rows"] for r in log)
    assert take_deliveries(spark, store, files, "parquet").orderBy("month").collect() == log and len(loads) == 2
