"""Streaming jobs survive a restart: a second run from the checkpoint picks up only new files."""

import os

from pyspark.sql import functions as F

from martkit.plans.changes import apply_changes
from martkit.sources.files import read_table
from martkit.streaming.feed import read_feed, stream_ingest_updates, stream_raw_table


def rows(df):
    """Rows as text, so NaN values compare equal."""
    return sorted(str(tuple(r)) for r in df.collect())


def test_restart_continues_where_it_stopped(spark, tables, scratch):
    updates = read_table(spark, tables, "product_updates")
    raw = read_table(spark, tables, "raw_products")
    feed_dir = os.path.join(scratch, "feed")
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    updates.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(feed_dir, "a"))
    table = stream_raw_table(spark, os.path.join(scratch, "raw"), raw)
    checkpoint = os.path.join(scratch, "chk")
    feed = read_feed(spark, feed_dir + "/*", pattern="part-*.parquet")
    first = stream_ingest_updates(spark, table, feed, checkpoint)
    assert first.count() > 0
    versions_after_first = table.version()
    updates.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(feed_dir, "b"))
    final = stream_ingest_updates(spark, table, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), checkpoint)
    assert table.version() > versions_after_first
    expected = apply_changes(raw, updates.dropDuplicates(["seq"]))
    assert rows(final) == rows(expected)
    again = stream_ingest_updates(spark, table, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), checkpoint)
    assert rows(again) == rows(final)


def test_dedupe_remembers_seen_changes_across_restarts(spark, tables, scratch):
    from martkit.streaming.feed import stream_distinct_changes

    updates = read_table(spark, tables, "product_updates")
    feed_dir = os.path.join(scratch, "feed")
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    early = updates.where(F.col("seq") <= cut)
    early.coalesce(1).write.parquet(os.path.join(feed_dir, "a"))
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    first = stream_distinct_changes(spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), out, checkpoint)
    assert first.count() == early.select("seq").distinct().count()
    # a later delivery that repeats the newest tenth of the first file's changes (redeliveries made up for the test)
    repeats = early.where(F.col("seq") > cut * 0.9)
    updates.where(F.col("seq") > cut).unionByName(repeats).coalesce(1).write.parquet(os.path.join(feed_dir, "b"))
    final = stream_distinct_changes(spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), out, checkpoint)
    assert final.count() == final.select("seq").distinct().count() == updates.select("seq").distinct().count()


def test_hourly_counts_combine_across_a_restart(spark, tables, scratch):
    from martkit.streaming.feed import hourly_pairs_table, stream_hourly_counts

    updates = read_table(spark, tables, "product_updates")
    feed_dir = os.path.join(scratch, "feed")
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    updates.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(feed_dir, "a"))
    pairs = hourly_pairs_table(spark, os.path.join(scratch, "pairs"))
    checkpoint = os.path.join(scratch, "chk")
    stream_hourly_counts(spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), pairs, checkpoint)
    updates.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(feed_dir, "b"))
    got = stream_hourly_counts(spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), pairs, checkpoint)
    distinct = updates.dropDuplicates(["seq"])
    expected = distinct.groupBy(F.window("updated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("products")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "changes", "products")
    assert rows(got) == rows(expected)


def test_quarantine_and_upsert_across_a_restart(spark, tables, scratch):
    from martkit.plans.changes import is_late
    from martkit.streaming.feed import quarantine_table, stream_late_changes

    updates = read_table(spark, tables, "product_updates")
    raw = read_table(spark, tables, "raw_products")
    feed_dir = os.path.join(scratch, "feed")
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    updates.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(feed_dir, "a"))
    quarantine = quarantine_table(spark, os.path.join(scratch, "quarantine"))
    table = stream_raw_table(spark, os.path.join(scratch, "raw"), raw)
    checkpoint = os.path.join(scratch, "chk")
    stream_late_changes(spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), quarantine, table, checkpoint)
    updates.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(feed_dir, "b"))
    late = stream_late_changes(
        spark, read_feed(spark, feed_dir + "/*", pattern="part-*.parquet"), quarantine, table, checkpoint
    )
    distinct = updates.dropDuplicates(["seq"])
    assert sorted(r["seq"] for r in late.collect()) == sorted(r["seq"] for r in distinct.where(is_late()).collect())
    expected = apply_changes(raw, distinct.where(~is_late()))
    assert rows(table.read().select(*raw.columns)) == rows(expected)


def test_streaming_run_restores_the_session_setting(spark, tables, scratch):
    from martkit.streaming.feed import stream_distinct_changes

    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = stream_distinct_changes(
        spark, read_feed(spark, tables), os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    )
    assert out.count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_changes_delivered_newest_first_are_all_kept(spark, tables, scratch):
    from martkit.plans.changes import is_late
    from martkit.streaming.feed import (
        hourly_pairs_table,
        quarantine_table,
        stream_distinct_changes,
        stream_hourly_counts,
        stream_late_changes,
    )

    updates = read_table(spark, tables, "product_updates")
    raw = read_table(spark, tables, "raw_products")
    distinct = updates.dropDuplicates(["seq"])
    feed_dir = os.path.join(scratch, "feed")
    cut = updates.approxQuantile("seq", [0.5], 0.0)[0]
    table = stream_raw_table(spark, os.path.join(scratch, "raw"), raw)
    on_time = stream_raw_table(spark, os.path.join(scratch, "on_time"), raw)
    quarantine = quarantine_table(spark, os.path.join(scratch, "quarantine"))
    pairs = hourly_pairs_table(spark, os.path.join(scratch, "pairs"))
    for part, delivered in (("a", F.col("seq") > cut), ("b", F.col("seq") <= cut)):
        updates.where(delivered).coalesce(1).write.parquet(os.path.join(feed_dir, part))
        feed = read_feed(spark, feed_dir + "/*", pattern="part-*.parquet")
        place = lambda name: os.path.join(scratch, name)
        ingested = stream_ingest_updates(spark, table, feed, place("chk1"))
        passed = stream_distinct_changes(spark, feed, place("out"), place("chk2"))
        hourly = stream_hourly_counts(spark, feed, pairs, place("chk3"))
        late = stream_late_changes(spark, feed, quarantine, on_time, place("chk4"))
    assert rows(ingested) == rows(apply_changes(raw, distinct))
    assert rows(passed.select("seq")) == rows(distinct.select("seq"))
    assert hourly.agg(F.sum("changes")).first()[0] == distinct.count()
    assert rows(late.select("seq")) == rows(distinct.where(is_late()).select("seq"))


def test_a_feed_may_be_a_folder_of_files(spark, tables, scratch):
    from martkit.streaming.feed import stream_dedupe_changes_job, stream_score_changes_job

    for name, files in (("product_updates", 3), ("raw_products", 2)):
        read_table(spark, tables, name).repartition(files).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    changes = read_table(spark, tables, "product_updates").distinct()
    assert rows(stream_dedupe_changes_job(spark, scratch)) == rows(changes)
    scored = stream_score_changes_job(spark, scratch)
    expected = stream_score_changes_job(spark, tables)
    assert scored.count() > 0 and rows(scored.select("seq", "id")) == rows(expected.select("seq", "id"))
