import os

import pytest
from pyspark.sql import types as T

from martkit.sources.tables import KeyedTable, conform_schema, reduce_to_key

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def table(spark, scratch):
    return KeyedTable(spark, os.path.join(scratch, "ns", "t"), SCHEMA, ["id"])


def test_batch_replaces_whole_rows_and_last_in_batch_wins(spark, scratch):
    t = table(spark, scratch)
    t.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    batch = spark.createDataFrame([(2, None, 1), (3, "c", 2), (3, "d", 3)], "id long, v string, o int")
    t.upsert(reduce_to_key(batch, ["id"], ["o"]).select("id", "v"))
    assert sorted(t.read().collect()) == [(1, "a"), (2, None), (3, "d")]


def test_upsert_is_idempotent(spark, scratch):
    t = table(spark, scratch)
    t.overwrite(spark.createDataFrame([(1, "a")], SCHEMA))
    batch = spark.createDataFrame([(1, "b"), (2, "c")], SCHEMA)
    t.upsert(batch)
    first = sorted(t.read().collect())
    t.upsert(batch)
    assert sorted(t.read().collect()) == first == [(1, "b"), (2, "c")]


def test_unfinished_version_is_ignored(spark, scratch):
    t = table(spark, scratch)
    t.overwrite(spark.createDataFrame([(1, "a")], SCHEMA))
    # what a stopped job leaves: part files without a list, or with half of one
    for version, listed in ((2, None), (3, '{"parts": 16, "fold')):
        spark.createDataFrame([(9, "partial", 0)], "id long, v string, _part int").write.partitionBy("_part").parquet(
            t._version_path(version)
        )
        if listed:
            with open(os.path.join(t._version_path(version), "_parts.json"), "w") as file:
                file.write(listed)
    assert len(t.unfinished()) == 2 and t.version() == 1 and t.read().collect() == [(1, "a")]
    t.upsert(spark.createDataFrame([(2, "b")], SCHEMA))
    assert sorted(t.read().collect()) == [(1, "a"), (2, "b")]


def part_folders(t):
    return {part: os.path.join(t._version_path(v), f"_part={part}") for part, v in t._current()["folders"].items()}


def test_one_row_upsert_leaves_other_parts_alone(spark, scratch):
    t = table(spark, scratch)
    t.overwrite(spark.range(500).selectExpr("id", "'old' as v"))
    before = part_folders(t)
    t.upsert(spark.createDataFrame([(7, "new")], SCHEMA))
    after = part_folders(t)
    assert len(before) == 16 and sum(before[p] != after[p] for p in before) == 1
    assert t.read().where("v = 'new'").collect() == [(7, "new")] and t.read().count() == 500
    t.drop_replaced()
    assert sum(os.path.exists(f) for f in before.values()) == 15 and t.read().count() == 500


def test_delete_drops_known_keys_only(spark, scratch):
    t = table(spark, scratch)
    t.overwrite(spark.range(40).selectExpr("id", "'x' as v"))
    t.delete(spark.range(35, 60))
    assert sorted(r["id"] for r in t.read().collect()) == list(range(35))
    t.upsert(spark.createDataFrame([(1, "kept"), (50, "new")], SCHEMA), removed=spark.range(0, 35))
    assert sorted(t.read().collect()) == [(1, "kept"), (50, "new")]
    t.delete(spark.range(60))
    assert t.read().count() == 0 and t.exists()


def test_null_key_and_out_of_range_fail(spark, scratch):
    t = table(spark, scratch)
    t.create_if_absent()
    with pytest.raises(Exception):
        t.upsert(spark.createDataFrame([(None, "x")], SCHEMA))
    narrow = T.StructType([T.StructField("id", T.IntegerType())])
    with pytest.raises(Exception):
        conform_schema(spark.createDataFrame([(8_589_934_592,)], "id long"), narrow).collect()


def test_null_key_fails_even_when_nobody_reads_it(spark):
    rows = conform_schema(spark.createDataFrame([(None, "x"), (1, "y")], SCHEMA), SCHEMA, not_null=["id"])
    for read in (rows, rows.drop("id")):
        with pytest.raises(Exception, match="NULL id"):
            read.count()


def test_event_order_keeps_newer_stored_row(spark, scratch):
    schema = T.StructType(SCHEMA.fields + [T.StructField("t", T.LongType())])
    t = KeyedTable(spark, os.path.join(scratch, "ev"), schema, ["id"])
    t.overwrite(spark.createDataFrame([(1, "new", 10), (2, "base", None)], schema))
    t.upsert(spark.createDataFrame([(1, "late", 5), (2, "change", 1)], schema), order_by=["t"])
    assert sorted(t.read().collect()) == [(1, "new", 10), (2, "change", 1)]


def test_connector_route_round_trips_with_a_file_source(spark, scratch):
    from martkit.sources.tables import connector_append, connector_scan

    path = os.path.join(scratch, "connector")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    connector_append(rows, "parquet", path=path)
    connector_append(rows.limit(1), "parquet", path=path)
    assert connector_scan(spark, "parquet", path=path).count() == 3
