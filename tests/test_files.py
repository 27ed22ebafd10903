import os

from pyspark.sql import types as T

from martkit.schemas import RAW_PRODUCTS
from martkit.sources.files import csv_scan, csv_sink, dataset_scan, tsv_scan


def test_blank_header_and_quoted_text_survive(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write(',text\n1,"a, ""quoted""\nline"\n2,plain\n')
    df = csv_scan(spark, path)
    assert df.columns == ["_c0", "text"]
    assert sorted(r["text"] for r in df.collect()) == ['a, "quoted"\nline', "plain"]


def test_dump_null_tokens_become_null(spark, scratch):
    path = os.path.join(scratch, "dump.tsv")
    with open(path, "w") as f:
        f.write("extra\tname\tscore\nq\tNA\t1\nq\tn/a\tnull\nq\tnull\t\nq\t\t2.5\nq\t \tNaN\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = tsv_scan(spark, path, schema).collect()
    names = [r["name"] for r in rows]
    assert names == [None, None, None, None, " "]
    assert [r["score"] for r in rows][:4] == [1.0, None, None, 2.5]


def test_stage_folder_reads_every_part_and_skips_markers(spark, scratch):
    rows = [(i, 1.5, 2.5, "47.1,-2.3" if i % 2 else None, 3.0, "" if i == 4 else "x,\"y\"\nz", 0.5) for i in range(10)]
    df = spark.createDataFrame(rows, RAW_PRODUCTS)
    path = csv_sink(df, os.path.join(scratch, "stage"), parts=3)
    files = os.listdir(path)
    assert "_SUCCESS" in files and any(f.endswith(".crc") for f in files)
    back = dataset_scan(spark, path, RAW_PRODUCTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_large_ingest_file_is_shared_by_several_tasks(spark, tables, scratch):
    from martkit.plans.loading import read_ingest_file
    from martkit.sources.files import csv_sink, read_table

    rows = read_table(spark, tables, "selected_products").where("not coalesce(packaging, '') rlike '[\\r\\n]'")
    path = csv_sink(rows.repartition(1), f"{scratch}/file")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole, shared = read_ingest_file(spark, path), read_ingest_file(spark, path, multiline=False)
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert sorted(map(str, whole.collect())) == sorted(map(str, shared.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
