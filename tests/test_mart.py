import pytest
from pyspark.sql import functions as F

from martkit.plans.dump import clean_dump
from martkit.plans.mart import build_mart
from martkit.schemas import PRODUCT_DUMP, RAW_PRODUCTS

G = "47.833333,-0.333333"
GOLDEN = [
    (0, "Carton,Plastique", 10.0, 50.0, 5.0, 12.0, G),
    (1, "Carton,Plastique", 0.5, 12.0, 0.25, -2.0, G),
    (2, "Carton,Plastique", None, 20.0, 3.0, 4.0, G),
    (3, None, 30.0, 1.0, 20.0, 15.0, None),
    (4, None, 2.0, 70.0, 9.0, 0.0, None),
    (5, None, 1.0, 5.0, 3.5, 1.0, "48.1"),
    (6, None, 8.0, 8.0, 8.0, 3.0, None),
    (7, "Verre", 0.0, 4.0, 0.0, 2.0, None),
    (8, "VERRE", 99.0, 0.0, 0.0, 11.0, "45.75,4.85"),
    (9, "Boîte", 5.0, 0.5, 25.0, -1.0, "x,y"),
    (10, "sachet", 35.0, 55.0, 6.0, 21.0, "45.75,4.85"),
]


@pytest.fixture()
def golden_raw(spark):
    rows = [(r[0], r[3], r[2], r[6], r[5], r[1], r[4]) for r in GOLDEN]
    return spark.createDataFrame(rows, RAW_PRODUCTS)


def test_golden_mart(golden_raw):
    mart = build_mart(golden_raw)
    got = sorted(tuple(r) for r in mart.rows.collect())
    lat, lon = 47.833333, -0.333333
    expected = [
        (0, 10.0, 50.0, 5.0, 12.0, lat, lon, 1),
        (1, 0.5, 12.0, 0.25, -2.0, lat, lon, 1),
        (3, 30.0, 1.0, 20.0, 15.0, lat, lon, 0),
        (4, 2.0, 70.0, 9.0, 0.0, lat, lon, 0),
        (6, 8.0, 8.0, 8.0, 3.0, lat, lon, 0),
        (7, 0.0, 4.0, 0.0, 2.0, lat, lon, 2),
        (8, 99.0, 0.0, 0.0, 11.0, 45.75, 4.85, 2),
        (10, 35.0, 55.0, 6.0, 21.0, 45.75, 4.85, 3),
    ]
    assert got == expected
    assert mart.fill.packaging == "Carton" and mart.fill.geo == G


def test_golden_clean_dump(spark):
    rows = []
    for i, pk, fat, carbs, prot, score, geo in GOLDEN:
        rows.append(
            (f"{i:013d}", f"name {i}", None, pk, "en:snacks", None, geo, None, None, fat, carbs, prot, None, None,
             score, 0, i)
        )
    dump = spark.createDataFrame(rows, PRODUCT_DUMP)
    got = sorted(tuple(r) for r in clean_dump(dump).rows.collect())
    lat, lon = 47.83, -0.33
    expected = [
        (0, 1, 12, 10.0, 50.0, 5.0, lat, lon),
        (1, 1, -2, 0.5, 12.0, 0.25, lat, lon),
        (2, 1, 15, 30.0, 1.0, 20.0, lat, lon),
        (3, 1, 0, 2.0, 70.0, 9.0, lat, lon),
        (4, 1, 1, 1.0, 5.0, 3.5, 48.1, None),
        (5, 1, 3, 8.0, 8.0, 8.0, lat, lon),
        (6, 3, 2, 0.0, 4.0, 0.0, lat, lon),
        (7, 3, 11, 99.0, 0.0, 0.0, 45.75, 4.85),
        (8, 0, -1, 5.0, 0.5, 25.0, None, None),
        (9, 2, 21, 35.0, 55.0, 6.0, 45.75, 4.85),
    ]
    assert got == expected


def test_mart_is_complete(spark, odd_tables):
    from martkit.sources.files import read_table

    mart = build_mart(read_table(spark, odd_tables, "raw_products")).rows
    assert mart.dropna().count() == mart.count() > 0
    labels = [r[0] for r in mart.select("packaging_label").distinct().collect()]
    assert sorted(labels) == list(range(len(labels)))
    assert mart.select(F.count_distinct("id")).first()[0] == mart.count()


def test_mart_ignores_input_partitioning(spark, odd_tables):
    from martkit.sources.files import read_table

    raw = read_table(spark, odd_tables, "raw_products")
    one = sorted(str(tuple(r)) for r in build_mart(raw.coalesce(1)).rows.collect())
    many = sorted(str(tuple(r)) for r in build_mart(raw.repartition(7)).rows.collect())
    assert one == many


def test_centred_features_average_to_zero(spark, tables):
    from martkit.plans.mart import center_mart_features_job

    rows = center_mart_features_job(spark, tables).collect()
    for i in range(7):
        column = [r["centred"][i] for r in rows]
        assert abs(sum(column) / len(column)) < 1e-6


def test_imputation_keeps_present_values(spark, odd_tables):
    from martkit.plans.raw import impute_modes_job
    from martkit.sources.files import read_table

    raw = {r["id"]: r for r in read_table(spark, odd_tables, "raw_products").collect()}
    for r in impute_modes_job(spark, odd_tables).collect():
        before = raw[r["id"]]
        for c in ("packaging", "first_packaging_code_geo"):
            if before[c] is not None:
                assert r[c] == before[c]
            else:
                assert r[c] is not None
