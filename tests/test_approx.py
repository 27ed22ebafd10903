"""Estimates against exact answers computed from the same tables, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from martkit.plans import approx, dump
from martkit.sources.files import read_table


def test_distinct_codes_within_five_percent(spark, tables):
    d = read_table(spark, tables, "product_dump")
    exact = d.select(F.count_distinct("code")).first()[0]
    est = approx.approx_distinct_codes_job(spark, tables).first()["distinct_codes"]
    assert abs(est - exact) <= 0.05 * exact
    per = {r["main_category"]: r["est_products"] for r in approx.approx_distinct_codes_per_category_job(spark, tables).collect()}
    true = {r[0]: r[1] for r in d.groupBy("main_category").agg(F.count_distinct("code")).collect()}
    assert per.keys() == true.keys()
    assert all(abs(per[k] - true[k]) <= 0.05 * true[k] + 1 for k in true)


def test_quantile_ranks_within_one_percent(spark, tables):
    d = read_table(spark, tables, "product_dump")
    got = {r["column_name"]: r for r in approx.approx_nutrient_quantiles_job(spark, tables).collect()}
    for c in approx.NUTRIENTS:
        values = sorted(r[0] for r in d.select(c).collect() if r[0] is not None and not math.isnan(r[0]))
        n = len(values)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[c][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_values_and_fill_values_within_tolerance(spark, tables):
    d = read_table(spark, tables, "product_dump")
    n = d.count()
    counts = {r[0]: r[1] for r in d.where(F.col("packaging").isNotNull()).groupBy("packaging").count().collect()}
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    top = {r["packaging"]: r["est_rows"] for r in approx.approx_top_packaging_job(spark, tables).collect()}
    assert len(top) <= 20
    assert all(abs(top[v] - counts[v]) <= 0.005 * n for v in top)
    assert all(v in top for v, c in counts.items() if c > c20 + 0.01 * n)
    assert all(counts[v] >= c20 - 0.01 * n for v in top)
    raw = read_table(spark, tables, "raw_products")
    rows = raw.count()
    fills = {r["column_name"]: r["fill_value"] for r in approx.approx_fill_values_job(spark, tables).collect()}
    for c in ("packaging", "first_packaging_code_geo"):
        per = {r[0]: r[1] for r in raw.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        assert per[fills[c]] >= max(per.values()) - 0.01 * rows


def test_stratified_sample_is_repeatable_and_sized(spark, tables):
    first = dump.stratified_product_sample_job(spark, tables)
    again = dump.stratified_product_sample_job(spark, tables)
    codes = sorted(r["code"] for r in first.collect())
    assert codes == sorted(r["code"] for r in again.collect()) and len(codes) == len(set(codes))
    latest = dump.dump_latest_versions_job(spark, tables)
    sizes = {r[0]: r[1] for r in latest.groupBy("main_category").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("main_category").count().collect()}
    for cat, size in sizes.items():
        assert abs(kept.get(cat, 0) - 0.01 * size) <= 4 * math.sqrt(0.01 * size) + 2
