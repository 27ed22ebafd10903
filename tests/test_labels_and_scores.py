"""Rules that explain clusters, stable cluster numbers, missing scores and broken records."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.running import running_sums
from martkit.plans import explain, scores, stable_labels
from martkit.plans.loading import prediction_table
from martkit.plans.mart import build_mart
from martkit.schemas import MART_FEATURES
from martkit.sources.broken_lines import rejoin_broken_records
from martkit.sources.files import read_table


def test_running_sums_over_many_ranges(spark, tmp_path):
    values = [(g, float(v), v % 7, 1) for g in "ab" for v in range(-300, 900, 1 + (g == "b"))]
    rows = spark.createDataFrame(values, "g string, v double, n long, m long").repartition(5)
    got = {(r.g, r.v): (r.n, r.m) for r in running_sums(rows, ["g"], "v", ["n", "m"], f"{tmp_path}/sums").collect()}
    for g, v, _, _ in values:
        upto = [x for x in values if x[0] == g and x[1] <= v]
        assert got[g, v] == (sum(x[2] for x in upto), len(upto))


def best_single_bound(x, y):
    """Products that two rules divided at one bound of one feature get right, over all bounds."""
    best = 0
    for column in x.T:
        order = np.argsort(column, kind="stable")
        seen = np.cumsum(np.eye(y.max() + 1, dtype=int)[y[order]], axis=0)
        ends = np.r_[column[order][1:] != column[order][:-1], True]
        best = max(best, (seen.max(axis=1) + (seen[-1] - seen).max(axis=1))[ends].max())
    return best


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_rules_divide_all_products(spark, request, tmp_path, folder):
    published = read_table(spark, request.getfixturevalue(folder), "published_predictions")
    rules = explain.explain_clusters(published, f"{tmp_path}/out").collect()
    table = published.toPandas()
    x = table[MART_FEATURES].to_numpy(dtype=float)
    x, y = x[np.isfinite(x).all(axis=1)], table["prediction"].to_numpy()[np.isfinite(x).all(axis=1)]
    fits = []
    for r in rules:
        low = np.array([-np.inf if b is None else b for b in r.lower])
        high = np.array([np.inf if b is None else b for b in r.upper])
        fits.append(((x > low) & (x <= high)).all(axis=1))
        counts = np.bincount(y[fits[-1]])
        assert (r.products, r.prediction, r.correct) == (fits[-1].sum(), counts.argmax(), counts.max())
    assert [r.rule for r in rules] == [*range(len(rules))] and 1 < len(rules) <= 8
    assert (np.sum(fits, axis=0) == 1).all()
    assert sum(r.correct for r in rules) >= best_single_bound(x, y)


def test_rules_without_products_or_differences(spark, odd_tables, tmp_path):
    published = read_table(spark, odd_tables, "published_predictions")
    assert explain.explain_clusters(published.limit(0), f"{tmp_path}/none").count() == 0
    same = published.dropna().limit(1)
    rule = explain.explain_clusters(same.union(same), f"{tmp_path}/same").first()
    assert (rule.lower, rule.upper, rule.products, rule.correct) == ([None] * 7, [None] * 7, 2, 2)


def test_renumbering_is_the_best_of_all():
    draw = np.random.default_rng(3)
    for k in (1, 2, 4, 5):
        for _ in range(20):
            counts = draw.integers(0, 6, (k, k))
            kept = {(i, j): int(n) for (i, j), n in np.ndenumerate(counts) if n}
            total = lambda numbers: sum(counts[i, j] for i, j in enumerate(numbers))
            chosen = stable_labels.best_renumbering(kept, k)
            assert sorted(chosen) == [*range(k)]
            assert total(chosen) == max(map(total, permutations(range(k))))


def test_second_publication_changes_nothing(spark, odd_tables, tmp_path):
    table = prediction_table(spark, str(tmp_path))
    published, raw = read_table(spark, odd_tables, "published_predictions"), read_table(spark, odd_tables, "raw_products")
    table.overwrite(published)
    first = stable_labels.publish_stable_labels(table, build_mart(raw), f"{tmp_path}/first")
    first = sorted(map(str, first.collect()))
    again = stable_labels.publish_stable_labels(table, build_mart(raw), f"{tmp_path}/again")
    assert sorted(map(str, again.collect())) == first
    fresh = spark.read.parquet(f"{tmp_path}/first/labelled").select("id", F.col("prediction").alias("fresh"))
    pairs = again.join(fresh, "id").select("prediction", "fresh").distinct().collect()
    assert len(pairs) == len({p.prediction for p in pairs}) == len({p.fresh for p in pairs})


def test_predicted_scores_are_close_and_ignore_held_out_ones(spark, tables, tmp_path):
    dump = read_table(spark, tables, "product_dump")
    rows = scores.fill_missing_scores(dump, f"{tmp_path}/a").toPandas()
    held = rows[rows.held_out]
    assert rows.code.is_unique and np.isfinite(rows.predicted_score).all() and len(held) >= 300
    taught = spark.read.parquet(f"{tmp_path}/a/latest").where("not held_out").agg(F.avg(scores.SCORE)).first()[0]
    assert ((held.score - held.predicted_score) ** 2).mean() <= 0.4 * ((held.score - taught) ** 2).mean()
    assert spark.read.parquet(f"{tmp_path}/a/products").where(f"{scores.SCORE} is null").count() == 0

    other = F.when(F.col("code").endswith("0"), F.col(scores.SCORE) * -3).otherwise(F.col(scores.SCORE))
    changed = dump.union(dump).repartition(3).withColumn(scores.SCORE, other)
    again = scores.fill_missing_scores(changed, f"{tmp_path}/b").toPandas()
    both = rows.merge(again, on="code")
    latest_may_differ = both.code.isin(dump.groupBy("code", "created_t", "last_modified_t").count().where("count > 1").toPandas().code)
    assert (both.predicted_score_x == both.predicted_score_y)[~latest_may_differ].all() and len(both) == len(rows)


def test_scores_without_anything_to_learn_from(spark, odd_tables, tmp_path):
    dump = read_table(spark, odd_tables, "product_dump").withColumn(scores.SCORE, F.lit(None).cast("double"))
    assert {r.predicted_score for r in scores.fill_missing_scores(dump, f"{tmp_path}/out").collect()} == {0.0}


@pytest.mark.parametrize("block", ["40", "100000"])
def test_broken_records_are_rejoined_wherever_files_are_divided(spark, tmp_path, block):
    # Made up: texts with line breaks at either end, blank lines and carriage returns.
    texts = ["plain", "two\nlines", "\n", "\n\nlate", "end\n", "a\r\nb\r", " ", "", "é\n\n\nü"]
    rows = [(a, b, i) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    with open(tmp_path / "dump.txt", "w", newline="") as file:
        file.writelines(f"{a}\t{b}\t{n}\n" for a, b, n in rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, block)
        schema = spark.createDataFrame([], "a string, b string, n long").schema
        got = rejoin_broken_records(spark, f"{tmp_path}/dump.txt", schema, f"{tmp_path}/lines").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.n, r.a, r.b) for r in got if r.a and r.b) == sorted((n, a, b) for a, b, n in rows if a and b)
    assert len(got) == len(rows) and sum(r.a is None for r in got) == len(texts)
