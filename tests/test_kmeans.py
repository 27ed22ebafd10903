import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.kmeans import fit_kmeans, lloyd_first_k
from martkit.plans.clustering import cluster_products, kmeans_first_k_job
from martkit.plans.mart import load_mart
from martkit.schemas import MART_FEATURES

POINTS = [(0, -1.0, 0.0), (1, 99.0, 0.0), (2, -1.0, 100.0), (3, 99.0, 100.0),
          (4, 1.0, 0.0), (5, 101.0, 0.0), (6, 1.0, 100.0), (7, 101.0, 100.0)]


def test_four_separated_pairs(spark):
    df = spark.createDataFrame(POINTS, "id int, x double, y double")
    model = fit_kmeans(df, ["x", "y"], 4, seed=7)
    assert model.scaling.means == [50.0, 50.0]
    assert sorted(model.centroids) == [[-50.0, -50.0], [-50.0, 50.0], [50.0, -50.0], [50.0, 50.0]]
    scored = model.assign(df, distance="d").collect()
    groups = {}
    for r in scored:
        groups.setdefault(r["prediction"], set()).add(r["id"])
    assert sorted(map(sorted, groups.values())) == [[0, 4], [1, 5], [2, 6], [3, 7]]
    assert sum(r["d"] for r in scored) == pytest.approx(8.0)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 1.0), (2, 5.0), (3, 5.0)], "id int, x double")
    assert len(fit_kmeans(df, ["x"], 4).centroids) == 2


def brute_force_lloyd(x, ids, k, rounds=10):
    order = np.argsort(ids, kind="stable")
    cents = x[order[:k]].copy()
    for _ in range(rounds):
        dist = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        label = dist.argmin(axis=1)
        for j in range(k):
            members = x[label == j]
            if len(members):
                cents[j] = np.floor(members.mean(axis=0) * 1e6 + 0.5) / 1e6
    dist = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    return dist.argmin(axis=1), dist.min(axis=1)


def test_fixed_start_kmeans_matches_brute_force(spark, tables):
    rows = load_mart(spark, tables).rows.select("id", *[F.col(c).cast("double") for c in MART_FEATURES]).collect()
    ids = np.array([r["id"] for r in rows])
    x = np.array([[r[c] for c in MART_FEATURES] for r in rows])
    label, dist = brute_force_lloyd(x, ids, 4)
    got = {r["id"]: (r["prediction"], r["distance_sq"]) for r in kmeans_first_k_job(spark, tables).collect()}
    assert len(got) == len(ids)
    for i, lab, d in zip(ids, label, dist):
        assert got[i][0] == lab
        assert got[i][1] == pytest.approx(d, rel=1e-9, abs=1e-6)


def test_multi_k_rounds_equal_single_k(spark, tables):
    rows = load_mart(spark, tables).rows
    together = lloyd_first_k(rows, MART_FEATURES, "id", ks=[2, 3], rounds=3)
    alone = lloyd_first_k(rows, MART_FEATURES, "id", ks=[3], rounds=3)
    assert together[3] == alone[3]


def test_cluster_products_laws(spark, tables):
    mart = load_mart(spark, tables)
    labelled, model = cluster_products(mart)
    again, model2 = cluster_products(mart)
    assert model.centroids == model2.centroids
    preds = labelled.select("prediction").distinct().collect()
    assert {r[0] for r in preds} <= {0, 1, 2, 3} and model.k == 4
    collected = labelled.collect()
    x = np.array([[r[c] for c in MART_FEATURES] for r in collected])
    centred = x - x.mean(axis=0)
    cents = np.array(model.centroids)
    dist = ((centred[:, None, :] - cents[None]) ** 2).sum(axis=2)
    labels = np.array([r["prediction"] for r in collected])
    assert (dist.argmin(axis=1) == labels).mean() > 0.999
    assert dist.min(axis=1).sum() <= (centred**2).sum()


def test_wide_and_narrow_scoring_agree(spark, tables):
    import martkit.operators.kmeans as K
    from martkit.plans.clustering import embedding_rows
    from martkit.sources.files import read_table

    rows, d = embedding_rows(read_table(spark, tables, "embeddings"))
    names = [f"embedding[{i}]" for i in range(d)]
    model = K.fit_kmeans(rows, [F.col("embedding")[i] for i in range(d)], 10, center=False, names=names)
    wide = {r["vec_id"]: (r["prediction"], r["d"]) for r in model.assign(rows, distance="d").collect()}
    saved = K.WIDE_ASSIGNMENT_TERMS
    K.WIDE_ASSIGNMENT_TERMS = 10**9
    try:
        narrow = {r["vec_id"]: (r["prediction"], r["d"]) for r in model.assign(rows, distance="d").collect()}
    finally:
        K.WIDE_ASSIGNMENT_TERMS = saved
    assert wide.keys() == narrow.keys()
    for key, (p, dist) in wide.items():
        assert narrow[key][0] == p and narrow[key][1] == pytest.approx(dist, rel=1e-12)
