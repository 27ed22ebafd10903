"""Choosing k, following clusters between runs, and clustering without any rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.features import center_features, standardize_features
from martkit.operators.kmeans import cluster_summary, fit_kmeans, lloyd_first_k, sse_by_k
from martkit.operators.silhouette import silhouettes
from martkit.plans.cluster_runs import (
    CLUSTER_CENTROID_HISTORY_SQL,
    choose_cluster_count,
    choose_cluster_count_job,
    cluster_centroid_history_job,
)
from martkit.plans.mart import load_mart
from martkit.schemas import MART_FEATURES
from tests.oracle import assert_same_rows


def plain_silhouette(x, centroids):
    """By comparing all pairs of points."""
    own = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    far = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    if len(set(own)) < 2:
        return None
    scores = []
    for i in range(len(x)):
        mates = (own == own[i]) & (np.arange(len(x)) != i)
        a = far[i, mates].mean() if mates.any() else None
        b = min(far[i, own == c].mean() for c in set(own) if c != own[i])
        scores.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouettes_equal_pairwise_distances(spark):
    chance = random.Random(2)
    x = np.array([[chance.choice([0, 1, 5, 100]) + chance.random(), chance.random()] for _ in range(150)] + [[7.0, 7.0]] * 4)
    centroids = {
        1: [[0.0, 0.0]], 2: [[0.0, 0.0], [90.0, 0.0]], 3: [[0.0, 0.0], [1e6, 0.0], [100.0, 1.0]],
        4: [[7.0, 7.0], [0.5, 0.5], [5.5, 0.5], [100.5, 0.5]], 5: [],
    }
    found = silhouettes(spark.createDataFrame([(r.tolist(),) for r in x], "x array<double>"), centroids)
    for k, c in centroids.items():
        expected = plain_silhouette(x, np.array(c)) if c else None
        assert found[k] == (expected if expected is None else pytest.approx(expected, rel=1e-9)), k


def test_chosen_count_on_a_small_mart(spark, odd_tables):
    rows = choose_cluster_count_job(spark, odd_tables).collect()
    mart = center_features(load_mart(spark, odd_tables).rows, MART_FEATURES).select("centred").collect()
    x = np.array([r[0] for r in mart])
    assert [r["k"] for r in rows] == list(range(2, 11))
    for r in rows:
        assert len(r["centroids"]) == min(r["k"], len(np.unique(x, axis=0)))
        assert r["silhouette"] == pytest.approx(plain_silhouette(x, np.array(r["centroids"])), rel=1e-6)
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]]


def test_missing_centres_are_filled_up(spark):
    # Far outliers, for which sampled starts tend to return too few centres.
    values = [0.0] * 300 + [1e-9, 1e9, 1.0, 2.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert len(fit_kmeans(rows, ["v"], 5).centroids) == 5
    assert len(fit_kmeans(rows.where("v < 1"), ["v"], 2).centroids) == 2
    assert len(fit_kmeans(rows.where("v = 1"), ["v"], 2).centroids) == 1


def test_an_empty_mart_gives_empty_results(spark, odd_tables):
    none = load_mart(spark, odd_tables).rows.where("false")
    for scaled in (center_features(none, MART_FEATURES), standardize_features(none, MART_FEATURES)):
        assert scaled.count() == 0
    model = fit_kmeans(none, MART_FEATURES)
    assert model.centroids == [] and model.assign(none).count() == 0
    assert cluster_summary(none, model).count() == 0
    starts = lloyd_first_k(none, MART_FEATURES, "id", ks=[2, 3], rounds=2)
    assert sse_by_k(none, MART_FEATURES, starts) == {2: 0.0, 3: 0.0}
    chosen = choose_cluster_count(none)
    assert chosen.where("silhouette is null and not chosen and size(centroids) = 0").count() == 9


def test_centroid_history_matches_reference_sql(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        found = cluster_centroid_history_job(spark, folder)
        assert_same_rows(found, CLUSTER_CENTROID_HISTORY_SQL, folder)
        first = found.agg(F.min("run_at")).first()[0]
        assert found.where((F.col("run_at") == first) != F.col("moved").isNull()).count() == 0
