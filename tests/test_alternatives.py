import os
import random

from martkit.operators.nearest import nearest_lower
from martkit.plans.alternatives import HEALTHIER_ALTERNATIVES_SQL, healthier_alternatives_job
from tests.oracle import assert_same_rows


def test_alternatives_equal_a_comparison_of_all_pairs(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same_rows(healthier_alternatives_job(spark, folder), HEALTHIER_ALTERNATIVES_SQL, folder)


def test_ties_far_points_and_equal_points(spark, scratch):
    chance = random.Random(5)
    grid = [0.0, 0.1, 1.0, 3.0, -2.0, 50.0, 1e9, -3e38, 3e38]
    rows = [(i, i % 2, chance.choice(grid), chance.choice(grid), chance.randint(0, 3)) for i in range(400)]
    points = spark.createDataFrame(rows, "id long, g int, a double, b double, s int")
    found = {r["id"]: tuple(r)[1:] for r in nearest_lower(points, f"{scratch}/n", group="g", axes=["a", "b"], score="s").collect()}
    expected = {}
    for i, g, a, b, s in rows:
        others = [((a - x) * (a - x) + (b - y) * (b - y), j, s - t) for j, h, x, y, t in rows if h == g and t < s]
        if others:
            d, j, gain = min(others)
            expected[i] = (j, d, gain)
    assert found == expected
    none = points.where("false")
    assert nearest_lower(none, f"{scratch}/none", group="g", axes=["a", "b"], score="s").count() == 0


def test_neighbours_in_other_chunks_are_found_and_no_pairs_are_written(spark, scratch, monkeypatch):
    from martkit.operators import nearest

    monkeypatch.setattr(nearest, "CHUNK", 150)
    monkeypatch.setattr(nearest, "BLOCK", 16)
    chance = random.Random(7)
    # Most points have no lower score near them, so that one chunk is asked by nearly all.
    rows = [(i, 0, chance.randint(0, 60) / 2, chance.random() * 40, int(i % 50 > 0) + (i % 7 == 0)) for i in range(2000)]
    points = spark.createDataFrame(rows, "id long, g int, a double, b double, s int")
    found = {r["id"]: tuple(r)[1:] for r in nearest.nearest_lower(points, f"{scratch}/n", group="g", axes=["a", "b"], score="s").collect()}
    expected = {}
    for i, _, a, b, s in rows:
        others = [((a - x) * (a - x) + (b - y) * (b - y), j, s - t) for j, _, x, y, t in rows if t < s]
        if others:
            d, j, gain = min(others)
            expected[i] = (j, d, gain)
    assert found == expected
    steps = [name for name in os.listdir(f"{scratch}/n") if name != "shares"]
    assert all(spark.read.parquet(f"{scratch}/n/{name}").count() <= len(rows) for name in steps)
