"""Exact nearest neighbours under a condition, without comparing all pairs.

Points are dealt into chunks of near points, by a range partitioning along nested boxes. Every point first
looks for its neighbour in its own chunk. What it finds there bounds how far the neighbour can be, so it asks
only those other chunks that begin within that distance: few points ask any. Only points are shuffled, never
pairs. Bounds and distances are sums of the same terms in the same order, so that rounding never drops the
nearest point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.plans.stages import materialize

# About how many points a chunk holds, and at most how many points are compared with as many others at once.
CHUNK = 20_000
BLOCK = 256
# Edge of the smallest boxes that order the points; each size of boxes has edges four times as long as the one below.
SMALLEST_EDGE = 1 / 16
SIZES = 12
FARTHEST = np.finfo(np.float64).max


def _sum_of_squares(terms: Sequence[np.ndarray]) -> np.ndarray:
    with np.errstate(over="ignore"):
        total = terms[0] * terms[0]
        for t in terms[1:]:
            total = total + t * t
    return np.minimum(total, FARTHEST)  # infinity stands for no neighbour


def _outside(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Squared distance of every point to the nearest corner or side of every box."""
    return _sum_of_squares([
        np.maximum(np.maximum(lo[:, a] - x[:, a, None], x[:, a, None] - hi[:, a]), 0.0) for a in range(x.shape[1])
    ])


def _across(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Squared distance of every point to the farthest corner of every box."""
    return _sum_of_squares([
        np.maximum(np.abs(x[:, a, None] - lo[:, a]), np.abs(x[:, a, None] - hi[:, a])) for a in range(x.shape[1])
    ])


def _blocks(x: np.ndarray) -> list[np.ndarray]:
    """The row numbers of near points in ascending order, at most `BLOCK` together: halves along the longest axis."""
    halves, blocks = [np.arange(len(x))], []
    while halves:
        rows = halves.pop()
        if len(rows) <= BLOCK:
            blocks.append(np.sort(rows))
            continue
        axis = np.argmax(x[rows].max(axis=0) / 2 - x[rows].min(axis=0) / 2)
        rows = rows[np.argpartition(x[rows, axis], len(rows) // 2)]
        halves += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return blocks


def search(asking: pd.DataFrame, points: pd.DataFrame, axes: Sequence[str]) -> pd.DataFrame:
    """`asking` with d, other and other_s of the nearest of `points` with a lower s; an infinite d means none.

    `asking` may bring a d from an earlier search: then only what is as near counts.
    """
    points = points.sort_values("key")  # of equally near points the first is taken
    x, s, keys = points[list(axes)].to_numpy(np.float64), points["s"].to_numpy(), points["key"].to_numpy()
    blocks = _blocks(x)
    lo, hi = np.array([x[b].min(axis=0) for b in blocks]), np.array([x[b].max(axis=0) for b in blocks])
    least = np.array([s[b].min() for b in blocks])
    from_x, from_s = asking[list(axes)].to_numpy(np.float64), asking["s"].to_numpy()
    d = asking["d"].to_numpy(np.float64).copy() if "d" in asking else np.full(len(asking), np.inf)
    found = np.full(len(asking), -1)
    for rows in _blocks(from_x):
        near = np.where(least < from_s[rows, None], _outside(from_x[rows], lo, hi), np.inf)
        for b in np.argsort(near.min(axis=0), kind="stable"):
            open_ = (near[:, b] <= d[rows]) & (near[:, b] < np.inf)
            if not open_.any():
                continue
            ask, others = rows[open_], blocks[b]
            distance = _sum_of_squares([from_x[ask, a, None] - x[others, a] for a in range(x.shape[1])])
            distance[s[others] >= from_s[ask, None]] = np.inf
            at = distance.argmin(axis=1)
            nearest, other = distance[np.arange(len(ask)), at], others[at]
            better = (nearest < d[ask]) | ((nearest == d[ask]) & (nearest < np.inf) & ((found[ask] < 0) | (other < found[ask])))
            d[ask[better]], found[ask[better]] = nearest[better], other[better]
    hit = found >= 0
    return asking.assign(d=np.where(hit, d, np.inf), other=np.where(hit, keys[found], 0), other_s=np.where(hit, s[found], 0))


def nearest_lower(
    points: DataFrame, folder: str, *, group: str, axes: Sequence[str], score: str, key: str = "id"
) -> DataFrame:
    """For every point the nearest one of its group with a strictly lower score: key, alternative, distance_sq, gain.

    ``key`` is a unique number, ``axes`` are finite and ``score`` is a number; ties go to the smallest key. Points
    without a lower score in their group give no row. Equal points with equal scores search once.
    ``folder`` must not exist yet; every step is written there. The driver gets one row per chunk.
    """
    xs = [f"x{i}" for i in range(len(axes))]
    named = [F.col(group).alias("g"), *[F.col(a).cast("double").alias(x) for a, x in zip(axes, xs, strict=True)], F.col(score).alias("s")]
    spots = points.where(F.col(group).isNotNull()).select(*named, F.col(key).alias("key")).groupBy("g", *xs, "s").agg(F.min("key").alias("key"))
    spots = materialize(spots, f"{folder}/spots")

    def box(x: str, size: int) -> Column:
        edge, most = SMALLEST_EDGE * 4**size, 4.0 ** (SIZES - size)
        return F.floor(F.greatest(F.least(F.col(x) / edge, F.lit(most)), F.lit(-most)))

    nested = [box(x, size) for size in reversed(range(SIZES)) for x in xs]
    dealt = spots.repartitionByRange(spots.count() // CHUNK + 1, "g", *nested, *xs, "s")
    dealt = materialize(dealt.withColumn("chunk", F.spark_partition_id()), f"{folder}/chunks")
    ends = [f(x).alias(f"{f.__name__}_{x}") for f in (F.min, F.max) for x in xs]
    chunks = dealt.groupBy("g", "chunk").agg(*ends, F.min("s").alias("least")).toPandas()
    lows, highs = [f"min_{x}" for x in xs], [f"max_{x}" for x in xs]

    def search_own(own: pd.DataFrame) -> pd.DataFrame:
        others = chunks[(chunks["g"] == own["g"].iloc[0]) & (chunks["chunk"] != own["chunk"].iloc[0])]
        numbers, least = others["chunk"].to_numpy(), others["least"].to_numpy()
        lo, hi = others[lows].to_numpy(np.float64), others[highs].to_numpy(np.float64)
        found, ask = search(own, own, xs), []
        for start in range(0, len(found), BLOCK):
            some = found.iloc[start : start + BLOCK]
            x, lower = some[xs].to_numpy(np.float64), least < some["s"].to_numpy()[:, None]
            bound = np.where(lower, _across(x, lo, hi), np.inf).min(axis=1, initial=np.inf)
            bound = np.minimum(bound, some["d"].to_numpy())
            ask += [numbers[row] for row in lower & (_outside(x, lo, hi) <= bound[:, None])]
        return found.assign(ask=ask)

    result = dealt.select("*", F.lit(0.0).alias("d"), F.col("key").alias("other"), F.col("s").alias("other_s"))
    asked = result.withColumn("ask", F.array("chunk"))
    first = materialize(dealt.groupBy("g", "chunk").applyInPandas(search_own, asked.schema), f"{folder}/first")

    # A chunk that very many points ask is searched by several tasks, each for its share of them.
    asking = first.withColumn("chunk", F.explode("ask")).drop("ask", "other", "other_s")
    shares = asking.groupBy("g", "chunk").agg(F.ceil(F.count(F.lit(1)) / (4 * CHUNK)).alias("shares"))
    shares = materialize(shares, f"{folder}/shares")  # a row per chunk at most
    asking = asking.join(F.broadcast(shares), ["g", "chunk"]).withColumn("share", F.pmod(F.xxhash64("key"), "shares")).drop("shares")
    searched = dealt.join(F.broadcast(shares), ["g", "chunk"])
    searched = searched.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    by = ["g", "chunk", "share"]

    def search_other(asking: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        found = search(asking, searched, xs)
        return found[found["d"] < np.inf].drop(columns="share")

    second = asking.groupBy(*by).cogroup(searched.groupBy(*by)).applyInPandas(search_other, result.schema)
    every = first.drop("ask").where(F.col("d") < float("inf")).unionByName(second)
    best = every.groupBy("g", *xs, "s").agg(F.min(F.struct("d", "other", "other_s")).alias("best"))
    distance = F.when(F.col("best.d") < float(FARTHEST), F.col("best.d")).otherwise(float("inf"))
    return points.select(*named, F.col(key)).join(best, ["g", *xs, "s"]).select(
        key, F.col("best.other").alias("alternative"), distance.alias("distance_sq"), (F.col("s") - F.col("best.other_s")).alias("gain")
    )
