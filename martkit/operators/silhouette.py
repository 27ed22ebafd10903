"""Exact silhouettes of clusterings, from sums per cluster instead of pairwise distances.

The mean squared distance from a point to a cluster follows from the cluster's size, its mean and its sum of
squared distances to that mean, so two passes over the points score any number of clusterings at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row of `x` to every centre."""
    out = np.zeros((len(x), len(centres)))
    for i in range(x.shape[1]):
        out += (x[:, i : i + 1] - centres[None, :, i]) ** 2
    return out


def silhouettes(points: DataFrame, centroids: Mapping[int, Sequence[Sequence[float]]]) -> dict[int, float | None]:
    """The mean silhouette of each clustering: its points belong to their nearest centroid, ties to the first.

    ``points`` has one column, an ``array<double>``. Distances are squared Euclidean ones. A point alone in its
    cluster scores 0; a clustering with fewer than two clusters in use has no silhouette.
    """
    given = {k: np.array(c, dtype="float64") for k, c in centroids.items() if len(c)}
    d = max((c.shape[1] for c in given.values()), default=0)
    sums = ["n", "squares", *[f"s{i}" for i in range(d)]]

    def add_up(batches):
        for batch in batches:
            x = np.stack(batch.iloc[:, 0].to_numpy()) if len(batch) else np.zeros((0, d))
            for k, centres in given.items():
                distances = _squares(x, centres)
                own = distances.argmin(axis=1) if len(x) else np.zeros(0, dtype=int)
                count = lambda w, own=own, m=len(centres): np.bincount(own, weights=w, minlength=m)
                columns = [count(np.ones(len(x))), count(distances.min(axis=1, initial=np.inf))]
                columns += [count(x[:, i] - centres[own, i]) for i in range(d)]
                yield pd.DataFrame(dict(zip(sums, columns, strict=True))).assign(k=k, c=np.arange(len(centres)))[["k", "c", *sums]]

    totals = points.mapInPandas(add_up, "k int, c int, " + ", ".join(f"{s} double" for s in sums))
    totals = totals.groupBy("k", "c").agg(*[F.sum(s).alias(s) for s in sums]).toPandas()  # a row per centroid
    clusters = {}
    for k, own in totals[totals["n"] > 0].sort_values("c").groupby("k"):
        n, shift = own["n"].to_numpy(), own[sums[2:]].to_numpy() / own[["n"]].to_numpy()
        spread = np.maximum(own["squares"].to_numpy() - n * (shift**2).sum(axis=1), 0)
        if len(own) > 1:
            clusters[k] = (own["c"].to_numpy(), n, given[k][own["c"]] + shift, spread)

    def score(batches):
        for batch in batches:
            x = np.stack(batch.iloc[:, 0].to_numpy()) if len(batch) else np.zeros((0, d))
            for k, (used, n, means, spread) in clusters.items():
                if not len(x):
                    continue
                own = np.searchsorted(used, _squares(x, given[k]).argmin(axis=1))
                to_mean, rows = _squares(x, means), np.arange(len(x))
                within = (n[own] * to_mean[rows, own] + spread[own]) / np.maximum(n[own] - 1, 1)
                others = to_mean + spread / n
                others[rows, own] = np.inf
                nearest, alone = others.min(axis=1), n[own] == 1
                larger = np.maximum(within, nearest)
                scores = np.where(alone | (larger == 0), 0.0, (nearest - within) / np.where(larger == 0, 1, larger))
                yield pd.DataFrame({"k": [k], "n": [len(x)], "total": [scores.sum()]})

    found = points.mapInPandas(score, "k int, n long, total double")
    means = found.groupBy("k").agg((F.sum("total") / F.sum("n")).alias("mean")).collect() if clusters else []
    return dict.fromkeys(centroids) | {r["k"]: r["mean"] for r in means}
