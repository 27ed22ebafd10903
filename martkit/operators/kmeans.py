"""K-means: MLlib training, nearest-centroid scoring, costs, fixed-start Lloyd rounds and elbow curves.

Training uses MLlib's ``KMeans`` (k-means|| start) with an explicit seed. Fitted
centroids are renumbered in ascending component order, so cluster numbers are
stable for a given seed and input. Scoring against known centroids is a plain
column expression, ``least`` over ``struct(distance, index)``, which stays in
generated code and breaks ties toward the lowest cluster. Centroids are model
state of size k x d, so they travel to the driver; rows never do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.features import Scaling, vector_column
from martkit.operators.sizing import collect_bounded

DEFAULT_SEED = 42


def num(x: float) -> str:
    """A double literal in Spark SQL text."""
    text = repr(float(x))
    return f"({text})" if "e" in text or "inf" in text or "nan" in text else f"({text}D)"


def feature_sql(features: Sequence[str]) -> list[str]:
    """SQL text for features given by column name or as SQL expressions such as ``embedding[3]``."""
    return [f"CAST(`{f}` AS DOUBLE)" if f.isidentifier() else f"CAST({f} AS DOUBLE)" for f in features]


def squared_distance_sql(values: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(f"(({v}) - {num(c)}) * (({v}) - {num(c)})" for v, c in zip(values, centroid, strict=True))


def nearest_sql(values: Sequence[str], centroids: Sequence[Sequence[float]]) -> str:
    if not len(centroids):
        return "CAST(NULL AS STRUCT<d: DOUBLE, c: INT>)"
    options = [f"named_struct('d', {squared_distance_sql(values, c)}, 'c', {j})" for j, c in enumerate(centroids)]
    return options[0] if len(options) == 1 else f"least({', '.join(options)})"


def nearest(values: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    """``struct(d, c)``: squared distance to and index of the nearest centroid, ties to the lowest index.

    ``values`` are SQL expressions; the whole expression is generated as one SQL
    text and parsed once in the JVM, instead of thousands of small Column calls.
    """
    return F.expr(nearest_sql(values, centroids))


# Above this many (feature x centroid) terms, scoring switches to the vectorised kernel.
WIDE_ASSIGNMENT_TERMS = 200


def _assign_wide(
    df: DataFrame, scaled: Sequence[str], centroids: Sequence[Sequence[float]], prediction: str, distance: str | None
) -> DataFrame:
    """Nearest centroid by a NumPy kernel over Arrow batches; same sum order and ties as the SQL path."""
    import numpy as np
    from pyspark.sql import types as T

    cents = np.asarray(centroids, dtype="float64")
    with_x = df.withColumn("_x", F.expr(f"array({', '.join(scaled)})"))
    fields = list(df.schema.fields) + [T.StructField(prediction, T.IntegerType())]
    if distance:
        fields.append(T.StructField(distance, T.DoubleType()))
    schema = T.StructType(fields)

    def kernel(batches):
        for pdf in batches:
            x = np.stack(pdf["_x"].to_numpy()) if len(pdf) else np.zeros((0, cents.shape[1]))
            dist = np.zeros((x.shape[0], cents.shape[0]))
            for i in range(cents.shape[1]):
                diff = x[:, i : i + 1] - cents[None, :, i]
                dist += diff * diff
            out = pdf.drop(columns=["_x"])
            out[prediction] = dist.argmin(axis=1).astype("int32") if len(pdf) else np.zeros(0, "int32")
            if distance:
                out[distance] = dist.min(axis=1) if len(pdf) else np.zeros(0)
            yield out

    return with_x.mapInPandas(kernel, schema)


@dataclass
class ClusterModel:
    """Fitted clustering state: feature order, scaling and renumbered centroids in the scaled space."""

    features: list[str]
    scaling: Scaling
    centroids: list[list[float]]
    seed: int = DEFAULT_SEED
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centroids)

    def scaled(self, features: Sequence[str] | None = None) -> list[str]:
        """SQL expressions of the features in the fitted (centred, scaled) space."""
        return self.scaling.apply_sql(feature_sql(features or self.features))

    def assign(
        self,
        df: DataFrame,
        features: Sequence[str] | None = None,
        prediction: str = "prediction",
        distance: str | None = None,
    ) -> DataFrame:
        """Add the nearest centroid's number (and optionally the squared distance to it).

        Narrow feature sets use one generated SQL expression inside the JVM; wide
        ones (many features times many centroids) use a vectorised per-partition
        kernel, because a huge expression costs more to plan than to run.
        """
        scaled = self.scaled(features)
        if len(scaled) * self.k > WIDE_ASSIGNMENT_TERMS:
            return _assign_wide(df, scaled, self.centroids, prediction, distance)
        best = nearest(scaled, self.centroids)
        out = df.withColumn("_best", best).withColumn(prediction, F.col("_best.c").cast("int"))
        if distance:
            out = out.withColumn(distance, F.col("_best.d"))
        return out.drop("_best")

    def to_rows(self) -> list[dict]:
        return [{"cluster": j, "centroid": list(c)} for j, c in enumerate(self.centroids)]


@dataclass
class ScaledInput:
    """Persisted ``scaled`` vectors of a feature set, with the scaling that produced them."""

    vectors: DataFrame
    scaling: Scaling
    names: list[str]

    def release(self) -> None:
        self.vectors.unpersist()


def prepare_features(
    df: DataFrame,
    features: Sequence[str | Column],
    *,
    center: bool = True,
    scale: bool = False,
    names: Sequence[str] | None = None,
) -> ScaledInput:
    """Assemble, fit the scaler once and persist the scaled vectors for any number of fits."""
    cols = list(features)
    feature_names = list(names) if names else [f if isinstance(f, str) else f"f{i}" for i, f in enumerate(cols)]
    vec = vector_column(df, cols, "features").select("features")
    if vec.isEmpty():
        scaling = Scaling(means=[0.0] * len(cols), scales=[1.0] * len(cols))
        return ScaledInput(vectors=vec.withColumnRenamed("features", "scaled"), scaling=scaling, names=feature_names)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=center, withStd=scale).fit(vec)
    d = len(cols)
    means = [float(x) for x in scaler.mean.toArray()] if center else [0.0] * d
    scales = [float(x) for x in scaler.std.toArray()] if scale else [1.0] * d
    scaled = scaler.transform(vec).select("scaled").persist(StorageLevel.MEMORY_AND_DISK)
    return ScaledInput(vectors=scaled, scaling=Scaling(means=means, scales=scales), names=feature_names)


def train_kmeans(
    prepared: ScaledInput,
    k: int,
    *,
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> ClusterModel:
    """MLlib k-means on prepared vectors, renumbered by sorted centroid.

    k-means|| can return fewer than k centres when a few far outliers dominate
    its sampling. Then the start is retried, deterministically from the seed,
    with more initialisation steps and random distinct rows. Centres that are still
    missing become the points farthest from all others, one after the other, so fewer
    than k remain only when the data has fewer than k distinct points. MLlib's solver for blocks
    of vectors is faster, but fails when the start has fewer than k centres.
    """
    best: list[list[float]] = []
    if not prepared.vectors.isEmpty():
        for mode, steps, s in [("k-means||", 2, seed), ("k-means||", 8, seed + 1), ("random", 2, seed + 2)]:
            km = KMeans(
                k=k, seed=s, maxIter=max_iter, tol=tol, initMode=mode, initSteps=steps, featuresCol="scaled",
                predictionCol="p", solver="row",
            )
            centres = sorted([float(x) for x in c] for c in km.fit(prepared.vectors).clusterCenters())
            if len(centres) > len(best):
                best = centres
            if len(best) >= k:
                break
        points = prepared.vectors.select(vector_to_array("scaled").alias("v"))
        values = [f"v[{i}]" for i in range(len(prepared.names))]
        while len(best) < k:
            far = points.select(nearest(values, best)["d"].alias("d"), "v").agg(F.max(F.struct("d", "v")).alias("far"))
            found = far.first()["far"]
            if not found["d"]:
                break
            best = sorted([*best, [float(x) for x in found["v"]]])
    return ClusterModel(features=prepared.names, scaling=prepared.scaling, centroids=best, seed=seed)


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str | Column],
    k: int = 4,
    *,
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
    center: bool = True,
    scale: bool = False,
    names: Sequence[str] | None = None,
) -> ClusterModel:
    """Fit Euclidean k-means with MLlib on centred (optionally standardised) features."""
    prepared = prepare_features(df, features, center=center, scale=scale, names=names)
    try:
        return train_kmeans(prepared, k, seed=seed, max_iter=max_iter, tol=tol)
    finally:
        prepared.release()


def cluster_summary(df: DataFrame, model: ClusterModel, features: Sequence[str] | None = None) -> DataFrame:
    """One row per cluster: ``cluster, centroid, size, cost`` (zero-size clusters included)."""
    scored = model.assign(df, features, prediction="cluster", distance="_d")
    stats = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("_d").alias("cost"))
    spark = df.sparkSession
    centres = spark.createDataFrame(
        [(j, [float(x) for x in c]) for j, c in enumerate(model.centroids)], "cluster int, centroid array<double>"
    )
    return (
        centres.join(stats, "cluster", "left")
        .select(
            "cluster",
            "centroid",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )


def sse_by_k(df: DataFrame, values: Sequence[str], centroids_by_k: dict[int, list[list[float]]]) -> dict[int, float]:
    """Sum of squared distances to the nearest centroid, for several centroid sets in one pass."""
    aggs = [F.sum(nearest(values, cs)["d"]).alias(f"k{k}") for k, cs in centroids_by_k.items()]
    row = df.agg(*aggs).collect()[0]
    return {k: float(row[f"k{k}"] or 0.0) for k in centroids_by_k}


def _lloyd_partials(names: list[str], centroid_sets: dict[int, list[list[float]]]):
    """Per-partition kernel: assign rows to their nearest centroid and emit per-cluster sums.

    Distances add the squared differences dimension by dimension, in the same
    order as the SQL expressions, and ``argmin`` breaks ties toward the lowest
    cluster. Output is at most one row per (k, cluster) per batch.
    """
    import numpy as np
    import pandas as pd

    sets = {k: np.asarray(c, dtype="float64") for k, c in centroid_sets.items()}

    def kernel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype="float64")
            out = []
            for k, cs in sets.items():
                dist = np.zeros((x.shape[0], cs.shape[0]))
                for i in range(x.shape[1]):
                    diff = x[:, i : i + 1] - cs[None, :, i]
                    dist += diff * diff
                label = dist.argmin(axis=1)
                counts = np.bincount(label, minlength=cs.shape[0])
                sums = np.stack([np.bincount(label, weights=x[:, i], minlength=cs.shape[0]) for i in range(x.shape[1])], 1)
                used = np.nonzero(counts)[0]
                frame = pd.DataFrame({"k": k, "c": used.astype("int32"), "n": counts[used].astype("int64")})
                for i, n in enumerate(names):
                    frame[n] = sums[used, i]
                out.append(frame)
            yield pd.concat(out, ignore_index=True)

    return kernel


def lloyd_first_k(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    ks: Sequence[int],
    rounds: int = 10,
    decimals: int = 6,
) -> dict[int, list[list[float]]]:
    """Deterministic k-means from the rows with the smallest ids, for several k at once.

    Centroids 0..k-1 start at the features of the k smallest ids in id order.
    Each round assigns every row to its nearest centroid (ties to the lowest) and
    moves each centroid to the mean of its rows, rounded as
    ``floor(x * 10^decimals + 0.5) / 10^decimals``; a cluster without rows keeps
    its centroid. A round is one pass: a vectorised per-partition kernel emits
    per-cluster partial sums for every k, and a small aggregation combines them,
    as MLlib's own k-means does; the centroids (k x d numbers) are the only state
    that returns to the driver.
    """
    values = feature_sql(features)
    d = len(values)
    names = [f"_f{i}" for i in range(d)]
    base = df.select(F.col(id_col), *[F.expr(v).alias(n) for v, n in zip(values, names, strict=True)])
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = collect_bounded(base.orderBy(id_col).limit(max(ks)), max(ks), "starting centroids")
        cents = {k: [[float(r[n]) for n in names] for r in start[:k]] for k in ks}
        schema = "k int, c int, n long, " + ", ".join(f"{n} double" for n in names)
        scale = float(10**decimals)
        points = base.select(*names)
        for _ in range(rounds):
            partials = points.mapInPandas(_lloyd_partials(names, cents), schema)
            means = partials.groupBy("k", "c").agg(
                *[(F.floor(F.sum(n) / F.sum("n") * scale + 0.5) / scale).alias(n) for n in names]
            )
            for r in collect_bounded(means, sum(ks), "centroid updates"):
                cents[r["k"]][r["c"]] = [float(r[n]) for n in names]
        return cents
    finally:
        base.unpersist()
