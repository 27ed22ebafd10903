"""Feature vectors: assembling, centring and standardising numeric columns with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Sequence[str | Column]) -> Column:
    """The features as one ``array<double>`` column, in order."""
    return F.array(*[(F.col(f) if isinstance(f, str) else f).cast("double") for f in features])


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an ML vector column; a NULL feature raises, as in MLlib."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def vector_column(df: DataFrame, features: Sequence[str | Column], out: str = "features") -> DataFrame:
    """An ML vector of the features: ``VectorAssembler`` for named columns, else from an array."""
    if all(isinstance(f, str) for f in features):
        return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)
    return df.withColumn(out, array_to_vector(feature_array(features)))


@dataclass
class Scaling:
    """Per-feature shift and divisor learned from data: ``(x - mean) / scale`` (scale 1 when unscaled)."""

    means: list[float]
    scales: list[float]

    def apply_sql(self, values: Sequence[str]) -> list[str]:
        """SQL text of ``(x - mean) / scale`` per feature; a zero scale gives 0."""
        out = []
        for v, m, s in zip(values, self.means, self.scales, strict=True):
            if s == 0.0:
                out.append("CAST(0 AS DOUBLE)")
            elif s == 1.0:
                out.append(f"(({v}) - ({float(m)!r}D))" if "e" not in repr(float(m)) else f"(({v}) - ({float(m)!r}))")
            else:
                out.append(f"((({v}) - ({float(m)!r})) / ({float(s)!r}))")
        return out


def _scaled(df: DataFrame, features: Sequence[str], out: str, with_std: bool) -> DataFrame:
    vec = vector_column(df, features, "_features")
    if vec.isEmpty():  # there is no mean to learn
        return df.withColumn(out, F.lit(None).cast("array<double>"))
    model = StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=with_std).fit(vec)
    return model.transform(vec).withColumn(out, vector_to_array("_scaled")).drop("_features", "_scaled")


def center_features(df: DataFrame, features: Sequence[str], out: str = "centred") -> DataFrame:
    """Subtract each feature's mean, with no division: ``out`` is an ``array<double>``."""
    return _scaled(df, features, out, with_std=False)


def standardize_features(df: DataFrame, features: Sequence[str], out: str = "scaled") -> DataFrame:
    """Centre each feature and divide by its sample deviation (zero deviation gives 0)."""
    return _scaled(df, features, out, with_std=True)


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean, sample deviation, range and total sum of squares per feature, in one aggregation pass."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [
            F.avg(x).alias(f"{f}__mean"),
            F.stddev_samp(x).alias(f"{f}__sd"),
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
            (F.var_pop(x) * F.count(x)).alias(f"{f}__ss"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}__mean").alias("mean"),
            F.col(f"{f}__sd").alias("stddev"),
            F.col(f"{f}__min").alias("min_value"),
            F.col(f"{f}__max").alias("max_value"),
            F.col(f"{f}__ss").alias("total_ss"),
        )
        for f in features
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
