"""Readable rules that tell what each published cluster stands for."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.features import feature_array
from martkit.operators.running import running_sums
from martkit.plans.stages import materialize
from martkit.schemas import MART_FEATURES
from martkit.session import run_folder
from martkit.sources.files import read_table

# Every level of questions doubles the rules.
LEVELS = 3


@dataclass(frozen=True)
class Rule:
    """A product fits if each feature is above its lower and at most its upper bound; None is open."""

    lower: tuple[float | None, ...]
    upper: tuple[float | None, ...]

    def split(self, feature: int, bound: float) -> list[Rule]:
        put = lambda bounds: (*bounds[:feature], bound, *bounds[feature + 1 :])
        return [replace(self, upper=put(self.upper)), replace(self, lower=put(self.lower))]

    def fits(self) -> Column:
        tests = [F.col("x")[i] > b for i, b in enumerate(self.lower) if b is not None]
        tests += [F.col("x")[i] <= b for i, b in enumerate(self.upper) if b is not None]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    def joined(self, other: Rule) -> Rule | None:
        """One rule for the products of both, if they are neighbours along a single feature."""
        differ = [i for i in range(len(self.lower)) if (self.lower[i], self.upper[i]) != (other.lower[i], other.upper[i])]
        if len(differ) == 1 and self.upper[differ[0]] is not None and self.upper[differ[0]] == other.lower[differ[0]]:
            return replace(self, upper=other.upper)
        return None


def _number_of(rules: list[Rule]) -> Column:
    return F.coalesce(*[F.when(rule.fits(), F.lit(i)) for i, rule in enumerate(rules)])


def best_splits(rows: DataFrame, rules: list[Rule], clusters: list[int], folder: str) -> dict[int, tuple[int, float]]:
    """For each rule the feature and bound that divide its products best; all bounds are tried.

    Best is what gets most products right when each side is given its most common cluster, then what
    leaves the purest sides, then the first feature and the smallest bound. Rules whose products are all
    equal have no split.
    """
    sums = [f"n{i}" for i in range(len(clusters))]
    each = F.posexplode("x").alias("feature", "value")
    counts = rows.select(_number_of(rules).alias("rule"), "prediction", each).groupBy("rule", "feature", "value").agg(
        *[F.count_if(F.col("prediction") == c).alias(n) for c, n in zip(clusters, sums, strict=True)]
    )
    below = running_sums(counts, ["rule", "feature"], "value", sums, folder)
    totals = rows.groupBy(_number_of(rules).alias("rule")).agg(
        F.array(*[F.count_if(F.col("prediction") == c) for c in clusters]).alias("all")
    )
    sides = below.join(totals, "rule").select("rule", "feature", "value", F.array(*sums).alias("low"), "all")
    sides = sides.withColumn("high", F.zip_with("all", "low", lambda a, b: a - b))
    size = lambda side: F.aggregate(side, F.lit(0).cast("long"), lambda a, b: a + b)
    purity = lambda side: F.aggregate(side, F.lit(0.0), lambda a, b: a + b.cast("double") * b) / size(side)
    right = F.array_max("low") + F.array_max("high")
    order = F.struct((-right).alias("right"), (-purity("low") - purity("high")).alias("purity"), "feature", "value")
    best = sides.where(size("high") > 0).groupBy("rule").agg(F.min(order).alias("best"))
    return {r["rule"]: (r["best"]["feature"], r["best"]["value"]) for r in best.collect()}  # a row per rule


def explain_clusters(published: DataFrame, folder: str, levels: int = LEVELS) -> DataFrame:
    """At most 2**levels rules on the features, each with its most common cluster and how often that is right.

    Every product fits exactly one rule: rule, lower, upper, prediction, products, correct. Only rows with
    seven finite features count; without any there are no rules. Neighbouring rules for the same cluster
    are joined. Clusters should number at most a few hundred, since each has a column of counts.
    """
    finite = F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = published.select(feature_array(MART_FEATURES).alias("x"), "prediction").where(finite)
    rows = materialize(rows, f"{folder}/rows")
    clusters = sorted(r["prediction"] for r in rows.select("prediction").distinct().collect())
    open_bounds = (None,) * len(MART_FEATURES)
    rules = [Rule(open_bounds, open_bounds)]
    for level in range(levels if clusters else 0):
        splits = best_splits(rows, rules, clusters, f"{folder}/level-{level}")
        rules = [part for i, rule in enumerate(rules) for part in (rule.split(*splits[i]) if i in splits else [rule])]

    found: dict[int, Counter] = {}
    for r in rows.groupBy(_number_of(rules).alias("rule"), "prediction").count().collect():
        found.setdefault(r["rule"], Counter())[r["prediction"]] = r["count"]
    common = lambda counts: min(counts, key=lambda c: (-counts[c], c))
    kept = [(rules[i], found[i]) for i in sorted(found)]
    while pair := next(
        ((a, b) for a in kept for b in kept if common(a[1]) == common(b[1]) and a[0].joined(b[0])), None
    ):
        a, b = pair
        kept[kept.index(a)] = (a[0].joined(b[0]), a[1] + b[1])
        kept.remove(b)
    out = [
        (i, list(rule.lower), list(rule.upper), common(counts), counts.total(), counts[common(counts)])
        for i, (rule, counts) in enumerate(kept)
    ]
    schema = "rule int, lower array<double>, upper array<double>, prediction int, products long, correct long"
    return published.sparkSession.createDataFrame(out, schema)


def explain_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_clusters(read_table(spark, data_dir, "published_predictions"), run_folder(spark, "explain_clusters"))
