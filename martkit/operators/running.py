"""Running sums within groups, for groups too large to be ordered by one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.plans.stages import materialize

RANGES = 200


def running_sums(rows: DataFrame, groups: Sequence[str], value: str, sums: Sequence[str], folder: str) -> DataFrame:
    """`rows` with each of `sums` replaced by its total over all rows of the group up to the row's value.

    Rows are unique by group and value. Each group is divided into ranges of values, which are summed up on
    their own. The ranges are written to `folder` with the rows, since estimated bounds can differ when they
    are worked out twice.
    """
    bounds = F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("_bounds")
    placed = rows.join(rows.groupBy(*groups).agg(bounds), list(groups)).withColumn(
        "_range", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    )
    placed = materialize(placed.drop("_bounds"), folder)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in sums])
    totals = totals.select(*groups, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    up_to = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({c: F.sum(c).over(up_to) for c in sums}).join(totals, [*groups, "_range"])
    return summed.select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in sums else c for c in rows.columns])
