"""Prefix sums over ordered groups without putting a whole group in one task.

A window `partitionBy(group).orderBy(x)` sends every row of a group to one
task.  When a group is one model's distinct scores, that group grows with the
data.  `running_totals` instead cuts each group into value slices at
approximate quantiles, sums inside each slice with a window (a slice holds
about 1/slices of the group), and adds the totals of all earlier slices,
taken from a table with one row per (group, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _default_slices(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def running_totals(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                   slices: int | None = None) -> DataFrame:
    """Add `<v>_before` (sum of `v` over rows of the same group with a smaller
    `order` value) and `<v>_total` (sum over the whole group) for each value.

    `order` must be distinct within a group (aggregate first) and not null;
    `by` must name at least one column.
    """
    by = list(by)
    if not by:
        raise ValueError("running_totals needs at least one grouping column")
    n_slices = slices or _default_slices(df)
    if n_slices > 1:
        fractions = [i / n_slices for i in range(1, n_slices)]
        # One row of cut points per group: small, so the join is broadcast
        # once adaptive execution has measured it.
        cuts = df.groupBy(*by).agg(F.percentile_approx(order, fractions, 10000).alias("_cuts"))
        sliced = df.join(cuts, by).withColumn(
            "_slice", F.size(F.filter("_cuts", lambda c: c < F.col(order)))).drop("_cuts")
    else:
        sliced = df.withColumn("_slice", F.lit(0))
    totals = sliced.groupBy(*by, "_slice").agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_slice",
        *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_s_{v}").over(whole).alias(f"{v}_total") for v in values])
    local = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.select(
        "*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_l_{v}") for v in values])
    joined = within.join(offsets, [*by, "_slice"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{v}_before") for v in values],
        *[F.col(f"{v}_total") for v in values])
