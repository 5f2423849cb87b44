"""Exact percentiles of integer amounts from counts per amount.

A group's amounts are never held in one buffer: equal amounts are counted first, with partial
aggregation, and the positions of the percentiles are found by running totals over the sorted
counts, which Spark streams and spills. The counts are additive, so they can also be stored and
changed later without going back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percentiles_of_counts(counted: DataFrame, keys: list[str], quantiles: list[float], sums: list[str],
                          amount: str = "cents", times: str = "paid") -> DataFrame:
    """Per group: the sums of some columns, and its percentiles (linear interpolation) as array<double> `quantiles`.

    counted: at most one row per group and amount, with the number of times it occurs. Rows without an
    amount only count for the sums; a group without any amount has NULL percentiles."""
    ordered = Window.partitionBy(*keys).orderBy(amount)
    n = F.when(F.col(amount).isNotNull(), F.col(times)).otherwise(0)
    placed = counted.withColumns({
        "_upto": F.sum(n).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_last": F.sum(n).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - 1})
    found = []
    for k, q in enumerate(quantiles):
        place = F.col("_last") * F.lit(float(q))
        found += [F.min(F.when(F.col("_upto") > F.floor(place), F.col(amount))).alias(f"_low{k}"),
                  F.min(F.when(F.col("_upto") > F.ceil(place), F.col(amount))).alias(f"_high{k}")]
    grouped = placed.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("_last").alias("_last"), *found)

    def between(k: int, q: float) -> F.Column:
        place = F.col("_last") * F.lit(float(q))
        part = place - F.floor(place)
        return (1 - part) * F.col(f"_low{k}") + part * F.col(f"_high{k}")

    return grouped.select(*keys, *sums, F.array(*[between(k, q) for k, q in enumerate(quantiles)]).alias("quantiles"))


def medians_of_others(rows: DataFrame, keys: list[str], amount: str, name: str) -> DataFrame:
    """Add the median amount of all other rows with equal keys; NULL if none of them has an amount.

    The sorted amounts without one of them differ from all sorted amounts by one place, so four amounts around the
    middle serve every row of a group."""
    counted = rows.where(F.col(amount).isNotNull()).groupBy(*keys, F.col(amount).alias("_amount")).agg(F.count(F.lit(1)).alias("_times"))
    ordered = Window.partitionBy(*keys).orderBy("_amount")
    placed = counted.withColumns({
        "_upto": F.sum("_times").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_times").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})

    def at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("_upto") > place, F.col("_amount")))

    n = F.col("_n")
    middle = placed.groupBy(*keys).agg(
        F.max("_n").alias("_n"), at(F.floor((n - 1) / 2)).alias("_all_low"), at(F.ceil((n - 1) / 2)).alias("_all_high"),
        *[at(half((n - 2) / 2) + more).alias(f"_{side}{more}") for side, half in (("low", F.floor), ("high", F.ceil)) for more in (0, 1)])
    own = F.col(amount)

    def without_own(side: str) -> F.Column:
        return F.when(own > F.col(f"_{side}0"), F.col(f"_{side}0")).otherwise(F.col(f"_{side}1"))

    median = F.when(own.isNull(), (F.col("_all_low") + F.col("_all_high")) / 2).when(
        F.col("_n") > 1, (without_own("low") + without_own("high")) / 2)
    # A group has one row here, so a group with many rows is split like any skewed join.
    joined = rows.join(middle, keys, "left") if keys else rows.join(F.broadcast(middle), how="left")
    return joined.select(*rows.columns, median.alias(name))
