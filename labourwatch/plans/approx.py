"""Approximate dashboard aggregates for large data: distinct employers per day
and region (HyperLogLog++ sketches, merged map-side), and daily salary median
and 90th percentile per region (quantile sketches).

Both aggregate with partial aggregation, so a hot region is pre-reduced in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import BUSINESS_TZ
from ..operators.dims import broadcast_if_bounded
from ..session import ensure_checkpoint_dir
from .common import mart_versions, snapshot_tr

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000
# Groups smaller than this get exact interpolated percentiles: a sketch returns
# one of the group's values, which for a handful of values can sit further than
# 1 % of rank from the interpolated percentile. Below this size the exact
# percentile holds at most this many values per group.
SMALL_GROUP = 200


def approx_distinct_employers(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Estimated distinct employers per event day and region."""
    mv = mart_versions(spark, data_dir, tz)
    return (mv.groupBy("event_dt", "region_norm")
              .agg(F.approx_count_distinct("employer_key", DISTINCT_RSD).cast("double").alias("employers_approx")))


def salary_quantiles(paid: DataFrame, keys: list[str], quantiles=(0.5, 0.9)) -> DataFrame:
    """n and approximate quantiles of ``salary_mid`` per group of ``keys``.

    Group sizes are counted first (one small aggregate, joined back behind a
    size check); large groups use the quantile sketch, small groups the exact
    percentile over integer cents."""
    cents = (F.col("salary_mid") * F.lit(100)).cast("bigint")
    sizes = paid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    rows = paid.join(broadcast_if_bounded(sizes, 1_000_000), keys)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.when(F.col("_n") >= SMALL_GROUP, cents), qs, QUANTILE_ACCURACY).alias("_a"),
        F.percentile(F.when(F.col("_n") < SMALL_GROUP, cents), qs).alias("_e"))
    out = agg
    for i, q in enumerate(quantiles):
        out = out.withColumn(f"_q{i}", F.coalesce(F.col("_a")[i].cast("double"), F.col("_e")[i]) / F.lit(100.0))
    return out.drop("_a", "_e")


def approx_salary_quantiles(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily salary median and p90 of active vacancies per region (whole span).
    The active paid snapshot rows are checkpointed once, since both the size
    count and the quantile pass read them."""
    snap, _, _ = snapshot_tr(spark, data_dir, None, None, tz)
    ensure_checkpoint_dir(spark)
    paid = (snap.filter(F.col("is_active") & F.col("salary_mid").isNotNull())
                .select("dt", "region_norm", "salary_mid").checkpoint())
    q = salary_quantiles(paid, ["dt", "region_norm"])
    return q.select("dt", "region_norm", "n", F.col("_q0").alias("salary_median_approx"),
                    F.col("_q1").alias("salary_p90_approx"))
