"""Daily as-of snapshot of every known vacancy, and its day-to-day transitions.

The as-of rule is "for every day and every vacancy seen by then, its latest
version", a theta join of days and versions. Here it is an interval expansion
instead: each vacancy's last version of a day (pre-aggregated per vacancy and
day) is valid from its event day to the day before the next version's day,
clipped to the range, and is exploded into days. The cost follows the output size, and no nested-loop join appears.
Transitions (previous day's active flag) are taken on the intervals before the
explosion, so the exploded snapshot is never shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["dt", "vacancy_id", "employer_key", "region_norm", "profession_norm", "is_active",
                    "salary_mid", "currency", "source_modified_at", "first_seen_dt"]


def _d(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def version_intervals(mart_versions: DataFrame, date_from, date_to) -> DataFrame:
    """One row per (vacancy, event day) with the day's last version, its validity
    interval [valid_from, valid_to] clipped to the range, first_seen_dt over the
    whole history, and prev_active_at_start: the active flag on the day before
    valid_from when that day is inside the range (else NULL)."""
    lo, hi = _d(date_from), _d(date_to)
    # Versions after the range cannot be shown and cannot be the first appearance
    # of a vacancy that is shown; dropping them early shrinks the shuffle.
    v = mart_versions.filter(F.col("event_dt") <= hi)
    # The day's last version per vacancy, by a grouped max_by: partial
    # aggregation collapses a vacancy's many versions map-side, so even a
    # vacancy holding a large share of the log reaches the window below as at
    # most one row per day.
    rest = [c for c in v.columns if c not in ("vacancy_id", "event_dt")]
    daily = (v.groupBy("vacancy_id", "event_dt")
              .agg(F.max_by(F.struct(*rest), F.struct("event_ts", "id")).alias("_last"))
              .select("vacancy_id", "event_dt", "_last.*"))
    w = Window.partitionBy("vacancy_id").orderBy("event_dt")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_of_day = (daily.withColumn("_next_dt", F.lead("event_dt").over(w))
                        .withColumn("first_seen_dt", F.min("event_dt").over(whole)))
    w2 = w
    iv = (last_of_day
          .withColumn("valid_from", F.greatest(F.col("event_dt"), lo))
          .withColumn("valid_to", F.least(F.coalesce(F.date_sub(F.col("_next_dt"), 1), hi), hi))
          .filter(F.col("valid_from") <= F.col("valid_to")))
    iv = iv.withColumn("prev_active_at_start",
                       F.when(F.col("valid_from") > lo, F.lag("is_active").over(w2)))
    return iv.drop("_next_dt")


STATE = ["employer_key", "region_norm", "profession_norm", "is_active", "salary_mid", "currency"]


def state_periods(intervals: DataFrame, last_day) -> DataFrame:
    """Longest periods in which a vacancy's state stays the same: neighbouring intervals with equal STATE are merged.

    The intervals of a vacancy follow each other without gaps, so a period ends on the day before the next change.
    No day is exploded, and both windows use one shuffle."""
    w = Window.partitionBy("vacancy_id").orderBy("valid_from")
    state = F.struct(*STATE)
    changed = F.lag("valid_from").over(w).isNull() | ~F.lag(state).over(w).eqNullSafe(state)
    return (intervals.withColumn("_changed", changed).filter("_changed")
            .withColumn("valid_to", F.coalesce(F.date_sub(F.lead("valid_from").over(w), 1), _d(last_day)))
            .select("vacancy_id", "valid_from", "valid_to", *STATE, (F.col("valid_to") == _d(last_day)).alias("is_current")))


def together_by_days(intervals: DataFrame, days: int = 3) -> DataFrame:
    """Cut the intervals at every few days and bring the pieces of equal days together.

    Expanded afterwards, the rows of a day lie in few tasks, which write few files. An interval is moved once for
    `days` days, not once for each; more days at once would need more memory for a task's rows."""
    cut = intervals.withColumn("_few", F.explode(F.sequence(*[
        F.floor(F.unix_date(end) / days).cast("int") for end in ("valid_from", "valid_to")])))
    first = F.date_from_unix_date(F.col("_few") * days)
    return cut.withColumns({
        "valid_from": F.greatest("valid_from", first),
        "valid_to": F.least("valid_to", F.date_add(first, days - 1)),
        "prev_active_at_start": F.when(F.col("valid_from") < first, F.col("is_active")).otherwise(F.col("prev_active_at_start")),
    }).hint("rebalance", "_few").drop("_few")


def expand_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into its days (narrow, no shuffle)."""
    return (intervals
            .withColumn("dt", F.explode(F.sequence(F.col("valid_from"), F.col("valid_to"))))
            .withColumn("prev_is_active",
                        F.when(F.col("dt") == F.col("valid_from"), F.col("prev_active_at_start"))
                         .otherwise(F.col("is_active")))
            .withColumn("is_closed",
                        F.coalesce(F.col("prev_is_active"), F.lit(False)) & ~F.coalesce(F.col("is_active"), F.lit(False)))
            .withColumn("source_modified_at", F.col("event_ts")))


def daily_snapshot_with_transitions(mart_versions: DataFrame, date_from, date_to) -> DataFrame:
    """Snapshot rows of the range plus prev_is_active and is_closed."""
    return expand_intervals(version_intervals(mart_versions, date_from, date_to))


def daily_snapshot(mart_versions: DataFrame, date_from, date_to) -> DataFrame:
    """As-of state of every vacancy seen by each day of [date_from, date_to]."""
    return daily_snapshot_with_transitions(mart_versions, date_from, date_to).select(*SNAPSHOT_COLUMNS)


def state_transitions(mart_versions: DataFrame, date_from, date_to) -> DataFrame:
    """Per snapshot row: the previous in-range day's active flag and whether the
    vacancy closed (was active, now false or NULL). Nothing closes on the first day."""
    return daily_snapshot_with_transitions(mart_versions, date_from, date_to).select(
        "dt", "vacancy_id", "prev_is_active", "is_closed")


def daily_counts_from_intervals(intervals: DataFrame) -> DataFrame:
    """Snapshot rows per day without exploding: +1 on valid_from, -1 after
    valid_to, then a running sum over the (few) days."""
    starts = intervals.select(F.col("valid_from").alias("dt"), F.lit(1).alias("delta"))
    ends = intervals.select(F.date_add(F.col("valid_to"), 1).alias("dt"), F.lit(-1).alias("delta"))
    per_day = starts.unionByName(ends).groupBy("dt").agg(F.sum("delta").alias("delta"))
    # Days without a change still have rows, so the sum runs over every day.
    days = per_day.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).filter(F.col("lo").isNotNull())
    per_day = days.select(F.explode(F.sequence("lo", "hi")).alias("dt")).join(per_day, "dt", "left")
    # One row per day: a single-partition running sum is bounded by the number of days.
    w = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.withColumn("rows", F.sum("delta").over(w))
                   .filter(F.col("rows") > 0)
                   .select("dt", F.col("rows").cast("bigint").alias("rows")))
