"""Changing stored daily counts by what touched vacancies counted before and count now."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried(days: DataFrame, first: _dt.date, held: _dt.date, last: _dt.date) -> DataFrame:
    """Stored rows of the days from first to held, and the rows of the last held day again for each day up to last.

    Without new versions a day looks like the one before, except that nothing is new or closed on it."""
    later = days.where(F.col("dt") == F.lit(held)).withColumn(
        "dt", F.explode(F.sequence(F.lit(held + _dt.timedelta(days=1)), F.lit(last)))) if last > held else days.limit(0)
    events = [c for c in ("new_vacancies", "closed_vacancies") if c in days.columns]
    return days.where(F.col("dt") >= F.lit(first)).unionByName(later.withColumns({c: F.lit(0) for c in events}))


def changed_counts(stored: DataFrame, before: DataFrame, now: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Stored counts without those of `before` and with those of `now`; groups that end up empty are left out."""
    out = before.select(*keys, *[(-F.col(c)).alias(c) for c in counts])
    rows = stored.select(*keys, *counts).unionByName(out).unionByName(now.select(*keys, *counts))
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("int").alias(c) for c in counts]).where("vacancies_total > 0")
