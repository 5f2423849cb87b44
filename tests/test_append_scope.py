"""The append reads only the days of the log that its keys can be on."""

from __future__ import annotations

import datetime as dt

from labourwatch.operators import ingest as I


def test_ranges_hold_all_days():
    assert I.day_ranges([]) == []
    assert I.day_ranges([5, 3, 4, 9]) == [(3, 5), (9, 9)]
    assert I.day_ranges([1, 3, 10, 12, 40], most=3) == [(1, 3), (10, 12), (40, 40)]
    assert I.day_ranges([1, 3, 10, 40], most=1) == [(1, 40)]


def test_other_days_are_skipped(spark, tmp_path):
    schema = "source_system string, vacancy_id string, source_modified_at_raw string, source_modified_at timestamp"
    row = lambda n, day: ("s", f"v{n}", f"text {n}", day and dt.datetime(2026, 1, day, 23, 59, 59, 999999))
    spark.createDataFrame([row(n, n) for n in range(1, 31)] + [row(99, None)], schema).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    # The key v4 was parsed here, and is stored on its day; v99 is stored without a time.
    keys = spark.createDataFrame([row(4, 4), row(20, 20), row(77, 21), ("s", "v99", "text 99", dt.datetime(2026, 1, 9))], schema)
    scoped = I.same_days(log, keys)
    assert {r["vacancy_id"] for r in scoped.collect()} == {"v4", "v9", "v20", "v21", "v99"}
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan
    assert {r["vacancy_id"] for r in I.existing_keys(log, keys).collect()} == {"v4", "v20", "v99"}
