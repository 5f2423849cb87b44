"""Marts changed by the touched vacancies alone, compared with marts computed anew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labourwatch.operators import marts as M
from labourwatch.operators.percentiles import percentiles_of_counts
from labourwatch.operators.snapshot import SNAPSHOT_COLUMNS
from labourwatch.plans import refresh
from labourwatch.plans.common import snapshot_tr
from labourwatch.sinks.tables import VERSIONS, Tables


def same(one, other):
    columns = other.columns
    assert one.count() == other.count() > 0
    assert one.select(*columns).exceptAll(other).isEmpty()


def assert_marts_equal_a_rebuild(spark, tables):
    snapshot, first, last = snapshot_tr(spark, tables)
    snapshot = snapshot.persist()
    same(tables.read("daily_snapshot"), snapshot.select(*SNAPSHOT_COLUMNS))
    same(tables.read("market_daily_kpis"), M.market_daily_kpis(snapshot))
    same(tables.read("employer_activity"), M.employer_activity(snapshot))
    snapshot.unpersist()
    return first, last


def test_late_data_changes_marts_like_a_rebuild(spark, sf0001, tmp_path, monkeypatch):
    refresh.full_mart_rebuild(spark, sf0001, str(tmp_path))
    monkeypatch.setattr(refresh, "refresh_range", None)
    counts = refresh.late_data_restatement(spark, sf0001, str(tmp_path)).first()
    tables = Tables(spark, str(tmp_path), sf0001)
    first, last = assert_marts_equal_a_rebuild(spark, tables)
    assert first <= counts["from_dt"] < counts["to_dt"] == last
    assert counts["snapshot_rows"] == tables.read_days("daily_snapshot", counts["from_dt"], last).count()
    again = refresh.late_data_restatement(spark, sf0001, str(tmp_path)).first()
    assert again["from_dt"] is None and again["snapshot_rows"] == 0
    assert_marts_equal_a_rebuild(spark, Tables(spark, str(tmp_path), sf0001))


@pytest.mark.parametrize("shift", [-400, -3, 4])
def test_versions_before_within_and_after_the_stored_days(spark, sf0001, tmp_path, shift):
    """Some stored versions come again with other times, made up for the test, and some of them under new ids."""
    refresh.full_mart_rebuild(spark, sf0001, str(tmp_path))
    tables = Tables(spark, str(tmp_path), sf0001)
    log = tables.read(VERSIONS)
    last = M.event_day_bounds(refresh.V.with_event_time(log)).first()["max_dt"]
    moved = log.where("id % 9 = 0").withColumns({
        "source_modified_at": F.lit(dt.datetime.combine(last, dt.time(12)) + dt.timedelta(days=shift)),
        "vacancy_id": F.when(F.col("id") % 2 == 0, F.col("vacancy_id")).otherwise(F.concat("vacancy_id", F.lit("-copy"))),
        "id": F.col("id") + 10**12})
    assert refresh.marts_cover(tables, log)
    tables.append(VERSIONS, moved, "late")
    day = last + dt.timedelta(days=shift)
    refresh.restate_touched(tables, "late", day, day)
    if shift < -100:
        # Days between the early versions and the old first day have rows too.
        assert tables.read("daily_snapshot").agg(F.min("dt")).first()[0] == day
    assert_marts_equal_a_rebuild(spark, tables)


def test_percentiles_equal_the_built_in_ones(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 5), ("a", 9), ("a", None), ("b", 7), ("c", None), ("d", 1), ("d", 2), ("d", 4), ("d", 100)],
                                 "g string, cents long")
    quantiles = [0.0, 0.25, 0.5, 0.9, 1.0]
    counted = rows.groupBy("g", "cents").agg(F.count("*").alias("rows"), F.count("cents").alias("paid"))
    found = {r["g"]: (r["rows"], r["quantiles"]) for r in percentiles_of_counts(counted, ["g"], quantiles, ["rows"]).collect()}
    for r in rows.groupBy("g").agg(F.count("*").alias("rows"), F.percentile("cents", F.array(*map(F.lit, quantiles))).alias("q")).collect():
        assert found[r["g"]] == (r["rows"], pytest.approx(r["q"]) if r["q"] else [None] * len(quantiles))
