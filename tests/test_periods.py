"""Histories, unread windows and tables out of step, compared with plain versions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from labourwatch.operators import cursors as C
from labourwatch.operators import state as S
from labourwatch.operators.snapshot import SNAPSHOT_COLUMNS, STATE, expand_intervals, together_by_days, version_intervals
from labourwatch.plans import cursors, marts, state
from labourwatch.plans.common import mart_versions
from labourwatch.sources.tables import read_table


def test_history_spread_over_its_days_is_the_snapshot(spark, sf0001):
    history = marts.vacancy_history(spark, sf0001)
    days = history.select("vacancy_id", F.explode(F.sequence("valid_from", "valid_to")).alias("dt"), *STATE)
    snapshot = marts.daily_snapshot(spark, sf0001, None, None).select("vacancy_id", "dt", *STATE)
    assert days.count() == snapshot.count()
    assert days.exceptAll(snapshot).isEmpty()

    by_vacancy = {}
    for row in history.orderBy("vacancy_id", "valid_from").collect():
        by_vacancy.setdefault(row["vacancy_id"], []).append(row)
    for periods in by_vacancy.values():
        assert [p["is_current"] for p in periods] == [False] * (len(periods) - 1) + [True]
        for before, after in zip(periods, periods[1:]):
            assert after["valid_from"] == before["valid_to"] + dt.timedelta(days=1)
            assert tuple(before[c] for c in STATE) != tuple(after[c] for c in STATE)


def plain_gaps(cursor_rows, runs):
    """Gaps by trying every stretch between two neighbouring bounds."""
    windows = {}
    for r in runs:
        if r["dag_id"] in ("ingest_region", "ingest_backfill") and r["window_from"] and r["window_to"] and r["window_from"] < r["window_to"]:
            region = re.search(r"__region_(.*?)(__|$)", r["run_id"])
            proves = r["status"] in ("success", "partial") and r["http_5xx_count"] < 5
            windows.setdefault((r["source_system"], region and region.group(1)), []).append((r["window_from"], r["window_to"], proves))
    out = set()
    for key, mark in {((c["source_system"], c["region_code"]), c["watermark_value"]) for c in cursor_rows}:
        of = windows.get(key, [])
        low = min((f for f, _, _ in of), default=mark)
        bounds = sorted({t for f, to, _ in of for t in (f, to) if low <= t <= mark} | {low, mark}) if low < mark else []
        gaps = []
        for a, b in zip(bounds, bounds[1:]):
            if not any(f <= a and b <= to for f, to, proves in of if proves):
                gaps.append([gaps.pop()[0], b] if gaps and gaps[-1][1] == a else [a, b])
        out |= {(*key, a, b, sum(f < b and to > a for f, to, proves in of if not proves)) for a, b in gaps}
    return out


def test_unread_windows(spark, data_root, sf001):
    runs, marks = read_table(spark, sf001, "pipeline_runs").collect(), read_table(spark, sf001, "cursor_state").collect()
    found = {tuple(r) for r in cursors.backfill_plan(spark, sf001).select("source_system", "region_code", "gap_from", "gap_to", "runs_tried").collect()}
    assert found and found == plain_gaps(marks, runs)


def test_a_run_over_a_gap_removes_it_alone(spark):
    """Runs made up for the test, with hours as bounds: (status, server errors, from, to)."""
    hour = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)
    told = [("failed", 0, 0, 2), ("success", 0, 2, 5), ("partial", 4, 4, 6), ("success", 5, 6, 9), ("success", 0, 9, 9), ("success", 0, 11, 12),
            ("failed", 0, 9, 11), ("success", 0, 12, 13), ("success", 0, 19, 30)]
    schema = ("run_id string, dag_id string, source_system string, status string, http_5xx_count int, window_from timestamp, window_to timestamp")
    row = lambda n, r: (f"r{n}__region_A", "ingest_region", "s", r[0], r[1], hour(r[2]), hour(r[3]))
    marks = spark.createDataFrame([("s", "vacancies", "A", hour(20)), ("s", "vacancies", "B", hour(20))],
                                  "source_system string, entity_name string, region_code string, watermark_value timestamp")

    def gaps(runs):
        rows = C.unread_windows(marks, spark.createDataFrame([row(n, r) for n, r in enumerate(runs)], schema)).collect()
        return {((r["gap_from"] - hour(0)).seconds // 3600, (r["gap_to"] - hour(0)).seconds // 3600): r["runs_tried"] for r in rows}
    found = gaps(told)
    assert found == {(0, 2): 1, (6, 11): 2, (13, 19): 0}
    for low, high in found:
        left = gaps([*told, ("success", 0, low, high)])
        assert left == {gap: tried for gap, tried in found.items() if gap != (low, high)}


def test_tables_out_of_step(spark, sf001):
    latest = {}
    for r in read_table(spark, sf001, "vacancy_versions").collect():
        at = r["source_modified_at"] or r["ingested_at"]
        latest[r["vacancy_id"]] = max(at, latest.get(r["vacancy_id"], at))
    held = {r["vacancy_id"]: r["source_modified_at"] for r in read_table(spark, sf001, "vacancy_state").collect()}
    want = set()
    for key in latest.keys() | held.keys():
        log, own = latest.get(key), held.get(key)
        whole = [t and t.replace(microsecond=0) for t in (log, own)]
        issue = ("missing" if key not in held else "orphan" if key not in latest else
                 "stale" if own is None or whole[0] > whole[1] else "ahead" if whole[1] > whole[0] else None)
        if issue:
            want.add((key, issue, log, own))
    assert {tuple(r) for r in state.state_sync_report(spark, sf001).collect()} == want


def test_ranges_in_step_are_left_out(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vacancy_id string, ts timestamp, range int")
    day = dt.datetime(2026, 1, 1)
    one = frame([("a", day, 1), ("b", day, 2), ("c", None, 3), ("d", day, 4)])
    other = frame([("a", day.replace(microsecond=9), 1), ("b", day + dt.timedelta(seconds=1), 2), ("c", None, 3), ("e", day, 5)])
    assert sorted(r["range"] for r in S.differing_ranges(one, other).collect()) == [2, 4, 5]


def test_days_brought_together_before_they_are_expanded_are_the_same(spark, sf0001):
    intervals = version_intervals(mart_versions(spark, sf0001), dt.date(2026, 1, 5), dt.date(2026, 2, 22))
    plain, together = expand_intervals(intervals), expand_intervals(together_by_days(intervals))
    columns = [*SNAPSHOT_COLUMNS, "prev_is_active", "is_closed"]
    assert together.count() == plain.count() > 0
    assert together.select(columns).exceptAll(plain.select(columns)).isEmpty()
    # A vacancy without changes is moved once for three days.
    cut = together_by_days(intervals)
    assert cut.where(F.datediff("valid_to", "valid_from") == 2).count() * 3 > plain.count() / 2
