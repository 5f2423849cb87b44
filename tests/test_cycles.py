"""Cursor history of cycles, compared with running them one after another."""

from __future__ import annotations

import datetime as dt

from labourwatch.operators import cursors as C
from labourwatch.plans import cursors, ingest
from labourwatch.sources.tables import read_table

START = dt.datetime(2025, 1, 1)


def one_after_another(held, runs):
    """held: cursor per key. runs: (key, run, window end, critical)."""
    held, rows = dict(held), set()
    for cycle, end in enumerate(sorted({r[2] for r in runs if r[2]}), start=1):
        mine = [r for r in runs if r[2] == end]
        for key in {r[0] for r in mine} - held.keys():
            held[key] = START
            rows.add((cycle, *key, "insert", None, START, None))
        for key in {r[0] for r in mine if not r[3]}:
            if held[key] is None or held[key] < end:
                rows.add((cycle, *key, "update", held[key], end, max(r[1] for r in mine if r[0] == key and not r[3])))
                held[key] = end
    return rows


def test_landed_cycles(spark, sf001):
    good = {r["run_id"] for r in cursors.finished_runs(spark, sf001).collect()}
    runs = [((r["source_system"], "vacancies", r["region_code"]), r["run_id"], r["window_to"], r["run_id"] not in good)
            for r in C.page_run_windows(ingest.read_pages(spark, sf001)).collect()]
    held = {(r["source_system"], r["entity_name"], r["region_code"]): r["watermark_value"] for r in read_table(spark, sf001, "cursor_state").collect()}
    want = one_after_another(held, runs)
    assert {tuple(r) for r in cursors.cursor_history_replay(spark, sf001).collect()} == want and want


def test_odd_cycles(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    runs = [("A", "r1", day(2), True), ("A", "r2", day(3), False), ("A", "r3", day(3), False), ("A", "r4", day(5), True), ("A", "r5", day(6), False),
            ("B", "r6", day(2), False), ("B", "r7", day(9), False), ("C", "r8", day(3), False), ("C", "r9", None, False), ("D", "r10", day(3), True)]
    marks = [("s", "vacancies", "B", day(4)), ("s", "vacancies", "C", None), ("s", "vacancies", "E", day(1))]
    frame = spark.createDataFrame([("s", *r) for r in runs], "source_system string, region_code string, run_id string, window_to timestamp, critical boolean")
    held = spark.createDataFrame(marks, "source_system string, entity_name string, region_code string, watermark_value timestamp")
    want = one_after_another({m[:3]: m[3] for m in marks}, [(("s", "vacancies", r[0]), *r[1:]) for r in runs])
    assert {tuple(r) for r in C.cycle_history(held, frame).collect()} == want
