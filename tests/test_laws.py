"""Laws and brute-force checks for jobs whose result has no simple SQL form:
replay safety of the ingest, the one-pass stepwise load against a run-by-run
fold, cursor replay, content hashes and cursor monotony."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labourwatch.operators import state as S
from labourwatch.plans import cursors, ingest
from labourwatch.sinks.tables import Tables
from labourwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_ingest_replay_inserts_nothing_new(spark, sf001):
    root = _scratch("ingest-")

    def counts():
        tables = Tables(spark, root)
        return [tables.read(name).count() for name in ("vacancy_versions", "quarantine", "pipeline_runs", "cursor_state", "cursor_history")]
    before = read_table(spark, sf001, "vacancy_versions").count()
    first = {r["run_id"]: r.asDict() for r in ingest.incremental_ingest(spark, sf001, root).collect()}
    stored = counts()
    second = {r["run_id"]: r.asDict() for r in ingest.incremental_ingest(spark, sf001, root).collect()}
    assert first == second
    assert counts() == stored
    for r in first.values():
        assert r["items_extracted"] == r["raw_rows_inserted"] + r["raw_rows_skipped_conflict"] + r["quarantine_rows"]
    assert stored[0] - before == ingest.raw_append(spark, sf001).count()


def test_appended_versions_are_then_known(spark, odd):
    root = _scratch("append-")
    old = read_table(spark, odd, "vacancy_versions")
    assert ingest.raw_append(spark, odd, root).count() > 0
    log = Tables(spark, root).read("vacancy_versions")
    new = log.join(old.select("id").distinct(), "id", "left_anti")
    # Ids are above all older ones and grow in order of arrival.
    assert new.agg(F.min("id")).first()[0] > old.agg(F.max("id")).first()[0]
    arrived = [tuple(r) for r in new.orderBy("id").select("ingested_at", "page_uid", "item_pos").collect()]
    assert arrived == sorted(arrived)
    assert ingest.raw_append(spark, odd, root).count() == 0
    assert Tables(spark, root).read("vacancy_versions").count() == log.count()


def _key(r):
    return (r["source_modified_at"], r["last_raw_ingested_at"], r["run_id"])


def _newer(c, e):
    """Strictly greater, left to right; a comparison meeting NULL fails."""
    cs, cl, cr = _key(c)
    es, el, er = _key(e)

    def gt(a, b):
        return a is not None and b is not None and a > b

    def eq(a, b):
        return a is not None and b is not None and a == b

    return gt(cs, es) or (eq(cs, es) and gt(cl, el)) or (eq(cs, es) and eq(cl, el) and gt(cr, er))


def test_stepwise_load_equals_run_by_run_fold(spark, odd):
    versions = read_table(spark, odd, "vacancy_versions")
    existing = read_table(spark, odd, "vacancy_state")
    status_map = read_table(spark, odd, "status_map")
    per_run = S.candidates(versions, status_map, per_run=True).collect()
    order = {r["run_id"]: (r["t"], r["run_id"]) for r in
             versions.groupBy("run_id").agg(F.min("ingested_at").alias("t")).collect()}
    table = {r["vacancy_id"]: r.asDict() for r in existing.collect()}
    for c in sorted(per_run, key=lambda r: order[r["run_id"]]):
        cur = table.get(c["vacancy_id"])
        if cur is None or _newer(c, cur):
            table[c["vacancy_id"]] = c.asDict()
    want = sorted((k, v["run_id"], v["source_modified_at"]) for k, v in table.items())
    got = sorted((r["vacancy_id"], r["run_id"], r["source_modified_at"]) for r in
                 S.stepwise_result(existing, S.candidates(versions, status_map, per_run=True)).collect())
    assert got == want


def test_load_rerun_changes_nothing(spark, odd):
    versions = read_table(spark, odd, "vacancy_versions")
    existing = read_table(spark, odd, "vacancy_state")
    status_map = read_table(spark, odd, "status_map")
    cands = S.candidates(versions, status_map)
    once = S.merge(existing, cands)
    counts = S.merge_counts(once, cands).first()
    assert counts["inserted"] == 0 and counts["updated"] == 0
    c = S.merge_counts(existing, cands).first()
    assert c["inserted"] + c["updated"] <= c["processed"]


def test_cursor_replay_equals_fold(spark, sf001):
    runs = read_table(spark, sf001, "pipeline_runs").filter(
        F.col("dag_id").isin("ingest_region", "ingest_backfill") & F.col("status").isin("success", "partial")
        & F.col("window_to").isNotNull()).collect()
    start = dt.datetime(2025, 1, 1)
    state = {}
    import re
    for r in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        m = re.search(r"__region_(.*?)(__|$)", r["run_id"])
        region = m.group(1) if m and m.group(1) else None
        key = (r["source_system"], region)
        value, changes = state.get(key, (start, 0))
        if r["window_to"] > value:
            value, changes = r["window_to"], changes + 1
        state[key] = (value, changes)
    got = {(r["source_system"], r["region_code"]): (r["watermark_value"], r["changes"])
           for r in cursors.cursor_replay(spark, sf001).collect()}
    assert got == state


def _has_float(v):
    if isinstance(v, float):
        return True
    if isinstance(v, dict):
        return any(_has_float(x) for x in v.values())
    if isinstance(v, list):
        return any(_has_float(x) for x in v)
    return False


def test_payload_hash_is_canonical(spark, sf001):
    from labourwatch.sources import pages as P
    items = P.unwrap_items(ingest.read_pages(spark, sf001)).select(
        "payload", P.payload_sha256(F.col("payload")).alias("h")).collect()
    checked = 0
    for r in items:
        doc = json.loads(r["payload"])
        if _has_float(doc):
            continue  # floats print differently across JSON writers
        text = json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        assert r["h"] == hashlib.sha256(text.encode("utf-8")).hexdigest()
        checked += 1
    assert checked > 0


def test_cursors_never_move_back(spark, sf001):
    old = {(r["source_system"], r["region_code"]): r["watermark_value"]
           for r in read_table(spark, sf001, "cursor_state").collect()}
    adv = {(r["source_system"], r["region_code"]): r["watermark_value"]
           for r in cursors.watermark_advance(spark, sf001).collect()}
    complete = {(r["source_system"], r["region_code"]): r["watermark_value"]
                for r in cursors.watermark_advance_complete(spark, sf001).collect()}
    for k, v in old.items():
        assert adv[k] >= v and complete[k] >= v
    for k, v in complete.items():
        assert v <= adv[k]
