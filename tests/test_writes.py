"""Jobs that change one table: what they return is what they stored, and a second run changes nothing."""

from __future__ import annotations

import pytest

from labourwatch.plans import cursors, ingest, refresh, state
from labourwatch.sinks.tables import Tables

JOBS = [
    (ingest.quarantine_append, "quarantine"),
    (ingest.run_log_upsert, "pipeline_runs"),
    (state.stg_load, "vacancy_state"),
    (state.stg_fill_defaults, "vacancy_state"),
    (state.stg_renormalize, "vacancy_state"),
    (state.status_map_upsert, "status_map"),
    (cursors.watermark_init, "cursor_state"),
    (cursors.watermark_advance, "cursor_state"),
    (cursors.watermark_advance_complete, "cursor_state"),
]


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("job, table", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_stored_as_returned_and_stable(spark, sf0001, tmp_path, job, table):
    returned = job(spark, sf0001, root=str(tmp_path))
    stored = Tables(spark, str(tmp_path)).read(table)
    common = [c for c in returned.columns if c in stored.columns]
    assert len(common) > 2
    assert rows(returned, common) == rows(stored, common)
    before = rows(stored, stored.columns)
    job(spark, sf0001, root=str(tmp_path)).count()
    assert rows(Tables(spark, str(tmp_path)).read(table), stored.columns) == before


def test_history_keeps_its_rows(spark, sf0001, tmp_path):
    first = cursors.watermark_history(spark, sf0001, root=str(tmp_path))
    stored = Tables(spark, str(tmp_path)).read("cursor_history")
    assert first.count() == stored.count() > 0
    assert cursors.watermark_history(spark, sf0001, root=str(tmp_path)).count() == 0
    assert rows(Tables(spark, str(tmp_path)).read("cursor_history"), stored.columns) == rows(stored, stored.columns)


def test_load_reports_its_counts(spark, sf0001, tmp_path):
    expected = state.upsert_counts(spark, sf0001).first()
    state.stg_load(spark, sf0001, root=str(tmp_path))
    state.stg_load(spark, sf0001, root=str(tmp_path))
    first, second = Tables(spark, str(tmp_path)).read(state.LOADS).orderBy("inserted", ascending=False).collect()
    assert first == expected and first["inserted"] > 0
    assert (second["processed"], second["inserted"], second["updated"]) == (expected["processed"], 0, 0)


def test_two_ingests_share_one_run_log(spark, sf0001, tmp_path):
    for _ in range(2):
        ingest.incremental_ingest(spark, sf0001, str(tmp_path))
    log = Tables(spark, str(tmp_path)).read("pipeline_runs")
    assert log.count() == log.select("run_id").distinct().count()
    expected = ingest.run_log_upsert(spark, sf0001)
    assert rows(log, ["run_id", "created_at"]) == rows(expected, ["run_id", "created_at"])


def test_scheduled_cycle(spark, sf0001, tmp_path):
    first = refresh.scheduled_cycle(spark, sf0001, root=str(tmp_path)).first()
    tables = Tables(spark, str(tmp_path), sf0001)
    assert first["versions_inserted"] == ingest.raw_append(spark, sf0001).count() > 0
    assert first["items_quarantined"] == tables.read("quarantine").count()
    assert first["snapshot_rows"] == tables.read("daily_snapshot").count() > 0
    assert tables.read("daily_snapshot").select("dt").distinct().collect() == [(first["dt"],)]
    # The current state is that of a load from the grown log.
    assert state.upsert_counts(spark, tables).first()[1:] == (0, 0)
    names = ["vacancy_versions", "vacancy_state", "daily_snapshot", "market_daily_kpis", "employer_activity", "quarantine"]
    before = {name: rows(tables.read(name), tables.read(name).columns) for name in names}
    second = refresh.scheduled_cycle(spark, sf0001, root=str(tmp_path)).first()
    assert (second["versions_inserted"], second["state_inserted"], second["state_updated"]) == (0, 0, 0)
    assert [second[c] for c in ("dt", "snapshot_rows", "market_rows", "employer_rows")] == [
        first[c] for c in ("dt", "snapshot_rows", "market_rows", "employer_rows")]
    now = Tables(spark, str(tmp_path), sf0001)
    assert {name: rows(now.read(name), now.read(name).columns) for name in names} == before


def test_a_stopped_cycle_leaves_the_old_state(spark, sf0001, tmp_path, monkeypatch):
    whole, written, writes = Tables._written, [], 9

    def stops(self, name, *args, **kwargs):
        if len(written) == writes:
            raise KeyboardInterrupt
        written.append(name)
        return whole(self, name, *args, **kwargs)
    monkeypatch.setattr(Tables, "_written", stops)
    with pytest.raises(KeyboardInterrupt):
        refresh.scheduled_cycle(spark, sf0001, root=str(tmp_path))
    monkeypatch.undo()
    assert Tables(spark, str(tmp_path)).parts == {}
    resumed = refresh.scheduled_cycle(spark, sf0001, root=str(tmp_path)).first()
    assert resumed["versions_inserted"] == ingest.raw_append(spark, sf0001).count()
