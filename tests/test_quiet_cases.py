"""Days, batches and streams in which little or nothing happens."""

from __future__ import annotations

import pytest

from labourwatch.plans import health, ingest, marts
from labourwatch.streaming import ingest as stream_ingest


def test_layer_volumes_count_every_snapshot_row(spark, sf0001):
    """The small sample has days without any change; their snapshot rows still count."""
    expected = {r["dt"]: r["count"] for r in marts.daily_snapshot(spark, sf0001, None, None).groupBy("dt").count().collect()}
    found = {r["dt"]: r["stg_rows"] for r in health.layer_volumes(spark, sf0001).collect()}
    assert {day: n for day, n in found.items() if n} == expected


def test_backfill_of_an_unknown_region_is_empty(spark, sf0001):
    assert ingest.backfill_ingest(spark, sf0001, region="no such region").count() == 0


def test_stream_that_runs_out_of_time_raises(spark, sf0001, tmp_path):
    with pytest.raises(TimeoutError):
        stream_ingest.run_stream_ingest(spark, sf0001, str(tmp_path / "lake"), str(tmp_path / "state"), timeout_sec=1)
