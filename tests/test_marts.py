"""Snapshot and marts against naive reference SQL (theta join) in DuckDB."""

from __future__ import annotations

import pytest

from labourwatch.plans import marts
from tests.oracle import assert_same, duck

CASES = [
    ("daily_snapshot", marts.daily_snapshot, marts.DAILY_SNAPSHOT_SQL),
    ("state_transitions", marts.state_transitions, marts.STATE_TRANSITIONS_SQL),
    ("first_seen", marts.first_seen, marts.FIRST_SEEN_SQL),
    ("market_daily_kpis", marts.market_daily_kpis, marts.MARKET_DAILY_KPIS_SQL),
    ("employer_activity", marts.employer_activity, marts.EMPLOYER_ACTIVITY_SQL),
    ("market_kpis_seeded", marts.market_kpis_seeded, marts.MARKET_KPIS_SEEDED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_time_to_close_equals_snapshot_brute_force(spark, sf001):
    import numpy as np
    from pyspark.sql import functions as F

    from labourwatch.plans.common import snapshot_tr
    snap, _, _ = snapshot_tr(spark, sf001, None, None)
    first = {}
    for r in snap.filter(F.col("is_closed")).select("vacancy_id", "dt", "region_norm", "profession_norm",
                                                    "first_seen_dt").collect():
        if r["vacancy_id"] not in first or r["dt"] < first[r["vacancy_id"]]["dt"]:
            first[r["vacancy_id"]] = r
    groups = {}
    for r in first.values():
        groups.setdefault((r["region_norm"], r["profession_norm"]), []).append((r["dt"] - r["first_seen_dt"]).days)
    got = {(r["region_norm"], r["profession_norm"]): r for r in marts.time_to_close(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, v in groups.items():
        assert got[k]["vacancies_closed"] == len(v)
        assert abs(got[k]["median_days_to_close"] - float(np.quantile(v, 0.5))) < 1e-9
        assert abs(got[k]["p90_days_to_close"] - float(np.quantile(v, 0.9))) < 1e-9
