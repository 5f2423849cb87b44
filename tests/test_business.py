"""Business views against whole-history reference SQL in DuckDB, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labourwatch.operators import business as B
from labourwatch.plans import business as PB
from tests.oracle import assert_same, duck

CASES = [
    ("salary_daily", PB.salary_daily, PB.SALARY_DAILY_SQL),
    ("dq_daily", PB.dq_daily, PB.DQ_DAILY_SQL),
    ("dynamics_daily", PB.dynamics_daily, PB.DYNAMICS_DAILY_SQL),
    ("top_regions", PB.top_regions, PB.TOP_REGIONS_SQL),
    ("top_professions", PB.top_professions, PB.TOP_PROFESSIONS_SQL),
    ("top_employers", PB.top_employers, PB.TOP_EMPLOYERS_SQL),
    ("dashboard_slice", PB.dashboard_slice, PB.DASHBOARD_SLICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_kpi_card_matches_dynamics_and_salary(spark, sf001):
    card = PB.kpi_cards(spark, sf001).collect()
    assert len(card) == 1
    dyn = PB.dynamics_daily(spark, sf001).orderBy(F.col("dt").desc()).first()
    sal = PB.salary_daily(spark, sf001).filter(F.col("dt") == dyn["dt"]).first()
    c = card[0]
    assert c["dt"] == dyn["dt"]
    assert (c["active_vacancies_today"], c["new_vacancies_today"], c["closed_vacancies_today"]) == (
        dyn["active_cnt"], dyn["new_cnt"], dyn["closed_cnt"])
    assert c["active_change_pct_dod"] == dyn["active_change_pct"]
    assert c["median_salary_mid_today"] == sal["median_salary_mid"]


def test_recent_exceptions_shape(spark, sf001):
    rows = PB.recent_exceptions(spark, sf001).collect()
    assert [r["row_no"] for r in rows] == list(range(1, 9))
    assert rows[0]["dt"] is None and rows[0]["severity"] == "ok"
    dyn = {r["dt"]: r for r in PB.dynamics_daily(spark, sf001).collect()}
    for r in rows[1:]:
        assert r["active_cnt_prev"] == dyn[r["dt"]]["active_cnt_prev"]
    assert [r["dt"] for r in rows[1:]] == sorted(dyn)[-7:][::-1]


def test_drop_severity_examples(spark):
    df = spark.createDataFrame([("2024-01-01", 100), ("2024-01-02", 75), ("2024-01-03", 100), ("2024-01-04", 60),
                                ("2024-01-05", 0), ("2024-01-06", 5)], "d string, a int")
    market = df.select(F.col("d").cast("date").alias("dt"), F.col("a").alias("active_vacancies"),
                       F.lit(0).alias("new_vacancies"), F.lit(0).alias("closed_vacancies"))
    sev = [r["active_drop_severity"] for r in B.dynamics_daily(market).orderBy("dt").collect()]
    assert sev == ["n/a", "warning", "ok", "error", "error", "n/a"]


def test_dashboard_slice_rejects_unknown_column(spark, sf001):
    with pytest.raises(ValueError):
        PB.dashboard_slice(spark, sf001, columns=("dt", "no_such_column"))
