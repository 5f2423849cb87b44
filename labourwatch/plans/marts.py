"""Snapshot and mart jobs over the version log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import BUSINESS_TZ
from ..operators import marts as M
from ..operators import snapshot as SN
from ..operators import versions as V
from ..session import fresh_folder
from ..sinks.tables import Tables
from ..sources.tables import read_table
from .common import (DEFAULT_DATE_FROM, DEFAULT_DATE_TO, SQL_MART_VERSIONS, mart_versions, snapshot_tr,
                     sql_market, sql_snapshot)


def daily_snapshot(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM,
                   date_to=DEFAULT_DATE_TO, tz: str = BUSINESS_TZ) -> DataFrame:
    """As-of state of every known vacancy on every business day of the range."""
    snap, _, _ = snapshot_tr(spark, data_dir, date_from, date_to, tz)
    return snap.select(*SN.SNAPSHOT_COLUMNS)


def state_transitions(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM,
                      date_to=DEFAULT_DATE_TO, tz: str = BUSINESS_TZ) -> DataFrame:
    """Previous in-range day's active flag and the closed flag per snapshot row."""
    snap, _, _ = snapshot_tr(spark, data_dir, date_from, date_to, tz)
    return snap.select("dt", "vacancy_id", "prev_is_active", "is_closed")


def vacancy_history(spark: SparkSession, data_dir: str, root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Write the compact history of every vacancy, one row per period without a change of its state, and return it.
    Spread over its days it equals the daily snapshot of the whole span."""
    tables = Tables(spark, root or fresh_folder(spark, "history"), data_dir)
    mv = mart_versions(spark, tables, tz)
    first, last, empty = M.resolve_bounds(mv)
    if empty:
        mv, first, last = mv.limit(0), "1970-01-01", "1970-01-01"
    tables.replace("vacancy_history", SN.state_periods(SN.version_intervals(mv, first, last), last))
    tables.commit()
    return tables.read("vacancy_history")


def first_seen(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """First business day each vacancy appeared, over its whole history."""
    return V.first_seen(read_table(spark, data_dir, "vacancy_versions"), tz)


def market_daily_kpis(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM,
                      date_to=DEFAULT_DATE_TO, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily market KPIs per region and profession for the range."""
    snap, _, _ = snapshot_tr(spark, data_dir, date_from, date_to, tz)
    return M.market_daily_kpis(snap, tz)


def employer_activity(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM,
                      date_to=DEFAULT_DATE_TO, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily vacancy counts per employer and region for the range."""
    snap, _, _ = snapshot_tr(spark, data_dir, date_from, date_to, tz)
    return M.employer_activity(snap, tz)


def market_kpis_seeded(spark: SparkSession, data_dir: str, date_from="2026-02-22",
                       date_to="2026-02-22", tz: str = BUSINESS_TZ) -> DataFrame:
    """Market KPIs for a short range whose first day still counts closures: the
    snapshot is built from the day before the range, which is then dropped."""
    f = _dt.date.fromisoformat(date_from) if isinstance(date_from, str) else date_from
    snap, _, _ = snapshot_tr(spark, data_dir, f - _dt.timedelta(days=1), date_to, tz)
    return M.market_daily_kpis(snap.filter(F.col("dt") >= F.lit(f)), tz)


def refresh_bounds(spark: SparkSession, data_dir: str,
                   cases=((None, None), ("2026-02-10", None), ("2026-02-20", "2026-02-10")),
                   tz: str = BUSINESS_TZ) -> DataFrame:
    """Resolve refresh ranges with missing bounds and flag empty or reversed ones."""
    return M.refresh_bounds_frame(mart_versions(spark, data_dir, tz), cases)


def mart_dq_inputs(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM,
                   date_to=DEFAULT_DATE_TO, tz: str = BUSINESS_TZ) -> DataFrame:
    """Quality-gate inputs of the market mart for a refreshed range."""
    return M.mart_dq_inputs(market_daily_kpis(spark, data_dir, date_from, date_to, tz))


# Reference SQL (DuckDB) of the jobs above, for the default parameters.

DAILY_SNAPSHOT_SQL = sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO) + """
SELECT dt, vacancy_id, employer_key, region_norm, profession_norm, is_active, salary_mid, currency,
       source_modified_at, first_seen_dt FROM snap"""

STATE_TRANSITIONS_SQL = sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO) + """
SELECT dt, vacancy_id, prev_is_active, is_closed FROM snap"""

FIRST_SEEN_SQL = "WITH " + SQL_MART_VERSIONS + """
SELECT vacancy_id, min(event_dt) AS first_seen_dt FROM mv GROUP BY vacancy_id"""

MARKET_DAILY_KPIS_SQL = sql_market(sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO)) + """
SELECT * FROM market"""

EMPLOYER_ACTIVITY_SQL = sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO) + """
SELECT dt, employer_key, region_norm, starts_with(employer_key, 'UNKNOWN_EMPLOYER:') AS unknown_employer_flag,
  CAST(count(*) AS INTEGER) AS vacancies_total,
  CAST(count(*) FILTER (WHERE is_active) AS INTEGER) AS active_vacancies,
  CAST(count(*) FILTER (WHERE first_seen_dt = dt) AS INTEGER) AS new_vacancies,
  CAST(count(*) FILTER (WHERE is_closed) AS INTEGER) AS closed_vacancies,
  'Europe/Moscow' AS timezone_name
FROM snap GROUP BY dt, employer_key, region_norm"""

MARKET_KPIS_SEEDED_SQL = sql_market(sql_snapshot("2026-02-21", "2026-02-22")) + """
SELECT * FROM market WHERE dt = DATE '2026-02-22'"""


def time_to_close(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """How long vacancies stay open: per region and profession, the number closed
    over the whole history and the median / p90 days from first appearance to
    first closure."""
    mv = mart_versions(spark, data_dir, tz)
    f, t, empty = M.resolve_bounds(mv, None, None)
    if empty:
        return spark.createDataFrame([], "region_norm string, profession_norm string, vacancies_closed bigint, "
                                         "median_days_to_close double, p90_days_to_close double")
    return M.time_to_close(M.first_closures(SN.version_intervals(mv, f, t)))


def _time_to_close_sql() -> str:
    from .business import _full_span_snapshot_sql
    return _full_span_snapshot_sql() + """,
fc AS (SELECT vacancy_id, dt, region_norm, profession_norm, first_seen_dt,
         row_number() OVER (PARTITION BY vacancy_id ORDER BY dt) AS rn FROM snap WHERE is_closed),
d AS (SELECT region_norm, profession_norm, datediff('day', first_seen_dt, dt) AS days FROM fc WHERE rn = 1)
SELECT region_norm, profession_norm, count(*) AS vacancies_closed, quantile_cont(days, 0.5) AS median_days_to_close,
  quantile_cont(days, 0.9) AS p90_days_to_close
FROM d GROUP BY region_norm, profession_norm"""


TIME_TO_CLOSE_SQL = _time_to_close_sql()

MART_DQ_INPUTS_SQL = sql_market(sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO)) + """
SELECT count(*) FILTER (WHERE region_norm = 'UNKNOWN' OR profession_norm = 'UNKNOWN') AS unknown_bucket_rows,
  coalesce(avg(CAST(salary_coverage_pct AS DOUBLE)), 0) AS avg_salary_coverage_pct
FROM market"""

REFRESH_BOUNDS_SQL = "WITH " + SQL_MART_VERSIONS + """,
b AS (SELECT min(event_dt) AS lo, max(event_dt) AS hi FROM mv)
SELECT 1 AS case_no, lo AS from_dt, hi AS to_dt, coalesce(lo > hi, true) AS is_empty FROM b
UNION ALL SELECT 2, DATE '2026-02-10', hi, coalesce(DATE '2026-02-10' > hi, true) FROM b
UNION ALL SELECT 3, DATE '2026-02-20', DATE '2026-02-10', true FROM b"""
