"""Business views: salary and quality per day, dynamics, top-10 lists, KPI card,
recent exceptions and dashboard slices.

Views about the latest days need only those days of the snapshot. They build
the snapshot from the day before the first shown day (so closures and the
previous day's counts equal a whole-history build) instead of the whole span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

from ..functions.timecols import BUSINESS_TZ, parse_instant
from ..operators import business as B
from ..operators import marts as M
from ..operators.marts import resolve_bounds
from ..operators.snapshot import daily_snapshot_with_transitions
from .common import DEFAULT_AS_OF, SQL_PCT, mart_versions, sql_market, sql_snapshot, snapshot_tr


def _as_of_date(as_of: str, tz: str) -> _dt.date:
    from zoneinfo import ZoneInfo
    return parse_instant(as_of).astimezone(ZoneInfo(tz)).date()


def span(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ):
    """(versions, first day, last day) of the whole history."""
    mv = mart_versions(spark, data_dir, tz)
    f, t, empty = resolve_bounds(mv, None, None)
    return mv, f, t, empty


def snapshot_days(spark: SparkSession, data_dir: str, lo: _dt.date, hi: _dt.date, tz: str = BUSINESS_TZ,
                  resolved=None):
    """Snapshot rows (with transitions) of days [lo, hi] exactly as a whole-history
    build gives them. Returns (frame or None, span_from, span_to). ``resolved`` is
    a result of :func:`span` to reuse (saves the bounds job)."""
    mv, f, t, empty = resolved or span(spark, data_dir, tz)
    if empty:
        return None, f, t
    a, b = max(lo, f), min(hi, t)
    if a > b:
        return None, f, t
    seed = max(f, a - _dt.timedelta(days=1))
    snap = daily_snapshot_with_transitions(mv, seed, b).filter(F.col("dt") >= F.lit(a))
    return snap, f, t


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def salary_daily(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily salary coverage and quartiles over active vacancies, whole history."""
    snap, _, _ = snapshot_tr(spark, data_dir, None, None, tz)
    return B.salary_daily(snap)


def dq_daily(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily data-quality shares of the snapshot, whole history."""
    snap, _, _ = snapshot_tr(spark, data_dir, None, None, tz)
    return B.dq_daily(snap)


def dynamics_daily(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily active, new, closed and net counts with the active change and severity."""
    snap, _, _ = snapshot_tr(spark, data_dir, None, None, tz)
    return B.dynamics_daily(M.market_daily_kpis(snap, tz))


def latest_days(spark, data_dir, tz, days_back: int = 0, mv: DataFrame | None = None):
    """The snapshot of the last ``days_back + 1`` days (whole-history values) and the last day. The views below
    take it as ``recent``, so that a job with several of them builds it once. mv: the normalised versions, if
    the job has them already."""
    resolved = span(spark, data_dir, tz) if mv is None else (mv, *M.resolve_bounds(mv))
    mv, f, t, empty = resolved
    if empty:
        return None, None
    snap, _, _ = snapshot_days(spark, data_dir, t - _dt.timedelta(days=days_back), t, tz, resolved)
    return snap, t


def top_regions(spark: SparkSession, data_dir: str, k: int = 10, tz: str = BUSINESS_TZ, recent=None) -> DataFrame:
    """Top regions by active vacancies on the latest day, with their share."""
    snap, t = recent or latest_days(spark, data_dir, tz)
    if snap is None:
        return _empty(spark, "dt date, rank_no int, region_norm string, active_vacancies int, active_share_pct decimal(8,2)")
    m = M.market_daily_kpis(snap.filter(F.col("dt") == F.lit(t)), tz)
    out = B.top_k(m, ["region_norm"], {"active_vacancies": "active_vacancies"}, "active_vacancies", k)
    return out.select("dt", "rank_no", "region_norm", "active_vacancies", "active_share_pct")


def top_professions(spark: SparkSession, data_dir: str, k: int = 10, tz: str = BUSINESS_TZ, recent=None) -> DataFrame:
    """Top professions by active vacancies on the latest day, with their share."""
    snap, t = recent or latest_days(spark, data_dir, tz)
    if snap is None:
        return _empty(spark, "dt date, rank_no int, profession_norm string, active_vacancies int, active_share_pct decimal(8,2)")
    m = M.market_daily_kpis(snap.filter(F.col("dt") == F.lit(t)), tz)
    out = B.top_k(m, ["profession_norm"], {"active_vacancies": "active_vacancies"}, "active_vacancies", k)
    return out.select("dt", "rank_no", "profession_norm", "active_vacancies", "active_share_pct")


def top_employers(spark: SparkSession, data_dir: str, k: int = 10, tz: str = BUSINESS_TZ, recent=None) -> DataFrame:
    """Top (employer, region) pairs by active vacancies on the latest day."""
    snap, t = recent or latest_days(spark, data_dir, tz)
    if snap is None:
        return _empty(spark, "dt date, rank_no int, employer_key string, region_norm string, unknown_employer_flag boolean, "
                             "active_vacancies int, new_vacancies int, closed_vacancies int, active_share_pct decimal(8,2)")
    e = M.employer_activity(snap.filter(F.col("dt") == F.lit(t)), tz)
    out = B.top_k(e, ["employer_key", "region_norm"],
                  {"active_vacancies": "active_vacancies", "new_vacancies": "new_vacancies",
                   "closed_vacancies": "closed_vacancies"}, "active_vacancies", k, flag="unknown_employer_flag")
    return out.select("dt", "rank_no", "employer_key", "region_norm", "unknown_employer_flag", "active_vacancies",
                      "new_vacancies", "closed_vacancies", "active_share_pct")


KPI_SCHEMA = StructType([
    StructField("dt", DateType()), StructField("active_vacancies_today", IntegerType()),
    StructField("new_vacancies_today", IntegerType()), StructField("closed_vacancies_today", IntegerType()),
    StructField("net_change_today", IntegerType()), StructField("salary_coverage_pct_today", DecimalType(8, 2)),
    StructField("median_salary_mid_today", DecimalType(14, 2)), StructField("p25_salary_mid_today", DecimalType(14, 2)),
    StructField("p75_salary_mid_today", DecimalType(14, 2)), StructField("active_change_pct_dod", DecimalType(8, 2)),
    StructField("active_drop_severity", StringType()), StructField("checked_at", TimestampType()),
])


def kpi_values(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ, recent=None) -> dict:
    """The KPI card as a dict. Only the one-row results of two small aggregates
    over the last two days reach the driver."""
    from decimal import Decimal
    snap, t = recent or latest_days(spark, data_dir, tz, days_back=1)
    card = {f.name: None for f in KPI_SCHEMA.fields}
    card.update(active_vacancies_today=0, new_vacancies_today=0, closed_vacancies_today=0, net_change_today=0,
                salary_coverage_pct_today=Decimal("0.00"), active_drop_severity="n/a",
                checked_at=parse_instant(as_of))
    if snap is None:
        card["dt"] = _as_of_date(as_of, tz)
        return card
    card["dt"] = t
    # The two-day snapshot is cached so both one-row results reuse it.
    snap = snap.persist()
    try:
        dyn = B.dynamics_daily(M.market_daily_kpis(snap, tz)).filter(F.col("dt") == F.lit(t)).first()
        sal = B.salary_daily(snap.filter(F.col("dt") == F.lit(t))).first()
    finally:
        snap.unpersist()
    if dyn is not None:
        card.update(active_vacancies_today=dyn["active_cnt"], new_vacancies_today=dyn["new_cnt"],
                    closed_vacancies_today=dyn["closed_cnt"], net_change_today=dyn["net_change"],
                    active_change_pct_dod=dyn["active_change_pct"], active_drop_severity=dyn["active_drop_severity"])
    if sal is not None:
        card.update(salary_coverage_pct_today=sal["salary_coverage_pct"] or Decimal("0.00"),
                    median_salary_mid_today=sal["median_salary_mid"], p25_salary_mid_today=sal["p25_salary_mid"],
                    p75_salary_mid_today=sal["p75_salary_mid"])
    return card


def kpi_cards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """One-row business KPI card for the latest day."""
    return kpi_frame(spark, kpi_values(spark, data_dir, as_of, tz))


def kpi_frame(spark: SparkSession, card: dict) -> DataFrame:
    return spark.createDataFrame([tuple(card[f.name] for f in KPI_SCHEMA.fields)], KPI_SCHEMA)


def recent_exceptions(spark: SparkSession, data_dir: str, n: int = 7, tz: str = BUSINESS_TZ, recent=None) -> DataFrame:
    """The report-status row and the last ``n`` days of activity changes."""
    snap, t = recent or latest_days(spark, data_dir, tz, days_back=n)
    if snap is None:
        dyn = _empty(spark, ", ".join(f"{c} {ty}" for c, ty in zip(
            B.DYNAMICS_COLUMNS, ["date", "int", "int", "int", "int", "int", "decimal(8,2)", "string"])))
        return B.recent_exceptions(dyn, "no_data", n)
    return B.recent_exceptions(B.dynamics_daily(M.market_daily_kpis(snap, tz)), "ok", n)


BUSINESS_VIEWS = {"dynamics_daily", "salary_daily", "dq_daily"}


def dashboard_slice(spark: SparkSession, data_dir: str, view: str = "dynamics_daily",
                    columns=("dt", "active_cnt", "active_drop_severity"), last_days: int = 30,
                    row_limit: int = 100, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """A dashboard chart's rows: the last ``last_days`` days before the as-of day,
    named columns only, newest first, at most ``row_limit`` rows."""
    if view not in BUSINESS_VIEWS:
        raise ValueError(f"unknown view {view!r}")
    end = _as_of_date(as_of, tz)
    start = end - _dt.timedelta(days=last_days)
    # One day more than shown, so the first shown day has its previous day's counts.
    snap, _, _ = snapshot_days(spark, data_dir, start - _dt.timedelta(days=1), end - _dt.timedelta(days=1), tz)
    if snap is None:
        mv = mart_versions(spark, data_dir, tz)
        snap = daily_snapshot_with_transitions(mv.limit(0), "1970-01-01", "1970-01-01")
    frame = {"dynamics_daily": lambda s: B.dynamics_daily(M.market_daily_kpis(s, tz)),
             "salary_daily": B.salary_daily, "dq_daily": B.dq_daily}[view](snap)
    missing = [c for c in columns if c not in frame.columns]
    if missing:
        raise ValueError(f"view {view} has no column(s) {missing}")
    frame = frame.filter((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end)))
    return frame.select(*columns).orderBy(F.col("dt").desc()).limit(row_limit)


# Reference SQL (DuckDB) of the whole-history views.
def _full_span_snapshot_sql() -> str:
    """Snapshot CTE over the whole span: the days come from the data's bounds."""
    base = sql_snapshot("1900-01-01", "1900-01-01")
    return base.replace(
        "days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '1900-01-01', DATE '1900-01-01', INTERVAL 1 DAY) t(d))",
        "days AS (SELECT CAST(d AS DATE) AS dt FROM (SELECT min(event_dt) AS a, max(event_dt) AS b FROM mv) bb, "
        "generate_series(bb.a, bb.b, INTERVAL 1 DAY) t(d))")


def _pct_sql(p: str, w: str) -> str:
    return f"CASE WHEN ({w}) = 0 THEN NULL ELSE CAST({SQL_PCT.format(p=p, w=w)} AS DECIMAL(8,2)) END"


SALARY_DAILY_SQL = _full_span_snapshot_sql() + """,
s AS (
  SELECT dt, count(*) AS a, count(salary_mid) AS w,
    quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.25) AS q25,
    quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.5) AS q50,
    quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.75) AS q75
  FROM snap WHERE is_active GROUP BY dt)
SELECT dt, CAST(a AS INTEGER) AS active_cnt, CAST(w AS INTEGER) AS active_with_salary_cnt,
  """ + _pct_sql("w", "a") + """ AS salary_coverage_pct,
  CAST(CAST(round(CAST(round(q25, 4) AS DECIMAL(30,4)), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2)) AS p25_salary_mid,
  CAST(CAST(round(CAST(round(q50, 4) AS DECIMAL(30,4)), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2)) AS median_salary_mid,
  CAST(CAST(round(CAST(round(q75, 4) AS DECIMAL(30,4)), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2)) AS p75_salary_mid
FROM s"""

DQ_DAILY_SQL = _full_span_snapshot_sql() + """,
q AS (
  SELECT dt, count(*) AS t, count(*) FILTER (WHERE region_norm = 'UNKNOWN') AS ur,
    count(*) FILTER (WHERE profession_norm = 'UNKNOWN') AS up, count(*) FILTER (WHERE is_active) AS a,
    count(*) FILTER (WHERE is_active AND salary_mid IS NULL) AS aw
  FROM snap GROUP BY dt)
SELECT dt, CAST(t AS INTEGER), CAST(ur AS INTEGER), CAST(up AS INTEGER), CAST(a AS INTEGER), CAST(aw AS INTEGER),
  """ + _pct_sql("ur", "t") + ", " + _pct_sql("up", "t") + ", " + _pct_sql("aw", "a") + """, t = 0
FROM q"""

_DYN_SQL = sql_market(_full_span_snapshot_sql()) + """,
d0 AS (SELECT dt, sum(active_vacancies) AS a, sum(new_vacancies) AS n, sum(closed_vacancies) AS c FROM market GROUP BY dt),
d1 AS (SELECT dt, a, n, c, lag(a) OVER (ORDER BY dt) AS p FROM d0),
d2 AS (SELECT dt, a, n, c, p,
  CASE WHEN p IS NULL OR p = 0 THEN NULL
       ELSE CAST(CAST(sign(a - p) * ((abs(a - p) * 20000 + p) // (2 * p)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(8,2)) END AS pct
  FROM d1),
dyn AS (SELECT dt, CAST(a AS INTEGER) AS active_cnt, CAST(n AS INTEGER) AS new_cnt, CAST(c AS INTEGER) AS closed_cnt,
  CAST(n - c AS INTEGER) AS net_change, CAST(p AS INTEGER) AS active_cnt_prev, pct AS active_change_pct,
  CASE WHEN p IS NULL OR p = 0 THEN 'n/a' WHEN pct <= -40 THEN 'error' WHEN pct <= -25 THEN 'warning' ELSE 'ok' END
    AS active_drop_severity
  FROM d2)"""

DYNAMICS_DAILY_SQL = _DYN_SQL + "\nSELECT * FROM dyn"

def _top_market_sql(key: str) -> str:
    return sql_market(_full_span_snapshot_sql()) + f""",
day AS (SELECT * FROM market WHERE dt = (SELECT max(dt) FROM market)),
g AS (SELECT dt, {key} AS k, sum(active_vacancies) AS a FROM day GROUP BY dt, {key}),
tot AS (SELECT sum(a) AS t FROM g)
SELECT dt, CAST(row_number() OVER (ORDER BY a DESC, k COLLATE "C") AS INTEGER) AS rank_no, k AS {key},
  CAST(a AS INTEGER) AS active_vacancies, """ + _pct_sql("a", "t") + """ AS active_share_pct
FROM g, tot ORDER BY a DESC, k COLLATE "C" LIMIT 10"""


TOP_REGIONS_SQL = _top_market_sql("region_norm")

TOP_PROFESSIONS_SQL = _top_market_sql("profession_norm")

TOP_EMPLOYERS_SQL = _full_span_snapshot_sql() + """,
day AS (SELECT * FROM snap WHERE dt = (SELECT max(dt) FROM snap)),
g AS (SELECT dt, employer_key, region_norm, bool_or(starts_with(employer_key, 'UNKNOWN_EMPLOYER:')) AS f,
        count(*) FILTER (WHERE is_active) AS a, count(*) FILTER (WHERE first_seen_dt = dt) AS n,
        count(*) FILTER (WHERE is_closed) AS c
      FROM day GROUP BY dt, employer_key, region_norm),
tot AS (SELECT sum(a) AS t FROM g)
SELECT dt, CAST(row_number() OVER (ORDER BY a DESC, employer_key COLLATE "C", region_norm COLLATE "C") AS INTEGER) AS rank_no,
  employer_key, region_norm, f AS unknown_employer_flag, CAST(a AS INTEGER), CAST(n AS INTEGER), CAST(c AS INTEGER),
  """ + _pct_sql("a", "t") + """ AS active_share_pct
FROM g, tot ORDER BY a DESC, employer_key COLLATE "C", region_norm COLLATE "C" LIMIT 10"""

DASHBOARD_SLICE_SQL = _DYN_SQL + """
SELECT dt, active_cnt, active_drop_severity FROM dyn
WHERE dt >= DATE '2026-02-23' - INTERVAL 30 DAY AND dt < DATE '2026-02-23' ORDER BY dt DESC LIMIT 100"""


def _money_sql(q: str) -> str:
    return f"CAST(CAST(round(CAST(round({q}, 4) AS DECIMAL(30,4)), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2))"


KPI_CARDS_SQL = _DYN_SQL + """,
s AS (SELECT dt, count(*) AS a, count(salary_mid) AS w,
        quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.25) AS q25,
        quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.5) AS q50,
        quantile_cont(CAST(salary_mid * 100 AS BIGINT), 0.75) AS q75
      FROM snap WHERE is_active GROUP BY dt),
d AS (SELECT coalesce((SELECT max(dt) FROM dyn), DATE '2026-02-23') AS dt)
SELECT d.dt, coalesce(dyn.active_cnt, 0) AS active_vacancies_today, coalesce(dyn.new_cnt, 0) AS new_vacancies_today,
  coalesce(dyn.closed_cnt, 0) AS closed_vacancies_today, coalesce(dyn.net_change, 0) AS net_change_today,
  coalesce(""" + _pct_sql("s.w", "s.a") + """, CAST(0 AS DECIMAL(8,2))) AS salary_coverage_pct_today,
  """ + _money_sql("s.q50") + """ AS median_salary_mid_today, """ + _money_sql("s.q25") + """ AS p25_salary_mid_today,
  """ + _money_sql("s.q75") + """ AS p75_salary_mid_today, dyn.active_change_pct AS active_change_pct_dod,
  coalesce(dyn.active_drop_severity, 'n/a') AS active_drop_severity, TIMESTAMPTZ '2026-02-23 06:00:00+00' AS checked_at
FROM d LEFT JOIN dyn USING (dt) LEFT JOIN s USING (dt)"""

RECENT_EXCEPTIONS_SQL = _DYN_SQL + """,
lastd AS (SELECT * FROM dyn ORDER BY dt DESC LIMIT 7),
r AS (
  SELECT 0 AS o, CAST(NULL AS DATE) AS dt, CAST(NULL AS INTEGER) AS active_cnt, CAST(NULL AS INTEGER) AS active_cnt_prev,
    CAST(NULL AS DECIMAL(8,2)) AS active_change_pct,
    CASE WHEN (SELECT count(*) FROM dyn) > 0 THEN 'ok' ELSE 'no_data' END AS severity,
    CASE WHEN (SELECT count(*) FROM dyn) > 0 THEN 'Marts hold data for the report'
         ELSE 'Marts are empty: no data for the report' END AS comment
  UNION ALL
  SELECT 1, dt, active_cnt, active_cnt_prev, active_change_pct, active_drop_severity,
    CASE active_drop_severity WHEN 'error' THEN 'Active vacancies dropped by 40% or more'
         WHEN 'warning' THEN 'Active vacancies dropped by 25% or more' ELSE 'OK' END
  FROM lastd)
SELECT CAST(row_number() OVER (ORDER BY o, dt DESC) AS INTEGER) AS row_no, dt, active_cnt, active_cnt_prev,
  active_change_pct, severity, comment
FROM r"""
