"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.timecols import BUSINESS_TZ
from ..operators import versions as V
from ..operators.marts import resolve_bounds
from ..operators.snapshot import daily_snapshot_with_transitions
from ..sources.tables import read_table

# Defaults of the daily reporting run over the stored feed.
DEFAULT_AS_OF = "2026-02-23T06:00:00Z"
DEFAULT_DATE_FROM = "2026-02-01"
DEFAULT_DATE_TO = "2026-02-22"


def mart_versions(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    return V.mart_versions(read_table(spark, data_dir, "vacancy_versions"),
                           read_table(spark, data_dir, "status_map"), tz)


def snapshot_tr(spark: SparkSession, data_dir: str, date_from=None, date_to=None, tz: str = BUSINESS_TZ):
    """Snapshot with transitions for a range; NULL bounds resolve to the data's
    span. Returns (frame, from_dt, to_dt); the frame is empty for an empty range."""
    mv = mart_versions(spark, data_dir, tz)
    f, t, empty = resolve_bounds(mv, date_from, date_to)
    if empty:
        return daily_snapshot_with_transitions(mv.limit(0), "1970-01-01", "1970-01-01"), f, t
    return daily_snapshot_with_transitions(mv, f, t), f, t


# DuckDB statement fragments used by the reference SQL of the jobs (tests compare
# each job with its SQL over the same tables). Business day: Europe/Moscow.
SQL_PCT = "CAST((({p}) * 20000 + ({w})) // (2 * ({w})) AS DECIMAL(20,0)) * 0.01"

SQL_PARSE_SALARY = ("CASE WHEN TRY_CAST(NULLIF(regexp_extract(coalesce({x}, ''), '-?[0-9]+([.][0-9]+)?', 0), '') "
                    "AS DECIMAL(38,12)) >= 0 THEN TRY_CAST(round(TRY_CAST(NULLIF(regexp_extract(coalesce({x}, ''), "
                    "'-?[0-9]+([.][0-9]+)?', 0), '') AS DECIMAL(38,12)), 2) AS DECIMAL(14,2)) END")

SQL_CURRENCY = """CASE
      WHEN {c} = '' THEN 'UNKNOWN'
      WHEN {c} IN ('RUB', 'RUR', 'РУБ', 'РУБЛЬ', 'РУБЛЕЙ') THEN 'RUB'
      WHEN {c} IN ('USD', 'ДОЛЛАР', 'ДОЛЛАРОВ') THEN 'USD'
      WHEN {c} IN ('EUR', 'ЕВРО') THEN 'EUR'
      ELSE {c} END"""

SQL_REGION = """CASE WHEN {s} = '' THEN 'UNKNOWN'
      WHEN regexp_full_match({s}, '[0-9]{{2,}}') THEN substr({s}, 1, 2)
      ELSE upper({s}) END"""

SQL_PAYLOAD_FIELDS = """pf AS (
  SELECT v.*,
    json_extract_string(payload, '$.status') AS j_status,
    json_extract_string(payload, '$."job-name"') AS j_job,
    json_extract_string(payload, '$.category.specialisation') AS j_spec,
    json_extract_string(payload, '$.company.inn') AS j_inn,
    json_extract_string(payload, '$.company.companycode') AS j_ccode,
    json_extract_string(payload, '$.company.id') AS j_cid,
    json_extract_string(payload, '$.region.region_code') AS j_rcode,
    json_extract_string(payload, '$.region.name') AS j_rname,
    json_extract_string(payload, '$.salary_min') AS j_smin,
    json_extract_string(payload, '$.salary_max') AS j_smax,
    json_extract_string(payload, '$.salary') AS j_salary,
    json_extract_string(payload, '$.currency') AS j_cur,
    json_extract_string(payload, '$.currencyCode') AS j_curcode
  FROM vacancy_versions v
)"""

SQL_MART_VERSIONS = SQL_PAYLOAD_FIELDS + """,
pn AS (
  SELECT pf.*,
    coalesce(source_modified_at, ingested_at) AS event_ts,
    CAST(timezone('Europe/Moscow', coalesce(source_modified_at, ingested_at)) AS DATE) AS event_dt,
    coalesce(NULLIF(j_inn, ''), NULLIF(j_ccode, ''), NULLIF(j_cid, ''), 'UNKNOWN_EMPLOYER:' || vacancy_id) AS employer_key,
    trim(coalesce(region_code_raw, j_rcode, j_rname, ''), ' ') AS region_s,
    trim(coalesce(j_spec, j_job, ''), ' ') AS prof_s,
    """ + SQL_PARSE_SALARY.format(x="j_smin") + """ AS s_lo,
    """ + SQL_PARSE_SALARY.format(x="j_smax") + """ AS s_hi,
    upper(regexp_replace(coalesce(j_cur, j_curcode, ''), '[^\\p{L}\\p{Nd}]', '', 'g')) AS cur_s,
    lower(trim(coalesce(j_status, 'unknown'), ' ')) AS status_key
  FROM pf
),
mv AS (
  SELECT pn.id, pn.vacancy_id, pn.ingested_at, pn.run_id, pn.event_ts, pn.event_dt, pn.employer_key,
    """ + SQL_REGION.format(s="region_s") + """ AS region_norm,
    CASE WHEN prof_s = '' THEN 'UNKNOWN' ELSE prof_s END AS profession_norm,
    sm.is_active,
    CASE WHEN s_lo IS NOT NULL AND s_hi IS NOT NULL THEN CAST(round((s_lo + s_hi) * 0.5, 2) AS DECIMAL(14,2))
         ELSE coalesce(s_lo, s_hi) END AS salary_mid,
    """ + SQL_CURRENCY.format(c="cur_s") + """ AS currency
  FROM pn LEFT JOIN status_map sm ON sm.status_raw_norm = pn.status_key
)"""


def sql_days(date_from: str, date_to: str) -> str:
    return (f"days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '{date_from}', DATE '{date_to}', "
            f"INTERVAL 1 DAY) t(d))")


def sql_snapshot(date_from: str, date_to: str) -> str:
    """Naive theta-join snapshot with transitions (CTE named snap)."""
    return "WITH " + SQL_MART_VERSIONS + ",\n" + sql_days(date_from, date_to) + """,
fs AS (SELECT vacancy_id, min(event_dt) AS first_seen_dt FROM mv GROUP BY vacancy_id),
ranked AS (
  SELECT d.dt, v.*, row_number() OVER (PARTITION BY d.dt, v.vacancy_id ORDER BY v.event_ts DESC, v.id DESC) AS rn
  FROM days d JOIN mv v ON v.event_dt <= d.dt
),
snap0 AS (
  SELECT r.dt, r.vacancy_id, r.employer_key, r.region_norm, r.profession_norm, r.is_active, r.salary_mid,
         r.currency, r.event_ts AS source_modified_at, fs.first_seen_dt
  FROM ranked r JOIN fs USING (vacancy_id) WHERE r.rn = 1
),
snap AS (
  SELECT s.*,
    lag(is_active) OVER (PARTITION BY vacancy_id ORDER BY dt) AS prev_is_active,
    coalesce(lag(is_active) OVER (PARTITION BY vacancy_id ORDER BY dt), false) AND NOT coalesce(is_active, false) AS is_closed
  FROM snap0 s
)"""


def sql_quantile_money(expr: str) -> str:
    return f"CAST(CAST(round(CAST(round({expr}, 4) AS DECIMAL(30,4)), 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2))"


def sql_market(snapshot_cte_sql: str) -> str:
    """Market KPIs (CTE named market) over a snapshot CTE named snap."""
    paid = "CASE WHEN is_active AND salary_mid IS NOT NULL THEN CAST(salary_mid * 100 AS BIGINT) END"
    return snapshot_cte_sql + """,
market0 AS (
  SELECT dt, region_norm, profession_norm,
    CAST(count(*) AS INTEGER) AS vacancies_total,
    CAST(count(*) FILTER (WHERE is_active) AS INTEGER) AS active_vacancies,
    CAST(count(*) FILTER (WHERE first_seen_dt = dt) AS INTEGER) AS new_vacancies,
    CAST(count(*) FILTER (WHERE is_closed) AS INTEGER) AS closed_vacancies,
    count(""" + paid + """) AS paid,
    quantile_cont(""" + paid + """, 0.5) AS q50,
    quantile_cont(""" + paid + """, 0.75) AS q75,
    quantile_cont(""" + paid + """, 0.9) AS q90
  FROM snap GROUP BY dt, region_norm, profession_norm
),
market AS (
  SELECT dt, region_norm, profession_norm, vacancies_total, active_vacancies, new_vacancies, closed_vacancies,
    CASE WHEN active_vacancies = 0 THEN CAST(0 AS DECIMAL(5,2))
         ELSE CAST(""" + SQL_PCT.format(p="paid", w="active_vacancies") + """ AS DECIMAL(5,2)) END AS salary_coverage_pct,
    """ + sql_quantile_money("q50") + """ AS salary_median,
    """ + sql_quantile_money("q75") + """ AS salary_p75,
    """ + sql_quantile_money("q90") + """ AS salary_p90,
    'Europe/Moscow' AS timezone_name
  FROM market0
)"""
