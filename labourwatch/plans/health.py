"""Pipeline health views: run days, layer volumes on a gapless calendar,
freshness, today's data quality, the status card and run listings.

The one-row cards are built as DataFrames from one-row aggregates joined on a
constant key, so nothing but the final row is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import change_pct
from ..functions.timecols import BUSINESS_TZ, instant, local_date, whole_minutes_between
from ..operators import business as B
from ..operators import marts as M
from ..operators import snapshot as SN
from ..operators import state as S
from ..sources.tables import read_table
from .business import _full_span_snapshot_sql, _pct_sql, snapshot_days
from .common import DEFAULT_AS_OF, mart_versions, snapshot_tr, sql_market
from .refresh import run_day

# Freshness limits in minutes since the last ingest.
FRESHNESS_WARNING_MIN = 360
FRESHNESS_ERROR_MIN = 720


def run_date_window(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    tz: str = BUSINESS_TZ) -> DataFrame:
    """The business day each run refreshes, with its UTC bounds."""
    return run_day(read_table(spark, data_dir, "pipeline_runs"), as_of, tz)


def _calendar(per_day: DataFrame) -> DataFrame:
    """Every day from the smallest to the greatest dt of ``per_day``."""
    b = per_day.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    return b.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("dt"))


def layer_volumes(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily row counts of the version log, the snapshot and the market mart."""
    raw = (read_table(spark, data_dir, "vacancy_versions")
           .groupBy(local_date(F.col("ingested_at"), tz).alias("dt")).agg(F.count(F.lit(1)).alias("raw_rows")))
    snap, f, t = snapshot_tr(spark, data_dir, None, None, tz)
    # Snapshot rows per day come from the validity intervals without exploding
    # them; the market rows need the exploded days.
    mv = mart_versions(spark, data_dir, tz)
    intervals = SN.version_intervals(mv, f, t).filter(F.lit(f is not None and t is not None and f <= t))
    stg = SN.daily_counts_from_intervals(intervals).select("dt", F.col("rows").alias("stg_rows"))
    mart = M.market_daily_kpis(snap, tz).groupBy("dt").agg(F.count(F.lit(1)).alias("mart_rows"))
    days = _calendar(raw.select("dt").unionByName(stg.select("dt")).unionByName(mart.select("dt")))
    out = days.join(raw, "dt", "left").join(stg, "dt", "left").join(mart, "dt", "left")
    return out.select("dt", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("raw_rows", "stg_rows", "mart_rows")])


def volumes_daily(spark: SparkSession, data_dir: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Layer volumes with the previous day's counts and percentage changes.
    The calendar has one row per day, so the ordered window is small."""
    v = layer_volumes(spark, data_dir, tz)
    w = Window.orderBy("dt")
    for c in ("raw_rows", "stg_rows", "mart_rows"):
        v = v.withColumn(f"{c}_prev", F.lag(c).over(w))
    for c in ("raw_rows", "stg_rows", "mart_rows"):
        v = v.withColumn(f"{c}_diff_pct", change_pct(F.col(c), F.col(f"{c}_prev")))
    return v


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def quality_label(status: Column) -> Column:
    return (F.when(status == "success", F.lit("ok")).when(status == "partial", F.lit("warning"))
             .otherwise(F.lit("failed")))


def freshness_frame(runs: DataFrame, versions: DataFrame, state: DataFrame, as_of: str) -> DataFrame:
    """One row: the latest mart run, last ingest time, delay and severity."""
    latest = (runs.filter(F.col("dag_id") == "marts_refresh")
              .agg(F.max_by(F.struct("run_id", "status", "finished_at"), F.struct("started_at", "run_id")).alias("r")))
    raw = versions.agg(F.max("ingested_at").alias("max_raw_ingested_at"))
    stg = state.agg(F.max("source_modified_at").alias("max_stg_source_modified_at"))
    j = _one(latest).join(_one(raw), "_k").join(_one(stg), "_k")
    delay = whole_minutes_between(F.col("max_raw_ingested_at"), instant(as_of))
    status = F.coalesce(F.col("r.status"), F.lit("failed"))
    sev = (F.when(delay.isNull() | (delay > FRESHNESS_ERROR_MIN), F.lit("error"))
            .when(delay > FRESHNESS_WARNING_MIN, F.lit("warning")).otherwise(F.lit("ok")))
    return j.select(F.coalesce(F.col("r.run_id"), F.lit("n/a")).alias("latest_run_id"),
                    status.alias("latest_run_status"), quality_label(status).alias("quality_label"),
                    F.col("r.finished_at").alias("last_success_run_time"), "max_raw_ingested_at",
                    "max_stg_source_modified_at", delay.alias("freshness_delay_min"),
                    sev.alias("freshness_severity"))


def freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-row freshness status."""
    return freshness_frame(read_table(spark, data_dir, "pipeline_runs"),
                           read_table(spark, data_dir, "vacancy_versions"),
                           read_table(spark, data_dir, "vacancy_state"), as_of)


def _today(as_of: str, tz: str):
    from zoneinfo import ZoneInfo

    from ..functions.timecols import parse_instant
    return parse_instant(as_of).astimezone(ZoneInfo(tz)).date()


def dq_current(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """Today's snapshot quality shares with three current-state counts (one row).
    Only today's snapshot day is built, and only when it lies in the data's span
    (its rows then equal a whole-history build)."""
    today = _today(as_of, tz)
    snap, _, _ = snapshot_days(spark, data_dir, today, today, tz)
    if snap is None:
        dq = spark.createDataFrame([], "dt date, total_rows int, unknown_region_pct decimal(8,2), "
                                       "unknown_profession_pct decimal(8,2), active_without_salary_pct decimal(8,2), "
                                       "critical_emptiness boolean")
    else:
        dq = B.dq_daily(snap).filter(F.col("dt") == F.lit(today))
    summary = S.dq_summary(read_table(spark, data_dir, "vacancy_state"), as_of).select(
        "source_modified_at_future_rows", "source_modified_at_null_rows", "salary_range_invalid_rows")
    day = spark.range(1).select(F.lit(today).alias("dt"))
    j = _one(day.join(dq, "dt", "left")).join(_one(summary), "_k")
    zero = F.lit(0).cast("decimal(8,2)")
    return j.select(
        "dt", F.coalesce("total_rows", F.lit(0)).cast("int").alias("total_rows"),
        F.coalesce("unknown_region_pct", zero).alias("unknown_region_pct"),
        F.coalesce("unknown_profession_pct", zero).alias("unknown_profession_pct"),
        F.coalesce("active_without_salary_pct", zero).alias("active_without_salary_pct"),
        F.coalesce("critical_emptiness", F.lit(True)).alias("critical_emptiness"),
        "source_modified_at_future_rows", "source_modified_at_null_rows", "salary_range_invalid_rows")


def status_cards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """One-row pipeline health card with error and warning counts."""
    today = _today(as_of, tz)
    fr = freshness(spark, data_dir, as_of)
    vol = volumes_daily(spark, data_dir, tz).filter(F.col("dt") == F.lit(today))
    dq = dq_current(spark, data_dir, as_of, tz)
    day = spark.range(1).select(F.lit(today).alias("dt"))
    j = _one(day.join(vol, "dt", "left")).join(_one(fr), "_k").join(_one(dq.drop("dt")), "_k")
    zero = F.lit(0).cast("decimal(8,2)")
    diffs = [F.coalesce(F.col(f"{c}_diff_pct"), zero) for c in ("raw_rows", "stg_rows", "mart_rows")]
    u = F.greatest(F.coalesce("unknown_region_pct", zero), F.coalesce("unknown_profession_pct", zero))
    down70 = diffs[0] <= -70
    down40 = diffs[0] <= -40
    for d in diffs[1:]:
        down70 = down70 | (d <= -70)
        down40 = down40 | (d <= -40)
    fresh_err = (F.col("freshness_severity") == "error").cast("int")
    fresh_warn = (F.col("freshness_severity") == "warning").cast("int")
    dq_err = (down70 | (u > 40) | F.col("critical_emptiness") | (F.col("source_modified_at_future_rows") > 0)).cast("int")
    dq_warn = ((down40 & ~down70) | ((u > 20) & (u <= 40))).cast("int")
    return j.select(
        "dt", "latest_run_id", "latest_run_status", "quality_label", "freshness_delay_min",
        F.coalesce("raw_rows", F.lit(0)).cast("int").alias("raw_rows_today"),
        F.coalesce("stg_rows", F.lit(0)).cast("int").alias("stg_rows_today"),
        F.coalesce("mart_rows", F.lit(0)).cast("int").alias("mart_rows_today"),
        (fresh_err + dq_err).cast("int").alias("dq_error_count"),
        (fresh_warn + dq_warn).cast("int").alias("dq_warning_count"),
        "freshness_severity",
        diffs[0].alias("raw_rows_diff_pct"), diffs[1].alias("stg_rows_diff_pct"), diffs[2].alias("mart_rows_diff_pct"),
        u.cast("decimal(8,2)").alias("dq_unknown_pct"),
        F.col("active_without_salary_pct").alias("dq_without_salary_pct"),
        "source_modified_at_future_rows", instant(as_of).alias("checked_at"))


def last_runs(spark: SparkSession, data_dir: str, dag_ids=("marts_refresh",)) -> DataFrame:
    """Runs of the chosen pipelines, newest first, with a quality label."""
    runs = read_table(spark, data_dir, "pipeline_runs").filter(F.col("dag_id").isin(*dag_ids))
    return runs.select(
        "run_id", "dag_id", "status", quality_label(F.col("status")).alias("quality_label"), "started_at",
        "finished_at", "duration_sec", "window_from", "window_to", F.col("items_extracted").alias("snapshot_rows"),
        F.col("raw_rows_inserted").alias("market_rows"), F.col("quarantine_rows").alias("employer_rows"),
        "error_summary").orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently started run of each pipeline (grouped max_by, no window)."""
    runs = read_table(spark, data_dir, "pipeline_runs")
    r = runs.groupBy("dag_id").agg(F.max_by(F.struct("run_id", "status", "started_at", "finished_at"),
                                            F.struct("started_at", "run_id")).alias("r"))
    return r.select("dag_id", "r.run_id", "r.status", "r.started_at", "r.finished_at")


# Reference SQL (DuckDB), for the default as-of instant.
RUN_DATE_WINDOW_SQL = """WITH d AS (
  SELECT run_id, CAST(timezone('Europe/Moscow', coalesce(window_to, started_at, TIMESTAMPTZ '2026-02-23 06:00:00+00'))
                      AS DATE) AS day FROM pipeline_runs)
SELECT run_id, day AS date_from, day AS date_to, timezone('Europe/Moscow', CAST(day AS TIMESTAMP)) AS utc_from,
  timezone('Europe/Moscow', CAST(day AS TIMESTAMP) + INTERVAL 86399999999 MICROSECONDS) AS utc_to FROM d"""

LATEST_RUN_SQL = """SELECT dag_id, run_id, status, started_at, finished_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn
  FROM pipeline_runs) WHERE rn = 1"""

LAST_RUNS_SQL = """SELECT run_id, dag_id, status,
  CASE status WHEN 'success' THEN 'ok' WHEN 'partial' THEN 'warning' ELSE 'failed' END AS quality_label,
  started_at, finished_at, duration_sec, window_from, window_to, items_extracted AS snapshot_rows,
  raw_rows_inserted AS market_rows, quarantine_rows AS employer_rows, error_summary
FROM pipeline_runs WHERE dag_id IN ('marts_refresh')"""

FRESHNESS_SQL = """WITH l AS (
  SELECT run_id, status, finished_at FROM pipeline_runs WHERE dag_id = 'marts_refresh'
  ORDER BY started_at DESC, run_id DESC LIMIT 1),
r AS (SELECT max(ingested_at) AS m FROM vacancy_versions),
s AS (SELECT max(source_modified_at) AS m FROM vacancy_state),
k AS (SELECT (SELECT run_id FROM l) AS run_id, (SELECT status FROM l) AS status,
             (SELECT finished_at FROM l) AS finished_at, r.m AS raw_m, s.m AS stg_m,
             CAST(floor(epoch_us(TIMESTAMPTZ '2026-02-23 06:00:00+00' - r.m) / 60000000) AS INTEGER) AS delay
      FROM r, s)
SELECT coalesce(run_id, 'n/a') AS latest_run_id, coalesce(status, 'failed') AS latest_run_status,
  CASE coalesce(status, 'failed') WHEN 'success' THEN 'ok' WHEN 'partial' THEN 'warning' ELSE 'failed' END AS quality_label,
  finished_at AS last_success_run_time, raw_m AS max_raw_ingested_at, stg_m AS max_stg_source_modified_at,
  delay AS freshness_delay_min,
  CASE WHEN delay IS NULL OR delay > 720 THEN 'error' WHEN delay > 360 THEN 'warning' ELSE 'ok' END AS freshness_severity
FROM k"""


def _sql_change(x: str, p: str) -> str:
    return (f"CASE WHEN {p} IS NULL OR {p} = 0 THEN NULL ELSE CAST(CAST(sign({x} - {p}) * "
            f"((abs({x} - {p}) * 20000 + {p}) // (2 * {p})) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(8,2)) END")


_LAYER_VOLUMES_CTE = sql_market(_full_span_snapshot_sql()) + """,
raw AS (SELECT CAST(timezone('Europe/Moscow', ingested_at) AS DATE) AS dt, count(*) AS r FROM vacancy_versions GROUP BY 1),
stg AS (SELECT dt, count(*) AS s FROM snap GROUP BY dt),
mart AS (SELECT dt, count(*) AS m FROM market GROUP BY dt),
bounds AS (SELECT min(dt) AS lo, max(dt) AS hi FROM (
  SELECT dt FROM raw UNION ALL SELECT dt FROM stg UNION ALL SELECT dt FROM mart)),
cal AS (SELECT CAST(d AS DATE) AS dt FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)),
lv AS (SELECT cal.dt, CAST(coalesce(r, 0) AS INTEGER) AS raw_rows, CAST(coalesce(s, 0) AS INTEGER) AS stg_rows,
         CAST(coalesce(m, 0) AS INTEGER) AS mart_rows
       FROM cal LEFT JOIN raw USING (dt) LEFT JOIN stg USING (dt) LEFT JOIN mart USING (dt))"""

LAYER_VOLUMES_SQL = _LAYER_VOLUMES_CTE + "\nSELECT * FROM lv"

VOLUMES_DAILY_SQL = _LAYER_VOLUMES_CTE + """,
lp AS (SELECT *, lag(raw_rows) OVER (ORDER BY dt) AS raw_rows_prev, lag(stg_rows) OVER (ORDER BY dt) AS stg_rows_prev,
         lag(mart_rows) OVER (ORDER BY dt) AS mart_rows_prev FROM lv)
SELECT dt, raw_rows, stg_rows, mart_rows, raw_rows_prev, stg_rows_prev, mart_rows_prev,
  """ + _sql_change("raw_rows", "raw_rows_prev") + """ AS raw_rows_diff_pct,
  """ + _sql_change("stg_rows", "stg_rows_prev") + """ AS stg_rows_diff_pct,
  """ + _sql_change("mart_rows", "mart_rows_prev") + """ AS mart_rows_diff_pct
FROM lp"""

DQ_CURRENT_SQL = _full_span_snapshot_sql() + """,
q AS (SELECT dt, count(*) AS t, count(*) FILTER (WHERE region_norm = 'UNKNOWN') AS ur,
        count(*) FILTER (WHERE profession_norm = 'UNKNOWN') AS up, count(*) FILTER (WHERE is_active) AS a,
        count(*) FILTER (WHERE is_active AND salary_mid IS NULL) AS aw
      FROM snap GROUP BY dt),
s AS (SELECT count(*) FILTER (WHERE source_modified_at > TIMESTAMPTZ '2026-02-24 06:00:00+00') AS fut,
        count(*) FILTER (WHERE source_modified_at IS NULL) AS nul,
        count(*) FILTER (WHERE salary_from > salary_to) AS rng FROM vacancy_state),
d AS (SELECT DATE '2026-02-23' AS dt)
SELECT d.dt, CAST(coalesce(q.t, 0) AS INTEGER) AS total_rows,
  coalesce(""" + _pct_sql("q.ur", "q.t") + """, CAST(0 AS DECIMAL(8,2))) AS unknown_region_pct,
  coalesce(""" + _pct_sql("q.up", "q.t") + """, CAST(0 AS DECIMAL(8,2))) AS unknown_profession_pct,
  coalesce(""" + _pct_sql("q.aw", "q.a") + """, CAST(0 AS DECIMAL(8,2))) AS active_without_salary_pct,
  coalesce(q.t = 0, true) AS critical_emptiness, s.fut AS source_modified_at_future_rows,
  s.nul AS source_modified_at_null_rows, s.rng AS salary_range_invalid_rows
FROM d LEFT JOIN q USING (dt), s"""

STATUS_CARDS_SQL = "WITH fr AS (" + FRESHNESS_SQL + "), vol AS (" + VOLUMES_DAILY_SQL + "), dq AS (" + DQ_CURRENT_SQL + """),
c AS (SELECT dq.dt, fr.*, dq.*, vol.raw_rows, vol.stg_rows, vol.mart_rows,
        coalesce(vol.raw_rows_diff_pct, 0) AS rd, coalesce(vol.stg_rows_diff_pct, 0) AS sd,
        coalesce(vol.mart_rows_diff_pct, 0) AS md,
        greatest(coalesce(dq.unknown_region_pct, 0), coalesce(dq.unknown_profession_pct, 0)) AS u
      FROM fr, dq LEFT JOIN vol ON vol.dt = dq.dt)
SELECT dt, latest_run_id, latest_run_status, quality_label, freshness_delay_min,
  CAST(coalesce(raw_rows, 0) AS INTEGER) AS raw_rows_today, CAST(coalesce(stg_rows, 0) AS INTEGER) AS stg_rows_today,
  CAST(coalesce(mart_rows, 0) AS INTEGER) AS mart_rows_today,
  CAST((freshness_severity = 'error')::INTEGER
       + (rd <= -70 OR sd <= -70 OR md <= -70 OR u > 40 OR critical_emptiness
          OR source_modified_at_future_rows > 0)::INTEGER AS INTEGER) AS dq_error_count,
  CAST((freshness_severity = 'warning')::INTEGER
       + (((rd <= -40 OR sd <= -40 OR md <= -40) AND NOT (rd <= -70 OR sd <= -70 OR md <= -70))
          OR (u > 20 AND u <= 40))::INTEGER AS INTEGER) AS dq_warning_count,
  freshness_severity, CAST(rd AS DECIMAL(8,2)) AS raw_rows_diff_pct, CAST(sd AS DECIMAL(8,2)) AS stg_rows_diff_pct,
  CAST(md AS DECIMAL(8,2)) AS mart_rows_diff_pct, CAST(u AS DECIMAL(8,2)) AS dq_unknown_pct,
  active_without_salary_pct AS dq_without_salary_pct, source_modified_at_future_rows,
  TIMESTAMPTZ '2026-02-23 06:00:00+00' AS checked_at
FROM c"""
