"""Mart refresh jobs: range overwrite, refresh for a range, full rebuild, late
data restatement, the quality gate, per-run quality markers and the daily mart
run that ties them together.

A refresh computes the validity intervals of its range once and stores them; each of
the three marts spreads them over their days, which needs no shuffle. All tables of
a job change together (see sinks.tables). Only one-row results (row counts, the
quality label) reach the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import BUSINESS_TZ, instant, local_date, local_midnight_utc
from ..operators import marts as M
from ..operators import restate as D
from ..operators import versions as V
from ..operators.dims import broadcast_if_bounded
from ..operators import cursors as C
from ..operators.snapshot import SNAPSHOT_COLUMNS, daily_snapshot_with_transitions, expand_intervals, together_by_days, version_intervals
from ..session import fresh_folder, stored
from ..sinks.tables import CURSORS, EMPLOYER, MARKET, MARKET_AMOUNTS, RUNS, SNAPSHOT, STATUS_MAP, VERSIONS, Tables
from ..sources.tables import read_table
from . import business as BZ
from . import ingest as J
from . import state as ST
from .common import DEFAULT_AS_OF, DEFAULT_DATE_FROM, DEFAULT_DATE_TO, mart_versions, sql_market, sql_snapshot

COUNTS_SCHEMA = "from_dt date, to_dt date, snapshot_rows bigint, market_rows bigint, employer_rows bigint"
UNKNOWN_ROWS_THRESHOLD = 1
COVERAGE_THRESHOLD = 20
# 23:59:59.999999 as microseconds after midnight.
LAST_MICRO_OF_DAY = 86_400_000_000 - 1


def _as_date(v):
    return _dt.date.fromisoformat(v) if isinstance(v, str) else v


def refresh_range(tables: Tables, mv: DataFrame, date_from=None, date_to=None, tz: str = BUSINESS_TZ) -> dict:
    """Refresh the three marts for a range of the normalised versions ``mv`` (NULL
    bounds resolve to the data's span). Returns the range and the rows written."""
    f, t, empty = M.resolve_bounds(mv, _as_date(date_from), _as_date(date_to))
    counts = {"from_dt": f, "to_dt": t, "snapshot_rows": 0, "market_rows": 0, "employer_rows": 0}
    if empty:
        return counts
    # The marts don't use the other columns of the log, and each would be shuffled and stored.
    intervals = stored(version_intervals(mv.drop("ingested_at", "run_id"), f, t).drop("id", "event_dt"), "intervals")
    snap = expand_intervals(intervals)
    days = expand_intervals(together_by_days(intervals)).select(*SNAPSHOT_COLUMNS)
    counts["snapshot_rows"] = tables.replace_days(SNAPSHOT, days, f, t, together=True)
    tables.replace_days(MARKET_AMOUNTS, M.market_amounts(snap), f, t)
    counts["market_rows"] = tables.replace_days(MARKET, M.market_of_amounts(tables.read_days(MARKET_AMOUNTS, f, t), tz), f, t)
    counts["employer_rows"] = tables.replace_days(EMPLOYER, M.employer_activity(snap, tz), f, t)
    return counts


def _counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    return spark.createDataFrame([(counts["from_dt"], counts["to_dt"], counts["snapshot_rows"],
                                   counts["market_rows"], counts["employer_rows"])], COUNTS_SCHEMA)


def range_overwrite(spark: SparkSession, data_dir: str, setup_from=DEFAULT_DATE_FROM, setup_to=DEFAULT_DATE_TO,
                    date_from="2026-02-15", date_to=DEFAULT_DATE_TO, root: str | None = None,
                    tz: str = BUSINESS_TZ) -> DataFrame:
    """Write the market mart for a setup range, then replace a sub-range with the
    mart computed for that sub-range alone; report the rows written."""
    tables = Tables(spark, root or fresh_folder(spark, "marts"), data_dir)
    mv = mart_versions(spark, tables, tz)
    f, t = _as_date(date_from), _as_date(date_to)
    for low, high in ((_as_date(setup_from), _as_date(setup_to)), (f, t)):
        written = tables.replace_days(MARKET, M.market_daily_kpis(daily_snapshot_with_transitions(mv, low, high), tz), low, high)
    tables.commit()
    return spark.createDataFrame([(f, t, written)], "from_dt date, to_dt date, rows_written bigint")


def refresh_marts(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM, date_to=DEFAULT_DATE_TO,
                  root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Refresh the snapshot, market and employer marts for a range."""
    tables = Tables(spark, root or fresh_folder(spark, "marts"), data_dir)
    counts = refresh_range(tables, mart_versions(spark, tables, tz), date_from, date_to, tz)
    tables.commit()
    return _counts_frame(spark, counts)


def full_mart_rebuild(spark: SparkSession, data_dir: str, root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Rebuild the three marts over the whole history."""
    return refresh_marts(spark, data_dir, None, None, root, tz)


def marts_cover(tables: Tables, log: DataFrame, tz: str = BUSINESS_TZ) -> bool:
    """True when the stored marts hold every day from the log's first event day to its last."""
    bounds = M.event_day_bounds(V.with_event_time(log, tz)).first()
    if bounds["min_dt"] is None:
        return False
    days = {str(bounds["min_dt"] + _dt.timedelta(days=n)) for n in range((bounds["max_dt"] - bounds["min_dt"]).days + 1)}
    return all(set(tables.parts.get(name, {})) == days for name in (SNAPSHOT, MARKET_AMOUNTS, MARKET, EMPLOYER))


def restate_touched(tables: Tables, batch: str, first: _dt.date, last: _dt.date, tz: str = BUSINESS_TZ) -> dict:
    """Bring marts that cover the log up to date with a batch of new versions, whose event days go from first to last.

    Only the vacancies of the batch are read from the log: what they counted before is taken out of the stored
    counts, and what they count now is added. The result equals a rebuild."""
    old, new = (tables.read(VERSIONS, lambda part, mine=mine: (part == batch) == mine) for mine in (False, True))
    touched = stored(new.select("vacancy_id").distinct(), "touched-vacancies")
    some = broadcast_if_bounded(touched)
    before, added = (V.mart_versions(log.join(some, "vacancy_id", "left_semi"), tables.read(STATUS_MAP), tz) for log in (old, new))
    before = stored(before, "touched-versions")
    held = _as_date(max(tables.parts[SNAPSHOT]))
    # Days after the last stored one follow from it, also those on which nothing happened.
    f, t = min(first, held + _dt.timedelta(days=1)), max(last, held)

    def snapshot(versions: DataFrame) -> DataFrame:
        seed = f - _dt.timedelta(days=1)
        return expand_intervals(stored(version_intervals(versions, seed, t), "intervals")).where(F.col("dt") >= F.lit(f))

    then, now = snapshot(before), snapshot(before.unionByName(added))
    base = {name: D.carried(tables.read_days(name, min(f, held), held), f, held, t) for name in (SNAPSHOT, MARKET_AMOUNTS, EMPLOYER)}
    others = base[SNAPSHOT].join(some, "vacancy_id", "left_anti")
    amounts = D.changed_counts(base[MARKET_AMOUNTS], M.market_amounts(then), M.market_amounts(now), [*M.MARKET_KEYS, "cents"], [*M.COUNTS, "paid"])
    employers = D.changed_counts(base[EMPLOYER], M.employer_counts(then), M.employer_counts(now), M.EMPLOYER_KEYS, M.COUNTS)
    counts = {"from_dt": f, "to_dt": t}
    counts["snapshot_rows"] = tables.replace_days(SNAPSHOT, others.select(*SNAPSHOT_COLUMNS).unionByName(now.select(*SNAPSHOT_COLUMNS)), f, t)
    tables.replace_days(MARKET_AMOUNTS, amounts, f, t)
    counts["market_rows"] = tables.replace_days(MARKET, M.market_of_amounts(tables.read_days(MARKET_AMOUNTS, f, t), tz), f, t)
    counts["employer_rows"] = tables.replace_days(EMPLOYER, M.employer_of_counts(employers, tz), f, t)
    return counts


def late_data_restatement(spark: SparkSession, data_dir: str, root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Ingest the landed pages, then restate the marts from the earliest business
    day the new versions touch to the last day of the combined log.

    Marts under root that cover the log so far are changed by the touched vacancies alone; others are
    computed anew for these days."""
    pages = J.read_pages(spark, data_dir)
    batch = J.batch_id_of(pages)
    tables = Tables(spark, root or fresh_folder(spark, "restate"), data_dir, job=f"restate-{batch}")
    part = f"{batch}-{tables.version}"
    covered = SNAPSHOT in tables.parts and marts_cover(tables, tables.read(VERSIONS), tz)
    J.ingest_pages(tables, pages, J._attempts(spark, data_dir), "ingest_region", "scheduled", part)
    touched = M.event_day_bounds(V.with_event_time(tables.read(VERSIONS, lambda name: name == part), tz)).first()
    counts = {"from_dt": None, "to_dt": None, "snapshot_rows": 0, "market_rows": 0, "employer_rows": 0}
    if touched["min_dt"] is not None:
        counts = (restate_touched(tables, part, touched["min_dt"], touched["max_dt"], tz) if covered
                  else refresh_range(tables, mart_versions(spark, tables, tz), touched["min_dt"], None, tz))
    tables.commit()
    return _counts_frame(spark, counts)


# ---------------------------------------------------------------- quality gate

def judged(refreshed: DataFrame, unknown_threshold: int = UNKNOWN_ROWS_THRESHOLD,
           coverage_threshold: float = COVERAGE_THRESHOLD) -> DataFrame:
    """Label refreshes ok, warning or failed: adds quality_label, critical_issues and warnings (coded texts).

    refreshed: snapshot_rows, market_rows, employer_rows, unknown_bucket_rows and avg_salary_coverage_pct."""
    critical = F.array_compact(F.array(*[
        F.when(F.col(f"{mart}_rows") <= 0, F.lit(f"error_code=DQ_CRITICAL_{mart.upper()}_EMPTY"))
        for mart in ("snapshot", "market", "employer")]))
    warnings = F.array_compact(F.array(
        F.when(F.col("unknown_bucket_rows") >= unknown_threshold,
               F.format_string("warning_code=DQ_UNKNOWN_BUCKET_PRESENT rows=%d", "unknown_bucket_rows")),
        F.when(F.col("avg_salary_coverage_pct") < coverage_threshold,
               F.format_string("warning_code=DQ_LOW_SALARY_COVERAGE avg_salary_coverage_pct=%.2f", "avg_salary_coverage_pct"))))
    return refreshed.withColumns({"critical_issues": critical, "warnings": warnings}).withColumn(
        "quality_label", F.when(F.size("critical_issues") > 0, "failed").when(F.size("warnings") > 0, "warning").otherwise("ok"))


def judge(tables: Tables, counts: dict) -> DataFrame:
    """One judged row: the counts of a refresh and the gate inputs of its days in the market mart."""
    frame = _counts_frame(tables.spark, counts)
    if not counts["market_rows"]:
        return judged(frame.withColumns({"unknown_bucket_rows": F.lit(0).cast("bigint"), "avg_salary_coverage_pct": F.lit(0.0)}))
    return judged(frame.crossJoin(M.mart_dq_inputs(tables.read_days(MARKET, counts["from_dt"], counts["to_dt"]))))


def evaluate_quality(spark: SparkSession, data_dir: str, date_from=DEFAULT_DATE_FROM, date_to=DEFAULT_DATE_TO,
                     root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Refresh a range and label it ok / warning / failed with coded messages."""
    tables = Tables(spark, root or fresh_folder(spark, "marts"), data_dir)
    counts = refresh_range(tables, mart_versions(spark, tables, tz), date_from, date_to, tz)
    tables.commit()
    return judge(tables, counts).select("quality_label", "critical_issues", "warnings", "unknown_bucket_rows")


# ---------------------------------------------------------------- per-run markers

def run_day(runs: DataFrame, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """The business day each run refreshes and its UTC bounds."""
    day = local_date(F.coalesce(F.col("window_to"), F.col("started_at"), instant(as_of)), tz)
    return runs.select("run_id", day.alias("date_from"), day.alias("date_to"),
                       local_midnight_utc(day, tz).alias("utc_from"),
                       local_midnight_utc(day, tz, LAST_MICRO_OF_DAY).alias("utc_to"))


def one_day_counts(mv: DataFrame, days: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """For each day of ``days`` (column dt): the row counts a one-day refresh of
    that day writes, and its gate inputs. One snapshot over the days' span is
    built; a vacancy's row on a day does not depend on the refresh range (only
    its closed flag does, which no count uses), so the days are counted from it.
    Only the ``days`` (one per run, a small set) are kept before aggregating."""
    bounds = days.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds["lo"] is None:
        return days.select("dt").withColumn("snapshot_rows", F.lit(0))
    snap = daily_snapshot_with_transitions(mv, bounds["lo"], bounds["hi"])
    wanted = broadcast_if_bounded(days.select("dt").distinct())
    snap = snap.join(wanted, "dt", "left_semi")
    market = M.market_daily_kpis(snap, tz)
    s = snap.groupBy("dt").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    m = market.groupBy("dt").agg(
        F.count(F.lit(1)).alias("market_rows"),
        F.count_if((F.col("region_norm") == "UNKNOWN") | (F.col("profession_norm") == "UNKNOWN")).alias("unknown_bucket_rows"),
        F.avg(F.col("salary_coverage_pct").cast("double")).alias("avg_salary_coverage_pct"))
    e = M.employer_activity(snap, tz).groupBy("dt").agg(F.count(F.lit(1)).alias("employer_rows"))
    out = days.select("dt").distinct().join(s, "dt", "left").join(m, "dt", "left").join(e, "dt", "left")
    for c in ("snapshot_rows", "market_rows", "employer_rows", "unknown_bucket_rows"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn("avg_salary_coverage_pct", F.coalesce("avg_salary_coverage_pct", F.lit(0.0)))


MARKER_COLUMNS = ["run_id", "date_from", "date_to", "quality_label", "snapshot_rows", "market_rows", "employer_rows",
                  "report_status", "warning_code", "critical_issues", "warnings"]


def markers_of(judged_runs: DataFrame) -> DataFrame:
    """Quality markers of judged refreshes (run_id, date_from, date_to and the columns of ``judged``)."""
    status = F.when(F.col("market_rows") == 0, F.lit("no_data")).otherwise(F.lit("ok"))
    return judged_runs.withColumn("report_status", status).withColumn(
        "warning_code", F.when(F.col("report_status") == "no_data", F.lit("EXCEL_NO_DATA"))).select(*MARKER_COLUMNS)


def write_markers(markers: DataFrame, root: str) -> DataFrame:
    """Write one JSON document per run, in a folder named after it, and read them back."""
    markers.repartition("run_id").write.mode("overwrite").partitionBy("run_id").json(root)
    return markers.sparkSession.read.schema(markers.schema).json(root).select(*MARKER_COLUMNS)


def quality_marker(spark: SparkSession, data_dir: str, marker_root: str | None = None,
                   tz: str = BUSINESS_TZ) -> DataFrame:
    """Write one JSON marker per mart run: its day, label, issues, warnings, row counts and report status."""
    runs = read_table(spark, data_dir, "pipeline_runs").filter(F.col("dag_id") == "marts_refresh")
    windows = run_day(runs, tz=tz)
    counts = one_day_counts(mart_versions(spark, data_dir, tz), windows.select(F.col("date_from").alias("dt")), tz)
    markers = markers_of(judged(windows.join(counts, windows["date_from"] == counts["dt"], "left")))
    return write_markers(markers, marker_root or fresh_folder(spark, "quality-markers")).drop("critical_issues", "warnings")


# ---------------------------------------------------------------- run status of mart runs

def _parsed_mart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mart runs with their failed steps and quality label read back from
    the recorded summary."""
    runs = read_table(spark, data_dir, "pipeline_runs").filter(F.col("dag_id") == "marts_refresh")
    summary = F.coalesce(F.col("error_summary"), F.lit(""))
    steps = F.regexp_extract(summary, r"upstream_failed_tasks=([^;]*)", 1)
    label = F.nullif(F.regexp_extract(summary, r"quality_label=([a-z]+)", 1), F.lit(""))
    notes = F.filter(F.split(summary, "; *"), lambda part: ~part.rlike("^(quality_label=|upstream_failed_tasks=|$)"))
    return runs.select("run_id", "status", "error_summary", notes.alias("notes"),
                       F.when(steps != "", F.split(steps, ",")).otherwise(F.array().cast("array<string>")).alias("failed_steps"),
                       F.coalesce(label, F.when(F.col("status") == "success", F.lit("ok"))).alias("quality_label"))


def pipeline_status(failed_steps: F.Column, quality_label: F.Column) -> F.Column:
    """'failed' for any failed step other than the report or a failed label;
    'partial' for a failed report or a warning label; else 'success'."""
    other = F.array_remove(failed_steps, "business_health_report")
    return (F.when((F.size(other) > 0) | (quality_label == "failed"), F.lit("failed"))
             .when(F.array_contains(failed_steps, "business_health_report") | (quality_label == "warning"),
                   F.lit("partial"))
             .otherwise(F.lit("success")))


def mart_run_summary(failed_steps: F.Column, issues: F.Column, warnings: F.Column, label: F.Column,
                     outputs: F.Column) -> F.Column:
    """'; '-joined summary: label (unless ok), failed steps, issues, warnings and
    output paths; NULL when the run was clean."""
    head = F.array(F.when(label != "ok", F.concat(F.lit("quality_label="), label)),
                   F.when(F.size(failed_steps) > 0,
                          F.concat(F.lit("upstream_failed_tasks="), F.array_join(failed_steps, ","))))
    parts = F.array_compact(F.concat(head, issues, warnings))
    text = F.array_join(F.concat(parts, F.when(F.size(parts) > 0, outputs).otherwise(F.array().cast("array<string>"))),
                        "; ")
    return F.when(F.size(parts) > 0, text)


def mart_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status of each stored mart run from its failed steps and label."""
    p = _parsed_mart_runs(spark, data_dir)
    return p.select("run_id", "failed_steps", "quality_label",
                    pipeline_status(F.col("failed_steps"), F.col("quality_label")).alias("status"))


def mart_run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomposed error summary of each stored mart run, with the issues and warnings it noted."""
    p = _parsed_mart_runs(spark, data_dir)
    empty = F.array().cast("array<string>")
    return p.select("run_id", mart_run_summary(F.col("failed_steps"), F.col("notes"), empty,
                                               F.coalesce(F.col("quality_label"), F.lit("failed")), empty)
                    .alias("error_summary"))


# ---------------------------------------------------------------- the daily mart run

def business_report(tables: Tables, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ, mv: DataFrame | None = None) -> DataFrame:
    """Write the business report tables (summary, three top-10 lists, exceptions) and return the one-row report card.

    All of them read one stored snapshot of the last eight days. mv: the normalised versions, if they are at hand."""
    spark = tables.spark
    snap, day = BZ.latest_days(spark, tables, tz, days_back=7, mv=mv)
    status = "no_data" if snap is None else "ok"
    recent = (None if snap is None else stored(snap, "recent-days"), day)
    card = BZ.kpi_values(spark, tables, as_of, tz, recent)
    rows = {name: tables.replace(f"report_{name}", view(spark, tables, tz=tz, recent=recent)) for name, view in (
        ("top_regions", BZ.top_regions), ("top_professions", BZ.top_professions), ("top_employers", BZ.top_employers),
        ("exceptions", BZ.recent_exceptions))}
    tables.replace("report_summary", BZ.kpi_frame(spark, card).withColumn("report_status", F.lit(status)))
    row = (status, card["dt"], card["active_vacancies_today"], card["new_vacancies_today"],
           card["closed_vacancies_today"], card["net_change_today"], *rows.values())
    return spark.createDataFrame([row], "report_status string, dt date, active_vacancies_today int, "
                                        "new_vacancies_today int, closed_vacancies_today int, net_change_today int, "
                                        "top_regions_rows int, top_professions_rows int, top_employers_rows int, "
                                        "exceptions_rows int")


def business_health_report(spark: SparkSession, data_dir: str, root: str | None = None,
                           as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> DataFrame:
    """Build and write the business report tables."""
    tables = Tables(spark, root or fresh_folder(spark, "report"), data_dir)
    report = business_report(tables, as_of, tz)
    tables.commit()
    return report


def _cause(step: str, error: Exception) -> str:
    return f"{step}: {type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}"


def run_marts(tables: Tables, date_from, date_to, run_id: str, as_of: str = DEFAULT_AS_OF, tz: str = BUSINESS_TZ) -> dict:
    """Refresh the marts of the days, judge them, write the report unless the label is 'failed', the quality marker
    and the run record. A failed step ends up in the record with its cause. Returns the record's main fields."""
    spark, started = tables.spark, _dt.datetime.now(_dt.timezone.utc)
    failed: dict[str, str] = {}
    counts = {"from_dt": _as_date(date_from), "to_dt": _as_date(date_to), "snapshot_rows": 0, "market_rows": 0, "employer_rows": 0}
    try:
        # The marts and the report both read the whole log; its documents are parsed once for them.
        mv = stored(mart_versions(spark, tables, tz).drop("ingested_at", "run_id"), "mart-versions")
        counts = refresh_range(tables, mv, date_from, date_to, tz)
    except Exception as error:
        failed["refresh_marts"] = _cause("refresh_marts", error)
    verdict = judge(tables, counts).first()
    label = "failed" if failed else verdict["quality_label"]
    if label != "failed":
        try:
            business_report(tables, as_of, tz, mv)
        except Exception as error:
            failed["business_health_report"] = _cause("business_health_report", error)
    schema = ("run_id string, date_from date, date_to date, quality_label string, critical_issues array<string>, warnings array<string>, "
              "snapshot_rows bigint, market_rows bigint, employer_rows bigint, failed_steps array<string>, outputs array<string>, "
              "started_at timestamp, finished_at timestamp")
    marker_root = f"{tables.root}/quality_markers/{run_id}"
    outputs = [f"marker={marker_root}"] + ([] if label == "failed" else [f"report={tables.root}"])
    run = spark.createDataFrame([(
        run_id, counts["from_dt"], counts["to_dt"], label, verdict["critical_issues"] + list(failed.values()), verdict["warnings"],
        counts["snapshot_rows"], counts["market_rows"], counts["employer_rows"], list(failed), outputs, started,
        _dt.datetime.now(_dt.timezone.utc))], schema)
    write_markers(markers_of(run), marker_root)
    record = run.select(
        "run_id", F.lit("marts_refresh").alias("dag_id"), F.lit("scheduled").alias("run_type"),
        pipeline_status(F.col("failed_steps"), F.col("quality_label")).alias("status"), F.lit("jobs_portal").alias("source_system"),
        "started_at", F.col("started_at").alias("created_at"), "finished_at",
        local_midnight_utc(F.col("date_from"), tz).alias("window_from"),
        local_midnight_utc(F.col("date_to"), tz, LAST_MICRO_OF_DAY).alias("window_to"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("max_source_modified_at", "max_ingested_at")],
        (F.unix_seconds("finished_at") - F.unix_seconds("started_at")).cast("int").alias("duration_sec"),
        *[F.lit(0).alias(c) for c in ("requests_total", "requests_success", "http_429_count", "http_5xx_count",
                                      "parse_error_count", "raw_rows_skipped_conflict")],
        F.col("snapshot_rows").cast("int").alias("items_extracted"), F.col("market_rows").cast("int").alias("raw_rows_inserted"),
        F.col("employer_rows").cast("int").alias("quarantine_rows"),
        mart_run_summary(F.col("failed_steps"), F.col("critical_issues"), F.col("warnings"), F.col("quality_label"),
                         F.col("outputs")).alias("error_summary"))
    tables.replace(RUNS, J.merge_run_log(tables.read(RUNS), record))
    return record.first().asDict() | {"quality_label": label, "from_dt": counts["from_dt"]}


def stg_marts_run(spark: SparkSession, data_dir: str, date_from="2026-02-22", date_to="2026-02-22",
                  run_id: str = "marts__check", root: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """The daily mart job: refresh the day, gate on quality, write the report
    (unless failed), write the quality marker and upsert the run record."""
    tables = Tables(spark, root or fresh_folder(spark, "marts-run"), data_dir)
    label = run_marts(tables, date_from, date_to, run_id, tz=tz)["quality_label"]
    tables.commit()
    return tables.read(RUNS).filter(F.col("run_id") == run_id).select(
        "run_id", "status", F.lit(label).alias("quality_label"), "items_extracted", "raw_rows_inserted", "quarantine_rows", "error_summary")


def scheduled_cycle(spark: SparkSession, data_dir: str, as_of: str = J.DEFAULT_ADVANCE_AS_OF, root: str | None = None,
                    tz: str = BUSINESS_TZ) -> DataFrame:
    """The whole scheduled job: ingest the landed pages, load the current state, refresh and judge the marts of the
    pages' last day, build the report and advance the cursors.

    All tables change with one commit. A job that stops before it leaves the old state, and continues from its last
    finished write when it is started again."""
    pages = J.read_pages(spark, data_dir)
    batch = J.batch_id_of(pages)
    tables = Tables(spark, root or fresh_folder(spark, "scheduled"), data_dir, job=f"scheduled-{batch}")
    records = J.ingest_pages(tables, pages, J._attempts(spark, data_dir), "ingest_region", "scheduled", f"{batch}-{tables.version}")
    done = records.agg(F.coalesce(F.sum("raw_rows_inserted"), F.lit(0)), F.coalesce(F.sum("quarantine_rows"), F.lit(0)),
                       F.max("window_to").alias("last")).select(
        "*", local_date(F.coalesce("last", instant(as_of)), tz).alias("day")).first()
    state = ST.load_state(tables)
    marts = run_marts(tables, done["day"], done["day"], f"marts__{batch}", as_of, tz)
    J.write_cursors(tables, stored(C.advance(tables.read(CURSORS), J.finished_windows(records), as_of), "cursors"), batch)
    tables.commit()
    return spark.createDataFrame(
        [(done["day"], done[0], done[1], state["inserted"], state["updated"], marts["items_extracted"], marts["raw_rows_inserted"],
          marts["quarantine_rows"], marts["quality_label"], marts["status"])],
        "dt date, versions_inserted bigint, items_quarantined bigint, state_inserted bigint, state_updated bigint, "
        "snapshot_rows bigint, market_rows bigint, employer_rows bigint, quality_label string, status string")


# Reference SQL (DuckDB) of the row counts the refresh jobs write.
def _refresh_counts_sql(snapshot_cte: str, from_sql: str, to_sql: str) -> str:
    return sql_market(snapshot_cte) + f""",
emp AS (SELECT DISTINCT dt, employer_key, region_norm FROM snap)
SELECT {from_sql} AS from_dt, {to_sql} AS to_dt, (SELECT count(*) FROM snap) AS snapshot_rows,
  (SELECT count(*) FROM market) AS market_rows, (SELECT count(*) FROM emp) AS employer_rows"""


REFRESH_MARTS_SQL = _refresh_counts_sql(sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO),
                                        f"DATE '{DEFAULT_DATE_FROM}'", f"DATE '{DEFAULT_DATE_TO}'")

FULL_MART_REBUILD_SQL = _refresh_counts_sql(BZ._full_span_snapshot_sql(), "(SELECT min(event_dt) FROM mv)",
                                            "(SELECT max(event_dt) FROM mv)")

RANGE_OVERWRITE_SQL = sql_market(sql_snapshot("2026-02-15", DEFAULT_DATE_TO)) + f"""
SELECT DATE '2026-02-15' AS from_dt, DATE '{DEFAULT_DATE_TO}' AS to_dt, count(*) AS rows_written FROM market"""


def _quality_marker_sql() -> str:
    run_day_sql = ("CAST(timezone('Europe/Moscow', coalesce(window_to, started_at, "
                   "TIMESTAMPTZ '2026-02-23 06:00:00+00')) AS DATE)")
    base = sql_snapshot("1900-01-01", "1900-01-01").replace(
        "days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '1900-01-01', DATE '1900-01-01', INTERVAL 1 DAY) t(d))",
        f"days AS (SELECT DISTINCT {run_day_sql} AS dt FROM pipeline_runs WHERE dag_id = 'marts_refresh')")
    return sql_market(base) + f""",
sc AS (SELECT dt, count(*) AS s FROM snap GROUP BY dt),
mc AS (SELECT dt, count(*) AS m, count(*) FILTER (WHERE region_norm = 'UNKNOWN' OR profession_norm = 'UNKNOWN') AS u,
         avg(CAST(salary_coverage_pct AS DOUBLE)) AS cov FROM market GROUP BY dt),
ec AS (SELECT dt, count(*) AS e FROM (SELECT DISTINCT dt, employer_key, region_norm FROM snap) x GROUP BY dt),
rd AS (SELECT run_id, {run_day_sql} AS d FROM pipeline_runs WHERE dag_id = 'marts_refresh')
SELECT run_id, d AS date_from, d AS date_to,
  CASE WHEN coalesce(s, 0) <= 0 OR coalesce(m, 0) <= 0 OR coalesce(e, 0) <= 0 THEN 'failed'
       WHEN coalesce(u, 0) >= 1 OR coalesce(cov, 0) < 20 THEN 'warning' ELSE 'ok' END AS quality_label,
  coalesce(s, 0) AS snapshot_rows, coalesce(m, 0) AS market_rows, coalesce(e, 0) AS employer_rows,
  CASE WHEN coalesce(m, 0) = 0 THEN 'no_data' ELSE 'ok' END AS report_status,
  CASE WHEN coalesce(m, 0) = 0 THEN 'EXCEL_NO_DATA' END AS warning_code
FROM rd LEFT JOIN sc ON sc.dt = rd.d LEFT JOIN mc ON mc.dt = rd.d LEFT JOIN ec ON ec.dt = rd.d"""


QUALITY_MARKER_SQL = _quality_marker_sql()

EVALUATE_QUALITY_SQL = sql_market(sql_snapshot(DEFAULT_DATE_FROM, DEFAULT_DATE_TO)) + """,
c AS (SELECT (SELECT count(*) FROM snap) AS s, (SELECT count(*) FROM market) AS m,
        (SELECT count(*) FROM (SELECT DISTINCT dt, employer_key, region_norm FROM snap) x) AS e,
        (SELECT count(*) FILTER (WHERE region_norm = 'UNKNOWN' OR profession_norm = 'UNKNOWN') FROM market) AS u,
        (SELECT coalesce(avg(CAST(salary_coverage_pct AS DOUBLE)), 0) FROM market) AS cov),
k AS (SELECT *,
    list_filter([CASE WHEN s <= 0 THEN 'error_code=DQ_CRITICAL_SNAPSHOT_EMPTY' END,
                 CASE WHEN m <= 0 THEN 'error_code=DQ_CRITICAL_MARKET_EMPTY' END,
                 CASE WHEN e <= 0 THEN 'error_code=DQ_CRITICAL_EMPLOYER_EMPTY' END], lambda x: x IS NOT NULL) AS crit,
    list_filter([CASE WHEN u >= 1 THEN 'warning_code=DQ_UNKNOWN_BUCKET_PRESENT rows=' || u END,
                 CASE WHEN cov < 20 THEN 'warning_code=DQ_LOW_SALARY_COVERAGE avg_salary_coverage_pct='
                      || printf('%.2f', cov) END], lambda x: x IS NOT NULL) AS warn
  FROM c)
SELECT CASE WHEN len(crit) > 0 THEN 'failed' WHEN len(warn) > 0 THEN 'warning' ELSE 'ok' END AS quality_label,
  crit AS critical_issues, warn AS warnings, u AS unknown_bucket_rows
FROM k"""

BUSINESS_HEALTH_REPORT_SQL = ("WITH kc AS (" + BZ.KPI_CARDS_SQL + "), tr AS (" + BZ.TOP_REGIONS_SQL + "), tp AS ("
                              + BZ.TOP_PROFESSIONS_SQL + "), te AS (" + BZ.TOP_EMPLOYERS_SQL + "), ex AS ("
                              + BZ.RECENT_EXCEPTIONS_SQL + """)
SELECT CASE WHEN (SELECT count(*) FROM vacancy_versions) > 0 THEN 'ok' ELSE 'no_data' END AS report_status,
  kc.dt, kc.active_vacancies_today, kc.new_vacancies_today, kc.closed_vacancies_today, kc.net_change_today,
  CAST((SELECT count(*) FROM tr) AS INTEGER) AS top_regions_rows,
  CAST((SELECT count(*) FROM tp) AS INTEGER) AS top_professions_rows,
  CAST((SELECT count(*) FROM te) AS INTEGER) AS top_employers_rows,
  CAST((SELECT count(*) FROM ex) AS INTEGER) AS exceptions_rows
FROM kc""")


def _late_data_restatement_sql() -> str:
    from . import ingest as IJ
    parse = IJ._SQL_SOURCE_TIME.format(t="m.date_modify")
    appended = IJ._SQL_ITEMS + """,
cand AS (SELECT pg.source_system, m.vacancy_id, m.date_modify, m.region_code, m.page_uid, m.item_pos, pg.run_id,
           pg.fetched_at, """ + parse + """ AS smt, CAST(d.doc AS VARCHAR) AS payload,
           row_number() OVER (PARTITION BY pg.source_system, m.vacancy_id, m.date_modify
                              ORDER BY pg.fetched_at, m.page_uid, m.item_pos) AS rn
         FROM m JOIN api_pages pg USING (page_uid) JOIN d USING (page_uid, item_pos)
         WHERE NOT (m_id OR m_dm OR m_rc)),
appended AS (SELECT * FROM cand c WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM vacancy_versions x WHERE x.source_system = c.source_system AND x.vacancy_id = c.vacancy_id
    AND x.source_modified_at_raw = c.date_modify)),
combined AS (
  SELECT id, vacancy_id, run_id, ingested_at, source_modified_at, region_code_raw, payload FROM vacancy_versions
  UNION ALL
  SELECT (SELECT max(id) FROM vacancy_versions) + 1 + page_uid * 100000 + item_pos, vacancy_id, run_id, fetched_at,
    smt, region_code, payload FROM appended),
bounds AS (SELECT (SELECT min(CAST(timezone('Europe/Moscow', coalesce(smt, fetched_at)) AS DATE)) FROM appended) AS lo,
  (SELECT max(CAST(timezone('Europe/Moscow', coalesce(source_modified_at, ingested_at)) AS DATE)) FROM combined) AS hi)"""
    base = sql_snapshot("1900-01-01", "1900-01-01")
    base = base.replace("FROM vacancy_versions v", "FROM combined v", 1).replace("WITH ", "WITH " + appended + ",\n", 1)
    base = base.replace(
        "days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '1900-01-01', DATE '1900-01-01', INTERVAL 1 DAY) t(d))",
        "days AS (SELECT CAST(g AS DATE) AS dt FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(g))")
    return _refresh_counts_sql(base, "(SELECT lo FROM bounds)", "(SELECT hi FROM bounds)")


LATE_DATA_RESTATEMENT_SQL = _late_data_restatement_sql()
