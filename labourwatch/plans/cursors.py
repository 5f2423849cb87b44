"""Cursor jobs: create, plan, advance, audit and replay the region watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import instant
from ..operators import cursors as C
from ..operators import runs as R
from ..session import fresh_folder, stored
from ..sinks.tables import CURSOR_HISTORY, CURSORS, Tables
from ..sources.tables import read_table
from . import ingest as J

NEXT_WINDOW_AS_OF = "2026-02-23T13:00:00Z"
SAFETY_LAG_SEC = 300
PARENT_RUN = "scheduled__2026-02-23T13:00:00+00:00"
SOURCE = "jobs_portal"


def _tables(spark: SparkSession, data_dir: str, root: str | None) -> Tables:
    return Tables(spark, root or fresh_folder(spark, "cursors"), data_dir)


def _init(spark: SparkSession, cursors: DataFrame, data_dir: str, as_of: str | None = None) -> DataFrame:
    return C.watermark_init(cursors, J.read_pages(spark, data_dir), updated_at=instant(as_of) if as_of else None)


def watermark_init(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the missing cursors at the default start, write the cursor table and return it."""
    tables = _tables(spark, data_dir, root)
    created = stored(_init(spark, tables.read(CURSORS), data_dir), "cursors")
    tables.replace(CURSORS, created.drop("is_new"))
    tables.commit()
    return created.select(*C.CURSOR_KEY, "watermark_value", "is_new")


def next_window(spark: SparkSession, data_dir: str, as_of: str = NEXT_WINDOW_AS_OF,
                safety_lag_sec: int = SAFETY_LAG_SEC, parent_run_id: str = PARENT_RUN) -> DataFrame:
    """Each region's next extraction window and child run id."""
    return C.next_window(_init(spark, read_table(spark, data_dir, CURSORS), data_dir, as_of), as_of, safety_lag_sec, parent_run_id)


def finished_runs(spark: SparkSession, data_dir: str, complete_only: bool = False) -> DataFrame:
    """Runs of the landed pages that are not critical, with their window end;
    with ``complete_only`` also only runs whose fetch read the whole window."""
    pages, attempts = J.read_pages(spark, data_dir), J._attempts(spark, data_dir)
    run_ids = attempts.select("run_id").union(pages.select("run_id")).distinct()
    facts = R.run_facts(run_ids, R.fetch_diagnostics(attempts), J._batch(pages, J._log(spark, data_dir)))
    ok = facts.filter(~F.col("critical"))
    if complete_only:
        ok = ok.filter(F.col("stop_reason").isin("empty_page", "short_page"))
    return C.page_run_windows(pages).join(ok.select("run_id"), "run_id", "left_semi")


def _advance(spark: SparkSession, data_dir: str, as_of: str, root: str | None, complete_only: bool = False) -> tuple[DataFrame, Tables, str]:
    """Advance the cursors and write them with their history: the advanced cursors, the tables and the history's new part."""
    tables = _tables(spark, data_dir, root)
    advanced = stored(C.advance(tables.read(CURSORS), finished_runs(spark, data_dir, complete_only), as_of), "cursors")
    part = J.write_cursors(tables, advanced, "advance")
    tables.commit()
    return advanced, tables, part


def watermark_advance(spark: SparkSession, data_dir: str, as_of: str = J.DEFAULT_ADVANCE_AS_OF, root: str | None = None) -> DataFrame:
    """Move the cursors to the end of their finished runs' windows, never back; write the cursor table and return it."""
    return _advance(spark, data_dir, as_of, root)[0].select(*C.CURSOR_KEY, "watermark_value", "updated_by_run_id", "moved")


def watermark_advance_complete(spark: SparkSession, data_dir: str, as_of: str = J.DEFAULT_ADVANCE_AS_OF,
                               root: str | None = None) -> DataFrame:
    """As watermark_advance, counting only runs that read their whole window."""
    return _advance(spark, data_dir, as_of, root, complete_only=True)[0].select(
        *C.CURSOR_KEY, "watermark_value", "updated_by_run_id", "moved")


def watermark_history(spark: SparkSession, data_dir: str, as_of: str = J.DEFAULT_ADVANCE_AS_OF, root: str | None = None) -> DataFrame:
    """Advance the cursors and return the audit rows that this adds to their history: new cursors and real changes."""
    _, tables, part = _advance(spark, data_dir, as_of, root)
    return tables.read(CURSOR_HISTORY, lambda p: p == part).select(
        *C.CURSOR_KEY, "old_watermark_value", "new_watermark_value", "changed_by_run_id", "change_source")


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modification windows per region that the cursor has passed though no run read them in full, as input for backfills."""
    return C.unread_windows(read_table(spark, data_dir, CURSORS), read_table(spark, data_dir, "pipeline_runs"))


def cursor_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor history that the landed ingest cycles leave when they run one after another."""
    finished = finished_runs(spark, data_dir).select("run_id", F.lit(False).alias("critical"))
    runs = C.page_run_windows(J.read_pages(spark, data_dir)).join(finished, "run_id", "left")
    return C.cycle_history(read_table(spark, data_dir, CURSORS), runs.withColumn("critical", F.coalesce("critical", F.lit(True))))


def cursor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cursor and number of real changes per region over the run log."""
    runs = read_table(spark, data_dir, "pipeline_runs").filter(
        F.col("dag_id").isin("ingest_region", "ingest_backfill") & F.col("status").isin("success", "partial")
        & F.col("window_to").isNotNull())
    return C.replay(runs)


def region_cursor_cycle(spark: SparkSession, data_dir: str, as_of: str = NEXT_WINDOW_AS_OF,
                        safety_lag_sec: int = SAFETY_LAG_SEC, root: str | None = None) -> DataFrame:
    """One scheduled cycle: create cursors, plan windows, ingest the landed
    pages, move each region whose run was not critical to its planned window
    end and audit the changes. All tables change together."""
    pages = J.read_pages(spark, data_dir)
    batch = J.batch_id_of(pages)
    tables = Tables(spark, root or fresh_folder(spark, "cycle"), data_dir, job=f"cycle-{batch}")
    created = stored(_init(spark, tables.read(CURSORS), data_dir, as_of), "cursors")
    plan = C.next_window(created, as_of, safety_lag_sec, PARENT_RUN)
    records = J.ingest_pages(tables, pages, J._attempts(spark, data_dir), "ingest_region", "scheduled", batch)
    bad_regions = records.filter(F.col("critical")).select("source_system", "region_code").distinct()
    regions = pages.select("source_system", "region_code").distinct()
    ok = regions.join(bad_regions, ["source_system", "region_code"], "left_anti")
    finished = (plan.join(ok, ["source_system", "region_code"], "left_semi")
                    .select(F.col("child_run_id").alias("run_id"), "source_system", "region_code", "window_to"))
    advanced = C.advance(created.drop("is_new"), finished, as_of)
    # Cursors created in this cycle are new to the history as well.
    is_new = created.select(*C.CURSOR_KEY, F.col("is_new").alias("_created"))
    advanced = (advanced.join(is_new, C.CURSOR_KEY, "left")
                .withColumn("old_watermark_value", F.when(F.col("_created"), F.lit(None).cast("timestamp"))
                            .otherwise(F.col("old_watermark_value")))
                .withColumn("is_new", F.col("is_new") | F.coalesce(F.col("_created"), F.lit(False)))
                .drop("_created"))
    J.write_cursors(tables, stored(advanced, "cursors"), batch)
    tables.commit()
    return tables.read(CURSORS).select(*C.CURSOR_KEY, "watermark_value")


# Reference SQL (DuckDB).
WATERMARK_INIT_SQL = """WITH cur AS (
  SELECT DISTINCT source_system, entity_name, region_code, watermark_value FROM cursor_state),
w AS (SELECT DISTINCT source_system, 'vacancies' AS entity_name, region_code FROM api_pages)
SELECT source_system, entity_name, region_code, watermark_value, false AS is_new FROM cur
UNION ALL
SELECT w.source_system, w.entity_name, w.region_code, TIMESTAMPTZ '2025-01-01 00:00:00+00', true
FROM w ANTI JOIN cur USING (source_system, entity_name, region_code)"""

NEXT_WINDOW_SQL = "WITH i AS (" + WATERMARK_INIT_SQL + """)
SELECT source_system, entity_name, region_code, watermark_value AS window_from,
  greatest(watermark_value, TIMESTAMPTZ '2026-02-23 12:55:00+00') AS window_to,
  'scheduled__2026-02-23T13:00:00+00:00__region_' || region_code AS child_run_id
FROM i"""


def _advance_sql(complete_only: bool) -> str:
    extra = " AND stop_reason IN ('empty_page', 'short_page')" if complete_only else ""
    return J._SQL_RUN_FACTS + """,
pw AS (SELECT run_id, source_system, region_code,
         max(try_strptime(replace(request_params['modifiedTo'], 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) AS window_to
       FROM api_pages GROUP BY run_id, source_system, region_code),
fin AS (SELECT pw.* FROM pw JOIN rf1 USING (run_id) LEFT JOIN fd USING (run_id)
        WHERE NOT rf1.critical AND pw.window_to IS NOT NULL""" + extra + """),
tr AS (SELECT *, row_number() OVER (PARTITION BY source_system, region_code ORDER BY window_to DESC, run_id DESC) AS rn
       FROM fin),
tgt AS (SELECT source_system, 'vacancies' AS entity_name, region_code, window_to AS t, run_id AS by_run
        FROM tr WHERE rn = 1),
cur AS (SELECT DISTINCT source_system, entity_name, region_code, watermark_value, updated_by_run_id FROM cursor_state),
adv AS (SELECT coalesce(cur.source_system, tgt.source_system) AS source_system,
    coalesce(cur.entity_name, tgt.entity_name) AS entity_name, coalesce(cur.region_code, tgt.region_code) AS region_code,
    cur.watermark_value AS old_value, cur.source_system IS NULL AS is_new,
    CASE WHEN t IS NULL THEN cur.watermark_value WHEN cur.watermark_value IS NULL THEN t
         ELSE greatest(cur.watermark_value, t) END AS watermark_value,
    CASE WHEN t IS NULL THEN cur.updated_by_run_id ELSE by_run END AS updated_by_run_id, t IS NOT NULL AS has_run
  FROM cur FULL OUTER JOIN tgt USING (source_system, entity_name, region_code))"""


WATERMARK_ADVANCE_SQL = _advance_sql(False) + """
SELECT source_system, entity_name, region_code, watermark_value, updated_by_run_id,
  has_run AND (is_new OR watermark_value IS DISTINCT FROM old_value) AS moved
FROM adv"""

WATERMARK_ADVANCE_COMPLETE_SQL = _advance_sql(True) + """
SELECT source_system, entity_name, region_code, watermark_value, updated_by_run_id,
  has_run AND (is_new OR watermark_value IS DISTINCT FROM old_value) AS moved
FROM adv"""

WATERMARK_HISTORY_SQL = _advance_sql(False) + """
SELECT source_system, entity_name, region_code, CASE WHEN is_new THEN NULL ELSE old_value END AS old_watermark_value,
  watermark_value AS new_watermark_value, updated_by_run_id AS changed_by_run_id,
  CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change_source
FROM adv WHERE is_new OR watermark_value IS DISTINCT FROM old_value"""

CURSOR_REPLAY_SQL = """WITH r AS (
  SELECT source_system, NULLIF(regexp_extract(run_id, '__region_(.*?)(__|$)', 1), '') AS region_code, run_id,
    started_at, window_to
  FROM pipeline_runs WHERE dag_id IN ('ingest_region', 'ingest_backfill') AND status IN ('success', 'partial')
    AND window_to IS NOT NULL),
s AS (SELECT *, coalesce(max(window_to) OVER (PARTITION BY source_system, region_code ORDER BY started_at, run_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS before
      FROM r)
SELECT source_system, region_code,
  CASE WHEN max(window_to) > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN max(window_to)
       ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS watermark_value,
  count(*) FILTER (WHERE window_to > greatest(before, TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS changes
FROM s GROUP BY source_system, region_code"""

REGION_CURSOR_CYCLE_SQL = J._SQL_RUN_FACTS + """,
i AS (""" + WATERMARK_INIT_SQL + """),
bad AS (SELECT DISTINCT p.source_system, p.region_code FROM api_pages p JOIN rf1 USING (run_id) WHERE rf1.critical),
okr AS (SELECT DISTINCT source_system, region_code FROM api_pages EXCEPT SELECT source_system, region_code FROM bad)
SELECT i.source_system, i.entity_name, i.region_code,
  CASE WHEN okr.region_code IS NOT NULL THEN greatest(i.watermark_value, TIMESTAMPTZ '2026-02-23 12:55:00+00')
       ELSE i.watermark_value END AS watermark_value
FROM i LEFT JOIN okr ON okr.source_system = i.source_system AND okr.region_code = i.region_code"""
