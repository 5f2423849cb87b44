"""Ingest jobs: from landed API pages to the version log, the quarantine, run
records and region cursors.

Pure steps (page_scan ... run_log_upsert) return DataFrames over the stored
tables. Every job that changes tables writes them to a folder of
:class:`~labourwatch.sinks.tables.Tables` (a new one unless it is given) and commits
all its changes at once. The parts of an ingest are named after its input pages, so a
replay puts the same rows in their place and never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import instant, parse_source_time as parse_time
from ..operators import cursors as C
from ..operators import ingest as I
from ..operators import runs as R
from ..session import fresh_folder, stored
from ..sinks.tables import CURSOR_HISTORY, CURSORS, QUARANTINE, RUNS, VERSIONS, Tables
from ..sources import pages as P
from ..sources.tables import read_table, table_path

DEFAULT_ADVANCE_AS_OF = "2026-02-23T14:00:00Z"
BACKFILL_FROM = "2026-02-19T00:00:00Z"
BACKFILL_TO = "2026-02-24T00:00:00Z"

RUN_RECORD_COLUMNS = [
    "run_id", "dag_id", "run_type", "status", "source_system", "started_at", "created_at", "finished_at",
    "window_from", "window_to", "max_source_modified_at", "max_ingested_at", "duration_sec", "requests_total",
    "requests_success", "http_429_count", "http_5xx_count", "parse_error_count", "items_extracted",
    "raw_rows_inserted", "raw_rows_skipped_conflict", "quarantine_rows", "error_summary"]


# ---------------------------------------------------------------- inputs

def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages with a fixed schema (no inference, stable under drift)."""
    return spark.read.schema(P.PAGE_SCHEMA).parquet(table_path(data_dir, "api_pages"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vacancy_versions")


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_attempts")


def validated_items(pages: DataFrame) -> DataFrame:
    return I.validate_items(P.unwrap_items(pages))


# ---------------------------------------------------------------- per item

def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed page: usable envelope flags and the number of items."""
    return P.page_scan(read_pages(spark, data_dir))


def unwrap_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vacancy document of the landed pages."""
    return P.unwrap_items(read_pages(spark, data_dir)).select(
        "page_uid", "item_pos", "vacancy_id", "date_modify", F.col("region_code_item").alias("region_code"))


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid items and rejects with a coded reason."""
    return validated_items(read_pages(spark, data_dir)).select(
        "page_uid", "item_pos", "vacancy_id_raw", "error_type", "error_reason")


def _envelope(pages: DataFrame) -> DataFrame:
    return I.raw_envelope(validated_items(pages).filter(F.col("error_type").isNull()))


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-log rows for the valid landed items."""
    return _envelope(read_pages(spark, data_dir)).select(
        "page_uid", "item_pos", "run_id", "ingested_at", "source_system", "endpoint", "http_status",
        "vacancy_id", "source_modified_at_raw", "source_modified_at", "region_code_raw", "request_url")


def raw_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the landed versions that the log does not hold yet and return them; the first arrival of a key wins."""
    tables = Tables(spark, root or fresh_folder(spark, "tables"), data_dir)
    pages = read_pages(spark, data_dir)
    part = f"{batch_id_of(pages)}-{tables.version}"
    append_versions(tables, _envelope(pages), part)
    tables.commit()
    return tables.read(VERSIONS, lambda p: p == part).select(*I.VERSION_KEY, "page_uid", "item_pos")


def quarantine_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store every rejected landed item with its context in the quarantine and return them."""
    tables = Tables(spark, root or fresh_folder(spark, "tables"), data_dir)
    pages = read_pages(spark, data_dir)
    part = batch_id_of(pages)
    tables.append(QUARANTINE, I.quarantine_rows(validated_items(pages).filter(F.col("error_type").isNotNull())), part)
    tables.commit()
    return tables.read(QUARANTINE, lambda p: p == part).select(
        "page_uid", "item_pos", "run_id", "source_system", "ingested_at", "error_type", "error_reason",
        "vacancy_id_raw")


def payload_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash of each landed document."""
    return P.unwrap_items(read_pages(spark, data_dir)).select(
        "page_uid", "item_pos", P.payload_sha256(F.col("payload")).alias("payload_sha256"))


def parse_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed modification time of each landed item."""
    return (P.unwrap_items(read_pages(spark, data_dir)).filter(F.col("date_modify").isNotNull())
            .select("page_uid", "item_pos", "date_modify", parse_time(F.col("date_modify")).alias("source_modified_at")))


# ---------------------------------------------------------------- per run

def _batch(pages: DataFrame, log: DataFrame) -> DataFrame:
    validated = validated_items(pages)
    envelope = I.raw_envelope(validated.filter(F.col("error_type").isNull()))
    appended = I.raw_append_rows(envelope, log)
    return I.batch_write_metrics(validated, appended)


def batch_write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: items, candidates, inserted, skipped, quarantined, max times."""
    return _batch(read_pages(spark, data_dir), _log(spark, data_dir))


def fetch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: HTTP counters and stop reason from the attempt log."""
    return R.fetch_diagnostics(_attempts(spark, data_dir)).select(*R.FETCH_COLUMNS)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, attempts = read_pages(spark, data_dir), _attempts(spark, data_dir)
    run_ids = attempts.select("run_id").union(pages.select("run_id")).distinct()
    return R.run_facts(run_ids, R.fetch_diagnostics(attempts), _batch(pages, _log(spark, data_dir)))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics row per ingest run (fetch and write counters together)."""
    return _facts(spark, data_dir).select(
        "run_id", "requests_total", "http_429_count", "http_5xx_count", "timeout_count", "parse_error_count",
        "items_extracted", F.col("inserted").alias("raw_rows_inserted"),
        F.col("skipped").alias("raw_rows_skipped_conflict"), F.col("quarantined").alias("quarantine_rows"),
        "ended_by_boundary", "duration_sec", "max_source_modified_at", "max_ingested_at")


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """success / partial / failed per ingest run."""
    return _facts(spark, data_dir).select("run_id", "status")


def ingest_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable error summary per ingest run."""
    return _facts(spark, data_dir).select("run_id", "error_summary")


def page_run_info(pages: DataFrame) -> DataFrame:
    """Per run of the pages: source, region, first fetch and requested window."""
    params = F.col("request_params")

    def ts(key):
        return F.try_to_timestamp(F.regexp_replace(params.getItem(key), r"[zZ]$", "+00:00"),
                                  F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))

    return pages.groupBy("run_id").agg(
        F.min("source_system").alias("source_system"), F.min("region_code").alias("region_code"),
        F.min("fetched_at").alias("created_at"), F.min(ts("modifiedFrom")).alias("window_from"),
        F.max(ts("modifiedTo")).alias("window_to"))


def run_records(pages: DataFrame, attempts: DataFrame, batch: DataFrame, dag_id: str, run_type: str) -> DataFrame:
    """Run-log rows for every run of the pages."""
    info = page_run_info(pages)
    facts = R.run_facts(info.select("run_id"), R.fetch_diagnostics(attempts), batch)
    j = info.join(facts, "run_id")
    out = j.select(
        "run_id", F.lit(dag_id).alias("dag_id"), F.lit(run_type).alias("run_type"), "status", "source_system",
        F.coalesce("started_at", "created_at").alias("started_at"), "created_at",
        F.coalesce("finished_at", "created_at").alias("finished_at"), "window_from", "window_to",
        "max_source_modified_at", "max_ingested_at", F.coalesce("duration_sec", F.lit(0)).alias("duration_sec"),
        "requests_total", "requests_success", "http_429_count", "http_5xx_count", "parse_error_count",
        F.col("items").alias("items_extracted"), F.col("inserted").alias("raw_rows_inserted"),
        F.col("skipped").alias("raw_rows_skipped_conflict"), F.col("quarantined").alias("quarantine_rows"),
        "error_summary", "critical", "region_code")
    for c in ["requests_total", "requests_success", "http_429_count", "http_5xx_count", "parse_error_count",
              "items_extracted", "raw_rows_inserted", "raw_rows_skipped_conflict", "quarantine_rows", "duration_sec"]:
        out = out.withColumn(c, F.col(c).cast("int"))
    return out


def merge_run_log(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One row per run_id: a new record replaces an existing one except for its
    created_at, which stays; other existing rows are unchanged."""
    cols = RUN_RECORD_COLUMNS
    old_created = existing.select("run_id", F.col("created_at").alias("_old_created"))
    updated = (new.join(old_created, "run_id", "left")
                  .withColumn("created_at", F.coalesce("_old_created", "created_at")).select(*cols))
    kept = existing.join(new.select("run_id"), "run_id", "left_anti").select(*cols)
    return kept.unionByName(updated)


def run_log_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the records of an ingest over the landed pages into the run log, write it and return it."""
    tables = Tables(spark, root or fresh_folder(spark, "tables"), data_dir)
    pages = read_pages(spark, data_dir)
    new = run_records(pages, _attempts(spark, data_dir), _batch(pages, tables.read(VERSIONS)), "ingest_region", "scheduled")
    tables.replace(RUNS, merge_run_log(tables.read(RUNS), stored(new, "run-records")))
    tables.commit()
    return tables.read(RUNS).select("run_id", "dag_id", "status", "created_at", "items_extracted", "raw_rows_inserted",
                                    "quarantine_rows")


# ---------------------------------------------------------------- writing jobs

def batch_id_of(pages: DataFrame) -> str:
    """A deterministic id for a set of pages (one aggregate row to the driver)."""
    r = pages.agg(F.count(F.lit(1)).alias("n"), F.min("page_uid").alias("lo"), F.max("page_uid").alias("hi"),
                  F.sum(F.xxhash64("page_uid").cast("decimal(38,0)")).alias("h")).first()
    return f"p{r['n']}-{r['lo']}-{r['hi']}-{str(r['h']).replace('-', 'm')}"


def append_versions(tables: Tables, envelope: DataFrame, part: str) -> int:
    """Append the versions of the envelope that no other part of the log holds. Returns their number."""
    log = tables.read(VERSIONS, lambda p: p != part)
    new = I.with_arrival_ids(I.raw_append_rows(envelope, log), log)
    return tables.append(VERSIONS, new.select(*I.LOG_COLUMNS, "page_uid", "item_pos"), part)


def ingest_pages(tables: Tables, pages: DataFrame, attempts: DataFrame, dag_id: str, run_type: str, part: str) -> DataFrame:
    """Ingest landed pages: new versions, rejects and run records. Returns the records, with two columns more:
    critical and region_code. part names the versions; an earlier part of that name is replaced."""
    # The bodies are parsed once, for the append, the quarantine and the counters.
    validated = stored(validated_items(pages), "items")
    append_versions(tables, I.raw_envelope(validated.filter(F.col("error_type").isNull())), part)
    tables.append(QUARANTINE, I.quarantine_rows(validated.filter(F.col("error_type").isNotNull())), batch_id_of(pages))
    metrics = I.batch_write_metrics(validated, tables.read(VERSIONS, lambda p: p == part))
    records = stored(run_records(pages, attempts, metrics, dag_id, run_type), "run-records")
    tables.replace(RUNS, merge_run_log(tables.read(RUNS), records))
    return records


def finished_windows(records: DataFrame) -> DataFrame:
    """The windows of runs that were not critical, which cursors may move to."""
    return records.filter(~F.col("critical")).select("run_id", "source_system", "region_code", "window_to")


def write_cursors(tables: Tables, advanced: DataFrame, cause: str) -> str:
    """Write advanced (and stored) cursors, and their changes to the history; returns the history's new part."""
    part = f"{cause}-{tables.version}"
    tables.append(CURSOR_HISTORY, C.history_rows(advanced), part)
    tables.replace(CURSORS, advanced.select(*C.CURSOR_KEY, "watermark_value", "updated_at", "updated_by_run_id", "notes"))
    return part


def ingest_into(spark: SparkSession, data_dir: str, root: str, pages: DataFrame | None = None,
                dag_id: str = "ingest_region", run_type: str = "scheduled", advance_cursors: bool = True,
                as_of: str = DEFAULT_ADVANCE_AS_OF) -> DataFrame:
    """Ingest landed pages into the tables under root and return the batch's run records.

    Versions, quarantine, run log, cursors and their history change together, so a
    cursor never covers data that is not stored."""
    pages = pages if pages is not None else read_pages(spark, data_dir)
    batch = batch_id_of(pages)
    tables = Tables(spark, root, data_dir, job=f"{dag_id}-{batch}")
    records = ingest_pages(tables, pages, _attempts(spark, data_dir), dag_id, run_type, batch)
    if advance_cursors:
        write_cursors(tables, stored(C.advance(tables.read(CURSORS), finished_windows(records), as_of), "cursors"), batch)
    tables.commit()
    return records


def incremental_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest all landed pages into the tables under root (a new folder by default) and
    return one run row per run."""
    rows = ingest_into(spark, data_dir, root or fresh_folder(spark, "ingest"))
    return rows.select("run_id", "status", "items_extracted", "raw_rows_inserted", "raw_rows_skipped_conflict",
                       "quarantine_rows", "requests_total", "http_429_count", "http_5xx_count", "parse_error_count")


def backfill_pages(pages: DataFrame, window_from: str, window_to: str, region: str | None = None) -> DataFrame:
    """Pages whose requested modifiedFrom and modifiedTo both fall in the window."""
    params = F.col("request_params")

    def ts(key):
        return F.try_to_timestamp(F.regexp_replace(params.getItem(key), r"[zZ]$", "+00:00"),
                                  F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))

    lo, hi = instant(window_from), instant(window_to)
    sel = pages.filter(ts("modifiedFrom").between(lo, hi) & ts("modifiedTo").between(lo, hi))
    if region is not None:
        sel = sel.filter(F.col("region_code") == region)
    return sel


def backfill_ingest(spark: SparkSession, data_dir: str, window_from: str = BACKFILL_FROM,
                    window_to: str = BACKFILL_TO, region: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Load a modification window as backfill runs; cursors are not touched."""
    pages = backfill_pages(read_pages(spark, data_dir), window_from, window_to, region)
    rows = ingest_into(spark, data_dir, root or fresh_folder(spark, "backfill"), pages, dag_id="ingest_backfill", run_type="backfill",
                       advance_cursors=False)
    return rows.select("run_id", "run_type", "items_extracted", "raw_rows_inserted", "raw_rows_skipped_conflict",
                       "quarantine_rows")


def backfill_dry_run(spark: SparkSession, data_dir: str, window_from: str = BACKFILL_FROM,
                     window_to: str = BACKFILL_TO, region: str | None = None) -> DataFrame:
    """Pages and items per region that a backfill window would load; writes nothing."""
    pages = backfill_pages(read_pages(spark, data_dir), window_from, window_to, region)
    page_counts = pages.groupBy("region_code").agg(F.count(F.lit(1)).alias("pages"))
    item_counts = P.unwrap_items(pages).groupBy("region_code").agg(F.count(F.lit(1)).alias("items"))
    return (page_counts.join(item_counts, "region_code", "left")
            .select("region_code", "pages", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))


# Reference SQL (DuckDB) of the per-item and per-run steps, over the same tables.

_SQL_OBJECT_PAGES = """p AS (SELECT page_uid, CASE WHEN json_valid(body) THEN body::JSON END AS j0 FROM api_pages),
o AS (SELECT page_uid, CASE WHEN j0 IS NOT NULL AND json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p)"""

PAGE_SCAN_SQL = "WITH " + _SQL_OBJECT_PAGES + """
SELECT page_uid, j IS NOT NULL AS body_is_object,
  coalesce(json_type(j, '$.meta') = 'OBJECT', false) AS meta_is_object,
  CASE WHEN json_type(j, '$.results.vacancies') = 'ARRAY'
       THEN CAST(json_array_length(j, '$.results.vacancies') AS INTEGER) END AS vacancies_len
FROM o"""

_SQL_ITEMS = _SQL_OBJECT_PAGES + """,
a AS (SELECT page_uid, json_extract(j, '$.results.vacancies') AS arr FROM o
      WHERE json_type(j, '$.results.vacancies') = 'ARRAY'),
e0 AS (SELECT page_uid, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM a),
e AS (SELECT page_uid, CAST(i AS INTEGER) AS item_pos, json_extract(arr, '$[' || i || ']') AS el FROM e0),
d AS (SELECT page_uid, item_pos,
        CASE WHEN json_type(el, '$.vacancy') = 'OBJECT' THEN json_extract(el, '$.vacancy') ELSE el END AS doc
      FROM e WHERE json_type(el) = 'OBJECT'),
u AS (SELECT page_uid, item_pos, json_extract_string(doc, '$.id') AS vacancy_id,
        json_extract_string(doc, '$.date_modify') AS date_modify,
        json_extract_string(doc, '$.region.region_code') AS region_code FROM d),
m AS (SELECT u.*, vacancy_id IS NULL OR regexp_full_match(vacancy_id, '\\s*') AS m_id,
        date_modify IS NULL OR regexp_full_match(date_modify, '\\s*') AS m_dm,
        region_code IS NULL OR regexp_full_match(region_code, '\\s*') AS m_rc FROM u)"""

UNWRAP_ITEMS_SQL = "WITH " + _SQL_ITEMS + """
SELECT page_uid, item_pos, vacancy_id, date_modify, region_code FROM u"""

VALIDATE_ITEMS_SQL = "WITH " + _SQL_ITEMS + """
SELECT page_uid, item_pos, CASE WHEN NOT m_id THEN vacancy_id END AS vacancy_id_raw,
  CASE WHEN m_id OR m_dm OR m_rc THEN 'MISSING_REQUIRED_FIELD' END AS error_type,
  CASE WHEN m_id OR m_dm OR m_rc THEN 'missing required fields: ' || concat_ws(', ',
       CASE WHEN m_id THEN 'id' END, CASE WHEN m_dm THEN 'date_modify' END,
       CASE WHEN m_rc THEN 'region.region_code' END) END AS error_reason
FROM m"""

RAW_APPEND_SQL = "WITH " + _SQL_ITEMS + """,
c AS (SELECT pg.source_system, m.vacancy_id, m.date_modify AS source_modified_at_raw, m.page_uid, m.item_pos,
        pg.fetched_at
      FROM m JOIN api_pages pg USING (page_uid) WHERE NOT (m_id OR m_dm OR m_rc)),
f AS (SELECT *, row_number() OVER (PARTITION BY source_system, vacancy_id, source_modified_at_raw
                                   ORDER BY fetched_at, page_uid, item_pos) AS rn FROM c)
SELECT source_system, vacancy_id, source_modified_at_raw, page_uid, item_pos FROM f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM vacancy_versions x WHERE x.source_system = f.source_system AND x.vacancy_id = f.vacancy_id
    AND x.source_modified_at_raw = f.source_modified_at_raw)"""

_SQL_FETCH = """att AS (
  SELECT *, max(attempt_no) OVER (PARTITION BY run_id, page_no) AS last_no,
    row_number() OVER (PARTITION BY run_id ORDER BY page_no DESC, attempt_no DESC) AS rk
  FROM http_attempts),
g AS (SELECT run_id, count(*) AS requests_total,
  count(*) FILTER (WHERE http_status < 400) AS requests_success,
  count(*) FILTER (WHERE http_status = 429) AS http_429_count,
  count(*) FILTER (WHERE http_status IN (500, 502, 503, 504)) AS http_5xx_count,
  count(*) FILTER (WHERE error_kind = 'timeout') AS timeout_count,
  count(*) FILTER (WHERE error_kind = 'connection') AS connection_error_count,
  count(*) FILTER (WHERE error_kind = 'parse') AS parse_error_count,
  count(*) FILTER (WHERE http_status >= 400 AND http_status NOT IN (429, 500, 502, 503, 504)) AS terminal_error_count,
  count(*) FILTER (WHERE (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504))
                   AND attempt_no < last_no) AS retry_count,
  count(*) FILTER (WHERE http_status < 400 AND error_kind IS NULL) AS pages_fetched,
  CAST(coalesce(sum(items_returned) FILTER (WHERE http_status < 400 AND error_kind IS NULL), 0) AS BIGINT)
    AS items_extracted,
  max(http_status) FILTER (WHERE rk = 1) AS last_status, max(items_returned) FILTER (WHERE rk = 1) AS last_items,
  bool_or(rk = 1 AND (http_status IS NULL OR http_status >= 400)) AS last_failed,
  min(started_at) AS started, max(started_at + to_milliseconds(coalesce(elapsed_ms, 0))) AS finished
  FROM att GROUP BY run_id),
fd AS (SELECT g.*,
  CASE WHEN last_status = 500 AND items_extracted > 0 THEN 'http_500_boundary_after_data'
       WHEN last_status < 400 AND last_items = 0 THEN 'empty_page'
       WHEN last_status < 400 AND last_items BETWEEN 1 AND 99 THEN 'short_page' END AS stop_reason
  FROM g)"""

FETCH_DIAGNOSTICS_SQL = "WITH " + _SQL_FETCH + """
SELECT run_id, requests_total, requests_success, http_429_count, http_5xx_count, timeout_count,
  connection_error_count, parse_error_count, terminal_error_count, retry_count, pages_fetched, items_extracted,
  stop_reason
FROM fd"""

# A sent time as an instant: exact layout, then offset or 'Z'.
_SQL_SOURCE_TIME = ("CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
                    "(Z|[+-][0-9]{{2}}:?[0-9]{{2}})') THEN try_strptime(replace({t}, 'Z', '+00:00'), "
                    "'%Y-%m-%dT%H:%M:%S%z') END")

PARSE_SOURCE_TIME_SQL = "WITH " + _SQL_ITEMS + """
SELECT page_uid, item_pos, date_modify, """ + _SQL_SOURCE_TIME.format(t="date_modify") + """ AS source_modified_at
FROM u WHERE date_modify IS NOT NULL"""

RAW_ENVELOPE_SQL = "WITH " + _SQL_ITEMS + """
SELECT m.page_uid, m.item_pos, pg.run_id, pg.fetched_at AS ingested_at, pg.source_system,
  '/api/v1/vacancies/region/' || pg.region_code AS endpoint, pg.http_status, m.vacancy_id,
  m.date_modify AS source_modified_at_raw, """ + _SQL_SOURCE_TIME.format(t="m.date_modify") + """ AS source_modified_at,
  m.region_code AS region_code_raw, pg.request_url
FROM m JOIN api_pages pg USING (page_uid) WHERE NOT (m_id OR m_dm OR m_rc)"""

QUARANTINE_APPEND_SQL = "WITH " + _SQL_ITEMS + """
SELECT m.page_uid, m.item_pos, pg.run_id, pg.source_system, pg.fetched_at AS ingested_at,
  'MISSING_REQUIRED_FIELD' AS error_type,
  'missing required fields: ' || concat_ws(', ', CASE WHEN m_id THEN 'id' END, CASE WHEN m_dm THEN 'date_modify' END,
                                           CASE WHEN m_rc THEN 'region.region_code' END) AS error_reason,
  CASE WHEN NOT m_id THEN m.vacancy_id END AS vacancy_id_raw
FROM m JOIN api_pages pg USING (page_uid) WHERE m_id OR m_dm OR m_rc"""

_SQL_BATCH = _SQL_ITEMS + """,
c AS (SELECT pg.run_id, pg.source_system, m.vacancy_id, m.date_modify AS smr, m.page_uid, m.item_pos, pg.fetched_at,
        (m_id OR m_dm OR m_rc) AS bad, """ + _SQL_SOURCE_TIME.format(t="m.date_modify") + """ AS smt
      FROM m JOIN api_pages pg USING (page_uid)),
f AS (SELECT *, row_number() OVER (PARTITION BY source_system, vacancy_id, smr
                                   ORDER BY fetched_at, page_uid, item_pos) AS rn FROM c WHERE NOT bad),
ins AS (SELECT * FROM f WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM vacancy_versions x WHERE x.source_system = f.source_system AND x.vacancy_id = f.vacancy_id
    AND x.source_modified_at_raw = f.smr)),
bw AS (SELECT run_id, count(*) AS items, count(*) FILTER (WHERE NOT bad) AS candidates,
         count(*) FILTER (WHERE bad) AS quarantined, max(smt) FILTER (WHERE NOT bad) AS max_source_modified_at
       FROM c GROUP BY run_id),
bi AS (SELECT run_id, count(*) AS inserted, max(fetched_at) AS max_ingested_at FROM ins GROUP BY run_id),
bm AS (SELECT bw.run_id, items, candidates, coalesce(inserted, 0) AS inserted,
         candidates - coalesce(inserted, 0) AS skipped, quarantined, max_source_modified_at, max_ingested_at
       FROM bw LEFT JOIN bi USING (run_id))"""

BATCH_WRITE_METRICS_SQL = "WITH " + _SQL_BATCH + """
SELECT run_id, items, candidates, inserted, skipped, quarantined, max_source_modified_at, max_ingested_at FROM bm"""

_SQL_RUN_FACTS = "WITH " + _SQL_BATCH + ", " + _SQL_FETCH + """,
runs AS (SELECT run_id FROM http_attempts UNION SELECT run_id FROM api_pages),
rf0 AS (SELECT runs.run_id,
    coalesce(requests_total, 0) AS requests_total, coalesce(http_429_count, 0) AS http_429_count,
    coalesce(http_5xx_count, 0) AS http_5xx_count, coalesce(timeout_count, 0) AS timeout_count,
    coalesce(connection_error_count, 0) AS connection_error_count, coalesce(parse_error_count, 0) AS parse_error_count,
    coalesce(terminal_error_count, 0) AS terminal_error_count, coalesce(items_extracted, 0) AS items_extracted,
    coalesce(inserted, 0) AS inserted, coalesce(skipped, 0) AS skipped, coalesce(quarantined, 0) AS quarantined,
    coalesce(stop_reason = 'http_500_boundary_after_data', false) AS boundary, coalesce(last_failed, false) AS last_failed,
    greatest(CAST(floor(epoch_us(finished - started) / 1000000) AS INTEGER), 0) AS duration_sec,
    max_source_modified_at, max_ingested_at
  FROM runs LEFT JOIN fd USING (run_id) LEFT JOIN bm USING (run_id)),
rf1 AS (SELECT *,
    terminal_error_count > 0 OR parse_error_count > 0 OR (last_failed AND NOT boundary) AS critical,
    http_429_count > 0 OR (CASE WHEN boundary THEN 0 ELSE http_5xx_count END) > 0 OR timeout_count > 0
      OR connection_error_count > 0 OR terminal_error_count > 0 OR parse_error_count > 0 AS errors,
    items_extracted > 0 OR inserted > 0 AS progress
  FROM rf0)"""

RUN_METRICS_SQL = _SQL_RUN_FACTS + """
SELECT run_id, requests_total, http_429_count, http_5xx_count, timeout_count, parse_error_count, items_extracted,
  inserted AS raw_rows_inserted, skipped AS raw_rows_skipped_conflict, quarantined AS quarantine_rows,
  boundary AS ended_by_boundary, duration_sec, max_source_modified_at, max_ingested_at
FROM rf1"""

INGEST_RUN_STATUS_SQL = _SQL_RUN_FACTS + """
SELECT run_id, CASE WHEN critical OR (errors AND NOT progress) THEN 'failed'
                    WHEN quarantined > 0 OR errors THEN 'partial' ELSE 'success' END AS status
FROM rf1"""

INGEST_ERROR_SUMMARY_SQL = _SQL_RUN_FACTS + """
SELECT run_id, NULLIF(left(concat_ws('; ',
    CASE WHEN critical THEN 'critical_error' END,
    CASE WHEN http_429_count > 0 THEN 'http_429=' || http_429_count END,
    CASE WHEN http_5xx_count > 0 THEN 'http_5xx=' || http_5xx_count END,
    CASE WHEN boundary THEN 'stop_reason=http_500_boundary_after_data' END,
    CASE WHEN timeout_count > 0 THEN 'timeouts=' || timeout_count END,
    CASE WHEN connection_error_count > 0 THEN 'connection_errors=' || connection_error_count END,
    CASE WHEN parse_error_count > 0 THEN 'parse_errors=' || parse_error_count END,
    CASE WHEN quarantined > 0 THEN 'quarantine_rows=' || quarantined END), 1000), '') AS error_summary
FROM rf1"""

_SQL_PARAM_TIME = "try_strptime(replace(request_params['{k}'], 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"

BACKFILL_DRY_RUN_SQL = "WITH " + _SQL_ITEMS + """,
sel AS (SELECT page_uid, region_code FROM api_pages
        WHERE """ + _SQL_PARAM_TIME.format(k="modifiedFrom") + """
                BETWEEN TIMESTAMPTZ '2026-02-19 00:00:00+00' AND TIMESTAMPTZ '2026-02-24 00:00:00+00'
          AND """ + _SQL_PARAM_TIME.format(k="modifiedTo") + """
                BETWEEN TIMESTAMPTZ '2026-02-19 00:00:00+00' AND TIMESTAMPTZ '2026-02-24 00:00:00+00'),
it AS (SELECT page_uid, count(*) AS n FROM u GROUP BY page_uid)
SELECT sel.region_code, count(*) AS pages, CAST(coalesce(sum(n), 0) AS BIGINT) AS items
FROM sel LEFT JOIN it USING (page_uid) GROUP BY sel.region_code"""

_SQL_NEW_RUNS = _SQL_RUN_FACTS + """,
nr AS (SELECT rf1.run_id,
    CASE WHEN rf1.critical OR (rf1.errors AND NOT rf1.progress) THEN 'failed'
         WHEN rf1.quarantined > 0 OR rf1.errors THEN 'partial' ELSE 'success' END AS status,
    CAST(coalesce(bm.items, 0) AS INTEGER) AS items_extracted, CAST(rf1.inserted AS INTEGER) AS raw_rows_inserted,
    CAST(rf1.skipped AS INTEGER) AS raw_rows_skipped_conflict, CAST(rf1.quarantined AS INTEGER) AS quarantine_rows,
    CAST(rf1.requests_total AS INTEGER) AS requests_total, CAST(rf1.http_429_count AS INTEGER) AS http_429_count,
    CAST(rf1.http_5xx_count AS INTEGER) AS http_5xx_count, CAST(rf1.parse_error_count AS INTEGER) AS parse_error_count,
    (SELECT min(fetched_at) FROM api_pages p WHERE p.run_id = rf1.run_id) AS created_at
  FROM rf1 LEFT JOIN bm USING (run_id) WHERE rf1.run_id IN (SELECT run_id FROM api_pages))"""

INCREMENTAL_INGEST_SQL = _SQL_NEW_RUNS + """
SELECT run_id, status, items_extracted, raw_rows_inserted, raw_rows_skipped_conflict, quarantine_rows,
  requests_total, http_429_count, http_5xx_count, parse_error_count FROM nr"""

RUN_LOG_UPSERT_SQL = _SQL_NEW_RUNS + """
SELECT run_id, dag_id, status, created_at, items_extracted, raw_rows_inserted, quarantine_rows FROM pipeline_runs
WHERE run_id NOT IN (SELECT run_id FROM nr)
UNION ALL
SELECT nr.run_id, 'ingest_region', nr.status, coalesce(pr.created_at, nr.created_at), nr.items_extracted,
  nr.raw_rows_inserted, nr.quarantine_rows
FROM nr LEFT JOIN pipeline_runs pr USING (run_id)"""

_SQL_BACKFILL_PAGES = """sel_pages AS (SELECT * FROM api_pages
  WHERE """ + _SQL_PARAM_TIME.format(k="modifiedFrom") + """
          BETWEEN TIMESTAMPTZ '2026-02-19 00:00:00+00' AND TIMESTAMPTZ '2026-02-24 00:00:00+00'
    AND """ + _SQL_PARAM_TIME.format(k="modifiedTo") + """
          BETWEEN TIMESTAMPTZ '2026-02-19 00:00:00+00' AND TIMESTAMPTZ '2026-02-24 00:00:00+00')"""

BACKFILL_INGEST_SQL = "WITH " + _SQL_BACKFILL_PAGES + ", " + (
    _SQL_BATCH.replace("FROM api_pages", "FROM sel_pages").replace("JOIN api_pages pg", "JOIN sel_pages pg")) + """,
rs AS (SELECT DISTINCT run_id FROM sel_pages)
SELECT rs.run_id, 'backfill' AS run_type, CAST(coalesce(items, 0) AS INTEGER) AS items_extracted,
  CAST(coalesce(inserted, 0) AS INTEGER) AS raw_rows_inserted, CAST(coalesce(skipped, 0) AS INTEGER) AS raw_rows_skipped_conflict,
  CAST(coalesce(quarantined, 0) AS INTEGER) AS quarantine_rows
FROM rs LEFT JOIN bm USING (run_id)"""
