"""Current-state jobs: load, counts, defaults, re-normalisation, dictionary
upsert, quality summary, rule checks and the write gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dims as D
from ..operators import state as S
from ..session import fresh_folder, stored
from ..sinks.tables import STATE, STATUS_MAP, Tables
from ..sources.tables import read_table
from .common import DEFAULT_AS_OF, SQL_CURRENCY, SQL_PARSE_SALARY, SQL_PAYLOAD_FIELDS, SQL_REGION


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "vacancy_versions"), read_table(spark, data_dir, "vacancy_state"),
            read_table(spark, data_dir, "status_map"))


LOADS = "vacancy_state_loads"


def _tables(spark: SparkSession, data_dir: str, root: str | None) -> Tables:
    return Tables(spark, root or fresh_folder(spark, "state"), data_dir)


def load_state(tables: Tables) -> dict:
    """Merge the latest version of every vacancy into the current-state table; write the table and the
    load's counts (processed, inserted, updated), and return these."""
    spark = tables.spark
    versions, state, status_map = _inputs(spark, tables)
    # Merged once; the table and the counts both read it.
    merged = stored(S.merged(S.merge_plan(state, S.candidates(versions, status_map))), "merged-state")
    tables.replace(STATE, merged.select(*S.TABLE_COLUMNS))
    counts = merged.agg(*S.plan_counts())
    tables.append(LOADS, counts, f"load-{tables.version}")
    return counts.first().asDict()


def stg_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the latest versions into the current-state table and return its main columns."""
    tables = _tables(spark, data_dir, root)
    load_state(tables)
    tables.commit()
    return tables.read(STATE).select(*S.STATE_COLUMNS)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """processed / inserted / updated of the load (one row)."""
    versions, state, status_map = _inputs(spark, data_dir)
    return S.merge_counts(state, S.candidates(versions, status_map))


def stg_fill_defaults(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fill the documented defaults into legacy rows, rewrite the table and return the columns that can have changed."""
    tables = _tables(spark, data_dir, root)
    tables.replace(STATE, S.fill_defaults(tables.read(STATE)))
    tables.commit()
    return tables.read(STATE).select(
        "vacancy_id", "source_system", "run_id", "source_modified_at", "last_raw_ingested_at",
        "stg_updated_at", "region_raw", "status_raw", "employer_key")


def stg_renormalize(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recompute status, salary and currency from the stored raw columns; rows that change are replaced, all others
    stay as stored. Returns every row with the recomputed values and whether it changed."""
    tables = _tables(spark, data_dir, root)
    found = stored(S.renormalize(tables.read(STATE), tables.read(STATUS_MAP)), "renormalized")
    # Unchanged rows hold their recomputed values already, so one read gives the whole table.
    if not found.filter("changed").isEmpty():
        tables.replace(STATE, found.select(*S.TABLE_COLUMNS))
    tables.commit()
    return found.select("vacancy_id", *S.RENORMALIZED, "changed")


# Dictionary overrides: (raw status as normalised, status, active flag).
STATUS_OVERRIDES = [
    ("на модерации", "UNKNOWN", None),
    ("снята", "INACTIVE", False),
    ("active", "ACTIVE", True),
]


def status_map_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the override rows to the status dictionary, write it and return it."""
    tables = _tables(spark, data_dir, root)
    overrides = spark.createDataFrame(STATUS_OVERRIDES, "status_raw_norm string, status_norm string, is_active boolean")
    tables.replace(STATUS_MAP, D.status_map_upsert(tables.read(STATUS_MAP), overrides))
    tables.commit()
    return tables.read(STATUS_MAP)


def stg_dq_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-row quality summary of the current-state table."""
    return S.dq_summary(read_table(spark, data_dir, "vacancy_state"), as_of)


def check_constraints(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations per current-state and run-log rule."""
    return S.check_constraints(read_table(spark, data_dir, "vacancy_state"),
                               read_table(spark, data_dir, "pipeline_runs"), as_of)


def gated_write(tables: Tables, state: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Make ``state`` the current-state table only when no rule is broken; return the broken
    rules (empty when written). The rule counts are seven rows."""
    spark = tables.spark
    rows = S.check_constraints(state, tables.read("pipeline_runs"), as_of).filter(F.col("violations") > 0).collect()
    if not rows:
        tables.replace(STATE, state)
        tables.commit()
    return spark.createDataFrame(rows, "rule string, violations bigint")


def stg_dq_gate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gate the write of the current-state table on the rules."""
    tables = _tables(spark, data_dir, root)
    return gated_write(tables, tables.read(STATE))


def state_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies whose current-state row is missing, outdated, ahead of the version log or without any version there."""
    return S.out_of_step(read_table(spark, data_dir, "vacancy_versions"), read_table(spark, data_dir, STATE))


def stg_stepwise_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after loading run by run in ingest order (computed in one pass)."""
    versions, state, status_map = _inputs(spark, data_dir)
    out = S.stepwise_result(state, S.candidates(versions, status_map, per_run=True))
    return out.select("vacancy_id", "run_id", "status_norm", "is_active", "salary_mid", "source_modified_at",
                      "last_raw_ingested_at")


# Reference SQL (DuckDB).
STATUS_MAP_UPSERT_SQL = """WITH o(status_raw_norm, status_norm, is_active) AS (
  VALUES ('на модерации', 'UNKNOWN', CAST(NULL AS BOOLEAN)), ('снята', 'INACTIVE', false), ('active', 'ACTIVE', true))
SELECT status_raw_norm, status_norm, is_active FROM status_map
WHERE status_raw_norm NOT IN (SELECT status_raw_norm FROM o)
UNION ALL SELECT * FROM o"""

STG_FILL_DEFAULTS_SQL = """SELECT vacancy_id, coalesce(source_system, 'jobs_portal') AS source_system,
  coalesce(run_id, 'legacy_bootstrap') AS run_id,
  coalesce(source_modified_at, loaded_at) AS source_modified_at,
  coalesce(last_raw_ingested_at, loaded_at) AS last_raw_ingested_at,
  coalesce(stg_updated_at, loaded_at) AS stg_updated_at,
  CASE WHEN region_raw IS NULL OR region_raw = '' THEN
    CASE WHEN region IS NULL OR region = '' THEN 'UNKNOWN' ELSE region END ELSE region_raw END AS region_raw,
  CASE WHEN status_raw IS NULL OR status_raw = '' THEN 'UNKNOWN' ELSE status_raw END AS status_raw,
  CASE WHEN employer_key IS NULL OR employer_key = '' THEN
    CASE WHEN employer IS NULL OR employer = '' THEN 'UNKNOWN_EMPLOYER:' || vacancy_id ELSE employer END
    ELSE employer_key END AS employer_key
FROM vacancy_state"""

STG_DQ_SUMMARY_SQL = """SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE vacancy_id IS NULL) AS null_vacancy_id_rows,
  count(*) FILTER (WHERE employer_key IS NULL OR trim(employer_key) = '') AS null_or_empty_employer_key_rows,
  count(*) FILTER (WHERE salary_from < 0) AS salary_from_negative_rows,
  count(*) FILTER (WHERE salary_to < 0) AS salary_to_negative_rows,
  count(*) FILTER (WHERE salary_from > salary_to) AS salary_range_invalid_rows,
  count(*) FILTER (WHERE source_modified_at IS NULL) AS source_modified_at_null_rows,
  count(*) FILTER (WHERE source_modified_at > TIMESTAMPTZ '2026-02-24 06:00:00+00') AS source_modified_at_future_rows,
  count(*) FILTER (WHERE status_norm NOT IN ('ACTIVE', 'INACTIVE', 'UNKNOWN')) AS status_norm_invalid_rows,
  TIMESTAMPTZ '2026-02-23 06:00:00+00' AS checked_at
FROM vacancy_state"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'stg_status_enum' AS rule, count(*) FILTER (WHERE status_norm NOT IN ('ACTIVE', 'INACTIVE', 'UNKNOWN')) AS violations FROM vacancy_state
UNION ALL SELECT 'stg_salary_from_nonneg', count(*) FILTER (WHERE salary_from < 0) FROM vacancy_state
UNION ALL SELECT 'stg_salary_to_nonneg', count(*) FILTER (WHERE salary_to < 0) FROM vacancy_state
UNION ALL SELECT 'stg_salary_range', count(*) FILTER (WHERE salary_from > salary_to) FROM vacancy_state
UNION ALL SELECT 'stg_not_future', count(*) FILTER (WHERE source_modified_at > TIMESTAMPTZ '2026-02-24 06:00:00+00') FROM vacancy_state
UNION ALL SELECT 'run_status_enum', count(*) FILTER (WHERE status NOT IN ('success', 'partial', 'failed', 'running')) FROM pipeline_runs
UNION ALL SELECT 'run_type_enum', count(*) FILTER (WHERE run_type NOT IN ('scheduled', 'manual', 'backfill')) FROM pipeline_runs"""

_STG_MERGE_CTE = "WITH " + SQL_PAYLOAD_FIELDS + """,
r AS (SELECT pf.*, row_number() OVER (PARTITION BY vacancy_id
        ORDER BY coalesce(source_modified_at, ingested_at) DESC, ingested_at DESC, id DESC) AS rn FROM pf),
c0 AS (SELECT r.*,
    """ + SQL_PARSE_SALARY.format(x="j_smin") + """ AS lo,
    """ + SQL_PARSE_SALARY.format(x="j_smax") + """ AS hi,
    trim(coalesce(region_code_raw, j_rcode, j_rname, 'UNKNOWN'), ' ') AS region_s,
    trim(coalesce(NULLIF(j_spec, ''), NULLIF(j_job, ''), ''), ' ') AS prof_s,
    upper(regexp_replace(coalesce(j_cur, j_curcode, ''), '[^\\p{L}\\p{Nd}]', '', 'g')) AS cur_s,
    lower(trim(CASE WHEN j_status IS NULL OR j_status = '' THEN 'UNKNOWN' ELSE j_status END, ' ')) AS skey
  FROM r WHERE rn = 1),
c AS (SELECT vacancy_id, run_id, coalesce(sm.status_norm, 'UNKNOWN') AS status_norm, sm.is_active,
    """ + SQL_REGION.format(s="region_s") + """ AS region_norm,
    CASE WHEN prof_s = '' THEN 'UNKNOWN' ELSE prof_s END AS profession_norm,
    coalesce(NULLIF(j_inn, ''), NULLIF(j_ccode, ''), NULLIF(j_cid, ''), 'UNKNOWN_EMPLOYER:' || vacancy_id) AS employer_key,
    """ + SQL_CURRENCY.format(c="cur_s") + """ AS currency,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN least(lo, hi) ELSE lo END AS salary_from,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN greatest(lo, hi) ELSE hi END AS salary_to,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN CAST(round((lo + hi) * 0.5, 2) AS DECIMAL(14,2))
         ELSE coalesce(lo, hi) END AS salary_mid,
    coalesce(source_modified_at, ingested_at) AS source_modified_at, ingested_at AS last_raw_ingested_at
  FROM c0 LEFT JOIN status_map sm ON sm.status_raw_norm = c0.skey),
j AS (SELECT e.vacancy_id AS e_id, c.vacancy_id AS c_id,
    e.vacancy_id IS NULL OR (c.vacancy_id IS NOT NULL AND coalesce(
      c.source_modified_at > e.source_modified_at
      OR (c.source_modified_at = e.source_modified_at AND c.last_raw_ingested_at > e.last_raw_ingested_at)
      OR (c.source_modified_at = e.source_modified_at AND c.last_raw_ingested_at = e.last_raw_ingested_at
          AND c.run_id > e.run_id), false)) AS take,
    e.vacancy_id IS NULL AS ins,
    c.vacancy_id AS cv, c.run_id AS cr, c.status_norm AS cs, c.is_active AS ca, c.region_norm AS crn,
    c.profession_norm AS cp, c.employer_key AS ce, c.currency AS cc, c.salary_from AS cf, c.salary_to AS ct,
    c.salary_mid AS cm, c.source_modified_at AS csm, c.last_raw_ingested_at AS cl,
    e.vacancy_id AS ev, e.run_id AS er, e.status_norm AS es, e.is_active AS ea, e.region_norm AS ern,
    e.profession_norm AS ep, e.employer_key AS ee, e.currency AS ec, e.salary_from AS ef, e.salary_to AS et,
    e.salary_mid AS em, e.source_modified_at AS esm, e.last_raw_ingested_at AS el
  FROM vacancy_state e FULL OUTER JOIN c ON e.vacancy_id = c.vacancy_id)"""

STG_LOAD_SQL = _STG_MERGE_CTE + """
SELECT CASE WHEN take THEN cv ELSE ev END AS vacancy_id, CASE WHEN take THEN cr ELSE er END AS run_id,
  CASE WHEN take THEN cs ELSE es END AS status_norm, CASE WHEN take THEN ca ELSE ea END AS is_active,
  CASE WHEN take THEN crn ELSE ern END AS region_norm, CASE WHEN take THEN cp ELSE ep END AS profession_norm,
  CASE WHEN take THEN ce ELSE ee END AS employer_key, CASE WHEN take THEN cc ELSE ec END AS currency,
  CASE WHEN take THEN cf ELSE ef END AS salary_from, CASE WHEN take THEN ct ELSE et END AS salary_to,
  CASE WHEN take THEN cm ELSE em END AS salary_mid, CASE WHEN take THEN csm ELSE esm END AS source_modified_at,
  CASE WHEN take THEN cl ELSE el END AS last_raw_ingested_at
FROM j"""

UPSERT_COUNTS_SQL = _STG_MERGE_CTE + """
SELECT count(c_id) AS processed, count(*) FILTER (WHERE c_id IS NOT NULL AND ins) AS inserted,
  count(*) FILTER (WHERE c_id IS NOT NULL AND take AND NOT ins) AS updated
FROM j"""

STG_RENORMALIZE_SQL = """WITH s AS (
  SELECT v.*,
    CASE WHEN json_valid(salary_raw) THEN json_extract_string(salary_raw, '$.salary_min') END AS smin,
    CASE WHEN json_valid(salary_raw) THEN json_extract_string(salary_raw, '$.salary_max') END AS smax,
    CASE WHEN json_valid(salary_raw) THEN json_extract_string(salary_raw, '$.currency') END AS cur
  FROM vacancy_state v),
b AS (SELECT s.*, """ + SQL_PARSE_SALARY.format(x="smin") + """ AS lo, """ + SQL_PARSE_SALARY.format(x="smax") + """ AS hi,
    upper(regexp_replace(coalesce(cur, ''), '[^\\p{L}\\p{Nd}]', '', 'g')) AS cur_s,
    trim(coalesce(region_raw, ''), ' ') AS region_s, trim(coalesce(profession_raw, ''), ' ') AS prof_s
  FROM s),
n AS (SELECT b.vacancy_id, coalesce(sm.status_norm, 'UNKNOWN') AS n_status, sm.is_active AS n_active,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN least(lo, hi) ELSE lo END AS n_from,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN greatest(lo, hi) ELSE hi END AS n_to,
    CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN CAST(round((lo + hi) * 0.5, 2) AS DECIMAL(14,2))
         ELSE coalesce(lo, hi) END AS n_mid,
    """ + SQL_CURRENCY.format(c="cur_s") + """ AS n_cur,
    CASE WHEN b.region_norm <> '' THEN b.region_norm ELSE """ + SQL_REGION.format(s="region_s") + """ END AS n_region,
    CASE WHEN b.profession_norm <> '' THEN b.profession_norm WHEN prof_s = '' THEN 'UNKNOWN' ELSE prof_s END AS n_prof,
    b.status_norm, b.is_active, b.salary_from, b.salary_to, b.salary_mid, b.currency, b.region_norm, b.profession_norm
  FROM b LEFT JOIN status_map sm
    ON sm.status_raw_norm = lower(trim(coalesce(NULLIF(b.status_raw, ''), 'unknown'), ' ')))
SELECT vacancy_id, n_status AS status_norm, n_active AS is_active, n_from AS salary_from, n_to AS salary_to,
  n_mid AS salary_mid, n_cur AS currency, n_region AS region_norm, n_prof AS profession_norm,
  n_status IS DISTINCT FROM status_norm OR n_active IS DISTINCT FROM is_active
    OR n_from IS DISTINCT FROM salary_from OR n_to IS DISTINCT FROM salary_to OR n_mid IS DISTINCT FROM salary_mid
    OR n_cur IS DISTINCT FROM currency OR n_region IS DISTINCT FROM region_norm
    OR n_prof IS DISTINCT FROM profession_norm AS changed
FROM n"""

STG_DQ_GATE_SQL = "WITH x AS (" + CHECK_CONSTRAINTS_SQL + ")\nSELECT rule, violations FROM x WHERE violations > 0"

# Run by run ends where one full load ends whenever ingest times differ.
STG_STEPWISE_LOAD_SQL = "WITH full_load AS (" + STG_LOAD_SQL + """)
SELECT vacancy_id, run_id, status_norm, is_active, salary_mid, source_modified_at, last_raw_ingested_at FROM full_load"""
