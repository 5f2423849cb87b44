"""The current-state table (one row per vacancy): load from the version log with
a strictly-newer merge, legacy defaults, re-normalisation after a rule change,
quality summary and write-gate rules.

The load picks each vacancy's latest version with a grouped ``max_by`` rather
than a window, so partial aggregation collapses a vacancy's versions map-side
before the shuffle and one vacancy with very many versions cannot overload a
task. The merge is a single full outer join on vacancy_id (unique on both
sides).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import normalize as N
from ..functions import salary as S
from ..functions.timecols import event_ts, instant
from ..session import stored
from .dims import status_lookup
from .versions import stg_normalize

STATE_COLUMNS = ["vacancy_id", "run_id", "status_norm", "is_active", "region_norm", "profession_norm",
                 "employer_key", "currency", "salary_from", "salary_to", "salary_mid", "source_modified_at",
                 "last_raw_ingested_at"]

# Every column of the stored table, in order.
TABLE_COLUMNS = ["vacancy_id", "region", "source_system", "run_id", "region_raw", "status_raw", "employer_key",
                 "status_norm", "currency", "region_norm", "profession_norm", "employer", "title", "salary_raw",
                 "profession_raw", "published_at", "loaded_at", "source_modified_at", "last_raw_ingested_at",
                 "stg_updated_at", "is_active", "salary_from", "salary_to", "salary_mid"]

STATUS_ENUM = ("ACTIVE", "INACTIVE", "UNKNOWN")
RUN_STATUS_ENUM = ("success", "partial", "failed", "running")
RUN_TYPE_ENUM = ("scheduled", "manual", "backfill")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the greatest (event time, ingested_at, id) per key."""
    order = F.struct(event_ts("source_modified_at", "ingested_at").alias("e"), F.col("ingested_at"), F.col("id"))
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r"))
              .select(*keys, "_r.*"))


def candidates(versions: DataFrame, status_map: DataFrame, per_run: bool = False) -> DataFrame:
    """Normalised load candidates: the latest version of each vacancy (or of each
    vacancy within each run). Only the chosen rows are parsed."""
    keys = ["vacancy_id", "run_id"] if per_run else ["vacancy_id"]
    chosen = latest_per_key(versions, keys)
    c = stg_normalize(chosen, status_map)
    return c.select(
        "vacancy_id", F.col("region_norm").alias("region"), "source_system", "run_id", "region_raw", "status_raw",
        "employer_key", "status_norm", "currency", "region_norm", "profession_norm", "employer", "title",
        "salary_raw", "profession_raw", F.lit(None).cast("date").alias("published_at"),
        F.col("ingested_at").alias("loaded_at"), "source_modified_at",
        F.col("ingested_at").alias("last_raw_ingested_at"), F.col("ingested_at").alias("stg_updated_at"),
        "is_active", "salary_from", "salary_to", "salary_mid")


def strictly_newer(c: str = "c", e: str = "e") -> Column:
    """(source_modified_at, last_raw_ingested_at, run_id) of ``c`` strictly
    greater than that of ``e``, compared left to right. A comparison that meets
    a NULL fails, so it never makes a row newer."""
    def col(side, name):
        return F.col(f"{side}.{name}")

    smt, lri, run = "source_modified_at", "last_raw_ingested_at", "run_id"
    cond = ((col(c, smt) > col(e, smt))
            | ((col(c, smt) == col(e, smt)) & (col(c, lri) > col(e, lri)))
            | ((col(c, smt) == col(e, smt)) & (col(c, lri) == col(e, lri)) & (col(c, run) > col(e, run))))
    return F.coalesce(cond, F.lit(False))


def merge_plan(existing: DataFrame, cands: DataFrame) -> DataFrame:
    """Full outer join of the table and the candidates with the merge decision:
    ``_action`` is 'insert', 'update', or NULL (the stored row stays)."""
    e = existing.select(*TABLE_COLUMNS).alias("e")
    c = cands.select(*TABLE_COLUMNS).alias("c")
    j = e.join(c, F.col("e.vacancy_id") == F.col("c.vacancy_id"), "full_outer")
    action = (F.when(F.col("e.vacancy_id").isNull(), F.lit("insert"))
               .when(F.col("c.vacancy_id").isNotNull() & strictly_newer(), F.lit("update")))
    return j.withColumn("_action", action).withColumn("_has_cand", F.col("c.vacancy_id").isNotNull())


def merged(plan: DataFrame) -> DataFrame:
    """The table after a planned merge: inserted and replaced rows from the candidate, all other rows as stored.
    The decisions (_action, _has_cand) stay beside the table's columns."""
    take_c = F.col("_action").isNotNull()
    return plan.select(*[F.when(take_c, F.col(f"c.{n}")).otherwise(F.col(f"e.{n}")).alias(n) for n in TABLE_COLUMNS],
                       "_action", "_has_cand")


def merge(existing: DataFrame, cands: DataFrame) -> DataFrame:
    """The table after the merge."""
    return merged(merge_plan(existing, cands)).select(*TABLE_COLUMNS)


def plan_counts() -> list[Column]:
    """processed, inserted and updated of a planned merge, as aggregates over its rows."""
    return [F.count_if(F.col("_has_cand")).cast("bigint").alias("processed"),
            F.count_if(F.col("_action") == "insert").cast("bigint").alias("inserted"),
            F.count_if(F.col("_action") == "update").cast("bigint").alias("updated")]


def merge_counts(existing: DataFrame, cands: DataFrame) -> DataFrame:
    """processed, inserted and updated of one merge (one aggregate row)."""
    return merge_plan(existing, cands).agg(*plan_counts())


def stepwise_result(existing: DataFrame, per_run_cands: DataFrame) -> DataFrame:
    """The table after applying the load run by run in ingest order, in one pass.

    Applying "replace when strictly newer" step by step ends, for each vacancy,
    at the newest of the stored row and every per-run candidate that is strictly
    newer than the stored row (run ids differ, so the order is strict); when no
    candidate qualifies the stored row stays. The per-run candidates are reduced
    to that winner with a grouped max_by, then merged like a single load."""
    e = existing.select(*TABLE_COLUMNS).alias("e")
    c = per_run_cands.select(*TABLE_COLUMNS).alias("c")
    j = c.join(e, F.col("c.vacancy_id") == F.col("e.vacancy_id"), "left")
    qualifying = j.filter(F.col("e.vacancy_id").isNull() | strictly_newer()).select("c.*")
    order = F.struct("source_modified_at", "last_raw_ingested_at", "run_id")
    rest = [n for n in TABLE_COLUMNS if n != "vacancy_id"]
    winners = (qualifying.groupBy("vacancy_id").agg(F.max_by(F.struct(*rest), order).alias("_w"))
               .select("vacancy_id", "_w.*"))
    return merge(existing, winners)


def fill_defaults(state: DataFrame) -> DataFrame:
    """Documented defaults for missing columns of legacy rows (exact emptiness:
    a value of spaces is kept)."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return state.select(
        *[c for c in state.columns if c not in ("source_system", "run_id", "source_modified_at",
                                                 "last_raw_ingested_at", "stg_updated_at", "region_raw",
                                                 "status_raw", "employer_key")],
        F.coalesce("source_system", F.lit("jobs_portal")).alias("source_system"),
        F.coalesce("run_id", F.lit("legacy_bootstrap")).alias("run_id"),
        F.coalesce("source_modified_at", "loaded_at").alias("source_modified_at"),
        F.coalesce("last_raw_ingested_at", "loaded_at").alias("last_raw_ingested_at"),
        F.coalesce("stg_updated_at", "loaded_at").alias("stg_updated_at"),
        F.when(blank("region_raw"), F.when(~blank("region"), F.col("region")).otherwise(F.lit(N.UNKNOWN)))
         .otherwise(F.col("region_raw")).alias("region_raw"),
        F.when(blank("status_raw"), F.lit(N.UNKNOWN)).otherwise(F.col("status_raw")).alias("status_raw"),
        F.when(blank("employer_key"),
               F.when(~blank("employer"), F.col("employer"))
                .otherwise(F.concat(F.lit(N.UNKNOWN_EMPLOYER_PREFIX), F.col("vacancy_id"))))
         .otherwise(F.col("employer_key")).alias("employer_key"))


RENORMALIZED = ["status_norm", "is_active", "salary_from", "salary_to", "salary_mid", "currency",
                "region_norm", "profession_norm"]


def renormalize(state: DataFrame, status_map: DataFrame) -> DataFrame:
    """Recompute status, salary, currency (and empty region / profession) from the
    stored raw columns; ``changed`` marks rows whose values differ."""
    raw = F.from_json(F.col("salary_raw"), "salary_min string, salary_max string, currency string")
    s = (state.withColumn("_raw", raw)
              .withColumn("_status", F.when(F.col("status_raw") != "", F.col("status_raw"))))
    s = status_lookup(s, status_map, status_col="_status", out_norm="_status_norm", out_active="_is_active")
    lo, hi = S.parse_salary(F.col("_raw.salary_min")), S.parse_salary(F.col("_raw.salary_max"))
    s_from, s_to, s_mid = S.salary_bounds(lo, hi)
    prof = F.trim(F.coalesce(F.col("profession_raw"), F.lit("")))
    new = {
        "status_norm": F.col("_status_norm"), "is_active": F.col("_is_active"),
        "salary_from": s_from, "salary_to": s_to, "salary_mid": s_mid,
        "currency": N.normalize_currency(F.col("_raw.currency")),
        "region_norm": F.when(F.col("region_norm") != "", F.col("region_norm"))
                        .otherwise(N.normalize_region_text(F.col("region_raw"))),
        "profession_norm": F.when(F.col("profession_norm") != "", F.col("profession_norm"))
                            .otherwise(F.when(prof != "", prof).otherwise(F.lit(N.UNKNOWN))),
    }
    out = s
    for name, expr in new.items():
        out = out.withColumn(f"_new_{name}", expr)
    changed = F.lit(False)
    for name in new:
        changed = changed | ~F.col(f"_new_{name}").eqNullSafe(F.col(name))
    out = out.withColumn("changed", changed)
    for name in new:
        out = out.withColumn(name, F.col(f"_new_{name}"))
    return out.drop(*[f"_new_{n}" for n in new], "_raw", "_status", "_status_norm", "_is_active")


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def dq_summary(state: DataFrame, as_of: str) -> DataFrame:
    """One-row quality summary of the table."""
    limit = F.timestamp_add("DAY", F.lit(1), instant(as_of))
    return state.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        _n(F.col("vacancy_id").isNull()).alias("null_vacancy_id_rows"),
        _n(F.col("employer_key").isNull() | (F.trim(F.col("employer_key")) == "")).alias("null_or_empty_employer_key_rows"),
        _n(F.col("salary_from") < 0).alias("salary_from_negative_rows"),
        _n(F.col("salary_to") < 0).alias("salary_to_negative_rows"),
        _n(F.col("salary_from") > F.col("salary_to")).alias("salary_range_invalid_rows"),
        _n(F.col("source_modified_at").isNull()).alias("source_modified_at_null_rows"),
        _n(F.col("source_modified_at") > limit).alias("source_modified_at_future_rows"),
        _n(~F.col("status_norm").isin(*STATUS_ENUM)).alias("status_norm_invalid_rows"),
    ).withColumn("checked_at", instant(as_of))


STATE_RULES = ["stg_status_enum", "stg_salary_from_nonneg", "stg_salary_to_nonneg", "stg_salary_range",
               "stg_not_future"]
RUN_RULES = ["run_status_enum", "run_type_enum"]


def check_constraints(state: DataFrame, runs: DataFrame, as_of: str) -> DataFrame:
    """Violations per rule (a NULL operand passes); all seven rules, one row each.
    Two one-row aggregates are unpivoted into (rule, violations)."""
    limit = F.timestamp_add("DAY", F.lit(1), instant(as_of))
    s = state.agg(
        _n(~F.col("status_norm").isin(*STATUS_ENUM)).alias("stg_status_enum"),
        _n(F.col("salary_from") < 0).alias("stg_salary_from_nonneg"),
        _n(F.col("salary_to") < 0).alias("stg_salary_to_nonneg"),
        _n(F.col("salary_from") > F.col("salary_to")).alias("stg_salary_range"),
        _n(F.col("source_modified_at") > limit).alias("stg_not_future"))
    r = runs.agg(_n(~F.col("status").isin(*RUN_STATUS_ENUM)).alias("run_status_enum"),
                 _n(~F.col("run_type").isin(*RUN_TYPE_ENUM)).alias("run_type_enum"))
    return (s.unpivot([], STATE_RULES, "rule", "violations")
             .unionByName(r.unpivot([], RUN_RULES, "rule", "violations")))


# Ranges of vacancy ids that are compared as a whole first.
SYNC_RANGES = 4_096


def out_of_step(versions: DataFrame, state: DataFrame, ranges: int = SYNC_RANGES) -> DataFrame:
    """Vacancies whose current-state row and latest version differ in time (whole seconds), or that one side lacks:
    vacancy_id, issue, log_event_ts, state_event_ts.

    Both sides are digested per range of ids. Only rows of ranges whose digests differ are joined, so a comparison
    after a clean load costs little more than reading the two time columns."""
    key = F.pmod(F.xxhash64("vacancy_id"), F.lit(ranges)).cast("int").alias("range")
    log = stored(versions.groupBy("vacancy_id").agg(F.max(event_ts("source_modified_at", "ingested_at")).alias("ts")).select("vacancy_id", "ts", key), "latest-times")
    held = state.select("vacancy_id", F.col("source_modified_at").alias("ts"), key)
    differing = F.broadcast(stored(differing_ranges(log, held), "differing-ranges"))
    log, held = (side.join(differing, "range", "left_semi").select("vacancy_id", F.col("ts").alias(name), F.lit(True).alias(f"in_{name}"))
                 for side, name in ((log, "log_event_ts"), (held, "state_event_ts")))
    second = {name: F.date_trunc("second", name) for name in ("log_event_ts", "state_event_ts")}
    issue = (F.when(F.col("in_state_event_ts").isNull(), "missing").when(F.col("in_log_event_ts").isNull(), "orphan")
             .when(F.col("state_event_ts").isNull() | (second["log_event_ts"] > second["state_event_ts"]), "stale")
             .when(second["state_event_ts"] > second["log_event_ts"], "ahead"))
    return log.join(held, "vacancy_id", "full_outer").withColumn("issue", issue).where("issue is not null").select(
        "vacancy_id", "issue", "log_event_ts", "state_event_ts")


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """Ranges (column range) in which two tables differ in vacancy_id or ts, seen by the number of rows and a digest."""
    def digests(side: DataFrame) -> DataFrame:
        row = F.xxhash64("vacancy_id", F.coalesce(F.date_trunc("second", "ts").cast("string"), F.lit("none")))
        return side.groupBy("range").agg(F.struct(F.count("*"), F.bit_xor(row)).alias("digest"))
    joined = digests(one).join(digests(other).withColumnRenamed("digest", "other"), "range", "full_outer")
    return joined.where(~F.col("digest").eqNullSafe(F.col("other"))).select("range")
