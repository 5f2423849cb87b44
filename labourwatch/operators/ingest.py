"""Ingest of landed items: validation, version-log rows, idempotent append,
quarantine and per-run write metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import parse_source_time
from ..session import ensure_checkpoint_dir
from ..sources.pages import ENDPOINT_PREFIX, payload_sha256
from .dims import broadcast_if_bounded

VERSION_KEY = ["source_system", "vacancy_id", "source_modified_at_raw"]
ARRIVAL_ORDER = ["fetched_at", "page_uid", "item_pos"]

LOG_COLUMNS = ["id", "run_id", "ingested_at", "source_system", "endpoint", "request_params", "http_status",
               "payload", "vacancy_id", "source_modified_at_raw", "source_modified_at", "region_code_raw",
               "response_meta", "request_url", "payload_sha256"]


def _missing(c) -> F.Column:
    return c.isNull() | c.rlike(r"^\s*$")


def validate_items(items: DataFrame) -> DataFrame:
    """Add error_type / error_reason (NULL for valid items) and vacancy_id_raw.
    Missing means NULL or only white space; the reason lists the missing fields
    in the order id, date_modify, region.region_code."""
    m_id, m_dm, m_rc = _missing(F.col("vacancy_id")), _missing(F.col("date_modify")), _missing(F.col("region_code_item"))
    names = F.array_compact(F.array(F.when(m_id, F.lit("id")), F.when(m_dm, F.lit("date_modify")),
                                    F.when(m_rc, F.lit("region.region_code"))))
    bad = m_id | m_dm | m_rc
    return (items.withColumn("error_type", F.when(bad, F.lit("MISSING_REQUIRED_FIELD")))
                 .withColumn("error_reason", F.when(bad, F.concat(F.lit("missing required fields: "),
                                                                  F.array_join(names, ", "))))
                 .withColumn("vacancy_id_raw", F.when(~m_id, F.col("vacancy_id"))))


def raw_envelope(valid: DataFrame) -> DataFrame:
    """Version-log rows of valid items with lineage and the parsed source time."""
    return valid.select(
        "page_uid", "item_pos", "run_id", F.col("fetched_at").alias("ingested_at"), "fetched_at",
        "source_system", F.concat(F.lit(ENDPOINT_PREFIX), F.col("region_code")).alias("endpoint"),
        F.to_json(F.col("request_params")).alias("request_params"), "http_status", "payload", "vacancy_id",
        F.col("date_modify").alias("source_modified_at_raw"),
        parse_source_time(F.col("date_modify")).alias("source_modified_at"),
        F.col("region_code_item").alias("region_code_raw"), "response_meta", "request_url",
        payload_sha256(F.col("payload")).alias("payload_sha256"))


def day_ranges(days: list[int], most: int = 64) -> list[tuple[int, int]]:
    """Ranges that hold all the days (as numbers): neighbours share one, and beyond `most` the closest ones are joined."""
    days = sorted(days)
    gaps = sorted((k for k in range(1, len(days)) if days[k] > days[k - 1] + 1), key=lambda k: days[k - 1] - days[k])
    starts = [0, *sorted(gaps[:most - 1])]
    return [(days[k], days[end - 1]) for k, end in zip(starts, [*starts[1:], len(days)])] if days else []


def same_days(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of the log that could have the modification text of a key: those of its day, and those without a parsed time.

    Equal texts have equal times. The condition reaches the Parquet scan, so files and row groups of other days are
    skipped, however far apart the days of the keys are."""
    day = F.floor(F.unix_seconds("source_modified_at") / 86400)
    # One number per calendar day.
    found = keys.where(F.col("source_modified_at").isNotNull()).select(day.alias("day")).distinct().collect()
    scope = F.col("source_modified_at").isNull()
    for first, last in day_ranges([row["day"] for row in found]):
        scope |= ((F.col("source_modified_at") >= F.timestamp_seconds(F.lit(first * 86400)))
                  & (F.col("source_modified_at") < F.timestamp_seconds(F.lit((last + 1) * 86400))))
    return log.where(scope)


def existing_keys(log: DataFrame, candidates: DataFrame, max_broadcast_keys: int = 2_000_000) -> DataFrame:
    """Version keys of the log that the candidates could collide with.

    When the candidate key set is proven small it is broadcast and the log is
    filtered map-side (a broadcast semi-join: the log is scanned once and never
    shuffled). Otherwise the plain shuffle join is left to the planner. Only the
    key columns of the log are read, and only for the candidates' days."""
    # The candidate keys are read three times (days, size check, join):
    # checkpoint them once so the landed pages are parsed only once.
    ensure_checkpoint_dir(candidates.sparkSession)
    keys = candidates.select(*VERSION_KEY, "source_modified_at").distinct().checkpoint()
    small = broadcast_if_bounded(keys.select(*VERSION_KEY), max_broadcast_keys)
    return same_days(log, keys).select(*VERSION_KEY).join(small, VERSION_KEY, "left_semi").distinct()


def first_arrivals(envelope: DataFrame) -> DataFrame:
    """The first candidate of each version key by (fetched_at, page_uid, item_pos).

    A grouped min_by rather than a window: a key landed many times (replayed
    pages) is collapsed map-side by partial aggregation before the shuffle."""
    rest = [c for c in envelope.columns if c not in VERSION_KEY]
    return (envelope.groupBy(*VERSION_KEY)
                    .agg(F.min_by(F.struct(*rest), F.struct(*ARRIVAL_ORDER)).alias("_first"))
                    .select(*VERSION_KEY, "_first.*"))


def raw_append_rows(envelope: DataFrame, log: DataFrame) -> DataFrame:
    """Candidates to append: first arrival of its key and key absent from the log."""
    firsts = first_arrivals(envelope)
    return firsts.join(existing_keys(log, firsts), VERSION_KEY, "left_anti")


def with_arrival_ids(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Add ids above all of the log that grow in order of arrival (with gaps between partitions)."""
    last = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last")).first()["last"]
    ordered = rows.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    return ordered.withColumn("id", F.lit(last + 1) + F.monotonically_increasing_id())


def quarantine_rows(rejects: DataFrame) -> DataFrame:
    """Rejected items with context; nothing is deduplicated."""
    return rejects.select(
        "page_uid", "item_pos", "run_id", "source_system", F.col("fetched_at").alias("ingested_at"),
        "error_type", "error_reason", "vacancy_id_raw",
        F.concat(F.lit(ENDPOINT_PREFIX), F.col("region_code")).alias("endpoint"),
        F.to_json(F.col("request_params")).alias("request_params"), "http_status", "payload")


def batch_write_metrics(validated: DataFrame, appended: DataFrame) -> DataFrame:
    """Per run with items: items, candidates, inserted, skipped, quarantined and
    the greatest source time (all candidates) and ingest time (inserted rows)."""
    per_item = validated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("error_type").isNull()).alias("candidates"),
        F.count_if(F.col("error_type").isNotNull()).alias("quarantined"),
        F.max(F.when(F.col("error_type").isNull(), parse_source_time(F.col("date_modify")))).alias("max_source_modified_at"))
    ins = appended.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"),
                                         F.max("ingested_at").alias("max_ingested_at"))
    out = per_item.join(ins, "run_id", "left")
    return out.select("run_id", "items", "candidates",
                      F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                      (F.col("candidates") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("skipped"),
                      "quarantined", "max_source_modified_at", "max_ingested_at")
