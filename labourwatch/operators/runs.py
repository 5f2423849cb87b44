"""Ingest run accounting: fetch counters from the attempt log, combined run
metrics, the run status label, the error summary and the run-log merge.

Every step is one grouped aggregation per run (partial aggregation happens
map-side) or a join on run_id; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import whole_seconds_between

BOUNDARY = "http_500_boundary_after_data"
# Statuses that count as retryable failures (rate limit and server errors).
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
SERVER_ERROR_STATUSES = (500, 502, 503, 504)
# A page shorter than this (but not empty) means the source had no more data.
PAGE_SIZE = 100


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def fetch_diagnostics(attempts: DataFrame) -> DataFrame:
    """Per run: request counters, retries, fetched pages and items, stop reason.

    The stop reason comes from the run's last attempt by (page_no, attempt_no),
    taken with max_by inside the same aggregation (no window, no second pass).
    The last attempt of each page is marked first with one grouped max."""
    st, kind = F.col("http_status"), F.col("error_kind")
    last_per_page = attempts.groupBy("run_id", "page_no").agg(F.max("attempt_no").alias("_last_no"))
    a = attempts.join(last_per_page, ["run_id", "page_no"], "left")
    retryable = st.isNull() | st.isin(*RETRYABLE_STATUSES)
    ok = st < 400
    fetched = ok & kind.isNull()
    agg = a.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests_total"),
        _n(ok).alias("requests_success"),
        _n(st == 429).alias("http_429_count"),
        _n(st.isin(*SERVER_ERROR_STATUSES)).alias("http_5xx_count"),
        _n(kind == "timeout").alias("timeout_count"),
        _n(kind == "connection").alias("connection_error_count"),
        _n(kind == "parse").alias("parse_error_count"),
        _n((st >= 400) & ~st.isin(*RETRYABLE_STATUSES)).alias("terminal_error_count"),
        _n(retryable & (F.col("attempt_no") < F.col("_last_no"))).alias("retry_count"),
        _n(fetched).alias("pages_fetched"),
        F.coalesce(F.sum(F.when(fetched, F.col("items_returned"))), F.lit(0)).cast("bigint").alias("items_extracted"),
        F.max_by(F.struct(st.alias("status"), F.col("items_returned").alias("items")),
                 F.struct("page_no", "attempt_no")).alias("_last"),
        F.min("started_at").alias("started_at"),
        F.max(F.col("started_at") + F.make_dt_interval(
            secs=F.coalesce(F.col("elapsed_ms"), F.lit(0)).cast("decimal(18,6)") / 1000)).alias("finished_at"))
    last_status, last_items = F.col("_last.status"), F.col("_last.items")
    stop = (F.when((last_status == 500) & (F.col("items_extracted") > 0), F.lit(BOUNDARY))
             .when((last_status < 400) & (last_items == 0), F.lit("empty_page"))
             .when((last_status < 400) & last_items.between(1, PAGE_SIZE - 1), F.lit("short_page")))
    last_failed = last_status.isNull() | (last_status >= 400)
    return (agg.withColumn("stop_reason", stop)
               .withColumn("last_attempt_failed", last_failed)
               .drop("_last"))


FETCH_COLUMNS = ["run_id", "requests_total", "requests_success", "http_429_count", "http_5xx_count",
                 "timeout_count", "connection_error_count", "parse_error_count", "terminal_error_count",
                 "retry_count", "pages_fetched", "items_extracted", "stop_reason"]

_COUNTERS = ["requests_total", "requests_success", "http_429_count", "http_5xx_count", "timeout_count",
             "connection_error_count", "parse_error_count", "terminal_error_count", "retry_count",
             "pages_fetched", "items_extracted"]


def run_facts(run_ids: DataFrame, diagnostics: DataFrame, batch: DataFrame) -> DataFrame:
    """Everything known about each run: fetch counters (0 without attempts),
    batch counters (0 without items), timing and the status inputs."""
    out = run_ids.join(diagnostics, "run_id", "left").join(batch, "run_id", "left")
    for c in _COUNTERS + ["items", "candidates", "inserted", "skipped", "quarantined"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    boundary = F.coalesce(F.col("stop_reason") == BOUNDARY, F.lit(False))
    secs = whole_seconds_between(F.col("started_at"), F.col("finished_at"))
    out = (out.withColumn("ended_by_boundary", boundary)
              .withColumn("duration_sec", F.greatest(secs, F.lit(0)).cast("int")))
    critical = ((F.col("terminal_error_count") > 0) | (F.col("parse_error_count") > 0)
                | (F.coalesce(F.col("last_attempt_failed"), F.lit(False)) & ~boundary))
    http_5xx = F.when(boundary, F.lit(0)).otherwise(F.col("http_5xx_count"))
    errors = ((F.col("http_429_count") > 0) | (http_5xx > 0) | (F.col("timeout_count") > 0)
              | (F.col("connection_error_count") > 0) | (F.col("terminal_error_count") > 0)
              | (F.col("parse_error_count") > 0))
    progress = (F.col("items_extracted") > 0) | (F.col("inserted") > 0)
    status = (F.when(critical | (errors & ~progress), F.lit("failed"))
               .when((F.col("quarantined") > 0) | errors, F.lit("partial"))
               .otherwise(F.lit("success")))
    return (out.withColumn("critical", critical).withColumn("status", status)
               .withColumn("error_summary", error_summary_text()))


def error_summary_text() -> Column:
    """'; '-joined parts for the non-zero counters of a run (needs the
    ``critical`` flag), cut to 1000 characters; NULL when nothing applies."""
    def part(cond, text):
        return F.when(cond, text)

    parts = F.array_compact(F.array(
        part(F.col("critical"), F.lit("critical_error")),
        part(F.col("http_429_count") > 0, F.concat(F.lit("http_429="), F.col("http_429_count").cast("string"))),
        part(F.col("http_5xx_count") > 0, F.concat(F.lit("http_5xx="), F.col("http_5xx_count").cast("string"))),
        part(F.col("ended_by_boundary"), F.lit("stop_reason=" + BOUNDARY)),
        part(F.col("timeout_count") > 0, F.concat(F.lit("timeouts="), F.col("timeout_count").cast("string"))),
        part(F.col("connection_error_count") > 0,
             F.concat(F.lit("connection_errors="), F.col("connection_error_count").cast("string"))),
        part(F.col("parse_error_count") > 0, F.concat(F.lit("parse_errors="), F.col("parse_error_count").cast("string"))),
        part(F.col("quarantined") > 0, F.concat(F.lit("quarantine_rows="), F.col("quarantined").cast("string")))))
    text = F.array_join(parts, "; ")
    return F.when(F.size(parts) > 0, F.substring(text, 1, 1000))
