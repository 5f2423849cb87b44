"""Reading recorded API answers by the rules of the paged reader, and splitting windows that are too deep.

The reader asks for pages 1, 2, 3... and tries each page up to MAX_ATTEMPTS times. Both
are a search for the first entry that ends an unbroken sequence: a page ends at its first
attempt that is not worth repeating, a window at its first page that is not full. So each
level is one grouped aggregation over a few small rows, and answers are parsed before they
are shuffled, never carried along.

A source that refuses deep pages is read in full by halving its windows. Each round joins the
open slices with the reads, keeps those that end and halves the others, so a day needs as many
rounds as its busiest hour, and all regions are split at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_folder
from ..sources.api import MAX_ATTEMPTS, PAGE_LIMIT, RETRYABLE
from ..sources.pages import parsed_pages
from .runs import BOUNDARY

SOURCE = ["recording", "source_system", "region_code"]
WINDOW = [*SOURCE, "window_from", "window_to"]
DAY_SECONDS = 86_400


def _is_object(item: Column) -> Column:
    return F.schema_of_variant(item).startswith("OBJECT")


def answers(responses: DataFrame) -> DataFrame:
    """Per recorded attempt of a window's page: status, and items (NULL unless the body is a JSON object).

    Items are the object elements of results.vacancies. Of an attempt recorded twice the first counts.
    """
    good = F.col("http_status") < 400
    parsed = parsed_pages(responses.withColumn("body", F.when(good, F.col("body"))))
    items = F.when(F.col("body_is_object"), F.coalesce(F.size(F.filter("_items", _is_object)), F.lit(0)))
    first = F.min_by(F.struct(F.col("http_status").alias("status"), F.col("items"), F.col("response_uid")), "response_uid")
    return (parsed.where(F.col("attempt_no").between(1, MAX_ATTEMPTS))
            .select(*WINDOW, "page_no", "attempt_no", "response_uid", "http_status", items.alias("items"))
            .groupBy(*WINDOW, "page_no", "attempt_no").agg(first.alias("a")).select(*WINDOW, "page_no", "attempt_no", "a.*"))


def _unbroken(entries: Column, number: str) -> Column:
    """Entries 1, 2, 3... up to the first missing number (entries are sorted and distinct by number)."""
    return F.filter(entries, lambda entry, at: entry[number] == at + 1)


def page_reads(answered: DataFrame) -> DataFrame:
    """Per recorded page: attempts used, and its end: the answer's uid and items, a failure, or 500 to the last attempt."""
    retry = lambda a: a["status"].isNull() | a["status"].isin(*RETRYABLE)
    tries = F.sort_array(F.collect_list(F.struct("attempt_no", "status", "items", "response_uid")))
    grouped = answered.groupBy(*WINDOW, "page_no").agg(tries.alias("tries")).withColumn("tries", _unbroken(F.col("tries"), "attempt_no"))
    end = F.get(F.filter("tries", lambda a: ~retry(a)), F.lit(0))
    last = F.get("tries", F.lit(MAX_ATTEMPTS - 1))
    return (grouped.withColumn("end", end).select(
        *WINDOW, "page_no", F.coalesce("end.attempt_no", F.size("tries")).alias("used"),
        F.when(F.col("end.status") < 400, F.col("end.items")).alias("items"), F.col("end.response_uid").alias("answer_uid"),
        F.coalesce(F.col("end").isNull() & (last["status"] == 500), F.lit(False)).alias("refused")))


def window_reads(pages: DataFrame) -> DataFrame:
    """Per recorded window: pages_read, items_read, requests_total, stop_reason and failed, from its page_reads."""
    listed = F.sort_array(F.collect_list(F.struct("page_no", "used", "items", "refused")))
    full = lambda p: F.coalesce(p["items"] >= PAGE_LIMIT, F.lit(False))
    out = pages.groupBy(*WINDOW).agg(listed.alias("pages")).withColumn("pages", _unbroken(F.col("pages"), "page_no"))
    out = out.withColumn("last", F.get(F.filter("pages", lambda p: ~full(p)), F.lit(0)))
    out = out.withColumn("pages", F.filter("pages", lambda p: F.col("last").isNull() | (p["page_no"] <= F.col("last.page_no"))))
    total = lambda of: F.aggregate("pages", F.lit(0).cast("bigint"), lambda sum_, p: sum_ + F.coalesce(of(p), F.lit(0)))
    last = F.col("last")
    out = out.withColumn("stop_reason", F.when(last["items"] == 0, "empty_page").when(last["items"] > 0, "short_page")
                         .when(last["refused"] & (last["page_no"] > 1), BOUNDARY))
    return out.select(
        *WINDOW, total(lambda p: p["items"].isNotNull().cast("int")).alias("pages_read"), total(lambda p: p["items"]).alias("items_read"),
        total(lambda p: p["used"]).alias("requests_total"), "stop_reason", F.col("stop_reason").isNull().alias("failed"))


def sliced_windows(reads: DataFrame, window_seconds: int = DAY_SECONDS) -> DataFrame:
    """Slices that cover every recorded window of window_seconds, none of which the source refuses to read to its end.

    reads: window_reads, best stored, as each round joins it. Adds slice_from and slice_to; a slice
    without a recorded answer has failed with 0 pages.
    """
    length = F.unix_micros("window_to") - F.unix_micros("window_from")
    open_ = reads.where(length == window_seconds * 1_000_000).select(*WINDOW).distinct()
    spark, done = reads.sparkSession, []
    while True:
        path = fresh_folder(spark, "slices")
        too_deep = F.coalesce(F.col("stop_reason") == BOUNDARY, F.lit(False)) & (length >= 2_000_000)
        open_.join(reads, WINDOW, "left").withColumn("too_deep", too_deep).write.parquet(path)
        slices = spark.read.parquet(path)
        done.append(slices.where(~F.col("too_deep")))
        if slices.where("too_deep").isEmpty():
            break
        middle = F.timestamp_seconds(F.floor((F.unix_micros("window_from") + F.unix_micros("window_to")) / 2_000_000))
        halves = F.array(F.struct("window_from", middle.alias("window_to")), F.struct(middle.alias("window_from"), "window_to"))
        open_ = slices.where("too_deep").select(*SOURCE, F.explode(halves).alias("half")).select(*SOURCE, "half.*").distinct()
    # Windows that overlap can reach the same slice in different rounds.
    found = reduce(DataFrame.unionByName, done).dropDuplicates(WINDOW).drop("too_deep")
    for count in ("pages_read", "items_read", "requests_total"):
        found = found.withColumn(count, F.coalesce(count, F.lit(0).cast("bigint")))
    return found.withColumn("failed", F.coalesce("failed", F.lit(True)))


def landed_pages(responses: DataFrame, pages: DataFrame, reads: DataFrame, endpoint: str) -> DataFrame:
    """The answered pages of the given reads in the form of landed pages, ready for the ingest."""
    api_time = lambda name: F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # A read ends at its first page that isn't full, and that page counts only if it was answered.
    wanted = (pages.where("items is not null").join(reads.select(*WINDOW, "pages_read"), WINDOW)
              .where("page_no <= pages_read").select(F.col("answer_uid").alias("response_uid")))
    params = F.create_map(F.lit("offset"), (F.col("page_no") - 1).cast("string"), F.lit("limit"), F.lit(str(PAGE_LIMIT)),
                          F.lit("modifiedFrom"), api_time("window_from"), F.lit("modifiedTo"), api_time("window_to"))
    return responses.join(wanted, "response_uid", "left_semi").dropDuplicates(["response_uid"]).select(
        F.col("response_uid").alias("page_uid"), F.concat("recording", F.lit("__region_"), "region_code").alias("run_id"),
        "source_system", "region_code", "page_no", F.concat(F.lit(endpoint), "region_code").alias("request_url"),
        params.alias("request_params"), "http_status", F.col("recorded_at").alias("fetched_at"), "body")
