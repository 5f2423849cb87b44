"""Reads of the remote API, replayed over recorded answers: what the paged reader gets per region and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import responses as R
from ..session import fresh_folder, stored
from ..sources.pages import ENDPOINT_PREFIX
from ..sources.tables import read_table


def fetch_region_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt that the reader makes for the recorded windows of regions with a cursor, and where each read stops."""
    regions = read_table(spark, data_dir, "cursor_state").select("source_system", "region_code").distinct()
    responses = read_table(spark, data_dir, "recorded_responses").join(regions, ["source_system", "region_code"], "left_semi")
    answered = stored(R.answers(responses), "answers")
    pages = R.page_reads(answered)
    # Pages up to the first one that is not full, and their attempts up to the one that ended the page.
    last = pages.where(F.coalesce("items", F.lit(0)) < R.PAGE_LIMIT).groupBy(*R.WINDOW).agg(F.min("page_no").alias("last_page"))
    reads = R.window_reads(pages).select(*R.WINDOW, "stop_reason", "failed").join(last, R.WINDOW, "left")
    asked = answered.join(pages.select(*R.WINDOW, "page_no", "used"), [*R.WINDOW, "page_no"]).where("attempt_no <= used")
    return asked.join(reads, R.WINDOW).where("page_no <= coalesce(last_page, page_no)").select(
        *R.WINDOW, "page_no", "attempt_no", F.col("status").alias("http_status"), F.col("items").alias("items_returned"),
        F.when((F.col("page_no") == F.col("last_page")) & (F.col("attempt_no") == F.col("used")), F.col("stop_reason")).alias("stop_reason"))


def fetch_region_pages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, items and requests of each recorded region and window as the reader would read it, and why it stops."""
    return R.window_reads(R.page_reads(R.answers(read_table(spark, data_dir, "recorded_responses"))))


def sliced_region_fetch(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Read each recorded day in slices that the source answers in full, and land their pages in `landing`
    (a new folder by default), from where the ingest takes them."""
    responses = read_table(spark, data_dir, "recorded_responses")
    pages = stored(R.page_reads(R.answers(responses)), "page-reads")
    slices = stored(R.sliced_windows(stored(R.window_reads(pages), "window-reads")), "region-slices")
    landed = R.landed_pages(responses, pages, slices, ENDPOINT_PREFIX)
    landed.write.mode("overwrite").parquet(landing or fresh_folder(spark, "landed-pages"))
    return slices.select(*R.SOURCE, F.col("window_from").alias("slice_from"), F.col("window_to").alias("slice_to"),
                         "pages_read", "items_read", "stop_reason", "failed")
