"""The ingest job over landed pages read as a stream.

Each micro-batch runs the batch ingest (``plans.ingest.ingest_into``) against
everything appended before it. Its versions form a part named after the
micro-batch's pages, so a micro-batch retried after a failure replaces that
part instead of appending twice; the checkpoint makes a restarted
query resume after the last committed micro-batch. Version uniqueness is
unbounded, so it is enforced with an anti-join against the stored log rather
than with watermark-limited streaming deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as I
from ..plans import ingest as J
from ..session import fresh_folder
from ..sinks.tables import VERSIONS, Tables
from ..sources.pages import PAGE_SCHEMA
from ..sources.tables import table_path


def stream_source_path(path: str) -> str:
    """A glob that names ``path`` whether it is one file or a folder of files
    (a file stream source needs a folder or a glob)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def page_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream with the fixed page schema."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


def run_stream_ingest(spark: SparkSession, data_dir: str, root: str, checkpoint: str,
                      pages_path: str | None = None, files_per_trigger: int | None = None,
                      timeout_sec: int | None = None) -> None:
    """Ingest every page available now, micro-batch by micro-batch, then stop.
    Calling it again with the same checkpoint resumes where it stopped."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        pages = batch.persist()
        try:
            if not pages.isEmpty():
                J.ingest_into(spark, data_dir, root, pages, advance_cursors=False)
        finally:
            pages.unpersist()

    query = (page_stream(spark, pages_path or table_path(data_dir, "api_pages"), files_per_trigger)
             .writeStream.foreachBatch(ingest_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if timeout_sec is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_sec):
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_sec} s; a restart resumes it")
    if query.exception() is not None:
        raise query.exception()


def appended_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions the stream appended, with the raw_append columns."""
    tables = Tables(spark, root)
    if not tables.has(VERSIONS):
        return spark.createDataFrame([], "source_system string, vacancy_id string, source_modified_at_raw string, "
                                         "page_uid bigint, item_pos int")
    rows = tables.read(VERSIONS, lambda part: part != "stored")
    return rows.select(*I.VERSION_KEY, "page_uid", F.col("item_pos").cast("int"))


def streaming_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Run the streaming ingest over the landed pages and return the appended versions."""
    root = root or fresh_folder(spark, "stream-ingest")
    run_stream_ingest(spark, data_dir, root, checkpoint or root + "/_checkpoint")
    return appended_versions(spark, root)


# Reference SQL (DuckDB): the stream appends exactly what one batch append over
# all landed pages would.
STREAMING_INGEST_SQL = J.RAW_APPEND_SQL
