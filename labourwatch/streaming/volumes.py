"""Streaming row counts of the version log per business day of ingest and region.

The aggregate has one row per (day, region), so its state stays small without
a watermark, and no late row is ever dropped. Each trigger writes the complete
result table (bounded by days x regions) to the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import BUSINESS_TZ, local_date
from ..operators import versions as V
from ..session import fresh_folder
from ..sources.tables import table_path
from ..plans.common import SQL_PAYLOAD_FIELDS, SQL_REGION
from .ingest import stream_source_path


def volume_counts(log_rows: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Rows per (ingest day, normalised region); works on a stream or a table."""
    d = V.with_doc(log_rows.select("ingested_at", "region_code_raw", "payload"))
    return (d.select(local_date(F.col("ingested_at"), tz).alias("ingest_dt"),
                     V.region_norm_column().alias("region_norm"))
             .groupBy("ingest_dt", "region_norm").agg(F.count(F.lit(1)).alias("rows")))


def run_volume_stream(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                      log_path: str | None = None, files_per_trigger: int | None = None,
                      tz: str = BUSINESS_TZ, timeout_sec: int | None = None) -> None:
    """Count every log row available now, then stop; resumable from ``checkpoint``."""
    src = spark.readStream.schema(spark.read.parquet(table_path(data_dir, "vacancy_versions")).schema)
    if files_per_trigger:
        src = src.option("maxFilesPerTrigger", files_per_trigger)
    stream = src.parquet(stream_source_path(log_path or table_path(data_dir, "vacancy_versions")))

    def write_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (volume_counts(stream, tz).writeStream.outputMode("complete").foreachBatch(write_result)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if timeout_sec is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_sec):
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_sec} s; a restart resumes it")
    if query.exception() is not None:
        raise query.exception()


def streaming_raw_volumes(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          tz: str = BUSINESS_TZ) -> DataFrame:
    """Run the volume stream over the log and return the counts it wrote."""
    root = out_root or fresh_folder(spark, "stream-volumes")
    run_volume_stream(spark, data_dir, root + "/volumes", root + "/_checkpoint", tz=tz)
    return spark.read.parquet(root + "/volumes")


# Reference SQL (DuckDB): the same counts as a batch query over the log.
STREAMING_RAW_VOLUMES_SQL = "WITH " + SQL_PAYLOAD_FIELDS + """,
r AS (SELECT CAST(timezone('Europe/Moscow', ingested_at) AS DATE) AS ingest_dt,
        trim(coalesce(region_code_raw, j_rcode, j_rname, ''), ' ') AS s FROM pf)
SELECT ingest_dt, """ + SQL_REGION.format(s="s") + """ AS region_norm, count(*) AS rows FROM r
GROUP BY ingest_dt, region_norm"""
