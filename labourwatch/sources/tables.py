"""Reading the stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vacancy_versions", "api_pages", "http_attempts", "vacancy_state",
    "status_map", "pipeline_runs", "cursor_state", "recorded_responses",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan.

    source: a folder of stored tables, or the tables of one folder with their changes (sinks.tables.Tables).
    """
    return spark.read.parquet(table_path(source, name)) if isinstance(source, str) else source.read(name)
