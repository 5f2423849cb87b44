"""Stored tables that change together.

A table is a set of parts: folders of Parquet files under names such as a batch, a day or
"all". Every change is written to new files, and a manifest says which parts make up each
table. ``commit`` writes the next manifest as one file, so all changes of a job appear at
once: a reader sees the state before or after it, and a job that stops in between has
changed nothing. Days or batches that a change leaves out are simply not in the next manifest.

A job that gives its name finds its own finished writes when it starts again before its
commit, and doesn't compute them anew. A second writer in between is noticed: the later commit
fails. Files that no manifest names any more are left in place.

Tables that were never changed here are read from a folder of stored tables, if one is given.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import TABLES, table_path

VERSIONS = "vacancy_versions"
QUARANTINE = "quarantine"
RUNS = "pipeline_runs"
CURSORS = "cursor_state"
CURSOR_HISTORY = "cursor_history"
STATE = "vacancy_state"
STATUS_MAP = "status_map"
SNAPSHOT = "daily_snapshot"
MARKET = "market_daily_kpis"
MARKET_AMOUNTS = "market_amounts"
EMPLOYER = "employer_activity"

ALL = "all"
_MANIFEST = "table string, part string, path string, columns string, version long"
_STEPS = "job string, version long, step string, found string"


def as_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


class Tables:
    """The tables of one folder. Reads include this object's own changes, committed or not."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None, job: str | None = None):
        self.spark, self.root, self.data_dir, self.job = spark, root.rstrip("/"), data_dir, job
        self.parts: dict[str, dict[str, str]] = {}
        self.columns: dict[str, StructType] = {}
        self.changed, self.writes = False, 0
        self.version = self._last_version()
        for row in self._stored("_manifest", _MANIFEST).where(F.col("version") == self.version).collect():
            self.parts.setdefault(row["table"], {})
            if row["part"] is not None:
                self.parts[row["table"]][row["part"]] = row["path"]
            self.columns[row["table"]] = StructType.fromJson(json.loads(row["columns"]))
        mine = (F.col("job") == F.lit(job)) & (F.col("version") == self.version)
        self.steps = {row["step"]: json.loads(row["found"]) for row in self._stored("_steps", _STEPS).where(mine).collect()} if job else {}

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _last_version(self) -> int:
        return self._stored("_manifest", _MANIFEST).agg(F.max("version")).first()[0] or 0

    def _open(self, name: str) -> None:
        """Start with the stored table of the data folder, if this one was never changed here."""
        if name not in self.parts and self.data_dir and name in TABLES:
            path = table_path(self.data_dir, name)
            self.parts[name], self.columns[name] = {"stored": path}, self.spark.read.parquet(path).schema

    def has(self, name: str) -> bool:
        self._open(name)
        return name in self.columns

    def read(self, name: str, only: Callable[[str], bool] = lambda part: True) -> DataFrame:
        """The rows of a table, of some parts only if `only` chooses them by name."""
        if not self.has(name):
            raise KeyError(f"there is no table {name} in {self.root}")
        paths = [path for part, path in self.parts[name].items() if only(part)]
        return (self.spark.read.schema(self.columns[name]).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.columns[name]))

    def read_days(self, name: str, date_from, date_to) -> DataFrame:
        low, high = as_date(date_from).isoformat(), as_date(date_to).isoformat()
        return self.read(name, lambda day: low <= day <= high)

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        """df with the stored types; columns that are new to the table are added to it."""
        if not self.has(name):
            self.columns[name] = df.schema
            return df
        known = {field.name: field.dataType for field in self.columns[name]}
        for field in df.schema:
            if field.name not in known:
                self.columns[name] = StructType([*self.columns[name].fields, field])
        return df.select(*[F.col(c).cast(known[c]).alias(c) if c in known else F.col(c) for c in df.columns])

    def _written(self, name: str, part: str, df: DataFrame, by_day: bool = False, together: bool = False) -> dict:
        """Write df to a new folder, or find what the same step of a stopped job wrote: path, rows and days."""
        df, step = self._fitted(name, df), f"{self.writes} {name}/{part}"
        self.writes += 1
        if step not in self.steps:
            path = f"{self.root}/{name}/{uuid4().hex[:12]}"
            if by_day:
                df = df.withColumn("_day", F.col("dt"))
                df = df if together else df.hint("rebalance", "dt")
            (df.write.partitionBy("_day") if by_day else df.write).parquet(path)
            # Both answers come from the names and footers of the files.
            written = self.spark.read.schema(df.schema).parquet(path)
            found = {"path": path, "rows": written.count(), "days": []}
            if by_day:
                found["days"] = sorted(str(r["_day"]) for r in written.select("_day").distinct().collect())
            self.steps[step] = found
            if self.job:
                self.spark.createDataFrame([(self.job, self.version, step, json.dumps(found))], _STEPS).coalesce(1).write.mode("append").parquet(f"{self.root}/_steps")
        self.changed = True
        return self.steps[step]

    def append(self, name: str, df: DataFrame, part: str) -> int:
        """Add rows as a part, in place of an earlier part of that name. Returns the number of rows."""
        found = self._written(name, part, df)
        self.parts.setdefault(name, {})[part] = found["path"]
        return found["rows"]

    def replace(self, name: str, df: DataFrame) -> int:
        """Make df, which may read the table itself, the whole table."""
        found = self._written(name, ALL, df)
        self.parts[name] = {ALL: found["path"]}
        return found["rows"]

    def replace_days(self, name: str, df: DataFrame, date_from, date_to, together: bool = False) -> int:
        """Replace the days of a range (column dt) with the rows of df in it; days without rows end up empty.

        together: the rows of a day lie in few partitions already and are written from there."""
        low, high = as_date(date_from), as_date(date_to)
        found = self._written(name, f"{low}..{high}", df.where(F.col("dt").between(F.lit(low), F.lit(high))), True, together)
        others = {day: path for day, path in self.parts.get(name, {}).items() if not str(low) <= day <= str(high)}
        self.parts[name] = others | {day: f"{found['path']}/_day={day}" for day in found["days"]}
        return found["rows"]

    def commit(self) -> None:
        """Make all changes since the last commit visible to others, at once."""
        if not self.changed:
            return
        if self._last_version() != self.version:
            raise RuntimeError(f"another job changed the tables in {self.root}; start again from their new state")
        self.version += 1
        rows = [(name, part, path, self.columns[name].json(), self.version)
                for name, parts in self.parts.items() for part, path in (parts or {None: None}).items()]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")
        self.changed, self.steps, self.writes = False, {}, 0
