"""Lines that many documents repeat, found with levelled sorted runs of line hashes.

A line's key is the line without white space at both ends and with A-Z in lower case.
Documents come in batches, greatest ids first. A run holds keys sorted and dealt into
buckets by hash, each with the document that keeps its lines. A new batch is merged with
all runs by an anti-join: keys that no run holds are new, their greatest document keeps
them, and they form a run of their own. Buckets are equal in all runs, so a merge reads
each run once, in order, without shuffling it. When a level has FANOUT runs they are
compacted into one run of the next level, so a batch meets few runs at any time.

Keys that enough documents hold lose all their lines but those of the document that
keeps them. A very frequent line is counted per task before it is sent, and its rows are
spread over tasks again when adaptive execution splits the join.

Null texts count as empty: one empty line. Rows with equal doc_id are one document, and
a missing doc_id is less than any other. An empty table gives no rows. Columns of the
documents are kept as they are, whatever their names. Only DataFrame functions run here.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import stored, table
from labourwatch.session import fresh_folder

#: Two independent hashes name a key; one alone would repeat among billions of lines.
KEY = ["hash", "check"]
FANOUT = 4
BATCHES = 8
MIN_LENGTH, MIN_DOCUMENTS = 40, 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """The index: sorted runs of keys in levels, and how many documents of each batch hold a key."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.counts: list[DataFrame] = []
        self.tables: list[str] = []

    def _sorted(self, rows: DataFrame) -> DataFrame:
        """Write rows as a table in the shared folder, sorted by key within buckets."""
        name = f"line_run_{uuid4().hex}"
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", fresh_folder(self.spark, "line-run")).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Take in a batch (hash, check, doc_id) whose documents have lesser ids than those before."""
        held = lines.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        batch = self._sorted(held)
        self.counts.append(batch)
        new = batch
        for run in (run for level in self.levels for run in level):
            new = new.join(run, KEY, "left_anti")
        self.levels[0].append(self._sorted(new.select(*KEY, "keeper")))
        self._compact()

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = self._sorted(reduce(DataFrame.unionByName, level))
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)

    def frequent(self, documents: int) -> DataFrame:
        """Keys that at least so many documents hold, and the document that keeps each."""
        counted = reduce(DataFrame.unionByName, self.counts).groupBy(*KEY).agg(F.sum("documents").alias("documents"))
        runs = reduce(DataFrame.unionByName, [run for level in self.levels for run in level])
        return runs.join(counted.where(F.col("documents") >= documents), KEY)

    def forget_tables(self) -> None:
        """Take the tables out of the catalogue; their files stay in the shared folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Per line with a key of at least min_length: doc_id, content (a hash of the text), position from 1, and the key."""
    line = F.btrim("line", F.lit(" \t\n\x0b\x0c\r"))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "content", (F.col("position") + 1).alias("position"), line.alias("line"))
        .where(F.length("line") >= min_length)
        .select("doc_id", "content", "position", F.translate("line", _UPPER, _LOWER).alias("key"))
        .select("doc_id", "content", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("check"), "key").alias("check"))
    )


def _batch(docs: DataFrame, batches: int) -> Column:
    """Number of the batch, from 0 for the greatest ids; about equally many documents each."""
    shares = [1 - k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    return reduce(lambda n, bound: n + (F.col("doc_id") < bound).cast("int"), bounds, F.lit(0))


def without_frequent_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                           batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """Per row of docs (doc_id, text): row (all its columns), n_lines, n_dropped and kept, the text without repeated lines."""
    spark = docs.sparkSession
    batch = F.coalesce(_batch(docs, batches), F.lit(batches - 1))
    path = fresh_folder(spark, "lines")
    keyed_lines(docs, min_length).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, content long, position int, hash long, check long, batch int").parquet(path)
    runs = LineRuns(spark, fanout)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    frequent = stored(runs.frequent(min_documents), "frequent-lines")
    runs.forget_tables()

    dropped = (
        lines.join(frequent, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), "content").agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    marked = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("content")), "left")

    def between(lines: Column) -> Column:
        """The lines between those dropped; each is copied once, however many there are."""
        ends = F.concat(F.array(F.lit(0)), F.col("dropped"), F.array(F.size(lines) + 1))
        gaps = F.zip_with(F.slice(ends, 1, F.size(ends) - 1), F.slice(ends, 2, F.size(ends) - 1),
                          lambda low, high: F.slice(lines, low + 1, high - low - 1))
        return F.array_join(F.flatten(gaps), "\n")

    text = F.col("row.text")
    return marked.select(
        "row", F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit("")))
        .otherwise(F.transform(F.array(_lines(text)), between)[0]).alias("kept"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because five documents or more hold them, and a digest of what stays."""
    found = without_frequent_lines(table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
