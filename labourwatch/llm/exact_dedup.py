"""Exact duplicates found through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space became one
space. The index entries (hash, text digest, normalised text, row) are written to the
shared folder. A directory maps the leading bits of a hash to a bucket: starting from
one bucket, it doubles as long as a bucket holds more distinct hashes than its
capacity, and only buckets that are too full split. Entries of equal bucket, hash and
digest are then chained and their bytes compared. Spark deals the chains out by all of
these keys, so those of one bucket are spread over tasks. Equal texts are merged before
they are sent, so a text that a third of the rows share arrives as one entry per writing task.

Null texts count as empty, and empty texts are equal to each other. Repeated rows are
separate members of their group. Of equal rows with the least id the first stays;
rows without an id stay only if no member has one. An empty table gives no rows.
Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import numbered, stored, table, with_row_id

#: The directory looks at this many leading bits of the hash at most.
MAX_DEPTH = 16
#: Distinct hashes per bucket, beyond which it splits.
CAPACITY = 20_000

# A single space stays as it is; everything else that is white space is replaced.
_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

REFERENCE_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       coalesce(doc_id = min(doc_id) OVER g, false) AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def index_entries(docs: DataFrame) -> DataFrame:
    """One entry per row of docs (row_id, doc_id, text): its number and id, the hash and digest of its text, the text."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), _SPACES, " ")
    return (
        docs.select("row_id", "doc_id", text.alias("body"))
        .select("row_id", "doc_id", F.xxhash64("body").alias("hash"), F.sha2(F.col("body").cast("binary"), 256).alias("digest"), "body")
    )


def _prefix(depth: int):
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Buckets of the index: (slot, depth, bucket), one row per slot of the doubled directory.

    A slot is a value of the leading max_depth bits, so there are 2 ** max_depth at most.
    Its bucket has the least depth at which the entries with that prefix fit the capacity.
    """
    slots = entries.select("hash").distinct().groupBy(_prefix(max_depth).alias("slot")).agg(F.count("*").alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    prefix = F.expr(f"shiftrightunsigned(slot, {max_depth} - depth)")
    counted = slots.select("slot", "n", levels).groupBy("depth", prefix.alias("prefix")).agg(F.sum("n").alias("n"))
    fits = counted.where((F.col("n") <= capacity) | (F.col("depth") == max_depth)).select("depth", "prefix")
    return (
        slots.select("slot", levels).withColumn("prefix", prefix)
        .join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
        .withColumn("bucket", prefix)
    )


def duplicate_groups(docs: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Per row of docs (doc_id, text): row_id, doc_id, digest, group_size, keep_id and keep_row, the number of the row that stays."""
    return _groups(with_row_id(docs.select("doc_id", "text")), capacity, max_depth)


def _groups(docs: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """As duplicate_groups, for rows that are numbered already."""
    entries = stored(index_entries(docs), "hash-index")
    buckets = stored(directory(entries, capacity, max_depth), "hash-directory")
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    # Chains: partial groups per writing task, then one task per chain compares bytes.
    chains = (
        entries.withColumn("slot", _prefix(max_depth)).join(F.broadcast(buckets), "slot")
        .groupBy("depth", "bucket", "hash", "digest", "body").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", "digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row_id").alias("keep_row"))
    )
    return (
        entries.select("row_id", "doc_id", "hash", "digest").join(chains, ["hash", "digest"], "left")
        .select(
            "row_id", "doc_id", "digest", F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("keep_row", "row_id").alias("keep_row"),
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, that stay: one of each group of equal texts."""
    rows = numbered(docs.select(F.struct("*").alias("row")))
    gone = _groups(rows.select("row_id", "row.doc_id", "row.text")).where("row_id <> keep_row").select("row_id")
    return rows.join(stored(gone, "dropped-rows"), "row_id", "left_anti").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, and which of them stay."""
    groups = duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
