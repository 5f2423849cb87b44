"""Helpers shared by the corpus operators: stored intermediate tables, row
numbers, word hashes, blocks of large groups and connected components."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.session import fresh_folder

#: White space and words, as every operator here understands them.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a new folder under the shared root and read it back.

    Cuts the lineage with files that every executor can read, so that a lost
    executor costs a reread and not the whole history.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add row_id, a unique number per row.

    The numbers depend on how Spark cuts the input, so another evaluation can give others: store
    the result before its first use, or take `numbered`.
    """
    return df.withColumn("row_id", F.monotonically_increasing_id())


def numbered(df: DataFrame) -> DataFrame:
    """df with a unique row_id, stored, so that all uses see the same numbers even after executors came or went."""
    return stored(with_row_id(df), "numbered-rows")


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo divisor (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def free_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps a Python process for later tasks, and the allocators would keep what was freed,
    so a few processes with long texts behind them would crowd out all other work of an executor.
    """
    _HASHES.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def freeing(batches: Iterable) -> Iterator:
    """Pass on the batches of a task, then free the memory they took."""
    try:
        yield from batches
    finally:
        free_memory()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased (bytes.split and bytes.lower know ASCII only)."""
    return (text or "").encode("utf-8").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a public-domain generator, splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_block_pairs(members: DataFrame, group: list[str], weight: Column, limit: float, salt: Column,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Deal each group out as pairs of blocks, so that any two members meet in exactly one task.

    A group whose weights sum to W is cut into ceil(W / limit) blocks; a member goes
    to every pair that holds its block. Adds block_a, block_b (block_a <= block_b) and
    in_a, in_b, which say on which side the member stands. Small groups stay whole.
    sizes: a cheaper table with the same groups and weights, if there is one.
    """
    blocks = (members if sizes is None else sizes).groupBy(*group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(salt), F.greatest(F.col("blocks"), F.lit(1))).cast("int")
    return (
        members.join(blocks, group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1)))
        .withColumn("block_a", F.least("own", "other"))
        .withColumn("block_b", F.greatest("own", "other"))
        .withColumn("in_a", F.col("own") == F.col("block_a"))
        .withColumn("in_b", F.col("own") == F.col("block_b"))
        .drop("own", "other", "blocks")
    )


def matrix_components(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Join components: label names the first node of each local node's component, linked[i, j]
    says that nodes rows[i] and columns[j] belong together. Returns the new labels."""
    none = len(label)
    while True:
        before = label.copy()
        over = np.where(linked, label[columns][None, :], none).min(axis=1, initial=none)
        down = np.where(linked, label[rows][:, None], none).min(axis=0, initial=none)
        np.minimum.at(label, before[rows], over)
        np.minimum.at(label, before[columns], down)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star steps.

    edges: columns a and b of any orderable type. Returns node and root (the least
    node of its component) for every node with an edge to another one. Each step is a
    grouped minimum and a join; the table never holds more rows than there are edges.
    """
    big, small = F.greatest("a", "b"), F.least("a", "b")
    pairs = stored(edges.where(F.col("a") != F.col("b")).select(big.alias("u"), small.alias("v")).distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        large = pairs.join(least, "v").select("u", F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple[int, int]:
    """Number of pairs and an order-free checksum, to see when nothing changes."""
    row = pairs.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0)).alias("s")).first()
    return row["n"], row["s"]

