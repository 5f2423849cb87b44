"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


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

