"""Near-duplicate documents by MinHash, banding and connected components.

A document is the set of its distinct five-word shingles. Universal hash functions give
one minimum each; minima are joined into bands, and documents that share a band are
candidates. With 28 bands of 7 minima a pair at the threshold of 85 % is missed with a
probability of 2 in 100,000, a pair at 90 % with less than 1 in a million.

Candidates of a band are tied to the band's first document only, so a band with
thousands of near copies costs thousands of rows and not millions. The components of
these ties hold every candidate pair; inside them all pairs are compared on their full
sets, large ones dealt out as pairs of blocks. Confirmed links then give the final
components by alternating large-star and small-star steps.

Documents without words have an empty set and link with nothing; null texts count as
empty. Shorter documents than five words have their whole word sequence as one shingle.
Rows with equal sets are one node, so repeated rows and exact copies are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import (components, free_memory, freeing, hash_words, in_block_pairs, lower_words,
                                    matrix_components, mix, numbered, stored, table)

BANDS, ROWS = 28, 7
SHINGLE = 5
#: Shingles of one block: a task compares two blocks.
BLOCK_SHINGLES = 400_000

_SKETCH = "row_id long, doc_id long, n_shingles long, content string, bands array<long>"


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text."""
    hashes = hash_words(lower_words(text))
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - size + 1)
    joined = np.full(n, min(len(hashes), size), np.uint64)
    for k in range(min(len(hashes), size)):
        joined = mix(joined + hashes[k:k + n])
    return np.unique(joined)


def coefficients(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of multiply-shift hash functions, a universal family."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 2**63, count, np.uint64)


def band_keys(found: np.ndarray, factors: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, made of the band's minima."""
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint64)
    for part in range(0, len(found), 4096):
        values = (found[part:part + 4096, None] * factors + offsets) >> np.uint64(32)
        np.minimum(least, values.min(axis=0), out=least)
    rows = least.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        keys = mix(keys + rows[:, k])
    return keys.view(np.int64)


def _sketches(bands: int, rows: int):
    factors, offsets = coefficients(bands * rows)

    def sketch(frames):
        for frame in freeing(frames):
            out = []
            for row_id, doc_id, text in zip(frame["row_id"], frame["doc_id"], frame["text"]):
                found = shingles(text)
                if len(found):
                    out.append((row_id, doc_id, len(found), md5(found.tobytes()).hexdigest(), band_keys(found, factors, offsets, bands)))
                else:
                    out.append((row_id, doc_id, 0, None, None))
            made = pd.DataFrame(out, columns=["row_id", "doc_id", "n_shingles", "content", "bands"])
            yield made.assign(doc_id=made["doc_id"].astype("Int64"))
    return sketch


def intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the sets in a with the sets in b.

    Shingles in few sets are expanded into pairs, the others go through a matrix product
    in column blocks; either way the memory is bounded by the size of the blocks.
    """
    values, at = np.unique(np.concatenate(a + b), return_inverse=True)
    row_a, row_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b))
    col_a, col_b = at[:len(row_a)], at[len(row_a):]
    n_a, n_b = np.bincount(col_a, minlength=len(values)), np.bincount(col_b, minlength=len(values))
    heavy = n_a * n_b > 256
    order = np.argsort(col_b, kind="stable")
    start = np.cumsum(n_b) - n_b
    light = ~heavy[col_a]
    count = n_b[col_a[light]]
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    other = row_b[order[np.repeat(start[col_a[light]], count) + step]]
    shared = np.bincount(np.repeat(row_a[light], count) * len(b) + other, minlength=len(a) * len(b)).reshape(len(a), len(b))
    columns = np.cumsum(heavy) - 1
    width = 2048
    for first in range(0, int(heavy.sum()), width):
        dense = []
        for row, col, n in ((row_a, col_a, len(a)), (row_b, col_b, len(b))):
            here = heavy[col] & (columns[col] >= first) & (columns[col] < first + width)
            block = np.zeros((n, width), np.float32)
            block[row[here], columns[col[here]] - first] = 1
            dense.append(block)
        shared += (dense[0] @ dense[1].T).astype(shared.dtype)
    return shared


def _links(percent: int, block_shingles: int):
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        """Confirmed links between side a and side b, as ties to the first node of each component."""
        frame = frame.reset_index(drop=True)
        sets = [np.frombuffer(s, np.uint64) for s in frame["found"]]
        a, b = np.flatnonzero(frame["in_a"]), np.flatnonzero(frame["in_b"])
        if not len(a) or not len(b) or len(frame) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype=str)
        size = np.array([len(s) for s in sets])
        shared = intersections([sets[i] for i in a], [sets[i] for i in b])
        linked = 100 * shared >= percent * (size[a][:, None] + size[b][None, :] - shared)
        label = matrix_components(linked, a, b, np.arange(len(frame)))
        tied = np.flatnonzero(label != np.arange(len(frame)))
        names = frame["content"].to_numpy()
        if size.sum() > block_shingles / 2:
            # Most groups are small and leave little behind.
            del frame, sets, shared, linked
            free_memory()
        return pd.DataFrame({"a": names[tied], "b": names[label[tied]]})
    return link


def near_duplicates(docs: DataFrame, percent: int = 85, bands: int = BANDS, rows: int = ROWS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row of docs (doc_id long, text): row_id, doc_id, n_shingles, component_id and keep_row.

    Documents are linked when 100 * intersection >= percent * union of their shingle sets.
    component_id is the least doc_id reachable over links, keep_row the row that stays.
    """
    return _groups(numbered(docs.select("doc_id", "text")), percent, bands, rows, block_shingles)


def _groups(texts: DataFrame, percent: int, bands: int = BANDS, rows: int = ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """As near_duplicates, for stored rows (row_id, doc_id, text) that are numbered already."""
    sketches = stored(texts.select("row_id", "doc_id", "text").mapInPandas(_sketches(bands, rows), _SKETCH), "sketches")
    nodes = sketches.where("content is not null").groupBy("content").agg(
        F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    members = nodes.select("content", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("content").alias("head"), F.max("content").alias("last")).where("head <> last")
    ties = members.join(heads.select("band", "head"), "band").select(F.col("content").alias("a"), F.col("head").alias("b"))
    candidates = components(ties)

    chosen = stored(
        nodes.select("content", "row_id", "n_shingles").join(candidates, F.col("content") == F.col("node")).drop("node"), "candidates")

    @F.pandas_udf("binary")
    def to_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in freeing(batches):
            yield texts.map(lambda text: shingles(text).tobytes())

    sets = texts.select("row_id", "text").join(chosen, "row_id").select("root", "content", "n_shingles", to_set("text").alias("found"))
    dealt = in_block_pairs(sets, ["root"], F.col("n_shingles"), block_shingles, F.col("content"), sizes=chosen)
    links = dealt.groupBy("root", "block_a", "block_b").applyInPandas(_links(percent, block_shingles), "a string, b string")
    joined = components(links)

    found = sketches.select("row_id", "doc_id", "n_shingles", "content").join(
        joined, F.col("content") == F.col("node"), "left").withColumn("class", F.coalesce("root", "content"))
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    classes = found.where("class is not null").groupBy("class").agg(F.min(first).alias("first"), F.count("*").alias("n")).where("n > 1")
    return found.join(classes, "class", "left").select(
        "row_id", "doc_id", "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce("first.row_id", "row_id").alias("keep_row"))


def keep_one_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of docs, with all their columns, after one of each group of near duplicates stayed."""
    rows = numbered(docs.select(F.struct("*").alias("row")))
    gone = _groups(rows.select("row_id", "row.doc_id", "row.text"), percent).where("row_id <> keep_row").select("row_id")
    return rows.join(stored(gone, "dropped-rows"), "row_id", "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which of them stays."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
