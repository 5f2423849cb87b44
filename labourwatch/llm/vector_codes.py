"""Vector compression by product quantisation over whole numbers.

Every component becomes floor(SCALE * x). Vectors are cut into equal consecutive parts,
and each part position has a codebook of at most 256 entries, so a vector becomes one
byte per part. Distances are found through dictionaries of values: in each dimension the
distinct numbers of a batch are looked up once, the squared differences of each of them
to all entries are tabulated, and the distances of a part are sums of rows gathered from
these tables. All sums are whole numbers, so results don't depend on how rows are dealt.

A round sends every task the codebooks (256 vectors) and gets sums and counts per entry
back, added up in Spark; the driver sees 256 rows per part, however many vectors there are.

Vectors that are null or hold null or non-finite components take no part. Neither do those
with a component beyond LIMIT, whose squares could overflow, nor those of another length
than the vector with the least vec_id. Lengths that the parts don't divide give parts that
differ by one. Repeated rows are separate vectors; a null vec_id comes first. An empty
table gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import stored, table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Greatest size of a component: squares of scaled differences, summed over 2,000 dimensions, fit 64 bits.
LIMIT = 32_768


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of all components, or null if one is null, not finite or beyond LIMIT."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LIMIT))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Stored usable rows of vectors (vec_id, label, embedding) with their whole numbers: vec_id, label, numbers."""
    numbers = whole_numbers(F.col("embedding"), scale).alias("numbers")
    usable = stored(vectors.select("vec_id", "label", numbers).where("size(numbers) > 0"), "whole-vectors")
    least = usable.orderBy("vec_id", "numbers").select(F.size("numbers").alias("n")).first()
    return usable.where(F.size("numbers") == (least["n"] if least else 0))


def borders(size: int, parts: int) -> list[int]:
    return [size * part // parts for part in range(parts + 1)]


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of values to all entries, through one dictionary per dimension."""
    total = np.zeros((len(values), len(entries)), np.int64)
    for dimension in range(values.shape[1]):
        known, code = np.unique(values[:, dimension], return_inverse=True)
        squares = (known[:, None] - entries[None, :, dimension]) ** 2
        total += squares[code]
    return total


def _nearest(values: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part: the index of the nearest entry (the lower one of equals), and its distance."""
    codes, errors = np.empty((2, len(values), len(books)), np.int64)
    cuts = borders(values.shape[1], len(books))
    for first in range(0, len(values), 4096):
        here = slice(first, first + 4096)
        for part, book in enumerate(books):
            apart = distances(values[here, cuts[part]:cuts[part + 1]], book)
            codes[here, part] = apart.argmin(axis=1)
            errors[here, part] = apart.min(axis=1)
    return codes, errors


def _sums(books: list[np.ndarray]):
    def add(frames):
        """Sums and counts of the parts that are nearest to each entry, over all rows of a task."""
        sums, counts = [np.zeros_like(book) for book in books], [np.zeros(len(book), np.int64) for book in books]
        for frame in frames:
            if len(frame):
                values = np.stack(frame["numbers"].to_numpy())
                codes, _ = _nearest(values, books)
                cuts = borders(values.shape[1], len(books))
                for part in range(len(books)):
                    np.add.at(sums[part], codes[:, part], values[:, cuts[part]:cuts[part + 1]])
                    counts[part] += np.bincount(codes[:, part], minlength=len(counts[part]))
        for part in range(len(books)):
            used = np.flatnonzero(counts[part])
            if len(used):
                yield pd.DataFrame({"part": part, "entry": used, "n": counts[part][used], "sums": list(sums[part][used])})
    return add


def trained_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks after so many rounds over all vectors (vec_id, numbers), from the first vectors by vec_id."""
    first = vectors.orderBy("vec_id", "numbers").limit(entries).select("numbers").collect()
    start = np.array([row["numbers"] for row in first], np.int64)
    cuts = borders(start.shape[1], parts)
    books = [start[:, cuts[part]:cuts[part + 1]].copy() for part in range(parts)]
    for _ in range(rounds):
        sums = vectors.select("numbers").mapInPandas(_sums(books), "part int, entry int, n long, sums array<long>")
        each = sums.select("part", "entry", "n", F.posexplode("sums").alias("position", "x"))
        added = each.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        for row in added.collect():
            books[row["part"]][row["entry"], row["position"]] = row["x"] // row["n"]
    return books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers with commas between."""
    return sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """The codebooks, and per usable row of vectors (vec_id, embedding, label): vec_id, label, code and error.

    code has two hex digits per part; error is the squared distance to the coded vector.
    """
    usable = whole_vectors(vectors, scale)
    if usable.first() is None:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = trained_codebooks(usable, parts, entries, rounds)

    def encode(numbers: pd.Series) -> pd.DataFrame:
        codes, errors = _nearest(np.stack(numbers.to_numpy()), books)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes.astype(np.uint8)], "error": errors.sum(axis=1)})

    coded = F.pandas_udf(encode, "code string, error long")
    return usable.select("vec_id", "label", coded("numbers").alias("coded")).select("vec_id", "label", "coded.*"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes per vector, what it loses, and what all vectors of the same label lose."""
    coded, books = compressed(table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
