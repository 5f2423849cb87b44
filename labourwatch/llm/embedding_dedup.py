"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Every vector is projected on many random lines. Two vectors at the similarity threshold
lie close on almost every line, two unrelated ones only on some. Vectors are sorted along
the first line; for each query only those within reach of it are looked at, the lines on
which a pair lies within a query-centred window are counted, and pairs that reach a count are
verified by their cosine in double precision. The window is twice the distance at the
threshold. The reach, over five times that distance, and the count are calibrated so that
together they miss a pair at the threshold with a probability under 1 in a million.

Only vectors with equal labels and dimensions meet. Labels with more vectors than CELL
are first cut into cells by the signs of further projections, repeated over enough tables
that the same recall holds; a pair is counted only in the first table where it shares a
cell. Cells are dealt out as pairs of blocks, so neither a hot label nor a dense group of
copies lands in one task, and tasks return counts and ties, never lists of pairs.

Null or zero vectors, vectors with null or non-finite components and vectors without a
label link with nothing; they are their own component. Repeated rows are separate vectors.
"""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import components, in_block_pairs, matrix_components, numbered, stored, table

LINES = 24
MISS = 1e-6
#: Vectors per cell that are compared with each other, and vectors per block of a task.
CELL, BLOCK = 65_536, 2_048


def calibrate(cosine: float, lines: int = LINES, miss: float = MISS) -> tuple[float, float, int]:
    """Reach on the first line, half-width of the window, and the collisions that pairs at the threshold have.

    A tenth of the misses is left to the reach, as nothing makes up for a pair outside it.
    """
    apart = sqrt(2 - 2 * cosine)
    reach = apart * NormalDist().inv_cdf(1 - miss / 20)
    near = erf(2 / sqrt(2))
    below, least = 0.0, 0
    while True:
        below += comb(lines, least) * near**least * (1 - near) ** (lines - least)
        if below > 0.9 * miss:
            return reach, 2 * apart, least
        least += 1


def tables_for(rows: int, cosine: float, cell: int = CELL, miss: float = MISS) -> tuple[int, int]:
    """Sign bits that cut `rows` vectors into cells of about `cell`, and the tables that keep the recall."""
    bits = max(0, ceil(log(max(rows, 1) / cell, 2)))
    together = (1 - acos(cosine) / pi) ** bits
    return bits, 1 if bits == 0 else ceil(log(miss) / log(1 - together))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(bits: int, tables: int):
    def cells(vectors: pd.Series) -> pd.Series:
        """Cell number in each table: the signs of the table's projections, read as bits."""
        out = np.zeros((len(vectors), tables), np.int64)
        dims = vectors.map(len)
        for dim in dims.unique():
            here = (dims == dim).to_numpy()
            lines = np.random.default_rng(5).standard_normal((dim, tables * bits))
            signs = (_unit(vectors[here]) @ lines > 0).reshape(-1, tables, bits)
            out[here] = signs @ (1 << np.arange(bits))
        return pd.Series(list(out))
    return F.pandas_udf(cells, "array<long>")


def _count(cosine: float, lines: int):
    reach, width, least = calibrate(cosine, lines)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        x = _unit(frame["embedding"])
        on = (x @ np.random.default_rng(3).standard_normal((x.shape[1], lines))).astype(np.float32)
        cells, level = np.stack(frame["cells"].to_numpy()), int(frame["level"].iloc[0])
        a, b = (np.flatnonzero(frame[side]) for side in ("in_a", "in_b"))
        same = frame["block_a"].iloc[0] == frame["block_b"].iloc[0]
        a, b = a[np.argsort(on[a, 0])], b[np.argsort(on[b, 0])]
        links, label = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for first in range(0, len(a), 256):
            query = a[first:first + 256]
            low, high = np.searchsorted(on[b, 0], [on[query[0], 0] - reach, on[query[-1], 0] + reach])
            window = b[low:high]
            if not len(window):
                continue
            hits = np.zeros((len(query), len(window)), np.uint8)
            for line in range(lines):
                hits += np.abs(on[query, line][:, None] - on[window, line][None, :]) <= width
            linked = hits >= least
            for earlier in range(level):
                linked &= cells[query, earlier][:, None] != cells[window, earlier][None, :]
            linked &= query[:, None] != window[None, :]
            if linked.any():
                linked &= x[query] @ x[window].T >= cosine
                links[query] += linked.sum(axis=1)
                if not same:
                    links[window] += linked.sum(axis=0)
                label = matrix_components(linked, query, window, label)
        return pd.DataFrame({"row_id": frame["row_id"], "links": links, "tied": frame["row_id"].to_numpy()[label]})
    return count


def near_embeddings(vectors: DataFrame, cosine: float = 0.98, lines: int = LINES, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """Per row of vectors (vec_id, embedding array<float>, label): vec_id, n_links, component_id and kept.

    Rows are linked when their labels are equal and their cosine is at least `cosine`. component_id
    is the least vec_id reachable over links.
    """
    rows = numbered(vectors.select("vec_id", "embedding", "label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
        & F.exists("embedding", lambda x: x != 0)).withColumn("dim", F.size("embedding"))
    most = usable.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(most, cosine, cell)
    cells = _cells(bits, tables)("embedding") if bits else F.array(F.lit(0).cast("long"))
    placed = usable.withColumn("cells", cells).select("*", F.posexplode("cells").alias("level", "cell"))
    group = ["label", "dim", "level", "cell"]
    dealt = in_block_pairs(placed, group, F.lit(1), block, F.col("row_id"))
    counted = stored(
        dealt.groupBy(*group, "block_a", "block_b").applyInPandas(_count(cosine, lines), "row_id long, links long, tied long")
        .where("links > 0 or row_id <> tied"), "embedding-links")
    joined = components(counted.select(F.col("row_id").alias("a"), F.col("tied").alias("b")))
    links = counted.groupBy(F.col("row_id").alias("node")).agg(F.sum("links").alias("n_links"))
    linked = rows.select("row_id", "vec_id").join(
        joined.join(links, "node"), F.col("row_id") == F.col("node"), "left")
    least = linked.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return linked.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors, and the vector of each group that stays."""
    return near_embeddings(table(spark, data_dir, "embeddings"))
