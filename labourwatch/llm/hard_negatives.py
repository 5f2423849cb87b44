"""Hard negatives for contrastive training, through a multiway hyperplane tree.

An anchor's positives are the rows of its label with the greatest inner products. Its hard
negatives for a positive are the best rows of other labels whose score lies in a window
below the positive's. With known lengths a window of scores is an annulus of distances
around the anchor, and so a query for the tree.

Each node of the tree has up to FAN split points; a row belongs to the nearest one, which
divides space by hyperplanes. Split points come from a sample of SAMPLE rows. Then all
rows are placed, and every split point gets the least and greatest distance to the rows
below each of its siblings. A search drops a subtree when, for any split point, the
distances that these ranges allow miss the annulus. Leaves are searched exactly, so the
result is that of comparing everything. The sample also gives each window a first lower
bound: the score that enough of its rows reach already.

Leaves are dealt out as blocks of rows against blocks of anchors. A leaf that fills with
copies of one vector is cut like any other, and a task returns a few rows per window.

Rows without a label, and vectors that are null or hold components that are null, not finite
or too large (see vector_codes), take no part; neither do those of another length than the
first by vec_id. Repeated rows are separate candidates, but never partners of an anchor with
their own vec_id; an anchor that is repeated counts once. Ties go to the lesser vec_id. An
empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourwatch.llm.shared import stored, table
from labourwatch.llm.vector_codes import whole_vectors

SCALE = 256
#: Rows that the tree is fitted on, split points of a node, and rows a leaf should hold.
SAMPLE, FAN, LEAF = 4_096, 16, 4_096
#: Rows and anchors that one task compares.
ROW_BLOCK, ANCHOR_BLOCK = 8_192, 4_096
_LOWEST, _HIGHEST = -2**62, 2**62


@dataclass
class Node:
    points: np.ndarray
    children: list[Node | int] = field(default_factory=list)
    #: Distances of split point i to the rows below child j, and squared lengths of these rows.
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None
    lengths: np.ndarray | None = None


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_squares(x)[:, None] + _squares(y)[None, :] - 2 * (x @ y.T), 0))


def split_points(rows: np.ndarray, fan: int) -> np.ndarray:
    """Distinct rows far from each other: each is the one farthest from those before it."""
    chosen, apart = [0], _apart(rows, rows[:1])[:, 0]
    while len(chosen) < fan and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, _apart(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def planted(sample: np.ndarray, fan: int, leaf: float) -> tuple[Node, list[Node], int]:
    """A tree whose leaves hold about `leaf` rows of the sample: its root, all its nodes and the number of leaves."""
    nodes: list[Node] = []
    leaves = 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(split_points(rows, fan))
        nodes.append(node)
        nearest = _apart(rows, node.points).argmin(axis=1)
        for child in range(len(node.points)):
            below = rows[nearest == child]
            if len(node.points) > 1 and len(below) > max(leaf, fan) and (below != below[0]).any():
                node.children.append(grow(below))
            else:
                node.children.append(leaves)
                leaves += 1
        return node
    return grow(sample), nodes, leaves


def walk(node: Node, rows: np.ndarray, at: np.ndarray, visit) -> None:
    """Send rows down the tree: visit(node, child, their numbers, their distances to the split points) at each step."""
    apart = _apart(rows[at], node.points)
    nearest = apart.argmin(axis=1)
    for child, below in enumerate(node.children):
        here = nearest == child
        if here.any():
            visit(node, child, at[here], apart[here])
            if isinstance(below, Node):
                walk(below, rows, at[here], visit)


def _placed(root: Node):
    def place(numbers: pd.Series) -> pd.Series:
        rows = np.stack(numbers.to_numpy()).astype(np.float64)
        leaf = np.empty(len(rows), np.int32)

        def visit(node, child, at, _):
            if not isinstance(node.children[child], Node):
                leaf[at] = node.children[child]
        walk(root, rows, np.arange(len(rows)), visit)
        return pd.Series(leaf)
    return F.pandas_udf(place, "int")


def _ranges(root: Node, nodes: list[Node]):
    def measure(frames):
        """Per node and child: distances of the rows below to all split points, and their squared lengths."""
        number = {id(node): n for n, node in enumerate(nodes)}
        found: dict[tuple[int, int], np.ndarray] = {}

        for frame in frames:
            rows = np.stack(frame["numbers"].to_numpy()).astype(np.float64) if len(frame) else np.empty((0, 1))
            squares = _squares(rows)

            def visit(node, child, at, apart):
                seen = np.column_stack([apart, squares[at]])
                now = np.stack([seen.min(axis=0), seen.max(axis=0)])
                before = found.setdefault((number[id(node)], child), now)
                found[number[id(node)], child] = np.stack([np.minimum(before[0], now[0]), np.maximum(before[1], now[1])])
            if len(rows):
                walk(root, rows, np.arange(len(rows)), visit)
        yield pd.DataFrame(
            [(node, child, value, low, high) for (node, child), (lows, highs) in found.items()
             for value, (low, high) in enumerate(zip(lows.tolist(), highs.tolist()))],
            columns=["node", "child", "value", "low", "high"])
    return measure


def fitted_tree(rows: DataFrame, sample: np.ndarray, fan: int = FAN, leaf: int = LEAF) -> tuple[Node, int]:
    """The tree for all rows (numbers), with the ranges of every subtree."""
    count = rows.count()
    root, nodes, leaves = planted(sample, fan, leaf * len(sample) / max(count, 1))
    ranges = rows.select("numbers").mapInPandas(_ranges(root, nodes), "node int, child int, value int, low double, high double")
    for node in nodes:
        k = len(node.points)
        node.least, node.greatest = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        node.lengths = np.tile([np.inf, -np.inf], (k, 1))
    for row in ranges.groupBy("node", "child", "value").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        node = nodes[row["node"]]
        if row["value"] == len(node.points):
            node.lengths[row["child"]] = row["low"], row["high"]
        else:
            node.least[row["value"], row["child"]], node.greatest[row["value"], row["child"]] = row["low"], row["high"]
    return root, leaves


def reached(root: Node, leaves: int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which leaves (columns) may hold rows whose scores with an anchor (row) lie in one of its windows."""
    out = np.zeros((len(anchors), leaves), bool)
    squares = _squares(anchors)

    def search(node: Node, at: np.ndarray) -> None:
        apart = _apart(anchors[at], node.points)
        for child, below in enumerate(node.children):
            if node.lengths[child, 0] > node.lengths[child, 1]:
                continue
            # The subtree's rows lie between these distances from the anchor, and the window's between those.
            nearest = np.maximum(node.least[:, child] - apart, apart - node.greatest[:, child]).max(axis=1)
            farthest = (apart + node.greatest[:, child]).min(axis=1)
            inner = np.sqrt(np.maximum(squares[at, None] + node.lengths[child, 0] - 2 * high[at], 0))
            outer = np.sqrt(np.maximum(squares[at, None] + node.lengths[child, 1] - 2 * low[at], 0))
            slack = 1e-6 * (1 + farthest[:, None])
            open_ = ((nearest[:, None] <= outer + slack) & (farthest[:, None] >= inner - slack) & (low[at] <= high[at])).any(axis=1)
            if open_.any():
                if isinstance(below, Node):
                    search(below, at[open_])
                else:
                    out[at[open_], below] = True
    search(root, np.arange(len(anchors)))
    return out


def _leading(scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, best: int) -> pd.DataFrame:
    """The best allowed rows (columns) per anchor (row) and window: anchor, window, id and score."""
    found = []
    for window in range(low.shape[1]):
        anchor, row = np.nonzero(allowed & (scores >= low[:, window, None]) & (scores <= high[:, window, None]))
        score, vec_id = scores[anchor, row], ids[row]
        order = np.lexsort((vec_id, -score, anchor))
        anchor, score, vec_id = anchor[order], score[order], vec_id[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        top = rank < best
        found.append(pd.DataFrame({"anchor": anchor[top], "window": window, "vec_id": vec_id[top], "score": score[top].astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def _allowed(anchors: pd.DataFrame, labels: np.ndarray, ids: np.ndarray, same: bool) -> np.ndarray:
    equal = anchors["label"].to_numpy()[:, None] == labels[None, :]
    return (equal if same else ~equal) & (anchors["anchor_id"].to_numpy()[:, None] != ids[None, :])


def search(rows: DataFrame, anchors: DataFrame, tree: tuple[Node, int], sample: pd.DataFrame, same: bool, best: int,
           row_block: int = ROW_BLOCK, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """The best rows (leaf, vec_id, label, numbers) for each window of each anchor, by score and vec_id.

    anchors: anchor_id, label, numbers, and arrays low and high with the bounds of its windows.
    same: whether to look among rows of the anchor's label, or of all others.
    Returns anchor_id, window (from 0), rank (from 1), vec_id and score.
    """
    root, leaves = tree
    seen, seen_ids, seen_labels = (np.stack(sample["numbers"]).astype(np.float64), sample["vec_id"].to_numpy(), sample["label"].to_numpy())

    def route(frames):
        for whole in frames:
            for first in range(0, len(whole), 256):
                frame = whole[first:first + 256].reset_index(drop=True)
                numbers = np.stack(frame["numbers"].to_numpy()).astype(np.float64)
                low, high = (np.stack(frame[side].to_numpy()).astype(np.float64) for side in ("low", "high"))
                top = _leading(numbers @ seen.T, _allowed(frame, seen_labels, seen_ids, same), low, high, seen_ids, best)
                bound = top.groupby(["anchor", "window"])["score"].agg(["size", "min"]).query("size == @best").reset_index()
                low[bound["anchor"], bound["window"]] = bound["min"]
                anchor, leaf = np.nonzero(reached(root, leaves, numbers, low, high))
                frame["low"] = list(low.astype(np.int64))
                yield frame.iloc[anchor].assign(leaf=leaf)

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(anchors) and len(rows):
            numbers, ids, labels = np.stack(rows["numbers"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for first in range(0, len(anchors), 256):
                frame = anchors[first:first + 256].reset_index(drop=True)
                low, high = (np.stack(frame[side].to_numpy()) for side in ("low", "high"))
                scores = np.stack(frame["numbers"].to_numpy()).astype(np.float64) @ numbers.T
                top = _leading(scores, _allowed(frame, labels, ids, same), low, high, ids, best)
                found.append(top.assign(anchor_id=frame["anchor_id"].to_numpy()[top["anchor"]])[found[0].columns])
        return pd.concat(found, ignore_index=True)

    shape = "anchor_id long, label long, numbers array<long>, low array<long>, high array<long>"
    routed = stored(anchors.select("anchor_id", "label", "numbers", "low", "high").mapInPandas(route, shape + ", leaf int"), "routed-anchors")
    # One row per leaf, and there are fewer leaves than rows in the sample.
    blocks = rows.groupBy("leaf").agg(F.ceil(F.count("*") / row_block).cast("int").alias("row_blocks")).join(
        routed.groupBy("leaf").agg(F.ceil(F.count("*") / anchor_block).cast("int").alias("anchor_blocks")), "leaf")

    def dealt(side: DataFrame, salt: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own kind, against all blocks of the other kind."""
        return (side.join(F.broadcast(blocks), "leaf")
                .withColumn(own, F.pmod(F.xxhash64(salt), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "anchor_blocks"))
    task = ["leaf", "row_block", "anchor_block"]
    compared = dealt(routed, "anchor_id", "anchor_block", "row_block").groupBy(*task).cogroup(
        dealt(rows, "vec_id", "row_block", "anchor_block").groupBy(*task)).applyInPandas(
        compare, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE, sample_size: int = SAMPLE, fan: int = FAN, leaf: int = LEAF) -> DataFrame:
    """Per anchor and positive the best rows of other labels with percent to 100 % of the positive's score.

    vectors: vec_id long, label of a whole-number type, embedding. Scores are inner products of floor(scale * x).
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    usable = whole_vectors(vectors.where("label is not null and vec_id is not null"), scale).withColumn("label", F.col("label").cast("long"))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id", "numbers").limit(sample_size).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], _RESULT)
    tree = fitted_tree(usable, np.stack(sample["numbers"]).astype(np.float64), fan, leaf)
    rows = stored(usable.withColumn("leaf", _placed(tree[0])("numbers")), "tree-leaves")
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "numbers")).alias("a")).select("anchor_id", "a.*")
    anchors = stored(anchors, "anchors")

    whole = anchors.withColumn("low", F.array(F.lit(_LOWEST))).withColumn("high", F.array(F.lit(_HIGHEST)))
    found = search(rows, whole, tree, sample, True, positives)
    partners = stored(found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")), "positives")
    score = F.col("positives.score")
    windows = anchors.join(partners, "anchor_id").select(
        "anchor_id", "label", "numbers",
        F.transform(score, lambda s: F.when(s < 0, _HIGHEST).otherwise(F.ceil(s * percent / 100).cast("long"))).alias("low"), score.alias("high"))
    # All anchors get equally many windows; those without a positive are empty.
    for side, empty in (("low", _HIGHEST), ("high", _LOWEST)):
        windows = windows.withColumn(side, F.slice(F.concat(side, F.array_repeat(F.lit(empty), positives)), 1, positives))
    below = search(rows, windows, tree, sample, False, negatives)
    return below.join(partners, "anchor_id").withColumn("positive", F.get("positives", F.col("window"))).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mined_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector's label is moved on by one before."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
