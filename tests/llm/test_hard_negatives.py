"""Hard negatives: compared with sorting all rows for every anchor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from labourwatch.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, leaf string, rank string"


def plain(rows, is_anchor, positives=5, negatives=5, percent=80):
    kept = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    x = np.floor(256 * np.array([r[2] for r in kept], np.float32).astype(float)).astype(np.int64)
    out = []
    for anchor_id in sorted({r[0] for r in kept if is_anchor(r[0])}):
        at = next(n for n, r in enumerate(kept) if r[0] == anchor_id)
        order = sorted((-int(s), r[0], r[1]) for s, r in zip(x @ x[at], kept) if r[0] != anchor_id)
        for minus, positive_id, _ in [o for o in order if o[2] == kept[at][1]][:positives]:
            window = [o for o in order if o[2] != kept[at][1] and percent * -minus <= 100 * -o[0] <= 100 * -minus]
            out += [(anchor_id, positive_id, rank, o[1], -minus, -o[0]) for rank, o in enumerate(window[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **settings):
    vectors = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **settings).collect())


def clustered(count, size=6, seed=2):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size))
    rows = centres[draw.integers(0, 12, count)] + 0.15 * draw.normal(size=(count, size))
    return [(n, int(draw.integers(0, 3)), row.tolist()) for n, row in enumerate(rows / np.linalg.norm(rows, axis=1, keepdims=True))]


def test_equals_sorting_all_rows(spark):
    rows = clustered(900)
    # Copies of one vector, rows that take no part, and a repeated row.
    rows += [(1000 + n, n % 2, rows[7][2]) for n in range(300)]
    rows += [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [None] * 6), (2030, 1, [float("nan")] * 6), (None, 1, [1.0] * 6), rows[10], rows[11]]
    assert mined(spark, rows, sample_size=200, fan=4, leaf=60) == plain(rows, lambda n: n % 10 == 0)


def test_few_rows_zero_vectors_and_no_partner(spark):
    rows = [(10, 1, [1.0, 0.0]), (11, 1, [0.5, 0.5]), (12, 2, [0.45, 0.0]), (20, 3, [0.0, 0.0]), (30, 4, [-1.0, 0.0]), (31, 4, [1.0, 0.0])]
    assert mined(spark, rows) == plain(rows, lambda n: n % 10 == 0)


def test_empty_table(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, None, [1.0])]) == []


def test_tree_skips_leaves_but_none_that_hold_an_answer(spark):
    rows = np.floor(256 * np.array([r[2] for r in clustered(2000)]))
    frame = spark.createDataFrame([(row.astype(int).tolist(),) for row in rows], "numbers array<long>")
    root, leaves = mining.fitted_tree(frame, rows[:500], fan=4, leaf=100)
    place = np.empty(len(rows), int)

    def visit(node, child, at, _):
        if isinstance(node.children[child], int):
            place[at] = node.children[child]
    mining.walk(root, rows, np.arange(len(rows)), visit)
    anchors = rows[:50]
    low, high = np.full((50, 1), 50_000.0), np.full((50, 1), 60_000.0)
    open_ = mining.reached(root, leaves, anchors, low, high)
    scores = anchors @ rows.T
    for anchor, row in zip(*np.nonzero((scores >= low) & (scores <= high))):
        assert open_[anchor, place[row]]
    assert open_.mean() < 0.6
