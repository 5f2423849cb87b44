"""Frequent lines: compared with a plain search through all lines. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from labourwatch.llm import line_dedup

SCHEMA = "doc_id long, text string, row string, hash int, batch string"
WHITE = " \t\n\x0b\x0c\r"
LONG = "Subscribe to our weekly letter and never miss a single offer again"
OTHER = "Ünïcode line that is long enough to count as a key in this small test"


def plain(rows, min_length=40, min_documents=5):
    def key(line):
        return line.strip(WHITE).translate({c: c + 32 for c in range(65, 91)})

    least = float("-inf")
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(least if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = least if doc_id is None else doc_id
        kept = [line for line in lines
                if len(key(line)) < min_length or len(holders[key(line)]) < min_documents or own == max(holders[key(line)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def rows_with_oddities():
    rows = [(n, f"{LONG}\nown line {n}\n  {LONG.upper()} \t\n") for n in range(1, 9)]
    rows += [(n, f"{OTHER}\n\n{OTHER}") for n in range(20, 24)] + [(24, OTHER), (24, f"again\n{OTHER}"), (25, LONG), (25, LONG)]
    rows += [(30, None), (31, ""), (32, "\n"), (None, LONG), (None, f"x\n{OTHER}"), (33, f"{'a' * 39}\n{LONG}"), (34, "\n".join([LONG, "z"] * 3000))]
    return rows + [(n, "a" * 39) for n in range(40, 46)] + [(n, "é" * 40) for n in range(50, 56)]


def found(df):
    picked = df.selectExpr("row.doc_id", "n_lines", "n_dropped", "sha2(cast(kept as binary), 256)")
    return sorted((tuple(r) for r in picked.collect()), key=str)


@pytest.mark.parametrize("batches, fanout", [(1, 4), (5, 2)])
def test_equals_a_plain_search(spark, batches, fanout):
    rows = rows_with_oddities()
    docs = spark.createDataFrame([(*r, "kept", 1, "b") for r in rows], SCHEMA)
    result = line_dedup.without_frequent_lines(docs, batches=batches, fanout=fanout)
    assert found(result) == plain(rows)
    assert result.select("row.*").columns == docs.columns


def test_runs_hold_each_key_once_and_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for first in (30, 20, 10, 0):
        runs.add(spark.createDataFrame([(key, key, first + key) for key in (1, 2, first)], "hash long, check long, doc_id long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    keys = {r["hash"]: r["keeper"] for r in runs.levels[2][0].collect()}
    assert keys == {1: 31, 2: 32, 30: 60, 20: 40, 10: 20, 0: 0}
    assert [(r["hash"], r["documents"]) for r in runs.frequent(4).orderBy("hash").collect()] == [(1, 4), (2, 4)]
    runs.forget_tables()


def test_empty_table(spark):
    assert found(line_dedup.without_frequent_lines(spark.createDataFrame([], SCHEMA))) == []


def test_stored_documents(spark, sf0001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in line_dedup.deduplicated_lines(spark, sf0001).collect()), key=str) == plain(rows)
