"""Vector codes: compared with a plain computation of all distances."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from labourwatch.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"
NAN, INFINITE = float("nan"), float("inf")


def plain(rows, parts=4, entries=256, rounds=4, scale=1024):
    """Codes, errors and the digest of the codebooks, by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(scale * np.array([r[1] for r in kept], np.float32).astype(float)).astype(np.int64)
    each = np.split(x, parts, axis=1)
    books = [part[:entries].copy() for part in each]

    def apart(part):
        return ((each[part][:, None] - books[part][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part in range(parts):
            nearest = apart(part).argmin(axis=1)
            for entry in set(nearest):
                own = each[part][nearest == entry]
                books[part][entry] = own.sum(axis=0) // len(own)
    last = [apart(part) for part in range(parts)]
    codes = ["".join(f"{d[n].argmin():02x}" for d in last) for n in range(len(kept))]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return [(r[0], code, int(sum(d[n].min() for d in last))) for n, (r, code) in enumerate(zip(kept, codes))], sha256(text.encode()).hexdigest()


def check(spark, rows, **settings):
    coded, books = vector_codes.compressed(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), **settings)
    want, digest = plain(rows, **settings)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == sorted(want)
    assert vector_codes.digest(books) == digest
    return coded


def test_equals_a_plain_computation(spark):
    draw = np.random.default_rng(1)
    rows = [(n, draw.normal(size=8).round(1).tolist(), n % 3) for n in range(700)]
    rows += [(1000 + n, [0.5] * 8, None) for n in range(300)]
    rows += [(2000, None, 1), (2001, [None] + [0.1] * 7, 1), (2002, [NAN] * 8, 1), (2003, [INFINITE] * 8, 1), (2004, [], 1), (2005, [0.0] * 8, 1)]
    coded = check(spark, rows)
    assert coded.where("label is null").count() == 300


def test_fewer_vectors_than_entries_and_ties(spark):
    check(spark, [(5, [1.0, 0.0, 1.0, 0.0], 1), (3, [0.0, 1.0, 0.0, 1.0], 1), (9, [1.0, 0.0, 1.0, 0.0], 2), (7, [0.5] * 4, 2)], entries=2, rounds=2)


def test_other_lengths_and_huge_components_take_no_part(spark):
    rows = [(1, [1.0] * 4, 1), (2, [1.0] * 6, 1), (3, [1e30] * 4, 1), (4, [-1.0] * 4, 1)]
    coded, _ = vector_codes.compressed(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert sorted(r["vec_id"] for r in coded.collect()) == [1, 4]


def test_empty_table(spark):
    coded, books = vector_codes.compressed(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books == []


def test_stored_embeddings(spark, sf0001):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    want, digest = plain(rows)
    got = vector_codes.compressed_embeddings(spark, sf0001).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == sorted(want)
    assert {r["codebooks_sha256"] for r in got} == {digest}
    label = dict((r[0], r[2]) for r in rows)
    for one in got[:20]:
        assert one["label_error"] == sum(r["error"] for r in got if label[r["vec_id"]] == label[one["vec_id"]])
