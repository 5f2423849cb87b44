"""The corpus operators over small made-up rows, odd ones included, against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from labourwatch.llm import (byte_pairs, embedding_dedup, exact_dedup, mixing, near_dedup, page_text, secret_scan,
                             token_counts, toxicity)
from labourwatch.llm.shared import components

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, size string"


def _sentence(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("ab cd efg hij klmn opq rst uvw xyz alpha beta gamma delta".split()) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, nulls, empty and long texts, a repeated row."""
    base = _sentence(1)
    texts = [base, base.replace(" ", "\n "), base + " more", _sentence(2), None, "", "  ", "one two", "one  two", _sentence(3, 30_000)]
    made = [(k, text, "en", None if k % 3 else f"s{k % 2}", "x", "y") for k, text in enumerate(texts)]
    return [*made, made[3], (None, _sentence(4), None, None, None, None), (None, _sentence(4), None, None, None, None)]


@pytest.fixture()
def docs(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none, rows):
    key = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = Counter(key(row[1]) for row in rows)
    found = exact_dedup.duplicate_groups(docs, capacity=1, max_depth=8).collect()
    assert sorted(r["group_size"] for r in found) == sorted(groups[key(row[1])] for row in rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, block_shingles=60).collect()}
    assert [found[k]["component_id"] for k in (0, 1, 2, 3, 7, 8)] == [0, 0, 0, 3, 7, 7]
    assert found[4]["n_shingles"] == 0 and found[5]["component_id"] == 5
    assert found[9]["n_shingles"] == len(near_dedup.shingles(_sentence(3, 30_000)))
    kept = near_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == 8
    assert near_dedup.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("cell", [65_536, 16])
def test_embeddings(spark, tmp_path, cell):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 16))
    vectors = np.repeat(centres, 10, axis=0) + 0.05 * draw.standard_normal((120, 16))
    made = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    made += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, made[0][1], None), (204, [1.0, 2.0], 1)]
    spark.createDataFrame(made, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "v"))
    found = embedding_dedup.near_embeddings(spark.read.parquet(str(tmp_path / "v")), cell=cell, block=7).collect()
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    assert {r["vec_id"]: r["n_links"] for r in found} == {**dict(enumerate(linked.sum(axis=1))), **dict.fromkeys(range(200, 205), 0)}


def test_embeddings_at_the_threshold_in_full_blocks(spark, tmp_path):
    draw = np.random.default_rng(4)
    centre, one, other = draw.standard_normal(64), draw.standard_normal((3000, 64)), draw.standard_normal((3000, 64))
    # A dense group: all lie near one centre, and each has a partner at a cosine just over the threshold.
    one = centre + 0.3 * one
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.9801 * one + np.sqrt(1 - 0.9801**2) * other]).astype(np.float32)
    made = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    spark.createDataFrame(made, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "v"))
    found = embedding_dedup.near_embeddings(spark.read.parquet(str(tmp_path / "v"))).collect()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert links.min() >= 1
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(links))


def test_mixing(docs, none, spark):
    made = [(k, "w " * (k % 50 + 1), "en", f"s{k % 4}", None, None) for k in range(4000)]
    sized = mixing.sizes(spark.createDataFrame(made, SCHEMA))
    plan = mixing.plan_copies(sized)
    taken = sized.join(plan, "source").groupBy("source").agg(
        F.sum(mixing.copies() * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("words").alias("words")).collect()
    assert sum(r["target"] for r in taken) == pytest.approx(1.5 * sum(r["words"] for r in taken))
    assert all(abs(r["taken"] - r["target"]) <= 50 for r in taken)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_byte_pairs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as file:
        ranks = byte_pairs.read_ranks(file)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder, tokens, draw = byte_pairs.Encoding(ranks), byte_pairs.tokens_of(ranks), random.Random(1)
    signs = list(" \t\n\r  \x85\x1cab  the'sreABC12٣é你好🙂　 .,!-́\x00")
    texts = ["", "word" * 5000, "a" * 3001, " " * 900, *("".join(draw.choices(signs, k=draw.randint(0, 20))) for _ in range(3000)),
             *("".join(draw.choices("aehinrst", k=draw.randint(50, 700))) for _ in range(300))]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert "".join(byte_pairs.decoded(ids, tokens, part=3)) == text
    assert coder.encode([None]) == [b""] and coder.encode([]) == []


def test_byte_pairs_returns_long_texts_in_small_parts(spark):
    code = byte_pairs.coder(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    # Made-up texts.
    texts = [f"{k} " + "some words of a long text " * 400 for k in range(200)] + [None, "", "é" * 600_000, "end"]
    found = list(code.func(iter([pa.array(texts)])))
    assert pa.concat_arrays(found).field("text").to_pylist() == [text or "" for text in texts]
    assert all(len(part) == 1 or part.nbytes < 2_000_000 for part in found)


def test_token_counts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    library, counter, draw = sentencepiece.SentencePieceProcessor(model_proto=model), token_counts.PieceCounter(model), random.Random(1)
    signs = [*" \t\n  ▁ab  the'sreABC12٣é你好🙂 .,!-", "<s>", "<0x0A>"]
    for text in ["", "word" * 5000, *("".join(draw.choices(signs, k=draw.randint(0, 20))) for _ in range(3000))]:
        assert counter(text) == len(library.encode(text))
    assert counter(None) == 0


def test_secrets(spark):
    """The credentials are made up for the test."""
    texts = ["é🙂 Password: abcdef12 token=abc secret:token :abcdefgh", "AKIA" + "Q7" * 8 + " AKIASHORT", "0123456789abcdef01234567", None, ""]
    found = secret_scan.find_secrets(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found}
    assert spans == {0: [("assign", 3, 21)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [], 4: []}
    assert secret_scan.trigram_query(secret_scan.RULES[1]) == [["AKI", "KIA"]]
    assert secret_scan.trigram_query(secret_scan.RULES[2]) == []


def test_page_text(spark):
    page = ("<html><body><nav>menu</nav><div class='cookie-notice'>agree</div><article class=post><h1>A &amp; B</h1><p>one <b>t</b>wo"
            "<p>three<br>four</article><div id=comments>reader</div><footer>end</footer><script>x('<p>')</script></body></html>")
    made = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "<p>"), (4, "x", "plain  text")]
    found = page_text.main_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "A & B one two three four", 2: "", 3: "", 4: "plain text"}


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "no-sidebar", "search-layout"])
def test_wrappers_named_after_boilerplate_keep_their_text(wrapper):
    page = (f"<body><div class='{wrapper}'><article><header class='entry-header'><h1>Head</h1></header><p>the text of the article</article>"
            "<div class=sidebar>more to read</div><div id=comments><p>a reader<p>and another</div></div><div>imprint</div></body>")
    assert page_text.extract(page, None) == "Head the text of the article"
    assert page_text.extract("<div class='widget'><main>short</main></div><p>outside of it", None) == "short"
    assert page_text.extract("<div>the text</div><div id=comments><p>much longer than that<p>and another</div>", None) == "the text"
    assert page_text.extract("<div class=ad>longer than the article</div><article>the text</article>", None) == "the text"


def test_text_beside_the_largest_container_stays(spark):
    page = ("<body><div id=top><a href=/>home</a><a href=/news>all the news</a></div><div class=post><h1>Head</h1><p>lead</p>"
            f"<div class=post-body>{'long text ' * 40}</div><div class=comments>{'a reader ' * 40}</div></div>"
            "<div>imprint</div><footer>address and telephone</footer></body>")
    made = [(k, f"http://a.example/{k}", page) for k in range(3)]
    found = page_text.main_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {("Head lead " + "long text " * 40).strip()}


def test_toxicity_learns_words_and_ignores_the_rest(spark):
    made = [(k, _sentence(k, 30) + (" vile" if k % 10 == 0 else "")) for k in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(3000)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    tests = spark.createDataFrame([("abc vile def",), ("abc def",), (None,), ("",)], "text string")
    bad, good, null, empty = (r[0] for r in tests.coalesce(1).select(score("text")).collect())
    assert bad > 0.5 > 0.3 > good and null == empty


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, near_dedup.keep_one_each])
def test_rows_keep_their_numbers_when_the_input_is_cut_anew(spark, tmp_path, drop):
    """The last scan happens after the number of partitions changed, as when executors are lost."""
    texts = [_sentence(n // 2) for n in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12).write.parquet(str(tmp_path / "docs"))
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    try:
        kept = drop(spark.read.parquet(str(tmp_path / "docs")))
        spark.conf.set(setting, "1")
        assert sorted(r["text"] for r in kept.collect()) == sorted(set(texts))
    finally:
        spark.conf.set(setting, before)
