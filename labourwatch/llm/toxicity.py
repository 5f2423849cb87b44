"""Toxicity scores by FTRL-proximal logistic regression over hashed word grams.

The features of a text are its distinct words, word pairs and pairs with one word between
them (skip-grams), hashed into 2 ** 20 buckets; case and punctuation don't matter.
FTRL-proximal keeps a learning rate per coordinate and an L1 penalty, so most weights are
exactly zero and the rest are small enough to broadcast: 2 ** 20 numbers at most.

Training reads a sample of the labelled rows, `sample` in expectation, chosen by a hash of
the id. The sample is dealt to a few shards that learn in parallel; their weights are averaged.

Null and empty texts get the score of a text without features. Labels other than 0 and 1
and labels without an id are ignored; of repeated labels for an id the greatest counts.
Without labels every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import free_memory, freeing, hash_words, mix, remainder, table

BITS = 20
SAMPLE, SHARDS, PASSES = 40_000, 4, 3
THRESHOLD = 0.3
_PUNCTUATION = b".,;:!?\"'()[]{}*#%&$_-<>/\\|~=+"


def buckets(text: str | None) -> np.ndarray:
    """Buckets of the words, pairs and skip-grams of a text; bucket 0 is always there."""
    words = hash_words((text or "").encode("utf-8").lower().translate(None, _PUNCTUATION).split())
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:] + np.uint64(1))
    found = np.concatenate([words, pairs, skips]) >> np.uint64(64 - BITS)
    return np.append(found, np.uint64(0)).astype(np.int32)


def learn(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, rate: float = 1.0, smooth: float = 1.0,
          l1: float = 4.0, l2: float = 0.1) -> np.ndarray:
    """FTRL-proximal over rows of binary features: the weight of every bucket."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    # Bucket 0 is the intercept, which the penalty spares.
    penalty = np.full(1 << BITS, l1)
    penalty[0] = 0

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, (np.sign(z[at]) * penalty[at] - z[at]) / ((smooth + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    return weights(slice(None))


def _learn_shard(frame: pd.DataFrame) -> pd.DataFrame:
    order = np.lexsort((frame["doc_id"], frame["draw"]))
    w = learn([np.unique(buckets(text)) for text in frame["text"].to_numpy()[order]], frame["toxic"].to_numpy()[order])
    free_memory()
    at = np.flatnonzero(w)
    return pd.DataFrame({"bucket": at, "weight": w[at]})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, shards: int = SHARDS) -> np.ndarray:
    """Weights learned from docs (doc_id, text) and labels (doc_id, toxic)."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample / max(marked.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / float(2**52)
    # The sample is bounded by its parameter, so it can be broadcast.
    chosen = F.broadcast(marked.withColumn("draw", draw).where(F.col("draw") < share))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)))
    learned = rows.groupBy("shard").applyInPandas(_learn_shard, "bucket long, weight double")
    averaged = learned.groupBy("bucket").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    weights[averaged["bucket"]] = averaged["weight"]
    return weights


def scorer(spark: SparkSession, weights: np.ndarray):
    """A column function from text to the probability that it is toxic."""
    at = np.flatnonzero(weights)
    sent = spark.sparkContext.broadcast((at, weights[at]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << BITS)
        dense[sent.value[0]] = sent.value[1]
        for texts in freeing(batches):
            total = np.empty(len(texts))
            for row, text in enumerate(texts):
                found = buckets(text)
                # Most buckets weigh nothing, so only a few are left to make distinct.
                total[row] = dense[np.unique(found[dense[found] != 0])].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, whose labels no training reads."""
    return remainder(doc_id, 4) == 2


def trained_scorer(spark: SparkSession, data_dir: str):
    """A scorer that learned from the documents and labels of a folder, without the held-out quarter."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return scorer(spark, train(table(spark, data_dir, "documents"), labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it counts as toxic."""
    score = trained_scorer(spark, data_dir)
    return table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
