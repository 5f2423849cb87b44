"""Prepare a text corpus for training a language model.

Five stages, each applied to all that the one before it kept: toxic documents go, then
repeated texts, then near copies; sources are mixed to target weights; and the texts are
encoded as tokens. A stage takes (spark, docs, data_dir) and returns a DataFrame; its
result is written and reread before the next one starts, so a lost executor costs one stage
at most. All stages but the last return the columns of their input.

Null texts count as empty. Empty tables pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm import byte_pairs, exact_dedup, mixing, near_dedup, toxicity
from labourwatch.llm.shared import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity under the threshold, by a model that learned from the labels in data_dir."""
    score = toxicity.trained_scorer(spark, data_dir)
    return docs.where(score(docs["text"]) < toxicity.THRESHOLD)


def drop_repeated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their five-word shingles or more."""
    return near_dedup.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: 150 % of all words, shared among sources by weight."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token identifiers (little-endian unsigned 32-bit), and whether decoding them gives the text back."""
    code = byte_pairs.coder(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    text = F.coalesce("text", F.lit(""))
    coded = docs.select("doc_id", "lang", "source", text.alias("text"), code(text).alias("coded"))
    return coded.select("doc_id", "lang", "source", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids",
                        (F.col("coded.text") == F.col("text")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_repeated),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of data_dir after all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
