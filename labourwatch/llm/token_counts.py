"""Token counts of texts without producing tokens, by heap-driven byte-pair merging.

A chunk starts as one symbol per character, linked to its neighbours. A heap holds the
adjacent pairs whose joined text is a piece of the vocabulary; the pair of lowest rank
(best score, leftmost first) is merged until none is left. The count is the initial
symbols minus the merges, plus the extra bytes of characters that the vocabulary lacks,
which it spells byte by byte. No identifier is looked up.

Pieces hold their word separators in front only, so a text is counted as the sum of its
words, and words are remembered. Null and empty texts have no tokens. Texts are never
shortened; repeated rows get equal counts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import table

MODEL_FILE = "piece_bpe_32k.model"
SEPARATOR = "▁"
_CHUNK = re.compile(f"{SEPARATOR}+[^{SEPARATOR}]*|[^{SEPARATOR}]+")


def count_symbols(chunk: str, ranks: dict[str, int]) -> int:
    """Symbols left after all merges, with characters missing from ranks counted in bytes."""
    size = len(chunk)
    left, right, end = list(range(-1, size - 1)), list(range(1, size + 1)), list(range(1, size + 1))
    heap = [(ranks[chunk[k:k + 2]], k, k + 2) for k in range(size - 1) if chunk[k:k + 2] in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, at, stop = heappop(heap)
        after = right[at] if end[at] else size
        # A pair is stale when one of its symbols has been merged since.
        if after >= size or end[after] != stop:
            continue
        merges += 1
        end[at], end[after], right[at] = stop, 0, right[after]
        if right[at] < size:
            left[right[at]] = at
            following = end[right[at]]
            rank = ranks.get(chunk[at:following])
            if rank is not None:
                heappush(heap, (rank, at, following))
        if left[at] >= 0:
            rank = ranks.get(chunk[left[at]:stop])
            if rank is not None:
                heappush(heap, (rank, left[at], stop))
    return size - merges + sum(len(sign.encode("utf-8")) - 1 for sign in chunk if sign not in ranks)


class PieceCounter:
    """Counts the tokens of a piece model (BPE with byte fallback)."""

    WORDS = 700_000

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ordinary = [k for k in range(self.model.get_piece_size())
                    if not (self.model.is_control(k) or self.model.is_unknown(k) or self.model.is_byte(k))]
        pieces = {self.model.id_to_piece(k): self.model.get_score(k) for k in ordinary}
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in pieces.items()}
        if any(SEPARATOR in piece.lstrip(SEPARATOR) for piece in self.ranks):
            raise ValueError("the vocabulary joins words, so texts can't be counted word by word")
        # Neighbouring characters that no piece holds are never merged, so chunks can be cut there.
        self.joined = {piece[k:k + 2] for piece in self.ranks for k in range(len(piece) - 1)}
        self.known: dict[str, int] = {}

    def _count(self, chunk: str) -> int:
        known = self.known
        if len(known) >= self.WORDS:
            known.clear()
        cuts = [k for k in range(1, len(chunk)) if chunk[k - 1:k + 1] not in self.joined]
        total = 0
        for start, end in zip([0, *cuts], [*cuts, len(chunk)]):
            part = chunk[start:end]
            found = known.get(part)
            if found is None:
                found = count_symbols(part, self.ranks)
                if len(part) < 64:
                    known[part] = found
            total += found
        if len(chunk) < 64:
            known[chunk] = total
        return total

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for chunk in _CHUNK.findall(self.model.normalize(text)):
            total += known.get(chunk) or self._count(chunk)
        return total


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    """One counter per worker process and model, so that its memory of words serves all tasks."""
    return PieceCounter(model)


def token_counter(spark: SparkSession, model_path: str):
    """A column function from text to its number of tokens."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(model.value)).astype("int64")

    return count


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    count = token_counter(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.coalesce("text", F.lit(""))).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
