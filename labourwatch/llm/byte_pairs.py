"""Byte-level BPE: encoding by a finite-state transducer, and streaming decoding.

The merges are compiled into a transducer that reads a piece of text byte by byte and
emits tokens. Its state is the longest run of bytes just read that some token begins with.
This tells which tokens can end here, and where the tokens to come can begin. It rests on
a property of byte-pair merging: a sequence of tokens is the encoding of its bytes exactly
when every two neighbours are the encoding of theirs. So just one of the tokens that end
at a byte fits the one before it. A token is emitted once all beginnings still open agree
on it, which takes a few bytes more. States and moves are made when a text first needs
them and then remembered; there are no more of them than token beginnings times 256.

Decoding turns identifiers into bytes and these into text by an incremental UTF-8 decoder,
which keeps the first bytes of a character until the rest has come.

Null texts encode like empty ones, to no tokens. Texts of any length are encoded whole;
repeated texts give equal results. Memories of token pairs and words are bounded.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import freeing, table

#: How texts are split before merging: English clitics, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class Transducer:
    """Encodes pieces of bytes under merge ranks (token bytes to rank, the rank being the identifier)."""

    PAIRS = 4_000_000
    WAIT = 256

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.begins = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        # The two tokens whose merge makes a token. Tokens that merging can't reach have none.
        self.parts = {rank: parts for token, rank in ranks.items() if len(token) > 1 and len(parts := self.merge(token, rank)) == 2}
        # A state is known by the bytes it stands for. The tokens that can end there, longest
        # first, lie in a row in end_rank and end_size, from `first` on.
        self.read = [b""]
        self.number = {b"": 0}
        self.moves = np.full((1024, 256), -1, np.int32)
        self.first = np.zeros(1024, np.int64)
        self.end_rank, self.end_size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pairs, self.fits = np.array([-1]), np.array([True])

    def merge(self, piece: bytes, below: int = 1 << 40) -> list[int]:
        """Plain merging of a short piece by the ranks below a limit, the definition that the transducer follows."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        rank_of = self.ranks.get
        while len(parts) > 1:
            found = [rank_of(a + b, below) for a, b in zip(parts, parts[1:])]
            rank = min(found)
            if rank >= below:
                break
            at = found.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: goes back through their merges and looks for an earlier one across the border."""
        left_until = right_until = 1 << 40
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            # Of equal merges the leftmost comes first.
            if across is not None and across < left_until and across <= right_until:
                return False
            if left in self.parts and (left > right or right not in self.parts):
                left_until, left = left, self.parts[left][1]
            elif right in self.parts:
                right_until, right = right, self.parts[right][0]
            else:
                return True

    def _all_fit(self, before: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Whether each token can follow the one before it (-1: none), by remembered pairs."""
        pairs = np.where(before < 0, -1, before << 32 | ranks)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        missing = self.pairs[at] != pairs
        if missing.any():
            if len(self.pairs) > self.PAIRS:
                self.pairs, self.fits = self.pairs[:1], self.fits[:1]
                return self._all_fit(before, ranks)
            new = np.unique(pairs[missing])
            fits = [self._fit(pair >> 32, pair & 0xFFFFFFFF) for pair in new.tolist()]
            where = np.searchsorted(self.pairs, new)
            self.pairs, self.fits = np.insert(self.pairs, where, new), np.insert(self.fits, where, fits)
            at = np.searchsorted(self.pairs, pairs)
        return self.fits[at]

    def _make(self, state: int, byte: int) -> None:
        """Make a move, and the state that it leads to if that is new."""
        read = self.read[state] + bytes((byte,))
        while read not in self.begins:
            read = read[1:]
        number = self.number.get(read)
        if number is None:
            number = self.number[read] = len(self.read)
            self.read.append(read)
            if number == len(self.moves):
                self.moves = np.concatenate([self.moves, np.full_like(self.moves, -1)])
                self.first = np.concatenate([self.first, self.first])
            self.first[number] = len(self.end_rank)
            ends = [(rank, len(read) - k) for k in range(len(read))
                    if (rank := self.ranks.get(read[k:])) is not None and (rank in self.parts or k == len(read) - 1)]
            self.end_rank = np.append(self.end_rank, [rank for rank, _ in ends])
            self.end_size = np.append(self.end_size, [size for _, size in ends])
        self.moves[state, byte] = number

    def _step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        after = self.moves[states, read]
        if (after < 0).any():
            for step in np.unique(states[after < 0] << 8 | read[after < 0]).tolist():
                self._make(step >> 8, step & 255)
            after = self.moves[states, read]
        return after.astype(np.int64)

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """Identifiers of many short pieces, which are read side by side, a byte of each at a time."""
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k]))
        lengths = np.array([len(pieces[k]) for k in order])
        start = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join([pieces[k] for k in order]), np.uint8).astype(np.int64)
        # Per position and piece: the last token of the encoding up to there, and its size.
        last = np.full((lengths[0] + 1, len(pieces)), -1, np.int32)
        sizes = np.zeros(last.shape, np.uint8)
        states = np.zeros(len(pieces), np.int64)
        for k in range(lengths[0]):
            rows = np.arange(np.searchsorted(-lengths, -k))
            states = self._step(states[:len(rows)], text[start[:len(rows)] + k])
            at = self.first[states]
            while len(rows):
                rank, size = self.end_rank[at], self.end_size[at]
                fits = self._all_fit(last[k + 1 - size, rows].astype(np.int64), rank)
                last[k + 1, rows[fits]], sizes[k + 1, rows[fits]] = rank[fits], size[fits]
                rows, at = rows[~fits], at[~fits] + 1
        # From the last position back to the first; a piece has no more tokens than bytes.
        tokens, stop = np.zeros(len(text), "<u4"), start + lengths
        begin, at, rows = stop.copy(), lengths.copy(), np.arange(len(pieces))
        while len(rows):
            begin[rows] -= 1
            tokens[begin[rows]] = last[at[rows], rows]
            at[rows] -= sizes[at[rows], rows]
            rows = rows[at[rows] > 0]
        ids, out = tokens.tobytes(), [b""] * len(pieces)
        for k, first, end in zip(order, (4 * begin).tolist(), (4 * stop).tolist()):
            out[k] = ids[first:end]
        return out

    def encode_long(self, piece: bytes) -> bytes:
        """Identifiers of one piece of any length, emitted as soon as they are certain."""
        out: list[int] = []
        last, sizes, state, known = [-1], [0], 0, {}
        for byte in piece:
            if self.moves[state, byte] < 0:
                self._make(state, byte)
            state = int(self.moves[state, byte])
            at = int(self.first[state])
            while True:
                rank, size = int(self.end_rank[at]), int(self.end_size[at])
                at += 1
                if size > len(last):
                    continue
                before = last[-size]
                if before < 0:
                    break
                if (before, rank) not in known:
                    known[before, rank] = self._fit(before, rank)
                if known[before, rank]:
                    break
            last.append(rank)
            sizes.append(size)
            if not len(last) % self.WAIT:
                self._emit(out, last, sizes, self._agreed(sizes, len(self.read[state])))
        self._emit(out, last, sizes, len(last) - 1)
        return np.array(out, "<u4").tobytes()

    @staticmethod
    def _agreed(sizes: list[int], open_bytes: int) -> int:
        """The last position where all readings have a border: the next token may begin at any of the open bytes."""
        borders = set(range(max(0, len(sizes) - 1 - open_bytes), len(sizes)))
        while len(borders) > 1:
            latest = max(borders)
            borders.remove(latest)
            borders.add(latest - sizes[latest])
        return borders.pop()

    @staticmethod
    def _emit(out: list[int], last: list[int], sizes: list[int], border: int) -> None:
        found, at = [], border
        while at:
            found.append(last[at])
            at -= sizes[at]
        out += reversed(found)
        del last[:border], sizes[:border]


class Encoding:
    """Encodes texts to identifiers and back. Identifiers are little-endian unsigned 32-bit integers."""

    WORDS = 300_000
    SHORT = 64
    #: So many characters are encoded together, or one text if it is longer.
    TOGETHER = 500_000

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}
        # A space before a visible sign always starts a piece, so texts can be cut there.
        self.cut = re.compile(r"(?= \S)")

    def _learn(self, words: set[str]) -> None:
        """Remember the identifiers of new words. A piece that is a token itself stays whole."""
        pieces = {word: self.split.findall(word) for word in words}
        ids, short = {}, []
        for piece in {piece for found in pieces.values() for piece in found}:
            read = piece.encode("utf-8")
            if read in self.transducer.ranks:
                ids[piece] = self.transducer.ranks[read].to_bytes(4, "little")
            elif len(read) <= self.SHORT:
                short.append(piece)
            else:
                ids[piece] = self.transducer.encode_long(read)
        if short:
            ids.update(zip(short, self.transducer.encode_short([piece.encode("utf-8") for piece in short])))
        for word, found in pieces.items():
            self.known[word] = ids[found[0]] if len(found) == 1 else b"".join([ids[piece] for piece in found])

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.WORDS:
            self.known.clear()
        cut = [self.cut.split(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > self.SHORT:
                del self.known[word]
        return out

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        out, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > self.TOGETHER:
                out += self._encode_together(some)
                some, size = [], 0
        return out + self._encode_together(some)


def decoded(ids: bytes, tokens: list[bytes], part: int = 65_536) -> Iterator[str]:
    """Text of identifiers by the bytes of each token, piece by piece; invalid bytes become replacement characters."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, "<u4")
    for start in range(0, len(numbers), part):
        yield decoder.decode(b"".join(map(tokens.__getitem__, numbers[start:start + part].tolist())))
    yield decoder.decode(b"", final=True)


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: token bytes in base64, a space, the rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokens_of(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every identifier."""
    tokens = {rank: token for token, rank in ranks.items()}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


@lru_cache(maxsize=2)
def _coding(content: bytes) -> tuple[Encoding, list[bytes]]:
    """One encoding per worker process and rank file, so that its word memory serves all tasks."""
    ranks = read_ranks(content.splitlines())
    return Encoding(ranks), tokens_of(ranks)


def in_parts(texts: pa.Array, size: int = Encoding.TOGETHER) -> Iterator[list[str | None]]:
    """The texts in order, in lists of up to `size` bytes, or of one text if it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        stop = max(stop, first + 1)
        yield texts[first:stop].to_pylist()
        first = stop


def coder(spark: SparkSession, ranks_path: str):
    """A column function from text to its identifiers (ids) and the text that these decode to (text).

    Both happen in one process, as each further one takes room of an executor."""
    with open(ranks_path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids binary, text string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, tokens = _coding(content.value)
        for texts in freeing(batches):
            # A batch can hold 10,000 long texts; only a small part of them is unpacked at a time.
            for some in in_parts(texts):
                ids = encoding.encode(some)
                text = ["".join(decoded(x, tokens)) for x in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(text, pa.string())], ["ids", "text"])

    # Spark copies a deterministic function into each of its uses, so texts would be encoded once for each.
    return code.asNondeterministic()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the identifiers and digest of the decoded text of every document."""
    code = coder(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = table(spark, data_dir, "documents").select("doc_id", code(F.coalesce("text", F.lit(""))).alias("coded"))
    return coded.select(
        "doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
