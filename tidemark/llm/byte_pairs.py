"""Byte-pair encoding of whole texts, and decoding, in time linear in their length.

A text is cut by the vocabulary's split pattern and each piece is encoded by itself.
A sequence of tokens is the one that merging pairs in rank order gives exactly when
every two neighbours in it are compatible, that is, when merging their joined bytes
gives those two tokens again.  So no pair is merged at all: from each place the
longest token is tried first, then the shorter ones that begin it, and when none is
compatible with the token before, that token is given up.  Places that proved dead
are never tried again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 250_000  # pieces and token pairs that a worker keeps; their results do not depend on it
REMEMBERED_CHARS = 64
IDS_PER_BATCH = 500_000


def merged(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """``piece`` after merging neighbours in rank order, with ranks under ``below`` only."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Remembered(dict):
    """The ids of pieces already met, as 32-bit numbers; short ones are kept, and all are dropped when there are many."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes with the vocabulary ``ranks``, whose single bytes rank first."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks, self.split = ranks, split
        self.tokens = {rank: token for token, rank in ranks.items()}
        halves = {rank: merged(token, ranks, rank) for token, rank in ranks.items() if len(token) > 1}
        # The two tokens that each longer one is merged from.  Tokens that merging never
        # reaches have none; they stand only for a piece equal to them.
        self.halves = {rank: (ranks[two[0]], ranks[two[1]]) for rank, two in halves.items() if len(two) == 2}

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("ranks", "split", "tokens", "halves")}

    def _prepare(self) -> None:
        """What each process builds for itself at its first text."""
        usable = {self.tokens[rank]: rank for rank in self.tokens if len(self.tokens[rank]) == 1 or rank in self.halves}
        self.widest = max(map(len, usable))
        self.shorter = {rank: next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), None)
                        for token, rank in usable.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in usable.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}  # by both ids in one number
        self.pieces = Remembered(self.encode_piece)
        self.pattern = regex.compile(self.split)

    def compatible(self, a: int, b: int) -> bool:
        """Whether the token ``b`` can follow ``a``: no merge across their border would have
        come before the merges that made them."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        holds = self.pairs[a << 32 | b] = self._border_holds(a, b)
        return holds

    def _border_holds(self, a: int, b: int) -> bool:
        before = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], before) < before:
                return False
            # Go back to the time before the later of the two was merged.  Of two equal
            # merges the left one comes first.
            later = max(a, b)
            if later not in self.halves:
                return True
            if a > b:
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text = piece.decode("latin-1")  # one character a byte
        tokens, shorter, pairs = self.tokens, self.shorter, self.pairs
        # The longest token at each place that taking only longest ones reaches.
        ahead, at = {}, 0
        for last, token in self.automaton.iter_long(text):
            ahead[at] = token
            at = last + 1

        ids: list[int] = []
        dead: set[int] = set()
        at, token, before = 0, ahead[0], -1
        while True:
            end = at + len(tokens[token])
            holds = end not in dead and (before < 0 or pairs.get(before << 32 | token))
            if holds is None:
                holds = self.compatible(before, token)
            if holds:
                ids.append(token)
                if end == len(text):
                    return ids
                at, before, token = end, token, ahead.get(end)
                if token is None:
                    token = next(self.automaton.iter_long(text[at:at + self.widest]))[1]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                dead.add(at)
                token = ids.pop()
                at -= len(tokens[token])
                before = ids[-1] if ids else -1

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written in it are ordinary text."""
        if not hasattr(self, "automaton"):
            self._prepare()
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.pattern.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def share(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """The vocabulary's codec, sent to every executor once (a few megabytes)."""
    return spark.sparkContext.broadcast(Codec(ranks))


def encode(docs: DataFrame, codec: Broadcast, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the text's token ``ids`` of every row; a null text is empty and has none."""
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids: list[np.ndarray] = []
            first = held = 0
            for n, written in enumerate(batch["t"], 1):
                ids.append(codec.value.encode(written or ""))
                held += len(ids[-1])
                if held >= IDS_PER_BATCH or n == len(batch):
                    yield pd.DataFrame({key: batch["k"].iloc[first:n].reset_index(drop=True), "ids": pd.Series(ids)})
                    ids, first, held = [], n, 0

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(tokenise, f"`{key}` {kind}, ids array<int>")


def decoded(ids: str, codec: Broadcast):
    """The bytes of a column of token ids."""
    @F.pandas_udf("binary")
    def join(column: pd.Series) -> pd.Series:
        return column.map(codec.value.decode)

    return join(ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of tokens, a digest of the ids and one of the bytes they decode to.

    Null texts count as empty, repeated rows and null keys each give their own row, and an
    empty table gives none.
    """
    codec = share(docs.sparkSession, ranks)
    return encode(docs, codec, key, text).select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", codec), 256).alias("decoded_sha256"))
