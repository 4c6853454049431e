"""Removing passages that an earlier document has too, by level-wise doubling.

The search starts with short windows, of which winnowing keeps a sample that hits
every window of the next length.  Only where a short window also occurs in another document are
windows of about twice the length compared, and so on up to ``WINDOW`` words.  At
each level a chunk of documents settles repeats among its own first and sends one
row per distinct window, so a passage found in every document never meets in one
task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import fingerprints, gram_hashes
from tidemark.workdir import stored

WINDOW = 13
SHORTEST = 7
CHUNK_WORDS = 1 << 20


def lengths(window: int = WINDOW) -> list[int]:
    """Window lengths from short to ``window``, each at most twice the one before."""
    found = [window]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def split_words(text: str) -> tuple[list[bytes], np.ndarray]:
    """The words between white space, unchanged, and their hashes."""
    words = text.encode().split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def first_windows(hashes: np.ndarray, size: int, longer: int) -> np.ndarray:
    """Hashes of a sample of ``size``-word windows that hits every ``longer`` one."""
    return fingerprints(hashes, longer, size)[1]


def longer_windows(hashes: np.ndarray, survivors: np.ndarray, before: int, size: int, sampled: bool) -> np.ndarray:
    """Hashes of the ``size``-word windows whose shorter parts all survived.

    After the sampled level, one surviving part inside is enough.
    """
    alive = np.isin(gram_hashes(hashes, before), survivors)
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if sampled:
        seen = np.concatenate(([0], np.cumsum(alive)))
        candidate = seen[size - before + 1:][:n] > seen[:n]
    else:
        candidate = alive[:n] & alive[size - before:][:n]
    return gram_hashes(hashes, size)[candidate]


def _combined(found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Rows (key, hash, settled) of a chunk; settled ones have an earlier document here."""
    keys = np.concatenate([np.full(len(h), k, np.int64) for k, h in found] or [np.empty(0, np.int64)])
    hashes = np.concatenate([h for _, h in found] or [np.empty(0, np.uint64)])
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    new_hash = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    new = new_hash | np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    group = np.cumsum(new_hash) - 1
    low = keys[new_hash][group] if len(keys) else keys
    shared = np.zeros(group[-1] + 1 if len(group) else 0, bool)
    shared[group[keys > low]] = True
    return pd.DataFrame({"key": keys, "hash": hashes.view(np.int64), "settled": keys > low,
                         "shared": shared[group] if len(group) else shared})[new]


def _level(rows: DataFrame, windows: Callable[[np.ndarray, np.ndarray | None], np.ndarray], last: bool) -> DataFrame:
    """Per key of ``rows(key, packed[, survivors])``, the hashes of its windows that live on.

    Those are windows found in another document too; at the ``last`` level, only
    those found in a document with a smaller key.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            known = batch["survivors"] if "survivors" in batch else [None] * len(batch)
            for key, packed, alive in zip(batch["key"], batch["packed"], known):
                hashes = split_words(unpack(packed))[1]
                held.append((key, windows(hashes, None if alive is None else np.asarray(alive, np.int64).view(np.uint64))))
                size += len(hashes)
                if size >= CHUNK_WORDS:
                    yield _combined(held)
                    held, size = [], 0
        if held:
            yield _combined(held)

    found = rows.mapInPandas(chunks, "key long, hash long, settled boolean, shared boolean")
    everywhere = Window.partitionBy("hash", F.when(F.col("settled"), F.col("key")))  # settled rows are spread out
    low, high = F.min("key").over(everywhere), F.max("key").over(everywhere)
    lives = F.col("settled") | (F.col("key") > low)
    if not last:
        lives = lives | F.col("shared") | (low < high)
    return (found.withColumn("lives", lives).where("lives")
            .groupBy("key").agg(F.collect_list("hash").alias("survivors")))  # no more than the document's windows


def pack(text: str | None) -> bytes:
    return zstandard.compress((text or "").encode(), 1)


def unpack(packed: bytes) -> str:
    return zstandard.decompress(packed).decode()


def kept_words(text: str, removed: np.ndarray | None, window: int = WINDOW) -> tuple[int, int, bytes]:
    """Word count, words covered by ``removed`` windows, and the other words joined by spaces."""
    words, hashes = split_words(text)
    if removed is None or not len(removed) or len(words) < window:
        return len(words), 0, b" ".join(words)
    starts = np.isin(gram_hashes(hashes, window), removed).astype(np.int64)
    covered = np.cumsum(np.pad(starts, (0, window)) - np.pad(starts, (window, 0)))[:len(words)] > 0
    return len(words), int(covered.sum()), b" ".join(w for w, c in zip(words, covered) if not c)


def remove(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its key, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    ``key`` is an integer.  Rows with the same key are one document's parts and
    never remove each other's words; rows without a key stay whole.  A null text
    has no words.
    """
    compress = F.pandas_udf(lambda texts: texts.map(pack), "binary")  # less to shuffle than the text
    packed = docs.select(F.col(key).cast("long").alias("key"), compress(F.col(text)).alias("packed"))
    keyed = packed.where(F.col("key").isNotNull())
    sizes = lengths(window)
    found = _level(keyed, lambda h, _: first_windows(h, *sizes[:2]) if len(sizes) > 1 else gram_hashes(h, window),
                   last=len(sizes) == 1)
    for i, (before, size) in enumerate(zip(sizes, sizes[1:])):
        found = _level(keyed.join(stored(found, "repeated-windows"), "key"),
                       lambda h, alive, b=before, s=size, first=i == 0: longer_windows(h, alive, b, s, first),
                       last=size == window)
    joined = packed.join(stored(found, "repeated-windows"), "key", "left")

    @F.pandas_udf("n_words long, n_removed long, kept_text string, kept_sha256 string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = (kept_words(unpack(t), None if r is None else np.asarray(r, np.int64).view(np.uint64), window)
                for t, r in zip(texts, removed))
        return pd.DataFrame([(n, gone, left.decode(), hashlib.sha256(left).hexdigest()) for n, gone, left in rows],
                            columns=["n_words", "n_removed", "kept_text", "kept_sha256"])

    kind = docs.schema[key].dataType
    return (joined.select(F.col("key").cast(kind).alias(key), cut("packed", "survivors").alias("c")).select(key, "c.*"))
