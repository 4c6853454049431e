"""Finding benchmark passages in documents by winnowing.

Texts are compared as lower-cased words.  Of every ``WINDOW - GRAM + 1``
neighbouring word grams, the one with the smallest hash is a fingerprint, so any
shared span of ``WINDOW`` words shares a fingerprint at the same place.  The
documents' fingerprints are joined with those of the benchmark, and each hit is
extended to the whole windows around it by comparing words.  A window that many
items share is kept once, with the list of its items, so a phrase repeated in the
document and in the benchmark costs no comparison of all copies with all copies.

The benchmark is searched in blocks of bounded size, whose indexes are broadcast
one after another.  Most test sets fit into one block; a larger one costs another
pass over the documents per block, not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workdir import stored

WINDOW = 13
GRAM = 5
CHUNK_WORDS = 1 << 18
CHUNK_HITS = 1 << 16
BLOCK_CHARS = 1 << 23  # an index of about 50 MB, and of 130 MB at most
RESULT = "n_words long, n_hit long, hit array<long>, items array<string>"

# A text, and what earlier blocks found in it: covered spans and item ids.
Row = tuple[str | None, Iterable[int] | None, Iterable[str] | None]

# Lower-case letters, digits and everything outside ASCII, in UTF-8 bytes.
_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_MIX = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT_GAP, _ITEM_GAP = 1, 2


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased word; null has no words."""
    words = _words((text or "").encode().lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    n = max(len(words) - size + 1, 0)
    h = words[:n].copy()
    for k in range(1, size):
        h *= _MIX
        h ^= h >> np.uint64(29)
        h += words[k:n + k]
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def fingerprints(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window."""
    h = gram_hashes(words, gram)
    width = window - gram + 1
    if len(h) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lows = np.pad(_sliding(np.minimum, h, width), width - 1)  # 0 beyond the ends: never the largest
    at = np.flatnonzero(h == _sliding(np.maximum, lows, width))
    return at, h[at]


@dataclass
class Windows:
    """Distinct windows of one length: sorted hashes, a place of each, and the items that hold it.

    The items of window ``k`` are ``items[first[k]:first[k + 1]]``.
    """

    hashes: np.ndarray
    places: np.ndarray
    first: np.ndarray
    items: np.ndarray


@dataclass
class BenchmarkIndex:
    """The items' words in one array, the fingerprints of whole windows, and all windows by length.

    Items shorter than ``WINDOW`` are one window of their own length.
    """

    ids: list[str]
    words: np.ndarray
    fingerprints: np.ndarray
    windows: dict[int, Windows]


def _distinct_windows(hashes: np.ndarray, places: np.ndarray, items: np.ndarray) -> Windows:
    order = np.lexsort((items, hashes))
    hashes, places, items = hashes[order], places[order], items[order]
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    fresh = new | (np.diff(items, prepend=-1) != 0)  # an item may repeat a window
    first = np.append(np.flatnonzero(new[fresh]), fresh.sum())
    return Windows(hashes[new], places[new].astype(np.int32), first.astype(np.int32), items[fresh])


def index_benchmark(items: Iterable[tuple[object, str | None]]) -> BenchmarkIndex:
    """The index of (item id, text) rows; items without words are left out."""
    ids: list[str] = []
    parts, starts, lengths = [np.empty(0, np.uint64)], [], []
    at = 0
    for item, text in items:
        words = word_hashes(text)
        if len(words):
            parts += [words, np.full(WINDOW, _ITEM_GAP, np.uint64)]
            starts.append(at)
            lengths.append(len(words))
            ids.append(str(item))
            at += len(words) + WINDOW
    words = np.concatenate(parts)
    start, length = np.array(starts, np.int64), np.array(lengths, np.int64)
    windows = {}
    for size in np.unique(np.minimum(length, WINDOW)).tolist():
        of = np.flatnonzero(np.minimum(length, WINDOW) == size).astype(np.int32)
        many = length[of] - size + 1
        owner = np.repeat(of, many)
        places = np.arange(len(owner)) + np.repeat(start[of] - (np.cumsum(many) - many), many)
        windows[size] = _distinct_windows(gram_hashes(words, size)[places], places, owner)
    return BenchmarkIndex(ids, words, np.unique(fingerprints(words)[1]), windows)


def in_blocks(items: Iterable[tuple[object, str | None]], chars: int = BLOCK_CHARS) -> Iterator[list[tuple]]:
    """The items in lists of about ``chars`` characters; one empty list if there are none."""
    block, size = [], 0
    for item, text in items:
        if size >= chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += 1 + len(text or "")
    yield block


def _known(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in the sorted array ``known``, and where there."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    where = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = np.flatnonzero(known[where] == values)
    return hit, where[hit]


def _matches(words: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(document positions, windows of the index, length) of all windows that occur in ``words``."""
    for size, windows in index.windows.items():
        hashes = gram_hashes(words, size)
        if size == WINDOW:
            at, grams = fingerprints(words)
            hit, _ = _known(grams, index.fingerprints)
            starts = np.unique(at[hit][:, None] - np.arange(WINDOW - GRAM + 1))
            starts = starts[(starts >= 0) & (starts < len(hashes))]
        else:
            starts = np.arange(len(hashes))
        hit, window = _known(hashes[starts], windows.hashes)
        starts = starts[hit]
        for k in range(0, len(starts), CHUNK_HITS):
            here, there = starts[k:k + CHUNK_HITS], window[k:k + CHUNK_HITS]
            same = np.ones(len(here), bool)
            for j in range(size):
                same &= words[here + j] == index.words[windows.places[there] + j]
            yield here[same], there[same], size


def _items_of(found: np.ndarray, windows: Windows) -> list[int]:
    """The items that hold any of the windows ``found``."""
    held = [windows.items[a:b] for a, b in zip(windows.first[found], windows.first[found + 1])]
    return np.unique(np.concatenate(held)).tolist()


def search(rows: Iterable[Row], index: BenchmarkIndex) -> Iterator[tuple[int, int, np.ndarray, list[str]]]:
    """Per text: its words, those inside benchmark windows, their spans, and the items found.

    Spans are word positions, start and end in turn.  Those of earlier blocks are merged in.
    """
    gap = np.full(WINDOW, _DOCUMENT_GAP, np.uint64)
    waiting: list[np.ndarray] = []
    before: list[tuple] = []

    def flush() -> Iterator[tuple[int, int, np.ndarray, list[str]]]:
        words = np.concatenate([gap, *[x for w in waiting for x in (w, gap)]])
        starts = np.cumsum([WINDOW] + [len(w) + WINDOW for w in waiting])
        covered = np.zeros(len(words) + 1, np.int64)
        items: list[set[str]] = [set(() if known is None else known) for _, known in before]
        for at, (spans, _) in zip(starts, before):
            if spans is not None and len(spans):
                np.add.at(covered, at + np.asarray(spans, np.int64), np.tile([1, -1], len(spans) // 2))
        for at, found, size in _matches(words, index):
            np.add.at(covered, at, 1)
            np.add.at(covered, at + size, -1)
            text = np.searchsorted(starts, at, side="right") - 1
            edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))  # positions ascend, so texts do
            for low, high in zip(edges, edges[1:]):
                items[text[low]].update(index.ids[i] for i in _items_of(np.unique(found[low:high]), index.windows[size]))
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
        for at, w, names in zip(starts, waiting, items):
            spans = edges[slice(*np.searchsorted(edges, [at, at + len(w) + 1]))] - at
            yield len(w), int((spans[1::2] - spans[::2]).sum()), spans, sorted(names)

    size = 0
    for text, *known in rows:
        waiting.append(word_hashes(text))
        before.append(tuple(known))
        size += len(waiting[-1]) + WINDOW
        if size >= CHUNK_WORDS:
            yield from flush()
            waiting, before, size = [], [], 0
    if waiting:
        yield from flush()


def _search_block(index: Broadcast, text: Column, spans: Column, items: Column) -> Column:
    @F.pandas_udf(RESULT)
    def searched(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(search(zip(texts, spans, items), index.value)),
                            columns=["n_words", "n_hit", "hit", "items"])

    return searched(text, spans, items)


def overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
            item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``found``: what it shares with ``benchmark``.

    ``found`` is ``struct<n_words, n_hit, hit, items>``.  The state is stored between
    blocks, so that no task holds more than one block's index.
    """
    items = benchmark.select(F.col(item), F.col(item_text)).toLocalIterator()
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast("array<long>").alias("hit"),
                       F.lit(None).cast("array<string>").alias("items"))
    for i, block in enumerate(in_blocks(items, block_chars)):
        if i:
            rows = stored(rows.select("row", "found.hit", "found.items"), "benchmark-overlap")
        index = docs.sparkSession.sparkContext.broadcast(index_benchmark(block))
        rows = rows.select("row", _search_block(index, F.col("row")[text], F.col("hit"), F.col("items")).alias("found"))
    return rows


def contaminated(found: Column) -> Column:
    """Whether benchmark windows cover at least a twentieth of the words."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def report(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: words, hit words, items that occur, and the verdict.

    Null and empty texts have no words and are clean.  An empty benchmark hits nothing.
    """
    f = F.col("found")
    return overlap(docs.select(key, text), benchmark, text, block_chars=block_chars).select(
        F.col("row")[key].alias(key), f["n_words"].alias("n_words"), f["n_hit"].alias("n_hit"),
        F.size(f["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(f["items"], ","), 256).alias("items_sha256"), contaminated(f).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged."""
    clean = overlap(docs, benchmark, text, block_chars=block_chars).where(~contaminated(F.col("found")))
    return clean.select(*[F.col("row")[n].alias(n) for n in docs.columns])
