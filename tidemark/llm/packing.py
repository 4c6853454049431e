"""Packing tokenised documents into as few fixed-length sequences as possible.

Only piece lengths matter for packing, and there are at most ``capacity`` of
them.  So the plan is made from a table of counts per length, whatever the size
of the corpus, and every piece then finds its own place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.byte_pairs import SPLIT, Codec
from tidemark.workdir import stored

CAPACITY = 1024
END_ID = 2
# The vocabulary's special tokens, which its rank file leaves out.
SPECIAL = {"<|endoftext|>": 50256}
# The fast tokenizer gives up on runs of white space of about a million characters.
LONG_GAP = re.compile(r"\s{100000}")
SEARCH_STEPS = 6000
FILLING_STEPS = 300
PIECES_PER_GROUP = 200_000

Filling = tuple[int, ...]
PIECE = "piece int, start long, length long, ids_crc32 long"


# ---- planning, on counts per length ----

def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing on counts: fillings and how many sequences hold each."""
    open_bins: dict[Filling, int] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        fitting = sorted((f for f in open_bins if sum(f) + size <= capacity), key=sum, reverse=True)
        for filling in fitting:
            if not left:
                break
            fits = (capacity - sum(filling)) // size
            bins = open_bins.pop(filling)
            full, rest = min(bins, left // fits), 0
            if full < bins:
                rest = left - full * fits
            for number, items in ((full, fits), (1 if rest else 0, rest), (bins - full - (1 if rest else 0), 0)):
                if number:
                    key = filling + (size,) * items
                    open_bins[key] = open_bins.get(key, 0) + number
            left -= full * fits + rest
        each = capacity // size
        for number, items in ((left // each, each), (1 if left % each else 0, left % each)):
            if number:
                key = (size,) * items
                open_bins[key] = open_bins.get(key, 0) + number
    return list(open_bins.items())


def fillings(room: int, counts: dict[int, int], spare: int) -> list[tuple[int, Filling]]:
    """Undominated ways to fill ``room``, as (waste, sizes), the least waste first.

    A filling is dominated when another item fits into it, or when some of its
    items could be swapped for one item at least as large as all of them.  Ways
    that waste more than ``spare`` are cut off.
    """
    if counts.get(room):
        return [(0, (room,))]  # one item that fits exactly dominates everything else
    mask = sum(1 << s for s, n in counts.items() if n and s <= room)
    found: list[tuple[int, Filling]] = []
    steps = 0

    def largest(limit: int) -> int:
        return max((mask & ((2 << limit) - 1)).bit_length() - 1, 0) if limit > 0 else 0

    def complete(left: int, chosen: Filling) -> bool:
        """Whether no size with copies left fits into what is left."""
        size = largest(left)
        while size and chosen.count(size) >= counts[size]:
            size = largest(size - 1)
        return not size

    def extend(left: int, top: int, skipped: int, chosen: Filling) -> None:
        nonlocal steps
        size = largest(min(left, top))
        while size and steps < FILLING_STEPS:
            steps += 1
            if chosen.count(size) < counts[size]:
                extend(left - size, size, skipped, (*chosen, size))
                skipped = size
            size = largest(size - 1)
        if (not skipped or left < skipped) and left <= spare and complete(left, chosen) or not chosen and not found:
            found.append((left, chosen))

    extend(room, room, 0, ())
    found = sorted(set(found), key=lambda f: (f[0], len(f[1])))[:24]

    def dominated(a: Filling, b: Filling) -> bool:
        rest_a, rest_b = list(a), list(b)
        for size in b:
            if size in rest_a:
                rest_a.remove(size)
                rest_b.remove(size)
        return len(rest_b) == 1 and bool(rest_a) and sum(rest_a) <= rest_b[0]

    return [x for i, x in enumerate(found) if not any(dominated(x[1], y[1]) for y in found[:i])]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Sequences for ``counts[size]`` pieces of each size, by bin completion.

    Depth-first branch and bound: take the largest piece left, try its
    undominated fillings, use each as often as the counts allow, and turn back
    once the waste so far rules out an improvement.  Best-fit solutions of the
    start and of what is left along the way serve as incumbents.  The search ends
    at the lower bound or after ``SEARCH_STEPS`` nodes with the best one found.
    """
    counts = {int(s): int(n) for s, n in counts.items() if n}
    total = sum(s * n for s, n in counts.items())
    least = max(-(-total // capacity), sum(n for s, n in counts.items() if 2 * s > capacity))
    best = best_fit(counts, capacity)
    best_size = sum(n for _, n in best)
    path: list[tuple[Filling, int, int]] = []
    options: list[list[tuple[int, Filling]]] = []
    waste = steps = 0

    def spare() -> int:
        return (best_size - 1) * capacity - total - waste

    while best_size > least and steps < SEARCH_STEPS:
        if len(options) == len(path):  # a new node
            steps += 1
            largest = max((s for s, n in counts.items() if n), default=0)
            if not largest or steps % 100 == 0:
                rest = best_fit({s: n for s, n in counts.items() if n}, capacity)
                size = sum(t for _, t, _ in path) + sum(n for _, n in rest)
                if size < best_size:
                    best, best_size = [(f, t) for f, t, _ in path] + rest, size
            if largest:
                counts[largest] -= 1
                found = fillings(capacity - largest, counts, spare())
                counts[largest] += 1
                options.append([(w, (largest, *f)) for w, f in reversed(found)])
            else:
                options.append([])
        if options[-1]:
            lost, filling = options[-1].pop()
            times = min(counts[s] // filling.count(s) for s in filling)
            if times and lost * times <= spare():
                for s in filling:
                    counts[s] -= times
                waste += lost * times
                path.append((filling, times, lost))
        else:
            options.pop()
            if not path:
                break
            filling, times, lost = path.pop()
            for s in filling:
                counts[s] += times
            waste -= lost * times
    return best


# ---- tokenising, ranking and placing, on Spark ----

def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of a document's ids; the first piece takes the remainder."""
    ids = ids.astype("<u4")
    first = len(ids) % capacity or capacity
    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
        start = max(end - capacity, 0)
        yield piece, start, end - start, zlib.crc32(ids[start:end].tobytes())


def gapped_ids(codec: Codec, text: str) -> list[int]:
    """The ids of a text with very long gaps, its special tokens included."""
    ids: list[int] = []
    for part in re.split("(" + "|".join(map(re.escape, SPECIAL)) + ")", text):
        ids += [SPECIAL[part]] if part in SPECIAL else codec.encode(part).tolist()
    return ids


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: key, piece, start, length, ids_crc32.

    A special token written out in a text becomes that token's id.  A null text is
    empty, so its only token is the end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=SPECIAL)
        codecs: list[Codec] = []  # made only for a text that needs it

        def encode(written: str) -> list[int]:
            if not LONG_GAP.search(written):
                return encoding.encode(written, allowed_special="all")
            codecs[:] = codecs or [Codec(shared.value)]
            return gapped_ids(codecs[0], written)

        for batch in batches:
            rows = [(k, *piece) for k, t in zip(batch["k"], batch["t"])
                    for piece in cut(np.array(encode(t or "") + [END_ID]), capacity)]
            out = pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"])
            out[key] = out[key].astype(batch["k"].dtype)
            yield out

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(tokenise, f"`{key}` {kind}, {PIECE}")


def _ranked(pieces: DataFrame, counts: dict[int, int], order: list[str]) -> DataFrame:
    """``pieces`` with ``_rank``, counted from 0 within each length.

    A common length is split into groups by hash; ranks are taken within a group
    and moved up by the sizes of the groups before it.
    """
    groups = max(1, -(-max(counts.values(), default=0) // PIECES_PER_GROUP))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (grouped.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    return (grouped.withColumn("_rank", F.row_number().over(within) - 1)
            .join(shifts, ["length", "_group"])  # at most capacity x groups rows
            .withColumn("_rank", F.col("_rank") + F.col("_shift")).drop("_group", "_shift"))


def _places(solution: list[tuple[Filling, int]]):
    """A function of (length, rank) giving the piece's sequence and its offset there."""
    table, used, sequence = [], {}, 0
    for filling, times in solution:
        offset = 0
        for size in sorted(set(filling), reverse=True):
            each = filling.count(size)
            table.append((size, used.get(size, 0), each, offset, sequence))
            used[size] = used.get(size, 0) + each * times
            offset += size * each
        sequence += times
    table.sort()
    size, first, each, offset, start = np.array(table, dtype=np.int64).reshape(-1, 5).T
    keys = (size << 44) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        turn = rank.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": start[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * size[at]})

    return place


def pack(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with the sequence and offset where each one goes.

    Documents longer than ``capacity`` tokens are cut, all others stay whole.
    Repeated rows are packed once per row.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, ranks, key, text, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = _places(plan(counts, capacity))
    ranked = _ranked(pieces, counts, [key, "piece", "ids_crc32"])
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"))
