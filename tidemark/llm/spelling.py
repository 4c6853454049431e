"""Spelling variants: words that differ from a much more common word by one letter.

Words are compared by their letter counts first.  Words one edit apart have the same
length and counts that differ by two in sum, or lengths one apart and counts that differ
by one.  So for each pair of lengths a k-d tree over the counts of the longer words is
searched with a small box around those of the others, and only words found there are
compared letter by letter.

The top of a long tree is cut from a bounded sample and shared out: each of its cells is
one task's work, with every word that may have a neighbour there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workdir import stored

RUN = r"([A-Za-zÀ-ÿ]{%d,})"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CELL_WORDS = 16_000
MOST_CELLS = 4096  # of one length
SAMPLED = 16 * MOST_CELLS  # words of one length that place the cuts of its tree's top
LEAF = 16
COMPARED = 500_000  # word pairs compared at a time

# A tree node: a letter, the highest count on its left side, and both sides; a leaf is its number.
Node = tuple[int, int, "Node", "Node"] | int


# ---- words of a corpus ----

def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 5, min_count: int = 3,
                misspelt_one_in: int = 0) -> DataFrame:
    """``word`` and its number of uses ``n``: runs of Latin letters with A-Z in lower case.

    Words shorter than ``min_length`` or used less than ``min_count`` times are left out, and
    null texts have none.  With ``misspelt_one_in`` a word whose hash with its document's key
    that number divides loses one letter, which gives known misspellings.
    """
    run = F.col("run")
    words = (docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                         F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN % min_length), 1)).alias("run"))
             # lower() would change accented letters too
             .withColumn("run", F.when(F.octet_length(run) == F.length(run), F.lower(run))
                         .otherwise(F.translate(run, UPPER, UPPER.lower()))))
    if misspelt_one_in:
        h = F.crc32(F.concat("key", F.lit(":"), run).cast("binary"))
        at = (h % F.length(run)).cast("int")
        words = words.withColumn("h", h).withColumn("run", F.when(F.col("h") % misspelt_one_in == 0, F.concat(
            F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run))
    return (words.where(F.length(run) >= min_length).groupBy(run.alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


# ---- k-d trees over letter counts ----

def letters(words: pd.Series) -> np.ndarray:
    """Words of one length as a matrix with a letter's code in each field."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    kind = np.int8 if words.shape[1] < 64 else np.int32
    return np.stack([(words == letter).sum(1, dtype=kind) for letter in alphabet], 1)


def outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """L1 distance of each point to a box, 0 inside it."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(1, dtype=np.int32)


def cut(points: np.ndarray) -> tuple[int, int]:
    """The letter whose counts vary most, and a count that parts the points at their median."""
    letter = int(points.var(0).argmax())
    column = points[:, letter]
    return letter, min(int(np.median(column)), int(column.max()) - 1)


def grow(points: np.ndarray, cells: int, numbers: Iterator[int]) -> Node:
    """The top of a tree with about ``cells`` leaves, numbered from ``numbers``."""
    if cells < 2 or len(points) < 2 or not np.ptp(points, 0).any():
        return next(numbers)
    letter, top = cut(points)
    left = points[:, letter] <= top
    share = round(cells * float(left.mean()))
    return letter, top, grow(points[left], share, numbers), grow(points[~left], cells - share, numbers)


def cells_near(node: Node, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf whose box is within ``reach`` of some points, with these points' numbers."""
    def visit(node: Node, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        rows = rows[outside(points[rows], low, high) <= reach]
        if isinstance(node, int) and len(rows):
            yield node, rows
        elif len(rows):
            letter, top, left, right = node
            under, over = high.copy(), low.copy()
            under[letter], over[letter] = top, top + 1
            yield from visit(left, rows, low, under)
            yield from visit(right, rows, over, high)

    most = np.iinfo(points.dtype).max // 2
    yield from visit(node, np.arange(len(points)), np.zeros(points.shape[1], points.dtype),
                     np.full(points.shape[1], most, points.dtype))


def search(points: np.ndarray, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the queries and points that lie exactly ``distance`` apart."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        inside, rows = stack.pop()
        box = points[inside]
        rows = rows[outside(queries[rows], box.min(0), box.max(0)) <= distance]
        if not len(rows):
            continue
        if len(inside) <= LEAF:
            apart = np.abs(queries[rows][:, None] - box[None]).sum(2, dtype=np.int32)
            a, b = np.nonzero(apart == distance)
            yield rows[a], inside[b]
        else:
            letter, top = cut(box)
            left = box[:, letter] <= top
            stack += [(inside[left], rows), (inside[~left], rows)]


# ---- comparing words ----

def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether deleting one letter of ``b`` gives ``a``: what they share from both ends covers ``a``."""
    head = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return head + tail >= a.shape[1]


def near_pairs(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the queries and points one edit apart; points are as long or one letter longer.

    Words with the same letter counts are searched as one point and told apart afterwards.
    """
    same = queries.shape[1] == points.shape[1]
    alphabet = np.union1d(queries, points)
    sides = []
    for words in (queries, points):
        spelt = np.sort(words, 1).view(f"S{words.shape[1]}").ravel()  # equal for equal counts
        order = np.argsort(spelt, kind="stable")
        first = np.flatnonzero(np.append(True, spelt[order[1:]] != spelt[order[:-1]]))
        sides.append((letter_counts(words[order[first]], alphabet), order, first, np.diff(np.append(first, len(words)))))
    (counts_q, order_q, start_q, size_q), (counts_p, order_p, start_p, size_p) = sides
    for q, p in search(counts_p, counts_q, 2 if same else 1):
        pairs = size_q[q] * size_p[p]
        ends = np.cumsum(pairs)
        for at in range(0, int(ends[-1]) if len(ends) else 0, COMPARED):
            number = np.arange(at, min(at + COMPARED, ends[-1]))
            group = np.searchsorted(ends, number, side="right")
            number -= ends[group] - pairs[group]
            a = order_q[start_q[q[group]] + number // size_p[p[group]]]
            b = order_p[start_p[p[group]] + number % size_p[p[group]]]
            near = (one_replaced if same else one_inserted)(queries[a], points[b])
            yield a[near], b[near]


# ---- on Spark ----

def _tops(words: DataFrame) -> dict[int, Node]:
    """Per word length the top of its tree; its cuts come from at most about ``SAMPLED`` words."""
    length = F.length("word")
    sizes = {r["l"]: r["count"] for r in words.groupBy(length.alias("l")).count().collect()}
    tops: dict[int, Node] = dict.fromkeys(sizes, 0)
    large = {size: n for size, n in sizes.items() if n > CELL_WORDS}
    if large:
        share = F.lit(0.0)
        for size, n in large.items():
            share = F.when(length == size, min(1.0, SAMPLED / n)).otherwise(share)
        chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share * 1_000_000)
        sample = pd.DataFrame([(r[0], len(r[0])) for r in chosen.select("word").collect()], columns=["word", "l"])
        for size, part in sample.groupby("l"):
            cells = min(-(-large[size] // CELL_WORDS), MOST_CELLS)
            tops[size] = grow(letter_counts(letters(part["word"].sort_values()), ALPHABET), cells, count())
    return tops


ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each other word one edit away: ``word``, ``near`` and the latter's count ``near_n``.

    ``words`` has distinct words of Latin letters, ``word``, and their counts, ``n``.
    """
    tops = words.sparkSession.sparkContext.broadcast(_tops(words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(part["word"]), ALPHABET)
                for target, role, reach in ((size, "point", 0), (size, "query", 2), (size + 1, "query", 1)):
                    if target in tops.value:
                        for cell, rows in cells_near(tops.value[target], counts, reach):
                            yield part.iloc[rows].assign(length=target, cell=cell, role=role)[DEALT]

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        points = cell[cell["role"] == "point"].reset_index(drop=True)
        found = [cell.iloc[:0][["word", "word", "n"]].set_axis(["word", "near", "near_n"], axis=1)]
        if len(points):
            longer = letters(points["word"])
            for size, queries in cell[cell["role"] == "query"].groupby(cell["word"].str.len()):
                queries = queries.reset_index(drop=True)
                for a, b in near_pairs(letters(queries["word"]), longer):
                    one, other = queries.iloc[a], points.iloc[b]
                    # Words of one length are queries in each other's cells, so that both directions are found.
                    for x, y in ((one, other),) if size == longer.shape[1] else ((one, other), (other, one)):
                        found.append(pd.DataFrame({"word": x["word"].array, "near": y["word"].array, "near_n": y["n"].array}))
        return pd.concat(found)

    return (words.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell int, role string")
            .groupBy("length", "cell").applyInPandas(compare, "word string, near string, near_n long"))


DEALT = ["word", "n", "length", "cell", "role"]


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a ``form``: forms followed to the last.

    Every round doubles the steps taken.  Counts at least double with each step, so there are
    few rounds however many words there are.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                       "spelling-steps")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def variants(words: DataFrame) -> DataFrame:
    """Per word its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's form is the most common word one edit away (of equally common ones the first
    in code-point order), if that is used at least twice as often; else null.  Its root is
    where following forms ends, the word itself if it has none.  No words give no rows.
    """
    words = stored(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
