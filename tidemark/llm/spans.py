"""Spans of pattern matches inside one text, as Spark column expressions.

A span is ``struct<kind, start, end, value>``; ``start`` and ``end`` count code
points and ``end`` is exclusive.  Everything here stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"
PART = 128
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def sweep(items: Column, begin: Column, move: Callable[[Column, Column], Column],
          out: Callable[[Column, Column], Column], kind: str) -> Column:
    """``out(at, item)`` of each item in turn, as an array of ``kind``.

    ``at`` is ``begin`` for the first item and ``move(at, item)`` after each.  A fold copies
    its state at each step.  So a first pass only carries ``at`` from one part of ``PART``
    items to the next, and the results of each part are gathered on their own.
    """
    def parts_of(all_items: Column) -> Column:
        last = F.floor(F.greatest(F.size(all_items) - 1, F.lit(0)) / PART).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_items, i * PART + 1, PART))

    def fold(values: Column, at: Column, after, result, of: str) -> Column:
        zero = F.struct(at.alias("at"), F.array().cast(f"array<{of}>").alias("out"))
        return F.aggregate(values, zero, lambda acc, v: F.struct(
            after(acc["at"], v).alias("at"), F.concat(acc["out"], F.array(result(acc["at"], v))).alias("out")),
            lambda acc: acc["out"])

    def results(parts: Column) -> Column:
        starts = fold(parts, begin, lambda at, part: F.aggregate(part, at, move), lambda at, part: at, "int")
        return F.flatten(F.zip_with(parts, starts, lambda part, at: fold(part, at, move, out, kind)))

    return let(let(items, parts_of), results)


def blocks(text: Column) -> Column:
    """The text in pieces of ``BLOCK`` code points, from which ``cut`` takes parts.

    Taking a part of a whole text walks through all of it each time.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of a text given as ``blocks``."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor(end / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""),
                       start - first * BLOCK + 1, end - start)


def find(text: Column, pattern: str, kind: str, when: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``.

    ``when`` is a cheap test that holds for every text with a match; texts that
    fail it skip the search.  The lengths of the gaps between matches and of the
    matches themselves, summed up, give the positions.
    """
    steps = F.filter(
        F.zip_with(F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1),
                   lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("value"))),
        lambda s: s["value"].isNotNull())

    def ends(items: Column) -> Column:
        end = lambda at, s: at + s["gap"] + F.length(s["value"])
        return sweep(items, F.lit(0), end, end, "int")

    found = let(steps, lambda items: F.zip_with(items, ends(items), lambda s, end: F.struct(
        F.lit(kind).alias("kind"), (end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value"))))
    return found if when is None else F.when(when, found).otherwise(no_spans())


def near(items: Column, wanted: Callable[[Column], Column], gap: int) -> Column:
    """For each of ``items`` (sorted by start), whether another one that is
    ``wanted`` lies at most ``gap`` characters before or after it.

    A gap of -1 means that they overlap.  Two passes carry the furthest end seen
    so far and the nearest start to come, so no pairs are compared.
    """
    far = 2**30

    def one_way(parts: Column, nearest, begin: int, distance) -> Column:
        return sweep(parts, F.lit(begin), lambda at, s: F.when(wanted(s), nearest(at, s)).otherwise(at),
                     lambda at, s: distance(at, s) <= gap, "boolean")

    before = one_way(items, lambda at, s: F.greatest(at, s["end"]), -far, lambda at, s: s["start"] - at)
    after = F.reverse(one_way(F.reverse(items), lambda at, s: F.least(at, s["start"]), far, lambda at, s: at - s["end"]))
    return F.zip_with(before, after, lambda x, y: x | y)


def outside(candidates: Column, taken: Column) -> Column:
    """The candidates that overlap no span of ``taken``."""
    def mark(found: Column, is_taken: bool) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(is_taken).alias("taken"), s.alias("span")))

    def free(items: Column) -> Column:
        hit = F.zip_with(items, near(items, lambda s: s["taken"], -1), lambda s, n: F.struct(s.alias("s"), n.alias("hit")))
        return F.transform(F.filter(hit, lambda x: ~x["hit"] & ~x["s"]["taken"]), lambda x: x["s"]["span"])

    return let(F.struct(candidates.alias("c"), taken.alias("t")), lambda x: F.when(
        (F.size(x["c"]) == 0) | (F.size(x["t"]) == 0), x["c"]).otherwise(
        let(F.sort_array(F.concat(mark(x["c"], False), mark(x["t"], True))), free)))


def count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def written(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(found: Column, kinds: tuple[str, ...]) -> Column:
    """Spans ordered by start, then by their kind's place in ``kinds``."""
    return _ordered(found, kinds, lambda s, place: (s["start"], place))


def by_kind(found: Column, kinds: tuple[str, ...]) -> Column:
    """Spans ordered by their kind's place in ``kinds``, then by start."""
    return _ordered(found, kinds, lambda s, place: (place, s["start"]))


def _ordered(found, kinds, keys) -> Column:
    listed = F.array(*[F.lit(k) for k in kinds])

    def keyed(s: Column) -> Column:
        first, second = keys(s, F.array_position(listed, s["kind"]).cast("int"))
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("c"), s.alias("span"))

    return F.transform(F.sort_array(F.transform(found, keyed)), lambda k: k["span"])


def redact(text: Column, found: Column, mark: str) -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    def pieces(whole: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        return sweep(ordered, F.lit(0), lambda at, s: F.greatest(at, s["end"]),
                     lambda at, s: F.when((s["end"] <= at) | (s["start"] < at), "").otherwise(
                         F.concat(cut(whole, at, s["start"]), F.lit(mark))), "string")

    end = F.array_max(F.transform(found, lambda s: s["end"]))
    return F.when(F.size(found) == 0, text).otherwise(
        F.concat(F.array_join(let(blocks(text), pieces), ""), F.substring(text, end + 1, F.length(text))))
