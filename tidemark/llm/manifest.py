"""A Merkle manifest of a dataset: one root for all rows, and per row the proof that it belongs.

Every group of rows has a tree over its rows, and the groups' roots have one more tree
over them.  Neighbouring rows are gathered in blocks, and each block builds the lowest
levels of its tree.  The levels above come from a butterfly exchange: in each round
``fanout`` blocks that stand at the same place in neighbouring subtrees swap those
subtrees' roots, and each hashes the parent for itself.  So after the last round every
block knows the root and all siblings on its way up, and nothing is handed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.workdir import stored

FANOUT = 16
BLOCK_LEVELS = 2  # levels that a block builds by itself; it holds fanout ** levels rows


def digest(*fields: Column | str) -> Column:
    """SHA-256 in hex over all fields; each is its UTF-8 length, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _runs(nodes: Column, fanout: int) -> Column:
    """``nodes`` in runs of ``fanout``; the last may be shorter."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(starts, lambda at: F.slice(nodes, at, fanout))


def _without(nodes: Column, place: Column) -> Column:
    return F.concat(F.slice(nodes, F.lit(1), place), F.slice(nodes, place + 2, F.size(nodes)))


def _step(place: Column, run: Column) -> Column:
    """One level of a proof: the place in its run, and the run's other nodes."""
    return F.struct(place.cast("int").alias("place"), _without(run, place.cast("int")).alias("siblings"))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from ``leaf`` and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, level: _hash(F.concat(
        F.slice(level["siblings"], F.lit(1), level["place"]), F.array(node),
        F.slice(level["siblings"], level["place"] + 1, F.size(level["siblings"]) + 1))))


def _placed(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``row`` with its place in its group from 0 and the group's size.

    The sorted rows are stored with their positions, so that a group of any size spreads
    over many tasks; places follow from one count per group and sorted part.
    """
    ordered = stored(leaves.orderBy(F.col("row.group").asc_nulls_first(), *order)
                     .withColumn("position", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("position", 33)  # the part's number stands above the row's position in it
    group = Window.partitionBy("g")
    earlier = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = (ordered.groupBy(F.col("row.group").alias("g"), part.alias("part"))
             .agg(F.min("position").alias("first"), F.count("*").alias("n"))
             .select("g", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(group).alias("size")))
    return (ordered.join(stored(spans, "leaf-spans"), F.col("row.group").eqNullSafe(F.col("g")) & (part == F.col("part")))
            .select("row", (F.col("position") + F.col("shift")).alias("place"), "size"))


def _exchange(blocks: DataFrame, size: int, fanout: int) -> DataFrame:
    """Every block's ``node`` raised to its tree's root, and ``path``, the proof on the way.

    ``blocks`` has ``group``, ``block`` (from 0), ``blocks`` (the tree's) and ``node``.
    ``size`` is the number of blocks of the largest tree.
    """
    stride = 1  # blocks in a full subtree
    state = blocks.withColumn("path", F.lit(None).cast("array<struct<place:int,siblings:array<string>>>"))
    state = state.withColumn("path", F.coalesce("path", F.array().cast(state.schema["path"].dataType)))
    while stride < size:
        subtree = F.floor(F.col("block") / stride)
        digit, low = (subtree % fanout).cast("int"), F.col("block") % stride
        own = F.least(F.lit(stride), F.col("blocks") - subtree * stride)
        # The last subtree can have fewer blocks than its neighbours: each then answers several.
        partners = F.sequence(low, F.when(digit == 0, own).otherwise(F.lit(stride)) - 1, own)
        met = Window.partitionBy("group", F.floor(F.col("block") / (stride * fanout)), "partner")
        nodes = F.transform(F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "node")).over(met)),
                            lambda x: x["node"])
        growing = F.col("blocks") > stride
        state = (state.withColumn("partner", F.explode(partners)).withColumn("run", nodes)
                 .where(F.col("partner") == low)
                 .withColumn("path", F.when(growing, F.concat("path", F.array(_step(digit, F.col("run"))))).otherwise(F.col("path")))
                 .withColumn("node", F.when(growing, _hash(F.col("run"))).otherwise(F.col("node")))
                 .drop("partner", "run"))
        stride *= fanout
    return state


def _climb(leaves: DataFrame, order: list[Column], fanout: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of all trees over the ``row``s, and per block its tree's ``top`` and ``path`` there."""
    width = fanout ** BLOCK_LEVELS
    members = F.transform(F.array_sort(F.collect_list(F.struct("place", "row"))), lambda x: x["row"])
    blocks = (_placed(leaves, order)
              .groupBy(F.col("row.group").alias("group"), "size", F.floor(F.col("place") / width).alias("block"))
              .agg(members.alias("members"))
              .withColumn("level0", F.col("members.leaf")))
    for level in range(1, BLOCK_LEVELS + 1):
        below = F.col(f"level{level - 1}")
        blocks = blocks.withColumn(f"level{level}", F.when(F.col("size") > fanout ** (level - 1), F.transform(
            _runs(below, fanout), _hash)).otherwise(below))
    blocks = stored(blocks.withColumn("node", F.get(f"level{BLOCK_LEVELS}", F.lit(0))), "leaf-blocks")
    most = blocks.agg(F.max("size")).first()[0] or 0
    met = _exchange(blocks.select("group", "block", F.ceil(F.col("size") / width).alias("blocks"), "node"),
                    -(-most // width), fanout)
    return blocks, stored(met.select(F.col("group").alias("g"), F.col("block").alias("b"), F.col("node").alias("top"),
                                     "path"), "block-paths")


def _proofs(blocks: DataFrame, paths: DataFrame, fanout: int) -> DataFrame:
    """``row`` and its whole proof, with the other columns that ``paths`` has for its block."""
    each = blocks.join(paths, F.col("group").eqNullSafe(F.col("g")) & (F.col("block") == F.col("b")))
    runs = each.select("*", F.posexplode(_runs(F.col("members"), fanout)).alias("run", "rows"))
    rows = runs.select("*", F.posexplode("rows").alias("at", "row"))
    none = F.array().cast(paths.schema["path"].dataType)
    steps, place = [F.when(F.col("size") > 1, F.array(_step(F.col("at"), F.col("rows.leaf"))))], F.col("run")
    for level in range(1, BLOCK_LEVELS):
        run = F.get(_runs(F.col(f"level{level}"), fanout), F.floor(place / fanout).cast("int"))
        steps.append(F.when(F.col("size") > fanout ** level, F.array(_step(place % fanout, run))))
        place = F.floor(place / fanout)
    more = [c for c in paths.columns if c not in ("g", "b", "path")]
    return rows.select("row", *more, F.concat(*[F.coalesce(s, none) for s in steps], "path").alias("proof"))


def prove(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each row's digest.  A group's leaves ascend by ``key``, then by digest, so
    repeated keys are in a fixed order; nulls come first and form a group of their own.
    Groups ascend bytewise.  While a level has several nodes, every ``fanout`` of them become
    one.  An empty table gives no rows.
    """
    rows = stored(leaves.select(F.struct(
        F.col(group).alias("group"), F.col(leaf).alias("leaf"), F.struct(*leaves.columns).alias("all")).alias("row")), "leaves")
    blocks, paths = _climb(rows, [F.col(f"row.all.{key}").asc_nulls_first(), F.col("row.leaf")], fanout)
    subroots = paths.where(F.col("b") == 0).select(F.struct(
        F.lit(0).alias("group"), F.col("top").alias("leaf"), F.col("g").alias("name")).alias("row"))
    above = _proofs(*_climb(subroots, [F.col("row.name").asc_nulls_first()], fanout), fanout)
    above = stored(above.select("row.name", F.col("row.leaf").alias("subroot"), F.col("top").alias("root"), "proof"),
                   "group-proofs")
    whole = (paths.join(above, F.col("g").eqNullSafe(F.col("name")))
             .select("g", "b", "subroot", "root", F.concat("path", "proof").alias("path")))
    return _proofs(blocks, whole, fanout).select("row.all.*", "subroot", "root", "proof")
