"""Circles in the mail network: addresses that write to each other more than their volume explains.

Communities are found by modularity, the share of mail inside them minus the share
expected if everyone wrote at random in proportion to their volume.  Addresses move to
the neighbouring community that gains most, and once nothing moves, communities become
the nodes of a smaller network and the search goes on there (Blondel et al., Fast
unfolding of communities in large networks, 2008).

A round is a few joins and sums keyed by address or community; its result is stored.
Gains are compared as whole numbers, so repeated runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workdir import stored


def _exact(n: Column | str) -> Column:
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")


def _choices(ties: DataFrame, members: DataFrame, volume: int) -> DataFrame:
    """Per node its community, the best one to be in, its mail inside its own, and whether moving gains.

    ``ties`` has every pair of nodes both ways (``a``, ``b``, ``w``), ``members`` has
    ``node``, ``weight`` (all its mail) and ``home``, its community.
    """
    sizes = members.groupBy(F.col("home").alias("target")).agg(F.sum("weight").alias("size"), F.count("*").alias("nodes"))
    # A node may also stay, even if it has no mail with its own community.
    stay = members.select(F.col("node").alias("a"), F.col("home").alias("target"), F.lit(0).cast("long").alias("w"))
    towards = (ties.join(members.select(F.col("node").alias("b"), F.col("home").alias("target")), "b")
               .select("a", "target", "w").unionByName(stay).groupBy("a", "target").agg(F.sum("w").alias("w")))
    options = towards.join(members.withColumnRenamed("node", "a"), "a").join(sizes, "target")
    here = F.col("target") == F.col("home")
    others = F.col("size") - F.when(here, F.col("weight")).otherwise(F.lit(0))
    gain = _exact("w") * F.lit(volume).cast("decimal(19,0)") - _exact("weight") * _exact(others)
    # Of equally good communities the node's own comes first, then the smallest name.
    best = F.min(F.struct((-gain).alias("loss"), (~here).alias("away"), "target", "nodes")).alias("best")
    return (options.groupBy("a").agg(
                best, F.first("weight").alias("weight"), F.first("home").alias("home"), F.max(F.when(here, F.col("w"))).alias("inside"),
                F.max(F.when(here, F.col("nodes"))).alias("company"))
            # Two lone nodes would swap places for ever, so only one of them moves.
            .withColumn("moves", F.col("best.away") & ~((F.col("company") == 1) & (F.col("best.nodes") == 1)
                                                       & (F.col("best.target") > F.col("home"))))
            .select(F.col("a").alias("node"), "weight", "home", F.col("best.target").alias("target"), "inside", "moves"))


def _settle(ties: DataFrame, nodes: DataFrame, volume: int) -> DataFrame:
    """``node``, ``weight`` and ``home`` once no move improves the division.

    Half of the nodes, chosen by a hash that changes with the round, may move at a time, so
    that neighbours do not chase each other.  The best division seen is kept, and the search
    ends when two rounds in a row have not bettered it.
    """
    members = nodes.select("node", "weight", F.col("node").alias("home"))
    best, kept, idle, turn = None, members, 0, 0
    while idle < 2:
        found = stored(_choices(ties, members, volume), "community-moves")
        inside, moving = found.agg(F.sum("inside"), F.count(F.when(F.col("moves"), 1))).first()
        spread = found.groupBy("home").agg(F.sum("weight").alias("s")).agg(F.sum(_exact("s") * _exact("s"))).first()[0]
        quality = int(inside or 0) * volume - int(spread or 0)
        idle = idle + 1 if best is not None and quality <= best else 0
        if best is None or quality > best:
            best, kept = quality, found.select("node", "weight", "home")
        if not moving:
            break
        turn += 1
        on_turn = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        members = found.select("node", "weight", F.when(F.col("moves") & on_turn, F.col("target")).otherwise(F.col("home")).alias("home"))
    return kept


def communities(edge_table: DataFrame) -> DataFrame:
    """Each address with its ``community``, that one's ``size``, and how much of its mail stays there.

    Direction is ignored and so is mail to oneself.  A community is named by its smallest
    address; an address without any other contact is alone in its own.  ``inside`` counts
    the emails that an address exchanged with its community, ``emails`` all it exchanged.
    """
    both = edge_table.where(F.col("src") != F.col("dst")).select(
        F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                          F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e"), "emails")
    contacts = stored(both.groupBy("e.a", "e.b").agg(F.sum("emails").alias("w")), "contacts")
    volumes = contacts.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("weight"))
    volume = int(volumes.agg(F.sum("weight")).first()[0] or 0)
    everyone = edge_table.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    nodes = stored(everyone.join(volumes, "node", "left").select("node", F.coalesce("weight", F.lit(0)).alias("weight")), "people")

    ties, level, homes = contacts, nodes, nodes.select("node", F.col("node").alias("home"))
    while True:
        settled = stored(_settle(ties, level, volume), "communities")
        names = settled.select(F.col("node").alias("home"), F.col("home").alias("next"))
        homes = stored(homes.join(names, "home").select("node", F.col("next").alias("home")), "homes")
        if not settled.where(F.col("node") != F.col("home")).limit(1).count():
            break
        level = stored(settled.groupBy(F.col("home").alias("node")).agg(F.sum("weight").alias("weight")), "community-nodes")
        at = lambda side: settled.select(F.col("node").alias(side), F.col("home").alias(f"{side}_home"))
        ties = stored(ties.join(at("a"), "a").join(at("b"), "b").where(F.col("a_home") != F.col("b_home"))
                      .groupBy(F.col("a_home").alias("a"), F.col("b_home").alias("b")).agg(F.sum("w").alias("w")), "community-ties")

    groups = stored(homes.groupBy("home").agg(F.min("node").alias("community"), F.count("*").alias("size")), "circles")
    home = lambda side: homes.select(F.col("node").alias(side), F.col("home").alias(f"{side}_home"))
    kept = (contacts.join(home("a"), "a").join(home("b"), "b").groupBy(F.col("a").alias("node"))
            .agg(F.sum(F.when(F.col("a_home") == F.col("b_home"), F.col("w")).otherwise(F.lit(0))).alias("inside"), F.sum("w").alias("emails")))
    return (homes.join(groups, "home").join(kept, "node", "left")
            .select(F.col("node").alias("address"), "community", "size",
                    F.coalesce("inside", F.lit(0)).alias("inside"), F.coalesce("emails", F.lit(0)).alias("emails")))
