"""Influence in the mail network: mail from influential senders counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workdir import stored

STEPS = 8  # taken in one Spark job


def influence(edge_table: DataFrame, damping: float = 0.85, error: float = 0.0005) -> DataFrame:
    """Each address's share of the attention that its mail network passes on.

    An address keeps ``1 - damping`` of an equal share and receives the rest from those who
    write to it, in proportion to how much of their mail it gets; what addresses that send
    nothing hold is shared out equally.  Mail to oneself is ignored.

    Up to a common factor the answer is the sum of all weighted walks that end at an address,
    so the loop adds walks of one more step at a time.  Once the walks of the last length add
    at most ``error`` anywhere, all longer ones add at most that fraction of any value, which
    bounds the relative error of every result.

    A step is one join with the links and one sum by receiver.  Each address also has a link
    to itself that carries its sum on, and sums come out dealt as the next join needs them.
    """
    ties = edge_table.where(F.col("src") != F.col("dst"))
    sent = stored(ties.groupBy("src").agg(F.sum("emails").alias("sent")), "mail-sent")
    nodes = stored(edge_table.select(F.explode(F.array("src", "dst")).alias("address")).distinct(), "addresses")
    onward = ties.join(sent, "src").select("src", "dst", (damping * F.col("emails") / F.col("sent")).alias("share"))
    links = stored(onward.unionByName(nodes.select(F.col("address").alias("src"), F.col("address").alias("dst"),
                                                   F.lit(None).cast("double").alias("share"))), "links")
    state = nodes.select("address", F.lit(1.0).alias("total"), F.lit(1.0).alias("last"))
    while True:
        for _ in range(STEPS):
            state = (state.join(links, F.col("address") == F.col("src"))
                     .groupBy(F.col("dst").alias("address"))
                     .agg(F.sum(F.when(F.col("share").isNull(), F.col("total"))).alias("total"),
                          F.coalesce(F.sum(F.col("share") * F.col("last")), F.lit(0.0)).alias("last"))
                     .select("address", (F.col("total") + F.col("last")).alias("total"), "last"))
        state = stored(state, "influence")
        most, whole = state.agg(F.max("last"), F.sum("total")).first()
        if most is None or most <= error:
            return state.select("address", (F.col("total") / F.lit(whole)).alias("influence"))
