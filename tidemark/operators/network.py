"""The mail network: sender-to-recipient edges, degrees, contacts, components.

Edges are counted with ``groupBy(src, dst)``; a sender who writes a tenth of
all mail spreads over as many keys as it has recipients, and repeated pairs
are combined on the map side.  Connected components alternate large-star and
small-star steps, so the number of rounds grows with the logarithm of the
graph size rather than its diameter; every round's edge set is stored
so lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import mail as mf
from tidemark.workdir import stored

# An address: a maximal run of characters other than white space and
# < > " , ; that contains '@'.
_ADDRESS_RUN = r"""([^ \t\n\x0B\f\r<>",;]+)"""


def addresses(field: Column | str) -> Column:
    """Lower-cased addresses in a header value, in order."""
    c = F.col(field) if isinstance(field, str) else field
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_ADDRESS_RUN), 1)
    return F.transform(F.filter(runs, lambda r: F.contains(r, F.lit("@"))), F.lower)


def correspondents(parsed: DataFrame) -> DataFrame:
    """Strictly parsed mail with ``src``, its first sender address, and ``dsts``, the
    distinct To addresses."""
    return parsed.select("file", F.get(addresses("sender_email"), 0).alias("src"),
                         F.array_distinct(addresses("recipient_email")).alias("dsts"), "date_time", "subject")


def edges(parsed: DataFrame) -> DataFrame:
    """Weighted directed edges from the first sender address to each distinct
    To address, with the first and last UTC month of the pair's mail."""
    per_file = parsed.select(
        F.get(addresses("sender_email"), 0).alias("src"),
        F.array_distinct(addresses("recipient_email")).alias("dsts"),
        mf.calendar_month("date_time").alias("month"))
    pairs = (per_file.where(F.col("src").isNotNull())
             .select("src", F.explode("dsts").alias("dst"), "month"))
    return pairs.groupBy("src", "dst").agg(
        F.count("*").alias("emails"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))


def degrees(edge_table: DataFrame) -> DataFrame:
    """Per address: distinct out- and in-neighbours, mail sent and received."""
    out_side = edge_table.select(F.col("src").alias("address"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                                 F.col("emails").alias("s"), F.lit(0).cast("long").alias("r"))
    in_side = edge_table.select(F.col("dst").alias("address"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                                F.lit(0).cast("long").alias("s"), F.col("emails").alias("r"))
    return (out_side.unionByName(in_side).groupBy("address")
            .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"),
                 F.sum("s").alias("sent"), F.sum("r").alias("received")))


def flagged_neighbours(edge_table: DataFrame, flagged_addresses: DataFrame) -> DataFrame:
    """Edges touching a flagged address, one row per flagged end."""
    flagged = flagged_addresses.select(F.col("address").alias("flagged")).distinct()
    out_rows = (edge_table.join(flagged, edge_table["src"] == flagged["flagged"], "left_semi")
                .select(F.col("src").alias("flagged"), F.col("dst").alias("neighbour"),
                        F.lit("out").alias("direction"), "emails"))
    in_rows = (edge_table.join(flagged, edge_table["dst"] == flagged["flagged"], "left_semi")
               .select(F.col("dst").alias("flagged"), F.col("src").alias("neighbour"),
                       F.lit("in").alias("direction"), "emails"))
    return out_rows.unionByName(in_rows)


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both orientations of undirected edges ``(a, b)``, self pairs dropped."""
    return (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def _smallest(adj: DataFrame) -> DataFrame:
    """Per node the smallest neighbour in ``adj``, stored so that joins with it
    can split a node that has very many neighbours over several tasks."""
    return stored(adj.groupBy("a").agg(F.min("b").alias("m")), "smallest-neighbours")


def _large_star(adj: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest member of
    that node's closed neighbourhood."""
    low = _smallest(adj).select("a", F.least("a", "m").alias("m"))
    return _symmetric(adj.join(low, "a").where(F.col("b") > F.col("a"))
                      .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(adj: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = adj.where(F.col("b") < F.col("a"))
    low = _smallest(smaller)
    spokes = smaller.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return _symmetric(spokes.unionByName(centre))


def _digest(adj: DataFrame) -> tuple:
    """Count and two order-free hashes of an edge set, to see whether it changed."""
    h = F.xxhash64("a", "b")
    return tuple(adj.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def connected_components(edge_table: DataFrame) -> DataFrame:
    """Each address with the smallest address of its component and its size.

    Direction is ignored.  Alternating large-star and small-star steps (Kiveris
    et al., Connected Components in MapReduce and Beyond, SoCC 2014) turn
    every component into a star around its smallest node in O(log^2 n)
    rounds, whatever the graph's diameter.  Each round is a few aggregates and
    joins keyed by node; its edges are stored, and the loop ends when they no
    longer change.
    """
    nodes = (edge_table.select(F.col("src").alias("node"))
             .unionByName(edge_table.select(F.col("dst").alias("node"))).distinct())
    adj = stored(_symmetric(edge_table.select(F.col("src").alias("a"), F.col("dst").alias("b"))), "edges")
    before, now = None, _digest(adj)
    while now != before:
        adj = stored(_small_star(_large_star(adj)), "edges")
        before, now = now, _digest(adj)
    # Settled: every component is a star around its smallest node.
    centre = adj.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    labels = (nodes.join(centre, "node", "left")
              .select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("label")))
    sizes = stored(labels.groupBy("label").agg(F.count("*").alias("size")), "component-sizes")
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("address"), F.col("label").alias("component"), "size"))


def trend_sources(flagged_sentences: DataFrame, headers: DataFrame, edge_table: DataFrame) -> DataFrame:
    """The senders of flagged keyword sentences, and the circles that they form.

    ``flagged_sentences`` has ``file`` and ``tokens``, ``headers`` has ``file``, ``src`` and
    ``date_time``.  Two sources with mail between them share a circle, which is named by its
    smallest address.  ``contacts`` counts the other addresses that a source writes to or
    hears from.
    """
    per_file = (flagged_sentences.groupBy("file")
                .agg(F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens")))
    # A month has few keywords, so a source's set of them stays small.
    sources = stored(headers.where(F.col("src").isNotNull()).join(per_file, "file").groupBy(F.col("src").alias("address")).agg(
        F.sum("n").alias("flagged"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("tokens")))).alias("keywords"),
        F.min("date_time").alias("first_flagged")), "trend-sources")
    ties = edge_table.select("src", "dst").where(F.col("src") != F.col("dst"))
    ends = ties.unionByName(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumnRenamed("src", "address")
    contacts = ends.join(sources, "address", "left_semi").distinct().groupBy("address").agg(F.count("*").alias("contacts"))
    among = (ties.join(sources.select(F.col("address").alias("src")), "src", "left_semi")
             .join(sources.select(F.col("address").alias("dst")), "dst", "left_semi"))
    circles = connected_components(among).select("address", F.col("component").alias("circle"))
    return (sources.join(contacts, "address", "left").join(circles, "address", "left")
            .select("address", "flagged", "keywords", "first_flagged", F.coalesce("contacts", F.lit(0)).alias("contacts"),
                    F.coalesce("circle", "address").alias("circle")))
