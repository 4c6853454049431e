"""Page ranges cut from documents, and documents joined back into text.

A range covers the pages ``start <= page_no < start + n`` of its document,
``start = base + page_offset - 1``.  Instead of a range join, each range is
expanded into the page numbers it can cover (capped at the document's last
page, so a range running past the end costs nothing) and joined to the
pages on ``(doc, page_no)``, an equi-join on a unique key that spreads
evenly however large one document is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_start(base: str = "base", offset: str = "page_offset"):
    return F.col(base) + F.col(offset) - 1


def range_pages(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per (range, existing page it covers), the page text as stored."""
    last_page = pages.groupBy("doc").agg(F.max("page_no").alias("_last"))
    r = ranges.select("range_id", "doc", range_start().alias("_start"), F.col("n").alias("_n"))
    bounded = r.join(last_page, "doc").select(
        "range_id", "doc",
        F.greatest(F.col("_start"), F.lit(0)).alias("_lo"),
        F.least(F.col("_start") + F.col("_n") - 1, F.col("_last")).alias("_hi"))
    covered = (bounded.where(F.col("_lo") <= F.col("_hi"))
               .select("range_id", "doc", F.explode(F.sequence("_lo", "_hi")).alias("page_no")))
    return covered.join(pages, ["doc", "page_no"]).select("range_id", "doc", "page_no", "text")


def range_text(ranges: DataFrame, pages: DataFrame, sep: str = "") -> DataFrame:
    """Per range: its start, the number of covered pages and their texts joined
    in page order with ``sep`` (NULL texts count as ``''``).  Ranges that cover
    no page get ``pages = 0`` and ``text = ''``."""
    covered = range_pages(ranges, pages)
    joined = (covered.groupBy("range_id")
              .agg(F.sort_array(F.collect_list(F.struct("page_no", F.coalesce("text", F.lit(""))
                                                        .alias("t")))).alias("_p"))
              .select("range_id", F.size("_p").alias("pages"),
                      F.array_join(F.transform("_p", lambda x: x["t"]), sep).alias("text")))
    base = ranges.select("range_id", "doc", range_start().cast("int").alias("start"))
    return (base.join(joined, "range_id", "left")
            .select("range_id", "doc", "start",
                    F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
                    F.coalesce("text", F.lit("")).alias("text")))


def concat_pages(pages: DataFrame, sep: str = "") -> DataFrame:
    """Per document its non-NULL page texts in page order joined by ``sep``,
    and the number of its page rows (NULL pages included)."""
    grouped = pages.groupBy("doc").agg(
        F.count("*").alias("pages"),
        F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(),
                                           F.struct("page_no", "text")))).alias("_p"))
    return grouped.select("doc", "pages", F.array_join(F.transform("_p", lambda x: x["text"]), sep)
                          .alias("text"))


_SPACE = r"[\s\x1c-\x1f]"


def range_pieces(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """The white-space-separated pieces of each range's joined text, one row
    each, without building the text.

    Joining pages with no separator fuses the last piece of a page with the
    first piece of the next when neither side has white space at the break
    (and a page with no white space at all bridges its neighbours).  So every
    piece strictly inside a page is emitted where the page is, and only each
    page's two edge pieces travel, per range and in page order, to a fold
    that glues them; empty pages are transparent.
    """
    covered = range_pages(ranges, pages).select(
        "range_id", "page_no", F.coalesce("text", F.lit("")).alias("t"))
    staged = covered.select(
        "range_id", "page_no",
        F.regexp_extract_all("t", F.lit(r"(?U)([^\s\x1c-\x1f]+)"), 1).alias("p"),
        F.col("t").rlike(r"(?U)^" + _SPACE).alias("lead"),
        F.col("t").rlike(r"(?U)" + _SPACE + r"\z").alias("trail"),
        (F.col("t") == "").alias("empty"))
    n = F.size("p")
    inner = (staged.select("range_id", "lead", "trail", n.alias("n"),
                           F.posexplode("p").alias("k", "piece"))
             .where(~(((F.col("k") == 0) & ~F.col("lead"))
                      | ((F.col("k") == F.col("n") - 1) & ~F.col("trail"))))
             .select("range_id", "piece"))
    edges = staged.select(
        "range_id", F.struct(
            "page_no", "empty", "lead", "trail", n.alias("n"),
            F.when((n > 0) & ~F.col("lead"), F.get("p", 0)).alias("left"),
            F.when((n > 0) & ~F.col("trail"), F.get("p", n - 1)).alias("right")).alias("e"))
    per_range = edges.groupBy("range_id").agg(F.sort_array(F.collect_list("e")).alias("es"))

    def step(acc, e):
        buf, out = acc["buf"], acc["out"]
        flushed = F.when(buf != "", F.concat(out, F.array(buf))).otherwise(out)
        bridge = (e["n"] == 1) & ~e["lead"] & ~e["trail"]
        # Where a page starts with white space the buffer ends; otherwise the
        # page's first piece extends it and, unless the page is one bridging
        # piece, completes it.
        after_left_out = F.when(e["lead"], flushed).otherwise(F.concat(out, F.array(F.concat(buf, e["left"]))))
        new_out = (F.when(e["empty"], out)
                   .when(e["n"] == 0, flushed)
                   .when(bridge, out)
                   .otherwise(after_left_out))
        new_buf = (F.when(e["empty"], buf)
                   .when(e["n"] == 0, F.lit(""))
                   .when(bridge, F.concat(buf, e["left"]))
                   .when(e["trail"], F.lit(""))
                   .otherwise(e["right"]))
        return F.struct(new_buf.alias("buf"), new_out.alias("out"))

    start = F.struct(F.lit("").alias("buf"), F.array().cast("array<string>").alias("out"))
    folded = per_range.select("range_id", F.aggregate("es", start, step).alias("s"))
    glued = folded.select("range_id", F.explode(
        F.when(F.col("s.buf") != "", F.concat("s.out", F.array("s.buf"))).otherwise(F.col("s.out")))
        .alias("piece"))
    return inner.unionByName(glued)
