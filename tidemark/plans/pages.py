"""Jobs that cut page ranges from documents and join pages into text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import pages
from tidemark.sources import stores, tables, text_io
from tidemark.workdir import fresh_dir


def range_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requested range and existing page it covers."""
    return pages.range_pages(tables.read_table(spark, tables_dir, "page_ranges"),
                             tables.read_table(spark, tables_dir, "book_pages"))


def page_range_text(spark: SparkSession, tables_dir: str, sep: str = "",
                    out_dir: str | None = None) -> DataFrame:
    """Each range's joined text, stored once as a table and once as one text
    output per range; returns the stored table."""
    out = out_dir or fresh_dir(spark, "page_range_text")
    texts = pages.range_text(tables.read_table(spark, tables_dir, "page_ranges"),
                             tables.read_table(spark, tables_dir, "book_pages"), sep)
    stores.write_table(texts, f"{out}/ranges")
    stored = stores.read_table(spark, f"{out}/ranges")
    text_io.write_text_per_key(stored, "range_id", "text", f"{out}/text")
    return stored.select("range_id", "doc", "start", "pages", "text")


def concat_pages(spark: SparkSession, tables_dir: str, sep: str = "") -> DataFrame:
    """Each document's page texts joined in page order with ``sep``."""
    return pages.concat_pages(tables.read_table(spark, tables_dir, "book_pages"), sep)
