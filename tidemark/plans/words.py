"""Jobs that count words of extracted page text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import pages as page_ops
from tidemark.operators import words
from tidemark.sources import tables, text_io
from tidemark.workdir import fresh_dir


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "book_pages")


def page_words(spark: SparkSession, tables_dir: str, strip_colon: bool = False) -> DataFrame:
    """Every normalised word of every page, with its position."""
    return words.page_words(_pages(spark, tables_dir), strip_colon)


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of every normalised word, stored as tab-separated lines."""
    out = out_dir or fresh_dir(spark, "word_count")
    counts = words.count_words(words.page_words(_pages(spark, tables_dir)))
    text_io.write_tsv(counts, f"{out}/word_count")
    return text_io.read_word_counts(spark, f"{out}/word_count")


def word_count_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts per document."""
    return words.count_words(words.page_words(_pages(spark, tables_dir)), by=["doc"])


def non_dictionary_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words the dictionary rejects, stored as tab-separated lines."""
    out = out_dir or fresh_dir(spark, "non_dictionary_count")
    counts = words.non_dictionary_counts(words.cased_words(_pages(spark, tables_dir)),
                                         tables.read_table(spark, tables_dir, "word_list"))
    text_io.write_tsv(counts, f"{out}/non_dictionary_count")
    return text_io.read_word_counts(spark, f"{out}/non_dictionary_count")


def non_dictionary_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document of words the dictionary does not accept."""
    return words.non_dictionary_counts(words.cased_words(_pages(spark, tables_dir)),
                                       tables.read_table(spark, tables_dir, "word_list"), by=["doc"])


def _range_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.range_pieces(tables.read_table(spark, tables_dir, "page_ranges"),
                                 _pages(spark, tables_dir))


def range_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each range's joined text; words fused at page breaks
    count as one.  The text itself is never built (see ``range_pieces``)."""
    w = words.normalized_pieces(_range_pieces(spark, tables_dir), by=["range_id"])
    return words.count_words(w, by=["range_id"])


def range_non_dictionary_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per range of words the dictionary does not accept."""
    cased = words.normalized_pieces(_range_pieces(spark, tables_dir), by=["range_id"],
                                    strip_colon=True, lower=False)
    return words.non_dictionary_counts(cased, tables.read_table(spark, tables_dir, "word_list"),
                                       by=["range_id"])


def line_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of every normalised word in plain text files read line by line.

    Each document's joined page text is saved as a text file first, so a word
    that a page break cut in two counts once.
    """
    out = out_dir or fresh_dir(spark, "line_word_count")
    text_io.write_text_per_key(page_ops.concat_pages(_pages(spark, tables_dir)), "doc", "text", f"{out}/texts")
    counts = words.line_word_counts(text_io.read_lines(spark, f"{out}/texts"))
    text_io.write_tsv(counts, f"{out}/line_word_count")
    return text_io.read_word_counts(spark, f"{out}/line_word_count")
