"""Sources: binary documents through an extractor, text lines, store layouts.

The documents and lines are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import words
from tidemark.sources import documents, stores, text_io


def split_on_form_feed(content: bytes) -> list[str | None]:
    """A stand-in page extractor: pages separated by form feeds, '~' for no text."""
    return [None if p == "~" else p for p in content.decode("utf-8").split("\f")]


def test_document_pages_through_extractor(spark, tmp_store):
    folder = os.path.join(tmp_store, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.pdf"), "wb") as fh:
        fh.write("first page\fsecond\tpage\f~".encode())
    with open(os.path.join(folder, "b.pdf"), "wb") as fh:
        fh.write("only page".encode())
    with open(os.path.join(folder, "notes.txt"), "wb") as fh:
        fh.write(b"not a document")
    pages = documents.read_document_pages(spark, folder, split_on_form_feed, file_glob="*.pdf")
    got = sorted((r.doc, r.page_no, r.text) for r in pages.collect())
    assert got == [("a.pdf", 0, "first page"), ("a.pdf", 1, "second\tpage"), ("a.pdf", 2, None),
                   ("b.pdf", 0, "only page")]


def test_line_word_counts(spark, tmp_store):
    path = os.path.join(tmp_store, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("“Lee’s\tnote: the\tthe\n—\tNote. note\n")
    counts = {r.word: r["count"] for r in words.line_word_counts(text_io.read_lines(spark, path)).collect()}
    assert counts == {"lee": 1, "note:": 1, "the": 2, "note": 2}


def test_year_folders_of_both_forms(spark, tmp_store):
    store = os.path.join(tmp_store, "store")
    df = spark.createDataFrame([("2001-01-02", "f1", "a b"), ("2000-03-04", "f2", "c")],
                               "d string, file string, cleaned_body string").select(
        F.col("d").cast("date").alias("date"), "file", "cleaned_body")
    df.where(F.col("file") == "f1").write.parquet(os.path.join(store, "year=2001"))
    df.where(F.col("file") == "f2").write.parquet(os.path.join(store, "2000"))
    with open(os.path.join(store, ".DS_Store"), "w") as fh:
        fh.write("x")
    with open(os.path.join(store, "README"), "w") as fh:
        fh.write("x")
    got = sorted((r.file, r.year) for r in stores.read_year_folders(spark, store, schemas.CLEAN_STORE_FILES).collect())
    assert got == [("f1", 2001), ("f2", 2000)]
