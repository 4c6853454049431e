"""Word-count and page-range jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.plans import pages, words
from tidemark.plans import words_sql as sql

CASES = [
    ("page_words", words.page_words, sql.PAGE_WORDS_SQL),
    ("word_count", words.word_count, sql.WORD_COUNT_SQL),
    ("word_count_by_doc", words.word_count_by_doc, sql.WORD_COUNT_BY_DOC_SQL),
    ("non_dictionary_count", words.non_dictionary_count, sql.NON_DICTIONARY_COUNT_SQL),
    ("non_dictionary_by_doc", words.non_dictionary_by_doc, sql.NON_DICTIONARY_BY_DOC_SQL),
    ("range_pages", pages.range_pages, sql.RANGE_PAGES_SQL),
    ("page_range_text", pages.page_range_text, sql.PAGE_RANGE_TEXT_SQL),
    ("concat_pages", pages.concat_pages, sql.CONCAT_PAGES_SQL),
    ("range_word_count", words.range_word_count, sql.RANGE_WORD_COUNT_SQL),
    ("range_non_dictionary_count", words.range_non_dictionary_count, sql.RANGE_NON_DICTIONARY_COUNT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, scale, name, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), statement)
