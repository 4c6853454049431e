"""DuckDB statements of what the word-count and page-range jobs return."""

from tidemark.plans.sentiment_sql import _UWS

_PIECES = f"regexp_extract_all(text, '([^{_UWS[1:-1]}]+)', 1)"


def _cased(p: str, strip_colon: bool) -> str:
    chars = "\"“”!?.)(,;" + (":" if strip_colon else "")
    return (f"replace(translate(replace(replace({p}, '—', ''), '’', ''''), '{chars}', ''), "
            f"'''s', '')")


def _words_cte(source: str, keys: str, strip_colon: bool, cased: bool = False, name: str = "words") -> str:
    word = _cased("piece", strip_colon) if cased else f"lower({_cased('piece', strip_colon)})"
    return f"""
{name}_p AS (
  SELECT {keys}, unnest(ps) AS piece, unnest(range(len(ps))) AS position
  FROM (SELECT {keys}, {_PIECES} AS ps FROM {source} WHERE text IS NOT NULL)
),
{name} AS (
  SELECT * FROM (SELECT {keys}, CAST(position AS INTEGER) AS position, {word} AS word FROM {name}_p)
  WHERE word <> ''
)"""


_FORMS = """
forms AS (
  SELECT word AS form FROM word_list
  UNION SELECT upper(substr(word, 1, 1)) || substr(word, 2) FROM word_list WHERE word = lower(word)
  UNION SELECT upper(word) FROM word_list
)"""

_RANGE_TEXT = """
range_text AS (
  SELECT r.range_id, r.doc, CAST(r.base + r.page_offset - 1 AS INTEGER) AS start,
         CAST(count(p.page_no) AS INTEGER) AS pages,
         coalesce(string_agg(coalesce(p.text, ''), '' ORDER BY p.page_no), '') AS text
  FROM page_ranges r LEFT JOIN book_pages p
    ON p.doc = r.doc AND p.page_no >= r.base + r.page_offset - 1
   AND p.page_no < r.base + r.page_offset - 1 + r.n
  GROUP BY r.range_id, r.doc, r.base, r.page_offset
)"""

PAGE_WORDS_SQL = f"""WITH {_words_cte('book_pages', 'doc, page_no', False)}
SELECT doc, page_no, position, word FROM words"""

WORD_COUNT_SQL = f"""WITH {_words_cte('book_pages', 'doc, page_no', False)}
SELECT word, count(*) AS count FROM words GROUP BY word"""

WORD_COUNT_BY_DOC_SQL = f"""WITH {_words_cte('book_pages', 'doc, page_no', False)}
SELECT doc, word, count(*) AS count FROM words GROUP BY doc, word"""

_UNKNOWN = "NOT regexp_matches(word, '^[0-9]+$') AND word NOT IN (SELECT form FROM forms)"

NON_DICTIONARY_COUNT_SQL = f"""WITH {_words_cte('book_pages', 'doc, page_no', True, cased=True)}, {_FORMS}
SELECT lower(word) AS word, count(*) AS count FROM words WHERE {_UNKNOWN} GROUP BY lower(word)"""

NON_DICTIONARY_BY_DOC_SQL = f"""WITH {_words_cte('book_pages', 'doc, page_no', True, cased=True)}, {_FORMS}
SELECT doc, lower(word) AS word, count(*) AS count FROM words WHERE {_UNKNOWN} GROUP BY doc, lower(word)"""

RANGE_PAGES_SQL = """SELECT r.range_id, r.doc, p.page_no, p.text
FROM page_ranges r JOIN book_pages p
  ON p.doc = r.doc AND p.page_no >= r.base + r.page_offset - 1
 AND p.page_no < r.base + r.page_offset - 1 + r.n"""

PAGE_RANGE_TEXT_SQL = f"WITH {_RANGE_TEXT} SELECT range_id, doc, start, pages, text FROM range_text"

CONCAT_PAGES_SQL = """SELECT doc, count(*) AS pages, coalesce(string_agg(text, '' ORDER BY page_no), '') AS text
FROM book_pages GROUP BY doc"""

RANGE_WORD_COUNT_SQL = f"""WITH {_RANGE_TEXT}, {_words_cte('range_text', 'range_id', False)}
SELECT range_id, word, count(*) AS count FROM words GROUP BY range_id, word"""

RANGE_NON_DICTIONARY_COUNT_SQL = f"""WITH {_RANGE_TEXT}, {_words_cte('range_text', 'range_id', True, cased=True)},
{_FORMS}
SELECT range_id, lower(word) AS word, count(*) AS count FROM words WHERE {_UNKNOWN}
GROUP BY range_id, lower(word)"""

LINE_WORD_COUNT_SQL = f"""WITH joined AS (SELECT doc, string_agg(text, '' ORDER BY page_no) AS text FROM book_pages GROUP BY doc),
{_words_cte('joined', 'doc', False)}
SELECT word, count(*) AS count FROM words GROUP BY word"""
