"""Each job against its DuckDB statement, on the sf0.01 tables and the odd copy.

The odd copy holds NULLs, repeated rows and repeated keys, so it exercises the
deduplication and NULL rules as well as the plain path.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.plans import cleaning, mail, mail_sql, trends, trends_sql

CASES = [
    ("extract_emails", mail.extract_emails, mail_sql.EXTRACT_EMAILS_SQL),
    ("parse_mail_headers", mail.parse_mail_headers, mail_sql.PARSE_MAIL_HEADERS_SQL),
    ("dedupe_raw_mail", mail.dedupe_raw_mail, mail_sql.DEDUPE_RAW_MAIL_SQL),
    ("duplicate_messages", mail.duplicate_messages, mail_sql.DUPLICATE_MESSAGES_SQL),
    ("display_names", mail.display_names, mail_sql.DISPLAY_NAMES_SQL),
    ("month_bodies", mail.month_bodies, mail_sql.MONTH_BODIES_SQL),
    ("mail_calendar_keys", mail.mail_calendar_keys, mail_sql.MAIL_CALENDAR_KEYS_SQL),
    ("monthly_mail_volume", mail.monthly_mail_volume, mail_sql.MONTHLY_MAIL_VOLUME_SQL),
    ("sender_monthly_activity", mail.sender_monthly_activity, mail_sql.SENDER_MONTHLY_ACTIVITY_SQL),
    ("mail_quarantine", mail.mail_quarantine, mail_sql.MAIL_QUARANTINE_SQL),
    ("stopword_set", cleaning.stopword_set, mail_sql.STOPWORD_SET_SQL),
    ("normalized_bodies", cleaning.normalized_bodies, mail_sql.NORMALIZED_BODIES_SQL),
    ("clean_bodies", cleaning.clean_bodies, mail_sql.CLEAN_BODIES_SQL),
    ("clean_bodies_whitespace_split", cleaning.clean_bodies_whitespace_split,
     mail_sql.CLEAN_BODIES_WHITESPACE_SPLIT_SQL),
    ("clean_by_year", cleaning.clean_by_year, mail_sql.CLEAN_BY_YEAR_SQL),
    ("rewrite_clean_years", cleaning.rewrite_clean_years, mail_sql.CLEAN_BY_YEAR_SQL),
    ("distinct_years", cleaning.distinct_years, mail_sql.DISTINCT_YEARS_SQL),
    ("monthly_tokens", trends.monthly_tokens, trends_sql.MONTHLY_TOKENS_SQL),
    ("monthly_token_counts", trends.monthly_token_counts, trends_sql.MONTHLY_TOKEN_COUNTS_SQL),
    ("keyword_trends", trends.keyword_trends, trends_sql.KEYWORD_TRENDS_SQL),
    ("token_acceleration", trends.token_acceleration, trends_sql.TOKEN_ACCELERATION_SQL),
    ("token_acceleration_filled", trends.token_acceleration_filled,
     trends_sql.TOKEN_ACCELERATION_FILLED_SQL),
    ("cross_year_trends", trends.cross_year_trends, trends_sql.CROSS_YEAR_TRENDS_SQL),
    ("month_keywords", trends.month_keywords, trends_sql.MONTH_KEYWORDS_SQL),
    ("month_keywords_20", lambda s, d: trends.month_keywords(s, d, min_acceleration=20),
     trends_sql.MONTH_KEYWORDS_20_SQL),
    ("top_by_frequency", trends.top_by_frequency, trends_sql.TOP_BY_FREQUENCY_SQL),
    ("current_vs_previous", trends.current_vs_previous, trends_sql.CURRENT_VS_PREVIOUS_SQL),
    ("monthly_keyword_totals", trends.monthly_keyword_totals, trends_sql.MONTHLY_KEYWORD_TOTALS_SQL),
    ("top_token_series", trends.top_token_series, trends_sql.TOP_TOKEN_SERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
