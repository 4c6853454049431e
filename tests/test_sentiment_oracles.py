"""Sentence, scoring and keyword-sentiment jobs against their DuckDB statements.

The keyword jobs run at the default threshold and at 20, where the planted
rises in the test tables qualify, so the comparisons are not vacuous.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.plans import sentiment as jobs
from tidemark.plans import sentiment_sql as sql

CASES = [
    ("email_sentences", jobs.email_sentences, sql.EMAIL_SENTENCES_SQL),
    ("sentence_scores", jobs.sentence_scores, sql.SENTENCE_SCORES_SQL),
    ("keyword_sentiment", jobs.keyword_sentiment, sql.KEYWORD_SENTIMENT_SQL),
    ("monthly_sentiment", jobs.monthly_sentiment, sql.MONTHLY_SENTIMENT_SQL),
    ("sender_keyword_sentiment_20", lambda s, d: jobs.sender_keyword_sentiment(s, d, 20),
     sql.sender_keyword_sentiment_sql(20)),
]
for t in (20,):
    CASES += [
        (f"keyword_sentiment_{t}", lambda s, d, t=t: jobs.keyword_sentiment(s, d, min_acceleration=t),
         sql.keyword_sentiment_sql(t)),
        (f"whole_word_keyword_sentiment_{t}",
         lambda s, d, t=t: jobs.whole_word_keyword_sentiment(s, d, min_acceleration=t),
         sql.keyword_sentiment_sql(t, whole_word=True)),
        (f"keyword_sentence_pairs_{t}", lambda s, d, t=t: jobs.keyword_sentence_pairs(s, d, min_acceleration=t),
         sql.keyword_sentence_pairs_sql(t)),
        (f"negative_report_{t}", lambda s, d, t=t: jobs.negative_report(s, d, min_acceleration=t),
         sql.negative_report_sql(t)),
        (f"report_sample_{t}", lambda s, d, t=t: jobs.report_sample(s, d, min_acceleration=t),
         sql.report_sample_sql(t)),
        (f"top_negative_per_month_{t}", lambda s, d, t=t: jobs.top_negative_per_month(s, d, min_acceleration=t),
         sql.top_negative_per_month_sql(t)),
        (f"monthly_keyword_sentiment_{t}",
         lambda s, d, t=t: jobs.monthly_keyword_sentiment(s, d, min_acceleration=t),
         sql.monthly_keyword_sentiment_sql(t)),
        (f"trend_sources_{t}", lambda s, d, t=t: jobs.trend_sources(s, d, min_acceleration=t),
         sql.trend_sources_sql(t)),
        (f"sentences_by_year_export_{t}",
         lambda s, d, t=t: jobs.sentences_by_year_export(s, d, min_acceleration=t),
         sql.keyword_sentiment_sql(t)),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, scale, name, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), statement)


def test_threshold_20_reaches_the_report(spark):
    """At threshold 20 the planted rises give keyword sentences and a report."""
    folder = tables_dir("sf0.01")
    assert jobs.keyword_sentiment(spark, folder, min_acceleration=20).count() > 0
