"""Jobs from email sentences to keyword sentiment and the negative report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.functions.sentiment import Lexicon, with_sentiment
from tidemark.operators import cleaning, mail, sentiment, trends
from tidemark.plans import common
from tidemark.sources import csv_io, stores, tables
from tidemark.workdir import fresh_dir, stored


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The sentiment lexicon."""
    return Lexicon.from_table(tables.read_table(spark, tables_dir, "valence_words"))


def sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every dated, non-blank email body."""
    return sentiment.email_sentences(mail.month_bodies(common.emails(spark, tables_dir)))


def keyword_sentences(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                      whole_word: bool = False) -> DataFrame:
    """Keyword sentences from the raw tables.

    The parsed emails feed two branches (token counts for the keywords, and
    sentences), so they are stored once: the messages are parsed and
    deduplicated a single time and each branch reads only its columns.  Only
    bodies of months with keywords are split into sentences.
    """
    emails = stored(common.emails(spark, tables_dir), "emails")
    clean = cleaning.clean_by_year(cleaning.clean_bodies(emails, common.stop_words(spark, tables_dir)))
    counts = trends.monthly_token_counts(trends.monthly_tokens(clean))
    keywords = stored(trends.month_keywords(trends.keyword_trends(counts), min_acceleration), "keywords")
    return sentiment.keyword_sentiment(sentiment.email_sentences(mail.month_bodies(emails), keywords), keywords,
                                       lexicon(spark, tables_dir), whole_word)


def email_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every dated, non-blank email body, numbered per email."""
    return sentences(spark, tables_dir)


def sentence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon sentiment score of every email sentence."""
    return sentiment.sentence_scores(sentences(spark, tables_dir), lexicon(spark, tables_dir))


def write_keyword_sentences(ks: DataFrame, path: str) -> None:
    """Store keyword sentences partitioned by year."""
    stores.write_table(ks, path, ["year"])


def read_keyword_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned store of keyword sentences."""
    return stores.read_table(spark, path, schemas.KEYWORD_SENTENCES).select(
        *schemas.KEYWORD_SENTENCES.fieldNames())


def keyword_sentiment(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                      out_dir: str | None = None) -> DataFrame:
    """Keyword sentences stored partitioned by year; returns the stored rows."""
    out = out_dir or fresh_dir(spark, "keyword_sentiment")
    write_keyword_sentences(keyword_sentences(spark, tables_dir, min_acceleration), f"{out}/sentences")
    return read_keyword_sentences(spark, f"{out}/sentences")


def whole_word_keyword_sentiment(spark: SparkSession, tables_dir: str,
                                 min_acceleration: int = 10000) -> DataFrame:
    """Keyword sentences where keywords match only as whole words."""
    return keyword_sentences(spark, tables_dir, min_acceleration, whole_word=True)


def keyword_sentence_pairs(spark: SparkSession, tables_dir: str,
                           min_acceleration: int = 10000) -> DataFrame:
    """One row per keyword sentence and matched keyword."""
    return sentiment.keyword_sentence_pairs(keyword_sentences(spark, tables_dir, min_acceleration))


def report_path(out: str, min_tokens: int, max_sentiment: float) -> str:
    """Report folder named after both thresholds."""
    return f"{out}/report_tokens{min_tokens}_sentiment{max_sentiment}.csv"


def negative_report(spark: SparkSession, tables_dir: str, year: int = 2001, min_tokens: int = 2,
                    max_sentiment: float = -0.7, min_acceleration: int = 10000,
                    out_dir: str | None = None) -> DataFrame:
    """The year's very negative multi-keyword sentences, stored as CSV."""
    out = out_dir or fresh_dir(spark, "negative_report")
    report = sentiment.negative_report(keyword_sentences(spark, tables_dir, min_acceleration),
                                       year, min_tokens, max_sentiment)
    path = report_path(out, min_tokens, max_sentiment)
    csv_io.write_csv(report, path)
    return csv_io.read_csv(spark, path, report_schema())


def report_schema() -> StructType:
    """Declared schema of the negative report."""
    fields = {f.name: f for f in schemas.KEYWORD_SENTENCES.fields}
    return StructType([fields[c] for c in sentiment.REPORT_COLUMNS])


def report_sample(spark: SparkSession, tables_dir: str, n: int = 5,
                  min_acceleration: int = 10000) -> DataFrame:
    """The first ``n`` rows of the negative report in a fixed order."""
    report = sentiment.negative_report(keyword_sentences(spark, tables_dir, min_acceleration))
    return sentiment.report_sample(report, n)


def top_negative_per_month(spark: SparkSession, tables_dir: str, k: int = 10,
                           min_acceleration: int = 10000) -> DataFrame:
    """Per month the ``k`` most negative keyword sentences."""
    return sentiment.top_negative_per_month(keyword_sentences(spark, tables_dir, min_acceleration), k)


def monthly_keyword_sentiment(spark: SparkSession, tables_dir: str,
                              min_acceleration: int = 10000) -> DataFrame:
    """Sentences, mean sentiment and very negative ones per month and keyword."""
    pairs = sentiment.keyword_sentence_pairs(keyword_sentences(spark, tables_dir, min_acceleration))
    return sentiment.monthly_keyword_sentiment(pairs)


def trend_sources(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000) -> DataFrame:
    """Senders of flagged keyword sentences, ranked."""
    return sentiment.trend_sources(keyword_sentences(spark, tables_dir, min_acceleration))


def sentences_by_year_export(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                             out_dir: str | None = None) -> DataFrame:
    """Keyword sentences stored as one CSV folder per year and read back."""
    out = out_dir or fresh_dir(spark, "sentences_by_year_export")
    csv_io.write_csv(keyword_sentences(spark, tables_dir, min_acceleration), f"{out}/csv", ["year"])
    return csv_io.read_csv(spark, f"{out}/csv", schemas.KEYWORD_SENTENCES)


def monthly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood of the whole archive over time: every sentence of every dated
    email scored, summarised per UTC month."""
    scored = with_sentiment(sentences(spark, tables_dir), lexicon(spark, tables_dir), "sentence", "score")
    return sentiment.monthly_sentiment(scored)


def sender_keyword_sentiment(spark: SparkSession, tables_dir: str,
                             min_acceleration: int = 10000) -> DataFrame:
    """Per sender and keyword: mentions, months, mean and negative mentions."""
    return sentiment.sender_keyword_sentiment(keyword_sentences(spark, tables_dir, min_acceleration))
