"""The whole chain from raw mail to the negative-sentence report in one job.

Each stage's table is stored and the next stage reads the stored copy, the
way the stages would run as separate scheduled steps: a failure late in the
chain restarts from the last stored table, and lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.functions.sentiment import Lexicon
from tidemark.operators import cleaning, mail, network, sentiment, trends
from tidemark.plans import cleaning as cleaning_jobs
from tidemark.plans import sentiment as sentiment_jobs
from tidemark.plans import trends as trend_jobs
from tidemark.sources import csv_io, stores, tables
from tidemark.workdir import fresh_dir


@dataclass(frozen=True)
class ReportParams:
    year: int = 2001
    min_tokens: int = 2
    max_sentiment: float = -0.7
    min_acceleration: int = 10000
    lo: int = 1999
    hi: int = 2001
    top_n: int = 100


def run_report(spark: SparkSession, raw: DataFrame, stop_words: DataFrame, given_names: DataFrame,
               valence_words: DataFrame, out: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Run every stage, storing emails, month_bodies, cleaned bodies, trends,
    keyword sentences and the report under ``out``; returns the report."""
    stores.write_table(mail.extract_emails(raw), f"{out}/emails")
    emails = stores.read_table(spark, f"{out}/emails", schemas.EMAILS)
    stores.write_table(mail.month_bodies(emails), f"{out}/month_bodies", ["month"], cluster_by=["file"])
    month_bodies = stores.read_table(spark, f"{out}/month_bodies", schemas.MONTH_BODIES)

    stop = cleaning.collect_vocabulary(cleaning.stopword_set(stop_words, given_names))
    clean = cleaning.clean_bodies(emails, stop)
    cleaning_jobs.write_clean_by_year(clean, f"{out}/clean_by_year", params.lo, params.hi)
    kept = cleaning_jobs.read_clean_by_year(spark, f"{out}/clean_by_year")

    counts = trends.monthly_token_counts(trends.monthly_tokens(kept))
    stores.write_table(trends.keyword_trends(counts, params.top_n), f"{out}/trends", ["year"])
    trend_rows = trend_jobs.read_trends(spark, f"{out}/trends")

    keywords = trends.month_keywords(trend_rows, params.min_acceleration)
    ks = sentiment.keyword_sentiment(sentiment.email_sentences(month_bodies, keywords), keywords,
                                     Lexicon.from_table(valence_words))
    sentiment_jobs.write_keyword_sentences(ks, f"{out}/keyword_sentences")
    stored_ks = sentiment_jobs.read_keyword_sentences(spark, f"{out}/keyword_sentences")

    report = sentiment.negative_report(stored_ks, params.year, params.min_tokens, params.max_sentiment)
    path = sentiment_jobs.report_path(out, params.min_tokens, params.max_sentiment)
    csv_io.write_csv(report, path)
    return csv_io.read_csv(spark, path, sentiment_jobs.report_schema())


def mail_trend_report(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                      out_dir: str | None = None) -> DataFrame:
    """The report from the input tables in ``tables_dir``."""
    out = out_dir or fresh_dir(spark, "mail_trend_report")
    return run_report(
        spark, tables.read_mail_raw(spark, tables_dir),
        tables.read_table(spark, tables_dir, "stop_words"),
        tables.read_table(spark, tables_dir, "given_names"),
        tables.read_table(spark, tables_dir, "valence_words"),
        out, ReportParams(min_acceleration=min_acceleration))


def mail_trend_report_from_paths(spark: SparkSession, mail_raw: str, stop_words: str, given_names: str,
                                 valence_words: str, out_dir: str,
                                 params: ReportParams = ReportParams()) -> DataFrame:
    """The report from input tables given one path each (Parquet)."""
    def read(path: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    return run_report(spark, read(mail_raw, schemas.MAIL_RAW), read(stop_words, schemas.STOP_WORDS),
                      read(given_names, schemas.GIVEN_NAMES), read(valence_words, schemas.VALENCE_WORDS),
                      out_dir, params)


def run_source_search(spark: SparkSession, raw: DataFrame, stop_words: DataFrame, given_names: DataFrame,
                      valence_words: DataFrame, out: str, params: ReportParams = ReportParams()) -> DataFrame:
    """From raw mail to the people behind suspicious trends; every stage is stored under ``out``.

    Runs the report's stages, then stores the mail network and the senders of flagged keyword
    sentences of any year with the circles they form.
    """
    run_report(spark, raw, stop_words, given_names, valence_words, out, params)
    ks = sentiment_jobs.read_keyword_sentences(spark, f"{out}/keyword_sentences")
    parsed = mail.strict_parse_headers(mail.dedupe_raw_mail(raw))
    stores.write_table(network.edges(parsed), f"{out}/sender_edges")
    sources = network.trend_sources(ks.where(sentiment.flagged(ks, params.min_tokens, params.max_sentiment)),
                                    network.correspondents(parsed), spark.read.parquet(f"{out}/sender_edges"))
    stores.write_table(sources, f"{out}/trend_sources")
    return spark.read.parquet(f"{out}/trend_sources")


def trend_source_network(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                         out_dir: str | None = None) -> DataFrame:
    """The search over the archive of conversations and feeds in ``tables_dir``."""
    names = ("thread_mail", "stop_words", "given_names", "valence_words")
    return run_source_search(spark, *[tables.read_table(spark, tables_dir, n) for n in names],
                             out_dir or fresh_dir(spark, "trend_source_network"), ReportParams(min_acceleration=min_acceleration))
