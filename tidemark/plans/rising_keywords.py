"""The keyword-sentence jobs for archives of ordinary size.

A word counts as a month's keyword once it rises by more than ``RISE`` uses over
its previous month; the jobs' own default suits archives of millions of emails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import network, phases, report, sentiment

RISE = 20


def keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences that mention a rising keyword of their month, scored."""
    return sentiment.keyword_sentiment(spark, tables_dir, RISE)


def negative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report year's very negative sentences with several rising keywords."""
    return sentiment.negative_report(spark, tables_dir, min_acceleration=RISE)


def report_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's first rows in a fixed order."""
    return sentiment.report_sample(spark, tables_dir, min_acceleration=RISE)


def mail_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with every stage on the way stored."""
    return report.mail_trend_report(spark, tables_dir, RISE)


def top_negative_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's most negative keyword sentences."""
    return sentiment.top_negative_per_month(spark, tables_dir, min_acceleration=RISE)


def monthly_keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and mean sentiment per month and rising keyword."""
    return sentiment.monthly_keyword_sentiment(spark, tables_dir, RISE)


def phase_keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment per phase and rising keyword."""
    return phases.phase_keyword_sentiment(spark, tables_dir, RISE)


def trend_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who wrote the flagged keyword sentences, ranked."""
    return sentiment.trend_sources(spark, tables_dir, RISE)


def flagged_sender_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of the senders of flagged keyword sentences."""
    return network.flagged_sender_neighbours(spark, tables_dir, RISE)
