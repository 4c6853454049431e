"""Shared building blocks of the jobs: the input tables and the mail chain.

Each job takes a session and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns a lazy DataFrame; jobs that store
tables write them under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cleaning, mail, trends
from tidemark.sources import tables


def raw_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive table."""
    return tables.read_mail_raw(spark, tables_dir)


def emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed email per file, parsed from the raw archive."""
    return mail.extract_emails(raw_mail(spark, tables_dir))


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop set as a sorted list, read from the two vocabulary tables."""
    df = cleaning.stopword_set(tables.read_table(spark, tables_dir, "stop_words"),
                               tables.read_table(spark, tables_dir, "given_names"))
    return cleaning.collect_vocabulary(df)


def clean_bodies(spark: SparkSession, tables_dir: str, split_on: str = "space") -> DataFrame:
    """Cleaned bodies of every email, with send date and year."""
    return cleaning.clean_bodies(emails(spark, tables_dir), stop_words(spark, tables_dir),
                                 split_on=split_on)


def clean_by_year(spark: SparkSession, tables_dir: str, lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Cleaned bodies of the kept years."""
    return cleaning.clean_by_year(clean_bodies(spark, tables_dir), lo, hi)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per (month, token) of the kept cleaned mail."""
    return trends.monthly_token_counts(trends.monthly_tokens(clean_by_year(spark, tables_dir)))


def keyword_trends(spark: SparkSession, tables_dir: str, top_n: int = 100) -> DataFrame:
    """Per year the top rising (month, token) rows."""
    return trends.keyword_trends(token_counts(spark, tables_dir), top_n)
