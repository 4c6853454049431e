"""Jobs that count tokens per month and rank the fastest-rising ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators import trends
from tidemark.plans import common
from tidemark.sources import stores
from tidemark.workdir import fresh_dir


def monthly_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of the kept cleaned mail, with its month."""
    return trends.monthly_tokens(common.clean_by_year(spark, tables_dir))


def monthly_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per (month, token)."""
    return common.token_counts(spark, tables_dir)


def token_acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (month, token) with its previous observed frequency that year."""
    return trends.token_acceleration(common.token_counts(spark, tables_dir))


def token_acceleration_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change where an absent month counts as zero."""
    return trends.token_acceleration_filled(common.token_counts(spark, tables_dir))


def cross_year_trends(spark: SparkSession, tables_dir: str, top_n: int = 100) -> DataFrame:
    """The top rising (month, token) rows ranked across all years at once."""
    return trends.cross_year_trends(common.token_counts(spark, tables_dir), top_n)


def keyword_trends(spark: SparkSession, tables_dir: str, top_n: int = 100,
                   out_dir: str | None = None) -> DataFrame:
    """Per year the top rising (month, token) rows, stored partitioned by year."""
    out = out_dir or fresh_dir(spark, "keyword_trends")
    stores.write_table(common.keyword_trends(spark, tables_dir, top_n), f"{out}/trends", ["year"])
    return read_trends(spark, f"{out}/trends")


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned trend store."""
    return stores.read_table(spark, path, schemas.TRENDS).select(*schemas.TRENDS.fieldNames())


def month_keywords(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                   excluded: Sequence[str] = trends.DEFAULT_EXCLUDED) -> DataFrame:
    """Per month the trend tokens above ``min_acceleration``, in rank order."""
    return trends.month_keywords(common.keyword_trends(spark, tables_dir), min_acceleration, excluded)


def top_by_frequency(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per year the ``n`` trend rows with the highest frequency."""
    return trends.top_by_frequency(common.keyword_trends(spark, tables_dir), n)


def current_vs_previous(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Those rows with their previous observed frequency beside them."""
    return trends.current_vs_previous(common.keyword_trends(spark, tables_dir), n)


def monthly_keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of frequencies per month over the trend rows."""
    return trends.monthly_keyword_totals(common.keyword_trends(spark, tables_dir))


def top_token_series(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The monthly trend series of each year's top tokens by frequency."""
    t = common.keyword_trends(spark, tables_dir)
    return trends.top_token_series(t, trends.top_by_frequency(t, n))
