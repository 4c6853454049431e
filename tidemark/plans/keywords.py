"""Jobs that look behind the trending keywords: their sources, companions and forerunners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators import change_points, keywords, network, reach
from tidemark.plans import common, trends
from tidemark.plans.network import strict_headers
from tidemark.sources import stores, tables
from tidemark.workdir import fresh_dir, stored


def keyword_spread(spark: SparkSession, tables_dir: str, min_acceleration: int = 20) -> DataFrame:
    """Who used each trending keyword, since when, and from whom they had it."""
    return keywords.keyword_spread(common.clean_by_year(spark, tables_dir),
                                   network.correspondents(strict_headers(spark, tables_dir)),
                                   trends.month_keywords(spark, tables_dir, min_acceleration))


def keyword_companions(spark: SparkSession, tables_dir: str, min_acceleration: int = 20, top_n: int = 20) -> DataFrame:
    """The words that go with each month's trending keywords."""
    return keywords.keyword_companions(common.clean_by_year(spark, tables_dir),
                                       trends.month_keywords(spark, tables_dir, min_acceleration), top_n)


def early_warnings(spark: SparkSession, tables_dir: str, event: str = "during", top_n: int = 100) -> DataFrame:
    """The words that stood out each month against all earlier mail, with their lead over the event."""
    return keywords.early_warnings(stored(common.token_counts(spark, tables_dir), "token-counts"),
                                   tables.read_table(spark, tables_dir, "phases"), event, top_n)


def token_reach(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many senders used each word in each phase, from summaries stored by month."""
    path = f"{out_dir or fresh_dir(spark, 'token-reach')}/senders"
    stores.write_table(reach.monthly_reach(common.clean_by_year(spark, tables_dir),
                                           network.correspondents(strict_headers(spark, tables_dir))), path, ["month"])
    return reach.token_reach(stores.read_table(spark, path, schemas.SENDER_SKETCHES), tables.read_table(spark, tables_dir, "phases"))


def token_phases(spark: SparkSession, tables_dir: str, penalty: float = 10.0) -> DataFrame:
    """Each word's phases, found from its monthly counts alone."""
    return change_points.token_phases(stored(common.token_counts(spark, tables_dir), "token-counts"), penalty)
