"""Jobs that compare token counts and keyword sentiment across phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import phases, sentiment
from tidemark.plans import common
from tidemark.plans import sentiment as sentiment_jobs
from tidemark.sources import tables
from tidemark.workdir import stored


def _phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "phases")


def phase_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and shares per phase of the event."""
    return phases.phase_trends(common.token_counts(spark, tables_dir), _phases(spark, tables_dir))


def phase_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test per token; the phase table is stored once since
    the test reads it twice (the phase totals, then the per-token rows)."""
    trends = phase_trends(spark, tables_dir)
    return phases.phase_significance(stored(trends, "phase-trends"))


def phase_keyword_sentiment(spark: SparkSession, tables_dir: str,
                            min_acceleration: int = 10000) -> DataFrame:
    """Mean keyword-sentence sentiment per phase and keyword."""
    pairs = sentiment.keyword_sentence_pairs(
        sentiment_jobs.keyword_sentences(spark, tables_dir, min_acceleration))
    return phases.phase_keyword_sentiment(pairs, _phases(spark, tables_dir))
