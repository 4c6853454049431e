"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``, with the columns its file has."""
    return spark.read.parquet(table_path(tables_dir, name))
