"""Plain-text sinks: tab-separated word counts and one text file per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the columns of ``df`` as tab-separated lines, NULL as ''."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back (words hold no tabs or line feeds)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias("word"),
                                        F.get(parts, 1).cast("long").alias("count"))


def write_text_per_key(df: DataFrame, key: str, text: str, path: str, mode: str = "overwrite") -> None:
    """One text output per value of ``key`` (a folder ``key=value``)."""
    df.select(key, F.col(text).alias("value")).write.mode(mode).partitionBy(key).text(path)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of plain text files: ``(path, text)``."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"),
                                         F.col("value").alias("text"))
