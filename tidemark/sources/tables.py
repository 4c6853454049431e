"""Reading the input tables and the small vocabularies.

Input tables are Parquet files ``<tables_dir>/<name>.parquet`` read with their
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name, with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_mail_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_raw")


def read_vocabulary_text(spark: SparkSession, path: str, column: str = "word") -> DataFrame:
    """A word list kept as a text file, one entry per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A sentiment lexicon kept as ``word<TAB>valence<TAB>kind`` lines."""
    return (spark.read.schema(schemas.VALENCE_WORDS)
            .option("sep", "\t").option("header", "false").csv(path))
