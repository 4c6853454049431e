"""Writing and reading the stores that jobs keep between stages.

Stores are Parquet folders, partitioned by the column later stages filter on
(``year`` or ``month``), so a reader of one year or month scans only its
folder.  Partition overwrites are dynamic: a write replaces exactly the
partitions present in the new rows and leaves the others as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", cluster_by: Sequence[str] = ()) -> None:
    """Store ``df`` as Parquet; with ``partition_by``, one folder per value.

    By default no shuffle is added for the layout: each task writes one file
    per partition value it holds.  With ``cluster_by`` the rows are first
    range-partitioned by the partition columns and those keys, so each task
    holds a contiguous slice and writes to one or two folders, while a large
    partition value still spreads over many tasks; that keeps the file count
    near the task count when there are many partition values (months).  The
    overwrite is dynamic.
    """
    if cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_year_folders(spark: SparkSession, path: str, schema: StructType,
                      file_glob: str = "*.parquet") -> DataFrame:
    """Read a store kept in one folder per year, ``year=2001`` or bare ``2001``.

    Every data file under ``path`` is read (files not matching ``file_glob``,
    such as ``.DS_Store`` or notes, are skipped) and ``year`` is taken from
    the name of the folder holding each file.  ``schema`` names the columns
    stored in the files, without ``year``.
    """
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true")
          .option("pathGlobFilter", file_glob).parquet(path))
    folder_year = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:year=)?(\d{4})/[^/]+$", 1)
    return df.withColumn("year", F.nullif(folder_year, F.lit("")).cast("int"))
