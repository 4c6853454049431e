"""CSV import and export that round-trips every value exactly.

Spark's CSV defaults lose information: the writer trims white space, a quoted
empty field reads back as NULL, and multi-line fields split into junk rows
unless ``multiLine`` is on.  These helpers fix the options once:

* writing keeps leading and trailing white space, quotes a field only where
  needed, writes NULL as an empty unquoted field and ``''`` as ``""``;
* reading turns only an empty unquoted field into NULL (the reader's null
  marker is a string no real field holds), allows quoted multi-line fields,
  and takes a declared schema;
* timestamps carry microseconds and their UTC offset, so instants survive;
* arrays are stored as JSON text, since CSV has no array type.

``multiLine`` reading cannot split one file across tasks, so stores are
written as many part files and read in parallel, one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for NULL only on read; the writer never emits it, so only an empty
# unquoted field is NULL.
_READ_NULL_MARKER = "\u0001\u0000NULL\u0000\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "maxRecordsPerFile": "0",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _READ_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _array_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, ArrayType)]


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              mode: str = "overwrite", files: int | None = None,
              cluster_by: Sequence[str] = ()) -> None:
    """Store ``df`` as CSV with a header; arrays become JSON text.

    With ``files``, rows are first spread round-robin over that many tasks, so
    each partition folder holds up to that many part files.  With
    ``cluster_by``, rows are range-partitioned by the partition columns and
    those keys first (see ``stores.write_table``).
    """
    out = df.repartition(files) if files else df
    if cluster_by:
        out = out.repartitionByRange(*partition_by, *cluster_by)
    for c in _array_columns(df.schema):
        out = out.withColumn(c, F.to_json(c))
    writer = out.write.mode(mode)
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, file_glob: str | None = None) -> DataFrame:
    """Read a CSV store with ``schema``; JSON text columns become arrays again.

    Partition folders (``year=2001``) supply their column when ``schema``
    names it.  With ``file_glob`` (say ``*.csv``) other files in the folders,
    such as notes or system files, are skipped.
    """
    stored = StructType([StructField(f.name, StringType(), True)
                         if isinstance(f.dataType, ArrayType) else f
                         for f in schema.fields])
    reader = spark.read.schema(stored)
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.csv(path)
    for f in schema.fields:
        if isinstance(f.dataType, ArrayType):
            df = df.withColumn(f.name, F.from_json(f.name, f.dataType))
    return df.select(*schema.fieldNames())


def _quoted(c: str):
    """A field enclosed in double quotes with inner quotes doubled; NULL is ''."""
    return F.when(F.col(c).isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')))


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as CSV text in which every non-NULL field is quoted.

    NULL is an empty unquoted field, and line feeds, carriage returns, tabs
    and backslashes stay inside the quotes.  The lines are built with Spark
    expressions and written as text; the header goes in front of the first
    line of every partition, so each part file starts with it.
    """
    cols = df.columns
    line = F.concat_ws(",", *[_quoted(c) for c in cols])
    header = ",".join(cols)
    row_in_part = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    text = F.when(row_in_part == 0, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    (df.select(text.alias("value")).write.mode(mode)
     .option("maxRecordsPerFile", "0").option("lineSep", "\n").text(path))
