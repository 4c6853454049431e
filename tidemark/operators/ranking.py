"""A global rank over a whole table without gathering it into one task.

``row_number`` over a window with no partition moves every row to a single
task.  Here the rows are range-partitioned and sorted by Spark, each row gets
its position inside its sorted partition, and a small table of per-partition
row counts (one row per partition) turns those positions into global ranks.
The sorted rows are checkpointed once, so the counts and the positions come
from the same materialised data even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.workdir import checkpoint_root


def rank_globally(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1-based position in ``order`` (ties broken
    by the order's own columns; give a total order for a stable result)."""
    checkpoint_root(df.sparkSession)
    positioned = (df.orderBy(*order)
                  .withColumn("_rg_id", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's position within the partition in the lower 33.
    part = F.shiftright("_rg_id", 33)
    pos = F.col("_rg_id") - F.shiftleft(part, 33)
    counts = positioned.groupBy(part.alias("_rg_part")).agg(F.count("*").alias("_rg_n"))
    # One row per partition of the sorted data, so this window is small.
    before = F.sum("_rg_n").over(Window.orderBy("_rg_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_rg_part", F.coalesce(before, F.lit(0)).alias("_rg_offset"))
    ranked = positioned.join(F.broadcast(offsets), part == F.col("_rg_part"))
    return (ranked.withColumn(rank_col, (F.col("_rg_offset") + pos + 1).cast("int"))
            .drop("_rg_id", "_rg_part", "_rg_offset"))
