"""Bursts: several emails that one sender writes in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 24 * 3600


def _joined(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """``first``, ``last`` and ``emails`` of the longest chains of rows less than ``gap`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    far: Column = F.col("first") - F.lag("last").over(order) >= gap
    chains = rows.withColumn("far", F.coalesce(far, F.lit(False)).cast("int")).withColumn("chain", F.sum("far").over(order))
    return (chains.groupBy(*keys, "chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("emails").alias("emails"))
            .drop("chain"))


def bursts(sent: DataFrame, gap: int = 3600, min_emails: int = 3) -> DataFrame:
    """``address``, ``first_sent``, ``last_sent`` and ``emails`` of each burst.

    ``sent`` has ``address`` and ``date_time``, one row an email; rows without either are
    ignored.  In a burst each email follows the one before by less than ``gap`` seconds.
    Emails are chained within a sender's day first and the days' chains then joined, so that
    no task holds a busy sender's whole mail, only a few chains for each of the days.
    """
    at = F.unix_seconds("date_time")
    emails = (sent.where(F.col("address").isNotNull() & F.col("date_time").isNotNull())
              .select("address", F.floor(at / DAY).alias("day"), at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("emails")))
    chains = _joined(_joined(emails, ["address", "day"], gap).drop("day"), ["address"], gap)
    return (chains.where(F.col("emails") >= min_emails)
            .select("address", F.timestamp_seconds("first").alias("first_sent"), F.timestamp_seconds("last").alias("last_sent"), "emails"))
