"""Bursts of senders kept up to date while mail arrives.

Two logs grow by one folder a batch, and nothing in them is ever replaced:

``sent``    the emails that a batch added (+1) or took back (-1), without their text;
``bursts``  all bursts of every sender whom the batch touched, or one empty row if none are left.

A sender's bursts are those of the last batch that touched it.  Late mail can extend,
join or create bursts, since all of a touched sender's mail is looked at again.  A batch
run again writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import mail, network
from tidemark.operators.bursts import bursts

SENT = "address string, date_time timestamp, subject string, change int, batch_id long"
BURSTS = "address string, first_sent timestamp, last_sent timestamp, emails long, batch_id long"


def _sent(emails: DataFrame, change: int) -> DataFrame:
    return (network.correspondents(mail.strict_parse_headers(emails.select("file", "message")))
            .where(F.col("src").isNotNull() & F.col("date_time").isNotNull())
            .select(F.col("src").alias("address"), "date_time", "subject", F.lit(change).alias("change")))


def update(spark: SparkSession, folder: str, batch_id: int, new_rows: DataFrame, old_rows: DataFrame,
           gap: int, min_emails: int) -> None:
    """Log one batch's change set and the bursts of the senders in it."""
    (_sent(new_rows, 1).unionByName(_sent(old_rows, -1))
     .write.mode("overwrite").parquet(f"{folder}/sent/batch_id={batch_id}"))
    log = spark.read.schema(SENT).parquet(f"{folder}/sent").where(F.col("batch_id") <= batch_id)
    touched = log.where(F.col("batch_id") == batch_id).select("address").distinct()
    # Copies of an email under several files count once, as long as one of them is left.
    left = (log.join(touched, "address", "left_semi").groupBy("address", "date_time", "subject")
            .agg(F.sum("change").alias("copies")).where(F.col("copies") > 0))
    (touched.join(bursts(left, gap, min_emails), "address", "left")
     .write.mode("overwrite").parquet(f"{folder}/bursts/batch_id={batch_id}"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The bursts of all mail that has arrived."""
    log = spark.read.schema(BURSTS).parquet(f"{folder}/bursts")
    latest = log.groupBy("address").agg(F.max("batch_id").alias("batch_id"))
    return (log.join(latest, ["address", "batch_id"], "left_semi").where(F.col("emails").isNotNull())
            .select("address", "first_sent", "last_sent", "emails"))
