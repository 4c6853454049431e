"""Which email a reply answers, and how long the answer took.

A reply and the email it answers share a subject and two people, the one who replies and
the one who is answered, so both are dealt by all three and no subject gathers in one
task.  A busy pair's mail under one subject is further dealt by time: an email is put into
its own period and the next, each as long as the longest wait that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 24 * 3600


def plain_subject(subject: Column | str) -> Column:
    """Lower-cased and trimmed, with each run of ASCII white space made one space."""
    s = F.lower(F.coalesce(F.col(subject) if isinstance(subject, str) else subject, F.lit("")))
    return F.trim(F.regexp_replace(s, r"[ \t\n\x0B\f\r]+", " "))


def reply_times(headers: DataFrame, max_days: int = 30) -> DataFrame:
    """Per reply the latest email it can answer: ``file``, ``address``, ``answered_file``,
    ``answered_address`` and the ``seconds`` between them.

    ``headers`` has ``file``, ``src``, ``dsts``, ``date_time`` and ``subject``.  A reply's subject
    starts with ``re:``; without these marks it equals that of the email answered, which the
    other person sent to the replier before, at most ``max_days`` days ago.  Of emails sent
    at the same time the smallest file counts.  Replies that answer nothing have no row.
    """
    wait = max_days * DAY
    sent = (headers.where(F.col("src").isNotNull() & F.col("date_time").isNotNull())
            .withColumn("whole", plain_subject("subject"))
            .withColumn("bare", F.regexp_replace("whole", r"^(?:re: ?)++", ""))
            .select("file", "src", F.explode("dsts").alias("dst"), F.unix_seconds("date_time").alias("at"), "bare",
                    (F.col("whole") != F.col("bare")).alias("reply")))
    period = F.floor(F.col("at") / wait)
    asked = sent.select("bare", F.col("dst").alias("replier"), F.col("src").alias("answered"), "at",
                        F.explode(F.array(period, period + 1)).alias("period"),
                        F.struct((-F.col("at")).alias("ago"), "file").alias("email"), F.lit(None).cast("string").alias("file"))
    replies = sent.where("reply").select("bare", F.col("src").alias("replier"), F.col("dst").alias("answered"), "at",
                                         period.alias("period"), F.lit(None).cast(asked.schema["email"].dataType).alias("email"), "file")
    before = (Window.partitionBy("bare", "replier", "answered", "period").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    met = asked.unionByName(replies).withColumn("latest", F.min("email").over(before))
    seconds = F.col("at") + F.col("latest.ago")
    return (met.where(F.col("file").isNotNull() & (seconds <= wait))
            .groupBy("file").agg(F.min(F.struct("latest", "replier", "answered", seconds.alias("seconds"))).alias("r"))
            .select("file", F.col("r.replier").alias("address"), F.col("r.latest.file").alias("answered_file"),
                    F.col("r.answered").alias("answered_address"), "r.seconds"))
