"""What stands behind trending keywords: who passed them on, what they go with, what foretold them.

Emails are matched to keywords by a broadcast join: a month has at most as many
keywords as its year's trend rows.  Everything else is counted with partial
aggregation, so a word that everyone uses costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import mail as mf
from tidemark.functions import text as tf
from tidemark.workdir import stored


def distinct_tokens(body: Column | str) -> Column:
    """The tokens that a cleaned body holds, each once."""
    return F.array_distinct(tf.tokens(F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit(""))))


def keyword_spread(clean: DataFrame, headers: DataFrame, month_keywords: DataFrame) -> DataFrame:
    """Per keyword and address that used it: how often, since when, and from whom it had it.

    ``clean`` has ``file`` and ``cleaned_body``; ``headers`` has ``file``, ``src``, ``dsts``
    and ``date_time``.  The source is whoever sent the address the earliest email with the
    keyword, if that was before its own first use; an address without one is an origin.  A
    single minimum per keyword and address finds it: if anyone wrote before the first use,
    the earliest email received is such a one.
    """
    keywords = F.broadcast(month_keywords.select(F.explode("tokens").alias("keyword")).distinct())
    uses = clean.select("file", F.explode(distinct_tokens("cleaned_body")).alias("keyword")).join(keywords, "keyword")
    sent = headers.where(F.col("src").isNotNull() & F.col("date_time").isNotNull())
    others = F.filter(F.coalesce("dsts", F.array().cast("array<string>")), lambda d: d != F.col("src"))
    people = F.explode(F.concat(F.array("src"), others)).alias("address")
    seen = uses.join(sent, "file").select("keyword", people, "src", "date_time")
    own = F.col("address") == F.col("src")
    found = seen.groupBy("keyword", "address").agg(
        F.count(F.when(own, 1)).alias("emails"),
        F.min(F.when(own, F.col("date_time"))).alias("first_used"),
        F.min(F.when(~own, F.struct("date_time", "src"))).alias("heard"))
    before = F.col("heard.date_time") < F.col("first_used")
    return found.where(F.col("emails") > 0).select(
        "keyword", "address", "emails", "first_used", F.when(before, F.col("heard.src")).alias("source"),
        F.when(before, F.col("heard.date_time")).alias("received_at"))


def _part(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share of the likelihood ratio: O ln(O / E), 0 when O is."""
    seen, expected = seen.cast("double"), row.cast("double") * column / total
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))


def _exact(n: Column | str) -> Column:
    """A count whose products cannot overflow."""
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")


def keyword_companions(clean: DataFrame, month_keywords: DataFrame, top_n: int = 20) -> DataFrame:
    """Per month and keyword the ``top_n`` tokens found in the same emails more often than chance.

    Pairs are formed only inside emails that hold a keyword of their month.  One pass counts
    everything: each email gives its tokens once under no keyword and once under each keyword
    it holds, the keyword itself included, and an empty token that counts the email.
    """
    keywords = F.broadcast(month_keywords.select("month", F.col("tokens").alias("keywords")))
    held = clean.select(mf.month_of_date("date").alias("month"), distinct_tokens("cleaned_body").alias("tokens"))
    under = F.concat(F.array(F.lit(None).cast("string")), F.array_intersect("keywords", "tokens"))
    counts = stored(held.join(keywords, "month")
                    .select("month", F.explode(under).alias("keyword"), F.concat(F.array(F.lit("")), "tokens").alias("tokens"))
                    .select("month", "keyword", F.explode("tokens").alias("token"))
                    .groupBy("month", "keyword", "token").agg(F.count("*").alias("n")), "companion-counts")

    alone = counts.where(F.col("keyword").isNull())
    emails = alone.where(F.col("token") == "").select("month", F.col("n").alias("emails"))
    with_keyword = counts.where(F.col("token") == F.col("keyword")).select("month", "keyword", F.col("n").alias("keyword_emails"))
    pairs = (counts.where((F.col("token") != F.col("keyword")) & (F.col("token") != ""))
             .withColumnRenamed("n", "both")
             .join(F.broadcast(emails), "month")  # a row a month
             .join(F.broadcast(with_keyword), ["month", "keyword"])  # and one a keyword
             .join(alone.select("month", "token", F.col("n").alias("token_emails")), ["month", "token"])
             .where(_exact("both") * _exact("emails") > _exact("keyword_emails") * _exact("token_emails")))
    n, k, t, both = (F.col(c) for c in ("emails", "keyword_emails", "token_emails", "both"))
    scored = pairs.withColumn("score", 2 * (_part(both, k, t, n) + _part(k - both, k, n - t, n)
                                            + _part(t - both, n - k, t, n) + _part(n - k - t + both, n - k, n - t, n)))
    best = Window.partitionBy("month", "keyword").orderBy(F.desc("score"), "token")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
            .select("month", "keyword", "rank", "token", "both", "keyword_emails", "token_emails", "emails", "score"))


def early_warnings(counts: DataFrame, phases: DataFrame, event: str = "during", top_n: int = 100) -> DataFrame:
    """Per month the ``top_n`` tokens used most above their share of all earlier mail.

    ``counts`` has ``month``, ``token`` and ``freq`` and is read twice.  A month is judged by
    itself and the months before it, so later mail never changes it.  The running totals need
    one row per month and token; no window holds more than a token's months.
    """
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (counts.groupBy("month").agg(F.sum("freq").alias("c"))
              .select("month", "c", F.sum("c").over(earlier).alias("d"))  # one row a month
              .where(F.col("d").isNotNull()))
    of_token = Window.partitionBy("token").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    a, b, c, d = (F.col(x) for x in ("freq", "earlier_freq", "c", "d"))
    rising = (counts.withColumn("earlier_freq", F.coalesce(F.sum("freq").over(of_token), F.lit(0)))
              .join(F.broadcast(months), "month")
              .where(_exact(a) * _exact(d) > _exact(b) * _exact(c)))
    scored = rising.withColumn("score", 2 * (_part(a, c, a + b, c + d) + _part(b, d, a + b, c + d)))
    best = Window.partitionBy("month").orderBy(F.desc("score"), "token")
    first = F.to_date(F.when(F.col("first_month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$"), F.concat("first_month", F.lit("-01"))))
    start = F.lit(phases.where(F.col("phase") == event).agg(F.min(first)).first()[0]).cast("date")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
            .select("month", "rank", "token", "freq", "earlier_freq", "score",
                    F.months_between(start, F.to_date(F.concat("month", F.lit("-01")))).cast("int").alias("lead_months")))
