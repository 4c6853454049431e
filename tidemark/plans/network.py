"""Jobs over the mail network built from strictly parsed headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bursts, communities, influence, mail, network, replies, sentiment
from tidemark.plans import common
from tidemark.plans import sentiment as sentiment_jobs
from tidemark.sources import tables
from tidemark.workdir import stored


def strict_headers(spark: SparkSession, tables_dir: str, archive: str = "mail_raw") -> DataFrame:
    """Strictly parsed headers of an archive table, one row per file."""
    return mail.strict_parse_headers(mail.dedupe_raw_mail(tables.read_table(spark, tables_dir, archive)))


def sender_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted sender-to-recipient edges with their first and last month."""
    return network.edges(strict_headers(spark, tables_dir))


def sender_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: distinct contacts each way and mail sent and received."""
    return network.degrees(sender_edges(spark, tables_dir))


def flagged_sender_neighbours(spark: SparkSession, tables_dir: str, min_acceleration: int = 10000,
                              min_tokens: int = 2, max_sentiment: float = -0.7) -> DataFrame:
    """Contacts of the senders of flagged keyword sentences."""
    ks = sentiment_jobs.keyword_sentences(spark, tables_dir, min_acceleration)
    flagged_files = ks.where(sentiment.flagged(ks, min_tokens, max_sentiment)).select("file").distinct()
    parsed = strict_headers(spark, tables_dir)
    src = parsed.select("file", F.get(network.addresses("sender_email"), 0).alias("address"))
    flagged = src.join(flagged_files, "file", "left_semi").where(F.col("address").isNotNull())
    return network.flagged_neighbours(network.edges(parsed), flagged.select("address"))


def sender_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of addresses, labelled by their smallest address."""
    return network.connected_components(sender_edges(spark, tables_dir))


def sender_influence(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Each address's influence: mail from influential senders counts for more."""
    return influence.influence(stored(sender_edges(spark, tables_dir), "sender-edges"), damping)


def sender_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of addresses that write mostly to each other."""
    return communities.communities(stored(sender_edges(spark, tables_dir), "sender-edges"))


def reply_times(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """For each reply in the archive of conversations the email it answers, and after how long."""
    return replies.reply_times(network.correspondents(strict_headers(spark, tables_dir, "thread_mail")), max_days)


def sender_bursts(spark: SparkSession, tables_dir: str, gap: int = 3600, min_emails: int = 3) -> DataFrame:
    """The bursts in which senders of the archive of conversations write; copies of an email count once."""
    sent = network.correspondents(strict_headers(spark, tables_dir, "thread_mail"))
    return bursts.bursts(sent.select(F.col("src").alias("address"), "date_time", "subject").distinct(), gap, min_emails)
