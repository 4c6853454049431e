"""Jobs over the raw mail archive: parsing, deduplication, audits, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import mail as mf
from tidemark.operators import mail
from tidemark.plans import common
from tidemark.sources import stores
from tidemark.workdir import fresh_dir


def extract_emails(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   tz: str = "UTC") -> DataFrame:
    """Parse the archive into one typed email per file and store two tables.

    Writes ``emails`` and ``month_bodies`` (partitioned by month) under
    ``out_dir`` and returns the stored emails.
    """
    out = out_dir or fresh_dir(spark, "extract_emails")
    emails = common.emails(spark, tables_dir)
    stores.write_table(emails, f"{out}/emails")
    stored = stores.read_table(spark, f"{out}/emails", schemas.EMAILS)
    stores.write_table(mail.month_bodies(stored, tz), f"{out}/month_bodies", ["month"], cluster_by=["file"])
    return stored


def month_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 tz: str = "UTC") -> DataFrame:
    """Per email its send month, sender, recipient and whole raw body.

    Stored partitioned by month, so the sentence jobs read one month's folder.
    """
    out = out_dir or fresh_dir(spark, "month_bodies")
    stores.write_table(mail.month_bodies(common.emails(spark, tables_dir), tz),
                       f"{out}/month_bodies", ["month"], cluster_by=["file"])
    stored = stores.read_table(spark, f"{out}/month_bodies", schemas.MONTH_BODIES)
    return stored.select("file", "month", "sender", "recipient", "body")


def parse_mail_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL raw row parsed, repeats included, before deduplication."""
    return mail.parse_headers(common.raw_mail(spark, tables_dir))


def strict_header_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers read from the header block only, one row per file."""
    return mail.strict_parse_headers(mail.dedupe_raw_mail(common.raw_mail(spark, tables_dir)))


def dedupe_raw_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per file: its smallest non-NULL message."""
    return mail.dedupe_raw_mail(common.raw_mail(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical kept messages held by two or more files, with those files."""
    return mail.duplicate_messages(mail.dedupe_raw_mail(common.raw_mail(spark, tables_dir)))


def mail_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Raw rows set aside on the way to kept emails, stored with their reason."""
    out = out_dir or fresh_dir(spark, "mail_quarantine")
    stores.write_table(mail.quarantine(common.raw_mail(spark, tables_dir), lo, hi),
                       f"{out}/quarantine", ["reason"])
    return (stores.read_table(spark, f"{out}/quarantine", schemas.QUARANTINE)
            .select("file", "reason", "message"))


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw sender or recipient field with its display name."""
    return mail.display_names(mail.parse_headers(common.raw_mail(spark, tables_dir)))


def mail_calendar_keys(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Date, year and month of each send time in the zone ``tz``."""
    return mail.calendar_keys(common.emails(spark, tables_dir), tz)


def monthly_mail_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails and distinct non-empty senders per UTC month, all years."""
    emails = common.emails(spark, tables_dir)
    return (emails.select(mf.calendar_month("date_time").alias("month"), "sender")
            .groupBy("month")
            .agg(F.count("*").alias("emails"),
                 F.count_distinct(F.when(F.col("sender") != "", F.col("sender"))).alias("senders")))


def sender_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sender, UTC month): emails sent and distinct recipients."""
    emails = common.emails(spark, tables_dir).where(F.col("date_time").isNotNull())
    return (emails.select("sender", mf.calendar_month("date_time").alias("month"), "recipient")
            .groupBy("sender", "month")
            .agg(F.count("*").alias("emails"), F.count_distinct("recipient").alias("recipients")))
