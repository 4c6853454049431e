"""Raw exported messages to typed emails.

The only shuffle here is the per-file deduplication.  It runs on the raw rows
before any parsing so each message is moved once; ``min`` is partially
aggregated on the map side, which collapses exact repeats before the shuffle.
Everything after it is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import mail as mf

EMAIL_COLUMNS = ["file", "sender", "recipient", "date_time", "subject", "body"]
PARSED_COLUMNS = ["file", "sender_email", "recipient_email", "date_raw", "subject",
                  "body", "date_time"]


def dedupe_raw_mail(raw: DataFrame) -> DataFrame:
    """One row per file holding its smallest message in binary order.

    NULL messages are dropped first.  The same message under two files stays
    twice.  Idempotent.
    """
    return (raw.where(F.col("message").isNotNull())
            .groupBy("file").agg(F.min("message").alias("message")))


def parse_headers(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Header fields, body and send time of each raw row, by the loose rules.

    Literal backslash-n becomes a line feed; each header is the first
    unanchored, case-sensitive ``Name:`` match; the body follows the first
    blank line.  Rows with a NULL message are dropped; repeats stay.  Columns
    named in ``carry`` are passed through unchanged.
    """
    m = mf.unescape_newlines("message")
    parsed = raw.where(F.col("message").isNotNull()).select("file", *carry, m.alias("_msg"))
    date_raw = mf.loose_header("_msg", "Date")
    return parsed.select(
        "file", *carry,
        mf.loose_header("_msg", "From").alias("sender_email"),
        mf.loose_header("_msg", "To").alias("recipient_email"),
        date_raw.alias("date_raw"),
        mf.loose_header("_msg", "Subject").alias("subject"),
        mf.body_after_blank_line("_msg").alias("body"),
        mf.parse_mail_date(date_raw).alias("date_time"),
    )


def strict_parse_headers(raw: DataFrame) -> DataFrame:
    """Header fields from the header block only, by exact header name.

    CR LF becomes LF; folded continuation lines are joined; ``X-To`` never
    stands in for ``To``.  Expects one row per file (see ``dedupe_raw_mail``).
    """
    m = mf.normalise_crlf(mf.unescape_newlines("message"))
    staged = raw.where(F.col("message").isNotNull()).select("file", m.alias("message"))
    block, body = mf.split_at_empty_line("message")
    staged = staged.select("file", block.alias("block"), body.alias("body"))
    date_raw = mf.strict_header("block", "Date")
    return staged.select(
        "file",
        mf.strict_header("block", "From").alias("sender_email"),
        mf.strict_header("block", "To").alias("recipient_email"),
        date_raw.alias("date_raw"),
        mf.strict_header("block", "Subject").alias("subject"),
        "body",
        mf.parse_mail_date(date_raw).alias("date_time"),
    )


def to_emails(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The public emails table: display names in place of raw addresses."""
    return parsed.select(
        "file", *carry,
        mf.display_name("sender_email").alias("sender"),
        mf.display_name("recipient_email").alias("recipient"),
        "date_time", "subject", "body",
    )


def extract_emails(raw: DataFrame) -> DataFrame:
    """Raw rows to one typed email per file."""
    return to_emails(parse_headers(dedupe_raw_mail(raw)))


def month_bodies(emails: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per email its send month in ``tz`` with sender, recipient and raw body."""
    return emails.select("file", mf.calendar_month("date_time", tz).alias("month"),
                         "sender", "recipient", "body")


def calendar_keys(emails: DataFrame, tz: str = "UTC") -> DataFrame:
    """Date, year and month of each send time read in the zone ``tz``."""
    wall = mf.wall_clock("date_time", tz)
    return emails.select(
        "file", "date_time",
        wall.cast("date").alias("date"),
        F.year(wall).alias("year"),
        F.substring(wall.cast("date").cast("string"), 1, 7).alias("month"),
    )


def display_names(parsed: DataFrame) -> DataFrame:
    """Each distinct raw sender or recipient field and its display name."""
    addresses = (parsed.select(F.col("sender_email").alias("address"))
                 .unionByName(parsed.select(F.col("recipient_email").alias("address")))
                 .where(F.col("address").isNotNull())
                 .distinct())
    return addresses.select("address", mf.display_name("address").alias("name"))


def duplicate_messages(deduped: DataFrame) -> DataFrame:
    """Messages kept under two or more files, with those files.

    Messages are compared by their SHA-256 digest, so only digests and file
    names are shuffled.
    """
    return (deduped.select("file", F.sha2("message", 256).alias("digest"))
            .groupBy("digest").agg(F.sort_array(F.collect_list("file")).alias("files"))
            .where(F.size("files") > 1)
            .select(F.get("files", 0).alias("first_file"),
                    F.size("files").cast("long").alias("n_files"), "files"))


def quarantine(raw: DataFrame, lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Every raw row that does not become a kept ``lo``..``hi`` email, with why.

    Reasons, first that applies: ``null_message``; ``duplicate_file`` (all
    rows of a file except one copy of its smallest message); ``no_date``;
    ``out_of_range`` (UTC year outside ``lo``..``hi``).

    The kept copy of each file is chosen by a combinable minimum over
    (message, row id), so copies of one file, however many, are reduced on
    the map side; rows are then matched to the kept copies by one equi-join on
    the unique row id, which spreads evenly.  ``raw`` must come straight from a
    file scan: row ids are partition index and position, the same on both sides.
    """
    rows = raw.select("file", "message", F.monotonically_increasing_id().alias("_rid"))
    kept_ids = (rows.where(F.col("message").isNotNull())
                .groupBy("file").agg(F.min(F.struct("message", "_rid")).alias("_k"))
                .select(F.col("_k._rid").alias("_rid"), F.lit(True).alias("_kept")))
    sent = mf.parse_mail_date(mf.loose_header(mf.unescape_newlines("message"), "Date"))
    dated = rows.join(kept_ids, "_rid", "left").select(
        "file", "message", "_kept", F.when(F.col("_kept"), mf.calendar_year(sent)).alias("_year"))
    reason = (F.when(F.col("message").isNull(), "null_message")
              .when(F.col("_kept").isNull(), "duplicate_file")
              .when(F.col("_year").isNull(), "no_date")
              .when(~F.col("_year").between(lo, hi), "out_of_range"))
    return dated.select("file", reason.alias("reason"), "message").where(F.col("reason").isNotNull())
