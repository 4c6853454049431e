"""CSV exports of the mail tables and their exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators import mail
from tidemark.plans import common
from tidemark.sources import csv_io
from tidemark.workdir import fresh_dir


def emails_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The emails table stored as CSV with a header and read back with its schema."""
    out = out_dir or fresh_dir(spark, "emails_csv")
    csv_io.write_csv(common.emails(spark, tables_dir), f"{out}/emails")
    return csv_io.read_csv(spark, f"{out}/emails", schemas.EMAILS)


def read_raw_mail_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw archive exported as header CSV with every non-NULL field quoted,
    then read back with its schema, repeats and NULL messages kept."""
    out = out_dir or fresh_dir(spark, "raw_mail_csv")
    csv_io.write_quoted_csv(common.raw_mail(spark, tables_dir).select("file", "message"), f"{out}/raw")
    return csv_io.read_csv(spark, f"{out}/raw", schemas.MAIL_RAW)


def read_month_bodies_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """month_bodies stored as CSV partitioned by month and read back whole."""
    out = out_dir or fresh_dir(spark, "month_bodies_csv")
    csv_io.write_csv(mail.month_bodies(common.emails(spark, tables_dir)), f"{out}/month_bodies", ["month"],
                     cluster_by=["file"])
    return csv_io.read_csv(spark, f"{out}/month_bodies", schemas.MONTH_BODIES)
