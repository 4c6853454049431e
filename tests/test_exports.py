"""CSV exports read back exactly, and the whole chain equals its parts."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir
from tidemark.plans import exports, mail_sql, report, sentiment_sql
from tidemark.plans import mail as mail_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_emails_csv_round_trip(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(exports.emails_csv_export(spark, folder), duck(folder), mail_sql.EXTRACT_EMAILS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_mail_csv_round_trip(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(exports.read_raw_mail_csv(spark, folder), duck(folder),
                     "SELECT file, message FROM mail_raw")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_bodies_csv_round_trip(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(exports.read_month_bodies_csv(spark, folder), duck(folder), mail_sql.MONTH_BODIES_SQL)


def test_raw_csv_quotes_every_field(spark, tmp_store):
    # Made-up rows for the test: a NULL message, an empty one, quotes, CR LF.
    rows = [("a", None), ("b", ""), ("c", 'say "hi"\r\nbye\\n'), ("d", "  x  ")]
    df = spark.createDataFrame(rows, "file string, message string").coalesce(1)
    from tidemark.sources import csv_io
    csv_io.write_quoted_csv(df, f"{tmp_store}/raw")
    import glob
    text = "".join(open(p, newline="", encoding="utf-8").read()
                   for p in sorted(glob.glob(f"{tmp_store}/raw/part-*")))
    assert text == ('file,message\n"a",\n"b",""\n"c","say ""hi""\r\nbye\\n"\n"d","  x  "\n')
    back = csv_io.read_csv(spark, f"{tmp_store}/raw", df.schema)
    assert sorted(back.collect(), key=lambda r: r.file) == sorted(df.collect(), key=lambda r: r.file)


@pytest.mark.parametrize("threshold", [10000, 20])
def test_whole_chain_equals_negative_report(spark, threshold):
    folder = tables_dir("sf0.01")
    got = report.mail_trend_report(spark, folder, min_acceleration=threshold)
    assert_same_rows(got, duck(folder), sentiment_sql.negative_report_sql(threshold))
    if threshold == 20:
        assert got.count() > 0


def test_extract_emails_stores_month_bodies(spark, tmp_store):
    folder = tables_dir("sf0.001")
    emails = mail_jobs.extract_emails(spark, folder, out_dir=tmp_store)
    stored = spark.read.parquet(f"{tmp_store}/month_bodies")
    assert stored.count() == emails.count()
    assert rows_of_spark(stored.select("file")) == rows_of_spark(emails.select("file"))
