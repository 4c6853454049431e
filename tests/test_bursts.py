"""Bursts of senders, over a stored archive and while mail arrives.

All messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir
from tidemark import schemas
from tidemark.operators.bursts import bursts
from tidemark.plans import network, network_sql
from tidemark.streaming import mail_stream


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bursts_match_statement(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(network.sender_bursts(spark, folder), duck(folder), network_sql.SENDER_BURSTS_SQL)


def test_gaps_and_midnight(spark):
    """An hour between two emails parts them, a second less does not; days do not matter."""
    start = dt.datetime(2001, 10, 1, 22, 30)
    seconds = [0, 3599, 3599 + 3599, 3599 + 3599, 3599 * 2 + 3600, 90_000, 90_001]
    rows = [("ann", start + dt.timedelta(seconds=s)) for s in seconds] + [("ben", start), (None, start), ("ann", None)]
    df = spark.createDataFrame(rows, "address string, date_time timestamp")
    assert [tuple(r) for r in bursts(df).collect()] == [("ann", start, start + dt.timedelta(seconds=7198), 4)]
    assert {r.emails for r in bursts(df, min_emails=2).collect()} == {4, 2}
    assert bursts(df.limit(0)).count() == 0


def message(time: str, subject: str = "s", sender: str = "Ann.Lee@example.com") -> str:
    return f"Date: Mon, 1 Oct 2001 {time}:00 +0000\nFrom: {sender}\nTo: bo.kim@example.com\nSubject: {subject}\n\nhello"


def test_late_mail_joins_bursts_and_restarts_repeat_none(spark, tmp_store):
    first = [("1", message("09:00")), ("2", message("09:40")), ("3", message("10:50")), ("4", message("11:20")),
             ("5", message("11:50")), ("6", message("12:00", sender="x@y.org")), ("7", None), ("8", message("09:00", "t"))]
    late = [("9", message("10:20")),  # between the two bursts
            ("8", message("09:00", "t")), ("10", message("09:00")),  # the same file again, and a copy
            ("5", message("04:50"))]  # a smaller version of a file, sent hours before
    landing, state = f"{tmp_store}/landing", mail_stream.MailStreamConfig(f"{tmp_store}/state", maintain=("emails", "bursts"), buckets=2)

    def arrive(name: str, rows: list[tuple]) -> set:
        spark.createDataFrame(rows, schemas.MAIL_RAW).coalesce(1).write.parquet(f"{landing}/{name}")
        mail_stream.run_available(spark, f"{landing}/*", f"{tmp_store}/checkpoint", state)
        return {(r.address, r.first_sent.strftime("%H:%M"), r.last_sent.strftime("%H:%M"), r.emails)
                for r in mail_stream.read_bursts(spark, state).collect()}

    assert arrive("a", first) == {("ann.lee@example.com", "09:00", "09:40", 3), ("ann.lee@example.com", "10:50", "11:50", 3)}
    assert arrive("b", late) == {("ann.lee@example.com", "09:00", "11:20", 6)}
    before = rows_of_spark(mail_stream.read_bursts(spark, state))
    mail_stream.apply_batch(spark, spark.createDataFrame(late, schemas.MAIL_RAW), 1, state)  # run again after a failure
    assert rows_of_spark(mail_stream.read_bursts(spark, state)) == before
