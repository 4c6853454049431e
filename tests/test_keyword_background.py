"""Where keywords come from, what goes with them and what foretold them."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.operators import keywords
from tidemark.plans import keywords as jobs
from tidemark.plans import keywords_sql

CASES = [
    (jobs.keyword_spread, keywords_sql.KEYWORD_SPREAD_SQL),
    (jobs.keyword_companions, keywords_sql.KEYWORD_COMPANIONS_SQL),
    (jobs.early_warnings, keywords_sql.EARLY_WARNINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, scale, job, statement):
    folder = tables_dir(scale)
    df = job(spark, folder)
    assert df.count() > 0
    assert_same_rows(df, duck(folder), statement)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2001, 10, 1, hour)


def test_spread_of_a_made_up_rumour(spark):
    """ann starts it and tells ben and cal; ben hears it from two people at the same time."""
    mail = [("1", "ann", ["ben", "cal"], at(9), "merger talk merger"), ("2", "abe", ["ben", "abe"], at(9), "the merger"),
            ("3", "ben", ["ann"], at(10), "merger"), ("4", "cal", ["dan"], at(9), "merger"), ("5", "dan", [], at(11), "merger"),
            ("6", "dan", None, at(12), "merger lunch"), ("7", "eve", ["dan"], at(8), "lunch"),
            ("8", None, ["ann"], at(1), "merger"), ("9", "fay", ["ann"], None, "merger")]
    headers = spark.createDataFrame([m[:4] for m in mail], "file string, src string, dsts array<string>, date_time timestamp")
    clean = spark.createDataFrame([(m[0], m[4]) for m in mail] + [("10", None)], "file string, cleaned_body string")
    words = spark.createDataFrame([("2001-10", ["merger"]), ("2001-11", ["merger"])], "month string, tokens array<string>")
    got = {tuple(r) for r in keywords.keyword_spread(clean, headers, words).collect()}
    assert got == {("merger", "ann", 1, at(9), None, None), ("merger", "abe", 1, at(9), None, None),
                   ("merger", "ben", 1, at(10), "abe", at(9)), ("merger", "cal", 1, at(9), None, None),
                   ("merger", "dan", 2, at(11), "cal", at(9))}


def test_later_mail_changes_no_earlier_warning(spark):
    counts = [("2001-08", "gas", 5), ("2001-08", "pay", 5), ("2001-09", "gas", 9), ("2001-09", "pay", 2), ("2001-09", "new", 1)]
    later = [("2001-12", "gas", 500), ("2002-01", "new", 70)]
    phases = spark.createDataFrame([("during", "2001-10", "2001-10"), ("before", None, "2001-09")],
                                   "phase string, first_month string, last_month string")

    def warnings(rows, events=phases):
        df = spark.createDataFrame(rows, "month string, token string, freq long")
        return [tuple(r) for r in keywords.early_warnings(df, events).orderBy("month", "rank").collect()]

    first = warnings(counts)
    # 12 tokens in September and 10 before, so 12/22 of a word's uses are expected in September:
    # 2 ln(22/12) for "new", and 2 (9 ln(9/7.636) + 5 ln(5/6.364)) for "gas".
    assert [(r[:5], r[6]) for r in first] == [(("2001-09", 1, "new", 1, 0), 1), (("2001-09", 2, "gas", 9, 5), 1)]
    assert [r[5] for r in first] == pytest.approx([1.2123, 0.5461], abs=1e-3)
    both = warnings(counts + later)
    assert both[:2] == first and {r[6] for r in both[2:]} == {-2, -3}
    assert {r[6] for r in warnings(counts, phases.where("phase = 'before'"))} == {None}
    assert warnings(counts[:2]) == [] and warnings([]) == []


def test_companions_of_a_made_up_keyword(spark):
    bodies = ["gas price up", "gas price", "gas", "lunch", "lunch price", None, ""]
    clean = spark.createDataFrame([(str(i), dt.date(2001, 5, 1 + i), b) for i, b in enumerate(bodies)]
                                  + [("x", dt.date(2001, 6, 1), "gas lunch")], "file string, date date, cleaned_body string")
    words = spark.createDataFrame([("2001-05", ["gas", "unused"])], "month string, tokens array<string>")
    got = [tuple(r)[:8] for r in keywords.keyword_companions(clean, words).orderBy("rank").collect()]
    assert got == [("2001-05", "gas", 1, "up", 1, 3, 1, 7), ("2001-05", "gas", 2, "price", 2, 3, 3, 7)]
