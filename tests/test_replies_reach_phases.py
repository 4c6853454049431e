"""Reply times, reach of words and phases found from the data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.operators import reach, replies
from tidemark.operators.change_points import best_splits, token_phases
from tidemark.plans import keywords, keywords_sql, network, network_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_times_match_a_nested_loop(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(network.reply_times(spark, folder), duck(folder), network_sql.REPLY_TIMES_SQL)


def test_which_email_a_made_up_reply_answers(spark):
    start = dt.datetime(2001, 5, 1)

    def email(file, src, dsts, subject, days, seconds=0):
        return file, src, dsts, start + dt.timedelta(days=days, seconds=seconds), subject

    mail = [email("a1", "ann", ["ben", "cal"], "Gas\tprice ", 0), email("a2", "ann", ["ben"], "GAS  price", 1),
            email("a0", "ann", ["ben"], "gas price", 1),  # the same time: the smaller file counts
            email("b1", "ben", ["ann"], "RE: re:Gas price", 1), email("b2", "ben", ["ann"], "Re: gas price", 31),
            email("b3", "ben", ["ann"], "Re: gas price", 31, 1),  # a second more than 30 days
            email("b4", "ben", ["ann"], "gas price", 2), email("c1", "cal", ["ann", "ben"], "re: gas price", 3),
            email("d1", "dan", ["ann"], "re: gas price", 4), email("e1", "ann", ["cal"], "re: re: gas price", 5),
            email("f1", "ben", ["ann"], "re:", 6), email("f0", "ann", ["ben"], None, 5)]
    df = spark.createDataFrame(mail, "file string, src string, dsts array<string>, date_time timestamp, subject string")
    day = 86400
    assert {tuple(r) for r in replies.reply_times(df).collect()} == {
        ("b1", "ben", "a1", "ann", day), ("b2", "ben", "a0", "ann", 30 * day), ("c1", "cal", "a1", "ann", 3 * day),
        ("e1", "ann", "c1", "cal", 2 * day), ("f1", "ben", "f0", "ann", day)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_near_the_exact_number_of_senders(spark, scale):
    folder = tables_dir(scale)
    got = {(r.phase, r.token): r.senders for r in keywords.token_reach(spark, folder).collect()}
    want = {r[:2]: r[2] for r in duck(folder).execute(keywords_sql.TOKEN_REACH_SQL).fetchall()}
    assert got.keys() == want.keys() and len(got) > 1000
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)


def test_reach_over_thousands_of_senders(spark):
    """Every sender writes in two months of one period and counts once."""
    n = 20_000
    rows = spark.range(2 * n).selectExpr("cast(id as string) file", f"concat('s', id % {n}) src",
                                         f"if(id < {n}, date'2001-01-05', date'2001-02-05') date", "'gas gas' cleaned_body")
    periods = spark.createDataFrame([("all", None, None), ("none", "2005-01", None)],
                                    "phase string, first_month string, last_month string")
    found = reach.token_reach(reach.monthly_reach(rows.drop("src"), rows.select("file", "src")), periods).collect()
    assert [r.phase for r in found] == ["all"] and found[0].senders == pytest.approx(n, rel=0.1)


def plain_division(counts: list[int], totals: list[int], penalty: float) -> list[int]:
    """Starts of the cheapest division, by trying every one."""
    months = len(counts)
    options = []
    for size in range(months):
        for cuts in itertools.combinations(range(1, months), size):
            starts, cost = (0, *cuts), penalty * size
            for a, b in zip(starts, (*cuts, months)):
                x = sum(counts[a:b])
                cost -= 2 * x * math.log(x / sum(totals[a:b])) if x else 0
            options.append((round(cost, 7), len(starts), starts))
    return list(min(options)[2])


def test_phases_equal_trying_every_division():
    rng = random.Random(2)
    totals = [rng.choice([50, 50, 80, 400]) for _ in range(9)]
    series = [[rng.choice([0, 0, 1, 5, 30]) if rng.random() < 0.6 else 0 for _ in totals] for _ in range(60)]
    series += [[0] * 9, [7] * 9, [0, 0, 0, 9, 9, 9, 0, 0, 0]]
    for penalty in (0.5, 10.0):
        ends = best_splits(np.array(series), np.array(totals), penalty)
        for row, counts in zip(ends, series):
            starts = [0]
            while row[starts[-1]] < len(totals):
                starts.append(int(row[starts[-1]]))
            assert starts == plain_division(counts, totals, penalty)


def test_phases_of_two_made_up_words(spark):
    months = [f"2001-{m:02d}" for m in range(1, 7)]
    counts = [(m, "steady", 100) for m in months] + [(m, "crisis", 60) for m in months[3:]]
    df = spark.createDataFrame(counts, "month string, token string, freq long")
    got = sorted(tuple(r)[:6] for r in token_phases(df).collect())
    assert got == [("crisis", 1, "2001-01", "2001-03", 0, 300), ("crisis", 2, "2001-04", "2001-06", 180, 480),
                   ("steady", 1, "2001-01", "2001-03", 300, 300), ("steady", 2, "2001-04", "2001-06", 300, 480)]
    assert token_phases(df.limit(0)).count() == 0
