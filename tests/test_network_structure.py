"""Influence and communities of small mail networks."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.operators import network as mail_network
from tidemark.operators.communities import communities
from tidemark.operators.influence import influence
from tidemark.plans import network, network_sql, report

EDGES = "src string, dst string, emails long"


def solved(edges: list[tuple], damping: float = 0.85) -> dict[str, float]:
    """The influence equations solved at once."""
    names = sorted({x for e in edges for x in e[:2]})
    place = {a: i for i, a in enumerate(names)}
    mail = np.zeros((len(names), len(names)))
    for src, dst, n in edges:
        if src != dst:
            mail[place[dst], place[src]] += n
    sent = mail.sum(0)
    passed = np.where(sent > 0, mail / np.where(sent > 0, sent, 1), 1 / len(names))
    share = np.linalg.solve(np.eye(len(names)) - damping * passed, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, share))


def check_influence(df, edges):
    got, want = dict(map(tuple, df.collect())), solved(edges)
    assert got.keys() == want.keys()
    assert all(got[a] == pytest.approx(want[a], rel=1e-3) for a in want)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_equals_the_solved_equations(spark):
    """A loop that keeps its mail, a star, addresses that send nothing, and one that writes only to itself."""
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "b", 5), ("z", "z", 9), ("a", "a", 7)]
    edges += [(f"s{i}", "hub", 1 + i) for i in range(40)] + [("hub", "quiet", 1), ("hub", "a", 2)]
    check_influence(influence(spark.createDataFrame(edges, EDGES)), edges)
    tenfold = [(s, d, 10 * n) for s, d, n in edges]
    check_influence(influence(spark.createDataFrame(tenfold, EDGES)), edges)
    assert influence(spark.createDataFrame([], EDGES)).count() == 0


def test_influence_over_the_archive(spark):
    folder = tables_dir("odd")
    edges = [tuple(r)[:3] for r in network.sender_edges(spark, folder).collect()]
    check_influence(network.sender_influence(spark, folder), edges)


def test_communities_part_groups_that_are_connected(spark):
    """Four made-up teams write mostly among themselves, but every team also writes to the next."""
    rng = random.Random(4)
    teams = [[f"{team}{i:02d}" for i in range(12)] for team in "abcd"]
    edges = [(x, y, rng.randint(3, 9)) for team in teams for x in team for y in rng.sample(team, 5)]
    edges += [(teams[t][i], teams[(t + 1) % 4][i + 1], 2) for t in range(4) for i in range(3)]
    edges += [("solo", "solo", 4), ("boss", "a00", 2)]
    table = spark.createDataFrame(edges, EDGES)
    rows = {r.address: r for r in communities(table).collect()}
    for team in teams:
        assert {rows[x].community for x in team} == {team[0]}
    assert rows["boss"].community == "a00" and rows["a05"].size == 13
    assert tuple(rows["solo"])[1:] == ("solo", 1, 0, 0)
    assert rows["a05"].inside == rows["a05"].emails > 0 and rows["b01"].inside < rows["b01"].emails
    again = {r.address: r for r in communities(table.repartition(5)).collect()}
    assert again == rows
    assert communities(table.limit(0)).count() == 0


def test_made_up_sources_and_their_circles(spark):
    """ann and ben are tied, cal only through dan, who is no source; eve writes to nobody."""
    first = dt.datetime(2001, 4, 1)
    headers = [("1", "ann", first), ("2", "ann", None), ("3", "ben", first), ("4", "cal", first), ("5", "eve", None), ("6", None, first)]
    flagged = [("1", ["gas", "debt"]), ("1", ["debt", "audit"]), ("2", ["gas", "loss"]), ("3", ["gas", "debt"]),
               ("4", ["gas", "debt"]), ("5", ["gas", "debt"]), ("6", ["gas", "debt"])]
    edges = [("ben", "ann", 1), ("ann", "ben", 1), ("ben", "dan", 2), ("dan", "cal", 1), ("ann", "ann", 1)]
    found = mail_network.trend_sources(
        spark.createDataFrame(flagged, "file string, tokens array<string>"),
        spark.createDataFrame(headers, "file string, src string, date_time timestamp"), spark.createDataFrame(edges, EDGES))
    assert {r.address: tuple(r)[1:] for r in found.collect()} == {
        "ann": (3, ["audit", "debt", "gas", "loss"], first, 1, "ann"), "ben": (1, ["debt", "gas"], first, 2, "ann"),
        "cal": (1, ["debt", "gas"], first, 1, "cal"), "eve": (1, ["debt", "gas"], None, 0, "eve")}


def test_source_search_matches_statement(spark):
    folder = tables_dir("odd")
    df = report.trend_source_network(spark, folder)
    assert df.count() > 0
    assert_same_rows(df, duck(folder), network_sql.TREND_SOURCE_NETWORK_SQL)
