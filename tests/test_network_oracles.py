"""Network and phase jobs against DuckDB statements or brute-force models."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tidemark.plans import network, phases
from tidemark.plans import network_sql, phases_sql
from tidemark.plans import mail as mail_jobs

CASES = [
    ("strict_header_parse", mail_jobs.strict_header_parse, network_sql.STRICT_HEADER_PARSE_SQL),
    ("sender_edges", network.sender_edges, network_sql.SENDER_EDGES_SQL),
    ("sender_degrees", network.sender_degrees, network_sql.SENDER_DEGREES_SQL),
    ("flagged_sender_neighbours_20", lambda s, d: network.flagged_sender_neighbours(s, d, 20),
     network_sql.flagged_sender_neighbours_sql(20)),
    ("phase_trends", phases.phase_trends, phases_sql.PHASE_TRENDS_SQL),
    ("phase_significance", phases.phase_significance, phases_sql.PHASE_SIGNIFICANCE_SQL),
    ("phase_keyword_sentiment_20", lambda s, d: phases.phase_keyword_sentiment(s, d, 20),
     phases_sql.phase_keyword_sentiment_sql(20)),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, scale, name, job, statement):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), statement)


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = tables_dir(scale)
    edges = [(r.src, r.dst) for r in network.sender_edges(spark, folder).collect()]
    want = _components_by_union_find(edges)
    got = {r.address: (r.component, r.size) for r in network.sender_components(spark, folder).collect()}
    assert got == want
    assert len(got) > 0


def test_components_on_a_long_chain_and_small_groups(spark):
    """A chain of 300 made-up addresses in scrambled order, plus small groups."""
    names = [f"n{(i * 7919) % 1000:04d}@x.org" for i in range(300)]
    edges = [(names[i], names[i + 1]) for i in range(299)]
    edges += [("b@y.org", "a@y.org"), ("c@y.org", "b@y.org"), ("z@z.org", "z@z.org")]
    from tidemark.operators.network import connected_components
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src string, dst string, emails long")
    got = {r.address: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _components_by_union_find(edges)


def test_components_of_one_large_star(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.network import connected_components
    spokes = spark.range(1, 20001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    chain = spark.range(30000, 30005).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(spokes.unionByName(chain)).groupBy("component", "size").count().collect()
    assert {(r.component, r.size, r["count"]) for r in got} == {(0, 20001, 20001), (30000, 6, 6)}
