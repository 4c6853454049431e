"""Plan shape: pushdown and pruning reach the scan, vocabularies are broadcast
or embedded, no Python runs in the text path, no cartesian products."""

from __future__ import annotations

from tests.conftest import tables_dir
from tidemark.plans import network, phases, sentiment, trends, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_plan_has_no_python_and_prunes_the_scan(spark):
    p = plan(trends.token_acceleration(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p
    assert "ReadSchema: struct<file:string,message:string>" in p


def test_keyword_join_is_broadcast(spark):
    p = plan(sentiment.keyword_sentences(spark, tables_dir("sf0.001"), min_acceleration=20))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "PythonUDF" not in p and "CartesianProduct" not in p


def test_dictionary_anti_join_is_broadcast(spark):
    p = plan(words.non_dictionary_by_doc(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_top_k_per_year_limits_before_the_shuffle(spark):
    p = trends.trends.keyword_trends(trends.common.token_counts(spark, tables_dir("sf0.001")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_phase_counts_join_on_month(spark):
    p = plan(phases.phase_trends(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in p


def test_edges_have_no_python(spark):
    p = plan(network.sender_edges(spark, tables_dir("sf0.001")))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p


def test_scoring_keeps_token_arrays_in_their_own_projections(spark):
    """The token arrays are computed once per sentence, not inside each
    per-token lambda, so scoring stays linear in sentence length."""
    from tidemark.functions.sentiment import Lexicon, with_sentiment
    lex = Lexicon({"good": 1.9}, frozenset({"very"}), frozenset(), frozenset({"not"}))
    df = spark.createDataFrame([("a good day",)], "sentence string")
    optimized = with_sentiment(df, lex)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1
    assert optimized.count("Project [") >= 4


def test_a_filter_on_the_score_does_not_repeat_the_scoring(spark):
    from tidemark.functions.sentiment import Lexicon, with_sentiment
    lex = Lexicon({"good": 1.9}, frozenset({"very"}), frozenset(), frozenset({"not"}))
    df = spark.createDataFrame([("a good day",), ("not a good day",)], "sentence string")
    negative = with_sentiment(df, lex).where("score < 0")
    assert negative._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [r["sentence"] for r in negative.collect()] == ["not a good day"]


def _scorings(report) -> int:
    return report._jdf.queryExecution().optimizedPlan().toString().count("split(sentence#")


def test_report_sample_scores_each_sentence_once(spark):
    assert _scorings(sentiment.report_sample(spark, tables_dir("sf0.001"), min_acceleration=20)) == 1


def test_negative_report_scores_each_sentence_once(spark):
    ks = sentiment.keyword_sentences(spark, tables_dir("sf0.001"), min_acceleration=20)
    assert _scorings(sentiment.sentiment.negative_report(ks)) == 1
