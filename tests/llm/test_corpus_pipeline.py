"""The corpus pipeline, one stage after another, on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.rows import sentence, table

# A credential made up for the test.
TOKEN = "Zk3vQ9xLm2Rt8Yb5Wn7Pc4"
NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, folder: str, rows: list[tuple], items: list[tuple]):
    """Tables with further columns whose names the stages might use themselves."""
    docs = table(spark, rows)
    for name in ("row", "found", "body", "base", "fp", "id", "kept"):
        docs = docs.withColumn(name, F.lit("mine"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_removes_what_it_should(spark, tmp_store):
    rng = random.Random(5)
    clean, asked, keyed = (sentence(rng, 120) for _ in range(3))
    texts = [clean, "too short", clean.replace(" ", "  ", 9), asked, f"{keyed} user=ann_lee key {TOKEN}", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = write_tables(spark, tmp_store, rows, [("q1", " ".join(asked.split()[20:50])), ("q2", None)])
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_store)
        assert docs.columns == columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert [sorted(left[n]) for n in NAMES[:-1]] == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    hidden = left[NAMES[3]]
    assert hidden[0].text == clean and hidden[4].text == f"{keyed} [SECRET] key [SECRET]"
    assert hidden[4].n_chars == len(hidden[4].text) and hidden[4].body == "mine"
    packed = corpus_pipeline.run(spark, tmp_store).collect()
    assert {r.doc_id for r in packed} == {0, 4} and all(r.length <= 1024 for r in packed)


def test_an_empty_corpus_stays_empty(spark, tmp_store):
    write_tables(spark, tmp_store, [], [])
    assert corpus_pipeline.run(spark, tmp_store).count() == 0
