"""Spark expressions against small Python models written from the rules.

Sentences and words are generated from made-up vocabularies.
"""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import sentiment as rules
from tidemark.functions import text as tf
from tidemark.functions.sentiment import Lexicon, with_sentiment

LEX = Lexicon({"good": 1.9, "bad": -2.5, "fraud": -2.8, "sorry": -0.3, "win": 2.8},
              frozenset({"very", "really"}), frozenset({"barely", "slightly"}),
              frozenset({"not", "never", "don't"}))
WORDS = ["good", "GOOD", "bad", "BAD", "fraud", "sorry", "win", "very", "really", "barely", "slightly",
         "not", "never", "don't", "but", "BUT", "the", "merger", "audit", "a", "OK", "x"]
PUNCT = ["", "", "", ",", ".", "!", "?", "!!", "?!", "\"", "'"]
_PUNCT_EDGE = re.compile(r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")


def model_score(sentence: str, lex: Lexicon) -> float:
    """The scoring rules, one token at a time in plain Python."""
    toks = [_PUNCT_EDGE.sub("", t) for t in sentence.split()]
    toks = [t for t in toks if len(t) >= 2]
    low = [t.lower() for t in toks]
    caps = [t == t.upper() and t != t.lower() for t in toks]
    mixed = any(not c for c in caps)
    but = low.index("but") if "but" in low else -1
    total, hit = 0.0, False
    for i, t in enumerate(low):
        if t not in lex.valence:
            continue
        hit = True
        v = lex.valence[t]
        if caps[i] and mixed:
            v = v - rules.CAPS_BOOST if v < 0 else v + rules.CAPS_BOOST
        for k, decay in zip((1, 2, 3), rules.BOOST_DECAY):
            prev = low[i - k] if i - k >= 0 else None
            d = rules.BOOST * decay if prev in lex.boosters else (-rules.BOOST * decay if prev in lex.dampeners else 0.0)
            v = v - d if v < 0 else v + d
        for k in (1, 2, 3):
            prev = low[i - k] if i - k >= 0 else None
            v = v * (rules.NEGATION if prev in lex.negators else 1.0)
        if but >= 0:
            v = v * (rules.BUT_BEFORE if i < but else rules.BUT_AFTER if i > but else 1.0)
        total = total + v
    if not hit:
        return 0.0
    q = sentence.count("?")
    amp = min(sentence.count("!"), rules.MAX_EXCLAIMS) * rules.EXCLAIM + (
        rules.MANY_QUESTIONS if q > 3 else q * rules.QUESTION if q > 1 else 0.0)
    if total > 0:
        total += amp
    elif total < 0:
        total -= amp
    return total / math.sqrt(total * total + rules.ALPHA)


sentences = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(PUNCT)), min_size=0, max_size=12).map(
    lambda ws: " ".join(w + p for w, p in ws))


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sentences, min_size=60, max_size=60))
def test_scores_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, sentence string")
    got = {r.i: r.score for r in with_sentiment(df, LEX).collect()}
    for i, s in enumerate(batch):
        assert abs(got[i] - model_score(s, LEX)) < 6e-5, s


def test_hand_picked_scores(spark):
    cases = ["The merger is good.", "The merger is not very good!", "GOOD but bad", "barely sorry",
             "Really really very good!!!!!", "good??", "good????", "", "x y z", "not not good"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "i int, sentence string")
    got = {r.i: r.score for r in with_sentiment(df, LEX).collect()}
    for i, s in enumerate(cases):
        assert abs(got[i] - model_score(s, LEX)) < 6e-5, s
    assert got[7] == 0.0 and got[8] == 0.0


def model_sentences(body: str) -> list[str]:
    parts = re.split(r"(?<=[.!?])[\s\x1c-\x1f]+", body)
    return [p for p in parts if p != ""]


bodies = st.lists(st.sampled_from(["One", "two.", "Three!", "four?", " ", "\n", "\t", "e.g.", "...",
                                   "\u2028", "\x1c", "end"]), max_size=15).map("".join)


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies, min_size=80, max_size=80))
def test_sentence_split_matches_python(spark, batch):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(batch)], "i int, b string")
    got = {r.i: r.s for r in df.select("i", tf.split_sentences("b").alias("s")).collect()}
    for i, b in enumerate(batch):
        assert got[i] == model_sentences(b), repr(b)


def model_word(w: str, strip_colon: bool) -> str:
    w = w.replace("—", "").replace("’", "'")
    for ch in "\"“”!?.)(,;" + (":" if strip_colon else ""):
        w = w.replace(ch, "")
    return w.replace("'s", "").lower()


words = st.text(alphabet="ab’'sS—“”!?.:,;()-", max_size=8)


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(words, min_size=100, max_size=100))
def test_word_normalisation_matches_python(spark, batch):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(batch)], "i int, w string")
    got = {r.i: (r.a, r.b) for r in df.select("i", tf.normalize_word("w").alias("a"),
                                              tf.normalize_word("w", True).alias("b")).collect()}
    for i, w in enumerate(batch):
        assert got[i] == (model_word(w, False), model_word(w, True)), w


page_texts = st.lists(st.sampled_from(["", "ab", "c d", " e", "f ", " ", "\n", "g\th", "ij\n", " k",
                                       "l—m", "“n", " o ", "p q "]), min_size=1, max_size=6)


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(page_texts, min_size=40, max_size=40))
def test_range_pieces_equal_split_of_joined_text(spark, docs):
    from collections import Counter

    from tidemark.operators.pages import range_pieces
    page_rows, range_rows = [], []
    for r, texts in enumerate(docs):
        doc = f"d{r}"
        page_rows += [(doc, i, t if t != "" or i % 2 else None) for i, t in enumerate(texts)]
        range_rows.append((r, doc, 0, 1, len(texts) + 3))  # from page 0 past the last page
    pages = spark.createDataFrame(page_rows, "doc string, page_no int, text string")
    ranges = spark.createDataFrame(range_rows, "range_id long, doc string, base int, page_offset int, n int")
    got = Counter((r.range_id, r.piece) for r in range_pieces(ranges, pages).collect())
    want = Counter()
    for r, texts in enumerate(docs):
        joined = "".join(texts)
        want.update((r, p) for p in re.split(r"[\s\x1c-\x1f]+", joined) if p)
    assert got == want
