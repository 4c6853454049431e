"""A quality classifier on random-indexing word vectors.

Every word of a training sample gets a sparse random index vector, and its word
vector is the sum of its neighbours' index vectors (Kanerva et al., 2000).  Rare
and unseen words share the vector of their shape.  A document is the mean of its
word vectors and of the steps from word to word, which shrink where text repeats
itself.  A two-layer network scores that, with a temperature fitted on rows that
it did not train on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.optimise import Adam
from tidemark.llm.sampling import fold, passages, sampled

DIMENSIONS = 32
NONZERO = 4
REACH = 2
LEAST_COUNT = 5
HIDDEN = 16
FOLDS, HELD_OUT_FOLD = 3, 1
PASSAGES_PER_LABEL = 2500
PASSAGE_CHARS = 3000
EPOCHS = 400

_tokens = re.compile(r"\w+|[^\w\s]+").findall


def shape(token: str) -> str:
    """What an unknown word still shows: its letter case or kind, and its length class."""
    kind = ("upper" if token.isupper() else "lower" if token.islower() else "title" if token.istitle()
            else "mixed" if token[0].isalpha() else "digit" if token[0].isdigit() else "mark")
    return f"\x00{kind}{min(len(token), 12) // 3}"


class Vocabulary(dict):
    """Word to row; an unknown word leads to its shape's row."""

    def __missing__(self, token: str) -> int:
        return self.get(shape(token), 0)


@dataclass
class Model:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    net: dict[str, np.ndarray]
    temperature: float


def word_vectors(texts: list[str], rng: np.random.Generator) -> tuple[dict[str, int], np.ndarray]:
    """The vocabulary and its word vectors, of length 1."""
    tokens = [_tokens(t) for t in texts]
    counts = Counter(t for ts in tokens for t in ts)
    shapes = sorted({shape(t) for t in counts})
    words = shapes + sorted(t for t, n in counts.items() if n >= LEAST_COUNT)
    vocabulary = Vocabulary((w, i + 1) for i, w in enumerate(words))
    size = len(words) + 1
    index = np.zeros((size, DIMENSIONS), np.float32)
    for row in index:
        row[rng.choice(DIMENSIONS, NONZERO, replace=False)] = rng.choice([-1, 1], NONZERO)
    vectors = np.zeros_like(index)
    for ts in tokens:
        ids = np.fromiter(map(vocabulary.__getitem__, ts), np.int64, len(ts))
        for step in range(1, REACH + 1):
            np.add.at(vectors, ids[step:], index[ids[:-step]])
            np.add.at(vectors, ids[:-step], index[ids[step:]])
    return dict(vocabulary), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(text: str | None, vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """A document's features; zeros if it has no token."""
    tokens = _tokens(text or "")
    if not tokens:
        return np.zeros(2 * DIMENSIONS, np.float32)
    total, steps, last = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), None
    for at in range(0, len(tokens), 1 << 16):
        part = tokens[at:at + (1 << 16)]
        v = vectors[np.fromiter(map(vocabulary.__getitem__, part), np.int64, len(part))]
        total += v.sum(axis=0)
        steps += np.abs(np.diff(v if last is None else np.concatenate([last, v]), axis=0)).sum(axis=0)
        last = v[-1:]
    return np.concatenate([total, steps]).astype(np.float32) / len(tokens)


def _logits(net: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.tanh(x @ net["w1"] + net["b1"]) @ net["w2"] + net["b2"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def train(examples: list[tuple[str, int]], seed: int = 0) -> Model:
    """A calibrated model of the probability that the label is 1."""
    rng = np.random.default_rng(seed)
    vocabulary, vectors = word_vectors([t for t, _ in examples], rng)
    lookup = Vocabulary(vocabulary)
    x = np.array([pooled(t, lookup, vectors) for t, _ in examples]).reshape(-1, 2 * DIMENSIONS)
    y = np.array([float(label) for _, label in examples])
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    x = (x - centre) / scale
    net = {"w1": rng.normal(0, 0.1, (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
           "w2": rng.normal(0, 0.1, HIDDEN), "b2": np.zeros(1)}
    if not len(x):
        return Model(vocabulary, vectors, centre, scale, net, 1.0)
    aside = np.arange(len(x)) % 5 == 0
    fit_x, fit_y = x[~aside], y[~aside]
    adam = Adam(net, 0.01)
    for _ in range(EPOCHS if len(fit_x) else 0):
        hidden = np.tanh(fit_x @ net["w1"] + net["b1"])
        d = (_sigmoid(hidden @ net["w2"] + net["b2"]) - fit_y) / len(fit_y)
        back = np.outer(d, net["w2"]) * (1 - hidden ** 2)
        adam.step({"w1": fit_x.T @ back + 1e-4 * net["w1"], "b1": back.sum(axis=0),
                   "w2": hidden.T @ d + 1e-4 * net["w2"], "b2": np.array([d.sum()])})
    logits = _logits(net, x[aside])
    loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean()
    return Model(vocabulary, vectors, centre, scale, net, float(min(np.geomspace(0.5, 10, 60), key=loss)))


def score_texts(model: Model, texts: Iterable[str | None]) -> np.ndarray:
    """The probability of label 1 for each text."""
    lookup = Vocabulary(model.vocabulary)
    x = np.array([pooled(t, lookup, model.vectors) for t in texts]).reshape(-1, 2 * DIMENSIONS)
    return _sigmoid(_logits(model.net, (x - model.centre) / model.scale) / model.temperature)


def score(text: Column, model: Model, spark) -> Column:
    shared = spark.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(shared.value, texts), dtype="float64")

    return scored(text)


def rate(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
         label: str = "quality") -> DataFrame:
    """Per row of ``docs``: its key, whether it was held out, the score and the predicted label.

    Labels are learnt only outside the held-out fold.  Null and empty texts get
    the score of a text without words.  Without any label every score is near 0.5.
    """
    held_out = fold(F.col(key), FOLDS) == HELD_OUT_FOLD
    marks = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    marks = sampled(marks.where(fold(F.col("_key"), FOLDS) != HELD_OUT_FOLD), "_key", "_label", PASSAGES_PER_LABEL)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(marks), "_key")
    model = train(passages(rows, "_key", "_text", "_label", PASSAGE_CHARS))
    scored = docs.select(F.col(key), held_out.alias("held_out"),
                         score(F.col(text), model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
