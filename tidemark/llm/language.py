"""Language identification with a small bidirectional recurrent network over bytes.

One gated recurrent layer reads a text's UTF-8 bytes forwards and one backwards.
Together they give every position a probability for each language, and a
document's probabilities are the mean over all its positions.  Texts are read in
stretches of ``STRETCH`` bytes, many at a time, so whole texts of any length are
covered.  The network is trained here, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.optimise import Adam
from tidemark.llm.sampling import fold, passages, sampled

STRETCH = 128
HIDDEN = 8
STRETCHES_AT_ONCE = 4096
FOLDS = 5
PASSAGES_PER_LANGUAGE = 800
EPOCHS = 8
UNKNOWN = "und"

Params = dict[str, np.ndarray]


def _start(hidden: int, classes: int, rng: np.random.Generator) -> Params:
    """Inputs ``x*`` per byte and recurrent weights ``u*`` for gates z, r and the candidate."""
    p = {}
    for way in "fb":
        p[f"x{way}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        p[f"u{way}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
        p[f"o{way}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, classes))
    p["bias"] = np.zeros(classes)
    return {k: v.astype(np.float32) for k, v in p.items()}


def _run(data: np.ndarray, x: np.ndarray, u: np.ndarray, keep: bool = False):
    """Hidden states (time, texts, hidden) for bytes (time, texts); with ``keep`` also the gates."""
    size = u.shape[0]
    h = np.zeros((data.shape[1], size), np.float32)
    states = np.empty((len(data), *h.shape), np.float32)
    gates = []
    for t, row in enumerate(data):
        a, b = x[row], h @ u
        zr = 0.5 + 0.5 * np.tanh(0.5 * (a[:, :2 * size] + b[:, :2 * size]))
        z, r = zr[:, :size], zr[:, size:]
        c = np.tanh(a[:, 2 * size:] + r * b[:, 2 * size:])
        if keep:
            gates.append((h, z, r, c, b[:, 2 * size:]))
        h = c + z * (h - c)
        states[t] = h
    return (states, gates) if keep else states


def _back(data: np.ndarray, grad: np.ndarray, gates: list, x: np.ndarray, u: np.ndarray):
    """Gradients of ``x`` and ``u``, given those of all hidden states."""
    dx, du, carried = np.zeros_like(x), np.zeros_like(u), 0.0
    for t in range(len(data) - 1, -1, -1):
        h, z, r, c, b = gates[t]
        dh = grad[t] + carried
        dc = dh * (1 - z) * (1 - c * c)
        dz = dh * (h - c) * z * (1 - z)
        dr = dc * b * r * (1 - r)
        into = np.concatenate([dz, dr, dc], axis=1)
        back = np.concatenate([dz, dr, dc * r], axis=1)
        np.add.at(dx, data[t], into)
        du += h.T @ back
        carried = dh * z + back @ u.T
    return dx, du


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def positions(p: Params, data: np.ndarray) -> np.ndarray:
    """Language probabilities at every position, for bytes (time, texts)."""
    return _softmax(_run(data, p["xf"], p["uf"]) @ p["of"]
                    + _run(data[::-1], p["xb"], p["ub"])[::-1] @ p["ob"] + p["bias"])


def stretches(text: str | None) -> np.ndarray:
    """All bytes of a text in rows of ``STRETCH``, the last one filled up with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return np.pad(data, (0, -len(data) % STRETCH)).reshape(-1, STRETCH)


def train(examples: list[tuple[str, str]], epochs: int = EPOCHS, seed: int = 0) -> tuple[list[str], Params]:
    """The languages in order and the trained parameters; every position is a training case."""
    names = sorted({lang for _, lang in examples})
    rng = np.random.default_rng(seed)
    p = _start(HIDDEN, len(names), rng)
    parts = [(s, names.index(lang)) for text, lang in examples for s in stretches(text)]
    if not parts:
        return [], p
    data, labels = np.array([s for s, _ in parts]), np.array([y for _, y in parts])
    adam = Adam(p, 0.01)
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(len(data))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            x, y = data[rows].T, labels[rows]
            forward, gates_f = _run(x, p["xf"], p["uf"], keep=True)
            backward, gates_b = _run(x[::-1], p["xb"], p["ub"], keep=True)
            d = _softmax(forward @ p["of"] + backward[::-1] @ p["ob"] + p["bias"])
            d[:, np.arange(len(rows)), y] -= 1
            d *= (x > 0)[..., None] / max(1, np.count_nonzero(x))
            xf, uf = _back(x, d @ p["of"].T, gates_f, p["xf"], p["uf"])
            xb, ub = _back(x[::-1], (d @ p["ob"].T)[::-1], gates_b, p["xb"], p["ub"])
            adam.step({"xf": xf, "uf": uf, "xb": xb, "ub": ub, "bias": d.sum(axis=(0, 1)),
                       "of": np.einsum("tnh,tnk->hk", forward, d),
                       "ob": np.einsum("tnh,tnk->hk", backward[::-1], d)})
    return names, p


def classify(p: Params, texts: Iterable[str | None]) -> np.ndarray:
    """Each text's language probabilities: the mean over all its bytes."""
    texts = list(texts)
    classes = len(p["bias"])
    total, length = np.zeros((len(texts), classes)), np.zeros(len(texts))
    waiting: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flush() -> None:
        data, owner = np.concatenate(waiting), np.concatenate(owners)
        for at in range(0, len(data), STRETCHES_AT_ONCE):
            x = data[at:at + STRETCHES_AT_ONCE].T
            real = x > 0
            summed = np.einsum("tnk,tn->nk", positions(p, x), real.astype(np.float32))
            np.add.at(total, owner[at:at + STRETCHES_AT_ONCE], summed)
            np.add.at(length, owner[at:at + STRETCHES_AT_ONCE], real.sum(axis=0))
        waiting.clear()
        owners.clear()

    held = 0
    for i, text in enumerate(texts):
        rows = stretches(text)
        waiting.append(rows)
        owners.append(np.full(len(rows), i))
        held += len(rows)
        if held >= STRETCHES_AT_ONCE:
            flush()
            held = 0
    if held:
        flush()
    return total / np.maximum(length, 1)[:, None]


def predict(text: Column, names: list[str], params: Params) -> Column:
    """``struct<lang, score>`` of a text by a trained network."""
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = classify(params, texts)
        best = found.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(names, dtype=object)[best],
                             "score": np.clip(found[np.arange(len(best)), best], 0, 1)})

    return predicted(text)


def identify(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per row of ``docs``: its key, whether it was held out of training, language and score.

    The network learns from passages of the rows outside fold 0.  Texts that are
    null or have no letter are ``und`` with score 0; so are all if no row has a label.
    """
    held_out = fold(F.col(key), FOLDS) == 0
    chosen = sampled(docs.where(~held_out), key, lang, PASSAGES_PER_LANGUAGE)
    examples = passages(chosen, key, text, lang, STRETCH)
    names, params = train(examples)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = predict(F.col(text), names, params) if names else unknown
    rows = docs.select(F.col(key), held_out.alias("held_out"), found.alias("p"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    p = F.when(F.col("letters"), F.col("p")).otherwise(unknown)
    return rows.select(key, "held_out", p["lang"].alias("lang_pred"), p["score"].alias("score"))
