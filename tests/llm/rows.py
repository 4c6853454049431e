"""Small made-up documents with the odd cases that real tables have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeionrst") for _ in range(rng.randint(1, 8))) for _ in range(words))


def documents(seed: int = 3) -> list[tuple]:
    """Prose, copies, near copies, shared passages, repeats, and null, empty and long texts."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[0] + " end", texts[1]]
    passage = sentence(rng, 30)
    texts += [f"{sentence(rng, 20)} {passage}\n{sentence(rng, 9)}" for _ in range(5)]
    texts += [None, "", " \t\n", "É 日本語 😀 ok", "same same " * 80, "line one\nline one\n" * 30,
              "x" * 30000, sentence(rng, 20000), "a\x1cb\x85c d"]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], (3, "another text under a known id", None, None, None), (None, texts[4], None, "s", 1)]


def table(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
