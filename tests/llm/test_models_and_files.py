"""Trained models on held-out rows, archives and packing as exact round trips.

The training texts, pages and labels are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents, sentence, table
from tidemark.llm import language, packing, quality_model, warc


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": "kamitosu", "bb": "wzrnchek", "cc": "éàloviqu"}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=5)) for _ in range(rng.randint(3, 60)))
    rows = [(i, text(lang), lang, None, None) for i in range(600) for lang in [rng.choice(list(sounds))]]
    odd = [(1000, None, "aa", None, None), (1001, "12 34 !", "aa", None, None), (1002, "", None, None, None), (None, rows[0][1], None, None, None)]
    got = language.identify(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    truth = {r[0]: r[2] for r in rows}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id or "0" if r.doc_id is not None else "").encode()) % 5 == 0) for r in got)
    held = [r.lang_pred == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 80 and sum(held) / len(held) > 0.95
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    unlabelled = language.identify(spark.createDataFrame(odd[2:], SCHEMA)).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words, good = sentence(rng, rng.randint(20, 80)).split(), rng.random() < 0.6
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), None, None, None))
        labels.append((i, int(good)))
    rows += [(700, None, None, None, None), (701, "", None, None, None)]
    marks = spark.createDataFrame(labels + [(5, None)], "doc_id long, quality int")
    got = quality_model.rate(spark.createDataFrame(rows, SCHEMA), marks).collect()
    truth = dict(labels)
    held = [r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert len(got) == len(rows) and len(held) > 150 and sum(held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert quality_model.rate(table(spark), marks.limit(0)).count() == len(documents())


def test_archive_round_trip(spark):
    html = "<p>" + "made up page " * 20
    rows = [(3, "http://a.example/\r\nX: 1", html), (2, None, html), (9, "u", html), (2, None, html), (5, "u", "short"),
            (6, "u", "short"), (7, "u", None), (8, "u", "é" * 60), (None, "u", "no id"), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.round_trip(pages).collect()}
    assert got == {(3, len(html), "revisit", 2), (2, len(html), "response", None), (9, len(html), "revisit", 2),
                   (5, 5, "response", None), (6, 5, "response", None), (7, 0, "response", None),
                   (8, 120, "response", None), (None, 5, "response", None), (10, 126, "response", None)}
    assert warc.round_trip(pages.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 20, 1500])
def test_archive_keeps_payloads_and_dictionary(n):
    payloads = [f"<html>made up page {i} {'text ' * (i % 50)}</html>".encode() for i in range(n)]
    file = io.BytesIO()
    assert warc.write_archive((warc.record(str(i), "u", p, None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads)), file) == n
    magic, size = struct.unpack("<II", file.getvalue()[:8])
    assert magic == 0x184D2A5D and size > 0
    file.seek(0)
    assert [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(file)] == payloads


def fewest(items: list[int], capacity: int) -> int:
    """The least number of bins, by trying every placement."""
    best = len(items)

    def place(k: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(items):
            best = len(bins)
            return
        for i, used in enumerate(bins):
            if used + items[k] <= capacity and used not in bins[:i]:
                place(k + 1, bins[:i] + [used + items[k]] + bins[i + 1:])
        place(k + 1, bins + [items[k]])

    place(0, [])
    return best


def test_plans_are_complete_and_optimal_when_small():
    rng = random.Random(1)
    for _ in range(150):
        items = sorted((rng.randint(2, 14) for _ in range(rng.randint(0, 10))), reverse=True)
        found = packing.plan({s: items.count(s) for s in items}, 20)
        assert all(sum(f) <= 20 for f, _ in found)
        assert sorted((s for f, n in found for s in f * n), reverse=True) == items
        assert sum(n for _, n in found) == fewest(items, 20)


def test_plan_fills_sequences_whose_small_sizes_are_used_up():
    found = packing.plan({50: 1, 40: 2, 30: 1, 20: 1, 15: 1, 2: 1}, 100)
    assert sorted(s for f, n in found for s in f * n) == [2, 15, 20, 30, 40, 40, 50]
    assert sum(n for _, n in found) == 2


def test_packed_pieces_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = documents() + [(99, "<|endoftext|> it's  two   spaces\n\n 123 ", None, None, None)]
    packed = packing.pack(table(spark, rows), packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))).collect()
    want = []
    for key, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece, end in enumerate(ends):
            part = ids[max(end - 1024, 0):end]
            want.append((key, piece, end - len(part), len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in packed), key=order) == sorted(want, key=order)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack(table(spark, rows).limit(0), {bytes([i]): i for i in range(256)}).count() == 0
