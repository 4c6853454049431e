"""Token ids, spelling variants and Merkle proofs against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import documents, table
from tidemark.llm import byte_pairs, manifest, packing, spans, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---- byte pairs ----

@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_pairs.Codec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinorst  \n\t'!=-.01é日"), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]))))
def test_ids_equal_the_library_s(codec, library, text):
    ids = codec.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_pieces_made_of_many_tokens(codec, library):
    rng = random.Random(5)
    tokens = list(codec.ranks)
    for _ in range(3000):
        text = b"".join(rng.choice(tokens) for _ in range(rng.randint(2, 6))).decode("latin-1")
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
    for text in ("x" * 100_000, "\n" * 100_000, " " * 100_000 + "x", "<|endoftext|>"):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_a_text_of_two_million_spaces_comes_back_whole(codec):
    text = " " * 2_000_000 + "x"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_round_trip_of_a_table(spark, ranks, library):
    want = Counter()
    for row in documents():
        ids = library.encode_ordinary(row[1] or "")
        want[row[0], len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256((row[1] or "").encode()).hexdigest()] += 1
    docs = table(spark).withColumn("ids", F.lit("mine")).withColumn("k", F.lit(1))
    assert Counter(map(tuple, byte_pairs.round_trip(docs, ranks).collect())) == want
    assert byte_pairs.round_trip(docs.limit(0), ranks).count() == 0


# ---- spelling variants ----

def plain_variants(rows: list[tuple], one_in: int) -> dict:
    n: Counter = Counter()
    for row in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if row[0] is None else row[0]}:{word}".encode())
            if h % one_in == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    alike = defaultdict(set)
    for word in n:
        for i in range(len(word)):
            alike[word[:i] + "*" + word[i + 1:]].add(word)
    near = {w: set() for w in n}
    for group in alike.values():
        for word in group:
            near[word] |= group - {word}
    for word in n:
        for shorter in {word[:i] + word[i + 1:] for i in range(len(word))} & n.keys():
            near[word].add(shorter)
            near[shorter].add(word)
    form = {}
    for word in n:
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    out = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return out


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_variants_equal_comparing_all_words(spark, monkeypatch, cell_words):
    """With small cells every length's tree is shared out over many tasks."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    rows = documents() + [(100 + i, " ".join(rng.choices(stems, k=200)) + " ÀÉÎÕÜ École×÷ÿ " * 3, None, None, None) for i in range(60)]
    rows += [(500 + i, "y" * 70_000 + " " + "y" * 69_999, None, None, None) for i in range(3)]
    docs = table(spark, rows).withColumn("word", F.lit("mine"))
    found = spelling.variants(spelling.word_counts(docs, misspelt_one_in=7))
    want = plain_variants(rows, 7)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
    assert sum(v[0] is not None for v in want.values()) > 100
    if cell_words < 100:
        assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0


# ---- manifest ----

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    proofs: list[list] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for place, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append((place, [h for k, (h, _) in enumerate(run) if k != place]))
            above.append((sha("".join(h for h, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_proofs_equal_a_tree_built_at_once(spark, fanout):
    """Small fanouts give trees of many levels, with incomplete last subtrees."""
    sizes = {None: 1, "": 5, "a": 61, "b": 130, "c": 16, "é": 17, "z": 4}
    rows = [(i, f"text {i}" if i % 9 else None, None, source, i) for source, n in sizes.items() for i in range(n)]
    rows += [(7, "text 7", None, "b", 7), (None, "no key", None, "b", None)]
    docs = table(spark, random.Random(1).sample(rows, len(rows)))
    leaves = docs.select("doc_id", "source", manifest.digest("doc_id", "text").alias("leaf"))
    found = defaultdict(list)
    for r in manifest.prove(leaves, "source", "doc_id", fanout=fanout).withColumn("folded", manifest.fold("leaf", "proof")).collect():
        assert r.folded == r.root
        found[r.source].append((r.doc_id, r.leaf, r.subroot, r.root, [(p.place, p.siblings) for p in r.proof]))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r[0], sha(field(r[0]) + field(r[1]))) for r in rows if r[3] == source),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[source] = own, *plain_tree([leaf for _, leaf in own], fanout)
    root, above = plain_tree([top for _, top, _ in trees.values()], fanout)
    key = lambda r: (str(r[0]), r[1], str(r[4]))
    for (source, (own, top, proofs)), rest in zip(trees.items(), above):
        assert sorted(found[source], key=key) == sorted(((k, leaf, top, root, p + rest) for (k, leaf), p in zip(own, proofs)), key=key)
    assert manifest.prove(leaves.limit(0), "source", "doc_id").count() == 0


# ---- very long texts ----

def test_packing_takes_texts_with_very_long_gaps(spark, ranks):
    """Two million spaces or line breaks give the ids of the vocabulary's own tokenizer."""
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000 + "x", "a<|endoftext|>" + "\n" * 2_000_000, "b"]
    pieces = packing.token_pieces(table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), ranks)
    found = Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in pieces.collect())
    want = Counter()
    for i, text in enumerate(texts):
        ids = np.array(own.encode(text, add_special_tokens=False).ids + [packing.END_ID])
        want += Counter((i, start, length, crc) for _, start, length, crc in packing.cut(ids, packing.CAPACITY))
    assert found == want


def test_spans_of_a_text_with_thousands_of_matches(spark):
    """The key is made up for the test."""
    n = 20_000
    found = spark.createDataFrame([("é token=Zk3vQ9x " * n,)], "text string").select(F.explode(
        spans.find(F.col("text"), "token=[A-Za-z0-9]+", "assign")).alias("s")).select("s.start", "s.end").collect()
    assert [tuple(r) for r in found] == [(16 * i + 2, 16 * i + 15) for i in range(n)]
