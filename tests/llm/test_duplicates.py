"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, table
from tidemark.llm import repeated_passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(fingerprints, max_bits: int) -> dict[int, int]:
    """Each fingerprint's smallest connected fingerprint, by comparing all pairs."""
    known = sorted(set(fingerprints))
    parent = {f: f for f in known}

    def root(f: int) -> int:
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(known):
        for b in known[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {f: root(f) for f in known}


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rows = documents()
    prints = [plain_fingerprint(r[1]) for r in rows]
    root = components(prints, 2)
    low: dict[int, int] = {}
    for row, f in zip(rows, prints):
        if row[0] is not None:
            low[root[f]] = min(low.get(root[f], row[0]), row[0])
    want = Counter((r[0], f"{f:016x}", low.get(root[f])) for r, f in zip(rows, prints))
    assert Counter(map(tuple, simhash.near_duplicates(table(spark)).collect())) == want
    docs = table(spark).withColumn("fp", F.lit("mine"))
    left = simhash.keep_one(docs)
    assert left.count() == len(set(root.values())) and left.columns == docs.columns
    assert simhash.keep_one(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_crowded_postings_lose_no_link(spark, max_bits):
    """Hundreds of fingerprints around a few centres share their byte blocks."""
    rng = random.Random(max_bits)
    found = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(150):
            found.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = [f - 2**64 if f >> 63 else f for f in found]
    edges = simhash.links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits).collect()
    parent = {f: f for f in signed}

    def root(f: int) -> int:
        while parent[f] != f:
            f = parent[f]
        return f

    for a, b in edges:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    want = components(signed, max_bits)
    assert {f: root(f) for f in signed} == want


@pytest.mark.parametrize("window", [5, 13, 30])
def test_removed_passages_match_a_plain_search(spark, window):
    rows, first = documents(), {}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1 if key is not None else 0):
            w = tuple(words[k:k + window])
            first[w] = min(first.get(w, key), key)
    want = Counter()
    for key, text, *_ in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - window + 1 if key is not None else 0):
            if first[tuple(words[k:k + window])] < key:
                gone |= set(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[key, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.remove(table(spark), window=window).collect())) == want
    assert repeated_passages.remove(table(spark).limit(0), window=window).count() == 0
