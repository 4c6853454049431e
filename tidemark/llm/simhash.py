"""Near-duplicate groups by SimHash fingerprints.

Fingerprints are indexed by the bytes at their positions.  Two that differ in at
most ``MAX_BITS`` bits share all but that many of their 8 positional bytes, so
they meet under at least one pair of byte blocks.  Pairs that meet are kept if
they share enough bytes, and then checked bit by bit.  A block pair that very
many fingerprints share lists no pairs: its members meet at the values one bit
flip away from them, which links the same fingerprints in linear space.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.operators.network import connected_components
from tidemark.workdir import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PAIRED_GROUP = 32
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's lower-cased word shingles.

    A bit is set if more than half of the shingles' hashes have it.  A text
    shorter than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = spans[at:at + BLOCK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long with the same 64 bits."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks of neighbouring bytes."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    blocks = [sum(255 << (8 * int(p)) for p in part) for part in np.array_split(np.arange(8), max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (src, dst) that connect all distinct ``fp`` within ``max_bits`` bits.

    Every edge joins fingerprints that close, and any two that close are joined
    directly or through others.
    """
    masks = [_signed(m) for m in _block_masks(max_bits)]
    posting = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks)]))
    postings = fingerprints.select("fp", posting.alias("p")).select("fp", "p.i", "p.v")
    shared = stored(postings.groupBy("i", "v").agg(F.count("*").alias("n")).where("n > 1"), "postings")
    members = stored(postings.join(shared, ["i", "v"]), "members")

    few = members.where(F.col("n") <= PAIRED_GROUP).select("i", "v", "fp")
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    same_bytes = sum(F.when(differ.bitwiseAND(F.lit(_signed(255 << (8 * p)))) == 0, 1).otherwise(0) for p in range(8))
    pairs = (few.withColumnRenamed("fp", "src").join(few.withColumnRenamed("fp", "dst"), ["i", "v"])
             .where(F.col("src") < F.col("dst")).where(same_bytes >= 8 - max_bits)
             .where(F.bit_count(differ) <= max_bits).select("src", "dst"))
    return pairs.unionByName(_links_in_crowds(members.where(F.col("n") > PAIRED_GROUP), masks, max_bits)).distinct()


def _links_in_crowds(members: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links within large posting lists, without listing their pairs.

    Fingerprints at most ``2 r`` bits apart have a value between them at most
    ``r`` flips from each.  Those around one value are few, and all are compared
    with the smallest and with each other there.
    """
    reach = (max_bits + 1) // 2
    free = [[b for b in range(64) if not (m >> b) & 1] for m in masks]
    flips = [[_signed(sum(1 << b for b in bits)) for r in range(reach + 1) for bits in combinations(f, r)]
             for f in free]
    table = F.array(*[F.array(*[F.lit(x) for x in row]) for row in flips])
    around = members.select("i", "fp", F.explode(F.get(table, F.col("i"))).alias("flip")).select(
        "i", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    if max_bits % 2 == 0:  # all around one value are within max_bits: a star links them
        low = F.min("fp").over(Window.partitionBy("i", "middle"))
        return around.select(low.alias("src"), F.col("fp").alias("dst")).where(F.col("src") != F.col("dst"))
    other = around.select("i", "middle", F.col("fp").alias("dst"))
    return (around.withColumnRenamed("fp", "src").join(other, ["i", "middle"])
            .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
            .select("src", "dst"))


def component_ids(marked: DataFrame, key: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct ``fp`` of ``marked``: its component and the smallest ``key`` there."""
    lowest = stored(marked.groupBy("fp").agg(F.min(key).alias("low")), "fingerprints")
    components = connected_components(links(lowest.select("fp"), max_bits))
    joined = lowest.join(components.select(F.col("address").alias("fp"), "component"), "fp", "left")
    labelled = joined.select("fp", "low", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    return stored(labelled.join(smallest, "component").select("fp", "component", "component_id"), "components")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: its key, ``fingerprint`` (hex) and ``component_id``.

    Texts without words, null ones included, have fingerprint 0 and so are linked
    with each other.  The component's id is its smallest key that is not null.
    """
    marked = stored(docs.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("fp")), "fingerprints")
    return (marked.join(component_ids(marked, key, max_bits), "fp")
            .select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, its columns unchanged.

    The row with the smallest key stays; of repeated rows, one stays.
    """
    names = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                       fingerprint(F.col(text), shingle_words).alias("fp"))
    marked = stored(rows.withColumn("id", F.monotonically_increasing_id()), "marked")
    slim = marked.select("fp", "id", "key")
    first = (slim.join(component_ids(slim, "key", max_bits), "fp")
             .groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "id")).alias("f")))
    return marked.join(first.select("f.id"), "id", "left_semi").select(*[F.col("row")[n].alias(n) for n in names])
