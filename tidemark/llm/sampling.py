"""Folds and bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``: CRC-32 of its key as text; null counts as ''."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def sampled(rows: DataFrame, key: str, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the key over the whole
    table, so the sample's size does not depend on the table's."""
    known = rows.where(F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, n in known.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, F.lit(min(1.0, per_label / n))).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)


def passages(rows: DataFrame, key: str, text: str, label: str, chars: int, seed: int = 7) -> list[tuple[str, object]]:
    """One passage of at most ``chars`` characters and the label of each row of a
    bounded sample; each passage begins at a hashed place in its text."""
    h = F.xxhash64(F.col(key), F.lit(seed + 1))
    start = 1 + F.pmod(h, F.greatest(F.length(text) - chars + 1, F.lit(1)))
    chosen = rows.where(F.col(text).isNotNull()).select(
        F.substring(F.col(text), start.cast("int"), F.lit(chars)), F.col(label), h)
    return [(r[0], r[1]) for r in sorted(chosen.collect(), key=lambda r: (r[2], r[0], str(r[1])))]
