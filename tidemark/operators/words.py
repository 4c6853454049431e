"""Word counts over extracted page text, and words a dictionary rejects.

Counting is ``groupBy().count()`` with map-side partial aggregation, so a
frequent word costs one row per map task in the shuffle.  The dictionary
test runs after a first count by cased word, so each distinct cased word is
looked up once, not each occurrence; the survivors are lower-cased and
summed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text as tf


def _pieces(text: Column) -> Column:
    """Non-empty runs between Unicode white space, in order."""
    return F.regexp_extract_all(text, F.lit(r"(?U)([^\s\x1c-\x1f]+)"), 1)


def page_words(pages: DataFrame, strip_colon: bool = False, keys: Sequence[str] = ("doc", "page_no"),
               text: str = "text") -> DataFrame:
    """One row per normalised word of every non-NULL text, with its position.

    ``position`` is the piece's index among the text's pieces before empty
    words are dropped.
    """
    exploded = (pages.where(F.col(text).isNotNull())
                .select(*keys, F.posexplode(_pieces(F.col(text))).alias("position", "piece")))
    return (exploded.select(*keys, F.col("position").cast("int").alias("position"),
                            tf.normalize_word("piece", strip_colon).alias("word"))
            .where(F.col("word") != ""))


def cased_words(pages: DataFrame, keys: Sequence[str] = ("doc", "page_no"), text: str = "text",
                strip_colon: bool = True) -> DataFrame:
    """Normalised words before lower-casing, for the dictionary test."""
    exploded = (pages.where(F.col(text).isNotNull())
                .select(*keys, F.explode(_pieces(F.col(text))).alias("piece")))
    return (exploded.select(*keys, tf.normalize_word_cased("piece", strip_colon).alias("word"))
            .where(F.col("word") != ""))


def normalized_pieces(pieces: DataFrame, by: Sequence[str] = (), strip_colon: bool = False,
                      lower: bool = True) -> DataFrame:
    """Normalised, non-empty words of a ``piece`` column."""
    norm = tf.normalize_word if lower else tf.normalize_word_cased
    return (pieces.select(*by, norm("piece", strip_colon).alias("word"))
            .where(F.col("word") != ""))


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return words.groupBy(*by, "word").agg(F.count("*").alias("count"))


def accepted_forms(dictionary: DataFrame) -> DataFrame:
    """Every cased form the dictionary accepts: the entry itself, the
    capitalised form of an all-lower-case entry, and the all-capitals form of
    any entry."""
    w = F.col("word")
    capitalised = F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 2147483647))
    entries = dictionary.select("word").where(w.isNotNull())
    return (entries.select(w.alias("form"))
            .unionByName(entries.where(w == F.lower(w)).select(capitalised.alias("form")))
            .unionByName(entries.select(F.upper(w).alias("form")))
            .distinct())


def non_dictionary_counts(cased: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of words the dictionary does not accept, merged by lower case.

    A cased word passes when it is an accepted form or consists of ASCII
    digits only.
    """
    per_cased = cased.groupBy(*by, "word").agg(F.count("*").alias("count"))
    forms = accepted_forms(dictionary)
    unknown = (per_cased.where(~F.col("word").rlike(r"^[0-9]+$"))
               .join(forms, per_cased["word"] == forms["form"], "left_anti"))
    return (unknown.groupBy(*by, F.lower("word").alias("word"))
            .agg(F.sum("count").alias("count")))


def line_word_counts(lines: DataFrame, strip_colon: bool = False) -> DataFrame:
    """Word counts over ``(path, text)`` lines, as a line-by-line mapper and a
    summing reducer would give them."""
    return count_words(page_words(lines, strip_colon, keys=["path"]))


def line_non_dictionary_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    return non_dictionary_counts(cased_words(lines, keys=["path"]), dictionary)
