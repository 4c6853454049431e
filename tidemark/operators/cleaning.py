"""Email bodies to cleaned bodies, and the stop set they are cleaned with.

The stop set is a fixed vocabulary (stop words, extras, month names and given
names).  It is gathered once on the driver and embedded in the plan as a
hashed literal set, so cleaning is a narrow projection with no join and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import mail as mf
from tidemark.functions import text as tf


def stopword_set(stop_words: DataFrame, given_names: DataFrame) -> DataFrame:
    """Distinct words of the stop lists (as stored) and lower-cased given names."""
    return (stop_words.select("word")
            .unionByName(given_names.select(F.lower("name").alias("word")))
            .where(F.col("word").isNotNull())
            .distinct())


def collect_vocabulary(words: DataFrame, column: str = "word") -> list[str]:
    """The distinct words of a fixed vocabulary table; it does not grow with the mail."""
    return sorted(r[0] for r in words.select(column).distinct().collect())


def clean_bodies(emails: DataFrame, stop: list[str], split_on: str = "space") -> DataFrame:
    """Cleaned body, UTC send date and year of each email.

    ``split_on="space"`` splits the normalised body on single spaces, so stop
    words joined by a line break stay; ``"whitespace"`` splits on any ASCII
    white space.
    """
    normalized = tf.normalize_body("body")
    if split_on == "space":
        cleaned = tf.remove_stopwords_single_space(normalized, stop)
    elif split_on == "whitespace":
        cleaned = tf.remove_stopwords_whitespace(normalized, stop)
    else:
        raise ValueError(f"split_on must be 'space' or 'whitespace', not {split_on!r}")
    return emails.select(
        "file",
        mf.calendar_date("date_time").alias("date"),
        mf.calendar_year("date_time").alias("year"),
        "sender", "recipient",
        cleaned.alias("cleaned_body"),
    )


def normalized_bodies(emails: DataFrame) -> DataFrame:
    return emails.select("file", tf.normalize_body("body").alias("normalized"))


def filter_years(clean: DataFrame, lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Rows with ``lo <= year <= hi``; NULL years fall out."""
    return clean.where(F.col("year").between(lo, hi))


def clean_by_year(clean: DataFrame, lo: int = 1999, hi: int = 2001) -> DataFrame:
    return filter_years(clean, lo, hi).select("file", "date", "year", "cleaned_body")


def distinct_years(clean: DataFrame, lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Each year value (NULL included) with its row count and range flag."""
    return (clean.groupBy("year").agg(F.count("*").alias("emails"))
            .select("year",
                    F.coalesce(F.col("year").between(lo, hi), F.lit(False)).alias("in_range"),
                    "emails"))
