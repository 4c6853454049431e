"""Jobs that clean email bodies and keep them in a store by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cleaning
from tidemark.plans import common
from tidemark.sources import stores, tables
from tidemark.workdir import fresh_dir, stored


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop set: stop-list words as stored plus lower-cased given names."""
    return cleaning.stopword_set(tables.read_table(spark, tables_dir, "stop_words"),
                                 tables.read_table(spark, tables_dir, "given_names"))


def normalized_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with everything but ASCII letters and white space deleted, lower-cased."""
    return cleaning.normalized_bodies(common.emails(spark, tables_dir))


def clean_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned body, UTC send date and year of every email (single-space split)."""
    return common.clean_bodies(spark, tables_dir)


def clean_bodies_whitespace_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``clean_bodies`` but splitting on any ASCII white space."""
    return common.clean_bodies(spark, tables_dir, split_on="whitespace")


def distinct_years(spark: SparkSession, tables_dir: str, lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Each send year (NULL included) with its email count and whether it is kept."""
    return cleaning.distinct_years(common.clean_bodies(spark, tables_dir), lo, hi)


def write_clean_by_year(clean: DataFrame, path: str, lo: int = 1999, hi: int = 2001) -> None:
    """Store the kept rows partitioned by year; other years' folders stay."""
    stores.write_table(cleaning.clean_by_year(clean, lo, hi), path, ["year"])


def read_clean_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned store of cleaned bodies."""
    return (stores.read_table(spark, path, schemas.CLEAN_BY_YEAR)
            .select("file", "date", "year", "cleaned_body"))


def clean_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  lo: int = 1999, hi: int = 2001) -> DataFrame:
    """Kept cleaned emails, stored partitioned by year.

    Also stores, beside the data, the year listing before and after the filter
    (``distinct_years``), which is what an operator checks first when a
    year is missing.  Returns the stored rows.
    """
    out = out_dir or fresh_dir(spark, "clean_by_year")
    clean = stored(common.clean_bodies(spark, tables_dir), "clean-bodies")
    stores.write_table(cleaning.distinct_years(clean, lo, hi), f"{out}/years")
    write_clean_by_year(clean, f"{out}/clean", lo, hi)
    return read_clean_by_year(spark, f"{out}/clean")


def rewrite_years(spark: SparkSession, tables_dir: str, store: str, years: Sequence[int]) -> None:
    """Recompute the listed years from the current input and replace exactly
    those partitions of ``store``; a listed year with no rows ends empty."""
    clean = common.clean_bodies(spark, tables_dir)
    years = sorted(set(int(y) for y in years))
    fresh = stored(cleaning.clean_by_year(clean.where(F.col("year").isin(years))), "fresh-years")
    stores.write_table(fresh, store, ["year"])
    # A dynamic overwrite only touches partitions that receive rows; a listed
    # year that now has none is emptied by overwriting it with no rows.
    present = {r[0] for r in fresh.select("year").distinct().collect()}
    for year in years:
        if year not in present:
            empty = spark.createDataFrame([], fresh.drop("year").schema)
            empty.write.mode("overwrite").parquet(f"{store.rstrip('/')}/year={year}")


def rewrite_clean_years(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2001,),
                        out_dir: str | None = None) -> DataFrame:
    """Write the full store, then rewrite only the listed years in place."""
    out = out_dir or fresh_dir(spark, "rewrite_clean_years")
    store = f"{out}/clean"
    write_clean_by_year(common.clean_bodies(spark, tables_dir), store)
    rewrite_years(spark, tables_dir, store, years)
    return read_clean_by_year(spark, store)
