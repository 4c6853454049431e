"""Stores and ranks: partition rewrites leave other years alone; global
ranks are exact across many partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.conftest import tables_dir
from tidemark import schemas
from tidemark.operators.ranking import rank_globally
from tidemark.plans import cleaning, common
from tidemark.sources import tables


def _copy_tables(spark, src: str, dst: str, mail_filter=None) -> None:
    for name, schema in schemas.INPUTS.items():
        df = tables.read_table(spark, src, name)
        if name == "mail_raw" and mail_filter is not None:
            df = df.where(mail_filter)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_rewrite_touches_only_listed_years(spark, tmp_store):
    first, second = os.path.join(tmp_store, "a"), os.path.join(tmp_store, "b")
    _copy_tables(spark, tables_dir("sf0.001"), first)
    # The second input keeps only part of the archive, so every year changes.
    _copy_tables(spark, tables_dir("sf0.001"), second, F.xxhash64("file") % 2 == 0)
    store = os.path.join(tmp_store, "store")
    cleaning.write_clean_by_year(common.clean_bodies(spark, first), store)
    before = {r.year: sorted(r.files) for r in cleaning.read_clean_by_year(spark, store)
              .groupBy("year").agg(F.collect_list("file").alias("files")).collect()}
    cleaning.rewrite_years(spark, second, store, [2001, 1850])
    after = {r.year: sorted(r.files) for r in cleaning.read_clean_by_year(spark, store)
             .groupBy("year").agg(F.collect_list("file").alias("files")).collect()}
    expected_2001 = sorted(r.file for r in common.clean_by_year(spark, second)
                           .where(F.col("year") == 2001).collect())
    assert after[1999] == before[1999] and after[2000] == before[2000]
    assert after[2001] == expected_2001 and after[2001] != before[2001]
    assert 1850 not in after


def test_rewritten_year_without_rows_ends_empty(spark, tmp_store):
    full, cut = os.path.join(tmp_store, "a"), os.path.join(tmp_store, "b")
    _copy_tables(spark, tables_dir("sf0.001"), full)
    # The new input has no mail that mentions 2001, so none was sent then.
    _copy_tables(spark, tables_dir("sf0.001"), cut, ~F.col("message").contains("2001"))
    store = os.path.join(tmp_store, "store")
    cleaning.write_clean_by_year(common.clean_bodies(spark, full), store)
    before = {r.year: r["count"] for r in cleaning.read_clean_by_year(spark, store).groupBy("year").count().collect()}
    assert before[2001] > 0
    cleaning.rewrite_years(spark, cut, store, [2001])
    after = {r.year: r["count"] for r in cleaning.read_clean_by_year(spark, store).groupBy("year").count().collect()}
    assert after == {y: n for y, n in before.items() if y != 2001}


def test_global_rank_is_exact_over_many_partitions(spark):
    df = (spark.range(5000).repartition(13)
          .select((F.col("id") * 7919 % 1000).alias("score"), F.col("id").cast("string").alias("name")))
    got = rank_globally(df, [F.col("score").desc(), F.col("name").asc()], "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("name"))))
    assert sorted(got.select("name", "rank").collect()) == sorted(want.select("name", "rank").collect())
