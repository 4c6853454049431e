"""Monthly token counts and the tokens whose frequency rises fastest.

Plan shape: tokens are exploded in a narrow stage and counted per
(month, token) with map-side partial aggregation, so a very frequent token
costs one row per map task in the shuffle.  The window that finds each
token's previous observed month partitions the (much smaller) counts by
(year, token); a group holds at most twelve rows.  The per-year top-k uses
``row_number`` under a limit, which Spark plans as a partial group limit
before the shuffle, so each map task sends at most ``top_n`` rows per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import mail as mf
from tidemark.functions import text as tf


def year_of_month(month: str = "month"):
    return F.substring(month, 1, 4).cast("int")


def monthly_tokens(clean_by_year: DataFrame) -> DataFrame:
    """One row per token occurrence of each kept body, with its send month."""
    return (clean_by_year.where(F.col("cleaned_body").isNotNull())
            .select(mf.month_of_date("date").alias("month"),
                    F.explode(tf.tokens("cleaned_body")).alias("token"))
            .where(F.col("token") != ""))


def monthly_token_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each token in each month."""
    return tokens.groupBy("month", "token").agg(F.count("*").alias("freq"))


def token_acceleration(counts: DataFrame, per_year: bool = True) -> DataFrame:
    """Each (month, token) with the token's freq in its previous observed month.

    Months without the token are skipped.  With ``per_year`` the series
    restarts every year, so each token's first month of a year has NULL.
    """
    keys = [year_of_month(), F.col("token")] if per_year else [F.col("token")]
    w = Window.partitionBy(*keys).orderBy("month")
    prev = F.lag("freq").over(w)
    return counts.select("month", "token", "freq", prev.alias("prev_freq"),
                         (F.col("freq") - prev).alias("acceleration"))


def _previous_month(month: str = "month"):
    d = F.to_date(F.concat(F.col(month), F.lit("-01")), "yyyy-MM-dd")
    return F.substring(F.add_months(d, -1).cast("string"), 1, 7)


def token_acceleration_filled(counts: DataFrame) -> DataFrame:
    """Month-over-month change where a month without the token counts as 0.

    The previous calendar month's freq, or 0 when the token was absent then;
    NULL in January, since each year starts a new series.
    """
    w = Window.partitionBy(year_of_month(), F.col("token")).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_freq = F.lag("freq").over(w)
    staged = counts.select("month", "token", "freq",
                           prev_month.alias("_pm"), prev_freq.alias("_pf"))
    is_january = F.substring("month", 6, 2) == "01"
    filled = (F.when(is_january, F.lit(None).cast("long"))
              .when(F.col("_pm") == _previous_month(), F.col("_pf"))
              .otherwise(F.lit(0).cast("long")))
    return (staged.select("month", "token", "freq", filled.alias("prev_freq"))
            .withColumn("acceleration", F.col("freq") - F.col("prev_freq")))


def _acceleration_order():
    return [F.col("acceleration").desc_nulls_last(), F.col("month").asc(), F.col("token").asc()]


def top_accelerators(acceleration: DataFrame, top_n: int = 100) -> DataFrame:
    """Per year the ``top_n`` rows by acceleration (NULLs last), then month, token."""
    with_year = acceleration.withColumn("year", year_of_month())
    w = Window.partitionBy("year").orderBy(*_acceleration_order())
    ranked = with_year.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= top_n)
            .select("year", "rank", "month", "token", "freq", "prev_freq", "acceleration"))


def keyword_trends(counts: DataFrame, top_n: int = 100) -> DataFrame:
    return top_accelerators(token_acceleration(counts), top_n)


def cross_year_trends(counts: DataFrame, top_n: int = 100) -> DataFrame:
    """One global ranking, with the previous observed month across year ends.

    The global top-k is a sort under a limit, planned as a take-ordered step:
    each task keeps ``top_n`` rows and only those reach the final merge.
    """
    acc = token_acceleration(counts, per_year=False)
    top = acc.orderBy(*_acceleration_order()).limit(top_n)
    w = Window.orderBy(*_acceleration_order())
    # The window runs over at most top_n rows, after the limit.
    return top.select(F.row_number().over(w).alias("rank"), "month", "token", "freq",
                      "prev_freq", "acceleration")


DEFAULT_EXCLUDED = ("the", "one", "to", "from")


def month_keywords(trends: DataFrame, min_acceleration: int = 10000,
                   excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Per month the trend tokens above the threshold, in rank order."""
    kept = trends.where((F.col("acceleration") > min_acceleration)
                        & ~F.col("token").isin(list(excluded)))
    return (kept.groupBy("month")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("_r"))
            .select("month", F.transform("_r", lambda r: r["token"]).alias("tokens")))


def top_by_frequency(trends: DataFrame, n: int = 20) -> DataFrame:
    """Per year the ``n`` trend rows with the highest freq."""
    w = Window.partitionBy("year").orderBy(F.col("freq").desc(), "month", "token")
    return (trends.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("year", F.col("_r").alias("rank"), "month", "token", "freq"))


def current_vs_previous(trends: DataFrame, n: int = 20) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.col("freq").desc(), "month", "token")
    return (trends.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("year", F.col("_r").alias("rank"), "token", "month", "freq", "prev_freq"))


def monthly_keyword_totals(trends: DataFrame) -> DataFrame:
    return (trends.groupBy("month")
            .agg(F.sum("freq").alias("total_freq"), F.count("*").alias("rows"))
            .select(year_of_month().alias("year"), "month", "total_freq", "rows"))


def top_token_series(trends: DataFrame, top: DataFrame) -> DataFrame:
    """Every trend row whose (year, token) is among the year's top rows.

    ``top`` holds at most ``n`` rows per year, so it is broadcast.
    """
    keys = F.broadcast(top.select("year", "token").distinct())
    return trends.join(keys, ["year", "token"], "left_semi").select("year", "token", "month", "freq")
