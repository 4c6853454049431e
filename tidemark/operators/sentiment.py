"""Email sentences, their sentiment, and the sentences that mention keywords.

Plan shape: sentences come from a generator over each body (no shuffle).
Month keywords hold at most ``top_n`` tokens per year of the trend table, so
they are broadcast to the sentences; the match is an array filter and the
score a projection, so the whole chain from bodies to keyword sentences runs
without a shuffle.  Only the report's distinct and the rankings shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import text as tf
from tidemark.functions.sentiment import Lexicon, with_sentiment
from tidemark.operators.ranking import rank_globally

KEYWORD_SENTENCE_COLUMNS = ["year", "month", "tokens", "token_count", "sentence", "sender",
                            "recipient", "sentiment", "file", "sentence_no"]
REPORT_COLUMNS = ["month", "tokens", "token_count", "sentence", "sender", "recipient", "sentiment"]

def email_sentences(month_bodies: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """One row per sentence of every dated, non-blank body.

    With ``months``, bodies of other months are dropped before they are split.
    """
    if months is not None:
        month_bodies = month_bodies.join(F.broadcast(months.select("month")), "month", "left_semi")
    dated = month_bodies.where(F.col("month").isNotNull() & tf.has_visible_text("body"))
    return dated.select(
        "file", "month", "sender", "recipient",
        F.posexplode(tf.split_sentences("body")).alias("sentence_no", "sentence"),
    ).select("file", "month", "sender", "recipient",
             F.col("sentence_no").cast("int").alias("sentence_no"), "sentence")


def sentence_scores(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    return with_sentiment(sentences.select("file", "sentence_no", "sentence"), lex,
                          "sentence", "score")


def _matches(lowered: Column, keyword: Column, whole_word: bool) -> Column:
    k = F.lower(keyword)
    if not whole_word:
        return F.contains(lowered, k)
    # Word characters are letters, decimal digits and the underscore.
    pattern = F.concat(F.lit("(^|[^\\p{L}\\p{Nd}_])"), k, F.lit("([^\\p{L}\\p{Nd}_]|$)"))
    return F.contains(lowered, k) & F.regexp_like(lowered, pattern)  # the cheap test first


def keyword_sentiment(sentences: DataFrame, month_keywords: DataFrame, lex: Lexicon,
                      whole_word: bool = False) -> DataFrame:
    """Sentences of each month that mention that month's keywords, scored.

    ``tokens`` lists the matched keywords in keyword order; ``token_count``
    counts each matched keyword once.  Matching is a case-insensitive
    substring test, or a whole-word test with ``whole_word``.
    """
    kw = F.broadcast(month_keywords.select("month", F.col("tokens").alias("_kw")))
    joined = (sentences.join(kw, "month")
              .withColumn("_lower", F.lower("sentence")))
    matched = joined.withColumn(
        "tokens", F.filter("_kw", lambda k: _matches(F.col("_lower"), k, whole_word)))
    hits = matched.where(F.size("tokens") > 0).drop("_kw", "_lower")
    scored = with_sentiment(hits, lex, "sentence", "sentiment")
    return scored.select(
        F.substring("month", 1, 4).cast("int").alias("year"), "month", "tokens",
        F.size("tokens").cast("int").alias("token_count"), "sentence", "sender", "recipient",
        "sentiment", "file", "sentence_no")


def keyword_sentence_pairs(ks: DataFrame) -> DataFrame:
    return ks.select("month", F.explode("tokens").alias("keyword"), "file", "sentence_no",
                     "sentence", "sentiment")


def exact_mean(c: str) -> Column:
    """Mean of a score column summed as decimals, so that the order in which
    partial sums meet cannot change the result.  Scores carry four places."""
    return F.sum(F.col(c).cast("decimal(28,4)")).cast("double") / F.count(c)


def flagged(ks: DataFrame, min_tokens: int = 2, max_sentiment: float = -0.7) -> Column:
    return (F.col("token_count") >= min_tokens) & (F.col("sentiment") <= max_sentiment)


def negative_report(ks: DataFrame, year: int = 2001, min_tokens: int = 2,
                    max_sentiment: float = -0.7) -> DataFrame:
    """Keyword sentences of ``year`` that hit several keywords and score very
    negative, identical rows collapsed."""
    return (ks.where((F.col("year") == year) & flagged(ks, min_tokens, max_sentiment))
            .select(*REPORT_COLUMNS).distinct())


def report_sample(report: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` report rows in a fixed total order."""
    order = [F.col("sentiment").asc(), "month", "sentence", "sender", "recipient",
             "token_count", F.array_join("tokens", ",").asc()]
    top = report.orderBy(*order).limit(n)
    # The window sees at most n rows, after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *REPORT_COLUMNS)


def top_negative_per_month(ks: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("month").orderBy(F.col("sentiment").asc(), "file", "sentence_no")
    return (ks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", "rank", "file", "sentence_no", "sentence", "tokens", "sentiment"))


def monthly_keyword_sentiment(pairs: DataFrame, max_sentiment: float = -0.7) -> DataFrame:
    return (pairs.groupBy("month", "keyword")
            .agg(F.count("*").alias("sentences"), exact_mean("sentiment").alias("mean_sentiment"),
                 F.count(F.when(F.col("sentiment") <= max_sentiment, 1)).alias("negative")))


def trend_sources(ks: DataFrame, min_tokens: int = 2, max_sentiment: float = -0.7) -> DataFrame:
    """Senders of flagged keyword sentences, ranked by flagged count, then by
    mean sentiment (most negative first), then by name."""
    per_sender = (ks.groupBy("sender")
                  .agg(F.count(F.when(flagged(ks, min_tokens, max_sentiment), 1)).alias("flagged"),
                       F.count("*").alias("sentences"),
                       exact_mean("sentiment").alias("mean_sentiment"))
                  .where(F.col("flagged") > 0))
    ranked = rank_globally(per_sender, [F.col("flagged").desc(), F.col("mean_sentiment").asc(),
                                        F.col("sender").asc()], "rank")
    return ranked.select("rank", "sender", "flagged", "sentences", "mean_sentiment")


def monthly_sentiment(scored: DataFrame, max_sentiment: float = -0.7) -> DataFrame:
    """Per month over every scored email sentence: sentences, those with any
    lexicon word (score not 0), their mean score, and the very negative ones."""
    return (scored.groupBy("month")
            .agg(F.count("*").alias("sentences"),
                 F.count(F.when(F.col("score") != 0, 1)).alias("scored"),
                 exact_mean("score").alias("mean_score"),
                 F.count(F.when(F.col("score") <= max_sentiment, 1)).alias("negative")))


def sender_keyword_sentiment(ks: DataFrame, max_sentiment: float = -0.7) -> DataFrame:
    """Per (sender, keyword) over keyword sentences: how often the sender
    mentions the keyword, in how many months, the mean sentiment and the very
    negative mentions."""
    pairs = ks.select("sender", "month", F.explode("tokens").alias("keyword"), "sentiment")
    return (pairs.groupBy("sender", "keyword")
            .agg(F.count("*").alias("sentences"), F.count_distinct("month").alias("months"),
                 exact_mean("sentiment").alias("mean_sentiment"),
                 F.count(F.when(F.col("sentiment") <= max_sentiment, 1)).alias("negative")))
