"""About how many senders used each word in any period, from stored monthly summaries.

A summary is a sketch of the distinct senders of one token in one month (HyperLogLog,
with a standard error under 2 percent).  Sketches of several months merge without
counting a sender twice, so a period is answered without reading the mail again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import mail as mf
from tidemark.operators.keywords import distinct_tokens
from tidemark.operators.phases import in_phases

PRECISION = 12  # 2 ** 12 registers


def monthly_reach(clean: DataFrame, headers: DataFrame) -> DataFrame:
    """``month``, ``token`` and ``senders``, a sketch of who used the token then.

    ``clean`` has ``file``, ``date`` and ``cleaned_body``; ``headers`` has ``file`` and ``src``.
    """
    sent = headers.where(F.col("src").isNotNull()).select("file", "src")
    return (clean.join(sent, "file")
            .select(mf.month_of_date("date").alias("month"), F.explode(distinct_tokens("cleaned_body")).alias("token"), "src")
            .groupBy("month", "token").agg(F.hll_sketch_agg("src", PRECISION).alias("senders")))


def token_reach(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per phase and token the estimated number of distinct ``senders``.

    ``periods`` has ``phase`` and its inclusive months, NULL where open.
    """
    return (in_phases(summaries, periods).groupBy("phase", "token")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("senders")).cast("double").alias("senders")))
