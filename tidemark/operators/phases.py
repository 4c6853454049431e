"""Token counts and keyword sentiment per phase around an event.

Phases are a small parameter table of inclusive ``yyyy-MM`` bounds (NULL is
open) with a handful of rows, so counts are matched to them by a broadcast join
in one pass.  Phase totals are a partial aggregate with one row per phase, also
broadcast back, so no window ever gathers a whole phase into one task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.operators.sentiment import exact_mean


def in_phases(rows: DataFrame, phases: DataFrame) -> DataFrame:
    """Each row with every phase whose bounds include its month."""
    p = F.broadcast(phases.select("phase", "first_month", "last_month"))
    inside = ((p["first_month"].isNull() | (p["first_month"] <= rows["month"]))
              & (p["last_month"].isNull() | (rows["month"] <= p["last_month"])))
    return rows.join(p, inside).drop("first_month", "last_month")


def phase_trends(counts: DataFrame, phases: DataFrame) -> DataFrame:
    """Per (phase, token): freq over the phase's months, the phase total, share."""
    per = (in_phases(counts, phases)
           .groupBy("phase", "token").agg(F.sum("freq").alias("freq"))
           .where(F.col("freq") > 0))
    totals = per.groupBy("phase").agg(F.sum("freq").alias("total"))
    return (per.join(F.broadcast(totals), "phase")
            .select("phase", "token", "freq", "total",
                    (F.col("freq") / F.col("total")).alias("share")))


@F.pandas_udf(DoubleType())
def chi2_upper_tail(statistic: pd.Series, df: pd.Series) -> pd.Series:
    """Upper-tail probability of the chi-square distribution.

    Closed forms for integer degrees of freedom: a finite Poisson sum for even
    ``df`` and erfc plus a finite sum for odd ``df``.
    """
    out = []
    for x, k in zip(statistic, df):
        if x is None or k is None or pd.isna(x) or pd.isna(k) or k <= 0:
            out.append(None)
            continue
        k, half = int(k), float(x) / 2.0
        if k % 2 == 0:
            term, total = 1.0, 1.0
            for i in range(1, k // 2):
                term *= half / i
                total += term
            out.append(math.exp(-half) * total)
        else:
            total = math.erfc(math.sqrt(half))
            if k > 1:
                term = math.sqrt(half) * math.exp(-half) / math.gamma(1.5)
                acc = term
                for i in range(1, (k - 1) // 2):
                    term *= half / (i + 0.5)
                    acc += term
                total += acc
            out.append(total)
    return pd.Series(out, dtype="float64")


def even_upper_tail(statistic: Column, df: int) -> Column:
    """``chi2_upper_tail`` for an even number of degrees of freedom: a Poisson sum."""
    half = statistic / 2.0
    term = total = F.lit(1.0)
    for i in range(1, df // 2):
        term = term * half / F.lit(float(i))
        total = total + term
    return F.exp(-half) * total


def phase_significance(trends: DataFrame) -> DataFrame:
    """Chi-square statistic per token over (phases used) x (token, others).

    The used phases are those with a positive total, i.e. those present in
    ``trends``; their totals are at most one row per phase and are read once
    to the driver.  ``trends`` should be materialised by the caller, since it
    is read twice.
    """
    totals = sorted((r[0], int(r[1])) for r in
                    trends.select("phase", "total").distinct().collect())
    grand = float(sum(t for _, t in totals))
    k = len(totals)
    per_token = (trends.groupBy("token")
                 .agg(F.map_from_entries(F.collect_list(F.struct("phase", "freq"))).alias("_m"),
                      F.sum("freq").alias("freq_total")))
    c1 = F.col("freq_total").cast("double")
    statistic = F.lit(0.0)
    for phase, total in totals:
        f = F.coalesce(F.col("_m")[phase], F.lit(0)).cast("double")
        t = float(total)
        e1 = F.lit(t) * c1 / F.lit(grand)
        e2 = F.lit(t) * (F.lit(grand) - c1) / F.lit(grand)
        cell1 = F.when(e1 > 0, (f - e1) * (f - e1) / e1).otherwise(F.lit(0.0))
        other = F.lit(t) - f
        cell2 = F.when(e2 > 0, (other - e2) * (other - e2) / e2).otherwise(F.lit(0.0))
        statistic = statistic + cell1 + cell2
    if k < 2:
        statistic = F.lit(0.0)
    dof = F.lit(max(k - 1, 0))
    staged = per_token.select("token", statistic.alias("statistic"), dof.cast("int").alias("df"),
                              "freq_total")
    if k < 2:
        p = F.lit(None).cast("double")
    elif k % 2:
        p = even_upper_tail(F.col("statistic"), k - 1)
    else:
        p = chi2_upper_tail(F.col("statistic"), F.col("df"))
    return staged.select("token", "statistic", "df", p.alias("p_value"), "freq_total")


def phase_keyword_sentiment(pairs: DataFrame, phases: DataFrame) -> DataFrame:
    return (in_phases(pairs, phases).groupBy("phase", "keyword")
            .agg(F.count("*").alias("sentences"), exact_mean("sentiment").alias("mean_sentiment")))
