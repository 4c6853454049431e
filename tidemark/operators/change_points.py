"""A word's phases found from its own counts: the months in which its share changed lastingly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHASES = "token string, phase_no int, first_month string, last_month string, freq long, total long, share double"


def best_splits(counts: np.ndarray, totals: np.ndarray, penalty: float) -> np.ndarray:
    """For each row of ``counts`` and each month, where the phase that starts there ends.

    A phase with X uses of N costs -2 X ln(X / N), and each after the first ``penalty``.  The
    months are taken from the last to the first: the best division from a month on is its
    first phase and the best division after that one.  Equal costs, up to rounding, go to
    fewer phases, then to the earlier next start.
    """
    rows, months = counts.shape
    used = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, 1)], 1)
    of = np.concatenate([[0.0], np.cumsum(totals)])
    after = np.zeros((rows, months + 1))  # cost of everything from a month on, with that phase's penalty
    phases = np.zeros((rows, months + 1), int)
    ends = np.zeros((rows, months), int)
    for start in range(months - 1, -1, -1):
        x, n = used[:, start + 1:] - used[:, [start]], of[start + 1:] - of[start]
        cost = after[:, start + 1:] - 2 * x * np.log(np.where(x > 0, x, n) / n)
        least = cost.min(1, keepdims=True)
        equal = cost <= least + 1e-9 * (1 + np.abs(least))
        number = np.where(equal, phases[:, start + 1:], months + 1)
        end = number.argmin(1)
        ends[:, start] = start + 1 + end
        phases[:, start] = number[np.arange(rows), end] + 1
        after[:, start] = cost[np.arange(rows), end] + penalty
    return ends


def token_phases(counts: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per token its phases in time order, which cover every month of the archive once.

    ``counts`` has ``month``, ``token`` and ``freq`` and is read twice: for the months' totals,
    one row a month, and for each token's series, at most one number a month.
    """
    totals = counts.groupBy("month").agg(F.sum("freq").alias("n")).orderBy("month").collect()
    months, all_uses = [r["month"] for r in totals], np.array([r["n"] for r in totals], np.int64)
    number = {month: i for i, month in enumerate(months)}

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            series = np.zeros((len(batch), len(months)), np.int64)
            for row, seen in enumerate(batch["series"]):
                for entry in seen:
                    series[row, number[entry["month"]]] = entry["freq"]
            ends = best_splits(series, all_uses, penalty)
            start = np.zeros(len(batch), int)
            going, phase = np.arange(len(batch)), 1
            while len(going):
                end = ends[going, start[going]]
                freq = [int(series[row, a:b].sum()) for row, a, b in zip(going, start[going], end)]
                total = [int(all_uses[a:b].sum()) for a, b in zip(start[going], end)]
                yield pd.DataFrame({"token": batch["token"].iloc[going].array, "phase_no": phase,
                                    "first_month": [months[a] for a in start[going]], "last_month": [months[b - 1] for b in end],
                                    "freq": freq, "total": total, "share": np.array(freq) / np.array(total)})
                start[going] = end
                going, phase = going[end < len(months)], phase + 1

    return (counts.groupBy("token").agg(F.collect_list(F.struct("month", "freq")).alias("series"))
            .mapInPandas(divide, PHASES))
