"""DuckDB statements of what the phase jobs return.

The chi-square p-value is written for an even number of degrees of freedom
(the finite Poisson sum), which is what three phases give; the job itself
also handles odd degrees of freedom.
"""

from tidemark.plans.mail_sql import CLEAN_CTE, EMAILS_CTE, KEPT_CTE, STOPSET_CTE, TOKENS_CTE
from tidemark.plans.sentiment_sql import keyword_sentences_ctes

_IN_PHASE = """(p.first_month IS NULL OR p.first_month <= c.month)
           AND (p.last_month IS NULL OR c.month <= p.last_month)"""

PHASE_TRENDS_CTE = f"""
per_phase AS (
  SELECT p.phase, c.token, sum(c.freq) AS freq
  FROM counts c JOIN phases p ON {_IN_PHASE}
  GROUP BY p.phase, c.token HAVING sum(c.freq) > 0
),
phase_trends AS (
  SELECT phase, token, CAST(freq AS BIGINT) AS freq, CAST(sum(freq) OVER (PARTITION BY phase) AS BIGINT) AS total,
         CAST(freq AS DOUBLE) / sum(freq) OVER (PARTITION BY phase) AS share
  FROM per_phase
)"""

_CHAIN = f"{EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}, {KEPT_CTE}, {TOKENS_CTE}, {PHASE_TRENDS_CTE}"

PHASE_TRENDS_SQL = f"WITH {_CHAIN} SELECT phase, token, freq, total, share FROM phase_trends"

_CELLS = """
flatten(list_transform(pl.l, lambda e: [
  CASE WHEN (e.total * c1) / pl.g > 0
       THEN (coalesce(t.m[e.phase], 0) - (e.total * c1) / pl.g)
          * (coalesce(t.m[e.phase], 0) - (e.total * c1) / pl.g) / ((e.total * c1) / pl.g)
       ELSE CAST(0.0 AS DOUBLE) END,
  CASE WHEN (e.total * (pl.g - c1)) / pl.g > 0
       THEN ((e.total - coalesce(t.m[e.phase], 0)) - (e.total * (pl.g - c1)) / pl.g)
          * ((e.total - coalesce(t.m[e.phase], 0)) - (e.total * (pl.g - c1)) / pl.g)
          / ((e.total * (pl.g - c1)) / pl.g)
       ELSE CAST(0.0 AS DOUBLE) END]))"""

PHASE_SIGNIFICANCE_SQL = f"""WITH {_CHAIN},
pl AS (
  SELECT list(struct_pack(phase := phase, total := CAST(total AS DOUBLE)) ORDER BY phase) AS l,
         CAST(sum(total) AS DOUBLE) AS g, count(*) AS k
  FROM (SELECT DISTINCT phase, total FROM phase_trends)
),
tok AS (
  SELECT token, map_from_entries(list(struct_pack(k := phase, v := CAST(freq AS DOUBLE)))) AS m,
         sum(freq) AS freq_total
  FROM phase_trends GROUP BY token
),
stat AS (
  SELECT t.token, CAST(t.freq_total AS BIGINT) AS freq_total, pl.k,
         CASE WHEN pl.k < 2 THEN CAST(0.0 AS DOUBLE) ELSE
           list_reduce(list_prepend(CAST(0.0 AS DOUBLE), {_CELLS.replace('c1', 'CAST(t.freq_total AS DOUBLE)')}),
                       lambda a, b: a + b) END AS statistic
  FROM tok t, pl
)
SELECT token, statistic, CAST(greatest(k - 1, 0) AS INTEGER) AS df,
       CASE WHEN k < 2 THEN NULL ELSE
         exp(-statistic / 2) * list_reduce(list_prepend(CAST(1.0 AS DOUBLE),
           list_transform(range(1, CAST((k - 1) // 2 AS BIGINT)),
                          lambda i: pow(statistic / 2, i) / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE))),
           lambda a, b: a + b) END AS p_value,
       freq_total
FROM stat"""


def phase_keyword_sentiment_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)},
pairs AS (SELECT month, unnest(tokens) AS keyword, sentiment FROM ks)
SELECT p.phase, c.keyword, count(*) AS sentences,
       CAST(sum(CAST(c.sentiment AS DECIMAL(28, 4))) AS DOUBLE) / count(c.sentiment) AS mean_sentiment
FROM pairs c JOIN phases p ON {_IN_PHASE}
GROUP BY p.phase, c.keyword"""


PHASE_KEYWORD_SENTIMENT_SQL = phase_keyword_sentiment_sql()
