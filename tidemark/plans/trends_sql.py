"""DuckDB statements of what the token-count and trend jobs return."""

from tidemark.plans.mail_sql import CLEAN_CTE, EMAILS_CTE, KEPT_CTE, STOPSET_CTE, TOKENS_CTE, TRENDS_CTE

_CHAIN = f"{EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}, {KEPT_CTE}, {TOKENS_CTE}"

MONTHLY_TOKENS_SQL = f"WITH {_CHAIN} SELECT month, token FROM tokens"

MONTHLY_TOKEN_COUNTS_SQL = f"WITH {_CHAIN} SELECT month, token, freq FROM counts"

KEYWORD_TRENDS_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}
SELECT year, rank, month, token, freq, prev_freq, acceleration FROM trends"""

TOKEN_ACCELERATION_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}
SELECT month, token, freq, prev_freq, freq - prev_freq AS acceleration FROM acc"""

TOKEN_ACCELERATION_FILLED_SQL = f"""WITH {_CHAIN},
prior AS (
  SELECT c.month, c.token, c.freq,
         strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
  FROM counts c
),
filled AS (
  SELECT p.month, p.token, p.freq,
         CASE WHEN substr(p.month, 6, 2) = '01' THEN NULL ELSE coalesce(c.freq, 0) END AS prev_freq
  FROM prior p LEFT JOIN counts c ON c.token = p.token AND c.month = p.prev_month
)
SELECT month, token, freq, prev_freq, freq - prev_freq AS acceleration FROM filled"""

CROSS_YEAR_TRENDS_SQL = f"""WITH {_CHAIN},
acc_all AS (
  SELECT month, token, freq, lag(freq) OVER (PARTITION BY token ORDER BY month) AS prev_freq FROM counts
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY freq - prev_freq DESC NULLS LAST, month, token) AS INTEGER) AS rank,
         month, token, freq, prev_freq, freq - prev_freq AS acceleration
  FROM acc_all
) WHERE rank <= 100"""


def month_keywords_sql(min_acceleration: int = 10000) -> str:
    """Month keywords for one threshold (the default list of excluded words)."""
    return f"""WITH {_CHAIN}, {TRENDS_CTE}
SELECT month, list(token ORDER BY rank) AS tokens FROM trends
WHERE acceleration > {int(min_acceleration)} AND token NOT IN ('the', 'one', 'to', 'from')
GROUP BY month"""


MONTH_KEYWORDS_SQL = month_keywords_sql(10000)
MONTH_KEYWORDS_20_SQL = month_keywords_sql(20)

_TOP20 = """
top20 AS (
  SELECT * FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY freq DESC, month, token) AS INTEGER) AS rank,
           month, token, freq, prev_freq FROM trends
  ) WHERE rank <= 20
)"""

TOP_BY_FREQUENCY_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}, {_TOP20}
SELECT year, rank, month, token, freq FROM top20"""

CURRENT_VS_PREVIOUS_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}, {_TOP20}
SELECT year, rank, token, month, freq, prev_freq FROM top20"""

MONTHLY_KEYWORD_TOTALS_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}
SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, month, sum(freq) AS total_freq, count(*) AS rows
FROM trends GROUP BY month"""

TOP_TOKEN_SERIES_SQL = f"""WITH {_CHAIN}, {TRENDS_CTE}, {_TOP20}
SELECT t.year, t.token, t.month, t.freq FROM trends t
WHERE EXISTS (SELECT 1 FROM top20 p WHERE p.year = t.year AND p.token = t.token)"""
