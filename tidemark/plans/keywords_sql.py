"""DuckDB statements of what the jobs behind the trending keywords return."""

from tidemark.plans.network_sql import EDGES_CTE, STRICT_CTE
from tidemark.plans.trends_sql import _CHAIN, month_keywords_sql

_HELD = r"""
held AS (
  SELECT file, strftime(date, '%Y-%m') AS month,
         list_distinct(regexp_extract_all(lower(coalesce(cleaned_body, '')), '([a-z0-9_]+)', 1)) AS tokens
  FROM kept
)"""


def keyword_spread_sql(min_acceleration: int = 20) -> str:
    """Each source is looked up among all emails received before the first use."""
    return f"""WITH {_CHAIN}, {_HELD}, {STRICT_CTE}, {EDGES_CTE},
wanted AS (SELECT DISTINCT unnest(tokens) AS keyword FROM ({month_keywords_sql(min_acceleration)})),
uses AS (
  SELECT w.keyword, p.file, p.src, p.dsts, s.date_time
  FROM (SELECT file, unnest(tokens) AS keyword FROM held) h JOIN wanted w USING (keyword)
  JOIN per_file p USING (file) JOIN strict_parsed s USING (file)
  WHERE p.src IS NOT NULL AND s.date_time IS NOT NULL
),
users AS (SELECT keyword, src AS address, count(*) AS emails, min(date_time) AS first_used FROM uses GROUP BY ALL),
heard AS (
  SELECT u.keyword, u.address, r.src, r.date_time,
         row_number() OVER (PARTITION BY u.keyword, u.address ORDER BY r.date_time, r.src) AS nth
  FROM users u JOIN (SELECT keyword, src, date_time, unnest(dsts) AS dst FROM uses) r
    ON r.keyword = u.keyword AND r.dst = u.address AND r.src <> u.address AND r.date_time < u.first_used
)
SELECT u.keyword, u.address, u.emails, u.first_used, h.src AS source, h.date_time AS received_at
FROM users u LEFT JOIN heard h ON h.keyword = u.keyword AND h.address = u.address AND h.nth = 1"""


KEYWORD_SPREAD_SQL = keyword_spread_sql()


def _part(seen: str, row: str, column: str, total: str) -> str:
    return f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) / (CAST({row} AS DOUBLE) * ({column}) / ({total}))) ELSE 0 END"


def keyword_companions_sql(min_acceleration: int = 20, top_n: int = 20) -> str:
    n, k, t, both = "emails", "keyword_emails", "token_emails", '"both"'
    score = " + ".join((_part(both, k, t, n), _part(f"{k} - {both}", k, f"{n} - {t}", n), _part(f"{t} - {both}", f"{n} - {k}", t, n),
                        _part(f"{n} - {k} - {t} + {both}", f"{n} - {k}", f"{n} - {t}", n)))
    return f"""WITH {_CHAIN}, {_HELD},
wanted AS (SELECT month, unnest(tokens) AS keyword FROM ({month_keywords_sql(min_acceleration)})),
words AS (SELECT file, month, unnest(tokens) AS token FROM held),
totals AS (SELECT month, count(*) AS emails FROM held GROUP BY month),
singles AS (SELECT month, token, count(*) AS n FROM words GROUP BY ALL),
pairs AS (
  SELECT w.month, w.keyword, b.token, count(*) AS "both"
  FROM wanted w JOIN words a ON a.month = w.month AND a.token = w.keyword
  JOIN words b ON b.file = a.file AND b.token <> a.token GROUP BY ALL
),
counted AS (
  SELECT p.*, k.n AS keyword_emails, t.n AS token_emails, m.emails
  FROM pairs p JOIN totals m USING (month) JOIN singles k ON k.month = p.month AND k.token = p.keyword
  JOIN singles t ON t.month = p.month AND t.token = p.token
  WHERE "both" * m.emails > k.n * t.n
),
scored AS (SELECT *, 2 * ({score}) AS score FROM counted)
SELECT * FROM (
  SELECT month, keyword, CAST(row_number() OVER (PARTITION BY month, keyword ORDER BY round(score, 9) DESC, token) AS INTEGER) AS rank,
         token, "both", keyword_emails, token_emails, emails, score FROM scored
) WHERE rank <= {top_n}"""


KEYWORD_COMPANIONS_SQL = keyword_companions_sql()

EARLY_WARNINGS_SQL = f"""WITH {_CHAIN},
months AS (SELECT month, sum(freq) AS n FROM counts GROUP BY month),
judged AS (
  SELECT c.month, c.token, c.freq AS a, coalesce((SELECT sum(e.freq) FROM counts e WHERE e.token = c.token AND e.month < c.month), 0) AS b,
         m.n AS c, (SELECT sum(e.n) FROM months e WHERE e.month < c.month) AS d
  FROM counts c JOIN months m USING (month)
),
scored AS (SELECT *, 2 * ({_part('a', 'c', 'a + b', 'c + d')} + {_part('b', 'd', 'a + b', 'c + d')}) AS score
           FROM judged WHERE d IS NOT NULL AND a * d > b * c),
event AS (SELECT min(try_strptime(first_month || '-01', '%Y-%m-%d')) AS first
          FROM phases WHERE phase = 'during' AND regexp_full_match(first_month, '[0-9]{{4}}-[0-9]{{2}}'))
SELECT month, rank, token, CAST(a AS BIGINT) AS freq, CAST(b AS BIGINT) AS earlier_freq, score,
       CAST(date_diff('month', CAST(month || '-01' AS DATE), first) AS INTEGER) AS lead_months
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, token) AS INTEGER) AS rank FROM scored), event
WHERE rank <= 100"""

# Exact numbers of senders, which the job estimates.
TOKEN_REACH_SQL = f"""WITH {_CHAIN}, {_HELD}, {STRICT_CTE}, {EDGES_CTE}
SELECT h.phase, h.token, CAST(count(DISTINCT p.src) AS DOUBLE) AS senders
FROM (SELECT phase, file, unnest(tokens) AS token FROM held JOIN phases
      ON (first_month IS NULL OR first_month <= month) AND (last_month IS NULL OR month <= last_month)) h
JOIN per_file p USING (file) WHERE p.src IS NOT NULL GROUP BY ALL"""
