"""DuckDB statements of what the network and phase jobs return."""

from tidemark.plans.mail_sql import _parse_date
from tidemark.plans.sentiment_sql import keyword_sentences_ctes

_WS = r"[\t\n\x0B\f\r ]"


def _strict_header(name: str) -> str:
    raw = rf"regexp_extract(block, '(?m)^{name}:([^\n]*(?:\n[ \t][^\n]*)*)', 1)"
    trimmed = f"regexp_replace(s, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"array_to_string(list_transform(string_split({raw}, chr(10)), lambda s: {trimmed}), ' ')"


def _addresses(col: str) -> str:
    return (f"""list_transform(list_filter(regexp_extract_all(coalesce({col}, ''), '([^ \\t\\n\\x0B\\f\\r<>",;]+)', 1),"""
            f" lambda r: contains(r, '@')), lambda r: lower(r))")


STRICT_CTE = f"""
s_dedup AS (
  SELECT file, min(message) AS message FROM mail_raw WHERE message IS NOT NULL GROUP BY file
),
s_msg AS (
  SELECT file, chr(10) || replace(replace(message, '\\n', chr(10)), chr(13) || chr(10), chr(10)) AS m2
  FROM s_dedup
),
s_split AS (
  SELECT file,
         CASE WHEN strpos(m2, chr(10) || chr(10)) > 0
              THEN substr(m2, 2, greatest(strpos(m2, chr(10) || chr(10)) - 2, 0))
              ELSE substr(m2, 2) END AS block,
         CASE WHEN strpos(m2, chr(10) || chr(10)) > 0
              THEN substr(m2, strpos(m2, chr(10) || chr(10)) + 2) ELSE '' END AS body
  FROM s_msg
),
strict AS (
  SELECT file, {_strict_header('From')} AS sender_email, {_strict_header('To')} AS recipient_email,
         {_strict_header('Date')} AS date_raw, {_strict_header('Subject')} AS subject, body
  FROM s_split
),
strict_parsed AS (SELECT *, {_parse_date('date_raw')} AS date_time FROM strict)"""

EDGES_CTE = f"""
per_file AS (
  SELECT file, {_addresses('sender_email')}[1] AS src, list_distinct({_addresses('recipient_email')}) AS dsts,
         strftime(date_time, '%Y-%m') AS month
  FROM strict_parsed
),
edges AS (
  SELECT src, dst, count(*) AS emails, min(month) AS first_month, max(month) AS last_month
  FROM (SELECT src, unnest(dsts) AS dst, month FROM per_file WHERE src IS NOT NULL)
  GROUP BY src, dst
)"""

STRICT_HEADER_PARSE_SQL = f"""WITH {STRICT_CTE}
SELECT file, sender_email, recipient_email, date_raw, subject, body, date_time FROM strict_parsed"""

SENDER_EDGES_SQL = f"WITH {STRICT_CTE}, {EDGES_CTE} SELECT src, dst, emails, first_month, last_month FROM edges"

SENDER_DEGREES_SQL = f"""WITH {STRICT_CTE}, {EDGES_CTE},
sides AS (
  SELECT src AS address, 1 AS o, 0 AS i, emails AS s, 0 AS r FROM edges
  UNION ALL SELECT dst, 0, 1, 0, emails FROM edges
)
SELECT address, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree,
       CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received
FROM sides GROUP BY address"""


def flagged_sender_neighbours_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)}, {STRICT_CTE}, {EDGES_CTE},
flagged AS (
  SELECT DISTINCT p.src AS address FROM per_file p
  WHERE p.src IS NOT NULL AND p.file IN (
    SELECT file FROM ks WHERE token_count >= 2 AND sentiment <= -0.7)
)
SELECT e.src AS flagged, e.dst AS neighbour, 'out' AS direction, e.emails FROM edges e
WHERE e.src IN (SELECT address FROM flagged)
UNION ALL
SELECT e.dst, e.src, 'in', e.emails FROM edges e WHERE e.dst IN (SELECT address FROM flagged)"""


FLAGGED_SENDER_NEIGHBOURS_SQL = flagged_sender_neighbours_sql()

REPLY_TIMES_SQL = f"""WITH {STRICT_CTE.replace('FROM mail_raw', 'FROM thread_mail')}, {EDGES_CTE},
trimmed AS (
  SELECT file, trim(regexp_replace(lower(subject), '{_WS}+', ' ', 'g')) AS whole FROM strict_parsed
),
sent AS (
  SELECT file, src, dsts, date_time, regexp_replace(whole, '^(re: ?)+', '') AS bare, whole LIKE 're:%' AS reply
  FROM per_file JOIN strict_parsed USING (file) JOIN trimmed USING (file)
  WHERE src IS NOT NULL AND date_time IS NOT NULL
)
SELECT file, address, answered_file, answered_address, seconds FROM (
  SELECT r.file, r.src AS address, m.file AS answered_file, m.src AS answered_address,
         CAST(epoch(r.date_time) - epoch(m.date_time) AS BIGINT) AS seconds,
         row_number() OVER (PARTITION BY r.file ORDER BY m.date_time DESC, m.file) AS nth
  FROM sent r JOIN sent m ON r.bare = m.bare AND list_contains(r.dsts, m.src) AND list_contains(m.dsts, r.src)
  WHERE r.reply AND m.date_time < r.date_time AND epoch(r.date_time) - epoch(m.date_time) <= 30 * 86400
) WHERE nth = 1"""

SENDER_BURSTS_SQL = f"""WITH {STRICT_CTE.replace('FROM mail_raw', 'FROM thread_mail')}, {EDGES_CTE},
sent AS (SELECT DISTINCT src, date_time, subject FROM per_file JOIN strict_parsed USING (file)
         WHERE src IS NOT NULL AND date_time IS NOT NULL),
gaps AS (SELECT *, epoch(date_time) - epoch(lag(date_time) OVER w) >= 3600 AS far FROM sent
         WINDOW w AS (PARTITION BY src ORDER BY date_time, subject)),
runs AS (SELECT *, sum(CASE WHEN far THEN 1 ELSE 0 END) OVER (PARTITION BY src ORDER BY date_time, subject) AS run FROM gaps)
SELECT src AS address, min(date_time) AS first_sent, max(date_time) AS last_sent, count(*) AS emails
FROM runs GROUP BY src, run HAVING count(*) >= 3"""


TREND_SOURCE_NETWORK_SQL = f"""WITH RECURSIVE {keyword_sentences_ctes(10000)}, {STRICT_CTE}, {EDGES_CTE},
hits AS (SELECT p.src, p.file, k.tokens FROM ks k JOIN per_file p USING (file)
         WHERE p.src IS NOT NULL AND k.token_count >= 2 AND k.sentiment <= -0.7),
sources AS (
  SELECT h.src AS address, count(*) AS flagged, list_sort(list_distinct(flatten(list(h.tokens)))) AS keywords,
         min(s.date_time) AS first_flagged
  FROM hits h JOIN strict_parsed s USING (file) GROUP BY h.src
),
ties AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
linked AS (
  SELECT address, address AS other FROM sources
  UNION SELECT l.address, t.b FROM linked l JOIN ties t ON t.a = l.other JOIN sources s ON s.address = t.b
)
SELECT address, flagged, keywords, first_flagged, (SELECT count(*) FROM ties WHERE a = address) AS contacts,
       (SELECT min(other) FROM linked l WHERE l.address = s.address) AS circle
FROM sources s""".replace("FROM mail_raw", "FROM thread_mail")
