"""DuckDB statements of what the mail and cleaning jobs return.

Each constant is one query over the input tables registered as views under
their own names; the test suite runs it beside the Spark job and compares
the rows.  The pieces below are shared so that every statement spells out
the same rules.

Regex notes: DuckDB uses RE2, where ``\\s`` lacks the vertical tab and ``.``
stops only at LF, so the Java classes are written out explicitly.
"""

# ASCII white space as Java's \s sees it.
_WS = r"[\t\n\x0B\f\r ]"
# Characters Java's '.' matches: anything but its line terminators.
_LINE = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_DATE = r"(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})"


def _loose_header(name: str, m: str = "m") -> str:
    return f"regexp_extract({m}, '{name}:{_WS}*({_LINE}*)', 1)"


def _parse_date(date_raw: str) -> str:
    return (f"(try_strptime(regexp_extract({date_raw}, '{_DATE}', 1), "
            f"'%d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC')")


def _cap(part: str) -> str:
    return (f"regexp_replace(upper(substr({part}, 1, 1)) || lower(substr({part}, 2)), "
            f"'^<+|<+$', '', 'g')")


def display_name_sql(col: str) -> str:
    local = f"regexp_extract(coalesce({col}, ''), '^([^@]+)@', 1)"
    parts = f"string_split({local}, '.')"
    p = [_cap(f"{parts}[{i}]") for i in (1, 2, 3)]
    return (f"CASE WHEN {local} = '' THEN '' "
            f"WHEN len({parts}) = 2 THEN {p[1]} || ', ' || {p[0]} "
            f"WHEN len({parts}) = 3 THEN {p[2]} || ', ' || {p[0]} || ', ' || {p[1]} "
            f"ELSE {local} END")


_BODY = ("CASE WHEN strpos(m, chr(10) || chr(10)) > 0 "
         "THEN substr(m, strpos(m, chr(10) || chr(10)) + 2) ELSE '' END")

PARSED_CTE = f"""
parsed_all AS (
  SELECT file,
         {_loose_header('From')} AS sender_email,
         {_loose_header('To')} AS recipient_email,
         {_loose_header('Date')} AS date_raw,
         {_loose_header('Subject')} AS subject,
         {_BODY} AS body
  FROM (SELECT file, replace(message, '\\n', chr(10)) AS m FROM mail_raw WHERE message IS NOT NULL)
)"""

EMAILS_CTE = f"""
dedup AS (
  SELECT file, min(message) AS message FROM mail_raw WHERE message IS NOT NULL GROUP BY file
),
parsed AS (
  SELECT file,
         {_loose_header('From')} AS sender_email,
         {_loose_header('To')} AS recipient_email,
         {_loose_header('Date')} AS date_raw,
         {_loose_header('Subject')} AS subject,
         {_BODY} AS body
  FROM (SELECT file, replace(message, '\\n', chr(10)) AS m FROM dedup)
),
emails AS (
  SELECT file,
         {display_name_sql('sender_email')} AS sender,
         {display_name_sql('recipient_email')} AS recipient,
         {_parse_date('date_raw')} AS date_time,
         subject, body
  FROM parsed
)"""

_NORMALIZE = r"lower(regexp_replace(coalesce(body, ''), '[^a-zA-Z\t\n\x0B\f\r ]', '', 'g'))"
_TRIM = r"regexp_replace(replace(p, chr(10), ' '), '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')"

STOPSET_CTE = """
stopset AS (
  SELECT DISTINCT word FROM (
    SELECT word FROM stop_words UNION ALL SELECT lower(name) AS word FROM given_names
  ) WHERE word IS NOT NULL
),
stoplist AS (SELECT list(word) AS words FROM stopset)"""

CLEAN_CTE = f"""
clean AS (
  SELECT e.file, CAST(e.date_time AS DATE) AS date, CAST(year(e.date_time) AS INTEGER) AS year,
         e.sender, e.recipient,
         array_to_string(list_filter(list_transform(
             list_filter(string_split({_NORMALIZE}, ' '), lambda p: NOT list_contains(s.words, p)),
             lambda p: {_TRIM}), lambda p: length(p) >= 3), ' ') AS cleaned_body
  FROM emails e, stoplist s
)"""

CLEAN_WS_CTE = rf"""
clean AS (
  SELECT e.file, CAST(e.date_time AS DATE) AS date, CAST(year(e.date_time) AS INTEGER) AS year,
         e.sender, e.recipient,
         array_to_string(list_filter(string_split_regex({_NORMALIZE}, '[\t\n\x0B\f\r ]+'),
             lambda p: length(p) >= 3 AND NOT list_contains(s.words, p)), ' ') AS cleaned_body
  FROM emails e, stoplist s
)"""

KEPT_CTE = """
kept AS (
  SELECT file, date, year, cleaned_body FROM clean WHERE year BETWEEN 1999 AND 2001
)"""

TOKENS_CTE = """
tokens AS (
  SELECT strftime(date, '%Y-%m') AS month, token
  FROM (SELECT date, unnest(regexp_extract_all(lower(cleaned_body), '([a-z0-9_]+)', 1)) AS token
        FROM kept WHERE cleaned_body IS NOT NULL)
  WHERE token <> ''
),
counts AS (SELECT month, token, count(*) AS freq FROM tokens GROUP BY month, token)"""

TRENDS_CTE = """
acc AS (
  SELECT month, token, freq,
         lag(freq) OVER (PARTITION BY substr(month, 1, 4), token ORDER BY month) AS prev_freq
  FROM counts
),
trends AS (
  SELECT * FROM (
    SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year,
           CAST(row_number() OVER (PARTITION BY substr(month, 1, 4)
                ORDER BY freq - prev_freq DESC NULLS LAST, month, token) AS INTEGER) AS rank,
           month, token, freq, prev_freq, freq - prev_freq AS acceleration
    FROM acc
  ) WHERE rank <= 100
)"""

EXTRACT_EMAILS_SQL = f"WITH {EMAILS_CTE} SELECT file, sender, recipient, date_time, subject, body FROM emails"

PARSE_MAIL_HEADERS_SQL = f"""WITH {PARSED_CTE}
SELECT file, sender_email, recipient_email, date_raw, subject, body, {_parse_date('date_raw')} AS date_time
FROM parsed_all"""

DEDUPE_RAW_MAIL_SQL = ("SELECT file, min(message) AS message FROM mail_raw "
                       "WHERE message IS NOT NULL GROUP BY file")

DUPLICATE_MESSAGES_SQL = f"""WITH d AS ({DEDUPE_RAW_MAIL_SQL})
SELECT min(file) AS first_file, count(*) AS n_files, list_sort(list(file)) AS files
FROM d GROUP BY message HAVING count(*) > 1"""

DISPLAY_NAMES_SQL = f"""WITH {PARSED_CTE},
addr AS (SELECT sender_email AS address FROM parsed_all UNION SELECT recipient_email FROM parsed_all)
SELECT address, {display_name_sql('address')} AS name FROM addr WHERE address IS NOT NULL"""

MONTH_BODIES_SQL = f"""WITH {EMAILS_CTE}
SELECT file, strftime(date_time, '%Y-%m') AS month, sender, recipient, body FROM emails"""

MAIL_CALENDAR_KEYS_SQL = f"""WITH {EMAILS_CTE}
SELECT file, date_time, CAST(date_time AS DATE) AS date, CAST(year(date_time) AS INTEGER) AS year,
       strftime(date_time, '%Y-%m') AS month FROM emails"""

MONTHLY_MAIL_VOLUME_SQL = f"""WITH {EMAILS_CTE}
SELECT strftime(date_time, '%Y-%m') AS month, count(*) AS emails,
       count(DISTINCT CASE WHEN sender <> '' THEN sender END) AS senders
FROM emails GROUP BY 1"""

SENDER_MONTHLY_ACTIVITY_SQL = f"""WITH {EMAILS_CTE}
SELECT sender, strftime(date_time, '%Y-%m') AS month, count(*) AS emails,
       count(DISTINCT recipient) AS recipients
FROM emails WHERE date_time IS NOT NULL GROUP BY 1, 2"""

MAIL_QUARANTINE_SQL = f"""WITH ranked AS (
  SELECT file, message, row_number() OVER (PARTITION BY file ORDER BY message ASC NULLS LAST) AS copy
  FROM mail_raw
),
kept AS (
  SELECT file, message,
         {_parse_date(_loose_header('Date', "replace(message, '\\n', chr(10))"))} AS date_time
  FROM ranked WHERE message IS NOT NULL AND copy = 1
)
SELECT file, CASE WHEN message IS NULL THEN 'null_message' ELSE 'duplicate_file' END AS reason, message
FROM ranked WHERE message IS NULL OR copy > 1
UNION ALL
SELECT file, CASE WHEN date_time IS NULL THEN 'no_date' ELSE 'out_of_range' END, message
FROM kept WHERE date_time IS NULL OR year(date_time) NOT BETWEEN 1999 AND 2001"""

STOPWORD_SET_SQL = f"WITH {STOPSET_CTE} SELECT word FROM stopset"

NORMALIZED_BODIES_SQL = f"WITH {EMAILS_CTE} SELECT file, {_NORMALIZE} AS normalized FROM emails"

CLEAN_BODIES_SQL = f"""WITH {EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}
SELECT file, date, year, sender, recipient, cleaned_body FROM clean"""

CLEAN_BODIES_WHITESPACE_SPLIT_SQL = f"""WITH {EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_WS_CTE}
SELECT file, date, year, sender, recipient, cleaned_body FROM clean"""

CLEAN_BY_YEAR_SQL = f"""WITH {EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}, {KEPT_CTE}
SELECT file, date, year, cleaned_body FROM kept"""

DISTINCT_YEARS_SQL = f"""WITH {EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}
SELECT year, coalesce(year BETWEEN 1999 AND 2001, false) AS in_range, count(*) AS emails
FROM clean GROUP BY year"""

READ_RAW_MAIL_CSV_SQL = "SELECT file, message FROM mail_raw"
