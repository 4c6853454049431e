"""DuckDB statements of what the sentence and keyword-sentiment jobs return.

The scoring constants are written from the same Python values the Spark job
uses, as DOUBLE literals, so both engines do the same floating-point steps.
"""

from tidemark.functions import sentiment as rules
from tidemark.plans.mail_sql import CLEAN_CTE, EMAILS_CTE, KEPT_CTE, STOPSET_CTE, TOKENS_CTE, TRENDS_CTE


def _d(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


# Unicode white space as Java's (?U)\s sees it, plus U+001C..U+001F.
_UWS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
        r"\x{202F}\x{205F}\x{3000}\x1c-\x1f]")
_CUT = "chr(1) || chr(2) || chr(1)"
_PUNCT_EDGES = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"

SENTENCES_CTE = rf"""
mb AS (SELECT file, strftime(date_time, '%Y-%m') AS month, sender, recipient, body FROM emails),
sentences AS (
  SELECT file, month, sender, recipient, CAST(idx AS INTEGER) AS sentence_no, sentence FROM (
    SELECT file, month, sender, recipient, unnest(parts) AS sentence, unnest(range(len(parts))) AS idx
    FROM (
      SELECT *, list_filter(string_split(regexp_replace(body, '([.!?]){_UWS}+', '\1' || {_CUT}, 'g'),
                                         {_CUT}), lambda p: p <> '') AS parts
      FROM mb WHERE month IS NOT NULL AND regexp_matches(body, '[^{_UWS[1:-1]}]')
    )
  )
)"""


def score_ctes(source: str, prefix: str = "sc") -> str:
    """CTEs that score the ``sentence`` column of ``source``; the last one,
    ``{prefix}_out``, holds the source columns plus ``score``."""
    p = prefix
    caps_boost, boost, neg = _d(rules.CAPS_BOOST), rules.BOOST, _d(rules.NEGATION)
    boost_steps = []
    prev = f"{p}_v0"
    for k, decay in zip((1, 2, 3), rules.BOOST_DECAY):
        plus, minus = _d(boost * decay), _d(-boost * decay)
        kind = f"(CASE WHEN i - {k} >= 1 THEN md[i - {k}] ELSE 0 END)"
        delta = f"(CASE {kind} WHEN 1 THEN {plus} WHEN -1 THEN {minus} ELSE {_d(0.0)} END)"
        boost_steps.append(
            f"{p}_b{k} AS (SELECT * REPLACE (list_transform(v, lambda x, i: "
            f"CASE WHEN x < 0 THEN x - {delta} ELSE x + {delta} END) AS v) FROM {prev})")
        prev = f"{p}_b{k}"
    neg_factor = " * ".join(
        f"(CASE WHEN i - {k} >= 1 AND md[i - {k}] = 2 THEN {neg} ELSE {_d(1.0)} END)" for k in (1, 2, 3))
    weight = (f"(CASE WHEN but0 < 0 THEN {_d(1.0)} WHEN i - 1 < but0 THEN {_d(rules.BUT_BEFORE)} "
              f"WHEN i - 1 > but0 THEN {_d(rules.BUT_AFTER)} ELSE {_d(1.0)} END)")
    amp = (f"(least(length(sentence) - length(replace(sentence, '!', '')), {rules.MAX_EXCLAIMS}) "
           f"* {_d(rules.EXCLAIM)} + CASE WHEN qm > 3 THEN {_d(rules.MANY_QUESTIONS)} "
           f"WHEN qm > 1 THEN qm * {_d(rules.QUESTION)} ELSE {_d(0.0)} END)")
    return f"""
{p}_lexw AS (SELECT list(lower(word)) AS w, list(valence) AS vals FROM valence_words
             WHERE kind = 'word' AND valence IS NOT NULL),
{p}_lexm AS (SELECT coalesce(list(lower(word)) FILTER (WHERE kind = 'booster'), []) AS b,
                    coalesce(list(lower(word)) FILTER (WHERE kind = 'dampener'), []) AS d,
                    coalesce(list(lower(word)) FILTER (WHERE kind = 'negator'), []) AS n
             FROM valence_words),
{p}_t AS (
  SELECT *, list_filter(list_transform(regexp_split_to_array(coalesce(sentence, ''), '{_UWS}+'),
              lambda t: regexp_replace(t, '{_PUNCT_EDGES}', '', 'g')), lambda t: length(t) >= 2) AS tok
  FROM {source}
),
{p}_l AS (
  SELECT *, list_transform(tok, lambda t: lower(t)) AS low,
         list_transform(tok, lambda t: t = upper(t) AND t <> lower(t)) AS caps FROM {p}_t
),
{p}_v0 AS (
  SELECT l.*,
         list_transform(l.low, lambda t: CASE WHEN list_contains(m.b, t) THEN 1
             WHEN list_contains(m.d, t) THEN -1 WHEN list_contains(m.n, t) THEN 2 ELSE 0 END) AS md,
         coalesce(list_bool_or(list_transform(l.caps, lambda c: NOT c)), false) AS mixed,
         coalesce(list_position(l.low, 'but'), 0) - 1 AS but0,
         list_transform(list_transform(l.low, lambda t: w.vals[list_position(w.w, t)]),
             lambda x, i: CASE WHEN l.caps[i] AND coalesce(list_bool_or(list_transform(l.caps, lambda c: NOT c)), false)
                               THEN (CASE WHEN x < 0 THEN x - {caps_boost} ELSE x + {caps_boost} END)
                               ELSE x END) AS v
  FROM {p}_l l, {p}_lexw w, {p}_lexm m
),
{",".join(boost_steps)},
{p}_f AS (
  SELECT * REPLACE (list_transform(v, lambda x, i: x * {neg_factor} * {weight}) AS v),
         length(sentence) - length(replace(sentence, '?', '')) AS qm
  FROM {prev}
),
{p}_s AS (
  SELECT *, len(list_filter(v, lambda x: x IS NOT NULL)) > 0 AS hit,
         list_reduce(list_prepend({_d(0.0)}, list_transform(v, lambda x: coalesce(x, {_d(0.0)}))),
                     lambda a, b: a + b) AS s
  FROM {p}_f
),
{p}_out AS (
  SELECT * EXCLUDE (tok, low, caps, md, mixed, but0, v, qm, hit, s, total),
         CASE WHEN hit THEN round(total / sqrt(total * total + {_d(rules.ALPHA)}), 4) ELSE {_d(0.0)} END AS score
  FROM (SELECT *, CASE WHEN s > 0 THEN s + {amp} WHEN s < 0 THEN s - {amp} ELSE s END AS total FROM {p}_s)
)"""


_CHAIN = f"{EMAILS_CTE}, {STOPSET_CTE}, {CLEAN_CTE}, {KEPT_CTE}, {TOKENS_CTE}, {TRENDS_CTE}"

EMAIL_SENTENCES_SQL = f"""WITH {EMAILS_CTE}, {SENTENCES_CTE}
SELECT file, month, sender, recipient, sentence_no, sentence FROM sentences"""

SENTENCE_SCORES_SQL = f"""WITH {EMAILS_CTE}, {SENTENCES_CTE},
base AS (SELECT file, sentence_no, sentence FROM sentences), {score_ctes('base')}
SELECT file, sentence_no, sentence, score FROM sc_out"""


def keyword_sentences_ctes(min_acceleration: int = 10000, whole_word: bool = False) -> str:
    """CTEs ending in ``ks``: the keyword sentences for one threshold."""
    if whole_word:
        test = ("regexp_matches(lower(s.sentence), '(^|[^\\pL\\p{Nd}_])' || lower(t) || "
                "'([^\\pL\\p{Nd}_]|$)')")
    else:
        test = "contains(lower(s.sentence), lower(t))"
    return f"""{_CHAIN}, {SENTENCES_CTE},
kw AS (
  SELECT month, list(token ORDER BY rank) AS tokens FROM trends
  WHERE acceleration > {int(min_acceleration)} AND token NOT IN ('the', 'one', 'to', 'from')
  GROUP BY month
),
matched AS (
  SELECT * FROM (
    SELECT s.file, s.month, s.sender, s.recipient, s.sentence_no, s.sentence,
           list_filter(k.tokens, lambda t: {test}) AS tokens
    FROM sentences s JOIN kw k ON s.month = k.month
  ) WHERE len(tokens) > 0
), {score_ctes('matched', 'ksc')},
ks AS (
  SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, month, tokens,
         CAST(len(tokens) AS INTEGER) AS token_count, sentence, sender, recipient,
         score AS sentiment, file, sentence_no
  FROM ksc_out
)"""


_KS_COLS = "year, month, tokens, token_count, sentence, sender, recipient, sentiment, file, sentence_no"
_REPORT_COLS = "month, tokens, token_count, sentence, sender, recipient, sentiment"
_MEAN = "CAST(sum(CAST(sentiment AS DECIMAL(28, 4))) AS DOUBLE) / count(sentiment)"


def keyword_sentiment_sql(min_acceleration: int = 10000, whole_word: bool = False) -> str:
    return f"WITH {keyword_sentences_ctes(min_acceleration, whole_word)} SELECT {_KS_COLS} FROM ks"


def keyword_sentence_pairs_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)}
SELECT month, unnest(tokens) AS keyword, file, sentence_no, sentence, sentiment FROM ks"""


def negative_report_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)}
SELECT DISTINCT {_REPORT_COLS} FROM ks WHERE year = 2001 AND token_count >= 2 AND sentiment <= -0.7"""


def report_sample_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)},
report AS (SELECT DISTINCT {_REPORT_COLS} FROM ks
           WHERE year = 2001 AND token_count >= 2 AND sentiment <= -0.7)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sentiment, month, sentence, sender, recipient, token_count,
              array_to_string(tokens, ',')) AS INTEGER) AS rank, {_REPORT_COLS} FROM report
) WHERE rank <= 5"""


def top_negative_per_month_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)}
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY sentiment, file, sentence_no) AS INTEGER)
         AS rank, file, sentence_no, sentence, tokens, sentiment FROM ks
) WHERE rank <= 10"""


def monthly_keyword_sentiment_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)},
pairs AS (SELECT month, unnest(tokens) AS keyword, sentiment FROM ks)
SELECT month, keyword, count(*) AS sentences, {_MEAN} AS mean_sentiment,
       count(*) FILTER (WHERE sentiment <= -0.7) AS negative
FROM pairs GROUP BY month, keyword"""


def trend_sources_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)},
per_sender AS (
  SELECT sender, count(*) FILTER (WHERE token_count >= 2 AND sentiment <= -0.7) AS flagged,
         count(*) AS sentences, {_MEAN} AS mean_sentiment
  FROM ks GROUP BY sender
)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, mean_sentiment, sender) AS INTEGER) AS rank,
       sender, flagged, sentences, mean_sentiment
FROM per_sender WHERE flagged > 0"""


KEYWORD_SENTIMENT_SQL = keyword_sentiment_sql()
WHOLE_WORD_KEYWORD_SENTIMENT_SQL = keyword_sentiment_sql(whole_word=True)
KEYWORD_SENTENCE_PAIRS_SQL = keyword_sentence_pairs_sql()
NEGATIVE_REPORT_SQL = negative_report_sql()
REPORT_SAMPLE_SQL = report_sample_sql()
TOP_NEGATIVE_PER_MONTH_SQL = top_negative_per_month_sql()
MONTHLY_KEYWORD_SENTIMENT_SQL = monthly_keyword_sentiment_sql()
TREND_SOURCES_SQL = trend_sources_sql()

MONTHLY_SENTIMENT_SQL = f"""WITH {EMAILS_CTE}, {SENTENCES_CTE},
base AS (SELECT file, month, sentence_no, sentence FROM sentences), {score_ctes('base')}
SELECT month, count(*) AS sentences, count(*) FILTER (WHERE score <> 0) AS scored,
       CAST(sum(CAST(score AS DECIMAL(28, 4))) AS DOUBLE) / count(score) AS mean_score,
       count(*) FILTER (WHERE score <= -0.7) AS negative
FROM sc_out GROUP BY month"""


def sender_keyword_sentiment_sql(min_acceleration: int = 10000) -> str:
    return f"""WITH {keyword_sentences_ctes(min_acceleration)},
pairs AS (SELECT sender, month, unnest(tokens) AS keyword, sentiment FROM ks)
SELECT sender, keyword, count(*) AS sentences, count(DISTINCT month) AS months, {_MEAN} AS mean_sentiment,
       count(*) FILTER (WHERE sentiment <= -0.7) AS negative
FROM pairs GROUP BY sender, keyword"""


SENDER_KEYWORD_SENTIMENT_SQL = sender_keyword_sentiment_sql()
