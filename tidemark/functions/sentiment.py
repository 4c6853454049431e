"""Lexicon sentiment score of a sentence, as native Spark expressions.

The scoring follows the rule-based approach of Hutto and Gilbert (VADER,
ICWSM 2014), reduced to fixed rules:

1. Tokens: split on white space, strip leading and trailing ASCII
   punctuation, drop tokens shorter than two characters.
2. A token's valence is that of its lower-cased form in the lexicon (kind
   ``word``), else 0; tokens with 0 stay 0.
3. An all-capitals token in a sentence that also has a token that is not
   all capitals gains ``CAPS_BOOST`` in magnitude.
4. A booster (dampener) one, two or three tokens back adds (subtracts)
   ``BOOST`` in magnitude, scaled by 1, 0.95 and 0.9.
5. The valence is multiplied by ``NEGATION`` for each negator among the
   previous three tokens.
6. With ``but`` present, valences before its first occurrence count 0.5 and
   those after it 1.5.
7. ``s`` is the sum.  If ``s`` is not zero, each ``!`` (at most four) adds
   ``EXCLAIM`` in magnitude; two or three ``?`` add ``QUESTION`` each, more
   add ``MANY_QUESTIONS``.
8. The score is ``s / sqrt(s*s + ALPHA)`` rounded to four places, or 0.0
   when no token is in the lexicon.

The lexicon arrives as a small table; it is embedded in the plan as hashed
literal sets, so scoring is a projection: no explode, no join, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import UNICODE_SPACE

# Rule constants of the scoring (values of the published rule set).
CAPS_BOOST = 0.733
BOOST = 0.293
BOOST_DECAY = (1.0, 0.95, 0.9)
NEGATION = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAIM = 0.292
MAX_EXCLAIMS = 4
QUESTION = 0.18
MANY_QUESTIONS = 0.96
ALPHA = 15.0

_PUNCT_EDGES = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"


@dataclass(frozen=True)
class Lexicon:
    """Valences of words and the modifier words, as plain Python values."""

    valence: dict[str, float]
    boosters: frozenset[str] = field(default_factory=frozenset)
    dampeners: frozenset[str] = field(default_factory=frozenset)
    negators: frozenset[str] = field(default_factory=frozenset)

    @staticmethod
    def from_table(df: DataFrame) -> "Lexicon":
        """Gather a ``(word, valence, kind)`` table, a fixed vocabulary."""
        rows = df.select("word", "valence", "kind").collect()
        valence, kinds = {}, {"booster": set(), "dampener": set(), "negator": set()}
        for word, value, kind in rows:
            if word is None:
                continue
            if kind == "word" and value is not None:
                valence[word.lower()] = float(value)
            elif kind in kinds:
                kinds[kind].add(word.lower())
        return Lexicon(valence, frozenset(kinds["booster"]), frozenset(kinds["dampener"]),
                       frozenset(kinds["negator"]))


def _valence(token: Column, valence: dict[str, float]) -> Column:
    """The token's valence, or NULL outside the lexicon.

    One hashed test settles most tokens; the few in the lexicon then look
    through one hashed set per distinct valence.
    """
    words: dict[float, set[str]] = {}
    for word, value in valence.items():
        words.setdefault(float(value), set()).add(word)
    found = F.lit(None).cast("double")
    for value in sorted(words):
        found = F.when(_set_has(frozenset(words[value]), token), F.lit(value)).otherwise(found)
    return F.when(_set_has(frozenset(valence), token), found)


def _set_has(words: frozenset[str], c: Column) -> Column:
    return c.isin(sorted(words)) if words else F.lit(False)


def sentence_tokens(sentence: Column | str) -> Column:
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    pieces = F.split(F.coalesce(s, F.lit("")), UNICODE_SPACE + "+", -1)
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, _PUNCT_EDGES, ""))
    return F.filter(stripped, lambda t: F.length(t) >= 2)


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _count_char(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def _grow(v: Column, amount: Column | float) -> Column:
    """Add ``amount`` to the magnitude of ``v``."""
    return F.when(v < 0, v - amount).otherwise(v + amount)


def with_sentiment(df: DataFrame, lex: Lexicon, sentence: str = "sentence",
                   out: str = "score") -> DataFrame:
    """Append the sentence's score as column ``out``.

    Each rule is one pass over the token array, stored as its own column, so
    a lambda reads earlier arrays as columns and nothing is recomputed per
    token.  NULL in the valence array marks a token outside the lexicon.
    """
    low, caps, mod, val = "_tm_low", "_tm_caps", "_tm_mod", "_tm_val"
    base = df.withColumn("_tm_tok", sentence_tokens(sentence))
    base = (base.withColumn(low, F.transform("_tm_tok", F.lower))
            .withColumn(caps, F.transform("_tm_tok", _is_caps)))
    # Modifier kind of every token: 1 booster, -1 dampener, 2 negator, 0 none.
    base = base.withColumn(mod, F.transform(low, lambda t: (
        F.when(_set_has(lex.boosters, t), F.lit(1))
        .when(_set_has(lex.dampeners, t), F.lit(-1))
        .when(_set_has(lex.negators, t), F.lit(2))
        .otherwise(F.lit(0)))))
    base = (base.withColumn("_tm_mixed", F.exists(caps, lambda c: ~c))
            .withColumn("_tm_but", (F.array_position(low, "but") - 1).cast("int"))
            .withColumn(val, F.transform(low, lambda t: _valence(t, lex.valence))))

    def caps_pass(x: Column, i: Column) -> Column:
        return F.when(F.get(F.col(caps), i) & F.col("_tm_mixed"), _grow(x, CAPS_BOOST)).otherwise(x)

    scored = base.withColumn(val, F.transform(val, caps_pass))
    def boost_pass(k: int, decay: float):
        def step(x: Column, i: Column) -> Column:
            kind = F.coalesce(F.get(F.col(mod), i - k), F.lit(0))
            delta = (F.when(kind == 1, F.lit(BOOST * decay))
                     .when(kind == -1, F.lit(-BOOST * decay))
                     .otherwise(F.lit(0.0)))
            return _grow(x, delta)
        return step

    for k, decay in zip((1, 2, 3), BOOST_DECAY):
        scored = scored.withColumn(val, F.transform(val, boost_pass(k, decay)))

    def final_pass(x: Column, i: Column) -> Column:
        # One factor per earlier position: NEGATION for a negator, else 1.0,
        # multiplied in order so the arithmetic is the same on every engine.
        for k in (1, 2, 3):
            is_neg = F.coalesce(F.get(F.col(mod), i - k), F.lit(0)) == 2
            x = x * F.when(is_neg, F.lit(NEGATION)).otherwise(F.lit(1.0))
        but = F.col("_tm_but")
        weight = (F.when(but < 0, F.lit(1.0))
                  .when(i < but, F.lit(BUT_BEFORE))
                  .when(i > but, F.lit(BUT_AFTER))
                  .otherwise(F.lit(1.0)))
        return x * weight

    scored = scored.withColumn(val, F.transform(val, final_pass))
    hit = F.exists(val, lambda x: x.isNotNull())
    s = F.aggregate(val, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    scored = scored.withColumn("_tm_hit", hit).withColumn("_tm_s", s)
    raw_text = F.coalesce(F.col(sentence), F.lit(""))
    bangs = F.least(_count_char(raw_text, "!"), F.lit(MAX_EXCLAIMS))
    qmarks = _count_char(raw_text, "?")
    amp = bangs * EXCLAIM + (F.when(qmarks > 3, F.lit(MANY_QUESTIONS))
                             .when(qmarks > 1, qmarks * QUESTION)
                             .otherwise(F.lit(0.0)))
    total = F.col("_tm_s")
    total = (F.when(total > 0, total + amp).when(total < 0, total - amp).otherwise(total))
    score = (F.when(F.col("_tm_hit"), F.round(total / F.sqrt(total * total + ALPHA), 4))
             .otherwise(F.lit(0.0)))
    # A generator of one value: a filter on the score stays above it.  Spark would otherwise
    # move the filter below the passes and repeat them all inside it for every token.
    return (scored.withColumn(out, F.explode(F.array(score)))
            .drop("_tm_tok", low, caps, mod, "_tm_mixed", "_tm_but", val, "_tm_hit", "_tm_s"))
