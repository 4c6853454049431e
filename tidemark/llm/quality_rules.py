"""Quality rules as a short-circuit cascade of Spark expressions.

Each text is measured once (words, symbols, repeated lines and phrases).  The
rules then run one after another and stop at the first that rejects the text.
Their order comes from a sample: the rule that rejects most texts per unit of
work goes first.  The order changes the work done, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import let

WHITE_SPACE = r"[ \t-\r]+"
MIN_WORDS = 50
SAMPLE_ROWS = 500
FEW_REPEATS = 16
# Scripts that put no spaces between words.  All lie above U+0E00, a much cheaper test, so it goes first.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{s}}}" for s in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan", "Javanese", "Balinese",
    "Tai_Le", "New_Tai_Lue", "Tai_Tham")) + "]]"
# Characters of such a script that count as one word, where words are needed as a scale.
UNSPACED_WORD = 4


@dataclass(frozen=True)
class Rule:
    """``rejects(text, m)`` is true for a bad text; ``m`` holds its measures.

    ``work(text, m)`` is about how many characters or words the test looks at.
    """

    name: str
    rejects: Callable[[Column, Column], Column]
    work: Callable[[Column, Column], Column]


def _share_of_text(pattern: str) -> Callable[[Column], Column]:
    """Characters left after deleting ``pattern``, per character of the text."""
    return lambda text: F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


_upper = _share_of_text(r"[^\p{Lu}]+")
_letters = _share_of_text(r"[^\p{L}]+")
_constant = lambda text, m: F.lit(1)
_characters = lambda text, m: F.length(text)


def _odd_word_length(text: Column, m: Column) -> Column:
    """Mean below 2.5, or above 15 among the words of scripts that put spaces between them."""
    return ((m["word_chars"] < 2.5 * m["n_words"])
            | (m["word_chars"] - m["unspaced_chars"] > 15 * (m["n_words"] - m["n_unspaced"])))


def _few_letters(text: Column, m: Column) -> Column:
    """Letters with their vowel signs and accents make up less than 0.6 of what is not white space."""
    return F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < 0.6 * m["word_chars"]


RULES = (
    Rule("word_length", _odd_word_length, _constant),
    Rule("symbols", lambda t, m: m["n_symbols"] > 0.1 * (m["n_words"] + m["unspaced_chars"] / UNSPACED_WORD), _constant),
    Rule("repeated_lines", lambda t, m: m["n_dup_lines"] > 0.5 * m["n_lines"], _constant),
    Rule("few_letters", _few_letters, _characters),
    Rule("upper_case", lambda t, m: _upper(t) > 0.4 * _letters(t), lambda t, m: 2 * F.length(t)),
    Rule("same_words", lambda t, m: m["n_distinct"] < 0.08 * m["n_words"] / (1 + m["n_words"] / 2000), _constant),
)


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash.  Texts whose hashes all differ stop
    there.  A few repeated hashes are looked up at every position; many are found
    by sorting (hash, position), which stays fast when everything repeats.
    """
    hashes = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def among(h: Column, twice: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: F.array_contains(twice, F.get(h, i)))

    def by_neighbour(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("h"), i.alias("i"))))
        same = lambda p, x, k: F.coalesce(x["h"] == F.get(p, k)["h"], F.lit(False))
        return let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: same(p, x, k - 1) | same(p, x, k + 1)), lambda x: x["i"])))

    def covered(h: Column) -> Column:
        twice = let(F.sort_array(h), lambda s: F.array_distinct(
            F.filter(s, lambda v, k: F.coalesce(v == F.get(s, k - 1), F.lit(False)))))
        starts = let(twice, lambda d: F.when(F.size(d) <= FEW_REPEATS, among(h, d)).otherwise(by_neighbour(h)))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Counts of one text; a null text counts as empty.

    ``n_repeat_words`` counts words in repeated 3-word windows, ``n_dup_lines``
    the lines with a word that equal an earlier line.  ``n_unspaced`` and
    ``unspaced_chars`` count the words that hold letters of a script without
    spaces, and their characters.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    long = lambda c, name: c.cast("long").alias(name)
    unspaced = lambda w: F.when(text.rlike(UNSPACED), F.filter(w, lambda word: word.rlike(UNSPACED))).otherwise(
        F.array().cast("array<string>"))
    parts = lambda w: F.struct(lines.alias("lines"), unspaced(w).alias("unspaced"))
    return let(words, lambda w: let(parts(w), lambda p: F.struct(
        long(F.size(w), "n_words"),
        long(F.length(F.array_join(w, "")), "word_chars"),
        long(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), "n_symbols"),
        long(F.size(p["lines"]) - F.size(F.array_distinct(p["lines"])), "n_dup_lines"),
        long(_repeated_words(w), "n_repeat_words"),
        long(F.size(p["lines"]), "n_lines"),
        long(F.size(F.array_distinct(w)), "n_distinct"),
        long(F.size(p["unspaced"]), "n_unspaced"),
        long(F.length(F.array_join(p["unspaced"], "")), "unspaced_chars"))))


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def order_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejection per work, estimated on about ``sample_rows`` random rows.

    Only speed depends on the sample; a table too small to give one keeps the
    rules as listed.
    """
    t = F.col(text)
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.sample(share, seed=1).select(t.alias("t"), measures(t).alias("m"))
    t, m, sums = F.col("t"), F.col("m"), []
    for i, rule in enumerate(rules):
        for name, value in ((f"r{i}", rule.rejects(t, m)), (f"w{i}", rule.work(t, m))):
            sums.append(F.avg(F.when(~base_failed(m), value.cast("double"))).alias(name))
    found = sample.agg(*sums).first()
    gain = {r.name: (found[f"r{i}"] or 0.0) / (found[f"w{i}"] or 1.0) for i, r in enumerate(rules)}
    return tuple(sorted(rules, key=lambda r: -gain[r.name]))


def rejected_by(text: Column, m: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule that rejects the text, or null; later rules don't run."""
    cascade = F.when(base_failed(m), F.lit("base"))
    for rule in rules:
        cascade = cascade.when(rule.rejects(text, m), F.lit(rule.name))
    return cascade


def assess(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, measures, ``base_failed``, ``kept`` and ``rejected_by``.

    Null and empty texts fail the base rule.  Repeated rows are judged alike.
    """
    rules = order_rules(docs, text)
    measured = docs.select(F.col(key), F.col(text).alias("_text"), measures(F.col(text)).alias("_m"))
    judged = measured.select(F.col(key), "_m", rejected_by(F.col("_text"), F.col("_m"), rules).alias("_why"))
    m = F.col("_m")
    return judged.select(
        key, *[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"), F.col("_why").isNull().alias("kept"),
        F.col("_why").alias("rejected_by"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, all columns unchanged."""
    rules = order_rules(docs, text)
    verdict = let(F.struct(F.col(text).alias("t"), measures(F.col(text)).alias("m")),
                  lambda x: rejected_by(x["t"], x["m"], rules).isNull())
    return docs.where(verdict)
