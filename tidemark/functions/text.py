"""Column expressions for body cleaning, tokenising and splitting.

Arrays are handled with Spark's higher-order functions (``filter``,
``transform``), which stay in the JVM, so no text passes through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LEN = 2147483647

# ASCII white space as Java's ``\s`` sees it without the UNICODE flag:
# space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
# Unicode white space plus the four separator controls U+001C..U+001F, which
# Python's ``str.split`` also treats as white space.
UNICODE_SPACE = r"(?U)[\s\x1c-\x1f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_body(body: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter nor ASCII white
    space, then lower-case.  Characters are deleted, not replaced, so
    ``e-mail`` gives ``email`` and ``café`` gives ``caf``.

    The runs to keep are joined, since searching a text for the few characters
    to delete takes about ten times as long."""
    kept = F.regexp_extract_all(_col(body), F.lit(r"[a-zA-Z \t\n\x0B\f\r]+"), 0)
    return F.lower(F.array_join(kept, ""))


def _in_set(piece: Column, words: list[str]) -> Column:
    return piece.isin(words) if words else F.lit(False)


def remove_stopwords_single_space(normalized: Column | str, stop: Iterable[str],
                                  min_length: int = 3) -> Column:
    """Stop-word removal that splits on single spaces.

    Pieces exactly equal to a stop word are dropped first; then line feeds in
    each piece become spaces, the piece is trimmed, and pieces shorter than
    ``min_length`` are dropped.  So ``of\\nthe`` is one piece and survives as
    ``of the``.  NULL gives ``''``.
    """
    words = sorted(set(stop))
    pieces = F.split(F.coalesce(_col(normalized), F.lit("")), " ", -1)
    kept = F.filter(pieces, lambda p: ~_in_set(p, words))
    fixed = F.transform(kept, lambda p: F.regexp_replace(
        F.replace(p, F.lit("\n"), F.lit(" ")), r"^\s+|\s+$", ""))
    return F.array_join(F.filter(fixed, lambda p: F.length(p) >= min_length), " ")


def remove_stopwords_whitespace(normalized: Column | str, stop: Iterable[str],
                                min_length: int = 3) -> Column:
    """Stop-word removal that splits on runs of ASCII white space."""
    words = sorted(set(stop))
    pieces = F.split(F.coalesce(_col(normalized), F.lit("")), ASCII_SPACE + "+", -1)
    kept = F.filter(pieces, lambda p: (F.length(p) >= min_length) & ~_in_set(p, words))
    return F.array_join(kept, " ")


def tokens(text: Column | str) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([a-z0-9_]+)"), 1)


def split_sentences(body: Column | str) -> Column:
    """Sentences of a text: it is cut at every white-space run that follows
    ``.``, ``!`` or ``?``; the mark stays with its sentence and empty pieces
    are dropped."""
    parts = F.split(_col(body), r"(?U)(?<=[.!?])[\s\x1c-\x1f]+", -1)
    return F.filter(parts, lambda p: p != "")


def has_visible_text(text: Column | str) -> Column:
    """True when the text holds a character other than white space."""
    return _col(text).rlike(r"(?U)[^\s\x1c-\x1f]")


def split_words(line: Column | str) -> Column:
    """Pieces of a text between runs of Unicode white space, empties kept."""
    return F.split(_col(line), UNICODE_SPACE + "+", -1)


# Characters the word-count normalisation deletes: the straight double quote,
# curly double quotes, ! ? . ) ( , ;  -- plus the colon when asked.
_WORD_PUNCT = "\"“”!?.)(,;"


def normalize_word_cased(word: Column | str, strip_colon: bool = False) -> Column:
    """Word-count normalisation without the final lower-casing.

    In order: delete the em dash (U+2014); turn the right single quote U+2019
    into an apostrophe; delete the listed punctuation (and ``:`` when
    ``strip_colon``); delete every ``'s`` with a lower-case ``s``.
    """
    w = F.replace(_col(word), F.lit("—"), F.lit(""))
    w = F.replace(w, F.lit("’"), F.lit("'"))
    w = F.translate(w, _WORD_PUNCT + (":" if strip_colon else ""), "")
    return F.replace(w, F.lit("'s"), F.lit(""))


def normalize_word(word: Column | str, strip_colon: bool = False) -> Column:
    """Word-count normalisation, lower-cased last."""
    return F.lower(normalize_word_cased(word, strip_colon))
