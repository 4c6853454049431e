"""Column expressions that take a raw exported message apart.

All of them are native Spark expressions (regular expressions and string
functions), so they run inside whole-stage code generation with no Python
worker in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex pieces.  ``\s`` without the UNICODE flag is ASCII white space
# (space, tab, LF, VT, FF, CR); ``.`` stops at LF, CR, U+0085, U+2028, U+2029.
_DATE_PATTERN = r"(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})"
_DATE_FORMAT = "d MMM yyyy HH:mm:ss Z"
_MAX_LEN = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unescape_newlines(message: Column | str) -> Column:
    """Turn every literal backslash followed by ``n`` into a line feed."""
    return F.replace(_col(message), F.lit("\\n"), F.lit("\n"))


def loose_header(message: Column | str, name: str) -> Column:
    """Value after the first ``name:`` anywhere in the message.

    The match is case-sensitive and unanchored (``To:`` also matches inside
    ``X-To:``); white space after the colon is skipped across line ends and the
    value runs to the next line break.  ``''`` when the name never occurs.
    """
    return F.regexp_extract(_col(message), _escape(name) + r":\s*(.*)", 1)


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def body_after_blank_line(message: Column | str) -> Column:
    """Everything after the first two consecutive line feeds, ``''`` if none."""
    m = _col(message)
    pos = F.instr(m, "\n\n")
    return F.when(pos > 0, m.substr(pos + 2, F.lit(_MAX_LEN))).otherwise(F.lit(""))


def parse_mail_date(date_raw: Column | str) -> Column:
    """The send instant of an RFC-822-like date, or NULL.

    Reads the first ``d MMM yyyy HH:mm:ss +hhmm`` in the text with its UTC
    offset.  The weekday and any trailing ``(PST)`` comment are ignored; named
    zones alone, ``unknown`` and impossible dates give NULL.
    """
    found = F.regexp_extract(_col(date_raw), _DATE_PATTERN, 1)
    return F.try_to_timestamp(F.nullif(found, F.lit("")), F.lit(_DATE_FORMAT))


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant ``ts`` as a zone-free UTC wall-clock time.

    Built from the epoch microseconds, so it does not depend on the session's
    time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """The instant ``ts`` read as a wall-clock time in the IANA zone ``tz``."""
    utc = utc_wall_clock(ts)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def calendar_date(ts: Column | str, tz: str = "UTC") -> Column:
    return wall_clock(ts, tz).cast("date")


def calendar_year(ts: Column | str, tz: str = "UTC") -> Column:
    return F.year(wall_clock(ts, tz))


def calendar_month(ts: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM`` of ``ts`` in ``tz``; NULL when ``ts`` is NULL."""
    return F.substring(calendar_date(ts, tz).cast("string"), 1, 7)


def month_of_date(d: Column | str) -> Column:
    """``yyyy-MM`` of a DATE value."""
    return F.substring(_col(d).cast("string"), 1, 7)


def _capitalise_part(part: Column) -> Column:
    """Upper-case the first character, lower-case the rest, strip edge ``<``."""
    cased = F.concat(F.upper(F.substring(part, 1, 1)), F.lower(F.substring(part, 2, _MAX_LEN)))
    return F.regexp_replace(cased, r"^<+|<+$", "")


def display_name(address: Column | str) -> Column:
    """The archive's display name of an address field.

    ``first.last@`` gives ``Last, First`` and ``first.middle.last@`` gives
    ``Last, First, Middle``; any other number of dot-separated parts keeps the
    local part unchanged, and a value that does not start with a local part
    followed by ``@`` gives ``''``.  Only the text before the first ``@``
    counts, so a list yields the first recipient's name.
    """
    local = F.regexp_extract(F.coalesce(_col(address), F.lit("")), r"^([^@]+)@", 1)
    parts = F.split(local, r"\.", -1)
    n = F.size(parts)
    p = [_capitalise_part(F.get(parts, i)) for i in range(3)]
    return (F.when(local == "", F.lit(""))
            .when(n == 2, F.concat_ws(", ", p[1], p[0]))
            .when(n == 3, F.concat_ws(", ", p[2], p[0], p[1]))
            .otherwise(local))


# Strict parsing: header block only, exact names, folded lines joined.

def normalise_crlf(message: Column | str) -> Column:
    return F.replace(_col(message), F.lit("\r\n"), F.lit("\n"))


def split_at_empty_line(message: Column | str) -> tuple[Column, Column]:
    """(header block, body): the text before and after the first empty line.

    With no empty line the block is the whole message and the body ``''``.
    A leading line feed prepended to the message lets an empty first line
    count as the first empty line.
    """
    m = F.concat(F.lit("\n"), _col(message))
    pos = F.instr(m, "\n\n")
    block = F.when(pos > 0, m.substr(F.lit(2), pos - 2)).otherwise(m.substr(F.lit(2), F.lit(_MAX_LEN)))
    body = F.when(pos > 0, m.substr(pos + 2, F.lit(_MAX_LEN))).otherwise(F.lit(""))
    return block, body


def strict_header(block: Column | str, name: str) -> Column:
    """Value of header ``name`` in a header block, folded lines joined.

    A header is a line that starts with exactly ``name:`` plus the following
    lines that begin with a space or tab; its value is those lines trimmed and
    joined by single spaces.  The first occurrence wins; ``''`` if absent.
    """
    # (?m) makes ^ match at line starts and (?d) lets only LF end a line;
    # continuation lines start with a space or tab.
    raw = F.regexp_extract(_col(block), r"(?md)^" + _escape(name) + r":([^\n]*(?:\n[ \t][^\n]*)*)", 1)
    lines = F.split(raw, "\n", -1)
    trimmed = F.transform(lines, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.array_join(trimmed, " ")
