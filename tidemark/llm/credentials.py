"""Secrets in text: sure patterns, and weak candidates linked to their other parts.

Assignments, access-key ids and long hex strings are reported wherever they
stand.  A random-looking token alone is too weak.  It is reported only when a
complementary part stands in the same scope, that is within ``SCOPE``
characters: an access identifier (user name, client id, key id) or an endpoint
(URL, host), which may also hold the token.  These parts are then reported too.
Paths and titles are common near and in URLs, so a token that only an endpoint
supports must not read like words.  All of it is Spark expressions on one row, so
a text needs no join and may hold any number of candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import spans as sp

SCOPE = 200
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# The name in ``scheme://name:password@host`` is no identifier with a value.
IDENTIFIER = (r"""(?i:user_?name|user|login|client_?id|account_?id|access_?key_?id|account)(?<!://[^\s/:@]{1,64})"""
              r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,64}""")
# A token of 20 characters or more with lower case, upper case and a digit.
SECRET = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[A-Z0-9+/_-]{0,40}[a-z])(?=[a-z0-9+/_-]{0,40}[A-Z])"
          r"[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = (r"""(?i:(?:https?|jdbc:[a-z]+|(?<![a-z0-9])[a-z0-9][a-z0-9+.-]{1,30})://[^\s"'<>]+"""
            r"""|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.-]+\.[a-z]{2,})""")
# Inside an endpoint a slash ends a token, except in a value such as a password.
HELD = (r"(?:(?<=[:=,;])(?!//|[0-9]+/)[A-Za-z0-9+/_%-]{20,}|(?<![A-Za-z0-9+_%-])[A-Za-z0-9+_%-]{20,})={0,2}")
# Changes of character class that words joined by signs or capitals seldom have.
CHANGE = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"
MIN_CHANGES = 3


def base_spans(text: Column) -> Column:
    """Assignments with a value of 6 or more characters, key ids of 20 or more, hex of 24 or more."""
    assign = F.filter(
        sp.find(text, ASSIGN, "assign", when=text.rlike(r"[:=]") & text.rlike("(?i:pass|secret|token|api)")),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    access = F.filter(sp.find(text, ACCESS, "access", when=F.contains(text, F.lit("AKIA"))),
                      lambda s: F.length(s["value"]) >= 20)
    return F.concat(assign, access, sp.find(text, HEX, "hex", when=text.rlike(HEX)))


def unlike_words(value: Column) -> Column:
    """Whether a token mixes lower case, upper case and digits as random ones do."""
    plain = F.regexp_replace(value, "%[0-9A-Fa-f]{2}", "-")
    return (plain.rlike("[a-z]") & plain.rlike("[A-Z]") & plain.rlike("[0-9]")
            & (F.regexp_count(plain, F.lit(CHANGE)) >= MIN_CHANGES))


def held_secrets(endpoints: Column) -> Column:
    """Random-looking tokens inside the endpoints, such as passwords and signatures."""
    def inside(e: Column) -> Column:
        found = F.filter(sp.find(e["value"], HELD, "secret"), lambda s: unlike_words(s["value"]))
        return F.transform(found, lambda s: F.struct(
            s["kind"].alias("kind"), (e["start"] + s["start"]).alias("start"),
            (e["start"] + s["end"]).alias("end"), s["value"].alias("value")))

    return F.flatten(F.transform(endpoints, inside))


def with_spans(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with columns ``base``, the sure spans, and ``linked``, those found by linking.

    Linked are weak identifiers, secrets and endpoints whose complementary parts are near.
    A base access-key id also serves as an identifier.  Spans that overlap a base span are
    left out, but such an endpoint still supports the secrets near it.  Other columns that
    this adds are working columns.
    """
    c, body = F.col, F.col(text)
    is_kind = lambda kind: lambda s: s["kind"] == kind
    is_random = lambda s: (s["kind"] == "secret") & unlike_words(s["value"])
    # Without a weak secret nothing can be linked, so most texts skip the rest.
    if_secrets = lambda found: F.when(F.size("free") + F.size("held") > 0, found).otherwise(sp.no_spans())
    keys = F.transform(F.filter("base", is_kind("access")), lambda s: F.struct(
        F.lit("identifier").alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lit(None).cast("string").alias("value")))
    parts = (rows
             .select("*", base_spans(body).alias("base"),
                     sp.find(body, ENDPOINT, "endpoint", when=body.rlike(r"[:=]")).alias("ends"))
             .select("*", sp.outside(sp.find(body, SECRET, "secret"), c("base")).alias("free"),
                     sp.outside(held_secrets(c("ends")), c("base")).alias("held"))
             .select("*", if_secrets(sp.outside(
                 sp.find(body, IDENTIFIER, "identifier", when=body.rlike(r"[:=]")), c("base"))).alias("names"))
             .select("*", if_secrets(F.concat("names", "ends")).alias("fixed"))
             .select("*", if_secrets(sp.by_start(F.concat(
                 c("fixed"), sp.outside(c("free"), c("fixed")), sp.outside(c("held"), c("names")), keys), KINDS)).alias("span")))
    near = lambda wanted, name: sp.near(c("span"), wanted, SCOPE).alias(name)
    linked = F.filter(
        F.arrays_zip("span", "named", "keyed", "sure", "placed"), lambda x: x["span"]["value"].isNotNull() & (
            ((x["span"]["kind"] == "secret") & (x["named"] | (x["placed"] & unlike_words(x["span"]["value"]))))
            | ((x["span"]["kind"] == "identifier") & x["keyed"])
            | ((x["span"]["kind"] == "endpoint") & (x["sure"] | (x["named"] & x["keyed"])))))
    return (parts.select("*", near(is_kind("identifier"), "named"), near(is_kind("secret"), "keyed"),
                         near(is_random, "sure"), near(is_kind("endpoint"), "placed"))
            .withColumn("linked", sp.outside(F.transform(linked, lambda x: x["span"]), c("base"))))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, counts of the sure kinds, their digest, and all spans.

    A null text is empty and has none; an empty table gives an empty one.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    base = F.col("base")
    return with_spans(rows, "body").select(
        F.col("key").alias(key), *[sp.count(base, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(sp.written(sp.by_start(base, KINDS)), 256).alias("base_sha256"),
        sp.written(sp.by_start(F.concat("base", "linked"), KINDS)).alias("spans"))


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mark``; a null text stays null."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    found = with_spans(rows, "body").select("row", "body", F.concat("base", "linked").alias("found"))
    clean = F.when(F.col("row")[text].isNotNull(), sp.redact(F.col("body"), F.col("found"), mark))
    return found.select(*[(clean if n == text else F.col("row")[n]).alias(n) for n in docs.columns])
