"""Personal data in text: strict formats, and looser candidates scored by boosted trees.

E-mail addresses, IP addresses, card numbers and international phone numbers are
reported whenever their format is valid.  Looser generators propose further
spans, such as phone numbers without a country code and disguised addresses.
Boosted trees score each by its format and the text before it, and a threshold
calibrated per kind decides.  The trees learn from written-out number formats,
real ones and look-alikes such as dates, and run as Spark expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import spans as sp
from tidemark.llm.boosting import Node, boost, margin, threshold

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
EXAMPLES = 3000
BEFORE = 24

# Possessive forms match the same text as plain ones here, without deep recursion.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_PHONE = r"(?<![0-9A-Za-z.,$€£#-])\(?[0-9][0-9\x20()./-]{5,22}[0-9](?![0-9A-Za-z])"
# One number written in usual groups, for texts where the loose form runs on into the next number.
GROUPED_PHONE = (r"(?<![0-9A-Za-z.,$€£#-])(?:\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}"
                 r"|\(?0[0-9]{2}\)?[\x20.-]?[0-9]{4}[\x20.-][0-9]{4}|\(?0[0-9]{4}\)?[\x20.-]?[0-9]{6}"
                 r"|0[0-9]{3}(?:[\x20.-][0-9]{2}){3}|[0-9]{3}\x20[0-9]{3}\x20[0-9]{3})(?![0-9A-Za-z])")
SHORT_PHONE = r"(?<![0-9])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
LOOSE_EMAIL = (r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}"
               r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}){1,8}")

# Formats to learn from; # is any digit.
PHONES = ("call (###) ###-####", "tel. ###-###-####", "###.###.####", "phone 0## #### ####", "fax: 0#### ######",
          "mobile ### ### ####", "(0##) ####-####", "contact ###-####", "reach me at ### ####", "0### ## ## ##",
          "call (###) ###-#### (###) ###-####", "###-###-#### / ###-###-####", "phone 0## #### #### 0## #### ####")
# More digits than this are two numbers run together.
MOST_DIGITS = 12
ADDRESSES = ("mail ann.lee (at) host (dot) com", "kim## [at] mail#.org", "write to j-doe @ site.net", "bob(at)web.example.com")
NOT_PHONES = ("on 20##-0#-1#", "version ##.##.#", "release #.##.##", "dated 1#/0#/20##", "isbn 978-#-##-######-#", "version ##.##.####", "order ########",
              "invoice ##########", "pages ### - ####", "from 19## - 20##", "id ####-####-####-####", "at ##.#### / ##.####",
              "total ### ### ###", "#### #### ####", "## / ## / ####", "#########", "ratio ####/####", "1#.0#.20##")
NOT_ADDRESSES = ("meet (at) noon", "sold @ 4.50", "lunch @ 12.30", "two [at] 9.99")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn checksum."""
    def worth(d: Column, i: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def base_spans(text: Column) -> Column:
    """All spans of valid format; matches that fail their check are dropped."""
    ip_part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    email = sp.find(text, EMAIL, "email", when=F.contains(text, F.lit("@")))
    ip = F.filter(sp.find(text, IP, "ip", when=text.rlike(r"[0-9]\.[0-9]+\.[0-9]")),
                  lambda s: s["value"].rlike(rf"^{ip_part}(?:\.{ip_part}){{3}}$"))
    card = F.filter(sp.find(text, CARD, "card", when=text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")),
                    lambda s: F.length(_digits(s["value"])).between(13, 19) & _luhn(_digits(s["value"])))
    phone = F.filter(sp.find(text, PHONE, "phone", when=text.rlike(r"\+[0-9]")),
                     lambda s: F.length(_digits(s["value"])).between(9, 15))
    return F.concat(email, ip, card, phone)


def candidates(text: Column) -> Column:
    """Every span that might be personal data; spans of different generators may overlap."""
    return F.concat(sp.find(text, LOOSE_PHONE, "phone", when=text.rlike("[0-9]")),
                    sp.find(text, GROUPED_PHONE, "phone", when=text.rlike("[0-9]")),
                    sp.find(text, SHORT_PHONE, "phone", when=text.rlike("[0-9]")),
                    sp.find(text, LOOSE_EMAIL, "email", when=text.rlike(r"@|[(\[]at[)\]]")))


def features(pieces: Column, span: Column) -> list[Column]:
    """Numbers that describe a candidate's format and what stands before it.

    ``pieces`` are the text's ``spans.blocks``.
    """
    value = span["value"]
    before = F.lower(sp.cut(pieces, F.greatest(span["start"] - BEFORE, F.lit(0)), span["start"]))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    size = lambda i: F.coalesce(F.length(F.element_at(groups, i)), F.lit(0))
    some = lambda c: F.when(F.size(groups) > 0, c).otherwise(0)
    number = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    return [c.cast("double") for c in (
        F.length(_digits(value)), F.size(groups), some(size(1)), some(size(-1)),
        F.length(value), number(r"[^.]+"), number(r"[^-]+"), number(r"[^/]+"), number(r"[^\x20]+"), number(r"[^(]+"),
        number(r"[^A-Za-z]+"), value.rlike("^[(]?0"), value.rlike(r"^(?:19|20)[0-9]{2}(?![0-9])|(?<![0-9])(?:19|20)[0-9]{2}$"),
        value.rlike(r"(?:\.|dot[)\]])\x20?[A-Za-z]{2,}$"),
        before.rlike(r"(?:tel|phone|call|fax|mobile|cell|contact|reach|dial|mail|write)[a-z]*[\s.:]*(?:(?:me|us|at|to|on)\s*)*$"),
        before.rlike(r"(?:isbn|version|order|invoice|pages?|id|no\.?|total|price|date[d]?|on|from|ratio|sold)[\s.:#]*$"))]


def train(spark: SparkSession) -> dict[str, tuple[list[Node], float]]:
    """Trees and threshold for each loosely matched kind."""
    groups = (("phone", 1, PHONES), ("phone", 0, NOT_PHONES), ("email", 1, ADDRESSES), ("email", 0, NOT_ADDRESSES))
    forms = [(kind, good, form) for kind, good, all_forms in groups for form in all_forms]
    table = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(g).alias("good"), F.lit(f).alias("form")) for k, g, f in forms])
    digits = F.lpad(F.abs(F.xxhash64("id")).cast("string"), 19, "7")
    examples = spark.range(EXAMPLES).select("id", F.get(table, (F.col("id") % len(forms)).cast("int")).alias("f"), digits.alias("d"))
    written = F.array_join(F.transform(F.split(F.col("f.form"), ""), lambda c, i: F.when(
        c == "#", F.substring(F.col("d"), 19 - i % 17, F.lit(1))).otherwise(c)), "")
    texts = examples.select("id", "f.kind", "f.good", F.concat(F.lit("and "), written, F.lit(" then")).alias("text"))
    found = (texts.select("*", F.explode(candidates(F.col("text"))).alias("span")).where("span.kind = kind")
             .withColumn("good", F.when(F.length(_digits(F.col("span.value"))) > MOST_DIGITS, 0).otherwise(F.col("good")))
             .select("id", "kind", "good", F.array(*features(sp.blocks(F.col("text")), F.col("span"))).alias("x")).collect())
    models = {}
    for kind in ("phone", "email"):
        rows = sorted((r["id"], r["good"], r["x"]) for r in found if r["kind"] == kind)
        x, y = np.array([r[2] for r in rows]), np.array([r[1] for r in rows], dtype=float)
        aside = np.array([r[0] // len(forms) % 3 == 0 for r in rows])
        trees = boost(x[~aside], y[~aside])
        models[kind] = trees, threshold(margin(trees, x[aside]), y[aside], PRECISION)
    return models


def selected(text: Column, found: Column, models: dict[str, tuple[list[Node], float]]) -> Column:
    """The candidates ``found`` that score high enough; of overlapping ones the first, longest."""
    def good(pieces: Column, span: Column) -> Column:
        numbers = features(pieces, span)

        def verdict(x: Column) -> Column:
            accept = F.lit(False)
            for kind, (trees, limit) in models.items():
                total = sum((t.expression([x[i] for i in range(len(numbers))]) for t in trees), F.lit(0.0))
                accept = F.when(span["kind"] == kind, total >= F.lit(limit)).otherwise(accept)
            return accept
        return sp.let(F.array(*numbers), verdict)

    def apart(good_ones: Column) -> Column:
        order = F.sort_array(F.transform(good_ones, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("back"), s.alias("span"))))
        end = lambda at, s: F.when(s["start"] < at, at).otherwise(s["span"]["end"])
        first = lambda at, s: F.when(s["start"] >= at, s["span"])
        return F.filter(sp.sweep(order, F.lit(0), end, first, sp.SPAN), lambda s: s.isNotNull())

    return F.when(F.size(found) == 0, found).otherwise(
        apart(sp.let(sp.blocks(text), lambda pieces: F.filter(found, lambda s: good(pieces, s)))))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, counts and digest of the valid spans, and all spans.

    A null text is empty and has none; an empty table gives an empty one.
    """
    models = train(docs.sparkSession)
    base, body = F.col("base"), F.col("body")
    found = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
             .select("*", base_spans(body).alias("base"))
             .select("*", sp.outside(candidates(body), base).alias("loose"))
             .select("key", "base", selected(body, F.col("loose"), models).alias("more")))
    return found.select(
        F.col("key").alias(key), *[sp.count(base, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(sp.written(sp.by_kind(base, KINDS)), 256).alias("base_sha256"),
        sp.written(sp.by_kind(F.concat("base", "more"), KINDS)).alias("spans"))
