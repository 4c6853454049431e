"""Edge cases of the column functions and operators, worked out by hand.

Every address, message and sentence here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions import mail as mf
from tidemark.functions import text as tf
from tidemark.operators import cleaning, mail, sentiment, trends


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("message,subject", [
    ("Subject: \nMime-Version: 1.0\n\nbody", "Mime-Version: 1.0"),
    ("Subject: note 7\n\nbody", "note 7"),
    ("From: a@x.com\n\nno subject line", ""),
])
def test_loose_subject(spark, message, subject):
    assert one(spark, message, mf.loose_header("v", "Subject")) == subject


def test_recipient_falls_back_to_x_to(spark):
    msg = "From: a@x.com\nX-To: Bo Kim\n\nhi"
    assert one(spark, msg, mf.loose_header("v", "To")) == "Bo Kim"
    assert one(spark, msg, mf.display_name(mf.loose_header("v", "To"))) == ""


def test_body_needs_a_blank_line(spark):
    assert one(spark, "From: a\nTo: b\nbody text", mf.body_after_blank_line("v")) == ""
    assert one(spark, "From: a\r\n\r\nbody", mf.body_after_blank_line("v")) == ""
    assert one(spark, "A: 1\n\nline one\n\nline two", mf.body_after_blank_line("v")) == "line one\n\nline two"


@pytest.mark.parametrize("raw,expected", [
    ("Fri, 4 May 2001 13:51:00 -0700 (PDT)", dt.datetime(2001, 5, 4, 20, 51)),
    ("Wed, 31 Oct 2001 20:30:00 -0800 (PST)", dt.datetime(2001, 11, 1, 4, 30)),
    ("4 May 2001 13:51:00 +0000", dt.datetime(2001, 5, 4, 13, 51)),
    ("Fri, 4 May 2001 13:51:00 PDT", None),
    ("unknown", None),
    ("Sat, 31 Feb 2001 10:00:00 +0000", None),
    ("", None),
])
def test_parse_mail_date(spark, raw, expected):
    assert one(spark, raw, mf.parse_mail_date("v")) == expected


def test_month_in_other_zone(spark):
    df = spark.createDataFrame([("Wed, 31 Oct 2001 20:30:00 -0800",)], "v string")
    ts = mf.parse_mail_date("v")
    row = df.select(mf.calendar_month(ts).alias("utc"),
                    mf.calendar_month(ts, "America/Los_Angeles").alias("la"),
                    mf.calendar_date(ts, "America/Los_Angeles").alias("d")).first()
    assert (row.utc, row.la, row.d) == ("2001-11", "2001-10", dt.date(2001, 10, 31))


def test_calendar_keys_ignore_session_zone(spark):
    df = spark.createDataFrame([("Wed, 31 Oct 2001 20:30:00 -0800",)], "v string")
    ts = mf.parse_mail_date("v")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(mf.calendar_month(ts)).first()[0] == "2001-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


@pytest.mark.parametrize("address,name", [
    ("ann.lee@x.com", "Lee, Ann"),
    ("ANN.McLEE@x.com", "Mclee, Ann"),
    ("bo.j.kim@x.com", "Kim, Bo, J"),
    ("cy..ray@x.com", "Ray, Cy, "),
    ("desk@x.com", "desk"),
    ("a.b.c.d@x.com", "a.b.c.d"),
    ("<ann.lee@x.com>", "Lee, ann"),
    ("Ann Lee <ann.lee@x.com>", "Lee, Ann lee <ann"),
    ("ann.lee@x.com, bo.kim@x.com", "Lee, Ann"),
    ("Ann Lee", ""),
    ("@x.com", ""),
    ("", ""),
    (None, ""),
])
def test_display_name(spark, address, name):
    assert one(spark, address, mf.display_name("v")) == name


def test_strict_headers_join_folded_lines(spark):
    # Made-up message: folded To line, CRLF line ends, X-To that must not count.
    msg = ("From: ann.lee@x.com\r\nTo: bo.kim@x.com,\r\n\tcy.ray@x.com\r\nX-To: Someone\r\n"
           "Subject: hi\r\n\r\nbody\r\nline")
    raw = spark.createDataFrame([("f", msg)], "file string, message string")
    row = mail.strict_parse_headers(raw).first()
    assert row.recipient_email == "bo.kim@x.com, cy.ray@x.com"
    assert row.subject == "hi" and row.body == "body\nline"
    no_to = spark.createDataFrame([("g", "From: a@x.com\nX-To: Bo\n\nb")], "file string, message string")
    assert mail.strict_parse_headers(no_to).first().recipient_email == ""


def test_dedupe_keeps_smallest_and_is_idempotent(spark):
    raw = spark.createDataFrame([("f", "b"), ("f", "a "), ("f", "a"), ("g", None), ("h", "a"), ("f", "a")],
                                "file string, message string")
    once = mail.dedupe_raw_mail(raw)
    assert sorted(once.collect()) == sorted([("f", "a"), ("h", "a")])
    assert sorted(mail.dedupe_raw_mail(once).collect()) == sorted(once.collect())


STOP = ["the", "of", "ann"]


@pytest.mark.parametrize("body,cleaned", [
    ("The audit of Ann's 2001 books!", "audit anns books"),
    ("end of\nthe year", "end of the year"),
    ("the\n audit", "the audit"),
    ("[IMAGE] e-mail café", "image email caf"),
    (None, ""),
])
def test_clean_single_space(spark, body, cleaned):
    expr = tf.remove_stopwords_single_space(tf.normalize_body("v"), STOP)
    assert one(spark, body, expr) == cleaned


@pytest.mark.parametrize("body,normal", [
    ("E-mail: Café\t№ 9\r\n\x0B\fOK\u00a0😀!", "email caf\t \r\n\x0B\fok"),
    ("123 -", " "),
    ("42", ""),
    ("", ""),
    (None, None),
])
def test_normalize_body(spark, body, normal):
    assert one(spark, body, tf.normalize_body("v")) == normal


def test_normalizing_takes_about_as_long_as_finding_the_words(spark):
    line = F.lit("Please send the contract and the others by the end of this week. ")
    texts = spark.range(200).select(F.repeat(line, 2000).alias("v")).cache()
    texts.count()

    def seconds(expr):
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            texts.select(F.sum(F.length(expr))).collect()
            runs.append(time.perf_counter() - start)
        return min(runs)

    words = F.array_join(tf.tokens("v"), " ")
    assert seconds(tf.normalize_body("v")) < 2 * seconds(words)


@pytest.mark.parametrize("body,cleaned", [
    ("end of\nthe year", "end year"),
    ("the\n audit", "audit"),
])
def test_clean_any_whitespace(spark, body, cleaned):
    expr = tf.remove_stopwords_whitespace(tf.normalize_body("v"), STOP)
    assert one(spark, body, expr) == cleaned


@pytest.mark.parametrize("word,normal,colon_kept", [
    ("“Lee’s", "lee", True),
    ("LEE’S", "lee's", True),
    ("o’shea", "ohea", True),
    ("didn’t", "didn't", True),
    ("up—down", "updown", True),
    ("well-made", "well-made", True),
    ("‘fine’", "‘fine'", True),
    ("note:", "note:", True),
    (".", "", True),
    ("—", "", True),
])
def test_normalize_word(spark, word, normal, colon_kept):
    assert one(spark, word, tf.normalize_word("v")) == normal
    assert one(spark, "note:", tf.normalize_word("v", strip_colon=True)) == "note"


def test_acceleration_of_one_token(spark):
    counts = spark.createDataFrame(
        [("2000-12", "t", 9), ("2001-01", "t", 4), ("2001-02", "t", 10), ("2001-05", "t", 7)],
        "month string, token string, freq long")
    got = {r.month: (r.prev_freq, r.acceleration) for r in trends.token_acceleration(counts).collect()}
    assert got == {"2000-12": (None, None), "2001-01": (None, None), "2001-02": (4, 6), "2001-05": (10, -3)}
    filled = {r.month: (r.prev_freq, r.acceleration) for r in trends.token_acceleration_filled(counts).collect()}
    assert filled == {"2000-12": (0, 9), "2001-01": (None, None), "2001-02": (4, 6), "2001-05": (0, 7)}
    cross = {r.month: r.prev_freq for r in trends.token_acceleration(counts, per_year=False).collect()}
    assert cross["2001-01"] == 9


def test_top_accelerators_break_ties_and_keep_nulls_last(spark):
    acc = spark.createDataFrame(
        [("2001-02", "b", 5, 1, 4), ("2001-02", "a", 5, 1, 4), ("2001-01", "c", 3, None, None),
         ("2001-03", "d", 1, 2, -1)],
        "month string, token string, freq long, prev_freq long, acceleration long")
    got = [(r["rank"], r.token) for r in trends.top_accelerators(acc, 3).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "d")]


def test_keyword_threshold_is_strict(spark):
    rows = [(2001, 1, "2001-10", "merger", 20001, 1, 10001), (2001, 2, "2001-10", "audit", 10001, 1, 10000),
            (2001, 3, "2001-10", "one", 30001, 1, 30000), (2001, 4, "2001-11", "x", 5, None, None)]
    t = spark.createDataFrame(rows, "year int, rank int, month string, token string, freq long, "
                                    "prev_freq long, acceleration long")
    assert [(r.month, r.tokens) for r in trends.month_keywords(t).collect()] == [("2001-10", ["merger"])]


def test_keyword_match_substring_and_whole_word(spark):
    from tidemark.functions.sentiment import Lexicon
    lex = Lexicon({})
    body = "The AUDITOR saw the merger. Merger, merger! Nothing here."
    mb = spark.createDataFrame([("f", "2001-10", "s", "r", body)],
                               "file string, month string, sender string, recipient string, body string")
    kw = spark.createDataFrame([("2001-10", ["merger", "audit"])], "month string, tokens array<string>")
    sents = sentiment.email_sentences(mb)
    got = [(r.tokens, r.token_count) for r in
           sentiment.keyword_sentiment(sents, kw, lex).orderBy("sentence_no").collect()]
    assert got == [(["merger", "audit"], 2), (["merger"], 1)]
    whole = [(r.tokens, r.token_count) for r in
             sentiment.keyword_sentiment(sents, kw, lex, whole_word=True).orderBy("sentence_no").collect()]
    assert whole == [(["merger"], 1), (["merger"], 1)]


def test_keyword_on_second_line_is_found(spark):
    from tidemark.functions.sentiment import Lexicon
    mb = spark.createDataFrame([("f", "2001-10", "s", "r", "Hello there\nthe merger is off")],
                               "file string, month string, sender string, recipient string, body string")
    kw = spark.createDataFrame([("2001-10", ["merger"])], "month string, tokens array<string>")
    ks = sentiment.keyword_sentiment(sentiment.email_sentences(mb), kw, Lexicon({}))
    assert ks.count() == 1


def test_report_thresholds_are_inclusive(spark):
    rows = [(2001, "2001-10", ["a", "b"], 2, "s1", "x", "r", -0.7, "f1", 0),
            (2001, "2001-10", ["a", "b"], 2, "s2", "x", "r", -0.6999, "f1", 1),
            (2001, "2001-10", ["a"], 1, "s3", "x", "r", -0.9, "f1", 2),
            (2001, "2001-10", ["a", "b"], 2, "s1", "x", "r", -0.7, "f2", 0),
            (2001, "2001-10", ["a", "b"], 2, "s1", "x", "r2", -0.7, "f3", 0)]
    from tidemark import schemas
    ks = spark.createDataFrame(rows, schemas.KEYWORD_SENTENCES)
    got = sorted((r.sentence, r.recipient) for r in sentiment.negative_report(ks).collect())
    assert got == [("s1", "r"), ("s1", "r2")]


def test_sentences_keep_marks_and_skip_blank_bodies(spark):
    mb = spark.createDataFrame(
        [("a", "2001-01", "s", "r", "One. Two!  Three?\nstill three.\u2028Four\nfive"),
         ("b", "2001-01", "s", "r", "   \n "), ("c", None, "s", "r", "No month.")],
        "file string, month string, sender string, recipient string, body string")
    got = [(r.file, r.sentence_no, r.sentence) for r in
           sentiment.email_sentences(mb).orderBy("file", "sentence_no").collect()]
    assert got == [("a", 0, "One."), ("a", 1, "Two!"), ("a", 2, "Three?"), ("a", 3, "still three."),
                   ("a", 4, "Four\nfive")]


def test_stopword_set_ignores_order_and_repeats(spark):
    sw = spark.createDataFrame([("the", "english"), ("the", "extra"), ("[IMAGE]", "extra"), ("\n", "extra")],
                               "word string, source string")
    names = spark.createDataFrame([("Ann", "female"), ("Ann", "male"), ("Bo-Lin", "male")],
                                  "name string, gender string")
    got = sorted(r.word for r in cleaning.stopword_set(sw, names).collect())
    assert got == sorted(["the", "[IMAGE]", "\n", "ann", "bo-lin"])
    again = sorted(r.word for r in cleaning.stopword_set(sw.orderBy(F.desc("word")), names).collect())
    assert again == got
