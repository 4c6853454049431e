"""The incremental mail jobs equal the batch jobs over the same rows.

All messages below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tidemark import schemas
from tidemark.functions.sentiment import Lexicon
from tidemark.operators import cleaning, mail, sentiment, trends
from tidemark.streaming import mail_stream

STOP = ["the", "and", "a", "of"]
LEX = Lexicon({"loss": -1.5, "fraud": -3.0, "good": 2.0}, frozenset({"very"}), frozenset(), frozenset({"not"}))


def _msg(day: str, body: str, sender: str = "ann.lee@example.com") -> str:
    return (f"Date: {day}\nFrom: {sender}\nTo: bo.kim@example.com\nSubject: s\n"
            f"Mime-Version: 1.0\n\n{body}")


ROWS = [
    ("m/1.", _msg("Mon, 1 Oct 2001 10:00:00 -0700", "merger merger audit. The merger is a fraud!")),
    ("m/2.", _msg("Tue, 2 Oct 2001 10:00:00 -0700", "merger audit loss. Very good merger.")),
    ("m/3.", _msg("Wed, 5 Sep 2001 10:00:00 -0700", "merger audit memo.")),
    ("m/4.", _msg("Thu, 6 Sep 2001 10:00:00 -0700", "quiet memo day.")),
    ("m/5.", _msg("Fri, 1 Jan 2044 10:00:00 +0000", "merger merger merger merger.")),
    ("m/6.", None),
    ("m/7.", _msg("unknown", "merger without a date.")),
    ("m/8.", _msg("Mon, 1 Oct 2001 11:00:00 -0700", "audit audit merger fraud loss!")),
]
# Later arrivals: an exact repeat, a smaller copy of m/2 (wins), a larger one
# of m/1 (loses), a new October mail, and mail for a past month.
LATE = [
    ROWS[0],
    ("m/2.", _msg("Tue, 2 Oct 2001 10:00:00 -0700", "merger audit loss. Very good merger.")[:-1]),
    ("m/1.", ROWS[0][1] + " "),
    ("m/9.", _msg("Wed, 3 Oct 2001 10:00:00 -0700", "merger audit merger fraud loss. Not good.")),
    ("m/10.", _msg("Sat, 1 Sep 2001 10:00:00 -0700", "audit audit audit memo.")),
    # A smaller copy of m/3 dated a month later: the file moves from September to October.
    ("m/3.", _msg("Tue, 2 Oct 2001 09:00:00 -0700", "merger audit memo, moved.")),
]


def _write_batches(spark, landing, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.MAIL_RAW).coalesce(1).write.parquet(os.path.join(landing, f"g{i:03d}"))


def _batch_result(spark, rows, min_acceleration):
    raw = spark.createDataFrame(rows, schemas.MAIL_RAW)
    emails = mail.extract_emails(raw)
    counts = trends.monthly_token_counts(trends.monthly_tokens(
        cleaning.clean_by_year(cleaning.clean_bodies(emails, STOP))))
    top = trends.keyword_trends(counts)
    ks = sentiment.keyword_sentiment(sentiment.email_sentences(mail.month_bodies(emails)),
                                     trends.month_keywords(top, min_acceleration), LEX)
    return emails, counts, top, ks


@pytest.mark.parametrize("per_trigger", [1, None])
def test_stream_equals_batch_after_restart(spark, tmp_store, per_trigger):
    landing, state, ckpt = (os.path.join(tmp_store, d) for d in ("in", "state", "ckpt"))
    cfg = mail_stream.MailStreamConfig(state_dir=state, stop=STOP, lexicon=LEX, min_acceleration=0,
                                       buckets=4)
    _write_batches(spark, landing, [ROWS[:4], ROWS[4:]])
    mail_stream.run_available(spark, os.path.join(landing, "*"), ckpt, cfg, per_trigger)
    # Stop, more files arrive (repeats and late mail), restart from the checkpoint.
    _write_batches(spark, landing + "_late", [LATE[:2], LATE[2:]])
    for name in sorted(os.listdir(landing + "_late")):
        os.rename(os.path.join(landing + "_late", name), os.path.join(landing, "h" + name))
    mail_stream.run_available(spark, os.path.join(landing, "*"), ckpt, cfg, per_trigger)
    # A restart with nothing new changes nothing.
    mail_stream.run_available(spark, os.path.join(landing, "*"), ckpt, cfg, per_trigger)

    emails, counts, top, ks = _batch_result(spark, ROWS + LATE, 0)
    assert rows_of_spark(mail_stream.read_emails(spark, cfg)) == rows_of_spark(emails)
    assert rows_of_spark(mail_stream.read_counts(spark, cfg)) == rows_of_spark(counts)
    assert rows_of_spark(mail_stream.read_trends(spark, cfg)) == rows_of_spark(top)
    got_ks = mail_stream.read_sentences(spark, cfg)
    assert rows_of_spark(got_ks) == rows_of_spark(ks.select(*got_ks.columns))
    assert got_ks.count() > 0
    # Mail dated 2044 is in the emails table but adds no counts.
    assert mail_stream.read_counts(spark, cfg).where(F.col("month") == "2044-01").count() == 0


def test_replayed_batch_changes_nothing(spark, tmp_store):
    """A batch run again under the same id (as after a failure) is a no-op."""
    cfg = mail_stream.MailStreamConfig(state_dir=os.path.join(tmp_store, "state"), stop=STOP,
                                       lexicon=LEX, min_acceleration=0, buckets=4)
    first = spark.createDataFrame(ROWS, schemas.MAIL_RAW)
    second = spark.createDataFrame(LATE, schemas.MAIL_RAW)
    mail_stream.apply_batch(spark, first, 0, cfg)
    mail_stream.apply_batch(spark, second, 1, cfg)
    snapshot = [rows_of_spark(f(spark, cfg)) for f in (mail_stream.read_emails, mail_stream.read_counts,
                                                       mail_stream.read_trends, mail_stream.read_sentences)]
    mail_stream.apply_batch(spark, second, 1, cfg)
    again = [rows_of_spark(f(spark, cfg)) for f in (mail_stream.read_emails, mail_stream.read_counts,
                                                    mail_stream.read_trends, mail_stream.read_sentences)]
    assert again == snapshot
    emails, counts, top, ks = _batch_result(spark, ROWS + LATE, 0)
    assert snapshot[1] == rows_of_spark(counts)


def _state(spark, cfg) -> tuple:
    return (rows_of_spark(mail_stream.read_emails(spark, cfg)), rows_of_spark(mail_stream.read_counts(spark, cfg)),
            rows_of_spark(mail_stream.read_trends(spark, cfg)))


def _config(tmp_store, name: str, buckets: int = 4) -> mail_stream.MailStreamConfig:
    return mail_stream.MailStreamConfig(os.path.join(tmp_store, name), stop=STOP, lexicon=LEX, buckets=buckets,
                                        min_acceleration=1)


def test_other_bucket_count_duplicates_nothing(spark, tmp_store):
    batch = spark.createDataFrame(ROWS, schemas.MAIL_RAW)
    few = _config(tmp_store, "s")
    mail_stream.apply_batch(spark, batch, 0, few)
    before = _state(spark, few)
    many = _config(tmp_store, "s", buckets=16)
    mail_stream.apply_batch(spark, batch, 1, many)
    assert _state(spark, many) == before == _state(spark, few)


def test_batch_stopped_half_way_and_run_again(spark, tmp_store, monkeypatch):
    first, second = (spark.createDataFrame(rows, schemas.MAIL_RAW) for rows in (ROWS, LATE))
    clean, broken = _config(tmp_store, "clean"), _config(tmp_store, "broken")
    for cfg in (clean, broken):
        mail_stream.apply_batch(spark, first, 0, cfg)
    mail_stream.apply_batch(spark, second, 1, clean)
    write = mail_stream._overwrite_partitions
    for done in range(1, 4):  # stops after one, two and three tables
        left = iter(range(done))

        def stopping(*args, left=left, **kwargs):
            if next(left, None) is None:
                raise RuntimeError("stopped half way")
            write(*args, **kwargs)

        monkeypatch.setattr(mail_stream, "_overwrite_partitions", stopping)
        with pytest.raises(RuntimeError):
            mail_stream.apply_batch(spark, second, 1, broken)
            raise RuntimeError("nothing left to write")
    monkeypatch.setattr(mail_stream, "_overwrite_partitions", write)
    mail_stream.apply_batch(spark, second, 1, broken)
    assert _state(spark, broken) == _state(spark, clean)
    assert rows_of_spark(mail_stream.read_sentences(spark, broken)) == rows_of_spark(mail_stream.read_sentences(spark, clean))


@pytest.mark.parametrize("table", ["emails", "counts", "keywords"])
def test_partitions_lost_while_replaced_come_back(spark, tmp_store, monkeypatch, table):
    """A batch dies when the old partitions are gone and the new ones not yet in place."""
    first, second = (spark.createDataFrame(rows, schemas.MAIL_RAW) for rows in (ROWS, LATE))
    cfg = _config(tmp_store, "state")
    mail_stream.apply_batch(spark, first, 0, cfg)
    replace = mail_stream._replace_pending

    def dying(spark, path):
        if table not in os.path.basename(path) or not os.path.exists(f"{path}.pending"):
            return replace(spark, path)
        columns = {"emails": ["month", "bucket"], "counts": ["month"], "keywords": []}[table]
        for values in spark.read.parquet(f"{path}.pending/rows").select(*columns).distinct().collect():
            mail_stream._delete(spark, mail_stream._partition_path(path, columns, tuple(values)))
        raise RuntimeError("died while replacing")

    monkeypatch.setattr(mail_stream, "_replace_pending", dying)
    with pytest.raises(RuntimeError, match="died while replacing"):
        mail_stream.apply_batch(spark, second, 1, cfg)
    monkeypatch.setattr(mail_stream, "_replace_pending", replace)
    mail_stream.apply_batch(spark, second, 1, cfg)

    emails, counts, top, ks = _batch_result(spark, ROWS + LATE, 1)
    assert _state(spark, cfg) == tuple(map(rows_of_spark, (emails, counts, top)))
    got = mail_stream.read_sentences(spark, cfg)
    assert rows_of_spark(got) == rows_of_spark(ks.select(*got.columns))


def test_new_mail_leaves_stored_emails_alone(spark, tmp_store):
    """What a batch writes depends on its own mail, not on how much is stored already."""
    cfg = _config(tmp_store, "state", buckets=1)
    batches = [ROWS[:4], [ROWS[7]], [LATE[4]], LATE[:4]]  # the last one replaces a stored email
    files = []
    for batch_id, rows in enumerate(batches):
        mail_stream.apply_batch(spark, spark.createDataFrame(rows, schemas.MAIL_RAW), batch_id, cfg)
        files.append({os.path.join(d, f) for d, _, names in os.walk(cfg.state_dir) for f in names
                      if f.endswith(".parquet") and ("/emails-" in d or "/diffs/" in d)})
    assert files[0] and files[0] <= files[1] <= files[2]
    emails, counts, top, _ = _batch_result(spark, sum(batches, []), 1)
    assert _state(spark, cfg) == tuple(map(rows_of_spark, (emails, counts, top)))
