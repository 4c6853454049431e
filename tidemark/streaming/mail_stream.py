"""Incremental mail jobs: raw mail arriving as files, tables kept current.

``readStream`` picks up new files of raw mail; each micro-batch goes through
``foreachBatch`` into :func:`apply_batch`, which maintains, under one state
folder:

``emails``     the emails table keyed by file (plus the raw message that won),
               partitioned by UTC send month and a hash bucket of the file;
``diffs``      the emails that each batch added and those that they replaced, as
               long as the partitions of ``emails`` do not have them;
``counts``     (month, token, freq) of the kept 1999-2001 cleaned mail,
               partitioned by month;
``trends``     the yearly keyword trends, partitioned by year;
``keywords``   the month keywords the stored sentences were built with;
``sentences``  the keyword sentences, partitioned by year and month;
``senders``    on request, the bursts in which senders write (see ``burst_log``).

Per batch only what the batch touches is written: its new emails are logged, and
readers leave out those that they replaced, so the text of the other emails is not
written again.  The log goes into the (month, bucket) partitions when a tenth of
the rows are out of date or many batches are waiting.  Rewritten are the months whose counts change (from the emails
whose winning message changed: the old version's tokens are taken off and
the new version's added) and the trend years of those months; the sentence
months whose keywords changed, rebuilt from those months' email partitions;
and the sentence months whose emails changed, updated by dropping the
changed files' sentences and adding the new versions'.  A file that arrives
again keeps its smallest raw message, whichever batch brings it.

Exactly once: the stream's checkpoint records which files each batch read,
and every step of :func:`apply_batch` is idempotent (one logged change set, and
counts recomputed from the stored tables and the batch; the keyword table is
written last, so a replay still sees which months need rebuilding), so a
batch re-run after a failure gives the same tables.  New partitions are stored
whole beside a table before they replace its own, so no plan reads a path it is
replacing, and the next batch first completes a replacement that was cut off.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.functions import mail as mf
from tidemark.functions.sentiment import Lexicon
from tidemark.operators import cleaning, mail, sentiment, trends
from tidemark.streaming import burst_log
from tidemark.workdir import checkpoint_root

EMAIL_STATE = schemas.EMAIL_STATE
COUNT_LOG = schemas.COUNT_LOG
LAYOUT = "version int, buckets int"

# The log is merged into the emails' partitions once it spans this many batches, or
# once one row in STALE_SHARE is out of date.
MAX_LOGGED = 64
STALE_SHARE = 10

MAINTAINED = ("emails", "counts", "trends", "sentences")  # "bursts" can be added


@dataclass
class MailStreamConfig:
    """What the stream maintains and with which parameters."""

    state_dir: str
    stop: list[str] = field(default_factory=list)
    lexicon: Lexicon | None = None
    maintain: tuple[str, ...] = MAINTAINED
    buckets: int = 64
    lo: int = 1999
    hi: int = 2001
    top_n: int = 100
    min_acceleration: int = 10000
    burst_gap: int = 3600
    burst_emails: int = 3
    logged: list[int] = field(default_factory=list, repr=False)  # batches whose log this run wrote

    def path(self, table: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{table}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("file"), F.lit(buckets)).cast("int")


def _stored_buckets(spark: SparkSession, cfg: MailStreamConfig) -> int | None:
    """The bucket count that the stored emails have, or None before the first batch."""
    if not _exists(spark, cfg.path("layout")):
        return None
    return spark.read.schema(LAYOUT).parquet(cfg.path("layout")).orderBy(F.desc("version")).first()["buckets"]


def _email_path(spark: SparkSession, cfg: MailStreamConfig) -> str:
    """The emails table in its current layout."""
    return cfg.path(f"emails-{_stored_buckets(spark, cfg) or cfg.buckets}")


def _partitions(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The emails as last merged into partitions; ``added`` is the batch that brought a row."""
    return (_read(spark, _email_path(spark, cfg), EMAIL_STATE)
            .withColumn("added", F.coalesce("added", F.lit(-1).cast("long"))))


def _waiting(spark: SparkSession, cfg: MailStreamConfig) -> list[int]:
    """Batches whose logged changes the partitions do not have yet."""
    if not _exists(spark, cfg.path("diffs")):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cfg.path("diffs"))
    folders = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    batches = sorted(int(f.getPath().getName().removeprefix("batch_id=")) for f in folders)
    if not batches:
        return []
    # A merge takes every batch logged so far, so the newest row tells which ones.
    merged = _partitions(spark, cfg).agg(F.max("added")).first()[0]
    return [b for b in batches if (merged is None or b > merged) and _exists(spark, f"{_log(cfg, b)}/new/_SUCCESS")]


def _log(cfg: MailStreamConfig, batch_id: int) -> str:
    return cfg.path(f"diffs/batch_id={batch_id}")


def _read_log(spark: SparkSession, cfg: MailStreamConfig, batches: list[int], side: str) -> DataFrame:
    return spark.read.schema(EMAIL_STATE).parquet(*[f"{_log(cfg, b)}/{side}" for b in batches])


def _emails(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The emails table: its partitions and the log, without the rows that were replaced."""
    rows, batches = _partitions(spark, cfg), _waiting(spark, cfg)
    if not batches:
        return rows
    replaced = _read_log(spark, cfg, batches, "old").select("file", "added")
    return (rows.unionByName(_read_log(spark, cfg, batches, "new"))
            .join(replaced, ["file", "added"], "left_anti").select(*EMAIL_STATE.fieldNames()))


def _merge_log(spark: SparkSession, cfg: MailStreamConfig) -> None:
    """Bring the partitions up to date with the log when it is due."""
    batches = _waiting(spark, cfg)
    if batches:
        new, old = (_read_log(spark, cfg, batches, side) for side in ("new", "old"))
        if len(batches) < MAX_LOGGED and old.count() * STALE_SHARE < _partitions(spark, cfg).count() + new.count():
            return
        parts = new.select("month", "bucket").unionByName(old.select("month", "bucket")).distinct().checkpoint(eager=True)
        emails = _emails(spark, cfg)
        in_parts = emails["month"].eqNullSafe(parts["month"]) & (emails["bucket"] == parts["bucket"])
        _overwrite_partitions(spark, emails.join(F.broadcast(parts), in_parts, "left_semi"), _email_path(spark, cfg),
                              ["month", "bucket"], [tuple(p) for p in parts.collect()])
    while cfg.logged:
        _delete(spark, _log(cfg, cfg.logged.pop(0)))


def _use_buckets(spark: SparkSession, cfg: MailStreamConfig) -> None:
    """Deal the stored emails into ``cfg.buckets`` buckets if they have another number.

    The new layout is written whole beside the old one before it comes into use.
    """
    known = _stored_buckets(spark, cfg)
    if known == cfg.buckets:
        return
    version = 0
    if known is not None:
        version = spark.read.schema(LAYOUT).parquet(cfg.path("layout")).count()
        emails = _emails(spark, cfg).withColumn("bucket", _bucket(cfg.buckets))
        (emails.repartition("month", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month", "bucket").parquet(cfg.path(f"emails-{cfg.buckets}")))
    spark.range(1).select(F.lit(version).alias("version"), F.lit(cfg.buckets).alias("buckets")).write.mode(
        "append").parquet(cfg.path("layout"))


def _partition_path(path: str, columns: list[str], values: tuple) -> str:
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(columns, values)]
    return "/".join([path.rstrip("/")] + parts)


def _overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, columns: list[str],
                          touched: list[tuple], cluster: bool = True) -> None:
    """Replace exactly the ``touched`` partitions of ``path`` with ``df``'s rows.

    Without ``columns`` the table is replaced whole.  ``df`` may read ``path``: its
    rows are stored beside the table before any file there is replaced.  A touched
    partition that receives no rows is replaced by an empty one.  With ``cluster``
    rows are clustered by the partition columns first, so each partition is written
    as one file; that is for the state tables whose partitions stay a bounded
    size (a bucket of a month's files, a month of counts, a year of trends).
    """
    pending = f"{path}.pending"
    df.write.mode("overwrite").parquet(f"{pending}/rows")
    _note(spark, pending, json.dumps({"columns": columns, "touched": touched, "cluster": cluster}))
    _replace_pending(spark, path)
    _delete(spark, f"{pending}/note")
    _delete(spark, pending)


def _note(spark: SparkSession, pending: str, text: str) -> None:
    """Say what is to be done with the rows stored in ``pending``; an empty text means nothing."""
    spark.range(1).select(F.lit(text).alias("value")).write.mode("overwrite").text(f"{pending}/note")


def _replace_pending(spark: SparkSession, path: str) -> bool:
    """Carry out the replacement stored beside ``path``, if there is one.

    Doing it again gives the same table, however far an earlier attempt came.
    """
    pending = f"{path}.pending"
    if not _exists(spark, f"{pending}/note/_SUCCESS"):
        return False
    note = spark.read.text(f"{pending}/note").first()
    if note is None or not note["value"]:
        return False
    todo = json.loads(note["value"])
    columns, rows = todo["columns"], spark.read.parquet(f"{pending}/rows")
    out = rows.repartition(*columns) if todo["cluster"] else rows
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    if todo["touched"]:
        written = {tuple(r) for r in rows.select(*columns).distinct().collect()}
        empty = spark.createDataFrame([], rows.schema).drop(*columns)
        for values in map(tuple, todo["touched"]):
            if values not in written:
                empty.write.mode("overwrite").parquet(_partition_path(path, columns, values))
    return True


def _complete_replacements(spark: SparkSession, cfg: MailStreamConfig) -> None:
    """Finish what a batch that was cut off had begun to replace."""
    for path in (_email_path(spark, cfg), *map(cfg.path, ("counts", "trends", "sentences", "keywords"))):
        if _replace_pending(spark, path):
            _note(spark, f"{path}.pending", "")


def _tokens_of(emails: DataFrame, stop: list[str], lo: int, hi: int) -> DataFrame:
    clean = cleaning.clean_by_year(cleaning.clean_bodies(emails, stop), lo, hi)
    return trends.monthly_tokens(clean)


def _diff(raw: DataFrame, before: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(new winning rows, the stored rows they replace) for one batch, given the
    stored rows of its files."""
    held = before.select("file", F.col("message").alias("_held"))
    changed = (raw.join(held, "file", "left").where(F.col("_held").isNull() | (F.col("message") < F.col("_held")))
               .select("file", "message", "bucket"))
    new_rows = (mail.to_emails(mail.parse_headers(changed, carry=("message", "bucket")),
                               carry=("message", "bucket"))
                .withColumn("month", mf.calendar_month("date_time"))
                .withColumn("added", F.lit(batch_id).cast("long"))
                .select(*EMAIL_STATE.fieldNames()))
    replaced = (before.join(raw.select("file", F.col("message").alias("_new")), "file")
                .where(F.col("_new") < F.col("message")))
    return new_rows, replaced.select(*EMAIL_STATE.fieldNames())


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, cfg: MailStreamConfig) -> None:
    """Fold one batch of raw rows ``(file, message)`` into the maintained tables.

    The batch's change set (new winning emails and the rows they replace) is
    stored under its batch id before anything else is written, and a replay
    of the same batch reuses it; count partitions record the last batch
    applied to them.  So a batch that fails part way and is run again ends
    with the same tables as one clean run.
    """
    checkpoint_root(spark)
    _complete_replacements(spark, cfg)
    _use_buckets(spark, cfg)
    diff_dir = _log(cfg, batch_id)
    replayed = _exists(spark, f"{diff_dir}/new/_SUCCESS")
    if replayed:
        new_rows = _read(spark, f"{diff_dir}/new", EMAIL_STATE)
        old_rows = _read(spark, f"{diff_dir}/old", EMAIL_STATE)
    else:
        # Cached, not checkpointed: the batch is re-readable from its files.
        raw = (mail.dedupe_raw_mail(batch.select("file", "message"))
               .withColumn("bucket", _bucket(cfg.buckets))
               ).cache()
        touched = sorted(r[0] for r in raw.select("bucket").distinct().collect())
        month_or_none = F.coalesce("month", F.lit(""))
        stored = _emails(spark, cfg).where(F.col("bucket").isin(touched))
        # Only file names are read and moved to find the stored versions of the batch's files.
        # Both caches are filled before they are joined, so that their true size decides how.
        held = (stored.select("file", month_or_none.alias("m")).join(raw.select("file"), "file", "left_semi")).cache()
        months = sorted(r["m"] for r in held.select("m").distinct().collect())
        before = stored.where(month_or_none.isin(months)).join(held.select("file"), "file", "left_semi").cache()
        before.count()
        new_rows, old_rows = _diff(raw, before, batch_id)
        old_rows.write.mode("overwrite").parquet(f"{diff_dir}/old")
        new_rows.write.mode("overwrite").parquet(f"{diff_dir}/new")
        before.unpersist()
        held.unpersist()
        raw.unpersist()
        new_rows = _read(spark, f"{diff_dir}/new", EMAIL_STATE)
        old_rows = _read(spark, f"{diff_dir}/old", EMAIL_STATE)
    if new_rows.isEmpty():
        if not replayed:
            _delete(spark, diff_dir)
    else:
        if not replayed:
            cfg.logged.append(batch_id)
        _apply_changes(spark, cfg, batch_id, new_rows, old_rows)
    # Last, since a batch that is run again needs its log until all tables are up to date.
    _merge_log(spark, cfg)


def _apply_changes(spark: SparkSession, cfg: MailStreamConfig, batch_id: int,
                   new_rows: DataFrame, old_rows: DataFrame) -> None:
    """Bring every table made from the emails up to date with one batch's change set."""
    # A new version can move a file to another month, so the replaced rows' months count too.
    both = new_rows.select("month").unionByName(old_rows.select("month")).distinct()
    months_or_none = [r["month"] for r in both.collect()]
    email_months = sorted({m for m in months_or_none if m is not None and cfg.lo <= int(m[:4]) <= cfg.hi})
    trend_years: list[int] = []
    if any(t in cfg.maintain for t in ("counts", "trends", "sentences")):
        delta = (_tokens_of(old_rows, cfg.stop, cfg.lo, cfg.hi).withColumn("d", F.lit(-1))
                 .unionByName(_tokens_of(new_rows, cfg.stop, cfg.lo, cfg.hi).withColumn("d", F.lit(1)))
                 .groupBy("month", "token").agg(F.sum("d").cast("long").alias("freq"))
                 .where(F.col("freq") != 0)).cache()
        months = sorted(r[0] for r in delta.select("month").distinct().collect())
        count_path = cfg.path("counts")
        current = _read(spark, count_path, COUNT_LOG).where(F.col("month").isin(months))
        done = {r[0] for r in current.where(F.col("applied_batch") >= batch_id)
                .select("month").distinct().collect()}
        pending = [m for m in months if m not in done]
        if pending:
            summed = (current.where(F.col("month").isin(pending)).select("month", "token", "freq")
                      .unionByName(delta.where(F.col("month").isin(pending)))
                      .groupBy("month", "token").agg(F.sum("freq").alias("freq"))
                      .where(F.col("freq") > 0)
                      .withColumn("applied_batch", F.lit(batch_id).cast("long")))
            _overwrite_partitions(spark, summed, count_path, ["month"], [(m,) for m in pending])
        delta.unpersist()
        trend_years = sorted({int(m[:4]) for m in months})
        if trend_years and ("trends" in cfg.maintain or "sentences" in cfg.maintain):
            counts = _read(spark, count_path, COUNT_LOG).select("month", "token", "freq")
            year_counts = counts.where(F.substring("month", 1, 4).cast("int").isin(trend_years))
            _overwrite_partitions(spark, trends.keyword_trends(year_counts, cfg.top_n), cfg.path("trends"), ["year"],
                                  [(y,) for y in trend_years])

    if "sentences" in cfg.maintain and cfg.lexicon is not None:
        refresh_sentences(spark, cfg, trend_years, email_months, new_rows, old_rows)
    if "bursts" in cfg.maintain:
        burst_log.update(spark, cfg.path("senders"), batch_id, new_rows, old_rows, cfg.burst_gap, cfg.burst_emails)


def refresh_sentences(spark: SparkSession, cfg: MailStreamConfig, trend_years: list[int],
                      email_months: list[str], new_rows: DataFrame, old_rows: DataFrame) -> None:
    """Bring the keyword sentences up to date after one batch.

    Months whose keyword list changed are rebuilt from their email
    partitions; months where only emails changed keep their other sentences
    and swap the changed files' sentences for the new versions'.
    """
    kw_path = cfg.path("keywords")
    old_kw = _read(spark, kw_path, schemas.MONTH_KEYWORDS)
    in_years = F.substring("month", 1, 4).cast("int").isin(trend_years)
    trend_rows = _read(spark, cfg.path("trends"), schemas.TRENDS).where(F.col("year").isin(trend_years))
    keywords = (old_kw.where(~in_years)
                .unionByName(trends.month_keywords(trend_rows, cfg.min_acceleration))).checkpoint(eager=True)
    o, n = old_kw.alias("o"), keywords.alias("n")
    differs = (o.join(n, F.col("o.month") == F.col("n.month"), "full_outer")
               .where(~F.col("o.tokens").eqNullSafe(F.col("n.tokens")))
               .select(F.coalesce("o.month", "n.month").alias("month")))
    rebuilt = sorted(r[0] for r in differs.collect())
    updated = [m for m in email_months if m not in set(rebuilt)]
    if not rebuilt and not updated:
        return
    emails = _emails(spark, cfg)

    def keyword_sentences(mail_rows: DataFrame) -> DataFrame:
        bodies = mail.month_bodies(mail_rows.drop("message", "bucket", "month", "added"))
        return sentiment.keyword_sentiment(sentiment.email_sentences(bodies, keywords), keywords, cfg.lexicon)

    parts = [keyword_sentences(emails.where(F.col("month").isin(rebuilt)))]
    if updated:
        changed_files = new_rows.select("file").unionByName(old_rows.select("file")).distinct()
        current = (_read(spark, cfg.path("sentences"), schemas.KEYWORD_SENTENCES)
                   .where(F.col("month").isin(updated)).join(changed_files, "file", "left_anti"))
        parts += [current, keyword_sentences(new_rows.where(F.col("month").isin(updated)))]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    touched = [(int(m[:4]), m) for m in rebuilt + updated]
    # A month of keyword sentences can be large, so it is written by many tasks.
    _overwrite_partitions(spark, result, cfg.path("sentences"), ["year", "month"], touched, cluster=False)
    _overwrite_partitions(spark, keywords, kw_path, [], [], cluster=False)


def start(spark: SparkSession, source_dir: str, checkpoint_dir: str, cfg: MailStreamConfig,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over raw-mail Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schemas.MAIL_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, cfg)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_available(spark: SparkSession, source_dir: str, checkpoint_dir: str, cfg: MailStreamConfig,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every file present now, then stop; a later call resumes."""
    query = start(spark, source_dir, checkpoint_dir, cfg, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_emails(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The maintained emails table."""
    return _emails(spark, cfg).select(*mail.EMAIL_COLUMNS)


def read_counts(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The maintained (month, token, freq) counts."""
    return (_read(spark, cfg.path("counts"), COUNT_LOG).where(F.col("freq") > 0)
            .select("month", "token", "freq"))


def read_trends(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The maintained yearly trends."""
    return _read(spark, cfg.path("trends"), schemas.TRENDS).select(*schemas.TRENDS.fieldNames())


def read_sentences(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The maintained keyword sentences."""
    return _read(spark, cfg.path("sentences"), schemas.KEYWORD_SENTENCES).select(
        *schemas.KEYWORD_SENTENCES.fieldNames())


def read_bursts(spark: SparkSession, cfg: MailStreamConfig) -> DataFrame:
    """The maintained bursts of senders."""
    return burst_log.read(spark, cfg.path("senders"))
