"""Web archives of individually compressed WARC records that share a dictionary.

Each archive file begins with a skippable Zstandard frame that holds a dictionary
built from its first records.  Every record follows as a frame of its own, so one
record can be read without the others, and small ones still compress well.  Each
Spark task writes and reads whole files on the shared file system.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workdir import fresh_dir, stored

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
DICTIONARY_RECORDS = 300
DICTIONARY_SAMPLE_BYTES = 8 << 20
REVISIT_FROM_BYTES = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, local or shared, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _name(page: str | None) -> str:
    return "<urn:page:none>" if page is None else f"<urn:page:id:{quote(page, safe='')}>"


def _page(name: str) -> str | None:
    return None if name == "<urn:page:none>" else unquote(name[len("<urn:page:id:"):-1])


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {_name(page)}", f"WARC-Date: {written}",
              f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url)}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; with too few records to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_archive(records: Iterable[bytes], out) -> int:
    """Dictionary frame and one frame per record, to a binary stream; returns the records."""
    records = iter(records)
    first, size = [], 0
    for r in islice(records, DICTIONARY_RECORDS):
        first.append(r)
        size += len(r)
        if size >= DICTIONARY_SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    n = 0
    for r in chain(first, records):
        out.write(compressor.compress(r))
        n += 1
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an archive's binary stream."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(source.read(size))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline():  # the version line
        fields = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every row of ``pages`` under ``folder``; returns (path, records) per file.

    Of equal payloads of ``REVISIT_FROM_BYTES`` or more, the page with the smallest
    key is stored and the others refer to it.  Null payloads are empty.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("k"), F.col(url).cast("string").alias("u"), body.alias("b"),
                        F.sha2(body, 256).alias("d"), (F.octet_length(body) >= REVISIT_FROM_BYTES).alias("large"))
    first = stored(rows.where("large").groupBy("d").agg(F.min("k").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("d", "first"), "repeated-payloads")
    linked = rows.join(first, "d", "left").select(
        F.col("k").cast("string"), "u", "b", F.when(F.col("k") > F.col("first"), F.col("first")).cast("string").alias("r"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = lambda v: None if pd.isna(v) else v
        records = (record(none(k), none(u), b.encode(), none(r), written)
                   for batch in batches for k, u, b, r in zip(batch["k"], batch["u"], batch["b"], batch["r"]))
        head = next(records, None)
        if head is None:
            return
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"  # a repeated task writes another file
        system, place = _open(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place) as out:
            n = write_archive(chain([head], records), out)
        yield pd.DataFrame({"path": [path], "records": [n]})

    return stored(linked.mapInPandas(archive, "path string, records long"), "archives")


def read(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """One row per record of the files in ``archives.path``, in columns ``RECORD``.

    Sizes and digests of stored payloads are computed from the payload itself;
    those of revisits come from their headers.
    """
    def rows(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        page, kind = _page(fields["WARC-Record-ID"]), fields["WARC-Type"]
        if kind == "response":
            size, digest, other = len(payload), hashlib.sha256(payload).hexdigest(), None
        else:
            size = int(re.search(rb"Content-Length: (\d+)", http).group(1))
            digest, other = fields["WARC-Payload-Digest"].removeprefix("sha256:"), _page(fields["WARC-Refers-To"])
        return page, fields.get("WARC-Target-URI"), size, digest, kind, other

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            system, place = _open(path)
            with system.open_input_stream(place) as source:
                found = (rows(*r) for r in read_archive(source))
                while part := list(islice(found, 5000)):
                    yield pd.DataFrame(part, columns=columns)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInPandas(unpack, RECORD)


def round_trip(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    spark = pages.sparkSession
    kind = pages.schema[key].dataType
    found = read(spark, write(pages, fresh_dir(spark, "warc"), key))
    return found.select(F.col("page_id").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"), "url")
