"""Web archives (WARC 1.1) written and read as tables of record chunks.

A payload is never handled as one piece.  Writing turns it into rows of record
id and chunk number; each row becomes an archive record of bounded size, the
later ones as ``continuation`` segments as the format defines them.  Reading
streams the files in blocks and carries one running digest per record, so memory
stays bounded by the chunk size however long a record is.

Payloads seen before are stored as ``revisit`` records, which only refer to the
record that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
ROWS = 64
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Length of the payload that a revisit record refers to; readers may ignore it.
FULL_LENGTH = "WARC-X-Payload-Length"
PAGE = "urn:page:"
# Tasks that the pages of one common payload are dealt to.
PARTS = 16
CHUNKS = "record_id long, chunk_no int, record binary"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, intact boolean")


def record_chunks(page: int | None, url: str | None, payload: memoryview, digest: str,
                  refers_to: int | None, date: str) -> Iterator[tuple[int, bytes]]:
    """(chunk number, archive record) for each chunk of a page's payload.

    Records are named after their page; one without an id gets a random name.
    """
    own = uuid.uuid4().urn if page is None else f"{PAGE}{page}"

    def record(kind: str, name: str, block: memoryview, *fields: str) -> bytes:
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>",
                 f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'urn:none', safe=SAFE)}",
                 f"Content-Length: {len(block)}", *fields]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + bytes(block)

    full = f"WARC-Payload-Digest: sha1:{digest}"
    if refers_to is not None:
        yield 1, record("revisit", own, payload[:0], full, f"WARC-Profile: {IDENTICAL}",
                        f"WARC-Refers-To: <{PAGE}{refers_to}>", f"{FULL_LENGTH}: {len(payload)}")
        return
    running = hashlib.sha1()
    count = max(1, -(-len(payload) // CHUNK))
    for k in range(1, count + 1):
        block = payload[(k - 1) * CHUNK:k * CHUNK]
        running.update(block)
        fields = ["Content-Type: text/html"]
        if count > 1:
            fields += [f"WARC-Segment-Number: {k}", f"WARC-X-Digest-So-Far: sha1:{_base32(running)}"]
        if k > 1:
            fields.append(f"WARC-Segment-Origin-ID: <{own}>")
        if k == count > 1:
            fields.append(f"WARC-Segment-Total-Length: {len(payload)}")
        if k == 1:
            yield k, record("response", own, block, full, *fields)
        else:
            yield k, record("continuation", f"{own}:{k}", block, *fields)


# Characters that a URI may hold; all others, line ends above all, are escaped.
SAFE = "!#$%&'()*+,/:;=?@[]~"


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _chunks(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for page, url, payload, digest, refers_to in zip(*columns):
                payload = memoryview(payload.as_buffer() or b"")
                digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                for k, record in record_chunks(page.as_py(), url.as_py(), payload, digest,
                                               refers_to.as_py(), date):
                    rows.append((page.as_py(), k, record))
                    if len(rows) == ROWS:
                        yield _batch(rows)
                        rows = []
        if rows:
            yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    record_id, chunk_no, record = zip(*rows)
    return pa.RecordBatch.from_pydict({
        "record_id": pa.array(record_id, pa.int64()), "chunk_no": pa.array(chunk_no, pa.int32()),
        "record": pa.array(record, pa.binary())})


def with_first_payload(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the greatest page id with the same payload, if another.

    Pages without an id revisit too, but are never revisited.  Only the ids of
    repeated payloads are joined, not the payloads themselves, and those of a common
    payload meet in several tasks.
    """
    keys = pages.select("page_id", "digest", F.octet_length("payload").alias("size"))
    latest = (keys.where(F.col("size") >= least_bytes).groupBy("digest", "size")
                  .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1 AND refers_to IS NOT NULL")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    revisits = (keys.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int"))
                    .join(latest, ["digest", "size", "part"]).where("page_id IS NULL OR page_id < refers_to")
                    .select(F.col("page_id").alias("id"), F.col("digest").alias("payload_hash"), "refers_to").distinct())
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("payload_hash"))
    return pages.join(revisits, same, "left").drop("id", "payload_hash")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 0, date: str | None = None) -> None:
    """Write one archive record per page to gzipped WARC files under ``path``.

    The payload is the html in UTF-8, empty if null.  Of pages with equal
    payloads of at least ``least_bytes``, that with the greatest id holds the
    payload and the others revisit it.  A null url becomes ``urn:none``.  Rows
    that share an id each get a record, as do rows without an id; where no page of
    a payload has an id, each holds it.  ``date`` is the capture time, by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # The text writer copies bytes as they are; the separator ends each record.
    (with_first_payload(rows, least_bytes).mapInArrow(_chunks(date), CHUNKS)
        .select(F.col("record").cast("string"))
        .write.option("lineSep", END).option("compression", "gzip").text(path))


def read_records(stream) -> Iterator[tuple]:
    """Page records of one archive, from a binary stream read in blocks."""
    open_record = None  # the record whose segments are still to come
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        kind, left = fields["WARC-Type"], int(fields["Content-Length"])
        if kind != "continuation":
            open_record = (_page(fields["WARC-Record-ID"]), hashlib.sha1(), fields)
        page, running, first = open_record
        total = left if kind != "continuation" else total + left
        while left:
            block = stream.read(min(left, CHUNK))
            if not block:
                raise ValueError(f"archive ends inside the record of page {page}")
            running.update(block)
            left -= len(block)
        digest = first["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield page, int(fields[FULL_LENGTH]), digest, kind, _page(fields["WARC-Refers-To"]), True
        elif "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields:
            yield page, total, _base32(running), "response", None, _base32(running) == digest


def _page(uri: str) -> int | None:
    name = uri.strip("<>")
    return int(name.removeprefix(PAGE)) if name.startswith(PAGE) else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
    records = read_records(_Buffered(_Blocks(batches)))
    while rows := list(islice(records, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


class _Blocks:
    """The bytes of archives whose text was split at ``END``, one part a read."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.parts = (part for batch in batches for part in batch.column("part"))

    def read(self, _size: int) -> bytes:
        part = next(self.parts, None)
        return b"" if part is None else part.as_py() + END.encode()


class _Buffered:
    """Lines and blocks from a stream, with at most two blocks in memory."""

    def __init__(self, raw):
        self.raw, self.block, self.at = raw, b"", 0

    def read(self, size: int) -> bytes:
        if self.at == len(self.block):
            self.block, self.at = self.raw.read(CHUNK), 0
        out = self.block[self.at:self.at + size]
        self.at += len(out)
        return out

    def readline(self) -> bytes:
        end = self.block.find(b"\n", self.at) + 1
        while not end:
            more = self.raw.read(CHUNK)
            self.block, self.at = self.block[self.at:] + more, 0
            end = self.block.find(b"\n") + 1 or (0 if more else len(self.block))
            if not more:
                break
        out = self.block[self.at:end]
        self.at = end
        return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record of the archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) are those of the
    full payload; ``intact`` tells whether the bytes read have the digest that
    the record names.  Spark reads the files, so any storage it knows will do.
    """
    # A gzipped file is never split, so its parts reach one task in their order.
    parts = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(path)
    return parts.select(F.col("value").cast("binary").alias("part")).mapInArrow(_read, RECORDS)
