"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

An archive file begins with a skippable frame that holds a Zstandard
dictionary built from the archive's own first records; each record follows as
a frame of its own, so that one record can be read without the others.  Spark's
text writer puts the frames into files, with an empty skippable frame (eight
ASCII bytes, which decoders pass over) as its line separator.  Files thus get
committed like any other output, on any file system that Spark writes to.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
# Copies of payloads shorter than this are stored again.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 64_000_000
# Bytes of records that a dictionary is built from, and its own size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1_500_000, 32_768
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload(html: Column) -> Column:
    return F.coalesce(html, F.lit("")).cast("binary")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) per row of ``pages``.

    Among equal payloads of at least REVISIT_BYTES, ``refers_to`` is the
    smallest page_id, and null on that page itself and on pages without an id.
    """
    seen = pages.select("page_id", F.sha2(payload(F.col("html")), 256).alias("digest"),
                        F.octet_length(payload(F.col("html"))).alias("size"))
    first = (seen.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return seen.join(first, "digest", "left").select(
        "page_id", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, body: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http + (body if refers_to is None else b"")
    revisit = "" if refers_to is None else f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {PROFILE}\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {''.join((url or 'about:blank').splitlines())}\r\n{revisit}"
            f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Type: application/http;msgtype=response\r\n"
            f"Content-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def _build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of the records; one of plain content where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    shared = _build_dictionary(first)
    content = shared.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    press = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True).compress
    for r in first:
        yield press(r)
    first.clear()
    for r in records:
        yield press(r)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    A null html is an empty payload.  A row whose payload another page with a
    smaller id also has becomes a revisit record that refers to it.  Rows with
    the same page_id and payload are all responses or all revisits.  ``date``
    is the capture time that the records name.  No rows give no archive.
    """
    size = pages.agg(F.sum(F.octet_length(payload(F.col("html"))))).first()[0] or 0
    n = int(size // ARCHIVE_BYTES) + pages.sparkSession.sparkContext.defaultParallelism
    again = mark_revisits(pages).where("refers_to is not null").distinct().repartition(n, "page_id", "digest")
    rows = (pages.select("page_id", "url", payload(F.col("html")).alias("body")).withColumn("digest", F.sha2("body", 256))
            .repartition(n, "page_id", "digest").join(again, ["page_id", "digest"], "left"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(v.as_py() for v in row), date) for batch in batches for row in zip(*batch.columns, strict=True))
        ready, held = [], 0
        for frame in _frames(records):
            ready.append(frame)
            held += len(frame)
            if held > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["frame"])
                ready, held = [], 0
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["frame"])

    (rows.select("page_id", "url", "body", "digest", "refers_to").mapInArrow(run, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def split_frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file."""
    unpack, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        frame = unpack.decompressobj()
        step, out = 1 << 16, []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("an archive ends within a record")
            chunk = archive[at : at + step]
            out.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield b"".join(out)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"),
            int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            None if revisit else body)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Returns (page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload); a revisit has no payload but its full size and digest.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for record in split_frames(archive.as_py()):
                    rows.append(_parse(record))
                    held += len(record)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read the records back.

    As :func:`read_archives` returns them, without the payload; a payload that
    differs from its digest is an error.
    """
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    if pages.sparkSession.read.format("binaryFile").load(path).select("path").limit(1).count() == 0:
        return pages.sparkSession.createDataFrame([], "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string")
    right = (F.col("payload").isNull() | ((F.sha2("payload", 256) == F.col("payload_digest")) & (F.octet_length("payload") == F.col("payload_bytes"))))
    return read_archives(pages.sparkSession, path).select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes",
        F.when(right, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a payload differs from its digest"))).alias("payload_digest"))
