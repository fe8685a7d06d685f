"""Web archives in the WARC format, compressed with Zstandard one frame per record.

An archive starts with a skippable frame that holds the dictionary for all its
other frames. Each task writes archives of its own into a folder that all
machines share, under a name that a retry takes over; reading is spread over the
archives and goes through each as a stream.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D  # a skippable frame
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again, as a reference would save nothing.
LEAST_REVISITED = 1000
ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 32 << 10
DICTIONARY_PAGES = 300
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = ("page_id bigint, record_type string, url string, payload_bytes bigint, payload_digest string, "
                 "refers_to bigint, payload binary")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP headers but no payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", " ".join((url or "").split())),
              ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if revisit:
        fields += [("WARC-Profile", IDENTICAL_PAYLOAD), ("WARC-Refers-To", _urn(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8").split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``. Raises ValueError when a header, length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/"):
        raise ValueError("no WARC header")
    block, end = rest[:-4], rest[-4:]
    if end != b"\r\n\r\n" or int(fields["content-length"]) != len(block):
        raise ValueError(f"the record block has {len(block)} bytes, its header says {fields['content-length']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http)[1]["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind = fields["warc-type"]
    if kind == "revisit":
        if payload or fields["warc-profile"] != IDENTICAL_PAYLOAD:
            raise ValueError("a revisit holds a payload or has an unknown profile")
    elif len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload has {len(payload)} bytes, its header says {size}, or the digest differs")
    return (_page_id(fields["warc-record-id"]), kind, fields["warc-target-uri"], size, digest,
            _page_id(fields.get("warc-refers-to")), None if kind == "revisit" else payload)


def read_archive(stream) -> Iterator[tuple]:
    """Parsed records of one archive, read from a file-like object frame by frame."""
    data = stream.read(8)
    if not data:
        return
    magic, size = struct.unpack("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ValueError("the dictionary is cut short")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    data = stream.read(READ_BYTES)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut short")
            parts.append(frame.decompress(data))
            data = b"" if frame.eof else stream.read(READ_BYTES)
        yield parse_record(b"".join(parts))
        data = frame.unused_data or stream.read(READ_BYTES)


def _dictionary(pages: DataFrame, n: int) -> bytes:
    """Trained on about ``DICTIONARY_PAGES`` pages; it affects the size of the archives only."""
    some = pages.where(F.col("html").isNotNull()).sample(min(1.0, DICTIONARY_PAGES / max(n, 1)), seed=0)
    samples = [html[:DICTIONARY_BYTES].encode() for (html,) in
               some.select(F.substring("html", 1, DICTIONARY_BYTES).alias("html")).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few pages to train on: their text serves as it is
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into archives under ``folder``.

    Of equal payloads of at least ``LEAST_REVISITED`` bytes, the page with the
    largest id keeps the payload and the others refer to it. A NULL html is an
    empty payload. Returns (archive, records), one row per archive."""
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html",
                         F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    long = F.octet_length("html") >= LEAST_REVISITED
    shared = (pages.where(long).groupBy("digest").agg(F.max("page_id").alias("kept_by"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    placed = pages.join(shared.hint("shuffle_hash"), "digest", "left").select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("kept_by")), F.col("kept_by")).alias("refers_to"))
    dictionary = _dictionary(pages, pages.count())
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        task, number, out, records = TaskContext.get().partitionId(), 0, None, 0

        def finish() -> pa.RecordBatch:
            out.close()
            name = f"{base}/pages-{task:06d}-{number:04d}.warc.zst"
            store.move(unfinished, name)
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    unfinished = f"{base}/.{uuid.uuid4().hex}"
                    out, records = store.open_output_stream(unfinished, compression=None), 0
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page_id, url, html, digest, refers_to = row
                out.write(compressor.compress(format_record(page_id, url, html.encode(), digest, refers_to,
                                                            refers_to is not None, date)))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield finish()
                    out, number = None, number + 1
        if out is not None:
            yield finish()

    return placed.mapInArrow(write, "archive string, records bigint")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives named in the column ``archive``, in the file system of ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [x.split(" ")[0] for x in RECORD_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(archive, compression=None) as stream:
                    for record in read_archive(stream):
                        rows.append(record)
                        size += len(record[-1] or b"")
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return archives.select("archive").mapInArrow(read, RECORD_SCHEMA)
