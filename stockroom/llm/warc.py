"""WARC archives of web pages in Zstandard, with a dictionary and one frame per record.

An archive starts with its compression dictionary in a skippable frame; every record after it is a frame of its
own, so readers can start at any record. Spark writes and reads the archives through its own file sources, so
they can lie in any store that it reaches, and tasks can fail and run again without leaving half an archive.

Spark's text writer ends each row with a line feed. The line feed is put to use as the content of a skippable
frame of one byte, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
LINE_END = struct.pack("<II", 0x184D2A50, 1)  # its one byte is the line feed that the text writer adds
DICTIONARY_BYTES = 65536
SAMPLE_PAYLOADS = 256
SAMPLE_BYTES = 8192
READ_BYTES = 16384

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def headers(lines: list[tuple[str, str | None]], first: str) -> bytes:
    """A header block. Line breaks inside a value would start a new header, so they become spaces."""
    kept = [f"{name}: {re.sub(r'[\r\n]+', ' ', value)}" for name, value in lines if value is not None]
    return "\r\n".join([first, *kept, "", ""]).encode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's headers alone."""
    revisit = refers_to is not None
    http = headers(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK"
    )
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return headers(fields, VERSION) + block + b"\r\n\r\n"


def train(payloads: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the first bytes of some payloads; few or tiny ones serve as they are."""
    samples = [p[:SAMPLE_BYTES] for p in payloads if p] or [VERSION.encode()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        content = b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def with_references(pages: DataFrame, page_id: str, html: str, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least ``min_bytes``, the largest id, else null."""
    content = F.coalesce(F.col(html), F.lit("")).cast("binary")
    marked = pages.withColumn("_digest", F.sha1(content)).withColumn("_bytes", F.octet_length(content))
    held = (
        marked.filter(F.col("_bytes") >= min_bytes)
        .groupBy("_digest")
        .agg(F.max(page_id).alias("_last"), F.count(F.lit(1)).alias("_times"))
        .filter("_times > 1")
        .select("_digest", "_last")
    )
    last = F.when(F.col("_last") != F.col(page_id), F.col("_last"))
    return marked.join(held, "_digest", "left").withColumn("refers_to", last).drop("_digest", "_bytes", "_last")


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per page below ``path``, one archive per partition.

    Pages with equal payloads are stored once, by the page with the largest id; the others revisit it. A null
    page is an empty payload, a null address leaves its header out. Ids must be unique and not null. An empty
    table gives archives without records. ``date`` is the time of the crawl.
    """
    source = with_references(pages.select(page_id, url, html), page_id, html, min_revisit_bytes)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            for at in range(0, len(batch), SAMPLE_PAYLOADS):
                rows = batch.slice(at, SAMPLE_PAYLOADS).to_pylist()
                payloads = [(r[html] or "").encode() for r in rows]
                out = []
                if compressor is None:
                    dictionary = train(payloads)
                    content = dictionary.as_bytes()
                    out.append(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content + LINE_END)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
                for row, payload in zip(rows, payloads, strict=True):
                    data = record(row[page_id], row[url], payload, row["refers_to"], date)
                    out.append(compressor.compress(data) + LINE_END)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    source.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def read_frames(archive: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, read with the dictionary it starts with."""
    at, decompressor = 0, None
    while at < len(archive):
        magic = int.from_bytes(archive[at : at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = zstandard.ZstdCompressionDict(bytes(archive[8 : 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        frame, parts = (decompressor or zstandard.ZstdDecompressor()).decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            part = archive[at : at + READ_BYTES]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def fields_of(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def page_of(record_id: str) -> str:
    return record_id.removeprefix("<urn:page:").removesuffix(">")


def parse(data: bytes) -> dict[str, object]:
    """Check a record's version, lengths, end and digest, and return what it holds."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(VERSION.encode() + b"\r\n"):
        raise ValueError(f"not a {VERSION} record: {head[:80]!r}")
    fields = fields_of(head)
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: {len(rest)} bytes instead of {length} and the record's end")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(fields_of(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its length or digest")
    refers_to = fields.get("WARC-Refers-To")
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and page_of(refers_to),
    }


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per record of the archives below ``path``; ``payload`` is null for revisits.

    A record with a wrong header, length or digest stops the reading with its id.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for data in read_frames(memoryview(content.as_buffer())):
                    rows.append(parse(data))
                    if len(rows) == 512:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    sql = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, sql)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
