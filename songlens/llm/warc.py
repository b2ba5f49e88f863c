"""Writing web archives with Spark and reading them back in parallel.

An archive file is a row of gzip members, one per record, so a reader can start
at any member.  Tasks get byte ranges: each looks for the gzip signature from
the start of its range, checks a candidate by decoding the header behind it,
and owns the records that start inside, reading past the end to finish the last.

Files are written by Spark's own text writer, whose commit protocol keeps
retried tasks from leaving half or double files on any file system.  It ends every row
with a separator; as that is the zero byte in which a member of a record under
16 MiB ends anyway, each member is passed on without it.  Larger records are
followed by an empty member, which ends in a zero byte too.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.sieve import mark_likely
from songlens.runtime import shared_folder, store

RANGE_BYTES = 32 << 20
MAX_TASKS = 10_000
CHUNK = 1 << 16
MAGIC = b"\x1f\x8b\x08"
MIN_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:record:"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def encode_record(key: int, url: str | None, payload: bytes | None, length: int, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit of record ``refers_to`` that carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{key}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    member = _member(head.encode() + block + b"\r\n\r\n")
    return member if member[-1] == 0 else member + _member(b"")


def write_archives(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT) -> None:
    """Write a record per page (page_id, url, html) to new archive files in ``folder``.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one with
    the smallest page_id is stored as a response and the others as revisits of
    it.  A null html is an empty payload; a null url leaves out the target.  Page ids
    must be set; rows that repeat an id are written as often as they occur.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.octet_length(html).cast("bigint").alias("length"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    firsts = (
        pages.where(F.col("length") >= min_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    firsts = store(firsts)
    marked = mark_likely(pages, "digest", firsts)  # most payloads are unique and need not be moved to find that out
    unique = marked.where(~F.col("likely")).withColumn("first_id", F.lit(None).cast("bigint"))
    known = marked.where("likely").join(firsts, "digest", "left").unionByName(unique)
    revisit = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    records = known.select(
        "page_id", "url", F.when(revisit.isNull(), F.col("payload")).alias("payload"), "length", "digest", revisit.alias("refers_to")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                members = [encode_record(*fields)[:-1] for fields in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = records.mapInArrow(encode, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _open(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


class _Members:
    """Gzip members of a file from a position on."""

    def __init__(self, file: pa.NativeFile, position: int) -> None:
        self.file, self.position, self.buffer = file, position, b""

    def more(self) -> bool:
        data = self.file.read_at(CHUNK, self.position + len(self.buffer))
        self.buffer += data
        return bool(data)

    def skip(self, n: int) -> None:
        self.buffer, self.position = self.buffer[n:], self.position + n

    def find(self, end: int) -> bool:
        """Go to the next member that starts before ``end`` and opens a record."""
        while self.position < end:
            if len(self.buffer) < len(MAGIC) and not self.more():
                return False
            at = self.buffer.find(MAGIC)
            if at < 0:
                self.skip(max(1, len(self.buffer) - len(MAGIC) + 1))
                continue
            self.skip(at)
            if self.position < end and self.opens_record():
                return True
            if self.position < end:
                self.skip(1)
        return False

    def opens_record(self) -> bool:
        while len(self.buffer) < 512 and self.more():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.buffer[:4096], 64).startswith(b"WARC/1.")
        except zlib.error:
            return False

    def take(self) -> bytes:
        """Decode the member at the current position and go past it."""
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            if not self.buffer and not self.more():
                raise EOFError("the archive ends within a record")
            parts.append(decoder.decompress(self.buffer))
            self.skip(len(self.buffer) - len(decoder.unused_data))
        return b"".join(parts)


def records_in_range(path: str, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of each record whose member starts in ``start <= position < end``."""
    with _open(path) as file:
        members = _Members(file, start)
        while members.find(end):
            position, data = members.position, members.take()
            head, _, rest = data.partition(b"\r\n\r\n")
            lines = head.decode("utf-8", "replace").split("\r\n")[1:]
            fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            yield position, fields, rest[: int(fields.get("content-length", 0))]


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of all archive files in ``folder``, read in ranges of ``range_bytes``.

    Returns record_id, record_type, url, payload (null for revisits),
    payload_bytes, payload_digest (computed for responses, as recorded for
    revisits) and refers_to.  Tasks open the files through Arrow's file systems.
    An archive without records gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    ranges = files.select("path", starts)
    ranges = ranges.repartition(max(1, min(ranges.count(), MAX_TASKS)))
    names = ["record_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for place in given.to_pylist():
                rows, size = [], 0
                for _, fields, block in records_in_range(place["path"], place["start"], place["start"] + range_bytes):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields["warc-type"]
                    if kind == "revisit":
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        digest, payload = fields["warc-payload-digest"].partition(":")[2], None
                    else:
                        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    own, other = (fields.get(f, "").strip("<>") or None for f in ("warc-record-id", "warc-refers-to"))
                    rows.append((own, kind, fields.get("warc-target-uri"), payload, length, digest, other))
                    size += len(payload or b"")
                    if size > 4 << 20 or len(rows) == 1000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return ranges.mapInArrow(
        read,
        "record_id string, record_type string, url string, payload binary, "
        "payload_bytes bigint, payload_digest string, refers_to string",
    )


def record_key(record_id: str):
    """The page id in a record id that :func:`write_archives` gave."""
    return F.substring(record_id, len(_RECORD_ID) + 1, 20).cast("bigint")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the session's shared folder and read them back."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4()}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select(
        record_key("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        record_key("refers_to").alias("refers_to"),
    )
