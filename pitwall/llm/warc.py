"""Web archives: pages written as WARC records and archives read by many tasks at once.

Every record is a gzip member of its own, so a reader can begin anywhere: it
looks for the bytes that begin a gzip member and takes those that unpack to a
record's header.  A task reads the records that begin in its range of bytes,
the last one to its end.

Files are opened through ``pyarrow.fs``, which takes paths and the addresses
of object stores.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.store import stored

#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100
#: A task begins another archive once the last has so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes whose records one task reads.
RANGE_BYTES = 32 << 20
#: Payload bytes that a task hands on at a time.
BATCH_BYTES = 8 << 20
#: Bytes read from a file at a time.
BLOCK = 1 << 17
COMPRESSION = 3

_GZIP = b"\x1f\x8b\x08"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
_ARROW_RECORDS = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def record_id(row_id: Column) -> Column:
    """A record's name, from which ``row_id`` gives the id back; null has a name too."""
    return F.coalesce(F.concat(F.lit("urn:row:"), F.url_encode(row_id.cast("string"))), F.lit("urn:row"))


def row_id(name: Column) -> Column:
    """The id, as text, that a record was named for."""
    return F.when(name.startswith("urn:row:"), F.url_decode(F.substr(name, F.lit(len("urn:row:") + 1))))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write a record for every page; returns ``path`` and ``bytes`` of the archives.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the smallest
    id gets a response record with the payload.  The others get a revisit
    record that refers to it and tells the payload's size and digest.  Smaller
    payloads are all responses.  A null payload is empty; a null url is left
    out; a null id comes last.  Repeated rows are written each, those with the
    smallest id as responses.  An empty table makes no archive.  Only the
    archives in the result count: a task that was lost may leave others.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    shared = stored(
        rows.where(F.length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where((F.col("pages") > 1) & F.col("first_id").isNotNull())
        .select("digest", "first_id"),
        "shared-payloads",
    )
    refers = F.when(~F.col("first_id").eqNullSafe(F.col("id")) & F.col("first_id").isNotNull(), record_id(F.col("first_id")))
    named = rows.join(shared, "digest", "left").select(
        record_id(F.col("id")).alias("name"), "url", refers.alias("refers_to"), F.lower(F.hex("digest")).alias("digest"), "payload"
    )
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path = None
        for batch in batches:
            for name, url, refers_to, digest, payload in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    files, root = FileSystem.from_uri(folder)
                    files.create_dir(root, recursive=True)
                    part = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path, file = f"{folder}/{part}", files.open_output_stream(f"{root}/{part}", compression=None)
                file.write(_member(record(name, url, refers_to, digest, payload, now)))
                if file.tell() >= ARCHIVE_BYTES:
                    yield _written(path, file)
                    file = None
        if file is not None:
            yield _written(path, file)

    return stored(named.mapInArrow(write, "path string, bytes bigint"), "archives")


def _written(path: str, file: pa.NativeFile) -> pa.RecordBatch:
    size = file.tell()
    file.close()
    return pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})


def _member(data: bytes) -> bytes:
    pack = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def record(name: str, url: str | None, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit record if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        # A header field is one line.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``bytes`` of all archives in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives, one row each.

    ``record_id``, ``record_type``, ``url``, ``refers_to`` and
    ``payload_digest`` are the header's, null where it has none.
    ``payload`` is the record's content without HTTP headers and
    ``payload_bytes`` the size that these tell, which revisits keep, or else
    its own.  Bytes that are no record, such as a damaged one, are passed over.
    A record is a row, so it has to fit in a task's memory.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = archives.select("path", F.explode(starts).alias("start"))
    # One range a task: they are tiny rows that stand for much work.
    ranges = ranges.repartitionByRange(max(1, ranges.count()), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    yield from _batches(r for data in members(file, start, start + range_bytes) for r in records(data))

    return ranges.mapInArrow(read, _RECORDS)


def _batches(found: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row["payload"])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)


class _Blocks:
    """A file's bytes by position, read block by block."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.start, self.block = file, 0, b""

    def after(self, at: int) -> bytes:
        """Some bytes from ``at`` on, at least three unless the file ends before."""
        if not self.start <= at <= self.start + len(self.block) - len(_GZIP):
            self.start, self.block = at, self.file.read_at(BLOCK, at)
        return self.block[at - self.start :] if at > self.start else self.block


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked gzip members with records that begin from ``start`` to before ``end``."""
    blocks, at = _Blocks(file), start
    while at < end:
        data = blocks.after(at)
        if not data.startswith(_GZIP):
            found = data.find(_GZIP)
            if found < 0 and len(data) < len(_GZIP):
                return
            # The next block may complete what this one's last bytes begin.
            at += found if found >= 0 else len(data) - len(_GZIP) + 1
            continue
        unpacked, length = _unpack(blocks, at)
        if unpacked is None:
            at += 1
        else:
            yield unpacked
            at += length


def _unpack(blocks: _Blocks, at: int) -> tuple[bytes | None, int]:
    """The member at ``at`` and its packed length; none if no whole record begins there."""
    unpack, parts, place, head = zlib.decompressobj(31), [], at, b""
    try:
        while not unpack.eof:
            data = blocks.after(place)
            if not data:
                return None, 0
            # A little at first: most false starts show at once.
            data = data if parts else data[:512]
            parts.append(unpack.decompress(data))
            place += len(data) - len(unpack.unused_data)
            head = (head + parts[-1][:5])[:5]
            if not b"WARC/".startswith(head):
                return None, 0
    except zlib.error:
        return None, 0
    return (b"".join(parts), place - at) if head else (None, 0)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines if ":" in line)}


def records(data: bytes) -> Iterator[dict]:
    """The records in unpacked bytes."""
    at = 0
    while data.startswith(b"WARC/", at):
        body = data.find(b"\r\n\r\n", at) + 4
        fields = _fields(data[at : body - 4])
        end = body + int(fields.get("content-length", 0))
        payload, http = data[body:end], {}
        if payload.startswith(b"HTTP/"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = _fields(head)
        digest = fields.get("warc-payload-digest")
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest and digest.rpartition(":")[2],
            "payload_bytes": int(http.get("content-length", len(payload))),
            "payload": payload,
        }
        at = end + 4
