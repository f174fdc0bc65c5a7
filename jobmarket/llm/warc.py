"""Web archives (WARC 1.1): one gzip member per record, and a reader that survives damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from itertools import chain, islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once; equal ones refer to the first.
LEAST_REVISIT_BYTES = 100
#: Records in one archive file at most.
FILE_RECORDS = 1000
DATE = "2024-01-01T00:00:00Z"
#: An empty gzip member.  It separates records in a file and adds nothing to what a reader sees.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff") + bytes.fromhex("03000000000000000000")
#: Compressed bytes that are unpacked at once.
PIECE = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_ID = "urn:page:"
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
#: Digest algorithms that are checked.
ALGORITHMS = frozenset("md5 sha1 sha224 sha256 sha384 sha512".split())

SALVAGED = (
    "file string, start long, length long, problem string, record_type string, record_id string, url string, date string, "
    "payload binary, payload_bytes long, payload_digest string, refers_to string"
)


def _record(identity: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member."""
    kind = "revisit" if refers_to is not None else "response"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{quote(identity, '')}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', '%/:=&?~#+!$,;@()*[]')}", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{quote(refers_to, '')}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", date: str = DATE
) -> None:
    """Write a record for every row to compressed archive files in ``path``.

    Of rows with equal payloads of at least 100 bytes the one with the smallest
    id is stored in full, the others as revisits of it.  A null payload counts
    as empty, a null url as an empty one.  Rows without an id are stored in
    full, and rows that share an id are told apart by their payloads.  An empty table gives a folder without archives.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload")
    )
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).where("id IS NOT NULL").select("id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    revisits = digests.join(firsts, "digest").where("id != first").select("id", "digest", F.col("first").cast("string").alias("refers_to")).distinct()

    def run(batches):
        for batch in batches:
            columns = (batch.column(c) for c in ("name", "url", "payload", "refers_to"))
            packed = []
            for name, url, payload, refers_to in zip(*columns, strict=True):
                data = payload.as_py()
                packed.append(_record(name.as_py() or "", url.as_py(), data, hashlib.sha256(data).hexdigest(), refers_to.as_py(), date))
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["record"])

    records = rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string").alias("name"), "url", "payload", "refers_to").mapInArrow(run, "record binary")
    # The text writer puts each row's bytes into the file as they are, followed by the separator.
    records.select(F.col("record").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", EMPTY_MEMBER.decode("latin-1")
    ).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, or None if it is damaged."""
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    end = at
    try:
        while end < len(data) and not unpacker.eof:  # in pieces, as what is left over is copied
            parts.append(unpacker.decompress(view[end : end + PIECE]))
            end = min(end + PIECE, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), end - len(unpacker.unused_data)) if unpacker.eof else None


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, put together; what comes after a malformed chunk is left out."""
    parts, at = [], 0
    while (head := _CHUNK.match(body, at)) and (size := int(head[1], 16)):
        parts.append(body[head.end() : head.end() + size])
        at = head.end() + size + 2
    return b"".join(parts)


def _agrees(digest: str, http: bytes, payload: bytes) -> bool:
    """Whether a payload has the digest, written as ``algorithm:value`` in hex or base 32.

    Digests by unknown algorithms are accepted.  Some writers take the digest
    of a body in chunks as it was sent, others that of its content.
    """
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in ALGORITHMS:
        return True

    def same(data: bytes) -> bool:
        found = hashlib.new(name, data, usedforsecurity=False)
        return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")

    return same(payload) or re.search(rb"^Transfer-Encoding:.*chunked", http, re.I | re.M) is not None and same(_unchunked(payload))


def _parse(record: bytes, at: int = 0) -> tuple[dict, int] | None:
    """Header fields with the payload, and the end, of the record at ``at``; None if it breaks its own checks."""
    head = record.find(b"\r\n\r\n", at)
    if not _VERSION.match(record, at) or head < 0:
        return None
    fields = dict(line.split(": ", 1) for line in record[at:head].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    size = fields.get("Content-Length", "")
    end = head + 4 + int(size) if size.isdigit() else -1
    if end < 0 or record[end : end + 4] != b"\r\n\r\n":
        return None
    http, payload = b"", record[head + 4 : end]
    if fields.get("Content-Type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    digest = fields.get("WARC-Payload-Digest", "")
    if fields.get("WARC-Type") != "revisit" and not _agrees(digest, http, payload):
        return None
    length = re.search(rb"Content-Length: (\d+)", http)
    name = lambda field: unquote(fields[field][1:-1].removeprefix(_ID)) if field in fields else None
    return {
        "record_type": fields.get("WARC-Type"), "record_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "date": fields.get("WARC-Date"),
        "payload": payload, "payload_bytes": int(length[1]) if length else len(payload), "payload_digest": digest.removeprefix("sha256:"),
        "refers_to": name("WARC-Refers-To"),
    }, end + 4


def _records(content: bytes):
    """Yield the valid records of an unpacked member, and None for each stretch of other bytes."""
    at = gap = 0
    while 0 <= at < len(content):
        if parsed := _parse(content, at):
            if gap < at:
                yield None
            yield parsed[0]
            at = gap = parsed[1]
        else:
            at = content.find(b"WARC/", at + 1)
    if gap < len(content):
        yield None


def salvage(data: bytes):
    """Yield (start, length, record or None) for a whole archive file.

    Records may be compressed one by one, several to a gzip member, or plain.
    Where a record fails its checks, the reader goes on at the next gzip member
    or version line that begins a valid record; the bytes between are yielded
    once, without a record.  All that a member holds, and each stretch of it
    without a record, has the start and length of the member.
    """
    at, gap = 0, None
    while at < len(data):
        end, records = None, iter(())
        if data.startswith(_MAGIC, at):
            if member := _member(data, at):
                content, stop = member
                records = _records(content)
                opening = list(islice(records, 2))  # one of them is a record if the member has any
                if any(opening) or not content:
                    end, records = stop, chain(opening, records)
        elif data.startswith(b"WARC/", at) and (parsed := _parse(data, at)):
            end, records = parsed[1], iter([parsed[0]])
        if end is not None:
            for record in records:
                if gap is not None:  # an empty member alone doesn't end a gap
                    yield gap, at - gap, None
                    gap = None
                yield at, end - at, record
            at = end
            continue
        gap = at if gap is None else gap
        following = [i for i in (data.find(_MAGIC, at + 1), data.find(b"WARC/", at + 1)) if i > 0]
        at = min(following, default=len(data))
    if gap is not None:
        yield gap, len(data) - gap, None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in ``path``: a row per record and a row per quarantined gap.

    Gaps have a ``problem`` and no record.  A revisit has no ``payload``;
    its ``payload_bytes`` and ``payload_digest`` are those of the full one.
    """
    names = [part.split(" ")[0] for part in SALVAGED.split(", ")]
    kinds = {"start": pa.int64(), "length": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for start, length, record in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), "start": start, "length": length, "problem": None if record else "damaged", **(record or {})})
                    size += len(record["payload"]) if record else 0
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, SALVAGED)
