"""Convert legacy ARC archives to WARC, keeping each distinct payload once.

ARC records are read by the field names that the archive's version block
declares (versions 1 and 2) and by their declared lengths. Each becomes a WARC
record with a synthesised id, an ISO timestamp, a type and a SHA-1 payload
digest. Of records with equal payloads, the one with the smallest key is the
``response``; the others are ``revisit`` records that refer to it.

Defined results: an empty payload is a payload like any other. Records whose
header can't be read raise an error that names the place, since a wrong length
would misread everything after it. An empty table gives no archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import open_file, spread, write_new
from strata.session import run_dir

#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 256 << 20
#: Payload bytes in one batch of rows.
BATCH_BYTES = 8 << 20
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "strata/warc")
#: Named fields of ARC version blocks under the names used here.
FIELDS = {"url": "url", "ip-address": "ip", "archive-date": "date", "content-type": "mime",
          "result-code": "status", "archive-length": "length"}
RECORD = ("key bigint, url string, ip string, date string, mime string, status int, digest string, "
          "payload_bytes bigint, payload binary")
ARROW_RECORD = pa.schema([
    ("key", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
    ("status", pa.int32()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed ARC archive, each with its fields and ``payload``.

    The version block names the fields of all later header lines. A header line's fields are
    counted from its end, since old crawlers wrote URLs with spaces.
    """
    names, at = None, 0
    while at < len(data):
        if data[at] == 10:
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"ARC header without an end at byte {at}")
        line = data[at:end].decode("utf-8", "replace")
        try:
            length = int(line.rsplit(" ", 1)[1])
        except (IndexError, ValueError):
            raise ValueError(f"ARC header without a length at byte {at}: {line[:80]!r}") from None
        at = end + 1 + length
        if at > len(data):
            raise ValueError(f"ARC record longer than its archive at byte {end}")
        body = data[end + 1:at]
        if names is None:
            version, definition = body.decode("ascii").split("\n")[:2]
            if version.split(" ")[0] not in ("1", "2"):
                raise ValueError(f"unknown ARC version {version!r}")
            names = [FIELDS.get(name.lower(), name.lower()) for name in definition.split(" ")]
            continue
        record = dict(zip(names, line.rsplit(" ", len(names) - 1)))
        yield record | {"payload": body}


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ``archives``: ``key`` of the first record, and ``arc``, an archive's bytes.

    Later records of one archive get the following keys.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for key, arc in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, r in enumerate(parse_arc(arc.as_py() or b"")):
                    body = r["payload"]
                    rows.append({
                        "key": key + i, "url": r["url"], "ip": r["ip"], "date": r["date"], "mime": r["mime"],
                        "status": int(r.get("status", 200)), "digest": payload_digest(body),
                        "payload_bytes": len(body), "payload": body})
                    held += len(body)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_RECORD)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_RECORD)

    return archives.select("key", "arc").mapInArrow(parse, RECORD)


def record_id(key: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, str(key))}>"


def warc_record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One WARC/1.1 record as a gzip member of its own, so archives can be read from any record on."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def to_warc(r: dict) -> bytes:
    """The WARC record of a converted ARC record; ``first_key`` names the record with the payload."""
    d = r["date"].ljust(14, "0")
    http = (f"HTTP/1.1 {r['status']} \r\nContent-Type: {r['mime']}\r\nContent-Length: {r['payload_bytes']}\r\n\r\n").encode()
    headers = {
        "WARC-Record-ID": record_id(r["key"]), "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": r["url"], "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": f"sha1:{r['digest']}",
        "Source-Key": r["key"],
    }
    if r["first_key"] == r["key"]:
        return warc_record("response", headers | {"Content-Type": "application/http;msgtype=response"}, http + r["payload"])
    return warc_record("revisit", headers | {
        "WARC-Refers-To": record_id(r["first_key"]), "Refers-To-Source-Key": r["first_key"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response"}, http)


def write_warc(records: DataFrame, folder: str, dedup_from: int = 0) -> DataFrame:
    """Write ``records`` (of :func:`arc_records`) as WARC archives and return the manifest of their names.

    Payloads of at least ``dedup_from`` bytes are kept once. The first key of each digest is an
    aggregate with partial results, so a payload that a third of all records share is no bottleneck.
    """
    first = records.select("key", "digest").groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("first_key"))
    linked = records.join(first, F.col("digest") == F.col("same")).drop("same").withColumn(
        "first_key", F.when(F.col("payload_bytes") >= dedup_from, F.col("first_key")).otherwise(F.col("key"))
    ).withColumn("payload", F.when(F.col("first_key") == F.col("key"), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = warc_record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "Content-Type": "application/warc-fields"},
                           b"format: WARC File Format 1.1\r\nsoftware: strata\r\n")
        rest = (to_warc(r) for batch in batches for r in batch.to_pylist())
        for record in rest:
            size = len(record)

            def archive(record=record):
                nonlocal size
                yield info
                yield record
                while size < ARCHIVE_BYTES and (more := next(rest, None)) is not None:
                    size += len(more)
                    yield more

            yield pa.RecordBatch.from_pylist([{"name": write_new(f"{folder}/archives", ".warc.gz", archive())}])

    linked.mapInArrow(write, "name string").write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.parquet(f"{folder}/manifest")


def gzip_members(source, step: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of ``source``, one at a time."""
    data, unpacker, parts = source.read(step), zlib.decompressobj(31), []
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data or (b"" if unpacker.eof else source.read(step))
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
            data = data or source.read(step)
    if any(parts):
        raise ValueError("archive ends inside a record")


def parse_warc(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of one record, by lower-case name, and its block."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in headers.items()}
    return headers, rest[: int(headers["content-length"])]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest under ``folder`` names.

    The payload's digest and length are computed from the stored payload; a revisit, which has
    none, states them in its headers.
    """
    schema = ("key bigint, url string, record_type string, record_id string, date string, payload_bytes bigint, "
              "payload_digest string, refers_to bigint, payload binary")
    arrow = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
                       ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.int64()), ("payload", pa.binary())])

    def row(h: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = h["warc-type"] == "revisit"
        return {
            "key": int(h["source-key"]), "url": h["warc-target-uri"], "record_type": h["warc-type"],
            "record_id": h["warc-record-id"], "date": h["warc-date"],
            "payload_bytes": int(http.rsplit(b": ", 1)[1]) if revisit else len(payload),
            "payload_digest": h["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "refers_to": int(h["refers-to-source-key"]) if revisit else None, "payload": None if revisit else payload}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with open_file(f"{folder}/archives", name) as source:
                    rows, held = [], 0
                    for h, block in map(parse_warc, gzip_members(source)):
                        if h["warc-type"] != "warcinfo":
                            rows.append(row(h, block))
                            held += len(block)
                        if held > BATCH_BYTES or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spread(spark.read.parquet(f"{folder}/manifest")).mapInArrow(read, schema)


def convert_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Convert ``archives`` (``key``, ``arc``) to WARC under the shared folder and return what the archives hold."""
    folder = run_dir(spark, "warc")
    write_warc(arc_records(archives), folder)
    return read_warc(spark, folder)
