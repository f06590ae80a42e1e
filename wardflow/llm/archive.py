"""Converting ARC web archives to WARC.

An ARC file starts with a version block whose header line says which fields the
header lines of its records have: version 1 gives URL, IP address, date, content
type and length, version 2 adds a result code, checksum, location, offset and
file name before the length. A record's content is as long as its line declares.
The converter reads these lines and makes up what WARC wants beside them: a record
id that follows from the record itself, an ISO time from the 14-digit date, the
record type and the digests.

Records are written as text with the record end of WARC as line separator, so
Spark's own writer puts gzip-compressed archives into any store it knows. They are
read back by their declared lengths.

Of records with the same payload, the one with the smallest key is a ``response``
and the others are ``revisit`` records that refer to it and hold no payload.

Defined results: a NULL page has an empty payload, and empty payloads are equal
like any others; a NULL URL becomes ``unknown:``; white space in URLs is escaped;
rows that repeat key and payload of a response are responses too; an empty table
gives no record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_input, staged
from wardflow.session import work_dir

#: Fields of a record's header line, by version of the ARC format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
#: Response header that carries the key of the page through both formats.
KEY_HEADER = "X-Page-Key"
#: Extension field of a revisit record: the key of the response that it refers to.
REFERS_HEADER = "WARC-Refers-To-Key"
SEGMENT_BYTES = 4 << 20
RECORDS_SCHEMA = "key long, url string, ip string, date string, type string, headers string, payload string, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_version_block(version: str) -> bytes:
    names = {"1": "URL IP-address Archive-date Content-type Archive-length",
             "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    body = f"{version} 0 export\n{names[version]}\n".encode()
    line = {"1": "filedesc://pages.arc 0.0.0.0 19700101000000 text/plain {}\n", "2": "filedesc://pages.arc 0.0.0.0 19700101000000 text/plain 200 - - 0 pages.arc {}\n"}
    return line[version].format(len(body)).encode() + body + b"\n"


def arc_record(version: str, url: str | None, content: bytes, offset: int, ip: str = "0.0.0.0", date: str = "19700101000000") -> bytes:
    address = re.sub(r"\s", lambda x: "".join(f"%{b:02X}" for b in x[0].encode()), url or "unknown:")
    more = f"200 - - {offset} pages.arc " if version == "2" else ""
    return f"{address} {ip} {date} text/html {more}{len(content)}\n".encode() + content + b"\n"


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block."""
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace")
        if not line.strip():
            at += len(line) + 1
            continue
        length = int(line.rsplit(" ", 1)[1])
        content = data[end + 1:end + 1 + length]
        at = end + 1 + length
        if fields is None:
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
            continue
        yield dict(zip(fields, line.split(" "), strict=True)) | {"content": content}


def export_arc(pages: DataFrame, version: str = "1") -> DataFrame:
    """Pages (page_id, url, html) as ARC files of a few MB, one a row: ``content``."""
    def run(batches):
        for batch in batches:
            parts, size = [arc_version_block(version)], 0
            for key, url, html in zip(*(x.to_pylist() for x in batch.columns)):
                body = (html or "").encode("utf-8", "replace")
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{KEY_HEADER}: {key}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                parts.append(arc_record(version, url, head + body, size))
                size += len(parts[-1])
                if size > SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(parts)], pa.binary())})
                    parts, size = [arc_version_block(version)], 0
            if size:
                yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(parts)], pa.binary())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "content binary")


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files, given whole in the column ``content`` (as Spark's ``binaryFile`` source has them)."""
    names = [x.split()[0] for x in RECORDS_SCHEMA.split(", ")]

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = {x: [] for x in names}
                for record in arc_records(data.as_py()):
                    head, _, payload = record["content"].partition(b"\r\n\r\n")
                    headers = head.decode("utf-8", "replace")
                    found = re.search(rf"(?im)^{KEY_HEADER}: (-?\d+)", headers)
                    text = payload.decode("utf-8", "replace")
                    payload = text.encode()  # the archives hold text: what is no UTF-8 is replaced before it is measured
                    values = (int(found[1]) if found else None, record["url"], record["ip"], record["date"], record["type"],
                              headers, text, len(payload), digest(payload))
                    for x, value in zip(names, values):
                        rows[x].append(value)
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([(x, pa.int64() if x in ("key", "payload_bytes") else pa.string()) for x in names]))

    return files.select("content").mapInArrow(run, RECORDS_SCHEMA)


def record_id(*parts) -> Column:
    """A name-based UUID: the same whenever the same record is converted."""
    name = F.overlay(F.overlay(F.md5(F.concat_ws(" ", *parts)), F.lit("3"), 13, 1), F.lit("8"), 17, 1)
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def to_warc(records: DataFrame) -> DataFrame:
    """Records of ``read_arc`` as text of WARC records, without their end: column ``record``."""
    first = records.groupBy(F.col("payload_digest").alias("of")).agg(F.min_by(F.struct("key", "url", "date"), "key").alias("first"))
    joined = records.join(first, F.col("payload_digest") == F.col("of"))
    revisit = F.col("key") != F.col("first.key")
    block = F.concat("headers", F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("payload")))
    iso = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    lines = [
        F.lit("WARC/1.0"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id("key", "url", "date")),
        F.concat(F.lit("WARC-Date: "), iso),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            record_id("first.key", "first.url", "first.date"), F.lit(f"\r\n{REFERS_HEADER}: "), F.col("first.key").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    return joined.withColumn("block", block).select(F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), "block").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    to_warc(records).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzip-compressed WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Per record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to. A revisit has those of the full payload."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def row(fields: dict[str, str], block: bytes) -> dict:
        head, _, payload = block.partition(b"\r\n\r\n")
        http = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n"))}
        revisit = fields["warc-type"] == "revisit"
        return {"page_id": int(http[KEY_HEADER.lower()]), "record_type": fields["warc-type"],
                "payload_bytes": int(http["content-length"]) if revisit else len(payload),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
                "refers_to": int(fields[REFERS_HEADER.lower()]) if revisit else None}

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                yield pa.RecordBatch.from_pylist([row(*x) for x in warc_records(data.as_py())], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Convert all pages from ARC to WARC files and describe the records that the files hold."""
    path = work_dir(spark, "warc")
    # Finding the first record of each payload and writing the archives are two passes; the ARC files are parsed once for both.
    records = staged(read_arc(export_arc(read_input(spark, root, "pages"))), "arc-records")
    write_warc(records, path)
    return read_warc(spark, path)
