"""Converts ARC web archives to WARC.

An ARC file starts with a description whose second line names the version, and
whose third line names the fields of every record's header line.  The last field
is the declared length of what follows, so that records are found by length and
never by searching their content.

The converter gives each record what ARC lacks: an identifier, an ISO time, a
type and a payload digest.  Of HTTP records with equal payloads, the earliest (of
equal times, that with the smallest identifier) stays a ``response``; the others
become ``revisit`` records, which keep their HTTP headers and refer to it.  Content
of other protocols becomes a ``resource``.  Each archive gets a ``warcinfo`` record,
which also lists header lines that could not be read.  Such a line loses its own
record only: reading goes on at the next line that is a header.

Files may be compressed with gzip.  An archive without records gives its ``warcinfo`` alone.
One task holds one archive file at a time; archives are by custom about 100 MB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = (
    "id string, type string, url string, ip string, time string, content_type string, head binary, payload binary, "
    "payload_bytes bigint, payload_digest string"
)
_HTTP = "application/http; msgtype=response"
_FIELDS = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
RECORDS_PER_FILE = 4096
_END = "\r\n\r\n"


def _opened(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _header(line: bytes, names: list[str]) -> dict[str, str] | None:
    """A record's header fields with its ISO ``time``, or null if the line is no header."""
    # A URL may hold spaces; the fields after it never do.
    values = line.rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    header = dict(zip(names, values))
    if len(values) < len(names) or not re.fullmatch("[0-9]+", header["archive-length"]) or not re.fullmatch("[0-9]{14}", header["archive-date"]):
        return None
    try:
        time = datetime.strptime(header["archive-date"], "%Y%m%d%H%M%S")
    except ValueError:
        return None
    return header | {"time": time.isoformat() + "Z"}


def parse_arc(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """Header fields by lower-case name, and content, of the description and every record.

    A header that cannot be read gives null and its line.
    """
    names, at, lost = _FIELDS, 0, False
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        header = _header(content[at:end], _FIELDS if at == 0 else names)
        if header is None:
            if not lost:
                yield None, content[at:end]
            at, lost = end + 1, True
            continue
        body = content[end + 1 : end + 1 + int(header["archive-length"])]
        if at == 0:  # the description's second line has the version, its third the field names
            named = body.decode("latin-1").lower().split("\n")[1:2]
            names = named[0].split() if named and {"archive-date", "archive-length"} <= set(named[0].split()) else names
        yield header, body
        at, lost = end + 1 + len(body), False


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _http_parts(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers and payload; content of other protocols is all payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, gap, payload = body.partition(b"\r\n\r\n")
    return head + gap, payload


def _columns(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _record_id(name: str) -> str:
    digits = hashlib.md5(name.encode()).hexdigest()
    return "<urn:uuid:" + "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:])) + ">"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the ARC files in ``path``, with the identifier and type it gets in WARC."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held, time = [], 0, "1970-01-01T00:00:00Z"
                about = [f"description: converted from {name}"]
                for n, (header, body) in enumerate(parse_arc(_opened(content))):
                    if header is None:
                        about.append("unreadable-header: " + body[:1000].decode("utf-8", "replace"))
                        continue
                    if header["url"].startswith("filedesc:"):
                        time = header["time"]
                        continue
                    head, payload = _http_parts(body)
                    kind, content_type = ("response", _HTTP) if head else ("resource", header.get("content-type"))
                    names = (header["url"], header.get("ip-address"), header["time"], content_type)
                    rows.append((_record_id(f"{name} {n}"), kind, *names, head, payload, len(payload), payload_digest(payload)))
                    held += len(body)
                    if held > 1 << 24:
                        yield _columns(rows, _RECORD)
                        rows, held = [], 0
                text = "".join(line + "\r\n" for line in about).encode()
                rows.append((_record_id(name), "warcinfo", None, None, time, "application/warc-fields", b"", text, len(text), payload_digest(text)))
                yield _columns(rows, _RECORD)

    files = spark.read.format("binaryFile").load(path).selectExpr("regexp_extract(path, '[^/]*$', 0) AS name", "content")
    return files.mapInArrow(parse, _RECORD)


def _warc_record(kind: Column) -> Column:
    """A record as text, without the blank lines that end it."""
    block = F.when(kind == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": F.col("id"), "WARC-Date": F.col("time"), "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.col("first_id"),
        "WARC-Profile": F.when(kind == "revisit", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "X-Payload-Length": F.col("payload_bytes"), "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length(block),
    }
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block).cast("string")


def convert(
    spark: SparkSession, arc_path: str, warc_path: str, least_revisit_bytes: int = 0, order: Column | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Writes the records of the ARC files in ``arc_path`` as gzipped WARC files in the new folder ``warc_path``.

    Payloads under ``least_revisit_bytes`` are always kept as responses.
    ``order``, over the columns of :func:`read_arc`, picks another response than
    the earliest of equal payloads: that for which it is smallest.
    """
    records = read_arc(spark, arc_path)
    place = F.struct("time", "id") if order is None else F.struct(order.alias("order"), "time", "id")
    firsts = (
        records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_revisit_bytes))
        .groupBy(F.col("payload_digest").alias("_digest")).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select("_digest", F.col("_first.id").alias("first_id")).checkpoint()
    )
    repeated = (F.col("payload_digest") == F.col("_digest")) & (F.col("type") == "response")
    joined = records.join(firsts, repeated, "left")
    joined = joined.withColumn("first_id", F.when(F.col("first_id") != F.col("id"), F.col("first_id")))
    kind = F.when(F.col("first_id").isNull(), F.col("type")).otherwise("revisit")
    written = joined.select(_warc_record(kind)).write.option("lineSep", _END).option("compression", "gzip")
    written.option("maxRecordsPerFile", records_per_file).text(warc_path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name, and block, of every record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {name.lower(): value for name, value in (x.split(": ", 1) for x in lines)}
        start, size = end + 4, int(header["content-length"])
        yield header, content[start : start + size]
        at = start + size + len(_END)


def with_referred(records: DataFrame, key: str) -> DataFrame:
    """``records`` with the ``key`` of the record that each revisit refers to, in place of its identifier.

    ``records (id, refers_to, key)`` is read twice.
    """
    named = records.select(F.col("id").alias("_id"), F.col(key).alias("_key"))
    referred = records.where(F.col("refers_to").isNotNull()).join(named, F.col("refers_to") == F.col("_id"))
    others = records.where(F.col("refers_to").isNull()).withColumn("refers_to", F.lit(None).cast(records.schema[key].dataType))
    return others.unionByName(referred.withColumn("refers_to", F.col("_key")).drop("_id", "_key"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: ``(id, type, url, time, refers_to, head, payload, payload_bytes, payload_digest)``.

    ``head`` holds the HTTP headers.  The size and digest of a response are
    taken from its payload; a revisit has none, and keeps those of the header.
    """
    schema = (
        "id string, type string, url string, time string, refers_to string, head binary, payload binary, "
        "payload_bytes bigint, payload_digest string"
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows, held = [], 0
                for header, block in parse_warc(_opened(content)):
                    kind, (head, payload) = header["warc-type"], _http_parts(block)
                    size, digest = len(payload), payload_digest(payload)
                    if kind == "revisit":
                        size, digest = int(header["x-payload-length"]), header["warc-payload-digest"].removeprefix("sha1:")
                    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
                    rows.append((*map(header.get, names), head, payload, size, digest))
                    held += len(block)
                    if held > 1 << 24:
                        yield _columns(rows, schema)
                        rows, held = [], 0
                yield _columns(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)
