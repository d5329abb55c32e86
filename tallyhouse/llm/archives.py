"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC archive opens with a version block that names the fields of its record header
lines: version 1 has five, version 2 ten. Each header line declares its record's
length. The converter gives every record what WARC asks for: an identifier, a
timestamp, a type and a payload digest. Of records with equal payloads one keeps it;
the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

# Header fields of a version that its version block doesn't name.
FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
HTTP = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, type string, url string, ip string, date string, content_type string, payload_digest string, payload_bytes long, head binary, payload binary"


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, with the empty line that ends it, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, mark, payload = block.partition(b"\r\n\r\n")
    return head + mark, payload


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC archive. A record that is cut off or whose header can't be
    read raises ValueError with the archive and the place."""
    content, at, fields = _unpacked(content), 0, None
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        start, end = at, content.find(b"\n", at)
        line = content[start:end].rstrip(b"\r")
        try:
            at = end + 1 + int(line.rpartition(b" ")[2])
        except ValueError:
            at = len(content) + 1
        if end < 0 or at > len(content) or at <= end:
            raise ValueError(f"{path}: no whole record at byte {start}")
        block = content[end + 1 : at]
        if fields is None:
            version, names = (block.split(b"\n") + [b""])[:2]
            fields = (names.strip() or FIELDS[version.split(b" ")[0]]).decode().split(" ")
            names = FIELDS[b"1"].decode().split(" ") if line.count(b" ") == 4 else fields
        else:
            names = fields
        # A URL may hold spaces, the other fields don't.
        value = dict(zip(names, line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)))
        head, payload = _http_parts(block)
        url, date = value["URL"], value["Archive-date"].ljust(14, "0")
        kind = "warcinfo" if url.startswith("filedesc:") else "response" if head else "resource"
        yield {
            "record_id": f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{path} {start}'.encode()).digest()[:16], version=4)}>",
            "type": kind,
            "url": url,
            "ip": value["IP-address"],
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "content_type": HTTP if head else value["Content-type"],
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload_bytes": len(payload),
            "head": head,
            "payload": payload,
        }


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives, plain or gzipped, given as (path, content) like Spark's
    ``binaryFile`` source reads them. An empty archive has no records."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if records := list(arc_records(path, content)):
                    yield pd.DataFrame(records)

    return archives.select("path", "content").mapInPandas(parse, RECORD)


def http_header(name: str, head: str = "head") -> Column:
    """A field of the HTTP header; NULL where it is absent."""
    found = F.regexp_extract(F.col(head).cast("string"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def with_revisits(records: DataFrame, rank: Column) -> DataFrame:
    """``records`` where, of responses with equal payloads (empty ones too), the one with
    the largest ``rank`` keeps its payload and the others refer to it. Equal ranks are
    settled by record id, NULL ranks come last. Adds ``refers_to``; other record types
    stay as they are."""
    response = F.col("type") == "response"
    order = F.struct(rank.alias("rank"), F.col("record_id"))
    groups = records.where(response).groupBy("payload_digest").agg(F.max(order)["record_id"].alias("_keeper"), F.count(F.lit(1)).alias("_n"))
    groups = stored(groups.where("_n > 1").drop("_n"), "archive-copies")
    joined = records.join(groups, "payload_digest", "left")
    revisit = response & (F.col("record_id") != F.col("_keeper"))
    return joined.select(
        *[F.col(c) for c in records.columns if c not in ("type", "payload")],
        F.when(revisit, "revisit").otherwise(F.col("type")).alias("type"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
        F.when(revisit, F.col("_keeper")).alias("refers_to"),
    )


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Writes gzipped WARC 1.1 archives into the new folder ``path``."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    block = F.concat(F.coalesce("head", F.lit(b"")), F.coalesce("payload", F.lit(b"")))
    revisit = F.col("type") == "revisit"
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(~F.col("ip").isin("0.0.0.0", "-"), F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer puts bytes down as they are; two line ends close a record.
    lines = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def warc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC archive, found by their declared lengths."""
    content, at = _unpacked(content), 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        head = content[at:end].decode("utf-8", "replace").split("\r\n")
        value = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1:])}
        if end < 0 or not head[0].startswith("WARC/") or not value.get("content-length", "").isdigit():
            raise ValueError(f"{path}: no whole record at byte {at}")
        at = end + 4 + int(value["content-length"])
        http, payload = _http_parts(content[end + 4 : at])
        yield {
            "record_id": value["warc-record-id"],
            "type": value["warc-type"],
            "url": value.get("warc-target-uri"),
            "ip": value.get("warc-ip-address"),
            "date": value["warc-date"],
            "content_type": value.get("content-type"),
            "payload_digest": value.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": len(payload),
            "head": http,
            "payload": payload,
            "refers_to": value.get("warc-refers-to"),
        }
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives in a folder; a revisit record has no payload."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                if records := list(warc_records(file, content)):
                    yield pd.DataFrame(records)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInPandas(parse, f"{RECORD}, refers_to string")
