"""Conversion of legacy ARC web archives to WARC 1.0, and a reader for the result.

An ARC file is a sequence of records, each with one header line and a body whose length that line
declares. The file's first record states the format version, and so which fields the lines have. The
converter walks the records by their declared lengths and synthesises what WARC wants beyond that: identifiers, ISO
timestamps, record types and digests.

A payload of SMALLEST_REVISIT bytes or more is kept once: in the capture with the highest serial number, which an HTTP header
names. Other captures of it become revisit records, with the original's HTTP headers but no payload.

Records without payload have an empty one. Captures without serial number sort before all others. Captures that tie are told
apart by their place in the archives, so that exactly one is the response. A broken header line ends its archive with
ValueError, since nothing after it can be located.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.tables import NO_ID

SMALLEST_REVISIT = 1000
#: WARC records in one file at most, since a file is read as a whole.
FILE_RECORDS = 5000
RECORD_END = b"\r\n\r\n"
#: Added to revisits, since their own HTTP header need not tell how long the payload was (chunked responses do not).
PAYLOAD_LENGTH = "Payload-Length"
CAPTURES = "place string, url string, ip string, date string, type string, serial long, head binary, payload binary, digest string"


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, body) of each record after the version block."""
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").split(" ")
        if end < 0 or not line[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        body = content[end + 1 : end + 1 + int(line[-1])]
        if fields is None:  # the version block: its second line names the fields of all later lines
            version, names = body.decode().split("\n")[:2]
            if version.split(" ")[0] not in ("1", "2"):
                raise ValueError(f"unknown ARC version {version!r}")
            fields = [name.lower() for name in names.split(" ")]
        else:
            # Blanks inside an address are not escaped in old archives; all other fields have none.
            extra = len(line) - len(fields)
            yield dict(zip(fields, [" ".join(line[: extra + 1]), *line[extra + 1 :]], strict=True)), body
        at = end + 1 + len(body)
        while content[at : at + 1] == b"\n":
            at += 1


def iso_date(date: str) -> str:
    """The WARC timestamp for an ARC date of up to 14 digits; missing parts are their least values."""
    digits = date + "00000101000000"[len(date) :] if date.isdigit() and len(date) >= 4 else "19700101000000"
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2)))


def header_value(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name).encode() + rb":[ \t]*([^\r\n]*)", head)
    return found[1].decode("utf-8", "replace") if found else None


def captures(archives: DataFrame, serial_header: str) -> DataFrame:
    """One row per ARC record of ``archives`` (path, content)."""

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                rows = []
                for i, (fields, body) in enumerate(arc_records(content)):
                    head, payload = b"", body
                    if body.startswith(b"HTTP/"):
                        head, _, payload = body.partition(RECORD_END)
                    serial = header_value(head, serial_header)
                    rows.append({
                        "place": f"{path}#{i}", "url": fields["url"], "ip": fields["ip-address"],
                        "date": iso_date(fields["archive-date"]), "type": fields["content-type"],
                        "serial": int(serial) if serial else None, "head": head, "payload": payload,
                        "digest": hashlib.sha1(payload).hexdigest(),
                    })
                text, binary = pa.string(), pa.binary()
                kinds = [text] * 5 + [pa.int64(), binary, binary, text]
                names = [c.split()[0] for c in CAPTURES.split(", ")]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds, strict=True))))

    return archives.select("path", "content").mapInArrow(parse, CAPTURES)


def record_id(place: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>"


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items() if v), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + RECORD_END + block


def convert(archives: DataFrame, folder: str, serial_header: str) -> None:
    """Write the records of ARC ``archives`` (path, content) as WARC files into ``folder``."""
    found = captures(archives, serial_header).withColumn("large", F.octet_length("payload") >= SMALLEST_REVISIT)
    order = F.struct(F.coalesce("serial", F.lit(NO_ID)).alias("serial"), "place")
    kept = found.where("large").groupBy("digest").agg(F.max(order).alias("kept"), F.count("*").alias("n")).where("n > 1")
    kept = kept.select("digest", F.col("kept.place").alias("kept_place"), F.lit(True).alias("large"))

    def records(batches):
        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "Content-Type": "application/warc-fields"}
        yield pa.RecordBatch.from_pydict({"value": pa.array([warc_record(info, b"format: WARC File Format 1.0\r\n")], pa.binary())})
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                original = row["kept_place"]
                revisit = original is not None and original != row["place"]
                http = bool(row["head"])
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                fields = {
                    "WARC-Type": "revisit" if revisit else "response" if http else "resource",
                    "WARC-Record-ID": record_id(row["place"]),
                    "WARC-Date": row["date"],
                    "WARC-Target-URI": row["url"],
                    "WARC-IP-Address": row["ip"],
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Refers-To": record_id(original) if revisit else "",
                    PAYLOAD_LENGTH: str(len(row["payload"])) if revisit else "",
                    "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" if revisit else "",
                    "Content-Type": "application/http; msgtype=response" if http else row["type"],
                }
                head = row["head"] + RECORD_END if http else b""
                out.append(warc_record(fields, head if revisit else head + row["payload"]))
            yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.binary())})

    joined = found.join(kept, ["digest", "large"], "left").mapInArrow(records, "value binary")
    lines = joined.select(F.col("value").cast("string")).write.option("lineSep", RECORD_END.decode())
    lines.option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder)


def warc_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of each record, by its declared length."""
    at = 0
    while at < len(content):
        end = content.index(RECORD_END, at)
        head = content[at:end]
        start = end + len(RECORD_END)
        size = int(header_value(head, "Content-Length"))
        yield head, content[start : start + size]
        at = start + size + len(RECORD_END)


def read_warc(spark: SparkSession, folder: str, serial_header: str) -> DataFrame:
    """(serial, url, record_id, record_type, payload_bytes, payload_digest, refers_to_id, payload) of each capture.

    Revisits have no payload; size and digest are those of the payload they stand for.
    """
    names = ("serial", "url", "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to_id", "payload")
    kinds = (pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.string(), pa.binary())

    def parse(batches):
        import gzip

        for batch in batches:
            for content in batch["content"].to_pylist():
                rows = []
                for head, block in warc_records(gzip.decompress(content)):
                    kind = header_value(head, "WARC-Type")
                    if kind == "warcinfo":
                        continue
                    http, _, payload = block.partition(RECORD_END) if block.startswith(b"HTTP/") else (b"", b"", block)
                    serial = header_value(http, serial_header)
                    size = header_value(head, PAYLOAD_LENGTH) or header_value(http, "Content-Length")
                    digest = header_value(head, "WARC-Payload-Digest").removeprefix("sha1:")
                    rows.append((
                        int(serial) if serial else None, header_value(head, "WARC-Target-URI"), header_value(head, "WARC-Record-ID"),
                        kind, int(size) if kind == "revisit" and size else len(payload), base64.b32decode(digest).hex(),
                        header_value(head, "WARC-Refers-To"), None if kind == "revisit" else payload,
                    ))
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        parse,
        "serial long, url string, record_id string, record_type string, payload_bytes long, payload_digest string, refers_to_id string, payload binary",
    )
