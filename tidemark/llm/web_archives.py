"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a record that names its version and the fields of its
header lines; each document follows its header line, with the length that the
line declares. Spark's text reader and writer move the bytes, so archives can be
in any store that Spark reaches. They have to be compressed (``.gz``), which keeps
Spark from splitting them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Header fields by ARC version, where the archive doesn't name them itself.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HELD = 1 << 23  # bytes that a task gathers before it passes them on


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with the empty line that ends it, and its payload; other blocks have no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


class ArcParser:
    """Takes records from the front of one ARC file's bytes."""

    def __init__(self) -> None:
        self.fields = ARC_FIELDS[b"1"]
        self.offset = 0

    def take(self, data: bytearray) -> dict | None:
        """The next whole record, removed from ``data``; None if more bytes are needed."""
        start = 0
        while data[start : start + 1] in (b"\n", b"\r"):
            start += 1
        end = data.find(b"\n", start)
        if end < 0:
            return None
        line = bytes(data[start:end]).rstrip(b"\r")
        first = line.startswith(b"filedesc:")
        # Only a URL may hold spaces, and it comes first.
        names = ARC_FIELDS[b"1"] if first and line.count(b" ") < 9 else self.fields if not first else ARC_FIELDS[b"2"]
        values = line.rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {self.offset + start}: {line[:200]!r}")
        after = end + 1 + int(values[-1])
        if len(data) < after:
            return None
        block = bytes(data[end + 1 : after])
        record = dict(zip(names, values)) | {"block": block, "offset": self.offset + start}
        if first:
            about, _, own = block.partition(b"\n")
            named = own.split(b"\n")[0].decode("latin-1").split()
            self.fields = named if named[-1:] == ["Archive-length"] else ARC_FIELDS.get(about.split(b" ")[0], self.fields)
        del data[:after]
        self.offset += after
        return record


class WarcParser:
    """Takes records from the front of one WARC file's bytes."""

    def __init__(self) -> None:
        self.offset = 0

    def take(self, data: bytearray) -> dict | None:
        start = 0
        while data[start : start + 1] in (b"\n", b"\r"):
            start += 1
        end = data.find(END.encode(), start)
        if end < 0:
            return None
        version, *lines = bytes(data[start:end]).decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {self.offset + start}: {version[:200]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        after = end + len(END) + int(fields["content-length"])
        if len(data) < after:
            return None
        record = fields | {"block": bytes(data[end + len(END) : after]), "offset": self.offset + start}
        del data[:after]
        self.offset += after
        return record


def _records(spark: SparkSession, path: str, separator: str, parser: type, row: Callable[[str, dict], dict | None], schema: str) -> DataFrame:
    """``row`` of each record of the archives under ``path``.

    Spark cuts the files at ``separator``; a task puts the pieces together again,
    one record at a time, so ``separator`` only sets how large pieces are.
    """
    columns = [x.split()[0] for x in schema.split(", ")]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, own, data, out, held = None, None, bytearray(), [], 0

        def finish() -> None:
            if data.strip():
                raise ValueError(f"{current} ends within a record")

        for batch in batches:
            for file, start, piece in batch.itertuples(index=False, name=None):
                if start:
                    raise ValueError(f"{file} is read in parts; archives have to be compressed")
                if file == current:
                    data += separator.encode()
                else:
                    finish()
                    current, own, data = file, parser(), bytearray()
                data += piece
                while (record := own.take(data)) is not None:
                    if (made := row(file, record)) is not None:
                        out.append(made)
                        held += len(record["block"]) + 500
                    if held > HELD:
                        yield pd.DataFrame(out, columns=columns)
                        out, held = [], 0
        finish()
        if out:
            yield pd.DataFrame(out, columns=columns)

    pieces = spark.read.option("lineSep", separator).option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("piece")
    )
    return pieces.mapInPandas(parsed, schema)


def read_arc(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """Records of the ARC archives under ``path``, in the order of each file.

    Returns ``record_id`` (a URN made of file and place), ``url``, ``ip``, ``date``
    (ISO 8601, UTC), ``content_type``, ``head`` (of the HTTP answer), ``payload``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1, base 32). The record that
    describes the file has a URL that begins with ``filedesc:``. Without
    ``with_content``, head and payload stay null.
    """
    def row(file: str, record: dict) -> dict:
        head, payload = split_http(record["block"])
        text = lambda name: record.get(name, b"-").decode("utf-8", "replace")
        d = text("Archive-date").ljust(14, "0")
        return {
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{record['offset']}").urn,
            "url": text("URL"), "ip": text("IP-address"), "content_type": text("Content-type"),
            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            "head": head if with_content else None, "payload": payload if with_content else None,
            "payload_bytes": len(payload), "payload_digest": sha1_base32(payload),
        }

    schema = "record_id string, url string, ip string, date string, content_type string, head binary, payload binary, payload_bytes long, payload_digest string"
    return _records(spark, path, "\nhttp", ArcParser, row, schema)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _earlier_copies(records: DataFrame, least_bytes: int) -> DataFrame:
    """For each record whose payload an earlier one has too: its id, and id, url and date of the earliest."""
    place = F.struct("date", "url", "record_id")
    pages = records.where(~F.startswith("url", F.lit("filedesc:")) & (F.col("payload_bytes") >= least_bytes)).select("payload_digest", place.alias("place"))
    first = pages.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = pages.join(first, "payload_digest").where("place != first")
    return later.select(F.col("place.record_id").alias("record_id"), F.col("first").alias("earlier"))


def convert_arc(spark: SparkSession, arc: str, warc: str, scratch: str, least_bytes: int = 0) -> str:
    """Write the ARC archives under ``arc`` as WARC archives to the new folder ``warc``; returns ``warc``.

    Each ARC file becomes a WARC file. Of records with equal payloads of
    ``least_bytes`` or more, the earliest (by date, then URL) stays a response;
    the others become revisits that name it and keep only their HTTP heads.
    Documents without an HTTP head become resources. Archives without records
    give a folder without any. ``scratch`` is a new folder in a store that all
    tasks share, for the list of revisits.

    The archives are read twice, so that payloads are never shuffled as long as
    the list of revisits is small enough for Spark to send it to all tasks.
    """
    _earlier_copies(read_arc(spark, arc, with_content=False), least_bytes).write.parquet(scratch)
    records = read_arc(spark, arc).join(spark.read.parquet(scratch), "record_id", "left")
    about, revisit = F.startswith("url", F.lit("filedesc:")), F.col("earlier").isNotNull()
    http = F.octet_length("head") > 0
    kind = F.when(about, "warcinfo").when(revisit, "revisit").when(http, "response").otherwise("resource")
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    media = F.when(about, "text/plain").when(http | revisit, "application/http; msgtype=response").otherwise(F.col("content_type"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.when(~about, F.col("url"))),
        _field("WARC-Filename", F.when(about, F.regexp_replace("url", "^filedesc:/*", ""))),
        _field("WARC-IP-Address", F.when(~F.col("ip").isin("0.0.0.0", "-"), F.col("ip"))),
        _field("WARC-Payload-Digest", F.when(~about, F.concat(F.lit("sha1:"), "payload_digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "earlier.record_id", F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", F.col("earlier.url")),
        _field("WARC-Refers-To-Date", F.col("earlier.date")),
        _field("Content-Type", media),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer ends each row as WARC ends each record, and leaves other bytes as they are.
    text = F.concat(header.cast("binary"), block).cast("string").alias("value")
    records.select(text).write.option("lineSep", END).option("compression", "gzip").text(warc)
    return warc


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of the WARC archives under ``path``, without those that describe a file.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``head`` (text of the
    HTTP head), ``payload_bytes``, ``payload_digest``, ``refers_to`` (the record id
    that a revisit names) and ``payload``. Digests are worked out anew from the
    payload. A revisit has none, so its digest is the stored one, and its
    ``payload_bytes`` and ``payload`` are null.
    """
    def row(file: str, record: dict) -> dict | None:
        kind = record["warc-type"]
        if kind == "warcinfo":
            return None
        head, payload = split_http(record["block"])
        whole = kind != "revisit"
        return {
            "record_id": record["warc-record-id"].strip("<>"), "record_type": kind, "url": record.get("warc-target-uri"),
            "date": record["warc-date"], "head": head.decode("utf-8", "replace"), "payload_bytes": len(payload) if whole else None,
            "payload_digest": sha1_base32(payload) if whole else record["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": record["warc-refers-to"].strip("<>") if "warc-refers-to" in record else None,
            "payload": payload if whole and with_payload else None,
        }

    schema = (
        "record_id string, record_type string, url string, date string, head string, payload_bytes long, "
        "payload_digest string, refers_to string, payload binary"
    )
    return _records(spark, path, END, WarcParser, row, schema)
