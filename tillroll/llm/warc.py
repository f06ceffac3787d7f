"""WARC archives: a writer with revisit records and a splittable reader.

Each record is a gzip member of its own. The reader cuts archives into byte ranges. A task
looks for the gzip magic bytes in its range, takes the first place where a member with a
WARC header decodes, and reads on from member to member. It owns the records that start in
its range, whatever their end, so any split of an archive gives every record exactly once.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

RANGE_BYTES = 32 * 1024 * 1024
_STEP = 256 * 1024
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "id string, url string, type string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as in ``WARC-Payload-Digest`` without its prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    """One gzip member. A revisit refers to the record that holds its payload."""
    kind = "response" if row["refers_to"] is None else "revisit"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = head + (row["payload"] if kind == "response" else b"")
    url = "".join(c for c in (row["url"] or "") if c not in "\r\n")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{row['id']}>"),
        *([("WARC-Target-URI", url)] if row["url"] is not None else []),
        ("WARC-Date", row["date"]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(row["sha1"]).decode()),
        *([("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>")] if kind == "revisit" else []),
        ("X-Payload-Length", str(row['size'])),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(text.encode() + body + b"\r\n\r\n") + pack.flush()


#: An empty gzip member. Its last byte is zero, like that of any member below 16 MiB.
_EMPTY = bytes.fromhex("1f8b080000000000000303000000000000000000")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *,
               min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a WARC record for every page to new files in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    holds the payload and the others revisit it. A NULL payload is an empty one. A page with a
    NULL id always holds its own payload.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("payload"), F.sha1(html).alias("sha1"), F.length(html).alias("size")
    )
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Only repeated payloads have an entry; the join splits a payload that very many pages share.
    linked = rows.join(stage(first.where("n > 1").select("sha1", "first")), "sha1", "left").select(
        F.col("id").cast("string").alias("id"), "url", "size", F.lit(date).alias("date"),
        F.when(F.col("first") != F.col("id"), F.col("first")).cast("string").alias("refers_to"),
        F.when((F.col("first") != F.col("id")), F.lit(None)).otherwise(F.col("payload")).alias("payload"),
        F.unhex("sha1").alias("sha1"),
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = map(_record, batch.to_pylist())
            values = [(m if m[-1] == 0 else m + _EMPTY)[:-1] for m in packed]
            yield pa.record_batch({"value": pa.array(values, pa.binary())})

    # Spark's text writer puts raw bytes and a separator after each row, here the last byte of
    # the member. So the archives get its commit protocol, in any store that Spark writes to.
    linked.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that begin in [start, end) and hold a WARC record."""
    at, synced = start, False
    while at < end:
        if not synced:  # find the next magic bytes; they may stand across two steps
            file.seek(at)
            size = min(_STEP, end - at)
            found = file.read(size + len(_MAGIC) - 1).find(_MAGIC)
            if found < 0:
                at += size
                continue
            at += found
        file.seek(at)
        decoder, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not decoder.eof and (chunk := file.read(_STEP)):
                parts.append(decoder.decompress(chunk))
                used += len(chunk)
                if not synced and (begun := b"".join(parts)[:5]) != b"WARC/"[: len(begun)]:
                    break
        except zlib.error:
            parts = []
        if decoder.eof:
            synced = True
            at += used - len(decoder.unused_data)
            if (whole := b"".join(parts)).startswith(b"WARC/"):
                yield whole
        else:
            synced = False
            at += 1


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    body = body[: int(fields.get("content-length", len(body)))]
    payload = body.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else body
    name = lambda key: fields[key].strip("<>").removeprefix("urn:page:") if key in fields else None
    revisit = fields.get("warc-type") == "revisit"
    return {
        "id": name("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "type": fields.get("warc-type"),
        "payload": None if revisit else payload,
        "payload_bytes": int(fields.get("x-payload-length", len(payload))) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "refers_to": name("warc-refers-to"),
    }


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; Spark's S3 schemes are pyarrow's ``s3``."""
    scheme, colon, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else uri)


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of all gzip-compressed WARC files in a folder, read in byte ranges.

    Tasks open the files by themselves, so ``path`` must be in a store that pyarrow knows
    (local or mounted folders, HDFS, S3, GCS). Bytes that are no WARC record are skipped.

    :returns: columns ``RECORD``; a revisit has no payload, but its size and digest
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.where("length > 0").select("path", F.explode(starts).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for pdf in batches:
            for uri, start in zip(pdf.path, pdf.start):
                store, name = open_store(uri)
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for member in _members(file, start, min(start + range_bytes, file.size())):
                        rows.append(_parse(member))
                        size += len(member)
                        if size > 8 * _STEP:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    # Ranges are tiny rows, which Spark would put into one task unless told their number.
    return ranges.repartition(ranges.count() or 1, "path", "start").mapInPandas(read, RECORD)


def new_archive_folder(root: str) -> str:
    """Name for a new folder of archives below ``root``."""
    return f"{root.rstrip('/')}/warc-{uuid.uuid4().hex}"
