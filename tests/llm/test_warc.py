import base64
import gzip
import hashlib
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.functions.staging import checkpoint_dir
from tillroll.llm.warc import open_store, read_warc, write_warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 5])
@pytest.mark.parametrize("range_bytes", [700, 1 << 25])
def test_round_trip(spark, least, range_bytes):
    r = random.Random(1)
    noise = "".join(chr(r.randint(1, 0x2FF)) for _ in range(30_000))  # hard to compress: spans many ranges
    html = [None, "", "tiny", "tiny", "<p>same page</p>", noise, "<p>same page</p>", "\r\n\r\nWARC/1.1\r\n\r\n", "<p>same page</p>", noise]
    rows = [(i * 3 + 1, None if i == 4 else f"https://a.example/{i}\r\nX: 1", h, 0) for i, h in enumerate(html)]
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, size int"), folder, min_revisit_bytes=least)
    got = {int(x.id): x for x in read_warc(spark, folder, range_bytes).collect()}
    assert len(got) == read_warc(spark, folder, range_bytes).count() == len(rows)
    first = {}
    for page, url, text, _ in rows:
        raw, seen = (text or "").encode(), got[page]
        holder = first.setdefault(raw, page)
        revisit = holder != page and len(raw) >= least
        assert (seen.type, seen.refers_to) == (("revisit", str(holder)) if revisit else ("response", None))
        assert (seen.payload_bytes, seen.payload_digest) == (len(raw), digest(text))
        assert revisit or bytes(seen.payload) == raw
        assert seen.url == (url and url.replace("\r\n", ""))


def test_ordinary_gzip_files_are_read(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"junk\x1f\x8b\x08junk" + gzip.compress(record) + gzip.compress(record) + b"\x1f\x8b")
    rows = read_warc(spark, str(tmp_path), 64).collect()
    assert [(r.id, r.type, bytes(r.payload)) for r in rows] == [("urn:x:1", "resource", b"hello")] * 2


def test_empty_table(spark):
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_warc(spark, folder).count() == 0


def test_a_payload_of_many_megabytes(spark):
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    write_warc(spark.createDataFrame([(1, "u", "0123456789" * 1_800_000)], "page_id long, url string, html string"), folder)
    assert [(r.payload_bytes, len(r.payload)) for r in read_warc(spark, folder).collect()] == [(18_000_000, 18_000_000)]


def test_ranges_are_read_in_tasks_of_their_own(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", str(i) * 500) for i in range(400)], "page_id long, url string, html string")
    write_warc(pages.repartition(4), str(tmp_path / "w"))
    records = read_warc(spark, str(tmp_path / "w"), range_bytes=4000)
    tasks = records.groupBy(F.spark_partition_id()).count().count()
    assert records.count() == 400 and tasks > 8


def test_addresses_of_spark_stores():
    store, path = open_store("s3a://bucket/folder/file.gz?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/folder/file.gz"
