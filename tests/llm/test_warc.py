"""Archives written and read back, with payloads that hold whole records of their own."""

import base64
import hashlib
import os

import pytest

from cardledger.llm.warc import base32_sha1, read_archive, write_archive


def record(body: str) -> str:
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {len(body.encode())}\r\n\r\n"
            f"{body}\r\n\r\n")


# Made-up pages. Several quote archive records, whole, cut off or at their very end.
PAYLOADS = ["plain", "", None, record("inner"), f"see {record('x')}{record('é' * 40)} end", "WARC/1.1", "WARC/1." * 4 + "\r\n\r\n",
            record("inner")[:-4], "\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\n", "é" * 500]


@pytest.fixture()
def pages(spark):
    rows = [(page, f"http://site/{page} \r\nContent-Length: 1" if page % 3 else None,
             None if (html := PAYLOADS[page % 10]) is None else html + str(page // 20) * (page % 4)) for page in range(200)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS size", "2 AS digest")


def number(name):
    return int(name.split(":")[-1][:-1])


@pytest.mark.parametrize("split_bytes", ["600", "128MB"])
def test_every_page_comes_back(spark, pages, scratch, split_bytes):
    html = {row["page_id"]: (row["html"] or "").encode() for row in pages.collect()}
    last = {payload: page for page, payload in sorted(html.items())}
    write_archive(pages.coalesce(2), f"{scratch}/archive")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        records = read_archive(spark, f"{scratch}/archive").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(number(r["record_id"]) for r in records) == sorted(html)
    for r in records:
        page = number(r["record_id"])
        digest = base64.b32encode(hashlib.sha1(html[page]).digest()).decode()
        assert r["payload_digest"] == f"sha1:{digest}" and f"Content-Length: {len(html[page])}" in r["http_head"]
        if last[html[page]] == page:
            assert (r["record_type"], bytes(r["payload"]), r["refers_to"]) == ("response", html[page], None)
        else:
            assert (r["record_type"], r["payload"], number(r["refers_to"])) == ("revisit", None, last[html[page]])


def test_small_payloads_are_kept(spark, pages, scratch):
    write_archive(pages, f"{scratch}/archive", least_bytes=1)
    records = read_archive(spark, f"{scratch}/archive").collect()
    assert all(r["record_type"] == "response" for r in records if "Content-Length: 0" in r["http_head"])
    assert any(r["record_type"] == "revisit" for r in records)


def test_no_pages(spark, pages, scratch):
    write_archive(pages.limit(0), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 0


def test_foreign_archive(spark, scratch):
    # Made-up records of other kinds: without HTTP, with bytes that are no text, and one cut off by the end of the file.
    data = (b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 7\r\n\r\na: b\r\n\xff\r\n\r\n"
            b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 500\r\n\r\nshort")
    os.makedirs(f"{scratch}/archive")
    with open(f"{scratch}/archive/a.warc", "wb") as file:
        file.write(data)
    got = {r["record_type"]: bytes(r["payload"]) for r in read_archive(spark, f"{scratch}/archive").collect()}
    assert got == {"warcinfo": b"a: b\r\n\xff", "resource": b"short"}


def test_base32_digest(spark):
    texts = ["", "a", "é" * 100, *map(str, range(50))]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", base32_sha1("t")).collect()
    assert all(digest == base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t, digest in got)
