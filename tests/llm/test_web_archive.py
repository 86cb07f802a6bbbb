"""Web archives: round trips, copies, and reading by identifier."""

import base64
import hashlib
import io
import os

import pytest
import zstandard

from panelworks.llm import jobs, web_archive

# Invented pages with copies, nulls, separators of the format inside payloads, and a repeated row.
PAGES = [
    (1, "http://a.org/1", "<p>one</p>"), (2, "http://a.org/2", "<p>one</p>"), (3, None, None), (4, "", ""),
    (5, "http://b.org/a b\r\nX: y", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "http://é.com/ü", "é中\U0001f600\x00"),
    (7, "http://c.com/", "long " * 100_000), (8, "http://c.com/?", "<p>one</p>"), (9, "u", "only"), (9, "u", "only"),
]


def make(spark, rows):
    return spark.createDataFrame(
        [(*r, "x", 1) for r in rows], "page_id long, url string, html string, bundle string, kept int"
    ).repartition(3)


def expected(rows, least_bytes=0):
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", i))
    found = []
    for i, _, html in rows:
        payload = (html or "").encode()
        kept = last[html or ""] if len(payload) >= least_bytes else i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.append((i, len(payload), digest, "response" if kept == i else "revisit", None if kept == i else kept))
    return sorted(found)


@pytest.mark.parametrize(("least_bytes", "frame_bytes", "bundle_bytes"), [(0, 1 << 20, 1 << 28), (5, 50, 100)])
def test_round_trip(spark, tmp_path, least_bytes, frame_bytes, bundle_bytes):
    path = f"{tmp_path}/archive"
    web_archive.write_archive(make(spark, PAGES), path, least_bytes, frame_bytes, bundle_bytes)
    found = web_archive.read_archive(spark, path).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected(PAGES, least_bytes)
    html = {i: (text or "").encode() for i, _, text in PAGES}
    assert all(r.payload == (html[r.page_id] if r.record_type == "response" else None) for r in found)
    urls = {r.page_id: r.url for r in found}
    assert urls[3] is None and urls[5] == "http://b.org/a%20b%0D%0AX:%20y" and urls[6] == "http://é.com/ü"
    wanted = spark.createDataFrame([(2,), (7,), (7,), (99,), (None,)], "page_id long")
    assert sorted(r.page_id for r in web_archive.find_records(spark, path, wanted).collect()) == [2, 7]


def test_bundles_are_plain_zstandard(spark, tmp_path):
    web_archive.write_archive(make(spark, PAGES).coalesce(1), f"{tmp_path}/archive", frame_bytes=60)
    index = spark.read.parquet(f"{tmp_path}/archive/index").collect()
    [name] = os.listdir(f"{tmp_path}/archive/bundles")
    with open(f"{tmp_path}/archive/bundles/{name}", "rb") as file:
        data = file.read()
    text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert text.count(b"WARC-Record-ID: <urn:page:") == len(PAGES) == len(index)
    assert len({r.frame for r in index}) > 3 and sum(r.length for r in index) == len(text)


def test_empty_table_and_rows_without_id(spark, tmp_path):
    for n, rows in enumerate(([], [(None, "u", "text")])):
        web_archive.write_archive(make(spark, rows), f"{tmp_path}/{n}")
        assert web_archive.read_archive(spark, f"{tmp_path}/{n}").collect() == []


def test_damaged_payloads_are_errors():
    record = web_archive.record_bytes(1, None, b"text", 4, web_archive.payload_digest(b"test"), None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="page 1 is damaged"):
        web_archive.parse_record(record, 0)


def test_archived_pages_of_a_folder(spark, tmp_path):
    make(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    found = jobs.archived_pages(spark, str(tmp_path))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected(PAGES)
