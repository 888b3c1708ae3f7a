"""WARC files: an exact round trip, whole and by selection, and files that other readers understand."""

from __future__ import annotations

import glob
import gzip
import hashlib

from pyspark.sql import functions as F

from blotter.llm import archives

SCHEMA = "page_id long, url string, html string, payload string, file string"


def made_up_pages() -> list[tuple]:
    big, other = "é" * 600 + "x\r\n\r\ny", "z" * 1000
    html = [None, "", "small", "small", big, big, big, other, other[1:], other[1:], other, "a\r\n\r\nb", "long " * 50_000]
    return [(i, f"http://site.example/{i}" if i % 5 else None, h, "used", "used") for i, h in enumerate(html)] + [
        (None, "odd\nurl", other, "used", "used")]


def test_round_trip(spark, tmp_path):
    pages = made_up_pages()
    folder = f"file://{tmp_path}/archive"
    index = archives.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder)
    rows = {r.id: r for r in archives.read_records(index, folder).collect()}
    assert len(rows) == len(pages)
    copies = {4: 6, 5: 6, 7: 10}  # the largest id of equal payloads of 1000 bytes or more stays
    for page, url, html, *_ in pages:
        body = (html or "").encode()
        r = rows[page]
        assert (r.url, r.payload_bytes, r.warc_digest) == (url or "", len(body), hashlib.sha1(body).hexdigest())
        assert r.refers_to == copies.get(page) and r.warc_type == r.record_type == ("revisit" if page in copies else "response")
        assert r.payload is None if page in copies else bytes(r.payload) == body
    few = archives.read_records(index.where(F.col("id").isin(3, 12)), folder).collect()
    assert {r.id: bytes(r.payload) for r in few} == {3: b"small", 12: b"long " * 50_000}
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/archive/records/*.warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_one_id_on_several_payloads(spark, tmp_path):
    """Made-up pages: of the three with id 1, two are copies of different pages and one is of none."""
    a, b, c = ("a" * 1000, "b" * 1000, "c" * 1000)
    pages = [(1, "u", a, "", ""), (1, "u", b, "", ""), (1, "u", c, "", ""), (2, "u", a, "", ""), (3, "u", b, "", "")]
    folder = f"file://{tmp_path}/archive"
    index = archives.write_archives(spark.createDataFrame(pages, SCHEMA), folder)
    got = [(r.id, r.warc_digest, r.refers_to, r.payload and r.payload.decode()) for r in archives.read_records(index, folder).collect()]
    sha = lambda text: hashlib.sha1(text.encode()).hexdigest()
    want = [(1, sha(a), 2, None), (1, sha(b), 3, None), (1, sha(c), None, c), (2, sha(a), None, a), (3, sha(b), None, b)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_neighbours_share_a_request(monkeypatch):
    monkeypatch.setattr(archives, "MAX_GAP", 10)
    monkeypatch.setattr(archives, "MAX_RANGE", 100)
    places = [("a", 0, 20), ("a", 30, 20), ("a", 61, 20), ("a", 81, 90), ("a", 171, 500), ("b", 671, 5)]
    assert archives.ranges(places) == [(0, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
    assert archives.ranges([]) == []


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    index = archives.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert archives.read_records(index, folder).count() == 0
