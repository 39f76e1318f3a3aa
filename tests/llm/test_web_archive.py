"""Web archives: what is read back equals what was written, in order."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random

import pytest

from patfrac.llm.web_archive import capture_index, merge_runs, read_payloads, url_key, write_archives

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_merge_runs_equals_sorting():
    rng = random.Random(2)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 30))) for _ in range(k)]
        merged = list(merge_runs(runs))
        assert [(runs[r][p], r, p) for r, p in merged] == sorted((v, r, p) for r, run in enumerate(runs) for p, v in enumerate(run))


def test_url_keys_put_a_domain_together():
    assert url_key("HTTP://www.Shop.example.com:80/A?b=1#top") == "com,example,shop)/a?b=1"
    assert url_key("https://example.com:8080") == "com,example:8080)/"
    assert [url_key(u) for u in ("", "no url", "http://[broken")] == ["", "no url", "http://[broken"]


@pytest.fixture(scope="module")
def stored(spark, scratch):
    """Made-up pages: equal long and short payloads, nulls, repeated rows, a look-alike record and odd addresses."""
    copy, fake = "é" * 60, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9 + "\r\n\r\n"
    pages = [(i, f"http://a{i % 3}.example.org/{i % 7}", copy if i % 3 == 0 else f"page {i} " * i, NOON - dt.timedelta(hours=i * 7 % 50)) for i in range(5, 90)]
    pages += [(90, None, None, None), (91, "", "", NOON), (92, "http://x/\r\nWARC-Type: fake ü", fake, NOON), (93, "http://y/", fake, NOON)]
    pages += [(94, "u", "s" * 99, NOON), (95, "u", "s" * 99, NOON), (None, "u", copy, NOON), (6, *pages[1][1:]), (96, "u", "long" * 500_000, NOON)]
    rows = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, captured_at timestamp, digest string").repartition(4)
    return pages, write_archives(rows, f"file://{scratch}/archives")


def test_index_equals_pages(stored):
    pages, archives = stored
    first = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        later = page_id is not None and len(payload) >= 100 and first[html] != page_id
        expected.append((str(page_id), len(payload), hashlib.sha256(payload).hexdigest(), *(("revisit", first[html]) if later else ("response", None))))
    rows = capture_index(archives).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == sorted(expected)
    assert sum(r.record_type == "revisit" for r in rows) > 25
    order = [(r.url_key, r.captured_at) for r in rows]
    assert order == sorted(order)


def test_payloads_come_back_and_records_stand_where_the_index_says(stored):
    pages, archives = stored
    html = {p: (h or "").encode() for p, _, h, _ in pages}
    assert all(bytes(r.payload) == html[r.page_id] for r in read_payloads(archives).collect())
    for row in capture_index(archives).collect()[::9]:
        with open(row.archive.removeprefix("file://"), "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert f"WARC-Record-ID: <urn:page:{'' if row.page_id is None else row.page_id}>\r\n".encode() in record


def test_no_pages(stored, spark, scratch):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert capture_index(archives).count() == 0
