"""Archives written and read back, and the order of their index."""

import base64
import gzip
import hashlib
import random

from starloom.llm.archives import index_archives, merge_runs, url_key, write_archives
from starloom.session import scratch_path


def test_merging_sorted_runs():
    pick = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((pick.randrange(20), run) for _ in range(pick.randrange(30))) for run in range(count)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("https://www.Example.com:80/a/b?c=1#top") == "com,example)/a/b?c=1"
    assert url_key("http://example.com") == "com,example)/"
    assert url_key("") == "" and url_key("not a url") == "not a url"


PAGES = [
    (1, "http://b.example/x", "<p>same</p>"), (2, "http://a.example/", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (3, None, None), (4, "http://a.example/", ""),
    (5, "http://c.example/ space\r\nX: y", "<p>same</p>"), (6, "http://b.example/x", "<p>same</p>"), (7, "http://b.example/x", "<p>longer page</p>" * 2000),
]


def test_archives_round_trip(spark):
    path = scratch_path(spark, "test-archives")
    pages = spark.createDataFrame([(*x, "extra") for x in PAGES], "page_id long, url string, html string, digest string")
    write_archives(spark, pages, path)
    rows = index_archives(spark, path).collect()
    assert [x[:3] for x in rows] == sorted(x[:3] for x in rows)
    found = {x.page_id: x for x in rows}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = max(n for n, _, other in PAGES if (other or "") == (html or ""))
        row = found.pop(page_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if same == page_id else ("revisit", same))
        with gzip.open(row.archive.removeprefix("file:")) as archive:
            record = archive.read()[row.record_offset:][:row.record_length]
        assert record.startswith(b"WARC/1.1\r\n") and (row.record_type == "revisit" or record.endswith(payload))
    assert not found


def test_small_payloads_are_never_revisits(spark):
    path = scratch_path(spark, "test-archives")
    write_archives(spark, spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, min_revisit_bytes=5)
    types = {x.page_id: x.refers_to for x in index_archives(spark, path).collect()}
    assert types == {1: 6, 2: None, 3: None, 4: None, 5: 6, 6: None, 7: None}


def test_no_pages(spark):
    path = scratch_path(spark, "test-archives")
    write_archives(spark, spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert index_archives(spark, path).count() == 0
