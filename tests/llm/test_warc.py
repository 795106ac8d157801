"""Captures are made up for the tests."""

import random

from pyspark.sql import functions as F

from reelflow.llm import warc

SCHEMA = "record_id long, url string, fetched_at long, kind string, headers map<string,string>, body string"


def test_canonical_urls(spark):
    urls = {
        "HTTP://www.Example.com:80/a/?b=2&utm_source=x&a=1#top": "example.com/a?a=1&b=2",
        "https://example.com": "example.com", "https://example.com/?ref=x": "example.com",
        "http://u:p@example.com:8080/A": "example.com:8080/A", "no url": "no url", "": "",
    }
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", warc.canonical_url(F.col("url")).alias("k"))
    assert {r.url: r.k for r in found.collect()} == urls


def as_of(rows):
    out = {}
    for record, url, at, kind, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and url is not None and r[1] == url and (r[2], r[0]) < (at, record)]
        source = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        agrees = source and (headers or {}).get("etag") == (source[4] or {}).get("ETag")
        out[record] = (source[0], "resolved", source[5]) if agrees else (None, "changed" if source else "missing", None)
    return out


def test_one_url_over_many_partitions_equals_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        url = "http://hot.example/" if rng.random() < 0.5 else f"http://h{rng.randrange(60)}.example/"
        response = rng.random() < 0.1
        tag = f"t{rng.randrange(2)}"
        rows.append((i, url, rng.randrange(300), "response" if response else "revisit",
                     {"ETag": tag} if response else {"etag": tag}, f"body {i}" if response else None))
    rows += [(900, None, 5, "revisit", None, None), (901, "http://alone.example/", 1, "revisit", None, None)]
    found = warc.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: (r.source_id, r.status, r.body) for r in found} == as_of(rows)
    assert warc.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_headers_merge_and_validators(spark):
    stored = {"Content-Type": "text/html", "Content-Length": "9", "Date": "1", "Last-Modified": "m", "ETag": 'W/"a"', "X": "1"}
    rows = [(1, "http://a.example/", 1, "response", stored, "page"),
            (2, "http://a.example/#x", 2, "revisit", {"ETAG": '"a"', "date": "2", "content-length": "0"}, None),
            (3, "http://a.example/", 3, "revisit", {"etag": '"b"', "last-modified": "m"}, None),
            (4, "http://a.example/", 4, "revisit", {"last-modified": "m"}, None)]
    found = {r.record_id: r for r in warc.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].body == "page" and found[2].headers == {
        "content-type": "text/html", "content-length": "9", "date": "2", "last-modified": "m", "etag": '"a"', "x": "1"}
    assert (found[3].status, found[4].status) == ("changed", "resolved")


def test_repeated_response_ids_give_one_row_per_revisit(spark):
    page = lambda at, body: (1, "http://a.example/", at, "response", {"etag": "x"}, body)
    rows = [page(1, "old"), page(1, "old"), (2, "http://a.example/", 2, "revisit", {"etag": "x"}, None), page(3, "new")]
    found = warc.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.record_id, r.source_id, r.body) for r in found] == [(2, 1, "old")]
