"""Archives against the pages they were written from."""

import hashlib

from spamsift.llm import warc

#: Pages made up for the test: equal large payloads, an odd URL, nulls, a repeated URL.
PAGES = [
    (1, "http://www.example.com/a?b=1", "x" * 2000, "c"), (2, "https://example.com:8080/", "x" * 2000, "c"), (3, None, "x" * 2000, None),
    (4, "http://example.com/é ü", "short", "c"), (5, "http://example.com/é ü", None, "c"), (6, "not a url [", "short", "c"),
    (7, "http://example.com/a", "é\r\n\r\n" * 500, "c"),
]


def test_pages_come_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert sorted(found) == [p[0] for p in PAGES]
    for page_id, _, html, _ in PAGES:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (1, 2) else ("response", None))
        assert r.payload == (None if page_id in (1, 2) else data)


def test_look_up_finds_only_what_was_asked_for(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    index = warc.write_index(warc.write_archives(pages))
    asked = spark.createDataFrame([("http://EXAMPLE.com/é ü",), ("http://example.com/none",)], "url string")
    assert sorted(r.page_id for r in warc.look_up(asked, index).collect()) == [4, 5]


def test_no_pages(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
