"""Records derived from pages: links between them, digests, lengths and files."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from html.parser import HTMLParser

from demand_analytics.llm import warc

# Made up for the test.
PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head><body><p>One <b>two</b>"
        "</p><!-- no --><p>three<br>four</p><a href='/x?a=1'>link</a><a href='http://[bad'>bad</a>")
PAGES = [(1, "http://a.example/b/c", PAGE), (2, None, None), (3, "http://x.example/\r\nWARC-Type: response", ""),
         (None, "http://a.example/", "plain < text"), (1, "http://a.example/b/c", PAGE)]


def fields(record):
    head, _, block = record.partition("\r\n\r\n")
    version, *lines = head.split("\r\n")
    assert version == "WARC/1.1"
    return dict(line.split(": ", 1) for line in lines), block


def test_records_refer_to_their_response(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'mine' as record")
    sources = {r.page_id: r for r in warc.responses(pages).collect()}
    rows = warc.derivatives(warc.responses(pages))
    found = rows.collect()
    assert len(found) == 2 * len(PAGES)
    for r in found:
        head, block = fields(r.record)
        body = block.encode()
        assert head["WARC-Refers-To"] == r.refers_to == sources[r.page_id].record_id
        assert head["WARC-Record-ID"] == r.record_id != r.refers_to and head["WARC-Type"] == r.warc_type
        assert int(head["Content-Length"]) == r.content_length == len(body)
        assert head["WARC-Block-Digest"] == r.block_digest == "sha1:" + b32encode(hashlib.sha1(body).digest()).decode()
    first = {r.warc_type: fields(r.record)[1] for r in found if r.page_id == 1}
    assert first["conversion"] == "One two\nthree\nfour\nlinkbad"
    assert "title: A & B\r\n" in first["metadata"] and "outlink: http://a.example/x?a=1\r\n" in first["metadata"]
    assert "source-content-type: text/html; charset=utf-8\r\n" in first["metadata"]
    warc.write_warc(rows.where("page_id = 1").limit(1).coalesce(1), str(tmp_path / "out"))
    written = next((tmp_path / "out").glob("part-*")).read_bytes().decode()
    assert written.endswith("\r\n\r\n") and fields(written)[0]["WARC-Type"] in ("metadata", "conversion")
    assert warc.derivatives(warc.responses(pages.limit(0))).count() == 0


def test_malformed_pages_are_read_in_linear_time():
    assert warc.read_page('<p title="a > b">one</p> 1 < 2 <!-- never closed') == ("one\n1 < 2", "", [])
    assert warc.read_page("a<script>b") == ("a", "", []) and warc.read_page("") == ("", "", [])
    for part in ("<a href='", "<", '<a "', "<a>", "<!--", "<script>", "</script"):
        warc.read_page("<script>" + part * 50_000)
        warc.read_page(part * 50_000)


def test_tags_end_where_a_parser_ends_them():
    class Reader(HTMLParser):
        def __init__(self, page):
            super().__init__()
            self.text, self.links = "", []
            self.feed(page)
            self.close()

        def handle_starttag(self, tag, attrs):
            self.links += [v for k, v in attrs if tag == "a" and k == "href"]

        def handle_data(self, data):
            self.text += data

    for tag in ("<a title='x > y' href=\"/p\">", '<a data-x="' + "<b>" * 30 + '" href=/p>', "<a data-x='<a href=\"/q\">' href='/p'>",
                '<a title="see href=/q > here" HREF = "/p?a=1&amp;b=2">', "<a it's href=/p?x=\"1>", "<a href='/p' title=\"it's > that\"/>"):
        page = f"one {tag}two</a> three"
        read = Reader(page)
        assert warc.read_page(page) == (read.text, "", read.links) and read.links and read.text == "one two three"
    for page in ("<a " * 50_000 + "b='>'", "<a b='" * 50_000 + ">", '<a b=">' * 50_001):
        warc.read_page(page)
