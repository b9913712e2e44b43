"""URL rules, WARC archives and the shard table."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter

import pytest

from gridmill.llm.shard_table import assign_shards, lookup_table
from gridmill.llm.url_rules import judge_urls
from gridmill.llm.warc_archive import read_archive, write_archive

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.example.net", "", "allow"),
         ("org", "", "block"), ("Example.org", "/b", "allow")]
URLS = ["http://net/", "http://example.net/en/1", "https://WWW.example.net/en/x9?q#f", "http://example.net", "http://a.example.net/en/", "http://xnet/",
        "http://b.a.example.net", "http://example.org/b/c", "http://sub.example.org/a", "ftp://x.org?p=/b", None, "", "no scheme/net/", "http:///path", "http://net/"]


def expected(url: str | None) -> tuple:
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_url_rules(spark):
    pages = spark.createDataFrame([(n, u, "mine") for n, u in enumerate(URLS)], "page_id long, url string, key string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {n: expected(u) for n, u in enumerate(URLS)}
    assert len(found) == len(URLS)
    assert judge_urls(pages.filter("false"), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long_text = "<p>é</p>" * 50
    pages = [(1, "http://a/", "x"), (2, "http://b/\r\nEvil: 1", long_text), (3, None, long_text), (4, "http://c/", None), (5, "http://d/", "x"),
             (2_500, "http://e/", long_text), (None, "http://f/", "y\r\n\r\nz"), (7, "http://g/", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    first, second = f"file://{tmp_path}/one", f"file://{tmp_path}/two"
    manifest = write_archive(table, first, roll_bytes=500).collect()
    write_archive(table.repartition(5), second, roll_bytes=500)
    found = {r.key: r for r in read_archive(spark, first).collect()}
    assert len(found) == len(pages)
    for key, _, html in pages:
        body, r = (html or "").encode(), found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if key in (3, 2_500) else ("response", None))
    assert sum(m.records for m in manifest) == len(pages) and len(manifest) > 3
    for m in manifest:
        data = open(f"{tmp_path}/one/{m.file}", "rb").read()
        assert data == open(f"{tmp_path}/two/{m.file}", "rb").read() and hashlib.sha256(data).hexdigest() == m.sha256
        assert b"\r\nEvil" not in gzip.decompress(data).split(b"HTTP/1.1")[0]
    assert not [f for f in os.listdir(f"{tmp_path}/one") if f.startswith(".pages")]
    write_archive(table.filter("false"), f"file://{tmp_path}/none")
    assert read_archive(spark, f"file://{tmp_path}/none").count() == 0


def test_shard_table(spark):
    names = [f"s{n}" for n in range(7)]
    table, fewer = lookup_table(names, 1_009), lookup_table(names[:-1], 1_009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    # Besides the slots of the shard that left, few change hands.
    assert sum(a != b for a, b in zip(table, fewer) if a != "s6") < 0.15 * 1_009
    with pytest.raises(ValueError):
        lookup_table(names, 1_000)
    rows = spark.createDataFrame([(n % 500, n, "mine") for n in range(1_000)] + [(None, n, "mine") for n in range(200)], "doc_id long, n int, slot string")
    found = assign_shards(rows, names, size=1_009).collect()
    assert len(found) == 1_200 and len({(r.doc_id, r.shard) for r in found if r.doc_id is not None}) == 500
    assert len({r.shard for r in found if r.doc_id is None}) == 7
