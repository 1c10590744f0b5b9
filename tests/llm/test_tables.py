"""Operators on pages and vectors, on small rows made up for the tests."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import pivots, urls, warc
from casewise.llm.common import new_folder

PAGES = [(1, "http://a.example.com/x/1?q", "same"), (2, "https://B.example.org/y#z", "same"),
         (3, "http://a.example.com/x/1?q", "same"), (4, None, None), (5, "no scheme", ""),
         (6, "http://é.example.com/\n", "é" * 5000)]


def test_archives_give_every_page_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    got = Counter(tuple(r)[:1] + tuple(r)[2:6] for r in
                  warc.read_captures(pages, folder, index).collect())
    want = Counter()
    for page, _, html in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page, len(data), digest, "response" if page == last else "revisit",
             None if page == last else last] += 1
    assert got == want
    one = warc.read_captures(pages.filter("page_id = 2"), folder, index).collect()
    assert [(r["page_id"], r["refers_to"]) for r in one] == [(2, 3)]


def test_url_rules_and_templates(spark):
    rows = [(1, "http://example.com/en/1"), (2, "http://www.EXAMPLE.com/en/2"),
            (3, "ftp://x.net/fr/"), (4, None), (5, "example.com/en/"), (6, "http://x.org/new")]
    rows += [(100 + i, f"http://s{i % 3}.example.com/en/{i}.html") for i in range(60)]
    rows += [(200 + i, f"http://example.org/en/{i}.html") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r for r in urls.filter_urls(pages, urls.RULES).collect()}
    assert len(got) == len(rows)
    assert [(got[i]["rule"], got[i]["verdict"]) for i in (1, 2, 3, 4, 6)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block"),
        (None, "allow"), (None, "allow")]
    assert (got[5]["host"], got[5]["path"]) == ("", "")
    assert got[2]["host"] == "www.example.com" and got[2]["path"] == "/en/2"
    # The rule for example.com says nothing about example.org.
    assert got[200]["rule"] is None and got[200]["verdict"] == "allow"


def test_url_templates_are_judged_by_their_own_host(spark):
    rules = [("a.org", "/shop/ads/", "block"), ("b.org", "/shop/ads/", "block")]
    rows = [(i, f"http://a.org/shop/ads/{i}.html") for i in range(40)]
    rows += [(100, "http://b.org/shop/ads/1.html"), (101, "http://b.org/shop/new/1.html"),
             (102, "http://a.org/shop/new/1.html"), (103, "http://c.org/shop/new/1.html")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, rules).collect()}
    assert [got[i] for i in (0, 100, 101, 102, 103)] == [
        "block", "block", "allow", "block", "allow"]


@pytest.mark.parametrize("block", [4096, 7])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 4, 1, 6).round(1)]) for i in range(120)]
    rows += [(200 + i, [1.0] * 6) for i in range(30)]  # ties
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, v array<double>").select(
        "vec_id", pivots.whole_numbers(F.col("v")).alias("vector"))
    got = sorted(tuple(r) for r in
                 pivots.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 5).collect())
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert pivots.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0
