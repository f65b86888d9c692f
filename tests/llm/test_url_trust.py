"""Rules, and trust and distrust along links against a direct computation."""

from __future__ import annotations

import pytest

from streakscore.llm.url_trust import judge_urls, spread

URLS = {
    "http://Blog.A.Example.ORG/es/7.html?x=1": ("blog.a.example.org", "/es/7.html", "example.org/es/", "block"),
    "https://a.example.org/en/12#top": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
    "https://org": ("org", "", None, "allow"),
    "http://notexample.com/fr/1://x": ("notexample.com", "/fr/1://x", "com/fr/", "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "ftp://x.netorg/?a/b": ("x.netorg", "/", None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert rows == dict(enumerate(URLS.values()))
    assert judge_urls(pages.limit(0)).count() == 0


def test_hosts_that_link_to_blocked_ones(spark):
    link = lambda *hosts: "".join(f'<a href="//{h}/x">x</a>' for h in hosts)
    rows = [(1, "http://bad.com/de/1", ""), (2, "http://farm.net/1", link("bad.com", "BAD.com")), (3, "http://good.org/1", link("fine.net")), (4, "http://fine.net/1", "")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_distrust_within_a_site(spark):
    hosts = ["blog.shop.com", "m.shop.com", "shop.com", "a.b.shop.co.uk", "other.co.uk", "m.other.com", "10.0.0.1", "7.7.0.1"]
    rows = [(i, f"http://{h}/x", "") for i, h in enumerate(hosts)] + [(10, "http://blog.shop.com/de/", ""), (11, "http://shop.co.uk/de/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = judge_urls(pages, (("blog.shop.com/de/", "block"), ("shop.co.uk/de/", "block"), ("7.7.0.1/", "block"))).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0, 1, 2, 3, 7, 10, 11}


def test_scores(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1)]
    seeds = [("trust", "a", 1.0), ("distrust", "c", 0.5)]
    found = {(r.kind, r.host): r.score for r in spread(
        spark.createDataFrame(links, "source string, target string, n long"), spark.createDataFrame(seeds, "kind string, host string, score double"), 7, 0.85
    ).collect()}
    direct = {}
    for kind, seed, start in seeds:
        edges = links if kind == "trust" else [(b, a, n) for a, b, n in links]
        score = {seed: start}
        for _ in range(7):
            new = {seed: 0.15 * start}
            for a, b, n in edges:
                new[b] = new.get(b, 0) + 0.85 * score.get(a, 0) * n / sum(m for x, _, m in edges if x == a)
            score = new
        direct |= {(kind, h): s for h, s in score.items()}
    assert {k: v for k, v in found.items() if v} == pytest.approx({k: v for k, v in direct.items() if v})
