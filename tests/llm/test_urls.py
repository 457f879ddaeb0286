"""URL rules against a direct statement, and what templates learn from them."""

from __future__ import annotations

import os
import re

from crmforge.llm.urls import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def by_rule(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, data_root):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG", "x://org/?a", "http://notorg/", "http://é.ORG/ES/",
           "http://example.org/es/#x", "http://a.com/fr/://b.com/de/", "//x/y", "http://org?x/", "http://a.com/fr/\nb"]
    df = spark.createDataFrame([(k, url, "x") for k, url in enumerate(odd)], "page_id long, url string, host string")
    pages = spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet")).selectExpr("page_id + 1000 page_id", "url", "'' host")
    df = df.union(pages)
    urls = {r.page_id: r.url for r in df.collect()}
    got = judge_urls(df, RULES).collect()
    assert len(got) == df.count()
    for r in got:
        assert (r.host, r.path, r.rule) == by_rule(urls[r.page_id])
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(df.where("false"), RULES).count() == 0


def test_templates_follow_labels(spark):
    """Addresses made up for the test: a host of blocked pages takes its unlisted pages with it."""
    urls = [f"http://bad.com/de/{k}" for k in range(80)] + ["http://bad.com/xx/7", "http://other.net/xx/7"]
    urls += [f"http://good.com/fr/{k}" for k in range(80)] + ["http://good.com/yy"]
    urls += [f"http://both.com/{'de' if k % 2 else 'fr'}/{k}" for k in range(80)] + ["http://both.com/zz/a/b/c", "http://both.com/de"]
    got = {r.path + r.host: r.verdict for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), RULES, min_purity=0.5).collect()}
    assert got["/xx/7other.net"] == "allow" and got["/yygood.com"] == "allow"
    assert got["/xx/7bad.com"] == "block"
    assert got["/zz/a/b/cboth.com"] == "allow" and got["/deboth.com"] == "block"
