"""Verdicts on web addresses: rules against plain Python, templates on hosts made up for the test."""

import re

from lakerefine.llm.urls import Rule, judge_urls

RULES = [Rule(True, "com"), Rule(False, "example.com", "/en/"), Rule(True, "www.example.com", "/en/"), Rule(False, "net", "/es/")]
URLS = [None, "", "no scheme/en/", "http://", "HTTP://WWW.Example.COM/en/1?q=/a#b", "https://a.example.com/en/", "https://a.example.com/en",
        "ftp://example.com:80/en/x", "http://xexample.com/en/1", "http://a.net/es/é\n/1", "http://a.net?x=/es/", "http://İ.com#/", "x://y://z/es/",
        "http://com/", "http://long.com/" + "a/" * 40_000, "http://a.org/" + "1" * 50_000, "http://a.org///x//y"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and ("allow" if best.allow else "block")


def frame(spark, urls):
    return spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string").repartition(3)


def test_rules_equal_plain_python(spark):
    got = {r.page_id: r for r in judge_urls(frame(spark, [*URLS, *URLS]), RULES).collect()}
    assert len(got) == 2 * len(URLS)
    for i, url in enumerate([*URLS, *URLS]):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")
    assert judge_urls(frame(spark, []), RULES).count() == 0


def test_templates_learn_from_ruled_addresses(spark):
    # One host's spam pages are blocked by number range, the others follow their branch; slugs never repeat.
    rules = [Rule(False, "shop.org", f"/ads/{i}") for i in (1, 2, 3, 4)] + [Rule(True, "shop.org", "/blog/post-1"), Rule(False, "net", "/casino/")]
    urls = {f"http://shop.org/{part}{i}-{'abcdefghij'[i % 10] * (i // 10 + 1)}": bad for part, bad in (("ads/", True), ("blog/post-", False))
            for i in range(200)}
    urls |= {f"http://h{i}.net/casino/{i}": True for i in range(40)} | {f"http://new{i}.org/casino/{i}": True for i in range(5)}
    urls |= {f"http://new{i}.org/news/{i}": False for i in range(5)}
    got = {r.page_id: r.verdict for r in judge_urls(frame(spark, list(urls)), rules).collect()}
    wrong = [u for i, (u, bad) in enumerate(urls.items()) if got[i] != ("block" if bad else "allow")]
    assert not wrong
