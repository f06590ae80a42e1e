"""Address rules against plain Python, and the trees on addresses that no rule covers. All addresses are made up."""

import random
import re

from wardflow.llm import url_filter

ODD = [None, "", "no scheme/en/", "http://", "http://EXAMPLE.com", "http://a.b.Example.com/en/?q=://x/", "http://notexample.com/en/", "http://www.example.com/en/x#y",
       "http://x.net/fr/", "http://x.net/FR/", "http://x.net?/es/", "http://x.net/es", "x://net/es/a?b", "http://a.org/" + "long/" * 3000, "http://é.com/é"]


def wanted(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule, verdict in url_filter.RULES:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]) and len(rule) > len((best or ("",))[0]):
            best = rule, verdict
    return host, path, best


def test_rules(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(ODD * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, path string, h string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path, rule = wanted(url)
        r = found[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule[0]), url
        assert r["verdict"] == rule[1] if rule else r["verdict"] in ("allow", "block")


def test_without_both_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.org/x"), (3, None)], "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [("com/", "block")]).collect()} == {"block"}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [("net/", "block")]).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_trees_find_what_rules_do_not_cover(spark):
    rng = random.Random(5)

    def url(bad, site):
        if bad:
            return f"http://{site}.info/win-{rng.randrange(10 ** 9)}-{rng.randrange(10 ** 9)}?a={rng.random()}&b={rng.random()}"
        return f"http://{site}.info/{rng.choice(['news', 'sport', 'garden'])}/{rng.choice(['today', 'archive'])}.html"

    rows = [(i, url(i % 3 == 0, rng.choice(["bad", "new"]) if i % 3 == 0 else rng.choice(["good", "new"])), i % 3 == 0) for i in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = url_filter.judge_urls(pages, [("bad.info/", "block"), ("good.info/", "allow")], keep=("page_id", "bad")).filter("rule is null").collect()
    right = sum((r["verdict"] == "block") == r["bad"] for r in judged)
    assert len(judged) > 1000 and right / len(judged) > 0.95
