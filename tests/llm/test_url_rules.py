import re

import pytest

from nestframe.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "", "block"), ("a.net", "/x", "allow"),
    ("same.org", "/", "allow"), ("same.org", "/", "block"), ("b.org", "/abc", "allow"), ("a.b.org", "/a", "block"), ("", "/everywhere", "block"), ("org", "no-slash", "block"),
]
URLS = [
    "http://Example.COM/en/1?x#y", "https://www.example.com/en/", "https://m.www.example.com/en/a", "https://notexample.com/en/", "http://example.com/EN/", "http://example.com",
    "http://example.com?/en/", "http://x.net", "http://a.net/xyz", "http://a.net/y", "http://net", "https://same.org/", "http://a.b.org/abcd", "http://b.org/abcd", "ftp://h/everywhere/1",
    None, "", "no url", "http://", "://com/", "http://com/", "http://u@example.com:80/en/", "http://.com/", "x\nhttp://example.com/en/\n?", "http://a.net/x" + "y" * 50_000, "http://" + "a." * 3000 + "com/", "http://org",
]


def _judge(url, rules, default):
    """The contracted verdict, by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = lambda h, p: (not h or host == h or host.endswith("." + h)) and path.startswith(p)
    best = max(((len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if fits(h, p)), default=(0, 0, 0, None, default))
    return host, path, *best[3:]


@pytest.mark.parametrize("rules", [RULES, []])
def test_verdicts_match_trying_every_rule(spark, rules):
    rows = [(i, u, "k") for i, u in enumerate([*URLS, *URLS[:3]])] + [(0, URLS[0], "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="block")
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    want = [(i, u, *_judge(u, rules, "block")) for i, u, _ in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
