"""Rules for hosts and paths against a plain search for the longest one that fits."""

import random

from punctuality.llm.url_filter import DEFAULT_RULES, judge_urls

UPPER = {c: c + 32 for c in range(65, 91)}


def plain(url, rules):
    rest = (url or "").partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].translate(UPPER), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_rule_decides(spark):
    rng = random.Random(4)
    hosts = ["example.net", "www.Example.NET", "badexample.net", "a.b.org", "org", "example.com:80", "x..net", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/en/x', '/fr/a?b=/c', '?q=/en/', '#/', '/de/1#t', '/EN/'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "x://y://example.net/en/", "http://a\n.net/\n", "http://" + "a." * 60 + "net/" + "p" * 5000]
    many = [(f"{h}/{p}", rng.choice(["allow", "block"])) for h in ("net", "example.net", "b.org") for p in ("", "e", "en/", "en/x", "fr/a")]
    pages = [(i, u, "old") for i, u in enumerate(urls)] + [(0, urls[0], "old"), (None, urls[1], None)]
    df = spark.createDataFrame(pages, "page_id long, url string, verdict string")
    for rules in (list(DEFAULT_RULES), many, []):
        got = judge_urls(df, spark.createDataFrame(rules, "rule string, verdict string"))
        assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        want = [(i, u, *plain(u, rules)) for i, u, _ in pages]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")).collect() == []
