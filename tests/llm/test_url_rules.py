"""Verdicts against a plain walk over links and rules."""

import random
from collections import defaultdict

from ledgerlens.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def rules_table(spark, rules=RULES):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def rule_of(url):
    host, path = parts(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_rules_of_odd_addresses(spark):
    urls = ["http://A.Example.NET/en/x?y", "http://example.net/en", "https://net/", "https://net", "http://planet/", "ftp://É.org/fr/#/x", None,
            "", "no scheme", "://", "http://?a=/b", "a://b.example.com/de/", "x://y://org/fr/", "http://example.net?/en/"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)] * 2, "page_id long, url string, rule int")
    none = spark.createDataFrame([], "url string, target string")
    found = url_rules.judge(pages, rules_table(spark), none).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        rule, verdict = rule_of(r.url)
        assert (r.host, r.path) == parts(r.url) and (r.rule, r.verdict) == (rule, verdict or "allow"), r


def test_aliases(spark):
    rng = random.Random(2)
    urls = [f"http://s{i}.{rng.choice(['example.net', 'example.com', 'else.com', 'other.com', 'third.com', 'x.org'])}/{rng.choice(['en', 'de', 'fr'])}/{i}"
            for i in range(500)]
    links = [(urls[i], urls[i + 1].replace("http:", "https:") + "#top") for i in range(0, 300) if i % 7 and i % 11]  # chains
    links += [(u, "http://hub.com") for u in urls[400:]] + [(urls[0], urls[0]), (None, urls[1]), (urls[1], None)]
    group = {u: u for u in [*urls, "http://hub.com"]}

    def top(u):
        while group[u] != u:
            u = group[u]
        return u

    for a, b in links:
        if a and b:
            group[top(a)] = top(b.replace("https:", "http:").removesuffix("#top"))
    verdicts = defaultdict(set)
    for u in group:
        verdicts[top(u)].add(rule_of(u)[1])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge(pages, rules_table(spark), spark.createDataFrame(links, "url string, target string")).collect()
    assert len(found) == len(urls)
    for r in found:
        near = verdicts[top(r.url)]
        assert r.verdict == (rule_of(r.url)[1] or ("allow" if "allow" in near else "block" if "block" in near else "allow")), r
    assert {r.verdict for r in found if r.rule is None} == {"allow", "block"}


def test_links_stated_by_pages(spark):
    pages = [("http://a.com/x", '<head><LINK href="/y?a=1&amp;b=2" rel="canonical"></head>'), ("http://a.com/z", "<link rel=stylesheet href=/s.css>"),
             ("https://a.com/r", '<meta http-equiv="refresh" content="0; url=//b.com/">'), ("https://a.com/n", None), (None, "<link rel=canonical href=http://c.com>"),
             ("https://a.com/q", "<link rel='canonical' href='http://c.com/q'>")]
    found = url_rules.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("http://a.com/x", "http://a.com/y?a=1&b=2"), ("https://a.com/r", "https://b.com/"),
                                         ("https://a.com/q", "http://c.com/q")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "url string, target string")
    assert url_rules.judge(none.select("url"), rules_table(spark, []), none).count() == 0
