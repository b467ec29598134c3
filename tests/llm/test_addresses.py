"""Verdicts on addresses: rules, links between addresses, odd addresses and pages."""

from premia.llm import addresses

RULES = [("block", "bad.org", ""), ("allow", "bad.org", "/good/"), ("block", "example.com", "/de/"), ("allow", "shop.example.com", "/")]


def judged(spark, urls, links=(), rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = addresses.judge(pages, spark.createDataFrame(rules, addresses.RULES), spark.createDataFrame(list(links), "source string, target string"))
    return [(r.host, r.path, r.rule, r.verdict) for r in found.orderBy("page_id").collect()]


def test_rules_fit_hosts_subdomains_and_paths(spark):
    assert judged(spark, ["http://BAD.org", "https://a.b.bad.org/x?q=/good/", "http://bad.org/good/1#top", "http://notbad.org/", "http://example.com/de/1",
                          "http://example.com/de", "http://shop.example.com/de/1", None, "bad.org/x", "", "ftp://?x", "http://bad.org?x"]) == [
        ("bad.org", "", "bad.org", "block"), ("a.b.bad.org", "/x", "bad.org", "block"), ("bad.org", "/good/1", "bad.org/good/", "allow"),
        ("notbad.org", "/", None, "allow"), ("example.com", "/de/1", "example.com/de/", "block"), ("example.com", "/de", None, "allow"),
        ("shop.example.com", "/de/1", "shop.example.com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.org", "", "bad.org", "block")]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    links = [("http://a.net/1", "http://b.net/1"), ("https://b.net/1#x", "http://c.net/1"), ("http://c.net/1", "http://bad.org/1"),
             ("http://d.net/", "http://bad.org/2"), ("http://d.net/", "http://bad.org/good/2"), ("http://e.net/", "http://e.net/"), (None, "http://bad.org/3")]
    urls = ["http://a.net/1", "http://a.net/2", "http://c.net/1", "http://bad.org/1", "http://d.net/", "http://bad.org/2", "http://bad.org/good/2", "http://e.net/"]
    assert [v for *_, v in judged(spark, urls, links)] == ["block", "allow", "block", "block", "allow", "block", "allow", "allow"]


def test_links_of_pages(spark):
    # made up for the test: pages that name other addresses
    html = ['<link rel="canonical" href="https://x.org/a?b=1&amp;c=2">', "<LINK href='/top' REL='canonical'>", '<meta http-equiv="refresh" content="0; url=next.html">',
            '<link rel="stylesheet" href="/s.css"><a href="/">', None, '<link rel=canonical href=//cdn.org/p>']
    pages = spark.createDataFrame([(f"http://site.net/d/{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert {r.source[-1]: r.target for r in addresses.page_links(pages).collect()} == {
        "0": "https://x.org/a?b=1&c=2", "1": "http://site.net/top", "2": "http://site.net/d/next.html", "5": "http://cdn.org/p"}


def test_columns_repeats_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://bad.org/", "mine", 5)] * 2, "page_id long, url string, verdict string, place int")
    rules, links = spark.createDataFrame(RULES, addresses.RULES), spark.createDataFrame([], "source string, target string")
    rows = addresses.judge(pages, rules, links).collect()
    assert len(rows) == 2 and rows[0].asDict() == {"page_id": 1, "url": "http://bad.org/", "place": 5, "host": "bad.org", "path": "/", "rule": "bad.org", "verdict": "block"}
    assert addresses.judge(pages.limit(0), rules, links).count() == 0
    assert [r.verdict for r in addresses.judge(pages, rules.limit(0), links).collect()] == ["allow", "allow"]
