from leadfunnel.llm.url_filters import declared_links, judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_decides_and_aliases_follow(spark):
    urls = ["http://Shop.Example.com/en/1?x#y", "https://www.example.com/en/1", "http://other.com/en/", "http://a.net/es/1",
            "http://a.org/1", "http://a.org/2", "http://b.org/", "no address", None, "", "http://notexample.com/en/1",
            "http://example.com", "x://h?a://b/", "http://a.org/1"]
    links = [("http://a.org/1", "http://hop.org/"), ("http://hop.org/", "http://a.net/es/1"), ("http://a.org/2", "http://a.net/es/2"),
             ("http://a.org/2", "http://other.com/x"), (None, "http://a.net/es/1"), ("http://b.org/", None)]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, RULES, spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {
        0: ("shop.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("other.com", "/en/", "com/", "allow"), 3: ("a.net", "/es/1", "net/es/", "block"), 4: ("a.org", "/1", None, "block"),
        5: ("a.org", "/2", None, "allow"), 6: ("b.org", "/", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("notexample.com", "/en/1", "com/", "allow"), 11: ("example.com", "", None, "allow"),
        12: ("h", "", None, "allow"), 13: ("a.org", "/1", None, "block")}
    assert judge_urls(pages.limit(0), RULES, spark.createDataFrame([], "a string, b string")).collect() == []


def test_links_are_read_from_pages(spark):
    pages = spark.createDataFrame([
        ("http://a.org/x?y", '<head><LINK href="/x" Rel="canonical"></head>'),
        ("http://a.org/z", "<meta http-equiv=refresh content='0; url=https://b.org/'>"),
        ("http://a.org/q", "the word canonical alone"), (None, '<link rel=canonical href="http://c.org/">'), ("http://a.org/n", None)],
        "url string, html string")
    assert sorted(map(tuple, declared_links(pages).collect())) == [
        ("http://a.org/x?y", "http://a.org/x"), ("http://a.org/z", "https://b.org/")]
