"""Addresses made up for the tests, judged by rules and words."""

from pathlens.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow"}


def judged(spark, urls, **options):
    pages = spark.createDataFrame([(k, url, "own", "own") for k, url in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = url_filter.judge_urls(pages, RULES, **options)
    assert found.columns == [*pages.columns, "judged"]
    return [tuple(r["judged"]) for r in found.orderBy("page_id").collect()]


def test_rules_come_before_words_and_longer_ones_before_shorter(spark):
    urls = ["http://A.example.NET/en/spam?x", "https://example.net/EN/", "http://notexample.net/en/", "http://net", "//net/", "x://net/a#b?c", "http://planet/"]
    assert judged(spark, urls) == [
        ("a.example.net", "/en/spam", "example.net/en/", "allow", 1, 0), ("example.net", "/EN/", "net/", "block", 0, 0),
        ("notexample.net", "/en/", "net/", "block", 0, 0), ("net", "", None, "allow", 0, 0), ("", "", None, "allow", 0, 0),
        ("net", "/a", "net/", "block", 0, 0), ("planet", "/", None, "allow", 0, 0)]


def test_terms_count_once_and_only_as_whole_words(spark):
    urls = ["http://sussex.org/spamalot", "http://a.org/free-free_FREE", "http://free-bets.org/", "http://a.org/%70orn", "http://a.org/xxxx", None, "",
            "http://é.org/éspam", "http://a.org/" + "free" * 50_000 + "/win", "http://a.org/" + "free/" * 50_000]
    assert [x[3:] for x in judged(spark, urls)] == [
        ("allow", 0, 0), ("allow", 0, 1), ("block", 0, 2), ("block", 1, 0), ("allow", 0, 0), ("allow", 0, 0), ("allow", 0, 0),
        ("allow", 0, 0), ("allow", 0, 1), ("allow", 0, 1)]
    assert [x[3:] for x in judged(spark, ["http://free-win.org/spam"], strict=(), soft=())] == [("allow", 0, 0)]
    assert judged(spark, ["http://free-win.org/"], least_soft=3)[0][3] == "allow" and judged(spark, []) == []
