"""URL verdicts against a plain version, on made-up URLs."""

import re

from leadroi.llm import url_filters
from leadroi.llm.url_filters import Rule
from pyspark.sql import functions as F

RULES = (Rule("block", "net"), Rule("allow", "b.net", "/en/"), Rule("block", "b.net", "/en/x"))
URLS = [
    "http://b.net/en/1", "http://B.NET/en/x", "http://ab.net/en/x", "http://www.b.net/en/x?a=1", "http://net", "http://net/", "http://net.org/", "https://a.org/p/?utm_source=x&b=2&a=1#top",
    "http://www.a.org/p?a=1&b=2", "http://a.org/p?a=1", "http://a.org/P?a=1&b=2", None, "", "no address", "://", "x\n://A.org", "http://a.org?q=://z.net/", "http://ünï.org/ö", "http://a.org/" + "long/" * 20000,
]


def plain_verdict(url, listed):
    whole = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (whole[1].lower(), whole[2]) if whole else ("", "")
    fitting = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    if fitting:
        best = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    return host, path, None, "block" if url in listed else "allow"


def test_rules_then_list(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://a.org/p/?b=2&a=1",), ("https://a.org/" + "long/" * 20000,), ("http://b.net/en/1",), (None,), (None,)], "url string")
    same_page = {URLS[7], URLS[8], URLS[-1]}
    got = url_filters.judge_pages(pages, RULES, listed).collect()
    assert len(got) == 2 * len(URLS)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(row.url, same_page)
    assert url_filters.judge_pages(pages.limit(0), RULES, listed).count() == 0
    assert url_filters.judge_pages(pages, (), listed.limit(0)).filter("verdict = 'block'").count() == 0


def test_full_filter_stays_exact(spark, monkeypatch):
    """With far too few bits nearly every URL looks listed, and the exact join clears them."""
    monkeypatch.setattr(url_filters, "BLOCKS", 1)
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.format_string("http://a.org/%d", "id").alias("url"))
    listed = pages.filter("page_id % 5 = 0").select("url")
    assert url_filters.bloom_filter(listed, "url").count() == 1
    blocked = url_filters.judge_pages(pages, (), listed).filter("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(0, 2000, 5))


def test_filter_lets_most_others_pass(spark):
    listed = spark.range(20000).select(F.format_string("a.org/%d", "id").alias("page"))
    other = spark.range(20000).select(F.format_string("b.org/%d", "id").alias("page"))
    page = F.col("page")
    held = lambda df: df.join(url_filters.bloom_filter(listed, "page").withColumnRenamed("block", "b"), url_filters._block(page) == F.col("b")).filter(
        " and ".join(f"word{i} & bits[{i}] = bits[{i}]" for i in range(url_filters.WORDS))
    )
    with_bits = lambda df: df.withColumn("bits", F.array(*url_filters._bits(page)))
    assert held(with_bits(listed)).count() == 20000
    assert held(with_bits(other)).count() < 20
