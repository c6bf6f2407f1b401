"""Judge pages by their URLs: a few rules for whole sites, and a list of blocked URLs.

The list may hold very many URLs and the crawl far more, so the two aren't joined as a whole.  A
blocked Bloom filter of the listed URLs, small enough for every executor, lets nearly all others
pass; only URLs that it takes for listed go through an exact join, which clears the rest of them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter, and 64-bit words in each.  A URL sets two bits of each word of one block.
#: Only blocks in use are stored, so the filter has at most so many rows of 40 bytes: 10 MB.
BLOCKS, WORDS = 1 << 18, 4
#: Query parameters that don't change what a page shows.
TRACKING = r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, where the path starts with the rule's."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """What follows the first ://, up to /, ? or #, with A-Z in lower case; empty where there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for URLs that lead to the same page; null where there is no ://.

    Scheme, a leading www., the fragment, slashes at the end of the path and tracking parameters go,
    and the other parameters are sorted.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    page = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""), query)
    return F.when(F.contains(url, F.lit("://")), page)


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int")


def _bits(url: Column) -> list[Column]:
    """The bits that a URL sets in each word of its block."""
    drawn = F.xxhash64(url, F.lit(1))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int"))
    return [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(WORDS)]


def bloom_filter(urls: DataFrame, column: str) -> DataFrame:
    """(block, word0, word1, ...) of the blocks that these URLs set bits in."""
    bits = urls.select(_block(F.col(column)).alias("block"), *[b.alias(f"word{i}") for i, b in enumerate(_bits(F.col(column)))])
    return bits.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def matching_rule(url_host: Column, url_path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, and of equally long ones that with the longer host."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((url_host == r.host) | url_host.endswith("." + r.host)) & url_path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...], listed: DataFrame) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) of each page (page_id, url).

    The verdict is that of the longest rule that fits.  Where none does, it is block for a URL that
    is on the list (url) in any spelling, else allow; so a null URL or one without :// is allowed.
    Repeated pages stay, repeated or null list entries change nothing, and an empty list blocks nothing.
    """
    listed = listed.select(canonical(F.col("url")).alias("page")).filter("page is not null").distinct()
    url = F.col("url")
    judged = pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("page"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "url", "host", "path", "found.*", "page", _block(F.col("page")).alias("block"))
    judged = judged.join(F.broadcast(bloom_filter(listed, "page")), "block", "left")
    held = [F.col(f"word{i}").bitwiseAND(b) == b for i, b in enumerate(_bits(F.col("page")))]
    possible = F.col("verdict").isNull()
    for word in held:
        possible &= F.coalesce(word, F.lit(False))
    columns = ["page_id", "url", "host", "path", "rule"]
    clear = judged.filter(~possible).select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    exact = judged.filter(possible).join(listed.withColumn("on_list", F.lit(True)), "page", "left")
    return clear.union(exact.select(*columns, F.when(F.col("on_list"), "block").otherwise("allow").alias("verdict")))
