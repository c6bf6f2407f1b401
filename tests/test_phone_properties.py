"""Phone rules in Spark against a plain-Python statement of the same rules.

The values are generated: digit runs, spaces, tabs, separators and letters in any order.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadroi.functions import phones

LOCAL = "23478"


def _prefixed(n: str, d: str, need_nine: bool) -> str:
    ok = n[:1] in LOCAL and n != "" and (len(n) == 9 or not need_nine)
    return "61" + n if ok else d


def rule_a(v: str) -> str:
    if re.fullmatch(r"[0-9]+", v):
        n = v.lstrip("0")
        if len(n) == 9 and n[0] in LOCAL:
            return "61" + n
    return v


def rule_b(v: str, need_nine: bool) -> str:
    squeezed = re.sub(r"[ \t\n\x0b\f\r]+", "", v)
    m = re.search(r"[0-9]+", squeezed)
    d = m.group(0) if m else ""
    return _prefixed(d.lstrip("0"), d, need_nine)


def rule_c(v: str) -> str:
    d = "".join(ch for ch in v if "0" <= ch <= "9")
    return _prefixed(d.lstrip("0"), d, True)


values = st.lists(
    st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=11), st.sampled_from([" ", "\t", "-", "/", "(", ")", "+", "x", "mob "])),
    min_size=1, max_size=6,
).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=200, max_size=200))
def test_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "raw string")
    got = df.select(
        "raw",
        phones.rule_a(F.col("raw")).alias("a"),
        phones.rule_b(F.col("raw")).alias("b"),
        phones.rule_b(F.col("raw"), need_nine=True).alias("b9"),
        phones.rule_c(F.col("raw")).alias("c"),
    ).collect()
    for r in got:
        assert r.a == rule_a(r.raw), r.raw
        assert r.b == rule_b(r.raw, False), r.raw
        assert r.b9 == rule_b(r.raw, True), r.raw
        assert r.c == rule_c(r.raw), r.raw
