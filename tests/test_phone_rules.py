"""Phone key rules on the formats customers, sales and forms are typed in.

All tenants, customers, phone numbers, emails and events here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from leadroi.functions import phones

CASES = [
    # raw, rule A, rule B, rule C
    ("0411222333", "61411222333", "61411222333", "61411222333"),
    ("0411 222 333", "0411 222 333", "61411222333", "61411222333"),
    ("0411-222-333", "0411-222-333", "61411", "61411222333"),
    ("+61411222333", "+61411222333", "61411222333", "61411222333"),
    ("(03) 9111 2222", "(03) 9111 2222", "613", "61391112222"),
    ("0411222333 / 0390000000", "0411222333 / 0390000000", "61411222333", "04112223330390000000"),
    ("0511222333", "0511222333", "0511222333", "0511222333"),
    ("61411222333", "61411222333", "61411222333", "61411222333"),
    ("411222333", "61411222333", "61411222333", "61411222333"),
    ("000", "000", "000", "000"),
]


@pytest.fixture(scope="module")
def keyed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    return {
        r.raw: r
        for r in df.select(
            "raw",
            phones.rule_a(F.col("raw")).alias("a"),
            phones.rule_b(F.col("raw")).alias("b"),
            phones.rule_b(F.col("raw"), need_nine=True).alias("b9"),
            phones.rule_c(F.col("raw")).alias("c"),
        ).collect()
    }


@pytest.mark.parametrize("raw,a,b,c", CASES)
def test_rules(keyed, raw, a, b, c):
    row = keyed[raw]
    assert (row.a, row.b, row.c) == (a, b, c)


def test_corrected_rule_b_needs_nine_digits(keyed):
    assert keyed["0411-222-333"].b9 == "0411"
    assert keyed["0411 222 333"].b9 == "61411222333"
