"""The filter audit against plain Python that applies each order to each document."""

import re
from itertools import permutations

from leadroi.llm import filter_audit

# Made-up texts that fail different filters.
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [LONG, LONG, LONG.upper(), "short", "", None, "# " + LONG, "same words " * 150, "SAME WORDS* " * 150, LONG + "\x85|", " \t\n", "short"]


def plain_failures(rows):
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": any(other < doc_id and (t or "") == text for other, t, *_ in rows)}
        out.append({k for k, v in fails.items() if v})
    return out


def test_every_order_and_step(spark):
    rows = [(i, text, None if i % 5 == 0 else "en" if i % 3 else "", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int")
    labels = {1: (1, 0), 2: (1, 1), 3: (0, 1), 4: (None, None), 11: (1, 1), 99: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, 0, 0)], "doc_id long, quality int, toxic int")
    got = filter_audit.interactions(filter_audit.mask_cells(docs, table), "ABCDE").collect()
    failures = plain_failures(rows)
    expected, totals = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [(failures[i], labels.get(i, (0, 0))) for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                failing = [x for x in own if letter in x[0]]
                lost = [sum(x[1][k] == 1 for x in gone) for k in (0, 1)]
                expected[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(x[0] == {letter} for x in own), *lost]
                totals[part, letter] = totals.get((part, letter), 0) + len(gone)
    assert len(got) == len(expected)
    for r in got:
        assert list(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == totals[r.part, r.filter_order[r.step - 1]]


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (7, "a", None), (7, "a", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, None, 1)], "doc_id long, quality int, toxic int")
    cells = {(r.failed, r.toxic): r.n for r in filter_audit.mask_cells(docs, labels).collect()}
    assert cells == {(1, False): 1, (17, False): 3}
    assert filter_audit.interactions(filter_audit.mask_cells(docs.limit(0), labels), "ABCDE").count() == 0
