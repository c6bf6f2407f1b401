"""Identity components against union-find; approximate sketches against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from builders import tables
from leadroi.operators import audits, graph, report
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings
from leadroi.sources.tables import read_tables


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    p = Pipeline(t, Settings(mode=CORRECTED))
    rows = graph.identity_rows(t.acc_contacts, p.org_bridge, t.sheet_sales, t.tracked_calls, p.call_bridge, t.web_forms)
    found = graph.connected_components(rows).collect()
    got = {(r.er_id, r.node): r.component for r in found}
    assert len(got) == len(found)
    rows = rows.collect()
    node_list = list({(r.er_id, r.node) for r in rows})
    edge_list = [((r.er_id, r.node), (r.er_id, k.kind, k.value)) for r in rows for k in r["keys"] if k.value is not None]
    want = {k: v[1] for k, v in _union_find(node_list, edge_list).items()}
    assert got == want
    assert len(set(got.values())) < len(got)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    # A thousand people, each linked to the next one only, in shuffled order.
    order = [(i * 389) % 1000 for i in range(1000)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    sizes = []
    real = graph.stored
    monkeypatch.setattr(graph, "LAST_LINKS", 0)
    monkeypatch.setattr(graph, "stored", lambda df: sizes.append(real(df)) or sizes[-1])
    got = {r.node: r.root for r in graph.linked_groups(links).collect()}
    assert len(got) == 1000 and len(set(got.values())) == 1
    links_left = [df.count() for df in sizes if df.columns == ["a", "b"]]
    assert len(links_left) <= 20 and links_left == sorted(links_left, reverse=True)


@pytest.mark.parametrize("last_links", [0, 10, 1000])
def test_links_of_every_shape(spark, monkeypatch, last_links):
    monkeypatch.setattr(graph, "LAST_LINKS", last_links)
    links = [(1, 2), (2, 1), (5, 5), (7, 9), (9, 8), (20, 3), (3, 2), (8, 7)] + [(100, i) for i in range(101, 160)] + [(99, 159)]
    got = {r.node: r.root for r in graph.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for node, root in got.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 20], [7, 8, 9], [99, *range(100, 160)]]
    assert graph.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_switchboard_links_without_pairs(spark):
    # Made-up customers sharing one switchboard number, plus one customer alone.
    contacts = [dict(uid="org-1", ContactID=f"C{i}", phone_number_default="03 9000 0000") for i in range(5)]
    contacts.append(dict(uid="org-1", ContactID="Z", phone_number_default="0411 111 111"))
    t = tables(spark, tenants=[dict(er_id="T1", xe_id="org-1")], acc_contacts=contacts)
    p = Pipeline(t, Settings(mode=CORRECTED))
    rows = graph.identity_rows(t.acc_contacts, p.org_bridge, t.sheet_sales, t.tracked_calls, p.call_bridge, t.web_forms)
    comp = {r.node: r.component for r in graph.connected_components(rows).collect()}
    assert {comp[f"contact:C{i}"] for i in range(5)} == {"contact:C0"}
    assert comp["contact:Z"] == "contact:Z"


def test_lag_quantiles_are_close_in_rank(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.01"), Settings())
    pop = p.lead_lag_population
    exact = {}
    for r in pop.collect():
        exact.setdefault((r.er_id, r.attribution_method), []).append(r.days_lead_to_sale)
    for r in report.lead_lag_quantiles_approx(pop).collect():
        values = sorted(exact[(r.er_id, r.attribution_method)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_visitors_within_five_percent(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.01"), Settings())
    approx = {(r.month, r.session_channel): (r.visitors, r.sessions)
              for r in audits.distinct_visitors_approx(p.session_channels).collect()}
    rows = p.session_channels.filter(F.col("start_time").isNotNull())
    exact = rows.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "session_channel").agg(
        F.count_distinct("client_id").alias("v"), F.count(F.lit(1)).alias("s"))
    for r in exact.collect():
        v, s = approx[(r.month, r.session_channel)]
        assert s == r.s
        assert abs(v - r.v) <= 0.05 * r.v
