"""Channel removal effects, by hand and against a walk through every visitor's sessions."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import table, ts
from leadroi.functions.timeutil import to_local
from leadroi.operators import paths
from leadroi.operators.attribution import session_channels
from leadroi.plans import queries as q
from leadroi.settings import Settings
from leadroi.sources.tables import read_table

LEAD = "er_id string, client_id string, lead_ts timestamp_ntz"


def _chance(steps, removed=None):
    """Chance to reach "bought", by following all shares of the steps until nothing is left on the way."""
    at, bought = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-13:
        onward = defaultdict(float)
        for place, share in at.items():
            total = sum(steps[place].values())
            for target, n in steps[place].items():
                if target == "bought":
                    bought += share * n / total
                elif target not in ("lost", removed):
                    onward[target] += share * n / total
        at = onward
    return bought


def test_effects_equal_those_of_a_walk_through_all_sessions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sessions = defaultdict(list)
    for r in session_channels(read_table(spark, folder, "web_sessions").distinct().filter("start_time is not null")).withColumn(
        "start_time", to_local(F.col("start_time"), "Australia/Melbourne")
    ).collect():
        sessions[r.client_id].append((r.start_time, r.session_channel))
    won, revenue, leads = {}, defaultdict(list), {}
    for r in q.conversions(spark, folder).filter("client_id is not null").collect():
        key = r.er_id, r.client_id
        won[key] = min(won.get(key, r.lead_ts), r.lead_ts)
        revenue[key] += [float(r.revenue)] if r.revenue is not None else []
    for rows in (q.call_leads(spark, folder), q.form_leads(spark, folder)):
        for r in rows.filter("client_id is not null").collect():
            leads[r.er_id, r.client_id] = max(leads.get((r.er_id, r.client_id), r.lead_ts), r.lead_ts)
    steps, paid = defaultdict(lambda: defaultdict(Counter)), defaultdict(list)
    for key, latest in leads.items():
        path = [c for t, c in sorted(sessions[key[1]]) if t <= won.get(key, latest)]
        if path:
            paid[key[0]] += revenue[key]
            for a, b in zip(["start", *path], [*path, "bought" if key in won else "lost"]):
                steps[key[0]][a][b] += 1
    want = {}
    for er_id, chain in steps.items():
        if whole := _chance(chain):
            effects = {c: 1 - _chance(chain, c) / whole for c in chain if c != "start"}
            for c, x in effects.items():
                share = x / sum(effects.values())
                want[er_id, c] = x, share, share * sum(paid[er_id]) if paid[er_id] else None
    got = {(r.er_id, r.channel): (r.removal_effect, r.share, r.revenue) for r in q.channel_removal_effect(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, abs=1e-6) for v in values), key


def test_repeated_sessions_change_nothing_and_tenants_without_buyers_have_no_rows(spark):
    """Made-up visitors: a buys after email and search, b leaves after search; tenant T2 has no buyer.

    Half of the visitors start with email, and half of the steps from search lead to a sale, so the chance is
    1/2.  Without email it is 1/4, which takes half of it away; without search nobody buys.
    """
    leads = spark.createDataFrame([("T1", "a", ts("2022-06-10")), ("T1", "b", ts("2022-06-10")), ("T2", "b", ts("2022-06-10")), ("T1", None, ts("2022-06-10"))], LEAD)
    won = spark.createDataFrame([("T1", "a", ts("2022-06-10"), Decimal(90))], f"{LEAD}, revenue decimal(38,2)")
    visit = lambda client, at, medium: dict(google_client_id=client, start_time=at and ts(at), source="google" if medium == "cpc" else "news", medium=medium, channel="Paid Search" if medium == "cpc" else None)
    rows = [visit("a", "2022-06-01", "email"), visit("a", "2022-06-02", "cpc"), visit("b", "2022-06-01", "cpc"), visit("b", None, "email"), visit("a", "2022-07-01", "referral")]
    find = lambda rows: sorted(tuple(r) for r in paths.channel_removal_effect(leads, leads.limit(0), won, table(spark, "web_sessions", rows), Settings()).collect())
    found = find(rows)
    assert found == [("T1", "Email", 0.5, pytest.approx(1 / 3), pytest.approx(30)), ("T1", "Google Ads", 1.0, pytest.approx(2 / 3), pytest.approx(60))]
    assert find(rows * 3) == found and find([]) == []
