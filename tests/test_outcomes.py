"""Touches and lead outcomes on whole sample tables, against plain versions that look at every pair."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, tables, ts
from leadroi.functions.timeutil import to_local
from leadroi.operators.attribution import session_channels
from leadroi.operators import outcomes
from leadroi.plans import queries as q
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings
from leadroi.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def larger(data_dir):
    """Enough rows for campaigns with both cost and conversions."""
    return f"{data_dir}/sf0.01"


def _close(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [v if v is None else pytest.approx(float(v), abs=1e-6) for v in values] == [v if v is None else float(v) for v in got[key]], key


def _roi(revenue, cost):
    return float(revenue) / cost if revenue is not None and cost else None


def test_revenue_is_shared_among_all_sessions_before_the_lead(spark, folder):
    raw = read_table(spark, folder, "web_sessions").distinct().filter("start_time is not null")
    by_visitor = defaultdict(list)
    for r in session_channels(raw).withColumn("start_time", to_local(F.col("start_time"), "Australia/Melbourne")).collect():
        by_visitor[r.client_id].append((r.start_time, r.session_channel))
    want = defaultdict(lambda: [0, None])
    for c in q.conversions(spark, folder).collect():
        seen = [channel for start, channel in by_visitor.get(c.client_id, []) if start <= c.lead_ts]
        for channel in seen or [None]:
            row, share = want[c.er_id, c.month, channel], 1 / max(1, len(seen))
            row[0] += share
            row[1] = row[1] if c.revenue is None else (row[1] or 0) + float(c.revenue) * share
    cost = {(r.er_id, r.month, r.internal_channel): r.cost for r in q.monthly_channel_cost(spark, folder).collect()}
    got = {(r.er_id, r.month, r.channel): (r.n_conversions, r.revenue, r.cost, r.roi) for r in q.multi_touch_revenue(spark, folder).collect()}
    _close(got, {k: (*v, cost.get(k), _roi(v[1], cost.get(k))) for k, v in want.items()})
    assert len({k[2] for k in got}) > 4


def test_campaigns_get_the_conversions_of_their_last_clicks(spark, larger):
    folder = larger
    site = {r.er_id: r.ga_id for r in read_table(spark, folder, "tenants").collect()}
    last = {}
    for r in read_table(spark, folder, "ad_clicks").collect():
        rank = (r.click_time, r.campaign_id is not None, [-ord(x) for x in r.campaign_id or ""])
        if (key := (r.idProfile, r.google_client_id)) not in last or rank > last[key][0]:
            last[key] = rank, r.campaign_id
    want = defaultdict(lambda: [0, None])
    for c in q.conversions(spark, folder).collect():
        campaign = last.get((site[c.er_id], c.client_id), (0, None))[1] if c.client_id is not None else None
        row = want[c.er_id, c.month, campaign]
        row[0] += 1
        row[1] = row[1] if c.revenue is None else (row[1] or 0) + c.revenue
    cost = defaultdict(float)
    for query in (q.google_daily_cost, q.facebook_daily_cost, q.linkedin_daily_cost):
        for r in query(spark, folder).filter("cost is not null and date is not null").collect():
            cost[r.er_id, r.date.replace(day=1), str(r.campaign_id)] += float(r.cost)
    got = {(r.er_id, r.month, r.campaign_id): (r.n_conversions, r.revenue, r.cost, r.roi) for r in q.campaign_roi_report(spark, folder).collect()}
    _close(got, {k: (*v, cost.get(k), _roi(v[1], cost.get(k))) for k, v in want.items()})
    assert any(v[2] for v in got.values())


def test_response_time_is_that_of_the_nearest_candidate(spark, folder):
    touch = {r.client_id: r.last_touch for r in q.last_touch(spark, folder).collect()}
    days, client = {}, {}
    for r in q.contact_candidates(spark, folder).collect():
        lead = r.er_id, r.lead_id, r.attribution_method
        days[lead], client[lead] = min(days.get(lead, 10**6), r.days_lead_to_sale), r.client_id
    want = defaultdict(int)
    for lead, n in days.items():
        want[lead[0], touch.get(client[lead]), n] += 1
    got = {(r.er_id, r.last_touch, r.days_lead_to_invoice): r.n_leads for r in q.lead_response_time(spark, folder).collect()}
    assert got == want and min(k[2] for k in got) == 0


def test_rows_without_a_visitor_keep_no_label(spark, folder):
    touch = {r.client_id: r.last_touch for r in q.last_touch(spark, folder).collect()}
    rows = q.attributed_conversions(spark, folder).collect()
    assert len(rows) == q.conversions(spark, folder).count() and any(r.client_id is None for r in rows)
    assert all(r.last_touch == touch.get(r.client_id) for r in rows)
    by_channel, leads = defaultdict(int), defaultdict(int)
    for r in q.lead_funnel_by_channel(spark, folder).collect():
        by_channel[r.er_id, r.month, r.attribution_method] += r.n_leads
    for r in q.lead_match_rate(spark, folder).collect():
        leads[r.er_id, r.month, r.attribution_method] += r.n_leads
    assert by_channel == leads


def test_cohorts_add_up_to_the_revenue_of_their_leads(spark, folder):
    want, size = defaultdict(Decimal), defaultdict(int)
    for r in q.contact_revenue_corrected(spark, folder).union(
        q.first_lead_per_sale(spark, folder).select("er_id", "sale_id", F.lit(""), "lead_ts", "client_id", "days_lead_to_sale", "attribution_method", "revenue")
    ).collect():
        cohort = r.er_id, r.lead_ts.date().replace(day=1)
        want[cohort] += r.revenue or 0
        size[cohort] += 1
    rows = sorted(q.lead_cohort_revenue(spark, folder).collect())
    total = defaultdict(Decimal)
    for r in rows:
        cohort = r.er_id, r.lead_month
        total[cohort] += r.revenue
        assert r.cumulative_revenue == total[cohort] and r.n_conversions == size[cohort] >= r.n_paying > 0
    assert total == {k: v for k, v in want.items() if k in total} and not any(v for k, v in want.items() if k not in total)


def test_double_counted_sales_equal_a_comparison_of_all_keys(spark, folder):
    sales = {(r.er_id, r.sale_id): r for r in q.first_lead_per_sale(spark, folder).collect()}
    reported = {(r.er_id, r.contact_id) for r in q.first_lead_per_contact(spark, folder).collect()}
    tenants = defaultdict(list)
    for r in q.tenant_bridge(spark, folder).filter("id_kind = 'organisation'").collect():
        tenants[r.external_id].append(r.er_id)
    mail = lambda x: (x or "").strip().lower()
    holders = defaultdict(set)
    for r in q.contact_phone_keys_corrected(spark, folder).collect():
        for er_id in tenants[r.uid]:
            holders[er_id, r.phone].add(r.contact_id)
    for r in read_table(spark, folder, "acc_contacts").collect():
        for er_id in tenants[r.uid] if mail(r.EmailAddress) else ():
            holders[er_id, mail(r.EmailAddress)].add(r.ContactID)
    found = defaultdict(set)
    keys = [(r.er_id, r.sale_id, r.phone) for r in q.sale_phone_keys_corrected(spark, folder).collect()]
    for r in read_table(spark, folder, "sheet_sales").collect():
        keys += [(r.er_id, r.uid, mail(x)) for x in (r.email, r.secondary_email) if mail(x)]
    for er_id, sale, key in keys:
        if (er_id, sale) in sales:
            found[er_id, sale] |= {c for c in holders[er_id, key] if (er_id, c) in reported}
    want = {k: (sales[k].lead_ts.date().replace(day=1), sales[k].revenue, len(v)) for k, v in found.items() if v}
    got = {(r.er_id, r.sale_id): (r.month, r.revenue, r.n_customers) for r in q.double_counted_sales(spark, folder).collect()}
    assert got == want and got


def test_customers_are_counted_once_over_several_shared_keys(spark):
    """Made-up customers C0 to C2 on one switchboard number; C2 and C3 have an email of the first sale."""
    people = [dict(uid="org-1", ContactID=f"C{i}", phone_number_default="03 9111 2222") for i in range(3)]
    people += [dict(uid="org-1", ContactID="C2", EmailAddress="Two@example.com"), dict(uid="org-1", ContactID="C3", EmailAddress=" three@example.com")]
    sales = [
        dict(er_id="T1", uid="1", land_line="0391112222", email="two@example.com", secondary_email="THREE@example.com"),
        dict(er_id="T1", uid="2", land_line="0391112222", email=""),
        dict(er_id="T1", uid="3", email="nobody@example.com"),
        dict(er_id="T2", uid="1", land_line="0391112222"),
    ]
    t = tables(spark, acc_contacts=people, sheet_sales=sales)
    first_sales = spark.createDataFrame([(r["er_id"], r["uid"], ts("2022-06-10"), Decimal(5)) for r in sales], "er_id string, sale_id string, lead_ts timestamp_ntz, revenue decimal(18,2)")
    customers = spark.createDataFrame([("T1", f"C{i}") for i in range(4)], "er_id string, contact_id string")
    bridge = spark.createDataFrame([("T1", "org-1")], "er_id string, external_id string")
    found = outcomes.double_counted_sales(first_sales, customers, t.sheet_sales, t.acc_contacts, bridge, Settings(mode=CORRECTED))
    assert sorted(tuple(r) for r in found.select("er_id", "sale_id", "n_customers").collect()) == [("T1", "1", 4), ("T1", "2", 3)]


def test_one_customer_in_two_organisations_is_two_call_pairs(spark):
    """Made-up customer with a first invoice in each of two organisations."""
    t = tables(
        spark,
        tenants=[dict(er_id="T1", xe_id="org-1,org-2", wj_id="wj-1")],
        acc_contacts=[dict(uid=f"org-{i}", ContactID="C1", phone_number_mobile="0411222333") for i in (1, 2)],
        acc_invoices=[dict(InvoiceID=f"I{i}", uid=f"org-{i}", ContactID="C1", Date=d(f"2022-0{5 + i}-20"), Source="Invoices", Status="PAID") for i in (1, 2)],
        tracked_calls=[dict(uid="L1", account="wj-1", caller="61411222333", dateStartGMT=ts("2022-06-10 02:00"))] * 2,
    )
    assert sorted(r.days_lead_to_sale for r in Pipeline(t).match_calls_to_contacts.collect()) == [10, 40]
