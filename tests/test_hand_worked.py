"""Hand-worked cases: each channel rule, the path of an uploaded sale, and the fallback to analytics.

All rows are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, tables, ts
from leadroi.functions import channels
from leadroi.operators import spend
from leadroi.plans.pipeline import Pipeline

# source, medium, channel, ad network, and the label that the row has by traffic, session and last-touch rules.
ROWS = [
    ("google", "organic", "Organic Search", None, "SEO", "SEO", "SEO"),
    ("m.Facebook.com", "CPC", "Paid Social", None, "Facebook Ads", "Facebook Ads", "Facebook Ads"),
    ("Social", "ppc", "Paid Social", None, "Facebook Ads", "Facebook Ads", "Facebook Ads"),
    ("linkedin.com", "ppc", "Paid Social", None, "LinkedIn", "LinkedIn", "LinkedIn"),
    ("l.instagram.com", "referral", "Social", None, "Social", "Social", "LinkedIn"),
    ("lnkd.in", "referral", "Social", None, "Social", "Social", "LinkedIn"),
    ("newsletter", "Social", "Social", None, "Social", "Social", "LinkedIn"),
    ("Google", "cpc", "Paid Search", "Google Search", "Google Ads", "Google Ads", "Google Ads"),
    ("google", "cpc", "Paid Search", None, "Other", "Google Ads", "Google Ads"),
    ("google", "cpc", "Display", "Content", "Display", "Display", "Other"),
    ("(direct)", "(none)", "Direct", None, "Direct", "Direct", "Direct"),
    ("news.example", "banner", "Display", None, "Display", "Display", "Other"),
    ("crm", "email", "Email", None, "Email", "Email", "Other"),
    ("crm", "Email", "Email", None, "Other", "Other", "Other"),
    (None, None, None, None, "Other", "Other", "Other"),
]


@pytest.mark.parametrize("rules, place", [(channels.TRAFFIC, 4), (channels.SESSION, 5), (channels.LAST_TOUCH, 6)])
def test_every_channel_rule_decides_a_row(spark, rules, place):
    fields = channels.Fields(F.col("source"), F.col("medium"), channel=F.col("channel"), network=F.col("network"))
    without = [channels.classify([r for r in rules if r is not gone], fields).alias(f"without{i}") for i, gone in enumerate(rules)]
    rows = spark.createDataFrame([(*row[:4], row[place]) for row in ROWS], "source string, medium string, channel string, network string, expected string")
    got = rows.select("expected", channels.classify(rules, fields).alias("label"), *without).collect()
    assert [r.label for r in got] == [r.expected for r in got]
    for i, (label, test) in enumerate(rules):
        # Last touches from LinkedIn have one label, paid or not.
        decides = rules is not channels.LAST_TOUCH or test is not channels.paid_linkedin
        assert any(r[f"without{i}"] != r.label for r in got) == decides, label


def test_the_path_of_an_uploaded_sale(spark):
    """Of two calls and three forms that share a key with the sale, the first form wins."""
    call = lambda uid, day: dict(uid=uid, account="45", caller="61411222333", googleClientId="9.9", dateStartGMT=ts(f"2022-07-{day} 02:00"))
    form = lambda uid, day, caller, email, name="Contact": dict(
        er_id="T1", submissionId=uid, caller=caller, email=email, formName=name, googleClientId="GA1.2.1.1", leadDate=ts(f"2022-07-{day} 02:00"))
    p = Pipeline(tables(
        spark, tenants=[dict(er_id="T1", wj_id="45")],
        sheet_sales=[dict(uid="S1", er_id="T1", client_name="Ann", sale_date=d("2022-07-10"), revenue=Decimal(300),
                          mobile_number="0411 222 333", email="Buyer@example.com", secondary_email="")],
        tracked_calls=[call("L1", "05"), call("L2", "03"), call("L3", "11")],
        web_forms=[form("F2", "04", "0400 000 001", "Buyer@example.com"), form("F1", "01", "0400 000 001", " Buyer@example.com "),
                   form("F3", "02", "0411222333", "other@example.com", "Podium"), form("F4", "01", "0400 000 001", "buyer@example.com")],
    ))
    assert [r.email for r in p.sale_email_keys.collect()] == ["Buyer@example.com"]
    days = lambda df: sorted((r.attribution_method, r.client_id, r.days_lead_to_sale) for r in df.collect())
    assert sorted(r.lead_ts for r in p.form_leads_collapsed.collect()) == [ts("2022-07-01 12:00"), ts("2022-07-01 12:00"), ts("2022-07-02 12:00")]
    assert days(p.match_calls_to_sales) == [("Phone", "9.9", 7)]
    assert days(p.match_form_emails_to_sales) == [("Form Fill", "1.1", 9)]
    assert days(p.match_form_phones_to_sales) == [("Podium", "1.1", 8)]
    assert days(p.sale_candidates) == [("Form Fill", "1.1", 9), ("Phone", "9.9", 7), ("Podium", "1.1", 8)]
    (first,) = p.first_lead_per_sale.collect()
    assert (first.sale_id, first.attribution_method, first.lead_ts, first.revenue) == ("S1", "Form Fill", ts("2022-07-01 12:00"), 300)


def test_analytics_rows_give_way_to_the_feeds_a_tenant_has(spark):
    names = ["Google Ads", "Display", "Facebook Ads", "LinkedIn", "SEO"]
    rows = [(t, d("2022-06-01"), c, c, c, 1, None) for t in ("T1", "T2", "T3", "T4") for c in names] * 2
    allocation = spark.createDataFrame(rows, "er_id string, date date, internal_channel string, campaign string, campaign_id string, sessions_clicks long, cost double")
    t = tables(spark, tenants=[dict(er_id="T1", aw_id="1"), dict(er_id="T2", fa_ppc_id="2"), dict(er_id="T3", li_id="3"), dict(er_id="T4")])
    kept = sorted((r.er_id, r.internal_channel) for r in spend.analytics_fallback(allocation, t.tenants).collect())
    gone = {("T1", "Google Ads"), ("T1", "Display"), ("T2", "Facebook Ads"), ("T3", "LinkedIn")}
    assert kept == sorted({(t, c) for t in ("T1", "T2", "T3", "T4") for c in names} - gone)
