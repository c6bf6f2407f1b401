"""A hand-worked case of the whole report, in both modes.

Call L1 falls on 1 June in Melbourne and beats form F1 for customer C1, whose revenue
is 1000 - 100.  Google cost is 150000000 micros / 750000.  C2 matches form F2 by
email; its two customer rows double its 500 in original mode.  The 300 retainer is
spread over the two organic days of June.

All rows are made up for the test.
"""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest

from builders import d, tables, ts
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings

SETTINGS = Settings(month=dt.date(2022, 6, 1), agency_uid="agency", retainer_product_codes=("SEO",))


@pytest.fixture()
def golden(spark):
    return tables(
        spark,
        tenants=[dict(er_id="T1", xe_id="org-1", wj_id="wj-1", aw_id="1001", ga_id="ga-1", xero_contact_id="AG-1")],
        acc_contacts=[
            dict(uid="org-1", ContactID="C1", EmailAddress="a@example.com", phone_number_mobile="0411222333"),
            dict(uid="org-1", ContactID="C2", EmailAddress="b@example.com", phone_number_default="0391112222"),
            dict(uid="org-1", ContactID="C2", EmailAddress="b@example.com", phone_number_default="0391113333"),
        ],
        acc_invoices=[
            dict(InvoiceID="I1", uid="org-1", ContactID="C1", Date=d("2022-06-20"), Source="Invoices",
                 Status="PAID", TotalAmount=Decimal("1000")),
            dict(InvoiceID="I2", uid="org-1", ContactID="C1", Date=d("2022-08-01"), Source="Credit Notes",
                 Status="PAID", TotalAmount=Decimal("-100")),
            dict(InvoiceID="I3", uid="org-1", ContactID="C2", Date=d("2022-06-25"), Source="Invoices",
                 Status="AUTHORISED", TotalAmount=Decimal("500")),
            dict(InvoiceID="I4", uid="agency", ContactID="AG-1", Date=d("2022-06-01"), Source="Invoices",
                 Status="PAID", TotalAmount=Decimal("300"), ProductCode="SEO"),
        ],
        tracked_calls=[dict(uid="L1", account="wj-1", caller="61411222333", googleClientId="1.1",
                            dateStartGMT=ts("2022-05-31 14:30"))],
        web_forms=[
            dict(er_id="T1", submissionId="F1", caller="0411 222 333", email="a@example.com", formName="Contact",
                 googleClientId="GA1.2.1.1", leadDate=ts("2022-06-05 00:00")),
            dict(er_id="T1", submissionId="F2", caller="0400 000 000", email="b@example.com", formName="Podium",
                 googleClientId="GA1.2.2.2", leadDate=ts("2022-06-10 00:00")),
        ],
        web_sessions=[
            dict(google_client_id="1.1", start_time=ts("2022-05-31 14:00"), source="google", medium="cpc",
                 channel="Paid Search"),
            dict(google_client_id="2.2", start_time=ts("2022-06-09 10:00"), source="google", medium="organic",
                 channel="Organic Search"),
        ],
        gads_daily=[dict(customerId="1001", segmentsDate=d("2022-06-03"), campaignAdvertisingChannelType="SEARCH",
                         campaignName="Brand", campaignId=1, metricsClicks=10, metricsCostMicros=150000000,
                         feed="final")],
        ga_traffic=[
            dict(idProfile="ga-1", dateHourMinute="202206091000", source="google", medium="organic", sessions=5),
            dict(idProfile="ga-1", dateHourMinute="202206101000", source="google", medium="organic", sessions=7),
        ],
    )


def _rows(df):
    out = []
    for r in df.orderBy("attribution_method").collect():
        out.append((r.er_id, r.last_touch, r.attribution_method, r.revenue, r.n_rows, r.cost,
                    None if r.roi is None else round(r.roi, 6), r.distinct_businesses, r.distinct_customers))
    return out


def test_original_mode(golden):
    got = _rows(Pipeline(golden, SETTINGS).channel_roi_report())
    assert got == [
        ("T1", "Google Ads", "Phone", Decimal("900.00"), 1, 200.0, 4.5, 1, 1),
        ("T1", "SEO", "Podium", Decimal("1000.00"), 1, 300.0, 3.333333, 1, 1),
    ]


def test_corrected_mode(golden):
    got = _rows(Pipeline(golden, SETTINGS.with_mode(CORRECTED)).channel_roi_report())
    assert got == [
        ("T1", "Google Ads", "Phone", Decimal("900.00"), 1, 200.0, 4.5, 1, 1),
        ("T1", "SEO", "Podium", Decimal("500.00"), 1, 300.0, 1.666667, 1, 1),
    ]


def test_retainer_adds_up(golden):
    p = Pipeline(golden, SETTINGS)
    seo = p.retainer_daily_allocation.filter("internal_channel = 'SEO'").collect()
    assert sorted(r.cost for r in seo) == [150.0, 150.0]
