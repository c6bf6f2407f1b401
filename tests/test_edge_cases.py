"""One small case per surprising rule of the report.

All tenants, customers, phone numbers, emails and events here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from builders import d, tables, ts
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings

S = Settings(agency_uid="agency", retainer_product_codes=("SEO",))
TENANT = dict(er_id="T1", xe_id="org-1", wj_id="112,45", aw_id=None, ga_id="ga-1", xero_contact_id="AG-1")


def _contact(cid, phone=None, email=None, uid="org-1"):
    return dict(uid=uid, ContactID=cid, EmailAddress=email, phone_number_mobile=phone)


def _invoice(iid, cid, date, status="PAID", amount="100", source="Invoices", uid="org-1", code=None):
    return dict(InvoiceID=iid, uid=uid, ContactID=cid, Date=d(date), Source=source, Status=status,
                TotalAmount=None if amount is None else Decimal(amount), ProductCode=code)


def _call(uid, caller, when, account="45", client=None):
    return dict(uid=uid, account=account, caller=caller, googleClientId=client, dateStartGMT=ts(when))


def _form(sid, caller, email, when, form="Contact", client=None):
    return dict(er_id="T1", submissionId=sid, caller=caller, email=email, formName=form,
                googleClientId=client, leadDate=ts(when))


def test_lead_on_invoice_day_matches_and_day_after_does_not(spark):
    # 2022-06-09 14:00 UTC is 2022-06-10 00:00 in Melbourne.
    t = tables(spark, tenants=[TENANT],
               acc_contacts=[_contact("C1", "61411222333"), _contact("C2", "61422333444")],
               acc_invoices=[_invoice("I1", "C1", "2022-06-10"), _invoice("I2", "C2", "2022-06-10")],
               tracked_calls=[_call("L1", "61411222333", "2022-06-09 14:00"),
                              _call("L2", "61422333444", "2022-06-10 14:00")])
    rows = Pipeline(t, S).match_calls_to_contacts.collect()
    assert [(r.contact_id, r.days_lead_to_sale) for r in rows] == [("C1", 0)]


def test_account_is_found_by_substring(spark):
    t = tables(spark, tenants=[TENANT], tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00", account="12")])
    assert Pipeline(t, S).call_leads.count() == 1
    assert Pipeline(t, S.with_mode(CORRECTED)).call_leads.count() == 0


def test_form_and_call_at_same_instant_form_wins(spark):
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", "61411222333")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01")],
               tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00")],
               web_forms=[_form("F1", "0411 222 333", "x@example.com", "2022-06-01 00:00")])
    (row,) = Pipeline(t, S).first_lead_per_contact.collect()
    assert row.attribution_method == "Form Fill"


def test_email_only_form_is_dropped_unless_corrected(spark):
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", None, "a@example.com")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01")],
               web_forms=[_form("F1", "", " A@Example.com ", "2022-06-01 00:00")])
    assert Pipeline(t, S).first_lead_per_contact.count() == 0
    assert Pipeline(t, S.with_mode(CORRECTED)).first_lead_per_contact.count() == 1


def test_null_status_invoice_converts_without_revenue(spark):
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", "61411222333")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01", status=None)],
               tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00")])
    (row,) = Pipeline(t, S).contact_revenue.collect()
    assert row.revenue is None
    (row,) = Pipeline(t, S.with_mode(CORRECTED)).contact_revenue.collect()
    assert row.revenue == Decimal("100.00")


def test_contact_id_shared_by_two_organisations_mixes_revenue(spark):
    other = dict(TENANT, er_id="T2", xe_id="org-2", wj_id=None)
    t = tables(spark, tenants=[TENANT, other],
               acc_contacts=[_contact("C1", "61411222333"), _contact("C1", "61499999999", uid="org-2")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01"), _invoice("I2", "C1", "2022-07-02", uid="org-2",
                                                                         amount="50")],
               tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00")])
    (row,) = Pipeline(t, S).contact_revenue.collect()
    assert row.revenue == Decimal("150.00")
    (row,) = Pipeline(t, S.with_mode(CORRECTED)).contact_revenue.collect()
    assert row.revenue == Decimal("100.00")


def test_facebook_mode_suppresses_bad_repeat(spark):
    tenant = dict(TENANT, fa_ppc_id="77")
    rows = [dict(ex_account_id="act_77", date_start=d("2022-06-01"), campaign_name="C", campaign_id=1,
                 clicks=c, spend=Decimal(s), feed="final") for c, s in ((3, "30"), (3, "30"), (30, "900"))]
    t = tables(spark, tenants=[tenant], fb_daily=rows)
    (row,) = Pipeline(t, S).facebook_daily_cost.collect()
    assert (row.sessions_clicks, row.cost) == (3, 40.0)


def test_linkedin_day_without_cost_row_keeps_clicks(spark):
    tenant = dict(TENANT, li_id="555")
    t = tables(spark, tenants=[tenant],
               li_campaigns=[dict(id=9, name="Camp", account="urn:li:sponsoredAccount:555")],
               li_daily=[dict(pivotValue="urn:li:sponsoredCampaign:9", start_year=2022, start_month=6, start_day=1,
                              clicks=4, costInLocalCurrency=None, feed="window")])
    (row,) = Pipeline(t, S).linkedin_daily_cost.collect()
    assert (row.sessions_clicks, row.cost, row.date) == (4, None, dt.date(2022, 6, 1))


def test_unpaid_social_last_touch_is_linkedin(spark):
    t = tables(spark, web_sessions=[dict(google_client_id="1.1", start_time=ts("2022-06-01 00:00"),
                                         source="instagram", medium="referral", channel="Social")])
    (row,) = Pipeline(t, S).last_touch.collect()
    assert row.last_touch == "LinkedIn"
    (row,) = Pipeline(t, S).session_channels.collect()
    assert row.session_channel == "Social"


def test_retainer_without_organic_day_is_lost(spark):
    t = tables(spark, tenants=[TENANT],
               acc_invoices=[_invoice("A1", "AG-1", "2022-06-01", uid="agency", amount="300", code="SEO")],
               ga_traffic=[dict(idProfile="ga-1", dateHourMinute="202206091000", source="(direct)", medium="(none)",
                                sessions=3)])
    p = Pipeline(t, S)
    assert p.monthly_retainer.count() == 1
    assert [r.cost for r in p.retainer_daily_allocation.collect()] == [None]


def test_latest_session_after_the_lead_sets_the_channel(spark):
    sessions = [
        dict(google_client_id="1.1", start_time=ts("2022-05-01 00:00"), source="google", medium="organic"),
        dict(google_client_id="1.1", start_time=ts("2022-07-01 00:00"), source="(direct)", medium="(none)",
             channel="Direct"),
    ]
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", "61411222333")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01")],
               tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00", client="1.1")],
               web_sessions=sessions)
    (row,) = Pipeline(t, S).attributed_conversions.collect()
    assert row.last_touch == "Direct"
    (row,) = Pipeline(t, S).attributed_conversions_asof.collect()
    assert row.last_touch == "SEO"


def test_unknown_client_id_has_no_channel_and_no_cost(spark):
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", "61411222333")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01")],
               tracked_calls=[_call("L1", "61411222333", "2022-06-01 00:00", client="9.9")])
    (row,) = Pipeline(t, S).channel_roi_report(dt.date(2022, 6, 1)).collect()
    assert (row.last_touch, row.cost, row.roi, row.revenue) == (None, None, None, Decimal("100.00"))


def test_may_lead_beats_june_lead_so_june_report_is_empty(spark):
    t = tables(spark, tenants=[TENANT], acc_contacts=[_contact("C1", "61411222333")],
               acc_invoices=[_invoice("I1", "C1", "2022-07-01")],
               tracked_calls=[_call("L1", "61411222333", "2022-05-10 00:00"),
                              _call("L2", "61411222333", "2022-06-10 00:00")])
    assert Pipeline(t, S).channel_roi_report(dt.date(2022, 6, 1)).count() == 0
    assert Pipeline(t, S).channel_roi_report(dt.date(2022, 5, 1)).count() == 1
