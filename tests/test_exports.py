"""Tenant exports hold every row of the tenant and no other; ad platforms get each conversion once."""

from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from builders import d, table, ts
from leadroi.functions.timeutil import to_local
from leadroi.operators import touches
from leadroi.plans import exports
from leadroi.plans import queries as q
from leadroi.settings import Settings
from leadroi.sources.schemas import MORE_SCHEMAS, SCHEMAS
from leadroi.sources.tables import read_table


def _write(spark, folder, **rows):
    for name in SCHEMAS | MORE_SCHEMAS:
        table(spark, name, rows.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_each_tenant_gets_its_own_rows(spark, scratch):
    """Made-up tenants: T1 and 007 share an organisation; ids that only contain another don't count."""
    raw, out = f"{scratch}/raw", f"{scratch}/out"
    _write(
        spark, raw,
        tenants=[dict(er_id="T1", xe_id="org-1, org-2", wj_id="5", li_id="12", fa_ppc_id="9", ga_id=""), dict(er_id="007", my_id="org-2", wj_id="55,,", aw_id="3")],
        acc_contacts=[dict(uid="org-1", ContactID="a"), dict(uid="org-2", ContactID="b"), dict(uid="org-2", ContactID="b"), dict(uid="org", ContactID="c")],
        tracked_calls=[dict(uid="1", account="5"), dict(uid="2", account="55"), dict(uid="3", account=None), dict(uid="4", account="")],
        web_forms=[dict(er_id="007", submissionId="1"), dict(er_id=None, submissionId="2"), dict(er_id="gone", submissionId="3")],
        ga_traffic=[dict(idProfile="", sessions=1)],
        fb_daily=[dict(ex_account_id="act_9", campaign_id=1, date_start=d("2022-06-01"))],
        li_campaigns=[dict(id=77, account="urn:account:12")],
        li_daily=[dict(pivotValue="urn:campaign:77"), dict(pivotValue="urn:campaign:78"), dict(pivotValue="none")],
    )
    counts = lambda: {(r.er_id, r.table_name): r.n_rows for r in exports.export_tenants(spark, raw, out).collect()}
    want = {
        ("T1", "acc_contacts"): 3, ("007", "acc_contacts"): 2, (None, "acc_contacts"): 1, ("T1", "tracked_calls"): 1, ("007", "tracked_calls"): 1,
        (None, "tracked_calls"): 2, ("007", "web_forms"): 1, (None, "web_forms"): 2, (None, "ga_traffic"): 1, ("T1", "fb_daily"): 1,
        ("T1", "li_campaigns"): 1, ("T1", "li_daily"): 1, (None, "li_daily"): 2,
    }
    assert exports.tenant_rows(spark, out, "T1", "web_forms").count() == 0
    assert counts() == want
    rows = exports.tenant_rows(spark, out, "007", "web_forms")
    assert rows.schema == SCHEMAS["web_forms"] and [(r.er_id, r.submissionId) for r in rows.collect()] == [("007", "1")]
    assert sorted(r.uid for r in exports.tenant_rows(spark, out, None, "tracked_calls").collect()) == ["3", "4"]
    _write(spark, raw, tenants=[dict(er_id="T1", wj_id="5")], tracked_calls=[dict(uid="9", account="5")])
    assert counts() == {("T1", "tracked_calls"): 1}
    assert exports.tenant_rows(spark, out, "007", "web_forms").count() == 0
    assert [r.uid for r in exports.tenant_rows(spark, out, "T1", "tracked_calls").collect()] == ["9"]


def test_conversions_go_to_the_last_click_before_the_lead(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    site = {r.er_id: r.ga_id for r in read_table(spark, folder, "tenants").collect()}
    clicks = defaultdict(set)
    for r in read_table(spark, folder, "ad_clicks").withColumn("click_time", to_local(F.col("click_time"), "Australia/Melbourne")).collect():
        clicks[r.idProfile, r.google_client_id].add((r.click_time, -r.click_id, r.campaign_id))
    ids = lambda name, column: {str(r[0]) for r in read_table(spark, folder, name).select(column).distinct().collect()}
    platforms = {"Google Ads": ids("gads_daily", "campaignId"), "Facebook Ads": ids("fb_daily", "campaign_id"), "LinkedIn": ids("li_campaigns", "id")}
    twice = {(r.er_id, r.sale_id) for r in q.double_counted_sales(spark, folder).collect()}
    rows = [(r, "customer", r.contact_id) for r in q.contact_revenue_corrected(spark, folder).collect()]
    rows += [(r, "sale", r.sale_id) for r in q.first_lead_per_sale(spark, folder).collect() if (r.er_id, r.sale_id) not in twice]
    want = {}
    for r, source, name in rows:
        client = r.client_id and r.client_id.replace("GA1.2.", "").replace("GA1.1.", "")
        before = [c for c in clicks[site[r.er_id], client] if client is not None and c[0] <= r.lead_ts]
        if before:
            _, click, campaign = max(before)
            want[r.er_id, source, name] = next((p for p, known in platforms.items() if campaign in known), None), -click, r.lead_ts, r.revenue
    found = q.ad_conversion_export(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)
    assert len(Counter(r.platform for r in found)) > 1


def test_the_latest_click_counts_also_from_earlier_hours(spark):
    """Made-up clicks of one visitor, all delivered twice; times are UTC, leads are in Melbourne."""
    click = lambda i, at, campaign: dict(click_id=i, idProfile="p", google_client_id="v", click_time=ts(at), campaign_id=campaign)
    clicks = table(spark, "ad_clicks", [click(5, "2022-06-01 00:10", "x"), click(4, "2022-06-01 00:10", "y"), click(6, "2022-06-01 03:30", "z")] * 2)
    leads = [("T1", "v", ts(f"2022-06-01 {at}")) for at in ("10:09", "10:10", "13:29", "13:30", "23:00")] + [("T1", None, ts("2022-06-02"))]
    leads = spark.createDataFrame(leads, "er_id string, visitor string, lead_ts timestamp_ntz")
    found = touches.last_clicks_before(leads, table(spark, "tenants", [dict(er_id="T1", ga_id="p")]), clicks, Settings()).collect()
    assert sorted((r.lead_ts.strftime("%H:%M"), r.click_id, r.campaign_id) for r in found) == [("10:10", 4, "y"), ("13:29", 4, "y"), ("13:30", 6, "z"), ("23:00", 6, "z")]


def test_later_runs_send_only_what_is_new_or_changed(spark, scratch):
    columns = "er_id string, source string, conversion_id string, platform string, click_id bigint, lead_ts timestamp_ntz, revenue decimal(38,2)"

    def send(*rows):
        made = [("T1", "sale", name, platform, 1, ts("2022-06-01"), revenue and Decimal(revenue)) for name, platform, revenue in rows]
        return sorted((r.conversion_id, r.platform) for r in exports.send_conversions(spark.createDataFrame(made, columns), scratch).collect())

    first = [("1", "LinkedIn", "5"), ("2", "Google Ads", None), ("3", None, "7")]
    assert send(*first) == [("1", "LinkedIn"), ("2", "Google Ads"), ("3", None)]
    assert send(*first) == []
    assert send(("1", "LinkedIn", "6"), ("2", "Google Ads", None), ("3", "Facebook Ads", "7"), ("4", "LinkedIn", "1")) == [("1", "LinkedIn"), ("3", "Facebook Ads"), ("4", "LinkedIn")]
    assert send(("1", "LinkedIn", "6"), ("2", "Google Ads", "0"), ("3", "Facebook Ads", "7")) == [("2", "Google Ads")]
    # A run that failed halfway is sent again.
    spark.createDataFrame([("T1", "sale", "9", 1, ts("2022-06-01"), Decimal(1))], exports.SENT).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/run=00000005/platform=LinkedIn")
    assert send(("9", "LinkedIn", "1")) == [("9", "LinkedIn")]
