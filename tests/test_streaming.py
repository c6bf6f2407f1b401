"""Streaming tables equal the batch results, across restarts, late rows and duplicates.

All tenants, customers, phone numbers, emails and events here are made up for the test.
"""

import os
from collections import Counter
from decimal import Decimal

import pytest

from builders import d, tables, ts, write_tables
from leadroi.plans import queries as q
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import Settings
from leadroi.sources.storage import subfolders
from leadroi.streaming import jobs, upsert
from leadroi.streaming.jobs import StreamPaths

TENANT = dict(er_id="T1", xe_id="org-1", wj_id="45", ga_id="ga-1")


def _call(uid, caller, when, client=None):
    return dict(uid=uid, account="45", caller=caller, googleClientId=client, dateStartGMT=ts(when))


def _drop(spark, folder, name, rows, part):
    df = tables(spark, **{name: rows})
    getattr(df, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{part}")
    src = [f for f in os.listdir(f"{folder}/_{part}") if f.endswith(".parquet")][0]
    os.link(f"{folder}/_{part}/{src}", f"{folder}/{name}-{part}.parquet")


def _key_rows(df):
    return sorted(tuple(r) for r in df.select("er_id", "caller", "client_id", "lead_ts").collect())


def test_call_leads_survive_restart_and_late_rows(spark, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)
    write_tables(spark, f"{scratch}/dims", tables(spark, tenants=[TENANT]))
    paths = StreamPaths(f"{scratch}/state")
    first = [_call("A", "611", "2022-06-10 00:00"), _call("B", "622", "2022-06-11 00:00"),
             _call("B", "622", "2022-06-11 00:00")]
    _drop(spark, source, "tracked_calls", first, 1)
    jobs.call_leads_stream(spark, source, f"{scratch}/dims", paths)
    # A late, earlier call for 611 and a new caller arrive after a stop; the restart resumes.
    late = [_call("C", "611", "2022-05-01 00:00"), _call("D", "633", "2022-06-12 00:00"),
            _call("A", "611", "2022-06-10 00:00")]
    _drop(spark, source, "tracked_calls", late, 2)
    got = jobs.call_leads_stream(spark, source, f"{scratch}/dims", paths)
    batch = Pipeline(tables(spark, tenants=[TENANT], tracked_calls=first + late), Settings()).call_leads_collapsed
    assert _key_rows(got) == _key_rows(batch)
    assert len(_key_rows(got)) == 3
    # A third run with nothing new changes nothing.
    again = jobs.call_leads_stream(spark, source, f"{scratch}/dims", paths)
    assert _key_rows(again) == _key_rows(batch)


def test_last_touch_stream_keeps_latest_session(spark, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)
    s1 = [dict(google_client_id="1.1", start_time=ts("2022-06-10 00:00"), source="google", medium="organic")]
    s2 = [dict(google_client_id="1.1", start_time=ts("2022-06-01 00:00"), source="(direct)", medium="(none)",
               channel="Direct"),
          dict(google_client_id="1.1", start_time=ts("2022-06-20 00:00"), source="(direct)", medium="(none)",
               channel="Direct")]
    paths = StreamPaths(f"{scratch}/state")
    _drop(spark, source, "web_sessions", s1, 1)
    assert [r.last_touch for r in jobs.last_touch_stream(spark, source, paths).collect()] == ["SEO"]
    _drop(spark, source, "web_sessions", s2, 2)
    (row,) = jobs.last_touch_stream(spark, source, paths).collect()
    assert (row.last_touch, row.start_time) == ("Direct", ts("2022-06-20 00:00"))


def _gads(cid, day, clicks, micros, feed="final"):
    return dict(customerId="1001", segmentsDate=d(day), campaignAdvertisingChannelType="SEARCH", campaignName="Brand",
                campaignId=cid, metricsClicks=clicks, metricsCostMicros=micros, feed=feed)


def test_search_cost_counts_each_row_once_across_restarts(spark, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)
    write_tables(spark, f"{scratch}/dims", tables(spark, tenants=[dict(er_id="T1", aw_id="1001")]))
    paths = StreamPaths(f"{scratch}/state")
    first = [_gads(1, "2022-06-01", 10, 1_500_000), _gads(1, "2022-06-02", 5, 750_000)]
    _drop(spark, source, "gads_daily", first, 1)
    jobs.google_daily_cost_stream(spark, source, f"{scratch}/dims", paths)
    # The recent feed restates an old day after a stop; it adds to that day.
    late = [_gads(1, "2022-06-01", 2, 750_000, feed="window")]
    _drop(spark, source, "gads_daily", late, 2)
    jobs.google_daily_cost_stream(spark, source, f"{scratch}/dims", paths)
    got = jobs.google_daily_cost_stream(spark, source, f"{scratch}/dims", paths)
    rows = {r.date.isoformat(): (r.sessions_clicks, r.cost) for r in got.collect()}
    assert rows == {"2022-06-01": (12, 3.0), "2022-06-02": (5, 1.0)}


def test_conversions_stream_revises_winner_and_revenue(spark, scratch):
    source = f"{scratch}/in"
    os.makedirs(source)
    tenant = dict(er_id="T1", xe_id="org-1", wj_id="45")
    write_tables(spark, f"{scratch}/dims", tables(spark, tenants=[tenant]))
    paths = StreamPaths(f"{scratch}/state")
    contact = [dict(uid="org-1", ContactID="C1", phone_number_mobile="61411222333")]
    invoice = [dict(InvoiceID="I1", uid="org-1", ContactID="C1", Date=d("2022-07-01"), Source="Invoices",
                    Status="PAID", TotalAmount=Decimal("100"))]
    call = [_call("L2", "61411222333", "2022-06-20 00:00", client="2.2")]
    for name, rows in (("acc_contacts", contact), ("acc_invoices", invoice), ("tracked_calls", call)):
        _drop(spark, source, name, rows, 1)
    (row,) = jobs.conversions_stream(spark, source, f"{scratch}/dims", paths).collect()
    assert (row.client_id, row.revenue) == ("2.2", Decimal("100.00"))
    # An earlier call arrives late and a second invoice is booked: both change the row.
    _drop(spark, source, "tracked_calls", [_call("L1", "61411222333", "2022-06-01 00:00", client="1.1")], 2)
    _drop(spark, source, "acc_invoices", [dict(invoice[0], InvoiceID="I2", TotalAmount=Decimal("50"))], 2)
    (row,) = jobs.conversions_stream(spark, source, f"{scratch}/dims", paths).collect()
    assert (row.client_id, row.revenue) == ("1.1", Decimal("150.00"))


def test_many_batches_are_merged_into_bases(spark, scratch, monkeypatch):
    """Batches written one by one, with a restart, a repeated batch and a merge that failed halfway."""
    monkeypatch.setattr(upsert, "EPOCH", 4)
    shape, merged, landed = "k long, v string", f"{scratch}/merged", f"{scratch}/landed"
    empty = spark.createDataFrame([], shape)
    assert upsert.read_current(spark, merged, ["k"], empty).count() == 0
    want, rows = {}, []
    for i in range(11):
        batch = [(i % 3, f"v{i}"), (100 + i, "once")]
        if i == 8:
            empty.write.parquet(f"{merged}/bases/epoch=00000002")
            os.remove(f"{merged}/bases/epoch=00000002/_SUCCESS")
        for _ in range(2 if i in (4, 6, 8) else 1):
            upsert._write(merged, ["k"], spark.createDataFrame(batch, shape), i)
            upsert._write(landed, None, spark.createDataFrame(batch, shape), i)
        want |= dict(batch)
        rows += batch
        if i in (3, 4, 7, 8, 10):
            assert dict(upsert.read_current(spark, merged, ["k"], empty).collect()) == want
            assert sorted(map(tuple, upsert.read_landed(spark, landed, empty).collect())) == sorted(rows)
    assert subfolders(spark, f"{merged}/bases", finished=True) == ["epoch=00000001", "epoch=00000002"]
    assert upsert._parts(spark, merged)[1] == ["epoch=00000002"]
    assert spark.read.parquet(f"{landed}/bases/epoch=00000002").count() == 8


def test_cost_per_lead_stream_equals_a_count_of_all_leads(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    touch = {r.client_id: r.last_touch for r in q.last_touch(spark, folder).collect()}
    leads = {(r.er_id, r.lead_id, "Phone"): r for r in q.call_leads(spark, folder).collect()}
    leads |= {(r.er_id, r.lead_id, r.attribution_method): r for r in q.form_leads(spark, folder).collect()}
    n = Counter((k[0], r.lead_ts.date().replace(day=1), touch.get(r.client_id)) for k, r in leads.items())
    cost = {(r.er_id, r.month, r.internal_channel): r.cost for r in q.monthly_channel_cost(spark, folder).collect()}
    rows = q.stream_cost_per_lead(spark, folder).collect()
    got = {(r.er_id, r.month, r.channel): (r.n_leads, r.cost, r.cost_per_lead) for r in rows}
    assert got.keys() == n.keys() | cost.keys() and len(rows) == len(got)
    for key, values in got.items():
        spent = None if cost.get(key) is None else pytest.approx(cost[key])
        assert values[:2] == (n[key], spent)
        assert values[2] == (None if spent is None or not n[key] else pytest.approx(cost[key] / n[key]))


def test_cost_per_lead_is_revised_by_late_rows(spark, scratch):
    source, dims = f"{scratch}/in", f"{scratch}/dims"
    os.makedirs(source)
    write_tables(spark, dims, tables(spark, tenants=[dict(er_id="T1", wj_id="45", aw_id="1001")]))
    paths = StreamPaths(f"{scratch}/state")
    refresh = lambda: sorted((r.channel or "", r.n_leads, r.cost, r.cost_per_lead) for r in jobs.cost_per_lead_stream(spark, source, dims, paths).collect())
    assert jobs.current_cost_per_lead(spark, paths).count() == 0
    _drop(spark, source, "tracked_calls", [_call("A", "611", "2022-06-10 00:00", client="1.1")] * 2, 1)
    _drop(spark, source, "gads_daily", [_gads(1, "2022-06-01", 10, 1_500_000)], 1)
    assert refresh() == [("", 1, None, None), ("Google Ads", 0, 2.0, None)]
    # The visitor's session, another call of theirs and a repeated one arrive late.
    _drop(spark, source, "web_sessions", [dict(google_client_id="1.1", start_time=ts("2022-06-09"), source="google", medium="cpc", channel="Paid Search")], 1)
    _drop(spark, source, "tracked_calls", [_call("B", "611", "2022-06-11 00:00", client="1.1"), _call("A", "611", "2022-06-10 00:00", client="1.1")], 2)
    assert refresh() == refresh() == [("Google Ads", 2, 2.0, 1.0)]
    jobs.current_cost_per_lead(spark, paths).write.parquet(f"{paths.table('cost_per_lead')}/version=00000009")
    os.remove(f"{paths.table('cost_per_lead')}/version=00000009/_SUCCESS")
    assert jobs.current_cost_per_lead(spark, paths).count() == 1
