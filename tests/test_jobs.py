"""Stored tables: reruns replace a month, feed merges are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from compare import diff, normalise
from leadroi.operators import audits
from leadroi.plans import jobs
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import Settings
from leadroi.sources.tables import read_tables


def test_report_job_equals_report_and_rerun_replaces_month(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    want = [tuple(r) for r in Pipeline(read_tables(spark, folder), Settings()).channel_roi_report().collect()]
    first = jobs.channel_roi_report_job(spark, folder, scratch)
    assert diff([tuple(r) for r in first.collect()], want) == ""
    may = jobs.channel_roi_report_job(spark, folder, scratch, month=dt.date(2022, 5, 1))
    again = jobs.channel_roi_report_job(spark, folder, scratch)
    assert diff([tuple(r) for r in again.collect()], want) == ""
    stored = spark.read.parquet(f"{scratch}/channel_roi_report")
    assert stored.filter(F.col("month") == dt.date(2022, 6, 1)).count() == len(want)
    assert stored.filter(F.col("month") == dt.date(2022, 5, 1)).count() == may.count()


def test_settle_is_idempotent(spark, data_dir, scratch):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    rows = lambda df: normalise([tuple(r) for r in df.collect()])
    settle = lambda: rows(jobs.settle_feed_job(spark, t.fb_daily, audits.FB_KEY, f"{scratch}/fb", "1", restates=False))
    once, twice, direct = settle(), settle(), rows(audits.fb_feed_settle(t.fb_daily))
    assert once == twice == direct


def test_quarantine_counts_match_validation(spark, data_dir, scratch):
    counts = {r.table_name: r.n_rejected for r in jobs.quarantine_job(spark, f"{data_dir}/odd", scratch).collect()}
    stored = spark.read.parquet(f"{scratch}/quarantine")
    by_table = {r.table_name: r["count"] for r in stored.groupBy("table_name").count().collect()}
    assert {k: v for k, v in counts.items() if v} == by_table


def _feed(spark, name, rows):
    from builders import d, table
    # Made-up campaign days.
    if name == "fb_daily":
        rows = [dict(ex_account_id="act_1", date_start=d("2022-06-01"), campaign_name="C", campaign_id=7, clicks=1,
                     spend=v, feed=feed) for feed, v in rows]
    else:
        rows = [dict(customerId="1", segmentsDate=d("2022-06-01"), campaignAdvertisingChannelType="SEARCH", campaignName="C",
                     campaignId=7, metricsClicks=v, metricsCostMicros=0, feed=feed) for feed, v in rows]
    return table(spark, name, rows)


def test_settled_rows_win_over_recent_ones_and_restated_over_earlier_ones(spark, scratch):
    def load(name, *rows):
        out = jobs.settle_feed_job(spark, _feed(spark, "gads_daily", rows), audits.GADS_KEY, f"{scratch}/g", name)
        return [(r.feed, r.metricsClicks) for r in out.collect()]
    assert load("1", ("window", 3)) == [("window", 3)]
    assert load("2", ("final", 4)) == [("final", 4)]
    assert load("3", ("window", 9)) == [("final", 4)]
    assert load("4", ("final", 5)) == [("final", 5)]
    assert load("4", ("final", 5)) == [("final", 5)]


def test_settled_rows_of_a_day_may_come_in_two_loads(spark, scratch):
    from decimal import Decimal
    def load(name, *spends):
        rows = _feed(spark, "fb_daily", [("final", Decimal(v)) for v in spends])
        out = jobs.settle_feed_job(spark, rows, audits.FB_KEY, f"{scratch}/f", name, restates=False)
        return sorted(int(r.spend) for r in out.collect())
    assert load("1", 900) == [900]
    assert load("2", 30, 30) == [30, 30, 900]
    assert load("2", 30, 30) == [30, 30, 900]


def test_tables_are_replaced_by_empty_results(spark, scratch):
    some = spark.createDataFrame([(1, "x")], "a int, b string")
    assert jobs.write_table(some, f"{scratch}/t").count() == 1
    assert jobs.write_table(some.filter("a > 1"), f"{scratch}/t").count() == 0
    assert jobs.write_table(some.filter("a > 1"), f"{scratch}/p", ["b"]).columns == ["a", "b"]


def test_month_counts_from_any_of_its_days():
    assert Settings(month=dt.date(2022, 6, 15)).month == dt.date(2022, 6, 1)


def test_outputs_of_inputs_with_the_same_last_name_are_apart(spark):
    from leadroi.plans import queries
    assert queries._out(spark, "/a/raw", "report") != queries._out(spark, "/b/raw", "report")


def test_backfill_month_equals_single_month_report(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    backfill = jobs.roi_report_all_months_job(spark, folder, scratch)
    p = Pipeline(read_tables(spark, folder), Settings())
    for month in (dt.date(2022, 6, 1), dt.date(2021, 11, 1)):
        one = backfill.filter(F.col("month") == month).drop("month")
        alone = p.channel_roi_report(month)
        assert diff([tuple(r) for r in one.collect()], [tuple(r) for r in alone.collect()]) == ""
