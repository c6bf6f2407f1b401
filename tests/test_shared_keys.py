"""Keys that many leads and customers share: each pair once, listed in blocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadroi.operators import matching
from leadroi.plans.pipeline import Pipeline

DAY = dt.date(2022, 6, 1)
LEADS = ("er_id string, lead_id string, email string, phone string, caller string, attribution_method string, client_id string, "
         "lead_ts timestamp_ntz, lead_utc timestamp")
CUSTOMERS = "er_id string, uid string, contact_id string, email string, phone string, first_invoice_date date"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 8)


def _leads(spark, rows):
    """(lead_id, key, days after DAY): the key stands for email, phone and caller."""
    at = [dt.datetime.combine(DAY, dt.time(9)) + dt.timedelta(n) for _, _, n in rows]
    return spark.createDataFrame([("T", i, k, k, k, "Form Fill", None, t, t) for (i, k, _), t in zip(rows, at)], LEADS)


def _customers(spark, rows):
    """(uid, contact_id, key, days after DAY of the first invoice)."""
    return spark.createDataFrame([("T", u, c, k, k, DAY + dt.timedelta(n)) for u, c, k, n in rows], CUSTOMERS)


def _found(df):
    return sorted((r.lead_id, r.contact_id, r.days_lead_to_sale) for r in df.collect())


def _before_join(df):
    return df._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]


def _shared(spark):
    """50 leads and 30 customers of one blank key, and a few of other keys."""
    leads = [(f"l{i}", "" if i < 50 else f"k{i}", i % 7) for i in range(55)]
    customers = [("o", f"c{i}", "" if i < 30 else f"k{i + 20}", i % 9) for i in range(35)]
    want = sorted((l, c, n - m) for l, a, m in leads for _, c, b, n in customers if a == b and m <= n)
    return _leads(spark, leads), _customers(spark, customers), want


def test_forms_with_blank_emails_meet_each_customer_once(spark):
    leads, customers, want = _shared(spark)
    pairs = matching.match_form_emails_to_contacts(customers, leads)
    assert _found(pairs) == want
    assert "Aggregate" not in _before_join(pairs)


def test_pairs_of_a_shared_key_are_dealt_over_blocks(spark):
    leads, customers, _ = _shared(spark)
    l, t = matching.spread(leads.select("er_id", "email", "lead_id"), customers.select("er_id", "email", "contact_id"), ["er_id", "email"])
    met = t.join(l, ["er_id", "email", "_row", "_column"]).filter("email = ''")
    assert met.count() == met.select("lead_id", "contact_id").distinct().count() == 50 * 30
    blocks = [r["count"] for r in met.groupBy("_row", "_column").count().collect()]
    assert len(blocks) > 20 and max(blocks) < 50 * 30 / 4


def test_one_form_with_two_emails_keeps_the_fewest_days(spark):
    leads = _leads(spark, [("l", "a", 0), ("l", "b", 0), ("m", "a", 3)])
    customers = _customers(spark, [("o", "c", "a", 9), ("p", "c", "a", 2), ("o", "c", "b", 5), ("p", "c", "b", 1)])
    assert _found(matching.match_form_emails_to_contacts(customers, leads)) == [("l", "c", 1), ("m", "c", 6)]


def test_calls_from_a_switchboard_meet_each_customer_once(spark):
    leads, customers, want = _shared(spark)
    pairs = matching.match_calls_to_contacts(customers, leads)
    assert _found(pairs) == want
    assert "Aggregate" not in _before_join(pairs)


def test_a_call_meets_each_first_invoice_of_a_customer_with_two_phones_once(spark):
    leads = _leads(spark, [("l", "a", 0), ("l", "b", 0)])
    customers = _customers(spark, [("o", "c", "a", 9), ("p", "c", "a", 2), ("o", "c", "b", 9)])
    assert _found(matching.match_calls_to_contacts(customers, leads)) == [("l", "c", 2), ("l", "c", 9)]


def test_stacked_candidates_hold_every_pair_of_a_shared_key(spark):
    leads, customers, want = _shared(spark)
    p = Pipeline(None, overrides={"call_leads": leads, "form_leads": leads, "customer_phones": customers, "customer_emails": customers})
    assert _found(p.contact_candidates) == sorted(3 * want)
    assert "Aggregate" not in _before_join(p.contact_candidates)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(matching, "TASK_PAIRS", 200, raising=False)
    most = []
    for n in (60, 240):
        leads = _leads(spark, [(f"l{i}", "", 0) for i in range(n)])
        customers = _customers(spark, [("o", f"c{i}", "", 1) for i in range(n)])
        p = Pipeline(None, overrides={"call_leads": leads, "form_leads": leads, "customer_phones": customers, "customer_emails": customers})
        tasks = p.contact_candidates.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in tasks) == 3 * n * n
        most.append(max(r["count"] for r in tasks))
    # Sixteen times the pairs, in tasks that stay about as large.
    assert most[1] < 3 * most[0] and most[1] < 2000
