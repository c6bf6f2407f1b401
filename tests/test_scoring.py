"""Lead scores, against inputs looked up lead by lead and coefficients found by Newton's method."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import d
from leadroi.functions.timeutil import to_local
from leadroi.operators import scoring
from leadroi.operators.attribution import session_channels
from leadroi.plans import jobs
from leadroi.plans import queries as q
from leadroi.sources.tables import read_table

INPUTS = "er_id string, lead_id string, attribution_method string, day date, converted double, channel string, visits double"


def _newton(rows, recent):
    """Scores of the recent (names, visits) by a logistic regression on the rows (names, visits, converted)."""
    names = sorted({x for r in rows for x in enumerate(r[0])}, key=str)
    vector = lambda r: [*[float(x in set(enumerate(r[0]))) for x in names], r[1], 1.0]
    x, y = np.array([vector(r) for r in rows]), np.array([r[2] for r in rows])
    penalty = np.array([2 * scoring.PENALTY] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), slope)
    assert np.abs(slope).max() < 1e-12
    return 1 / (1 + np.exp(-np.array([vector(r) for r in recent]) @ w))


def test_scores_are_those_of_the_best_coefficients(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    invoiced = defaultdict(set)
    first = {(r.uid, r.contact_id): r.first_invoice_date for r in q.first_invoice(spark, folder).collect()}
    tenants = defaultdict(list)
    for r in q.tenant_bridge_corrected(spark, folder).filter("id_kind = 'organisation'").collect():
        tenants[r.external_id].append(r.er_id)
    keys = [(r.uid, r.contact_id, r.phone) for r in q.contact_phone_keys_corrected(spark, folder).collect()]
    keys += [(r.uid, r.ContactID, (r.EmailAddress or "").strip().lower()) for r in read_table(spark, folder, "acc_contacts").collect()]
    for uid, contact, key in keys:
        if key and (uid, contact) in first:
            for er_id in tenants[uid]:
                invoiced[er_id, key].add(first[uid, contact])
    seen = defaultdict(set)
    for r in session_channels(read_table(spark, folder, "web_sessions")).filter("start_time is not null").withColumn("start_time", to_local(F.col("start_time"), "Australia/Melbourne")).collect():
        seen[r.client_id].add((r.start_time, r.session_channel))
    leads = {(r.er_id, r.lead_id, "Phone"): (r.lead_ts, r.client_id, [r.caller]) for r in q.call_leads_corrected(spark, folder).collect()}
    leads |= {(r.er_id, r.lead_id, r.attribution_method): (r.lead_ts, r.client_id, [r.phone, r.email]) for r in q.form_leads_corrected(spark, folder).collect()}
    last = max(v[0].date() for v in leads.values())
    old, recent = [], {}
    for key, (at, client, names) in leads.items():
        before = [s for s in seen[client] if client is not None and s[0] <= at]
        latest = max((s[0] for s in before), default=None)
        channel = min((s[1] for s in before if s[0] == latest), default=None)
        row = (key[0], key[2], channel), np.log(1 + len({s[0] for s in before}))
        won = any(0 <= (day - at.date()).days <= 90 for name in names for day in invoiced[key[0], name])
        if at.date() <= last - timedelta(days=90):
            old.append((*row, float(won)))
        else:
            recent[key] = row
    assert 0 < sum(r[2] for r in old) < len(old)
    got = {tuple(r[:3]): r.score for r in q.lead_conversion_score(spark, folder).collect()}
    assert got == {k: pytest.approx(s, abs=1e-5) for k, s in zip(recent, _newton(old, recent.values()))}


def test_leads_of_one_outcome_and_leads_without_a_past(spark, scratch):
    """Made-up leads: values unknown to the model and NULL ones are scored too."""
    old, new = [("T1", str(i), "Phone", d("2022-01-01"), None, "SEO", 0.0) for i in range(3)], ("T2", "9", "Podium", d("2022-06-01"), 0.0, None, 1.0)
    for outcome in (0.0, 1.0):
        rows = spark.createDataFrame([(*r[:4], outcome, *r[5:]) for r in old] + [new], INPUTS)
        assert [tuple(r) for r in jobs.score_leads_job(rows, f"{scratch}/models").collect()] == [("T2", "9", "Podium", outcome)]
    assert [r.score for r in scoring.scored(jobs.newest_lead_model(spark, f"{scratch}/models"), rows).collect()] == [1.0] * 4
    assert [r.score for r in jobs.score_leads_job(spark.createDataFrame([new], INPUTS), f"{scratch}/none").collect()] == [None]
    assert jobs.score_leads_job(spark.createDataFrame([], INPUTS), f"{scratch}/none").collect() == []
