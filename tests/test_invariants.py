"""Properties the results must have on the sample tables."""

import pytest
from pyspark.sql import functions as F

from compare import diff, normalise

from leadroi.functions.ranking import nulls_last
from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, Settings
from leadroi.sources.tables import read_tables


@pytest.fixture(scope="module")
def p(spark, data_dir):
    return Pipeline(read_tables(spark, f"{data_dir}/sf0.01"), Settings())


def test_one_winner_per_key(p):
    fl = p.first_lead_per_contact
    assert fl.count() == fl.select("er_id", "contact_id").distinct().count()
    fs = p.first_lead_per_sale
    assert fs.count() == fs.select("er_id", "sale_id").distinct().count()


def test_days_are_never_negative(p):
    assert p.contact_candidates.filter("days_lead_to_sale < 0").count() == 0
    assert p.sale_candidates.filter("days_lead_to_sale < 0").count() == 0


def test_winners_equal_ranking_over_all_pairs(p):
    from pyspark.sql import Window
    order = [F.col("lead_utc"), F.col("attribution_method"), F.col("lead_id"), *nulls_last(F.col("client_id")),
             F.col("days_lead_to_sale")]
    w = Window.partitionBy("er_id", "contact_id").orderBy(*order)
    brute = p.contact_candidates.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    cols = ["er_id", "contact_id", "lead_id", "lead_ts", "client_id", "days_lead_to_sale", "attribution_method"]
    a = normalise([tuple(r) for r in brute.select(*cols).collect()])
    b = normalise([tuple(r) for r in p.first_lead_per_contact.select(*cols).collect()])
    assert a == b


def test_seo_cost_adds_up_to_retainer(p):
    alloc = (p.retainer_daily_allocation.filter("internal_channel = 'SEO' AND cost IS NOT NULL")
             .groupBy("er_id", F.trunc("date", "month").alias("month")).agg(F.sum("cost").alias("c")))
    joined = alloc.join(p.monthly_retainer, ["er_id", "month"])
    bad = joined.filter(F.abs(F.col("c") - F.col("amount").cast("double")) > 1e-6).count()
    assert joined.count() > 0 and bad == 0


def test_ledger_total_equals_monthly_total(p):
    a = p.daily_cost_ledger.agg(F.sum("cost")).first()[0]
    b = p.monthly_channel_cost.agg(F.sum("cost")).first()[0]
    assert abs(a - b) < 1e-6 * max(1.0, abs(a))


def test_result_does_not_depend_on_partitioning(spark, data_dir, p):
    before = [tuple(r) for r in p.channel_roi_report().collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = Pipeline(read_tables(spark, f"{data_dir}/sf0.01"), Settings()).channel_roi_report()
        after = [tuple(r) for r in again.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert diff(before, after) == ""


def test_repeated_customer_rows_do_not_change_corrected_revenue(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    base = Pipeline(t, Settings(mode=CORRECTED)).contact_revenue
    doubled = Pipeline(t.replace(acc_contacts=t.acc_contacts.unionByName(t.acc_contacts)),
                       Settings(mode=CORRECTED)).contact_revenue
    cols = ["er_id", "contact_id", "revenue"]
    assert normalise([tuple(r) for r in base.select(*cols).collect()]) == normalise(
        [tuple(r) for r in doubled.select(*cols).collect()])


def test_every_tenant_bridge_row_is_found_by_substring(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    ref = Pipeline(t, Settings()).tenant_bridge
    cor = Pipeline(t, Settings(mode=CORRECTED)).tenant_bridge
    assert cor.subtract(ref).count() == 0


def test_lag_distribution_adds_up_to_population(p):
    from leadroi.operators import report
    dist = report.lead_lag_distribution(p.lead_lag_population)
    assert dist.filter("days_lead_to_sale < 0").count() == 0
    assert dist.agg(F.sum("n_conversions")).first()[0] == p.lead_lag_population.count()
    assert p.lead_lag_population.count() == p.contact_revenue.count() + p.first_lead_per_sale.count()
