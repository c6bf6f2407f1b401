"""What becomes of leads: days until the first invoice, revenue by month, and buyers counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadroi.functions import phones, text
from leadroi.functions.timeutil import month_start
from leadroi.operators import identity, matching
from leadroi.settings import Settings


def days_to_invoice(customer_keys: DataFrame, calls: DataFrame, forms: DataFrame) -> DataFrame:
    """(er_id, lead_id, attribution_method, days_lead_to_invoice, client_id): leads that a customer was first invoiced after.

    Leads and customers share phone or email keys (matching.lead_keys, matching.customer_keys).  A lead
    needs only the next invoice date of its keys, which is looked up among the key's distinct dates.  So a
    switchboard number on very many customers and calls costs one row for each of its days, not for each pair.
    """
    key = ["er_id", "kind", "key"]
    leads = matching.lead_keys(calls, forms).select(*key, "lead_id", "attribution_method", "client_id", F.to_date("lead_ts").alias("day"))
    days = leads.select(*key, "day").distinct()
    dates = customer_keys.select(*key, F.col("first_invoice_date").alias("day")).distinct().withColumn("invoiced", F.col("day"))
    later = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = dates.union(days.withColumn("invoiced", F.lit(None).cast("date")))
    found = both.withColumn("next", F.min("invoiced").over(later)).filter("invoiced is null and next is not null")
    matched = leads.join(found.select(*key, "day", "next"), [*key, "day"])
    return matched.groupBy("er_id", "lead_id", "attribution_method").agg(
        F.min(F.datediff("next", "day")).alias("days_lead_to_invoice"), F.min("client_id").alias("client_id")
    )


def lead_response_time(customer_keys: DataFrame, calls: DataFrame, forms: DataFrame, last_touch: DataFrame) -> DataFrame:
    """Leads of each tenant by last-touch channel and days until the first invoice of a customer that they match."""
    matched = days_to_invoice(customer_keys, calls, forms)
    counted = matched.groupBy("er_id", "client_id", "days_lead_to_invoice").agg(F.count("*").alias("n"))
    labelled = counted.filter("client_id is not null").join(last_touch.select("client_id", "last_touch"), "client_id", "left")
    columns = ["er_id", "last_touch", "days_lead_to_invoice", "n"]
    unknown = counted.filter("client_id is null").withColumn("last_touch", F.lit(None).cast("string"))
    return labelled.select(*columns).union(unknown.select(*columns)).groupBy(*columns[:3]).agg(F.sum("n").alias("n_leads"))


def lead_cohort_revenue(first_contacts: DataFrame, own_invoices: DataFrame, first_sales: DataFrame) -> DataFrame:
    """What the leads of each tenant and month bring in, by calendar months since the lead, and up to then.

    Customers bring the invoices and credit notes that matching.own_invoices counts, sales their revenue.
    Months without an amount have no row.
    """
    month, months = month_start(F.col("lead_ts")), F.months_between(F.trunc("date", "month"), "lead_month").cast("int").alias("months_since_lead")
    customers, sales = (df.select("er_id", name, month.alias("lead_month"), *more) for df, name, more in (
        (first_contacts, "contact_id", []), (first_sales, "sale_id", [F.col("sale_date").alias("date"), F.col("revenue").alias("amount")])))
    size = customers.select("er_id", "lead_month").union(sales.select("er_id", "lead_month"))
    size = size.groupBy("er_id", "lead_month").agg(F.count("*").alias("n_conversions"))
    # A customer's invoices of a month become one amount before the join.
    paid = own_invoices.filter("amount is not null").groupBy("er_id", "contact_id", F.trunc("date", "month").alias("date")).agg(F.sum("amount").alias("amount"))
    amounts = customers.join(paid, ["er_id", "contact_id"]).select("er_id", "lead_month", months, "amount")
    amounts = amounts.union(sales.filter("amount is not null").select("er_id", "lead_month", months, "amount"))
    monthly = amounts.groupBy("er_id", "lead_month", "months_since_lead").agg(F.count("*").alias("n_paying"), F.sum("amount").alias("revenue"))
    so_far = Window.partitionBy("er_id", "lead_month").orderBy("months_since_lead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.join(size, ["er_id", "lead_month"]).select(
        "er_id", "lead_month", "months_since_lead", "n_conversions", "n_paying", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("cumulative_revenue"),
    )


def _buyer_keys(rows: DataFrame, name: str, phone_columns: tuple[str, ...], email_columns: tuple[str, ...], settings: Settings) -> DataFrame:
    """(er_id, name, key): phones and normalised emails of rows with er_id and the named id."""
    kept = F.filter(F.array(*phone_columns), lambda p: F.coalesce(phones.has_digit(p), F.lit(False)))
    rule = phones.rule_c if name == "contact_id" else lambda p: phones.rule_b(p, need_nine=True)
    keys = F.concat(F.transform(kept, lambda p: F.concat(F.lit("phone:"), rule(p))), *[F.array(F.concat(F.lit("email:"), text.normal_email(F.col(c)))) for c in email_columns])
    return rows.select("er_id", name, F.explode(keys).alias("key")).filter("key is not null").distinct()


def double_counted_sales(
    first_sales: DataFrame, first_contacts: DataFrame, sales: DataFrame, contacts: DataFrame, org_bridge: DataFrame, settings: Settings
) -> DataFrame:
    """Reported sales whose buyer is also a reported customer of the tenant, by a shared phone or email, with the number of such customers.

    Sales with equal keys are counted as one.  The customers of a sale's commonest key are known by
    number; only those of its other keys are looked at one by one, and counted if they don't hold
    that key.  So a switchboard number adds rows in proportion to its members.
    """
    members = contacts.join(org_bridge.withColumnRenamed("external_id", "uid"), "uid").withColumnRenamed("ContactID", "contact_id")
    held = _buyer_keys(members, "contact_id", identity.CONTACT_PHONE_COLUMNS, ("EmailAddress",), settings)
    held = held.join(first_contacts.select("er_id", "contact_id").distinct(), ["er_id", "contact_id"], "left_semi")
    common = held.groupBy("er_id", "key").agg(F.count("*").alias("n"))
    bought = _buyer_keys(sales.withColumnRenamed("uid", "sale_id"), "sale_id", identity.SALE_PHONE_COLUMNS, identity.SALE_EMAIL_COLUMNS, settings)
    bought = bought.join(first_sales.select("er_id", "sale_id"), ["er_id", "sale_id"], "left_semi").join(common, ["er_id", "key"])
    # The keys of a sale, commonest first.
    bought = bought.groupBy("er_id", "sale_id").agg(F.sort_array(F.collect_list(F.struct("n", "key")), asc=False).alias("keys"))
    top, rest = F.col("keys")[0]["key"].alias("top"), F.slice("keys", F.lit(2), F.size("keys"))
    several = bought.filter(F.size("keys") > 1).select("er_id", "keys").distinct()
    others = several.select("er_id", "keys", top, F.explode(rest).alias("other")).select("er_id", "keys", "top", F.col("other.key").alias("key"))
    others = others.join(held, ["er_id", "key"]).select("er_id", "keys", "top", "contact_id").distinct()
    others = others.join(held.withColumnRenamed("key", "top"), ["er_id", "top", "contact_id"], "left_anti")
    others = others.groupBy("er_id", "keys").agg(F.count("*").alias("more"))
    found = bought.join(others, ["er_id", "keys"], "left").select("er_id", "sale_id", (F.col("keys")[0]["n"] + F.coalesce("more", F.lit(0))).alias("n_customers"))
    return first_sales.select("er_id", "sale_id", month_start(F.col("lead_ts")).alias("month"), "revenue").join(found, ["er_id", "sale_id"])
