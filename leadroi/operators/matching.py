"""Lead-to-conversion matching, earliest lead per customer or sale, and revenue.

Every match is one pattern: an equi-join on (tenant, key) whose residual keeps leads
whose local day is on or before the conversion day (same day counts, no look-back).

Two forms of each path exist.  The *pair* operators list every lead-target pair, as
an audit needs.  The *winner* operators return only the earliest lead per customer or
sale; they first reduce the leads to the best one per (tenant, key) by the ranking's
own order, which gives the same winner (the earliest lead has the earliest day, so if
it misses the date test every later lead does too) while keeping shared keys such as
switchboard numbers or blank emails from multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadroi.functions import phones, text
from leadroi.functions.ranking import first_per_group, nulls_last
from leadroi.operators import identity
from leadroi.operators.identity import FIRST_INVOICE_STATUSES, REVENUE_SOURCES
from leadroi.settings import Settings
from leadroi.sources.storage import stored

CONTACT_MATCH = ["er_id", "lead_id", "contact_id", "lead_ts", "client_id", "days_lead_to_sale", "attribution_method"]
SALE_MATCH = [
    "sale_id", "er_id", "client_name", "sale_date", "revenue", "lead_ts", "client_id",
    "days_lead_to_sale", "attribution_method",
]
PHONE = "Phone"
#: Leads, or targets, of one key that are paired in one go.
BLOCK_ROWS = 512
#: Pairs, and rows to find them in, for one task.
TASK_PAIRS = 1_000_000


def _lead_order_contact() -> list[Column]:
    return [F.col("lead_utc"), F.col("attribution_method"), F.col("lead_id"), *nulls_last(F.col("client_id"))]


def _lead_order_sale() -> list[Column]:
    return [F.col("lead_utc"), F.col("attribution_method"), *nulls_last(F.col("client_id"))]


# --------------------------------------------------------------------------- targets

def ledger_customers(contacts: DataFrame, org_bridge: DataFrame, first_inv: DataFrame) -> DataFrame:
    """(er_id, uid, contact_id, email, first_invoice_date): invoiced customers of each tenant."""
    members = contacts.select("uid", F.col("ContactID").alias("contact_id"), F.col("EmailAddress").alias("email"))
    members = members.join(org_bridge.withColumnRenamed("external_id", "uid"), "uid")
    return members.join(first_inv, ["uid", "contact_id"]).distinct()


def customer_phones(customers: DataFrame, phone_keys: DataFrame) -> DataFrame:
    """(er_id, uid, contact_id, phone, first_invoice_date)."""
    base = customers.select("er_id", "uid", "contact_id", "first_invoice_date").distinct()
    return base.join(phone_keys, ["uid", "contact_id"])


def customer_emails(customers: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, uid, contact_id, email, first_invoice_date); corrected mode normalises emails."""
    if settings.corrected:
        email = text.normal_email(F.col("email"))
        return customers.select("er_id", "uid", "contact_id", email.alias("email"), "first_invoice_date").filter(
            F.col("email").isNotNull()
        )
    return customers.filter(F.col("email").isNotNull())


# --------------------------------------------------------------------------- pairs

def match_leads(
    leads: DataFrame,
    targets: DataFrame,
    lead_key: str,
    target_key: str,
    target_date: str,
    lead_columns: Sequence[str],
) -> DataFrame:
    """Inner equi-join on (er_id, key) with ``local lead day <= target_date``.

    Output: the target's columns, the named lead columns and days_lead_to_sale.
    """
    lead_day = F.to_date(F.col("lead_ts"))
    extra = [c for c in lead_columns if c not in targets.columns]
    l = leads.select(
        F.col("er_id").alias("_l_er"), F.col(lead_key).alias("_l_key"), *extra, lead_day.alias("_l_day")
    )
    joined = targets.join(
        l,
        (F.col("er_id") == F.col("_l_er")) & (F.col(target_key) == F.col("_l_key"))
        & (F.col("_l_day") <= F.col(target_date)),
    )
    return joined.withColumn("days_lead_to_sale", F.datediff(F.col(target_date), F.col("_l_day"))).drop(
        "_l_er", "_l_key", "_l_day"
    )


def spread(leads: DataFrame, targets: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_row`` and ``_column``, which join on equality together with the keys.

    Every lead still meets every target of its key once.  A key that many share, such as a blank
    email or a switchboard number, has its leads dealt into rows and its targets into columns of
    about BLOCK_ROWS each, so that its pairs are listed block by block in many tasks.  The number of
    tasks follows the number of pairs, which are counted here: Spark would go by the bytes of both
    sides, and these say nothing of how many pairs a task lists.
    """
    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    counts = stored(sizes(leads, "_leads").join(sizes(targets, "_targets"), keys, "full").fillna(0, ["_leads", "_targets"]))
    n_l, n_t = F.col("_leads"), F.col("_targets")
    tasks = counts.agg(F.ceil(F.sum(n_l * n_t + n_l + n_t) / TASK_PAIRS)).first()[0] or 1
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1))
    # At most one key in BLOCK_ROWS rows is that large.
    grid = F.broadcast(counts.filter(F.greatest(n_l, n_t) > BLOCK_ROWS).select(*keys, blocks(n_l).alias("_rows"), blocks(n_t).alias("_columns")))

    def placed(df: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*df.columns), F.coalesce(own_parts, F.lit(1)))
        copies = F.explode(F.sequence(F.lit(1), F.coalesce(other_parts, F.lit(1))))
        dealt = df.join(grid, keys, "left").select(*df.columns, (place + 1).alias(own), copies.alias(other))
        return dealt.repartition(tasks, *keys, "_row", "_column") if tasks > 1 else dealt

    return placed(leads, "_row", "_rows", "_column", "_columns"), placed(targets, "_column", "_columns", "_row", "_rows")


def _pairs(
    targets: DataFrame, leads: DataFrame, lead_key: str, target_key: str, target_date: str, columns: list[str],
    method: str | None, nearest: bool = False,
) -> DataFrame:
    """Distinct ``columns`` and lead_utc of each lead with each target of its key, listed without a shuffle of pairs.

    With ``nearest``, a lead is paired only with the first of a target's dates that isn't before it.
    """
    leads = leads if method is None else leads.withColumn("attribution_method", F.lit(method))
    lead = ["er_id", *(c for c in [*columns, "lead_utc"] if c in leads.columns and c != "er_id")]
    target = [c for c in columns if c in targets.columns and c not in lead]
    # Leads that differ only in their key can meet a target twice.
    alike = Window.partitionBy(*lead)
    l = leads.select(*lead, F.col(lead_key).alias("_key")).filter(F.col("_key").isNotNull())
    l = l.withColumn("_alike", F.min("_key").over(alike) != F.max("_key").over(alike)).distinct()
    t = targets.select("er_id", F.col(target_key).alias("_key"), *target, F.col(target_date).alias("_date")).distinct()
    day = F.to_date("lead_ts")
    in_time = day <= F.col("_date")
    if nearest:
        t = t.withColumn("_before", F.lag("_date").over(Window.partitionBy("er_id", "_key", *target).orderBy("_date")))
        in_time &= F.col("_before").isNull() | (day > F.col("_before"))
    l, t = spread(stored(l), stored(t), ["er_id", "_key"])
    met = t.join(l, ["er_id", "_key", "_row", "_column"]).filter(in_time)
    met = met.withColumn("days_lead_to_sale", F.datediff("_date", day)).select(*columns, "lead_utc", "_alike")
    once, more = met.filter(~F.col("_alike")).drop("_alike"), met.filter("_alike").drop("_alike")
    if nearest:
        same = [c for c in once.columns if c != "days_lead_to_sale"]
        more = more.groupBy(*same).agg(F.min("days_lead_to_sale").alias("days_lead_to_sale"))
    return once.unionByName(more.distinct())


def contact_pairs(targets: DataFrame, leads: DataFrame, lead_key: str, target_key: str, method: str | None) -> DataFrame:
    """ContactMatch rows (plus lead_utc), one per pair.

    A customer id in several organisations of a tenant can have several first invoices.  A call
    is paired with each of them; a form keeps the one with the fewest days.
    """
    return _pairs(targets, leads, lead_key, target_key, "first_invoice_date", CONTACT_MATCH, method, nearest=not method)


def sale_pairs(targets: DataFrame, leads: DataFrame, lead_key: str, target_key: str, method: str | None) -> DataFrame:
    """SaleMatch rows (plus lead_utc), one per distinct pair."""
    return _pairs(targets, leads, lead_key, target_key, "sale_date", SALE_MATCH, method)


def match_calls_to_contacts(customers_phones: DataFrame, calls: DataFrame) -> DataFrame:
    return contact_pairs(customers_phones, calls, "caller", "phone", PHONE)


def match_form_emails_to_contacts(customers_emails: DataFrame, forms: DataFrame) -> DataFrame:
    return contact_pairs(customers_emails, forms.filter(F.col("email").isNotNull()), "email", "email", None)


def match_form_phones_to_contacts(customers_phones: DataFrame, forms: DataFrame) -> DataFrame:
    return contact_pairs(customers_phones, forms.filter(F.col("phone").isNotNull()), "phone", "phone", None)


def match_calls_to_sales(sale_phones: DataFrame, calls_collapsed: DataFrame) -> DataFrame:
    return sale_pairs(sale_phones, calls_collapsed, "caller", "phone", PHONE)


def match_form_emails_to_sales(sale_emails: DataFrame, forms_collapsed: DataFrame) -> DataFrame:
    return sale_pairs(sale_emails, forms_collapsed.filter(F.col("email").isNotNull()), "email", "email", None)


def match_form_phones_to_sales(sale_phones: DataFrame, forms_collapsed: DataFrame) -> DataFrame:
    return sale_pairs(sale_phones, forms_collapsed.filter(F.col("phone").isNotNull()), "phone", "phone", None)


def stack(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- winners

def first_lead_per_contact(candidates: DataFrame) -> DataFrame:
    """Earliest lead per (er_id, contact_id); ties: method, lead_id, client_id (NULL last)."""
    payload = ["lead_id", "lead_ts", "client_id", "days_lead_to_sale", "attribution_method", "lead_utc"]
    return first_per_group(candidates, ["er_id", "contact_id"], _lead_order_contact(), payload)


def first_lead_per_sale(candidates: DataFrame) -> DataFrame:
    """Earliest lead per (er_id, sale_id); ties: method, client_id (NULL last), sale fields."""
    order = _lead_order_sale() + [F.col("sale_date"), F.col("client_name"), *nulls_last(F.col("revenue"))]
    payload = ["client_name", "sale_date", "revenue", "lead_ts", "client_id", "days_lead_to_sale",
               "attribution_method", "lead_utc"]
    return first_per_group(candidates, ["er_id", "sale_id"], order, payload)


def customer_keys(contacts: DataFrame, org_bridge: DataFrame, first_inv: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, contact_id, kind, key, first_invoice_date): every phone and email key of
    every invoiced customer of every tenant, from one pass over the customers.

    Phones follow rule A (corrected: rule C); emails are taken as stored and must be
    non-NULL (corrected: normalised, blanks dropped).
    """
    members = contacts.join(org_bridge.withColumnRenamed("external_id", "uid"), "uid")
    raw = members.select(
        "er_id", "uid", F.col("ContactID").alias("contact_id"),
        F.explode(F.array(
            *[F.struct(F.lit("phone").alias("kind"), F.col(c).alias("raw")) for c in identity.CONTACT_PHONE_COLUMNS],
            F.struct(F.lit("email").alias("kind"), F.col("EmailAddress").alias("raw")),
        )).alias("k"),
    ).select("er_id", "uid", "contact_id", "k.kind", "k.raw")
    is_phone = F.col("kind") == "phone"
    raw_ok = F.col("raw").isNotNull()
    if settings.corrected:
        phone_ok = raw_ok & (F.col("raw") != "") & phones.has_digit(F.col("raw"))
        key = F.when(is_phone, phones.rule_c(F.col("raw"))).otherwise(text.normal_email(F.col("raw")))
    else:
        phone_ok = raw_ok & (F.col("raw") != "")
        key = F.when(is_phone, phones.rule_a(F.col("raw"))).otherwise(F.col("raw"))
    keyed = raw.filter(F.when(is_phone, phone_ok).otherwise(raw_ok)).select(
        "er_id", "uid", "contact_id", "kind", key.alias("key")
    ).filter(F.col("key").isNotNull())
    return keyed.join(first_inv, ["uid", "contact_id"]).select(
        "er_id", "contact_id", "kind", "key", "first_invoice_date"
    ).distinct()


def sale_keys(sale_phones: DataFrame, sale_emails: DataFrame) -> DataFrame:
    """Sale rows with (kind, key): phone keys and email keys stacked."""
    return sale_phones.select(*identity.SALE_COLUMNS, F.lit("phone").alias("kind"), F.col("phone").alias("key")).unionByName(
        sale_emails.select(*identity.SALE_COLUMNS, F.lit("email").alias("kind"), F.col("email").alias("key"))
    )


def lead_keys(calls: DataFrame, forms: DataFrame) -> DataFrame:
    """Calls keyed by caller and forms keyed by phone and by email, stacked.

    Columns: er_id, kind, key, [lead_id], lead_ts, lead_utc, client_id, attribution_method.
    """
    common = [c for c in ("lead_id", "lead_ts", "lead_utc", "client_id") if c in calls.columns]
    c = calls.select("er_id", F.lit("phone").alias("kind"), F.col("caller").alias("key"), *common,
                     F.lit(PHONE).alias("attribution_method"))
    f = forms.select("er_id", *common, "attribution_method", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("key")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
    )).alias("k")).select("er_id", "k.kind", "k.key", *common, "attribution_method")
    return c.unionByName(f).filter(F.col("key").isNotNull())


def _best_per_key(keys: DataFrame, for_sales: bool) -> DataFrame:
    order = _lead_order_sale() if for_sales else _lead_order_contact()
    payload = [c for c in ("lead_id", "lead_ts", "lead_utc", "client_id", "attribution_method") if c in keys.columns]
    return first_per_group(keys, ["er_id", "kind", "key"], order, payload)


def first_leads_for_contacts(cust_keys: DataFrame, calls: DataFrame, forms: DataFrame) -> DataFrame:
    """Winner per (er_id, contact_id) without listing every pair.

    Leads are reduced to the best per (tenant, kind, key) and joined once to the
    customers' keys on equality, with the date condition as residual.
    """
    best = _best_per_key(lead_keys(calls, forms), for_sales=False)
    cands = match_leads(best, cust_keys.withColumnRenamed("key", "_ck").withColumnRenamed("kind", "_kind_t"),
                        "key", "_ck", "first_invoice_date",
                        ["lead_id", "lead_ts", "lead_utc", "client_id", "attribution_method", "kind"])
    cands = cands.filter(F.col("kind") == F.col("_kind_t"))
    return first_lead_per_contact(cands.select(*CONTACT_MATCH, "lead_utc"))


def first_leads_for_sales(s_keys: DataFrame, calls_collapsed: DataFrame, forms_collapsed: DataFrame) -> DataFrame:
    """Winner per (er_id, sale_id) without listing every pair."""
    best = _best_per_key(lead_keys(calls_collapsed, forms_collapsed), for_sales=True)
    cands = match_leads(best, s_keys.withColumnRenamed("key", "_sk").withColumnRenamed("kind", "_kind_t"),
                        "key", "_sk", "sale_date",
                        ["lead_ts", "lead_utc", "client_id", "attribution_method", "kind"])
    cands = cands.filter(F.col("kind") == F.col("_kind_t"))
    return first_lead_per_sale(cands.select(*SALE_MATCH, "lead_utc"))


# --------------------------------------------------------------------------- revenue

def own_invoices(tenants: DataFrame, invoices: DataFrame, settings: Settings) -> DataFrame:
    """(er_id, contact_id, date, amount): invoices and credit notes of each tenant's own organisations that count as revenue."""
    status = F.col("Status")
    ok = F.col("Source").isin(*REVENUE_SOURCES) & (status.isNull() | (status == "") | status.isin(*FIRST_INVOICE_STATUSES))
    orgs = identity.list_entries(identity.tenant_lists(tenants, identity.ORGANISATION), settings.list_delimiter)
    own = invoices.filter(ok).join(orgs.withColumnRenamed("external_id", "uid"), "uid")
    return own.select("er_id", F.col("ContactID").alias("contact_id"), F.col("Date").alias("date"), F.col("TotalAmount").alias("amount"))


def contact_revenue(
    first_leads: DataFrame,
    tenants: DataFrame,
    contacts: DataFrame,
    org_bridge: DataFrame,
    invoices: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Lifetime invoiced revenue of each first lead's customer (``org_bridge`` is used in original mode).

    Original rules: invoices of the ContactID in any organisation with status PAID,
    AUTHORISED or '' (a NULL status never counts), multiplied by the number of tenant
    rows and customer rows the original joins produce.  Corrected: only the tenant's
    own organisations (exact list membership), the first-invoice status test, and
    each invoice counted once.  Invoices are summed per customer before the join.
    """
    amount = F.col("TotalAmount")
    status = F.col("Status")
    source_ok = F.col("Source").isin(*REVENUE_SOURCES)
    if settings.corrected:
        sums = own_invoices(tenants, invoices, settings).groupBy("er_id", "contact_id").agg(F.sum("amount").alias("revenue"))
        revenue = F.col("revenue")
        out = first_leads.join(sums, ["er_id", "contact_id"], "left")
    else:
        ok = source_ok & status.isin(*FIRST_INVOICE_STATUSES, "")
        sums = invoices.filter(ok).groupBy(F.col("ContactID").alias("contact_id")).agg(F.sum(amount).alias("s"))
        tenant_rows = tenants.groupBy("er_id").agg(F.count(F.lit(1)).alias("t_rows"))
        contact_rows = (
            contacts.select("uid", F.col("ContactID").alias("contact_id"))
            .join(org_bridge.withColumnRenamed("external_id", "uid"), "uid")
            .groupBy("er_id", "contact_id")
            .agg(F.count(F.lit(1)).alias("c_rows"))
        )
        out = (
            first_leads.join(sums, "contact_id", "left")
            .join(tenant_rows, "er_id", "left")
            .join(contact_rows, ["er_id", "contact_id"], "left")
        )
        m = F.greatest(F.coalesce(F.col("t_rows"), F.lit(1)) * F.coalesce(F.col("c_rows"), F.lit(1)), F.lit(1))
        revenue = F.col("s") * m
    cols = [c for c in first_leads.columns]
    return out.select(*cols, revenue.cast("decimal(38,2)").alias("revenue"))
