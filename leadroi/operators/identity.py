"""Identity and lead preparation: tenant lookup, phone and email keys, leads, first invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadroi.functions import phones, text
from leadroi.functions.timeutil import to_local
from leadroi.settings import Settings

ORGANISATION = "organisation"
CALL_ACCOUNT = "call_account"
AGENCY_CONTACT = "agency_contact"

CONTACT_PHONE_COLUMNS = ("phone_number_default", "phone_number_ddi", "phone_number_mobile", "phone_number_fax")
SALE_PHONE_COLUMNS = ("mobile_number", "land_line", "secondary_phone_number")
SALE_EMAIL_COLUMNS = ("email", "secondary_email")
# Invoice statuses that make a customer count as converted ('' and NULL included).
FIRST_INVOICE_STATUSES = ("PAID", "AUTHORISED")
REVENUE_SOURCES = ("Invoices", "Credit Notes")


# --------------------------------------------------------------------------- tenants

def tenant_lists(tenants: DataFrame, kind: str) -> DataFrame:
    """(er_id, id_list): the id-list text of each tenant for one kind of external id."""
    column = {
        ORGANISATION: F.coalesce("xe_id", "my_id"),
        CALL_ACCOUNT: F.col("wj_id"),
        AGENCY_CONTACT: F.col("xero_contact_id"),
    }[kind]
    return tenants.select("er_id", column.alias("id_list")).filter(F.col("id_list").isNotNull())


def all_substrings(lists: DataFrame) -> DataFrame:
    """(er_id, external_id) for every substring of every list text, '' included.

    The tenant dimension alone decides its size, so a stream of facts can join it on
    equality without knowing the ids in advance.
    """
    cut = lists.select("er_id", "id_list", F.explode(F.sequence(F.lit(0), F.length("id_list"))).alias("len"))
    pos = cut.select("er_id", "id_list", "len",
                     F.explode(F.sequence(F.lit(1), F.length("id_list") - F.col("len") + 1)).alias("pos"))
    return pos.select("er_id", F.substring("id_list", F.col("pos"), F.col("len")).alias("external_id")).distinct()


def substring_cuts(ids: DataFrame, lists: DataFrame) -> DataFrame:
    """(er_id, external_id): the substrings of each list text whose lengths occur among the ids.

    Facts joined to these on equality reach every tenant whose list contains them,
    so the substring test becomes an equi-join: no nested loop or cartesian product,
    and the work grows with the total list length times the number of distinct id
    lengths, not with ids times tenants.  The ids are read once, for their lengths.
    """
    lengths = ids.select(F.length("external_id").alias("len")).filter(F.col("len").isNotNull()).distinct()
    return (
        lists.select("er_id", "id_list", F.explode(F.sequence(F.lit(0), F.length("id_list"))).alias("len"))
        .join(lengths, "len")
        .select(
            "er_id",
            "len",
            F.explode(F.sequence(F.lit(1), F.length("id_list") - F.col("len") + 1)).alias("pos"),
            "id_list",
        )
        .select("er_id", F.substring(F.col("id_list"), F.col("pos"), F.col("len")).alias("external_id"))
        .distinct()
    )


def substring_bridge(ids: DataFrame, lists: DataFrame) -> DataFrame:
    """(er_id, external_id) for every seen id and every list text that contains it."""
    ids = ids.select(F.col("external_id")).filter(F.col("external_id").isNotNull()).distinct()
    return ids.join(substring_cuts(ids, lists), "external_id").select("er_id", "external_id").distinct()


def list_entries(lists: DataFrame, delimiter: str = ",") -> DataFrame:
    """(er_id, external_id): every trimmed, non-empty entry of each tenant's list."""
    return lists.select("er_id", F.explode(text.split_list(F.col("id_list"), delimiter)).alias("external_id")).distinct()


def membership_bridge(ids: DataFrame, lists: DataFrame, delimiter: str = ",") -> DataFrame:
    """(er_id, external_id) where the id equals one trimmed entry of the tenant's list."""
    entries = lists.select("er_id", F.explode(text.split_list(F.col("id_list"), delimiter)).alias("external_id"))
    ids = ids.select("external_id").filter(F.col("external_id").isNotNull() & (F.col("external_id") != "")).distinct()
    return ids.join(entries, "external_id").select("er_id", "external_id").distinct()


def bridge(ids: DataFrame, tenants: DataFrame, kind: str, settings: Settings, seen_only: bool = True) -> DataFrame:
    """Tenant lookup for one kind of external id, by substring or, corrected, by membership.

    With ``seen_only`` the rows are limited to ids that occur in ``ids``.  Without it
    the lookup may hold extra (er_id, external_id) rows that no fact carries, which an
    equi-join from the facts never meets; it then reads the facts only for the id
    lengths (substring mode) or not at all (membership mode).
    """
    lists = tenant_lists(tenants, kind)
    if settings.corrected:
        if seen_only:
            return membership_bridge(ids, lists, settings.list_delimiter)
        return list_entries(lists, settings.list_delimiter)
    if seen_only:
        return substring_bridge(ids, lists)
    return substring_cuts(ids.filter(F.col("external_id").isNotNull()), lists)


def organisation_ids(contacts: DataFrame) -> DataFrame:
    return contacts.select(F.col("uid").alias("external_id"))


def call_account_ids(calls: DataFrame) -> DataFrame:
    return calls.select(F.col("account").alias("external_id"))


def agency_contact_ids(invoices: DataFrame, settings: Settings) -> DataFrame:
    return invoices.filter(F.col("uid") == settings.agency_uid).select(F.col("ContactID").alias("external_id"))


def tenant_bridge(
    tenants: DataFrame, contacts: DataFrame, calls: DataFrame, invoices: DataFrame, settings: Settings
) -> DataFrame:
    """(er_id, id_kind, external_id) for the three kinds of external id seen in the facts."""
    parts = [
        (ORGANISATION, organisation_ids(contacts)),
        (CALL_ACCOUNT, call_account_ids(calls)),
        (AGENCY_CONTACT, agency_contact_ids(invoices, settings)),
    ]
    out = None
    for kind, ids in parts:
        b = bridge(ids, tenants, kind, settings).select("er_id", F.lit(kind).alias("id_kind"), "external_id")
        out = b if out is None else out.unionByName(b)
    return out


# --------------------------------------------------------------------------- keys

def contact_phone_keys(contacts: DataFrame, settings: Settings) -> DataFrame:
    """(uid, contact_id, phone): distinct phone keys of accounting customers.

    The original rule A normalises only all-digit values; corrected mode applies rule C
    and drops values without a digit.
    """
    long = melt(contacts, ["uid", "ContactID"], CONTACT_PHONE_COLUMNS).filter(F.col("raw") != "")
    if settings.corrected:
        long = long.filter(phones.has_digit(F.col("raw")))
        key = phones.rule_c(F.col("raw"))
    else:
        key = phones.rule_a(F.col("raw"))
    return long.select("uid", F.col("ContactID").alias("contact_id"), key.alias("phone")).distinct()


SALE_COLUMNS = ("sale_id", "er_id", "client_name", "sale_date", "revenue")


def melt(df: DataFrame, ids: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per input row and listed column, the value in ``raw``; NULL values dropped.

    Built on ``explode(array(...))``, which stays inside whole-stage code generation
    together with the key rules below.
    """
    return df.select(*ids, F.explode(F.array(*columns)).alias("raw")).filter(F.col("raw").isNotNull())


def _sale_columns() -> list[Column]:
    return [F.col("uid").alias("sale_id"), "er_id", "client_name", "sale_date", "revenue"]


def sale_phone_keys(sales: DataFrame, settings: Settings) -> DataFrame:
    """One row per sale row and phone column holding a digit, keyed by rule B."""
    ids = ["uid", "er_id", "client_name", "sale_date", "revenue"]
    long = melt(sales, ids, SALE_PHONE_COLUMNS).filter(phones.has_digit(F.col("raw")))
    key = phones.rule_b(F.col("raw"), need_nine=settings.corrected)
    return long.select(*_sale_columns(), key.alias("phone"))


def sale_email_keys(sales: DataFrame, settings: Settings) -> DataFrame:
    """One row per sale row and non-blank email column.

    The original rules keep the value as typed; corrected mode lower-cases and trims it,
    and drops values that are blank afterwards.
    """
    ids = ["uid", "er_id", "client_name", "sale_date", "revenue"]
    long = melt(sales, ids, SALE_EMAIL_COLUMNS)
    if settings.corrected:
        key = text.normal_email(F.col("raw"))
        return long.select(*_sale_columns(), key.alias("email")).filter(F.col("email").isNotNull())
    return long.filter(F.col("raw") != "").select(*_sale_columns(), F.col("raw").alias("email"))


# --------------------------------------------------------------------------- leads

def form_rows(forms: DataFrame, settings: Settings) -> DataFrame:
    """Form submissions with their derived keys, one row per submission row.

    Columns: er_id, lead_id, phone, email, attribution_method, client_id, lead_utc.
    The original rules keep only forms whose caller has a digit, keys the phone by rule C
    and trims spaces from the email; corrected mode also keeps email-only forms and
    normalises the email.
    """
    caller = F.col("caller")
    if settings.corrected:
        email = text.normal_email(F.col("email"))
        kept = forms.filter(phones.has_digit(caller) | email.isNotNull())
        phone = F.when(phones.has_digit(caller), phones.rule_c(caller))
    else:
        email = text.trim_spaces(F.col("email"))
        kept = forms.filter(phones.has_digit(caller))
        phone = phones.rule_c(caller)
    method = F.when(F.col("formName") == "Podium", F.lit("Podium")).otherwise(F.lit("Form Fill"))
    return kept.select(
        "er_id",
        F.col("submissionId").alias("lead_id"),
        phone.alias("phone"),
        email.alias("email"),
        method.alias("attribution_method"),
        text.strip_client_prefix(F.col("googleClientId")).alias("client_id"),
        F.col("leadDate").alias("lead_utc"),
    )


FORM_KEYS = ["er_id", "lead_id", "phone", "email", "attribution_method", "client_id"]
CALL_KEYS = ["er_id", "lead_id", "caller", "client_id"]


def form_leads(forms: DataFrame, settings: Settings, collapsed: bool = False) -> DataFrame:
    """Form submissions as leads, at the earliest time of each group.

    Columns: er_id, [lead_id], phone, email, attribution_method, client_id, lead_ts
    (local wall time) and lead_utc (the same instant in UTC, used for ordering).
    ``collapsed`` drops the submission id so one person's repeats collapse.
    """
    keys = [k for k in FORM_KEYS if not (collapsed and k == "lead_id")]
    return earliest(form_rows(forms, settings), keys, settings)


def call_rows(calls: DataFrame, call_bridge: DataFrame, settings: Settings) -> DataFrame:
    """Tracked calls of known tenants with their keys: er_id, lead_id, caller, client_id, lead_utc.

    ``call_bridge`` maps call accounts to tenants (external_id = account).  The
    original rules keep the caller and client id raw and drop only NULL, '' and
    'anonymous' callers; corrected mode keys callers by rule C and strips the
    client-id prefix.
    """
    caller = F.col("caller")
    if settings.corrected:
        kept = calls.filter(
            caller.isNotNull() & (F.lower(caller) != "anonymous") & phones.has_digit(caller)
        )
        caller_key = phones.rule_c(caller)
        client = text.strip_client_prefix(F.col("googleClientId"))
    else:
        kept = calls.filter(caller.isNotNull() & ~caller.isin("anonymous", ""))
        caller_key = caller
        client = F.col("googleClientId")
    tenanted = kept.join(call_bridge.withColumnRenamed("external_id", "account"), "account")
    return tenanted.select(
        "er_id",
        F.col("uid").alias("lead_id"),
        caller_key.alias("caller"),
        client.alias("client_id"),
        F.col("dateStartGMT").alias("lead_utc"),
    )


def call_leads(calls: DataFrame, call_bridge: DataFrame, settings: Settings, collapsed: bool = False) -> DataFrame:
    """Tracked calls of known tenants as leads, at the earliest time of each group."""
    keys = [k for k in CALL_KEYS if not (collapsed and k == "lead_id")]
    return earliest(call_rows(calls, call_bridge, settings), keys, settings)


def collapse(leads: DataFrame, settings: Settings) -> DataFrame:
    """Drop lead_id from earliest-time leads and keep the earliest per remaining key."""
    keys = [c for c in leads.columns if c not in ("lead_id", "lead_ts", "lead_utc")]
    return earliest(leads, keys, settings)


def earliest(prepared: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    """Earliest lead_utc per key, with its local wall time as lead_ts."""
    grouped = prepared.groupBy(*keys).agg(F.min("lead_utc").alias("lead_utc"))
    return grouped.select(*keys, to_local(F.col("lead_utc"), settings.time_zone).alias("lead_ts"), "lead_utc")


def first_invoice(invoices: DataFrame) -> DataFrame:
    """(uid, contact_id, first_invoice_date): earliest qualifying invoice per customer."""
    status = F.col("Status")
    ok = (F.col("Source") == "Invoices") & (status.isNull() | (status == "") | status.isin(*FIRST_INVOICE_STATUSES))
    return (
        invoices.filter(ok)
        .groupBy("uid", F.col("ContactID").alias("contact_id"))
        .agg(F.min("Date").alias("first_invoice_date"))
    )
