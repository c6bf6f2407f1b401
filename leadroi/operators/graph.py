"""People across customers, sales and leads: connected components of shared keys.

Rows that share a phone key, an email or a browser id belong to one person.  Each key links its
rows to one of them, never to each other: a switchboard number on ten thousand customers is ten
thousand links, not fifty million.  Groups are found on row numbers, in rounds that join nodes
into one, so each round has a smaller graph than the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadroi.functions import phones, text
from leadroi.sources.storage import stored

#: Columns of the raw tables that hold keys, by the kind of key.
CONTACT_KEYS = {
    "phone": ("phone_number_default", "phone_number_ddi", "phone_number_mobile", "phone_number_fax"),
    "email": ("EmailAddress",),
}
SALE_KEYS = {"phone": ("mobile_number", "land_line", "secondary_phone_number"), "email": ("email", "secondary_email")}
CALL_KEYS = {"phone": ("caller",), "client": ("googleClientId",)}
FORM_KEYS = {"phone": ("caller",), "email": ("email",), "client": ("googleClientId",)}
#: So few links are left to a single task: a round over the cluster would take longer than all of them.
LAST_LINKS = 100_000


def _key(kind: str, raw: Column) -> Column:
    """The key that a raw value stands for, or null."""
    if kind == "phone":
        return F.when((F.lower(F.trim(raw)) != "anonymous") & phones.has_digit(raw), phones.rule_c(raw))
    if kind == "email":
        return text.normal_email(raw)
    client = text.strip_client_prefix(raw)
    return F.when(client != "", client)


def _people(rows: DataFrame, prefix: str, name: str, keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """(er_id, node, keys) of each row; keys is an array of (kind, value)."""
    found = [F.struct(F.lit(kind).alias("kind"), _key(kind, F.col(c)).alias("value")) for kind, columns in keys.items() for c in columns]
    return rows.select("er_id", F.concat(F.lit(prefix), F.col(name)).alias("node"), F.array(*found).alias("keys"))


def identity_rows(
    contacts: DataFrame, org_bridge: DataFrame, sales: DataFrame, calls: DataFrame, call_bridge: DataFrame, forms: DataFrame
) -> DataFrame:
    """(er_id, node, keys) of every customer, sale, call and form of every tenant."""
    contacts = contacts.join(org_bridge.withColumnRenamed("external_id", "uid"), "uid")
    calls = calls.join(call_bridge.withColumnRenamed("external_id", "account"), "account")
    rows = (
        _people(contacts, "contact:", "ContactID", CONTACT_KEYS)
        .union(_people(sales, "sale:", "uid", SALE_KEYS))
        .union(_people(calls, "call:", "uid", CALL_KEYS))
        .union(_people(forms, "form:", "submissionId", FORM_KEYS))
    )
    return rows.filter(F.col("er_id").isNotNull() & F.col("node").isNotNull())


def _last_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, root) of the links (a, b) of one task."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    yield pd.DataFrame([(node, root(node)) for node in list(above)], columns=["node", "root"], dtype="int64")


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) of every node that links (a, b) tie to another: nodes tied directly or through others share a root.

    Nodes are whole numbers.  In each round every node joins the first of its neighbours in the
    round's order, or stays if it comes first itself; the nodes that were joined and the links
    between them are the next round's graph.  The first order is that of the numbers, which folds
    stars at once; random ones follow, under which a chain of any kind shrinks by a constant share.
    The last links, of a bounded number, are settled in one task.
    """
    ordered = lambda df: stored(df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct())
    links = ordered(links)
    joined = []
    while links.count() > LAST_LINKS:
        place = (lambda c, turn=len(joined): F.xxhash64(c, F.lit(turn))) if joined else F.col
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        first = both.groupBy("node").agg(F.min_by("near", place("near")).alias("near"))
        level = stored(first.select("node", F.when(place("near") < place("node"), F.col("near")).otherwise(F.col("node")).alias("root")))
        joined.append(level)
        for end in ("a", "b"):
            links = links.join(level.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = ordered(links)
    groups = links.coalesce(1).mapInPandas(_last_groups, "node long, root long")
    for level in reversed(joined):
        later = stored(groups).select(F.col("node").alias("root"), F.col("root").alias("last"))
        groups = level.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return groups


def connected_components(rows: DataFrame) -> DataFrame:
    """(er_id, node, component) from rows (er_id, node, keys): component is the smallest node text connected to a node.

    Rows of one tenant are connected if they share a node text or a key (kind, value); null values connect nothing.
    """
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    own = F.array(F.struct(F.lit("node").alias("kind"), F.col("node").alias("value")))
    held = rows.select("row", "er_id", F.explode(F.array_distinct(F.concat("keys", own))).alias("key")).filter("key.value is not null")
    held = held.select("row", "er_id", "key.*")
    key = ["er_id", "kind", "value"]
    shared = held.groupBy(*key).agg(F.min("row").alias("first"), F.max("row").alias("last")).filter("first != last").drop("last")
    links = held.join(shared, key).select(F.col("first").alias("a"), F.col("row").alias("b"))
    roots = stored(linked_groups(links))
    named = rows.select("row", "er_id", "node").join(roots.withColumnRenamed("node", "row"), "row", "left")
    named = named.select("er_id", "node", F.coalesce("root", "row").alias("root")).distinct()
    smallest = named.groupBy("root").agg(F.min("node").alias("component"))
    return named.join(smallest, "root").select("er_id", "node", "component")
