"""Email and browser-id clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix the analytics cookie puts before the browser id: GA1.<digit>.
CLIENT_ID_PREFIX = r"GA1\.[0-9]\."


def strip_client_prefix(value: Column) -> Column:
    """Remove every ``GA1.<digit>.`` from a browser id; NULL stays NULL."""
    return F.regexp_replace(value, CLIENT_ID_PREFIX, "")


def visitor_key(client_id: Column, spread: Column) -> Column:
    """The browser id to join on.  Rows without one get keys that no visitor has, by `spread`, so they don't meet in one task."""
    return F.coalesce(client_id, F.concat(F.lit("\0"), F.xxhash64(spread).cast("string")))


def trim_spaces(value: Column) -> Column:
    """Leading and trailing spaces only; tabs and case are kept."""
    return F.trim(value)


def normal_email(value: Column) -> Column:
    """Lower case without surrounding white space; a blank result is NULL."""
    cleaned = F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def split_list(value: Column, delimiter: str = ",") -> Column:
    """Entries of an id list, each trimmed of spaces, empty entries removed."""
    parts = F.transform(F.split(value, _regex_literal(delimiter)), lambda e: F.trim(e))
    return F.filter(parts, lambda e: e != "")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
