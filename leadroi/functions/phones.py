"""Phone match keys.

All rules strip leading zeros from a run of digits and call the rest ``n``.  A
national Australian number (``n`` starts with 2, 3, 4, 7 or 8) gets the country code
``61`` in front, so ``0412 345 678`` and ``+61 412 345 678`` meet on ``61412345678``.
The rules differ in which digits they look at and whether ``n`` must be nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First digit of an Australian national number that takes the 61 prefix.
LOCAL_FIRST_DIGITS = "23478"
NATIONAL_LENGTH = 9


def _national(digits: Column) -> Column:
    return F.regexp_replace(digits, "^0+", "")


def _is_local(n: Column, need_nine: bool) -> Column:
    starts = n.rlike(f"^[{LOCAL_FIRST_DIGITS}]")
    if need_nine:
        return starts & (F.length(n) == NATIONAL_LENGTH)
    return starts


def all_digits(value: Column) -> Column:
    """Every ASCII digit of the text, joined in order ('' when there is none)."""
    return F.regexp_replace(value, "[^0-9]", "")


def has_digit(value: Column) -> Column:
    return value.rlike("[0-9]")


def rule_a(value: Column) -> Column:
    """Customer phones: only a value made of digits alone is normalised.

    Formatted text (spaces, dashes, a plus sign) is kept exactly as typed.
    """
    n = _national(value)
    return F.when(value.rlike("^[0-9]+$") & _is_local(n, True), F.concat(F.lit("61"), n)).otherwise(value)


def rule_b(value: Column, need_nine: bool = False) -> Column:
    """Uploaded sales: white space removed, then the first run of digits.

    With ``need_nine`` false (the original rule) any local-looking run is prefixed,
    so ``0412-345-678`` gives ``61412``.
    """
    run = F.regexp_extract(F.regexp_replace(value, r"\s+", ""), "[0-9]+", 0)
    n = _national(run)
    return F.when(_is_local(n, need_nine), F.concat(F.lit("61"), n)).otherwise(run)


def rule_c(value: Column) -> Column:
    """Forms (and corrected customers and callers): all digits of the value."""
    d = all_digits(value)
    n = _national(d)
    return F.when(_is_local(n, True), F.concat(F.lit("61"), n)).otherwise(d)
