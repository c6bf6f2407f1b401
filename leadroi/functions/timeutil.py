"""Time helpers. Raw event times are UTC wall times (timestamp_ntz)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_local(utc: Column, zone: str) -> Column:
    """UTC wall time to the wall time of ``zone``, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_utc(local: Column, zone: str) -> Column:
    """Wall time of ``zone`` back to UTC (the earlier instant when the clock repeats)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def month_start(value: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(value), "month")


def yyyymmdd(text: Column) -> Column:
    """Date from the first eight characters of a ``yyyyMMdd...`` text; NULL if not a date."""
    return F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, exact and zone independent."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts) * 1000000
    return days * 86_400_000_000 + minutes * 60_000_000 + seconds.cast("long")
