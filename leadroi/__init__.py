"""leadroi: a PySpark engine for multi-tenant lead attribution and channel return on spend.

Phone calls and web forms are matched to invoiced customers and uploaded sales, each
conversion is credited to its earliest lead and to the visitor's last-touch channel,
advertising spend and amortised retainers are merged into one cost ledger, and revenue,
cost and return are reported per business, channel and month.  Every step is a function
from DataFrames to a DataFrame built from Spark's own column functions.
"""

from leadroi.settings import Settings

__all__ = ["Settings"]
