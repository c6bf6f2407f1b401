"""Run settings shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

ORIGINAL = "original"
CORRECTED = "corrected"

# Organisation id of the agency's own books, and the product codes of its SEO retainers.
AGENCY_UID = "5f0c2a9e-0d3b-4c71-9a6e-2b8d41c7e013"
RETAINER_PRODUCT_CODES = ("P-SEO01", "P-SEO02", "P-SEO03", "P-NET01", "P-NET02", "P-NET02.1")


@dataclass(frozen=True)
class Settings:
    """Parameters of one report run.

    mode: ``original`` keeps the original report's matching and costing rules, quirks
    included; ``corrected`` applies the fixes documented in the README.
    """

    mode: str = ORIGINAL
    time_zone: str = "Australia/Melbourne"
    cost_divisor: float = 0.75
    agency_uid: str = AGENCY_UID
    retainer_product_codes: tuple[str, ...] = field(default=RETAINER_PRODUCT_CODES)
    list_delimiter: str = ","
    month: dt.date = dt.date(2022, 6, 1)

    def __post_init__(self) -> None:
        if self.mode not in (ORIGINAL, CORRECTED):
            raise ValueError(f"unknown mode {self.mode!r}")
        if self.cost_divisor <= 0:
            raise ValueError("cost_divisor must be positive")
        object.__setattr__(self, "month", self.month.replace(day=1))

    @property
    def corrected(self) -> bool:
        return self.mode == CORRECTED

    def with_mode(self, mode: str) -> "Settings":
        return replace(self, mode=mode)

    def for_month(self, month: dt.date) -> "Settings":
        return replace(self, month=month)
