"""Channel rule sets, kept as data.

Each rule set is an ordered list of (label, test); the first true test wins and a
test on NULL counts as false.  ``src`` and ``med`` are the lower-cased source and
medium; other fields are compared as stored.

* TRAFFIC  (T) classifies web-analytics traffic rows for the cost ledger.
* SESSION  (S) labels a visitor session.
* LAST_TOUCH (L) labels the session that gets credit for a conversion.  It differs
  from S on purpose: unpaid social traffic is credited to LinkedIn, and it has no
  Display or Email label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PAID_MEDIA = ("cpc", "ppc")
SOCIAL_SOURCES = ("facebook", "instagram", "linkedin", "lnkd.in")
DISPLAY_MEDIA = ("display", "cpm", "banner")
DIRECT_MEDIA = ("(not set)", "(none)")
DEFAULT_LABEL = "Other"


@dataclass(frozen=True)
class Fields:
    source: Column
    medium: Column
    channel: Column | None = None
    network: Column | None = None

    @property
    def src(self) -> Column:
        return F.lower(self.source)

    @property
    def med(self) -> Column:
        return F.lower(self.medium)


Test = Callable[[Fields], Column]


def organic(f: Fields) -> Column:
    return f.medium == "organic"


def paid_facebook(f: Fields) -> Column:
    return (f.src.contains("facebook") | (f.src == "social")) & f.med.isin(*PAID_MEDIA)


def paid_linkedin(f: Fields) -> Column:
    return f.src.contains("linkedin") & f.med.isin(*PAID_MEDIA)


def social(f: Fields) -> Column:
    hit = f.src.contains(SOCIAL_SOURCES[0])
    for name in SOCIAL_SOURCES[1:]:
        hit = hit | f.src.contains(name)
    return hit | (f.src == "social") | (f.med == "social")


def google_ads_traffic(f: Fields) -> Column:
    return (f.src == "google") & f.medium.isin(*PAID_MEDIA) & (f.network != "Content")


def google_ads_traffic_any_network(f: Fields) -> Column:
    """As google_ads_traffic, but a missing network does not block the label."""
    return (f.src == "google") & f.medium.isin(*PAID_MEDIA) & (f.network.isNull() | (f.network != "Content"))


def direct_traffic(f: Fields) -> Column:
    return (f.source == "(direct)") & f.medium.isin(*DIRECT_MEDIA)


def display_traffic(f: Fields) -> Column:
    return f.medium.isin(*DISPLAY_MEDIA) | (f.network == "Content")


def email(f: Fields) -> Column:
    return f.medium == "email"


def google_paid_search(f: Fields) -> Column:
    return (f.src == "google") & f.channel.contains("Paid Search")


def direct_channel(f: Fields) -> Column:
    return f.channel == "Direct"


def direct_or_display_channel(f: Fields) -> Column:
    return f.channel.isin("Direct", "Display")


# A label of None means "use the stored channel value".
Rule = tuple[str | None, Test]

TRAFFIC: Sequence[Rule] = (
    ("SEO", organic),
    ("Facebook Ads", paid_facebook),
    ("LinkedIn", paid_linkedin),
    ("Social", social),
    ("Google Ads", google_ads_traffic),
    ("Direct", direct_traffic),
    ("Display", display_traffic),
    ("Email", email),
)

TRAFFIC_CORRECTED: Sequence[Rule] = tuple(
    (label, google_ads_traffic_any_network if test is google_ads_traffic else test) for label, test in TRAFFIC
)

SESSION: Sequence[Rule] = (
    ("SEO", organic),
    ("Facebook Ads", paid_facebook),
    ("LinkedIn", paid_linkedin),
    ("Social", social),
    ("Google Ads", google_paid_search),
    (None, direct_or_display_channel),
    ("Email", email),
)

LAST_TOUCH: Sequence[Rule] = (
    ("SEO", organic),
    ("Facebook Ads", paid_facebook),
    ("LinkedIn", paid_linkedin),
    ("LinkedIn", social),
    ("Google Ads", google_paid_search),
    ("Direct", direct_channel),
)


def classify(rules: Sequence[Rule], fields: Fields) -> Column:
    """Build the ``CASE WHEN`` chain of a rule set."""
    out = None
    for label, test in rules:
        value = fields.channel if label is None else F.lit(label)
        out = F.when(test(fields), value) if out is None else out.when(test(fields), value)
    return out.otherwise(F.lit(DEFAULT_LABEL))


def labels(rules: Sequence[Rule]) -> list[str]:
    """Every label a rule set can produce, sorted."""
    found = {label for label, _ in rules if label is not None}
    if any(label is None for label, _ in rules):
        found.update({"Direct", "Display"})
    found.add(DEFAULT_LABEL)
    return sorted(found)
