"""Rule tables of the title workflow as literal-map Column lookups.

Every table is matched on normalised text (trimmed, lower case) so that the
dirty spellings of the extracts land on the right entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terratitle.functions.geography import literal_map
from terratitle.functions.text import col, norm

# Owner types of ownership rights, in their output spelling.
OWNER_TYPES: tuple[str, ...] = ("Mineral", "Royalty", "WI", "NPRI", "Surface", "ORRI", "Coal")

# Title rank a title product provides: 1 opinion, 2 abstract, 3 targeted scope; 4 nothing.
AVAILABLE_RANK: dict[int, tuple[str, ...]] = {
    1: ("Certified", "Bringdown-Certified", "Standup Title Opinion", "Revision", "Upgrade", "SUTO Revision"),
    2: ("Standup Abstract", "Abstract", "Bringdown-Abstract", "Targeted Scope Revision", "Standup Abstract Revision"),
    3: ("Targeted Scope Abstract", "Limited Scope-Abstract", "Quarter - SUTO"),
}
NO_TITLE_RANK = 4

# Published order of title workflow statuses (NULL is 1, any other text 12).
WORKFLOW_RANK: dict[str, int] = {
    "Needs Inventoried": 2,
    "Requires Analyst Evaluation": 3,
    "In Ordering Queue": 4,
    "Waiting on Vendor": 5,
    "Waiting on Heirship": 6,
    "Pending Review": 7,
    "In Progress": 8,
    "Pending GIS Update": 9,
    "Review Delayed": 10,
    "Title Complete": 11,
}
WORKFLOW_NULL_RANK = 1
WORKFLOW_OTHER_RANK = 12

# Heirship research rate per county; counties not listed use the default.
HEIRSHIP_RATES: dict[str, str] = {
    "Allegheny": "0.002",
    "Fayette": "0.005",
    "Greene": "0.009",
    "Marion": "0.063",
    "Marshall": "0.009",
    "Washington": "0.005",
    "Wetzel": "0.143",
}
HEIRSHIP_DEFAULT_RATE = "0.001"
HEIRSHIP_BASE_COST = 10200

# Order types that never count as title on hand.
NON_TITLE_ORDER_TYPES: tuple[str, ...] = ("Coal Title", "Surface Title")


def owner_type(record_type: Column | str) -> Column:
    """Record type trimmed and matched ignoring case to an owner type, else NULL."""
    return literal_map({t.lower(): t for t in OWNER_TYPES})[norm(record_type)]


def available_rank(order_type: Column | str) -> Column:
    """Title rank an order type provides; 4 for anything else or NULL."""
    table = {name.lower(): rank for rank, names in AVAILABLE_RANK.items() for name in names}
    return F.coalesce(literal_map(table)[norm(order_type)], F.lit(NO_TITLE_RANK)).cast("int")


def workflow_rank(status: Column | str) -> Column:
    """Published rank of a workflow status: NULL 1, listed values 2-11, other 12."""
    c = col(status)
    table = {name.lower(): rank for name, rank in WORKFLOW_RANK.items()}
    return (
        F.when(c.isNull(), F.lit(WORKFLOW_NULL_RANK))
        .otherwise(F.coalesce(literal_map(table)[norm(c)], F.lit(WORKFLOW_OTHER_RANK)))
        .cast("int")
    )


def heirship_rate(county: Column | str) -> Column:
    """Heirship rate of a clean county name as decimal(6,3)."""
    table = {k: v for k, v in HEIRSHIP_RATES.items()}
    return F.coalesce(literal_map(table)[col(county)], F.lit(HEIRSHIP_DEFAULT_RATE)).cast("decimal(6,3)")
