"""Policies that parameterise the shared pipelines.

The two ownership reviews (ahead of first sales, and ahead of horizontal
drilling for wells with an open wellbore clearance) and the title budget read
the same overlays with different rules; each rule set is a frozen dataclass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Well statuses whose wells no longer need title work for a review.
REVIEW_EXCLUDED_STATUSES: tuple[str, ...] = (
    "0_Tentative",
    "6_Frac Completed",
    "7_Producing",
    "8_Temporary Abandoned",
    "9_Abandoned",
    "10_Long Term Shut-In",
)
# The budget also plans for tentative wells.
BUDGET_EXCLUDED_STATUSES: tuple[str, ...] = REVIEW_EXCLUDED_STATUSES[1:]

# Owner types that the two reviews split between them.
MINERAL_AND_WI: tuple[str, ...] = ("Mineral", "WI")

AS_OF = dt.date(2023, 6, 30)
# The earlier day that the budget of AS_OF is compared with.
SINCE = dt.date(2022, 12, 31)


@dataclass(frozen=True)
class UnitPolicy:
    """Which well-unit overlaps count: min length, well statuses, producing units."""

    name: str
    excluded_statuses: tuple[str, ...]
    drop_producing_units: bool
    min_length: float = 25.0


@dataclass(frozen=True)
class ReviewPolicy:
    """Rules of one ownership review."""

    name: str
    category: str
    milestone: str
    units: UnitPolicy
    needs_open_clearance: bool
    review_offset: tuple[str, int]
    short_term_offset: tuple[str, int]
    evaluation_offset: tuple[str, int] = ("months", -36)
    # Owner types counted for ownership density: "other" = all but Mineral and WI.
    density_types: str = "other"
    # Owner types counted for analyst throughput.
    throughput_types: str = "other"


TIL_UNITS = UnitPolicy("til", REVIEW_EXCLUDED_STATUSES, drop_producing_units=False)
WBCO_UNITS = UnitPolicy("wbco", REVIEW_EXCLUDED_STATUSES, drop_producing_units=True)
BUDGET_UNITS = UnitPolicy("budget", BUDGET_EXCLUDED_STATUSES, drop_producing_units=True)

UNIT_POLICIES: dict[str, UnitPolicy] = {p.name: p for p in (TIL_UNITS, WBCO_UNITS, BUDGET_UNITS)}

TIL = ReviewPolicy(
    name="til",
    category="TIL",
    milestone="First_Sales",
    units=TIL_UNITS,
    needs_open_clearance=False,
    review_offset=("days", -75),
    short_term_offset=("days", -60),
    density_types="other",
    throughput_types="other",
)
WBCO = ReviewPolicy(
    name="wbco",
    category="WBCO",
    milestone="Horizontal_Drilling",
    units=WBCO_UNITS,
    needs_open_clearance=True,
    review_offset=("months", -24),
    short_term_offset=("months", -18),
    density_types="mineral_wi",
    throughput_types="all",
)
REVIEW_POLICIES: dict[str, ReviewPolicy] = {"til": TIL, "wbco": WBCO}


@dataclass(frozen=True)
class NeedPolicy:
    """Required title rank (1 strongest .. 4 none) per exposure tier, acreage, state and lease."""

    name: str
    tier1_small: int
    tier1_other: int
    tier2_small: int
    tier2_large: int
    tier2_wv: int
    tier3_large: int
    tier3_small_leased: int
    tier3_small_unleased: int
    small_acres: float = 5.0
    key_suffix: str = ""
    label: str = ""


# Budget scenarios: Current, Ideal, Medium and the disabled Medium Low.
CURRENT = NeedPolicy("Current", 3, 1, 3, 1, 1, 2, 3, 4, key_suffix="-Current-(Reduced)", label="Current (Reduced)")
IDEAL = NeedPolicy("Ideal", 1, 1, 1, 1, 1, 2, 2, 2, key_suffix="-Ideal", label="Ideal")
MEDIUM = NeedPolicy("Medium", 3, 1, 3, 1, 1, 2, 3, 3, key_suffix="-Medium", label="Medium")
MEDIUM_LOW = NeedPolicy("Medium Low", 1, 1, 3, 3, 1, 3, 3, 3, key_suffix="-Medium-Low", label="Medium Low")

SCENARIOS: tuple[NeedPolicy, ...] = (CURRENT, IDEAL, MEDIUM, MEDIUM_LOW)
BUDGET_SCENARIOS: tuple[NeedPolicy, ...] = (CURRENT, IDEAL, MEDIUM)


@dataclass(frozen=True)
class WorkdayPolicy:
    """Working days left in a review year, counted from an as-of date."""

    year_end: dt.date = dt.date(2023, 12, 31)
    ratio: str = "0.6876"
    full_year: int = 251


@dataclass(frozen=True)
class TeamRule:
    """Assign ``team`` when the ``side`` person's full name is in ``names``.

    With ``names`` left empty and ``top_level`` set, the rule matches when that
    person is a contact with no manager of their own.
    """

    side: str
    team: str
    names: tuple[str, ...] = ()
    top_level: bool = False


DEFAULT_TEAM_RULES: tuple[TeamRule, ...] = (TeamRule("manager", "Title Team Leaders", top_level=True),)


@dataclass(frozen=True)
class DonorRule:
    """A recipient county that borrows missing density figures from a donor county."""

    state: str = "PA"
    recipient: str = "Clinton"
    donor: str = "Lycoming"


@dataclass(frozen=True)
class ProductivityPolicy:
    since: dt.datetime = dt.datetime(2021, 1, 1)
    types: tuple[str, ...] = MINERAL_AND_WI
    excluded_suffix: str = " (Inactive)"
    rules: tuple[TeamRule, ...] = field(default=DEFAULT_TEAM_RULES)
