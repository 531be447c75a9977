"""State and county from the prefix of a parcel link.

The fixed county table of the operating area, as (state code, postal code,
county code, county name).  A link's first two characters give the state and
its first six (``SS-CCC``) the county.  Lookups are literal maps evaluated
inside the expression, so no join or broadcast is involved.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from terratitle.functions.text import col

# The 17 counties of the operating area: state code, state, county code, county name.
COUNTIES: tuple[tuple[str, str, str, str], ...] = (
    ("42", "PA", "003", "Allegheny"),
    ("42", "PA", "035", "Clinton"),
    ("42", "PA", "051", "Fayette"),
    ("42", "PA", "059", "Greene"),
    ("42", "PA", "081", "Lycoming"),
    ("42", "PA", "113", "Sullivan"),
    ("42", "PA", "125", "Washington"),
    ("42", "PA", "129", "Westmoreland"),
    ("54", "WV", "017", "Doddridge"),
    ("54", "WV", "033", "Harrison"),
    ("54", "WV", "049", "Marion"),
    ("54", "WV", "051", "Marshall"),
    ("54", "WV", "061", "Monongalia"),
    ("54", "WV", "095", "Tyler"),
    ("54", "WV", "103", "Wetzel"),
    ("39", "OH", "013", "Belmont"),
    ("39", "OH", "111", "Monroe"),
)

# State code of a link prefix to postal code.
STATE_CODES: dict[str, str] = {"42": "PA", "54": "WV", "39": "OH"}

COUNTY_BY_PREFIX: dict[str, str] = {f"{s}-{c}": name for s, _, c, name in COUNTIES}
PREFIX_BY_COUNTY: dict[str, str] = {name: f"{s}-{c}-" for s, _, c, name in COUNTIES}
STATE_BY_COUNTY: dict[str, str] = {name: st for _, st, _, name in COUNTIES}


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def link_state(link: Column | str) -> Column:
    """PA, WV or OH from the first two characters of the (trimmed) link; else NULL."""
    return literal_map(STATE_CODES)[F.substring(F.trim(col(link)), 1, 2)]


def link_county(link: Column | str) -> Column:
    """County name whose 'SS-CCC' equals the first six characters of the link; else NULL."""
    return literal_map(COUNTY_BY_PREFIX)[F.substring(F.trim(col(link)), 1, 6)]


def county_prefix(county: Column | str) -> Column:
    """The 'SS-CCC-' prefix of a clean county name; NULL outside the table."""
    return literal_map(PREFIX_BY_COUNTY)[col(county)]


def county_rows() -> list[tuple[str, str]]:
    """(state, county) of every county in the table, in table order."""
    return [(st, name) for _, st, _, name in COUNTIES]
