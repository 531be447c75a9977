"""Joins against small lookup sides whose keys are few and hot.

Joining a large table to a lookup keyed by county, plan year or staff
account on those keys would hash every row of a busy county (or of the bulk
loading account) into one shuffle partition.  When the lookup side is proven
small, by counting at most ``max_rows + 1`` of its rows, it is broadcast so
the large side is never shuffled on the hot key; beyond the bound the join is
left to the planner and AQE's skew-join splitting.  Count only sides that are
cheap to compute (aggregates of the fixed forecast and staff tables); sides
derived from the large tables are bounded by construction instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds on lookup sizes: counties x plan years, staff accounts.
RATE_CARD_ROWS = 100_000
STAFF_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows."""
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
