"""Parcel link parsing: split suffixes, bases and the well-formed pattern.

A parcel link is ``SS-CCC-local[_n]``: two-digit state code, three-digit county
code, local id and an optional split suffix.  The reports use two notions of
the base parcel of a split piece:

* budget base - the text before the first ``_`` (``42-059-7_12`` -> ``42-059-7``)
* review base - the link minus its last two characters when it contains ``_``
  (``42-059-7_12`` -> ``42-059-7_``, ``42-059-7_1`` -> ``42-059-7``)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terratitle.functions.text import col

# A well-formed link, checked after trimming surrounding spaces.
LINK_PATTERN = r"^[0-9]{2}-[0-9]{3}-[0-9]+(_[0-9]+)?$"


def budget_base(link: Column | str) -> Column:
    """Text before the first '_', or the whole link."""
    return F.substring_index(col(link), "_", 1)


def review_base(link: Column | str) -> Column:
    """The link without its last two characters if it contains '_', else the link."""
    c = col(link)
    return F.when(F.instr(c, "_") > 0, c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def well_formed_link(link: Column | str) -> Column:
    """True when the trimmed link matches SS-CCC-local[_n]; NULL for a NULL link."""
    return F.trim(col(link)).rlike(LINK_PATTERN)
