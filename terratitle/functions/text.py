"""Text cleaning and comparison as Spark Column expressions.

The raw extracts are dirty: mixed case, surrounding and doubled spaces, long
state names and "County" suffixes.  Every comparison of category text goes
through ``norm`` (trim + lower case) so that such noise never splits a group.
All helpers are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text: the form used for case- and space-blind comparison."""
    return F.lower(F.trim(col(c)))


def _norm_value(value: str) -> str:
    return value.strip().lower()


def text_is(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and surrounding spaces (NULL stays NULL)."""
    return norm(c) == F.lit(_norm_value(value))


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and surrounding spaces."""
    return norm(c).isin([_norm_value(v) for v in values])


def text_contains(c: Column | str, fragment: str) -> Column:
    """``c`` contains ``fragment`` in any case."""
    return F.lower(col(c)).contains(fragment.lower())


def blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


# Long state names that the extracts use instead of the postal code.
STATE_NAMES = {
    "PENNSYLVANIA": "PA",
    "WEST VIRGINIA": "WV",
    "OHIO": "OH",
    "KENTUCKY": "KY",
}


def clean_state(c: Column | str) -> Column:
    """Trim, upper-case, map long state names to postal codes; empty gives NULL."""
    up = F.upper(F.trim(col(c)))
    mapped = up
    for name, code in STATE_NAMES.items():
        mapped = F.when(up == F.lit(name), F.lit(code)).otherwise(mapped)
    return blank_to_null(mapped)


def clean_county(c: Column | str) -> Column:
    """Trim, collapse inner spaces, drop a trailing word 'county', capitalise each word."""
    squeezed = F.regexp_replace(F.trim(col(c)), " +", " ")
    stripped = F.trim(F.regexp_replace(squeezed, "(?i)(^| )county$", ""))
    return blank_to_null(F.initcap(stripped))


def owner_key(c: Column | str) -> Column:
    """Owner name for matching: trimmed, inner white space collapsed, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(col(c), r"\s+", " ")))


def sorted_set(c: Column | str) -> Column:
    """Aggregate: sorted distinct non-NULL values, NULL instead of an empty list."""
    values = F.array_sort(F.collect_set(col(c)))
    return F.when(F.size(values) > 0, values)


def joined_list(value: Column | str, order: Column | str, separator: str = ",") -> Column:
    """Aggregate: all non-NULL values in ``order``, repeated ones included, joined as text; NULL without any."""
    item = F.struct(col(order).alias("order"), col(value).cast("string").alias("value"))
    items = F.array_sort(F.collect_list(F.when(col(value).isNotNull(), item)))
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, lambda i: i["value"]), separator))


def fixed_text(c: Column | str, places: int = 2) -> Column:
    """A number as text with exactly ``places`` decimals, rounded half away from zero, without a sign on zero."""
    return F.round(col(c), places).cast(f"decimal(38,{places})").cast("string")
