"""DuckDB SQL fragments shared by the plain-SQL statements of the queries.

Each statement says independently, in plain SQL over the raw tables,
what a query returns; tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from terratitle.functions.geography import COUNTIES

# The county table as a VALUES list: (prefix 'SS-CCC', state, county).
COUNTY_VALUES = ", ".join(f"('{s}-{c}', '{st}', '{name}')" for s, st, c, name in COUNTIES)


def norm(x: str) -> str:
    return f"lower(trim({x}))"


def budget_base(x: str) -> str:
    return f"split_part({x}, '_', 1)"


def review_base(x: str) -> str:
    return f"(CASE WHEN strpos({x}, '_') > 0 THEN substr({x}, 1, length({x}) - 2) ELSE {x} END)"


def link_state(x: str) -> str:
    return (
        f"(CASE substr(trim({x}), 1, 2) WHEN '42' THEN 'PA' WHEN '54' THEN 'WV' WHEN '39' THEN 'OH' END)"
    )


def clean_state(x: str) -> str:
    up = f"upper(trim({x}))"
    return (
        f"nullif(CASE {up} WHEN 'PENNSYLVANIA' THEN 'PA' WHEN 'WEST VIRGINIA' THEN 'WV' "
        f"WHEN 'OHIO' THEN 'OH' WHEN 'KENTUCKY' THEN 'KY' ELSE {up} END, '')"
    )


def clean_county(x: str) -> str:
    squeezed = f"regexp_replace(trim({x}), ' +', ' ', 'g')"
    stripped = f"trim(regexp_replace({squeezed}, '(^| )county$', '', 'i'))"
    words = f"string_split(lower({stripped}), ' ')"
    titled = f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    return f"nullif({titled}, '')"


def owner_key(x: str) -> str:
    return f"upper(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"


def owner_type(x: str) -> str:
    return (
        f"(CASE {norm(x)} WHEN 'mineral' THEN 'Mineral' WHEN 'royalty' THEN 'Royalty' WHEN 'wi' THEN 'WI' "
        f"WHEN 'npri' THEN 'NPRI' WHEN 'surface' THEN 'Surface' WHEN 'orri' THEN 'ORRI' WHEN 'coal' THEN 'Coal' END)"
    )
