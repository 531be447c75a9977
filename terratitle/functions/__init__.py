"""Column expressions shared by every job: text, parcel ids, geography, rule lookups."""

from terratitle.functions.geography import (
    COUNTIES,
    county_prefix,
    county_rows,
    link_county,
    link_state,
    literal_map,
)
from terratitle.functions.lookups import (
    available_rank,
    heirship_rate,
    owner_type,
    workflow_rank,
)
from terratitle.functions.parcel_ids import LINK_PATTERN, budget_base, review_base, well_formed_link
from terratitle.functions.text import (
    clean_county,
    clean_state,
    fixed_text,
    joined_list,
    norm,
    owner_key,
    sorted_set,
    text_contains,
    text_in,
    text_is,
)

__all__ = [
    "COUNTIES",
    "LINK_PATTERN",
    "available_rank",
    "budget_base",
    "clean_county",
    "clean_state",
    "county_prefix",
    "county_rows",
    "fixed_text",
    "heirship_rate",
    "joined_list",
    "link_county",
    "link_state",
    "literal_map",
    "norm",
    "owner_key",
    "owner_type",
    "review_base",
    "sorted_set",
    "text_contains",
    "text_in",
    "text_is",
    "well_formed_link",
    "workflow_rank",
]
