"""Parcel identity: bases of split pieces, geography, acreage, workflow and leases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions import sql_fragments as sq
from terratitle.functions.geography import PREFIX_BY_COUNTY, county_prefix, link_county, link_state
from terratitle.functions.lookups import WORKFLOW_RANK, workflow_rank
from terratitle.functions.parcel_ids import budget_base, review_base
from terratitle.functions.text import clean_county, clean_state, text_is

# Counties whose orders can have their missing link rebuilt from the parcel text.
REPAIRABLE_COUNTIES: tuple[str, ...] = (
    "Allegheny", "Fayette", "Greene", "Lycoming", "Sullivan", "Washington", "Westmoreland",
    "Marion", "Marshall", "Monongalia", "Wetzel", "Belmont",
)
# Counties whose repair also requires the order's state to be WV.
REPAIRABLE_WV_ONLY: tuple[str, ...] = ("Harrison", "Doddridge")


def base_parcel_ids(*frames: DataFrame) -> DataFrame:
    """Distinct non-NULL links of the given frames with their budget and review bases."""
    links = reduce(
        DataFrame.unionByName,
        [f.select("parcel_link").where(F.col("parcel_link").isNotNull()) for f in frames],
    ).distinct()
    return links.select(
        "parcel_link",
        budget_base("parcel_link").alias("budget_base"),
        review_base("parcel_link").alias("review_base"),
    )


def parcel_geography(parcels: DataFrame) -> DataFrame:
    """State, county and budget base of every parcel record from its link prefix."""
    link = F.trim(F.col("parcel_link"))
    return parcels.select(
        "parcel_id",
        link.alias("parcel_link"),
        link_state(link).alias("state"),
        link_county(link).alias("county"),
        budget_base(link).alias("base_parcel"),
    )


def effective_acreage(parcels: DataFrame) -> F.Column:
    return F.coalesce(F.col("post_drilling_acreage"), F.col("gross_acreage"))


def split_parcel_rollup(parcels: DataFrame) -> DataFrame:
    """Per budget base: its distinct pieces, their effective acreage and the total.

    A link's acreage is that of its lowest parcel_id record; each distinct link
    counts once.
    """
    per_link = (
        parcels.where(F.col("parcel_link").isNotNull())
        .groupBy("parcel_link")
        .agg(F.min(F.struct(F.col("parcel_id").alias("id"), effective_acreage(parcels).alias("acres"))).alias("_r"))
        .select("parcel_link", F.col("_r.acres").alias("acres"))
    )
    rolled = per_link.groupBy(budget_base("parcel_link").alias("base_parcel")).agg(
        F.sort_array(F.collect_list(F.struct("parcel_link", "acres"))).alias("_pieces"),
        F.sum("acres").alias("_total"),
    )
    return rolled.select(
        "base_parcel",
        F.transform("_pieces", lambda p: p["parcel_link"]).alias("pieces"),
        F.size("_pieces").cast("bigint").alias("piece_count"),
        F.transform("_pieces", lambda p: p["acres"]).alias("acres"),
        F.round("_total", 6).cast("decimal(24,6)").alias("total_acres"),
    )


def duplicate_parcel_links(parcels: DataFrame) -> DataFrame:
    """Trimmed links held by two or more parcel records, with their ids."""
    return (
        parcels.where(F.col("parcel_link").isNotNull())
        .groupBy(F.trim("parcel_link").alias("parcel_link"))
        .agg(F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_list("parcel_id")).alias("parcel_ids"))
        .where(F.col("records") >= 2)
    )


def leased_parcels(agreements: DataFrame) -> DataFrame:
    """Budget bases with at least one healthy land agreement, and how many."""
    return (
        agreements.where(text_is("health_flag", "Y"))
        .groupBy(budget_base(F.trim("parcel_link")).alias("base_parcel"))
        .agg(F.count(F.lit(1)).alias("agreements"))
        .where(F.col("base_parcel").isNotNull())
    )


def best_workflow_status(parcels: DataFrame) -> DataFrame:
    """Per budget base: the most advanced workflow status among its records."""
    rows = parcels.where(F.col("parcel_link").isNotNull()).select(
        budget_base(F.trim("parcel_link")).alias("base_parcel"),
        workflow_rank("workflow_status").alias("rank"),
        F.col("workflow_status"),
    )
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("workflow_status").alias("s")))
    return rows.groupBy("base_parcel").agg(best.alias("_b")).select(
        "base_parcel",
        F.col("_b.s").alias("workflow_status"),
        (-F.col("_b.neg")).cast("int").alias("workflow_rank"),
    )


def normalize_place_names(parcels: DataFrame, tract_parcels: DataFrame, title_orders: DataFrame) -> DataFrame:
    """Every raw (state, county) spelling of the three record types with its clean form."""
    pairs = (
        parcels.select(F.col("state").alias("raw_state"), F.col("county").alias("raw_county"))
        .unionByName(tract_parcels.select(F.col("tract_state").alias("raw_state"), F.col("tract_county").alias("raw_county")))
        .unionByName(title_orders.select(F.col("state").alias("raw_state"), F.col("county").alias("raw_county")))
        .distinct()
    )
    return pairs.select(
        "raw_state", "raw_county", clean_state("raw_state").alias("state"), clean_county("raw_county").alias("county")
    )


def repaired_link() -> F.Column:
    """An order's parcel link, rebuilt from county prefix and parcel text when missing.

    Only listed counties are rebuilt (Harrison and Doddridge only in WV); a
    NULL parcel text leaves the bare prefix.
    """
    county = clean_county("county")
    state = clean_state("state")
    repairable = county.isin(*REPAIRABLE_COUNTIES) | (county.isin(*REPAIRABLE_WV_ONLY) & (state == F.lit("WV")))
    rebuilt = F.when(repairable, F.concat(county_prefix(county), F.coalesce(F.trim("parcel_text"), F.lit(""))))
    return F.coalesce(F.col("parcel_link"), rebuilt)


def repair_order_parcel_ids(title_orders: DataFrame) -> DataFrame:
    """Per order: its parcel link (repaired where missing) and whether it was repaired."""
    return title_orders.select(
        "order_id",
        repaired_link().alias("parcel_link"),
        (F.col("parcel_link").isNull() & repaired_link().isNotNull()).alias("repaired"),
    )


def with_order_links(title_orders: DataFrame) -> DataFrame:
    """Title orders with ``parcel_link`` replaced by its repaired value (no shuffle)."""
    return title_orders.withColumn("parcel_link", repaired_link())


# The same results in plain SQL (DuckDB, over the raw tables) of the parcel queries.

BASE_PARCEL_ID_SQL = f"""
WITH links AS (
    SELECT parcel_link FROM crossings WHERE parcel_link IS NOT NULL
    UNION SELECT parcel_link FROM unit_parcels WHERE parcel_link IS NOT NULL
    UNION SELECT parcel_link FROM parcels WHERE parcel_link IS NOT NULL
)
SELECT parcel_link, {sq.budget_base('parcel_link')} AS budget_base, {sq.review_base('parcel_link')} AS review_base
FROM links
"""

PARCEL_GEOGRAPHY_SQL = f"""
WITH counties(prefix, state, county) AS (VALUES {sq.COUNTY_VALUES}),
p AS (SELECT parcel_id, trim(parcel_link) AS link FROM parcels)
SELECT p.parcel_id, p.link AS parcel_link, {sq.link_state('p.link')} AS state, c.county,
       {sq.budget_base('p.link')} AS base_parcel
FROM p LEFT JOIN counties c ON c.prefix = substr(p.link, 1, 6)
"""

SPLIT_PARCEL_ROLLUP_SQL = f"""
WITH r AS (
    SELECT parcel_link, coalesce(post_drilling_acreage, gross_acreage) AS acres,
           row_number() OVER (PARTITION BY parcel_link ORDER BY parcel_id) AS rn
    FROM parcels WHERE parcel_link IS NOT NULL
)
SELECT {sq.budget_base('parcel_link')} AS base_parcel,
       list(parcel_link ORDER BY parcel_link) AS pieces,
       count(*) AS piece_count,
       list(acres ORDER BY parcel_link) AS acres,
       round(sum(acres), 6) AS total_acres
FROM r WHERE rn = 1
GROUP BY 1
"""

DUPLICATE_PARCEL_LINKS_SQL = """
SELECT trim(parcel_link) AS parcel_link, count(*) AS records, list(parcel_id ORDER BY parcel_id) AS parcel_ids
FROM parcels WHERE parcel_link IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

LEASED_PARCELS_SQL = f"""
SELECT {sq.budget_base('trim(parcel_link)')} AS base_parcel, count(*) AS agreements
FROM agreements
WHERE {sq.norm('health_flag')} = 'y' AND parcel_link IS NOT NULL
GROUP BY 1
"""

WORKFLOW_RANK_SQL = (
    "CASE WHEN workflow_status IS NULL THEN 1 ELSE coalesce(CASE lower(trim(workflow_status)) "
    + " ".join(f"WHEN '{k.lower()}' THEN {v}" for k, v in WORKFLOW_RANK.items())
    + " END, 12) END"
)

BEST_WORKFLOW_STATUS_SQL = f"""
WITH r AS (
    SELECT {sq.budget_base('trim(parcel_link)')} AS base, workflow_status AS s, {WORKFLOW_RANK_SQL} AS rk
    FROM parcels WHERE parcel_link IS NOT NULL
),
m AS (SELECT base, max(rk) AS rk FROM r GROUP BY base)
SELECT m.base AS base_parcel, min(r.s) AS workflow_status, m.rk AS workflow_rank
FROM m JOIN r ON r.base = m.base AND r.rk = m.rk
GROUP BY m.base, m.rk
"""

NORMALIZE_PLACE_NAMES_SQL = f"""
WITH pairs AS (
    SELECT state AS raw_state, county AS raw_county FROM parcels
    UNION SELECT tract_state, tract_county FROM tract_parcels
    UNION SELECT state, county FROM title_orders
)
SELECT raw_state, raw_county, {sq.clean_state('raw_state')} AS state, {sq.clean_county('raw_county')} AS county
FROM pairs
"""

_REPAIR_VALUES = ", ".join(
    f"('{name}', '{prefix}', {'TRUE' if name in REPAIRABLE_WV_ONLY else 'FALSE'})"
    for name, prefix in ((n, PREFIX_BY_COUNTY[n]) for n in REPAIRABLE_COUNTIES + REPAIRABLE_WV_ONLY)
)

REPAIR_ORDER_PARCEL_IDS_SQL = f"""
WITH repairable(county, prefix, wv_only) AS (VALUES {_REPAIR_VALUES}),
o AS (
    SELECT order_id, parcel_link, parcel_text, {sq.clean_county('county')} AS cc, {sq.clean_state('state')} AS cs
    FROM title_orders
),
fixed AS (
    SELECT o.*, CASE WHEN r.prefix IS NOT NULL AND (NOT r.wv_only OR o.cs = 'WV')
                     THEN r.prefix || coalesce(trim(o.parcel_text), '') END AS rebuilt
    FROM o LEFT JOIN repairable r ON r.county = o.cc
)
SELECT order_id, coalesce(parcel_link, rebuilt) AS parcel_link,
       (parcel_link IS NULL AND rebuilt IS NOT NULL) AS repaired
FROM fixed
"""
