"""Drilling units and the parcels inside them: fee agreements, small lots, shared parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions.text import text_is
from terratitle.policies import BUDGET_UNITS
from terratitle.operators.wells import eligible_rows

FEE_COLUMNS = (
    "agreement_number", "agreement_type", "agreement_name", "original_lessee", "agreement_date",
    "acres_gross", "acres_net", "participant_name",
)


def _link_key(c: str) -> F.Column:
    """Link compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c)))


def _active_fees(agreements: DataFrame) -> DataFrame:
    return agreements.where(
        F.col("parcel_link").isNotNull() & text_is("arrangement_status", "Active") & text_is("agreement_type", "fee")
    ).select(_link_key("parcel_link").alias("_k"), *FEE_COLUMNS)


def fee_parcels(unit_parcels: DataFrame, agreements: DataFrame) -> DataFrame:
    """The unit parcels (unit_uid, parcel_link) with an active fee agreement, without pairing them with it."""
    keyed = unit_parcels.select("unit_uid", "parcel_link", _link_key("parcel_link").alias("_k"))
    return keyed.join(_active_fees(agreements).select("_k"), "_k", "left_semi").drop("_k")


def fee_in_unit(unit_parcels: DataFrame, agreements: DataFrame) -> DataFrame:
    """Every unit parcel row paired with each active fee agreement on that parcel (bag semantics)."""
    fees = _active_fees(agreements)
    units = unit_parcels.where(F.col("parcel_link").isNotNull()).select(
        "unit_uid", "unit_name", "parcel_link", _link_key("parcel_link").alias("_k")
    )
    return units.join(fees, "_k").select("unit_uid", "unit_name", "parcel_link", *FEE_COLUMNS)


def unit_fee_share(unit_parcels: DataFrame, fee_rows: DataFrame) -> DataFrame:
    """Per unit: distinct parcels, those carrying an active fee agreement, and the share."""
    parcels = unit_parcels.select("unit_uid", "parcel_link").distinct()
    fee_links = fee_rows.select("unit_uid", "parcel_link", F.lit(True).alias("_fee")).distinct()
    rows = parcels.join(fee_links, ["unit_uid", "parcel_link"], "left")
    counted = rows.groupBy("unit_uid").agg(
        F.count("parcel_link").alias("parcels"),
        F.count(F.when(F.col("_fee") & F.col("parcel_link").isNotNull(), F.lit(1))).alias("fee_parcels"),
    )
    share = F.when(
        F.col("parcels") > 0,
        F.round(F.col("fee_parcels").cast("decimal(20,0)") / F.col("parcels").cast("decimal(20,0)"), 4),
    )
    return counted.select("unit_uid", "parcels", "fee_parcels", share.cast("decimal(10,4)").alias("fee_share"))


def small_lot_units(unit_parcels: DataFrame, min_parcels: int = 100, small_acres: float = 3.0,
                    min_percent: float = 80.0) -> DataFrame:
    """Flag units crowded with small lots (repeated rows count once)."""
    rows = unit_parcels.distinct()
    counted = rows.groupBy("unit_name").agg(
        F.count("parcel_link").alias("total_tracts"),
        F.count(F.when(F.col("parcel_link").isNotNull() & (F.col("gross_acre") < small_acres), F.lit(1))).alias(
            "under_three"
        ),
    )
    pct = F.when(
        F.col("total_tracts") > 0, F.round(F.col("under_three") / F.col("total_tracts") * 100.0, 2)
    ).cast("double")
    return counted.select("unit_name", "total_tracts", "under_three", pct.alias("percent_under_three")).withColumn(
        "small_lot_flag",
        F.coalesce((F.col("total_tracts") > min_parcels) & (F.col("percent_under_three") > min_percent), F.lit(False)),
    )


def parcels_in_multiple_units(unit_parcels: DataFrame) -> DataFrame:
    """Links inside two or more distinct units, with the units and their summed share."""
    rows = unit_parcels.where(F.col("parcel_link").isNotNull())
    units = rows.select("parcel_link", "unit_uid").distinct().groupBy("parcel_link").agg(
        F.count("unit_uid").alias("unit_count"), F.sort_array(F.collect_list("unit_uid")).alias("unit_uids")
    )
    shares = rows.select("unit_uid", "parcel_link", "percent_in_unit").distinct().groupBy("parcel_link").agg(
        F.sum("percent_in_unit").alias("total_percent")
    )
    return units.where(F.col("unit_count") >= 2).join(shares, "parcel_link", "left").select(
        "parcel_link", "unit_count", "unit_uids", "total_percent"
    )


def unit_acreage_share(wells: DataFrame, well_units: DataFrame, unit_parcels: DataFrame) -> DataFrame:
    """Per well and parcel: eligible units involved, summed share (x100) and summed acreage."""
    eligible = eligible_rows(wells, well_units.distinct(), BUDGET_UNITS).select("well_uid", "unit_uid")
    rows = eligible.join(unit_parcels.distinct().where(F.col("parcel_link").isNotNull()), "unit_uid")
    names = F.array_sort(F.collect_set("unit_name"))
    return rows.groupBy("well_uid", "parcel_link").agg(
        F.array_join(names, ",").alias("units"),
        F.round(F.sum(F.col("percent_in_unit") * 100.0), 8).alias("percent_in_units"),
        F.round(F.sum("intersect_acreage"), 8).alias("acreage_in_units"),
    )


# The same results in plain SQL (DuckDB, over the raw tables) of the unit queries.

FEE_IN_UNIT_SQL = """
SELECT up.unit_uid, up.unit_name, up.parcel_link, a.agreement_number, a.agreement_type, a.agreement_name,
       a.original_lessee, a.agreement_date, a.acres_gross, a.acres_net, a.participant_name
FROM unit_parcels up
JOIN agreements a ON lower(rtrim(up.parcel_link)) = lower(rtrim(a.parcel_link))
WHERE lower(trim(a.arrangement_status)) = 'active' AND lower(trim(a.agreement_type)) = 'fee'
"""

UNIT_FEE_SHARE_SQL = f"""
WITH f AS ({FEE_IN_UNIT_SQL}),
u AS (SELECT unit_uid, count(DISTINCT parcel_link) AS parcels FROM unit_parcels GROUP BY 1),
fp AS (SELECT unit_uid, count(DISTINCT parcel_link) AS fee_parcels FROM f GROUP BY 1)
SELECT u.unit_uid, u.parcels, coalesce(fp.fee_parcels, 0) AS fee_parcels,
       CASE WHEN u.parcels > 0 THEN round(coalesce(fp.fee_parcels, 0) / u.parcels, 4) END AS fee_share
FROM u LEFT JOIN fp USING (unit_uid)
"""

SMALL_LOT_UNITS_SQL = """
WITH c AS (
    SELECT unit_name, count(parcel_link) AS total_tracts,
           count(*) FILTER (WHERE parcel_link IS NOT NULL AND gross_acre < 3) AS under_three
    FROM (SELECT DISTINCT * FROM unit_parcels) GROUP BY unit_name
)
SELECT unit_name, total_tracts, under_three,
       CASE WHEN total_tracts > 0 THEN round(under_three / total_tracts * 100.0, 2) END AS percent_under_three,
       coalesce(total_tracts > 100 AND under_three / total_tracts * 100.0 > 80, false) AS small_lot_flag
FROM c
"""

PARCELS_IN_MULTIPLE_UNITS_SQL = """
WITH u AS (
    SELECT parcel_link, count(DISTINCT unit_uid) AS unit_count, list(DISTINCT unit_uid ORDER BY unit_uid) AS unit_uids
    FROM unit_parcels WHERE parcel_link IS NOT NULL GROUP BY 1
),
s AS (
    SELECT parcel_link, sum(percent_in_unit) AS total_percent
    FROM (SELECT DISTINCT unit_uid, parcel_link, percent_in_unit FROM unit_parcels WHERE parcel_link IS NOT NULL)
    GROUP BY 1
)
SELECT u.parcel_link, u.unit_count, u.unit_uids, s.total_percent
FROM u JOIN s USING (parcel_link) WHERE u.unit_count >= 2
"""


def unit_acreage_share_sql() -> str:
    from terratitle.operators.wells import eligible_sql

    rows = eligible_sql(BUDGET_UNITS, distinct=False).replace("FROM well_units wu", "FROM (SELECT DISTINCT * FROM well_units) wu")
    return f"""
SELECT e.well_uid, up.parcel_link,
       string_agg(DISTINCT up.unit_name, ',' ORDER BY up.unit_name) AS units,
       round(sum(up.percent_in_unit * 100.0), 8) AS percent_in_units,
       round(sum(up.intersect_acreage), 8) AS acreage_in_units
FROM ({rows}) e
JOIN (SELECT DISTINCT * FROM unit_parcels) up ON up.unit_uid = e.unit_uid
WHERE up.parcel_link IS NOT NULL
GROUP BY 1, 2
"""
