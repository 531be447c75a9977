"""Drilling schedule summaries: milestone dates, slips, dev runs and unscheduled wells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terratitle.functions.parcel_ids import budget_base
from terratitle.functions.text import norm, sorted_set
from terratitle.operators.wells import (
    DRAFT,
    FIRST_SALES,
    PRODUCTION,
    exposure_tier,
    scheduled_exposure,
    scheduled_wells,
)


def well_milestone_dates(milestones: DataFrame) -> DataFrame:
    """Per well, milestone and schedule: earliest start, distinct dates, rows."""
    return milestones.groupBy("well_uid", "milestone", "schedule").agg(
        F.min("start_date").alias("first_start"),
        F.countDistinct("start_date").alias("distinct_dates"),
        F.count(F.lit(1)).alias("rows"),
    )


def schedule_history(milestones: DataFrame) -> DataFrame:
    """Every date that a schedule ever stated, with the time from when to when it stood.

    An extract states one date per well, milestone and schedule: the latest of its rows.
    A version begins with the first extract and with each one that states another date
    than the one before, so a date that comes back is a new version.  Periods leave no
    gaps: each ends when the next begins, and the last one has no end.
    """
    key = ["well_uid", "milestone", "schedule"]
    # One shuffle by key serves the grouping and all windows.
    stated = milestones.repartition(*key).groupBy(*key, "loaded_at").agg(F.max("start_date").alias("start_date"))
    in_time = Window.partitionBy(*key).orderBy("loaded_at")
    before = F.lag("start_date").over(in_time)
    changed = (F.row_number().over(in_time) == 1) | ~F.col("start_date").eqNullSafe(before)
    versions = stated.withColumn("_changed", changed).where("_changed")
    return versions.select(
        *key,
        F.row_number().over(in_time).alias("version"),
        "start_date",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
        F.datediff("start_date", before).alias("moved_days"),
    )


def schedule_slip(milestones: DataFrame) -> DataFrame:
    """Per well and milestone in both schedules: how many days the draft moves the date."""
    rows = milestones.where(F.col("start_date").isNotNull())
    per = rows.groupBy("well_uid", "milestone").agg(
        F.min(F.when(F.col("schedule") == F.lit(PRODUCTION), F.col("start_date"))).alias("production_start"),
        F.min(F.when(F.col("schedule") == F.lit(DRAFT), F.col("start_date"))).alias("draft_start"),
    )
    return per.where(F.col("production_start").isNotNull() & F.col("draft_start").isNotNull()).select(
        "well_uid", "milestone", "production_start", "draft_start",
        F.datediff("draft_start", "production_start").cast("int").alias("slip_days"),
    )


def dev_run_start_dates(milestones: DataFrame, wells: DataFrame, milestone: str = FIRST_SALES) -> DataFrame:
    """Per dev run: earliest production first-sales date of its wells."""
    rows = milestones.where(
        (F.col("schedule") == F.lit(PRODUCTION))
        & (F.col("milestone") == F.lit(milestone))
        & F.col("start_date").isNotNull()
        & F.col("dev_run_id").isNotNull()
    )
    starts = rows.groupBy("dev_run_id").agg(
        F.min("start_date").alias("first_sales_start"), F.countDistinct("well_uid").alias("wells")
    )
    names = wells.where(F.col("dev_run_id").isNotNull()).groupBy("dev_run_id").agg(
        F.min("dev_run_name").alias("dev_run_name")
    )
    return starts.join(names, "dev_run_id", "left").select("dev_run_id", "dev_run_name", "first_sales_start", "wells")


def well_dev_run_by_name(crossings: DataFrame, wells: DataFrame) -> DataFrame:
    """Dev run of every well name seen in the crossing layers, names matched case- and space-blind."""
    names = crossings.where(F.col("well_name").isNotNull()).select("well_name").distinct()
    runs = (
        wells.where(F.col("dev_run_id").isNotNull() & F.col("well_name").isNotNull())
        .groupBy(norm("well_name").alias("_k"))
        .agg(F.min("dev_run_name").alias("dev_run_name"))
    )
    return names.join(runs, norm("well_name") == F.col("_k"), "left").select("well_name", "dev_run_name")


def unscheduled_exposed_wells(exposure: DataFrame, milestones: DataFrame, wells: DataFrame) -> DataFrame:
    """Wells that touch parcels but have no dated horizontal drilling milestone."""
    rows = exposure.join(scheduled_wells(milestones), "well_uid", "left_anti")
    per = rows.groupBy("well_uid").agg(F.countDistinct("parcel_link").alias("exposed_parcels"))
    return per.join(wells.select("well_uid", "well_name", "status"), "well_uid", "left").select(
        "well_uid", "well_name", "status", "exposed_parcels"
    )


def dev_run_exposure_summary(exposure: DataFrame, milestones: DataFrame, wells: DataFrame) -> DataFrame:
    """Per dev run: scheduled wells and base parcels by exposure tier."""
    rows = scheduled_exposure(exposure, milestones).join(
        wells.where(F.col("dev_run_name").isNotNull()).select("well_uid", "dev_run_name"), "well_uid"
    )
    per_base = rows.groupBy("dev_run_name", budget_base("parcel_link").alias("base_parcel")).agg(
        F.min(exposure_tier()).alias("tier")
    )
    tiers = per_base.groupBy("dev_run_name").agg(
        *[F.count(F.when(F.col("tier") == t, F.lit(1))).alias(f"tier{t}_parcels") for t in (1, 2, 3)]
    )
    wells_per_run = rows.groupBy("dev_run_name").agg(F.countDistinct("well_uid").alias("wells"))
    return wells_per_run.join(tiers, "dev_run_name").select(
        "dev_run_name", "wells", "tier1_parcels", "tier2_parcels", "tier3_parcels"
    )


def parcel_well_rollup(exposure: DataFrame, milestones: DataFrame, wells: DataFrame) -> DataFrame:
    """Per budget base near scheduled wells: wells, dev runs, exposure kinds and pieces."""
    rows = scheduled_exposure(exposure, milestones).join(
        wells.select("well_uid", "well_name", "dev_run_name"), "well_uid", "left"
    )
    return rows.groupBy(budget_base("parcel_link").alias("base_parcel")).agg(
        sorted_set("well_name").alias("wells"),
        sorted_set("dev_run_name").alias("dev_runs"),
        sorted_set("exposure").alias("exposures"),
        sorted_set("parcel_link").alias("pieces"),
        F.countDistinct("well_uid").alias("well_count"),
    )


# The same results in plain SQL (DuckDB, over the raw tables) of the schedule queries.


def _sorted_set_sql(x: str) -> str:
    listed = f"list_sort(list_distinct(list({x})))"
    return f"CASE WHEN len({listed}) > 0 THEN {listed} END"


WELL_MILESTONE_DATES_SQL = """
SELECT well_uid, milestone, schedule, min(start_date) AS first_start,
       count(DISTINCT start_date) AS distinct_dates, count(*) AS rows
FROM milestones GROUP BY 1, 2, 3
"""

SCHEDULE_HISTORY_SQL = """
WITH s AS (
    SELECT well_uid, milestone, schedule, loaded_at, max(start_date) AS start_date FROM milestones GROUP BY 1, 2, 3, 4
),
v AS (
    SELECT * FROM s WINDOW k AS (PARTITION BY well_uid, milestone, schedule ORDER BY loaded_at)
    QUALIFY row_number() OVER k = 1 OR start_date IS DISTINCT FROM lag(start_date) OVER k
)
SELECT well_uid, milestone, schedule, (row_number() OVER k)::INTEGER AS version, start_date, loaded_at AS valid_from,
       lead(loaded_at) OVER k AS valid_to, datediff('day', lag(start_date) OVER k, start_date)::INTEGER AS moved_days
FROM v WINDOW k AS (PARTITION BY well_uid, milestone, schedule ORDER BY loaded_at)
"""

SCHEDULE_SLIP_SQL = """
SELECT well_uid, milestone, production_start, draft_start,
       datediff('day', production_start, draft_start)::INTEGER AS slip_days
FROM (
    SELECT well_uid, milestone,
           min(CASE WHEN schedule = 'production' THEN start_date END) AS production_start,
           min(CASE WHEN schedule = 'draft' THEN start_date END) AS draft_start
    FROM milestones WHERE start_date IS NOT NULL GROUP BY 1, 2
) WHERE production_start IS NOT NULL AND draft_start IS NOT NULL
"""

DEV_RUN_START_DATES_SQL = """
SELECT m.dev_run_id,
       (SELECT min(w.dev_run_name) FROM wells w WHERE w.dev_run_id = m.dev_run_id) AS dev_run_name,
       min(m.start_date) AS first_sales_start, count(DISTINCT m.well_uid) AS wells
FROM milestones m
WHERE m.schedule = 'production' AND m.milestone = 'First_Sales' AND m.start_date IS NOT NULL
  AND m.dev_run_id IS NOT NULL
GROUP BY m.dev_run_id
"""

WELL_DEV_RUN_BY_NAME_SQL = """
SELECT c.well_name,
       (SELECT min(w.dev_run_name) FROM wells w
        WHERE lower(trim(w.well_name)) = lower(trim(c.well_name)) AND w.dev_run_id IS NOT NULL) AS dev_run_name
FROM (SELECT DISTINCT well_name FROM crossings WHERE well_name IS NOT NULL) c
"""


def unscheduled_exposed_wells_sql() -> str:
    from terratitle.operators.wells import SCHEDULED_WELLS_SQL, _policy_sql, exposure_sql

    return f"""
SELECT e.well_uid, w.well_name, w.status, count(DISTINCT e.parcel_link) AS exposed_parcels
FROM ({exposure_sql(_policy_sql()[2])}) e LEFT JOIN wells w USING (well_uid)
WHERE e.well_uid NOT IN ({SCHEDULED_WELLS_SQL})
GROUP BY e.well_uid, w.well_name, w.status
"""


def dev_run_exposure_summary_sql() -> str:
    from terratitle.operators.wells import SCHEDULED_WELLS_SQL, TIER_SQL, _policy_sql, exposure_sql

    return f"""
WITH r AS (
    SELECT w.dev_run_name, e.well_uid, split_part(e.parcel_link, '_', 1) AS base, {TIER_SQL} AS tier
    FROM ({exposure_sql(_policy_sql()[2])}) e JOIN wells w USING (well_uid)
    WHERE w.dev_run_name IS NOT NULL AND e.well_uid IN ({SCHEDULED_WELLS_SQL})
),
b AS (SELECT dev_run_name, base, min(tier) AS tier FROM r GROUP BY 1, 2)
SELECT dev_run_name,
       (SELECT count(DISTINCT well_uid) FROM r WHERE r.dev_run_name = b.dev_run_name) AS wells,
       count(*) FILTER (WHERE tier = 1) AS tier1_parcels,
       count(*) FILTER (WHERE tier = 2) AS tier2_parcels,
       count(*) FILTER (WHERE tier = 3) AS tier3_parcels
FROM b GROUP BY dev_run_name
"""


def parcel_well_rollup_sql() -> str:
    from terratitle.operators.wells import SCHEDULED_WELLS_SQL, _policy_sql, exposure_sql

    return f"""
SELECT split_part(e.parcel_link, '_', 1) AS base_parcel,
       {_sorted_set_sql('w.well_name')} AS wells,
       {_sorted_set_sql('w.dev_run_name')} AS dev_runs,
       {_sorted_set_sql('e.exposure')} AS exposures,
       {_sorted_set_sql('e.parcel_link')} AS pieces,
       count(DISTINCT e.well_uid) AS well_count
FROM ({exposure_sql(_policy_sql()[2])}) e LEFT JOIN wells w USING (well_uid)
WHERE e.well_uid IN ({SCHEDULED_WELLS_SQL})
GROUP BY 1
"""
