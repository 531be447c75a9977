"""Wells, units, parcels and the drilling schedule.

These operators turn the GIS overlays into the well-to-parcel pairs every
report starts from.  All of them are joins and grouped aggregations on keys;
top-1 choices are written as ``min(struct(...))`` aggregates so that Spark
combines map-side and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions import sql_fragments as sq
from terratitle.functions.parcel_ids import budget_base, review_base
from terratitle.functions.text import norm, sorted_set, text_contains, text_in, text_is
from terratitle.policies import UnitPolicy

WELLBORE = "Wellbore"
AIRCURVE = "Aircurve"
BUFFER = "Wellbore Buffer"
NON_WELLBORE = "Non_Wellbore"
# Exposure label by rank, strongest first.
EXPOSURE_LABELS: dict[int, str] = {1: WELLBORE, 2: AIRCURVE, 3: BUFFER, 4: NON_WELLBORE}

LATERAL_LAYER = "lateral"
BUFFER_LAYER = "buffer_100ft"
HORIZONTAL_DRILLING = "Horizontal_Drilling"
FIRST_SALES = "First_Sales"
PRODUCTION = "production"
DRAFT = "draft"


def eligible_rows(wells: DataFrame, well_units: DataFrame, policy: UnitPolicy) -> DataFrame:
    """Well-unit overlap rows that count under ``policy``.

    An overlap counts when it is a lateral longer than the minimum, its well's
    status is known and not excluded, and (for policies that drop them) its
    unit is known and not producing.
    """
    status = wells.where(F.col("status").isNotNull() & ~text_in("status", policy.excluded_statuses))
    rows = well_units.where(
        (F.col("intersect_length") > F.lit(policy.min_length)) & text_is("well_stage", "Lateral")
    )
    if policy.drop_producing_units:
        rows = rows.where(F.col("unit_status").isNotNull() & ~text_contains("unit_status", "producing"))
    return rows.join(status.select("well_uid"), "well_uid", "left_semi")


def eligible_well_units(wells: DataFrame, well_units: DataFrame, policy: UnitPolicy) -> DataFrame:
    """Distinct (well_uid, unit_uid) overlaps that count under ``policy``."""
    return eligible_rows(wells, well_units, policy).select("well_uid", "unit_uid").distinct()


def wellbore_stage(crossings: DataFrame) -> DataFrame:
    """Per (well_uid, parcel_link) of the lateral layer, the stage that counts.

    Abandoned and NULL stages are dropped; the smallest remaining stage by
    trimmed lower-case text wins (so Lateral beats Swing), raw text breaking ties.
    """
    rows = crossings.where(
        (F.col("layer") == F.lit(LATERAL_LAYER))
        & F.col("parcel_link").isNotNull()
        & F.col("well_stage").isNotNull()
        & ~text_contains("well_stage", "abandoned")
    )
    best = F.min(F.struct(norm("well_stage").alias("k"), F.col("well_stage").alias("raw")))
    return rows.groupBy("well_uid", "parcel_link").agg(F.trim(best["raw"]).alias("well_stage"))


def _unit_pairs(eligible: DataFrame, unit_parcels: DataFrame) -> DataFrame:
    links = unit_parcels.where(F.col("parcel_link").isNotNull()).select("unit_uid", "parcel_link").distinct()
    return eligible.join(links, "unit_uid").select("well_uid", "parcel_link").distinct()


def _footprint_label(stage_col: str) -> F.Column:
    return (
        F.when(text_is(stage_col, "Lateral"), F.lit("Wellbore"))
        .when(text_is(stage_col, "Swing"), F.lit("Air Curve"))
    )


def unit_parcel_footprint(eligible: DataFrame, unit_parcels: DataFrame, stages: DataFrame) -> DataFrame:
    """Every parcel of each eligible unit of each well, labelled by how the bore touches it."""
    pairs = _unit_pairs(eligible, unit_parcels)
    return pairs.join(stages, ["well_uid", "parcel_link"], "left").select(
        "well_uid",
        "parcel_link",
        F.coalesce(_footprint_label("well_stage"), F.lit("Non-wellbore")).alias("footprint"),
        review_base("parcel_link").alias("review_base"),
    )


def out_of_unit_parcels(eligible: DataFrame, unit_parcels: DataFrame, stages: DataFrame) -> DataFrame:
    """Crossed (well, parcel) pairs that lie in none of that well's eligible units."""
    pairs = _unit_pairs(eligible, unit_parcels)
    return stages.join(pairs, ["well_uid", "parcel_link"], "left_anti").select(
        "well_uid",
        "parcel_link",
        _footprint_label("well_stage").alias("footprint"),
        review_base("parcel_link").alias("review_base"),
    )


def well_parcel_exposure(crossings: DataFrame, budget_eligible: DataFrame, unit_parcels: DataFrame) -> DataFrame:
    """Per (well_uid, parcel_link), the strongest exposure and its rank (1 strongest)."""
    lateral = F.col("layer") == F.lit(LATERAL_LAYER)
    crossed = crossings.where(F.col("parcel_link").isNotNull()).select(
        "well_uid",
        "parcel_link",
        F.when(lateral & text_is("well_stage", "Lateral"), F.lit(1))
        .when(lateral & text_is("well_stage", "Swing"), F.lit(2))
        .when(F.col("layer") == F.lit(BUFFER_LAYER), F.lit(3))
        .alias("rank"),
    ).where(F.col("rank").isNotNull())
    unit = _unit_pairs(budget_eligible, unit_parcels).select("well_uid", "parcel_link", F.lit(4).alias("rank"))
    best = crossed.unionByName(unit).groupBy("well_uid", "parcel_link").agg(
        F.min("rank").cast("int").alias("exposure_rank")
    )
    label = F.create_map(*[x for k, v in EXPOSURE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return best.select("well_uid", "parcel_link", label[F.col("exposure_rank")].alias("exposure"), "exposure_rank")


def exposure_tier(rank_col: str = "exposure_rank") -> F.Column:
    """Tier of an exposure rank: 1 bore (wellbore or air curve), 2 buffer, 3 unit only."""
    r = F.col(rank_col)
    return F.when(r <= 2, F.lit(1)).when(r == 3, F.lit(2)).otherwise(F.lit(3)).cast("int")


def scheduled_wells(milestones: DataFrame, milestone: str = HORIZONTAL_DRILLING) -> DataFrame:
    """Distinct wells with a dated ``milestone`` row in either schedule."""
    return (
        milestones.where((F.col("milestone") == F.lit(milestone)) & F.col("start_date").isNotNull())
        .select("well_uid")
        .distinct()
    )


def well_schedule_dates(milestones: DataFrame, milestone: str = HORIZONTAL_DRILLING) -> DataFrame:
    """Per well: earliest dated ``milestone`` in the production and in the draft schedule."""
    rows = milestones.where((F.col("milestone") == F.lit(milestone)) & F.col("start_date").isNotNull())
    return rows.groupBy("well_uid").agg(
        F.min(F.when(F.col("schedule") == F.lit(PRODUCTION), F.col("start_date"))).alias("prod_date"),
        F.min(F.when(F.col("schedule") == F.lit(DRAFT), F.col("start_date"))).alias("draft_date"),
    )


def scheduled_exposure(exposure: DataFrame, milestones: DataFrame) -> DataFrame:
    """Exposure rows whose well has a dated horizontal-drilling milestone."""
    return exposure.join(scheduled_wells(milestones), "well_uid", "left_semi")


def parcel_exposure_tier(exposure: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per budget base parcel near scheduled wells: its strongest tier and well count."""
    rows = scheduled_exposure(exposure, milestones)
    return rows.groupBy(budget_base("parcel_link").alias("base_parcel")).agg(
        F.min(exposure_tier()).alias("tier"),
        F.countDistinct("well_uid").alias("wells"),
    )


def earliest_development(exposure: DataFrame, milestones: DataFrame, wells: DataFrame) -> DataFrame:
    """Per budget base: first production and draft drilling dates, the wells behind them,
    and the same minimums over bore-tier (wellbore or air curve) wells only."""
    dates = well_schedule_dates(milestones)
    rows = exposure.join(dates, "well_uid").select(
        budget_base("parcel_link").alias("base_parcel"),
        "well_uid",
        "prod_date",
        "draft_date",
        (F.col("exposure_rank") <= 2).alias("_bore"),
    )

    def first(date_col: str) -> F.Column:
        return F.min(F.when(F.col(date_col).isNotNull(), F.struct(F.col(date_col).alias("d"), F.col("well_uid").alias("w"))))

    agg = rows.groupBy("base_parcel").agg(
        first("prod_date").alias("_p"),
        first("draft_date").alias("_d"),
        F.min(F.when(F.col("_bore"), F.col("prod_date"))).alias("wb_prod_date"),
        F.min(F.when(F.col("_bore"), F.col("draft_date"))).alias("wb_draft_date"),
    )
    runs = wells.select(F.col("well_uid").alias("_pw"), F.col("dev_run_name").alias("prod_dev_run"))
    return (
        agg.select(
            "base_parcel",
            F.col("_p.d").alias("prod_date"),
            F.col("_p.w").alias("prod_well_uid"),
            F.col("_d.d").alias("draft_date"),
            F.col("_d.w").alias("draft_well_uid"),
            "wb_prod_date",
            "wb_draft_date",
        )
        .join(runs, F.col("prod_well_uid") == F.col("_pw"), "left")
        .select(
            "base_parcel", "prod_date", "prod_well_uid", "prod_dev_run", "draft_date",
            "draft_well_uid", "wb_prod_date", "wb_draft_date",
        )
    )


def base_development(exposure: DataFrame, milestones: DataFrame, wells: DataFrame) -> DataFrame:
    """Per budget base near scheduled wells, in one grouping: exposure tier, well count,
    first production and draft drilling dates with their wells and runs, the same for the
    bore tier, lists of the wells, runs, exposure kinds and production drilling dates, and
    the first date if every well with a draft date kept to it (``adopted_date``).

    The rows are the exposure pairs of wells with a dated horizontal-drilling
    milestone, so this is both the exposure tier and the earliest development.
    """
    dates = well_schedule_dates(milestones)
    runs = wells.select("well_uid", "dev_run_name", "well_name")
    # Both joins are on well_uid, so the pairs are shuffled once; the run rides in the
    # first-date struct, so nothing is joined after the per-base grouping.
    rows = exposure.join(dates, "well_uid").join(runs, "well_uid", "left").select(
        budget_base("parcel_link").alias("base_parcel"),
        "well_uid",
        "prod_date",
        "draft_date",
        "dev_run_name",
        "well_name",
        "exposure",
        exposure_tier().alias("_tier"),
        (F.col("exposure_rank") <= 2).alias("_bore"),
    )

    def first(date_col: str, among: F.Column | None = None) -> F.Column:
        value = F.struct(F.col(date_col).alias("d"), F.col("well_uid").alias("w"), "dev_run_name", "well_name")
        dated = F.col(date_col).isNotNull()
        return F.min(F.when(dated if among is None else dated & among, value))

    agg = rows.groupBy("base_parcel").agg(
        F.min("_tier").alias("tier"),
        F.countDistinct("well_uid").alias("wells"),
        first("prod_date").alias("_p"),
        first("draft_date").alias("_d"),
        first("prod_date", F.col("_bore")).alias("_wp"),
        first("draft_date", F.col("_bore")).alias("_wd"),
        sorted_set("well_name").alias("well_names"),
        sorted_set("dev_run_name").alias("dev_runs"),
        sorted_set("exposure").alias("exposures"),
        sorted_set("prod_date").alias("drilling_dates"),
        F.min(F.coalesce("draft_date", "prod_date")).alias("adopted_date"),
    )
    return agg.select(
        "base_parcel", "tier", "wells",
        F.col("_p.d").alias("prod_date"), F.col("_p.w").alias("prod_well_uid"),
        F.col("_p.dev_run_name").alias("prod_dev_run"),
        F.col("_d.d").alias("draft_date"), F.col("_d.w").alias("draft_well_uid"),
        F.col("_wp.d").alias("wb_prod_date"), F.col("_wd.d").alias("wb_draft_date"),
        F.col("_p.well_name").alias("prod_well_name"), F.col("_d.dev_run_name").alias("draft_dev_run"),
        F.col("_wp.w").alias("wb_prod_well_uid"), F.col("_wp.dev_run_name").alias("wb_prod_dev_run"),
        F.col("_wd.w").alias("wb_draft_well_uid"), F.col("_wd.dev_run_name").alias("wb_draft_dev_run"),
        "well_names", "dev_runs", "exposures", "drilling_dates", "adopted_date",
    )


EARLIEST_COLUMNS = (
    "base_parcel", "prod_date", "prod_well_uid", "prod_dev_run", "draft_date",
    "draft_well_uid", "wb_prod_date", "wb_draft_date",
)


def is_open_clearance(status: str) -> F.Column:
    """Whether a clearance status exists and starts with neither 3 nor 4."""
    lead = F.substring(F.ltrim(F.col(status)), 1, 1)
    return F.col(status).isNotNull() & ~lead.isin("3", "4")


def open_clearance_wells(wells: DataFrame) -> DataFrame:
    """Wells whose wellbore clearance is still open."""
    return wells.where(is_open_clearance("clearance_status")).select("well_uid", "clearance_status")


def review_deadlines(footprint: DataFrame, milestones: DataFrame, milestone: str,
                     review_offset: tuple[str, int], short_term_offset: tuple[str, int],
                     evaluation_offset: tuple[str, int] = ("months", -36)) -> DataFrame:
    """Per review base: earliest production milestone of its wells and the dates counted back."""
    dates = (
        milestones.where(
            (F.col("schedule") == F.lit(PRODUCTION))
            & (F.col("milestone") == F.lit(milestone))
            & F.col("start_date").isNotNull()
        )
        .groupBy("well_uid")
        .agg(F.min("start_date").alias("_first"))
    )
    earliest = (
        footprint.select("well_uid", "review_base").distinct()
        .join(dates, "well_uid")
        .groupBy("review_base")
        .agg(F.min("_first").alias("earliest_date"))
    )
    return earliest.select(
        "review_base",
        "earliest_date",
        shift_date("earliest_date", evaluation_offset).alias("evaluation_date"),
        shift_date("earliest_date", review_offset).alias("review_date"),
        shift_date("earliest_date", short_term_offset).alias("short_term_date"),
    ).select(
        "*",
        F.year("review_date").alias("review_year"),
        F.year("short_term_date").alias("short_term_year"),
    )


def shift_date(c: str, offset: tuple[str, int]) -> F.Column:
    """Move a date by days or months; month steps clamp to the month's last day."""
    unit, n = offset
    if unit == "days":
        return F.date_add(F.col(c), n)
    if unit == "months":
        return F.add_months(F.col(c), n)
    raise ValueError(f"unknown date unit {unit!r}")


# The same results in plain SQL (DuckDB, over the raw tables) of the well and exposure queries.


def _sql_list(values) -> str:
    return ", ".join("'" + v.lower().replace("'", "''") + "'" for v in values)


def eligible_sql(policy: UnitPolicy, distinct: bool = True) -> str:
    """SELECT of the (well_uid, unit_uid) overlaps that count under ``policy``."""
    unit_rule = (
        " AND wu.unit_status IS NOT NULL AND lower(wu.unit_status) NOT LIKE '%producing%'"
        if policy.drop_producing_units else ""
    )
    return (
        f"SELECT {'DISTINCT ' if distinct else ''}wu.well_uid, wu.unit_uid FROM well_units wu "
        f"JOIN wells w ON w.well_uid = wu.well_uid "
        f"WHERE wu.intersect_length > {policy.min_length} AND lower(trim(wu.well_stage)) = 'lateral' "
        f"AND w.status IS NOT NULL AND lower(trim(w.status)) NOT IN ({_sql_list(policy.excluded_statuses)})"
        f"{unit_rule}"
    )


STAGE_SQL = """
SELECT well_uid, parcel_link, trim(well_stage) AS well_stage FROM (
    SELECT well_uid, parcel_link, well_stage,
           row_number() OVER (PARTITION BY well_uid, parcel_link ORDER BY lower(trim(well_stage)), well_stage) AS rn
    FROM crossings
    WHERE layer = 'lateral' AND parcel_link IS NOT NULL AND well_stage IS NOT NULL
      AND lower(well_stage) NOT LIKE '%abandoned%'
) WHERE rn = 1
"""


def unit_pairs_sql(policy: UnitPolicy) -> str:
    return (
        f"SELECT DISTINCT e.well_uid, up.parcel_link FROM ({eligible_sql(policy)}) e "
        f"JOIN unit_parcels up ON up.unit_uid = e.unit_uid WHERE up.parcel_link IS NOT NULL"
    )


def exposure_sql(policy: UnitPolicy) -> str:
    return f"""
SELECT well_uid, parcel_link,
       CASE min(rk) WHEN 1 THEN '{WELLBORE}' WHEN 2 THEN '{AIRCURVE}' WHEN 3 THEN '{BUFFER}' ELSE '{NON_WELLBORE}' END
           AS exposure,
       min(rk)::INTEGER AS exposure_rank
FROM (
    SELECT well_uid, parcel_link,
           CASE lower(trim(well_stage)) WHEN 'lateral' THEN 1 WHEN 'swing' THEN 2 END AS rk
    FROM crossings WHERE layer = 'lateral' AND parcel_link IS NOT NULL
    UNION ALL SELECT well_uid, parcel_link, 3 FROM crossings WHERE layer = 'buffer_100ft' AND parcel_link IS NOT NULL
    UNION ALL SELECT well_uid, parcel_link, 4 FROM ({unit_pairs_sql(policy)})
) WHERE rk IS NOT NULL
GROUP BY well_uid, parcel_link
"""


SCHEDULED_WELLS_SQL = (
    "SELECT DISTINCT well_uid FROM milestones WHERE milestone = 'Horizontal_Drilling' AND start_date IS NOT NULL"
)
TIER_SQL = "CASE WHEN exposure_rank <= 2 THEN 1 WHEN exposure_rank = 3 THEN 2 ELSE 3 END"


def _policy_sql():
    from terratitle.policies import BUDGET_UNITS, TIL_UNITS, WBCO_UNITS

    return TIL_UNITS, WBCO_UNITS, BUDGET_UNITS


def eligible_well_units_sql() -> str:
    til, wbco, budget = _policy_sql()
    return " UNION ALL ".join(
        f"SELECT '{p.name}' AS policy, well_uid, unit_uid FROM ({eligible_sql(p)})" for p in (til, wbco, budget)
    )


def footprint_sql() -> str:
    til, wbco, _ = _policy_sql()
    parts = []
    for p in (til, wbco):
        parts.append(f"""
SELECT '{p.name}' AS policy, pr.well_uid, pr.parcel_link,
       CASE lower(trim(st.well_stage)) WHEN 'lateral' THEN 'Wellbore' WHEN 'swing' THEN 'Air Curve'
            ELSE 'Non-wellbore' END AS footprint,
       {sq.review_base('pr.parcel_link')} AS review_base
FROM ({unit_pairs_sql(p)}) pr LEFT JOIN ({STAGE_SQL}) st USING (well_uid, parcel_link)""")
    return " UNION ALL ".join(parts)


def out_of_unit_sql() -> str:
    til, wbco, _ = _policy_sql()
    parts = []
    for p in (til, wbco):
        parts.append(f"""
SELECT '{p.name}' AS policy, st.well_uid, st.parcel_link,
       CASE lower(trim(st.well_stage)) WHEN 'lateral' THEN 'Wellbore' WHEN 'swing' THEN 'Air Curve' END AS footprint,
       {sq.review_base('st.parcel_link')} AS review_base
FROM ({STAGE_SQL}) st
WHERE NOT EXISTS (SELECT 1 FROM ({unit_pairs_sql(p)}) pr
                  WHERE pr.well_uid = st.well_uid AND pr.parcel_link = st.parcel_link)""")
    return " UNION ALL ".join(parts)


def tier_sql() -> str:
    _, _, budget = _policy_sql()
    return f"""
SELECT {sq.budget_base('parcel_link')} AS base_parcel, min({TIER_SQL})::INTEGER AS tier,
       count(DISTINCT well_uid) AS wells
FROM ({exposure_sql(budget)}) e
WHERE well_uid IN ({SCHEDULED_WELLS_SQL})
GROUP BY 1
"""


def earliest_sql() -> str:
    _, _, budget = _policy_sql()
    return f"""
WITH wd AS (
    SELECT well_uid, min(CASE WHEN schedule = 'production' THEN start_date END) AS pd,
           min(CASE WHEN schedule = 'draft' THEN start_date END) AS dd
    FROM milestones WHERE milestone = 'Horizontal_Drilling' AND start_date IS NOT NULL GROUP BY 1
),
r AS (
    SELECT {sq.budget_base('e.parcel_link')} AS base, e.well_uid, wd.pd, wd.dd, e.exposure_rank <= 2 AS bore
    FROM ({exposure_sql(budget)}) e JOIN wd USING (well_uid)
),
p AS (SELECT base, pd, well_uid, row_number() OVER (PARTITION BY base ORDER BY pd, well_uid) AS rn
      FROM r WHERE pd IS NOT NULL),
d AS (SELECT base, dd, well_uid, row_number() OVER (PARTITION BY base ORDER BY dd, well_uid) AS rn
      FROM r WHERE dd IS NOT NULL),
agg AS (SELECT base, min(CASE WHEN bore THEN pd END) AS wbp, min(CASE WHEN bore THEN dd END) AS wbd
        FROM r GROUP BY base)
SELECT agg.base AS base_parcel, p.pd AS prod_date, p.well_uid AS prod_well_uid, w.dev_run_name AS prod_dev_run,
       d.dd AS draft_date, d.well_uid AS draft_well_uid, agg.wbp AS wb_prod_date, agg.wbd AS wb_draft_date
FROM agg
LEFT JOIN p ON p.base = agg.base AND p.rn = 1
LEFT JOIN d ON d.base = agg.base AND d.rn = 1
LEFT JOIN wells w ON w.well_uid = p.well_uid
"""


def development_details_sql() -> str:
    """The wells and runs behind each base parcel's first dates, and lists of all of them."""
    listed = lambda x, name: f"nullif(list_sort(list_distinct(coalesce(list({x}) FILTER ({x} IS NOT NULL), []))), []) AS {name}"
    first = lambda date, of, among="true": f"arg_min({of}, ({date}, well_uid)) FILTER ({date} IS NOT NULL AND {among})"
    return f"""
WITH wd AS (
    SELECT well_uid, min(CASE WHEN schedule = 'production' THEN start_date END) AS pd,
           min(CASE WHEN schedule = 'draft' THEN start_date END) AS dd
    FROM milestones WHERE milestone = 'Horizontal_Drilling' AND start_date IS NOT NULL GROUP BY 1
),
r AS (
    SELECT {sq.budget_base('e.parcel_link')} AS base_parcel, e.well_uid, wd.pd, wd.dd, e.exposure,
           e.exposure_rank <= 2 AS bore, {{'run': w.dev_run_name, 'name': w.well_name, 'uid': e.well_uid}} AS well
    FROM ({exposure_sql(_policy_sql()[2])}) e JOIN wd USING (well_uid) LEFT JOIN wells w ON w.well_uid = e.well_uid
)
SELECT base_parcel, ({first('pd', 'well')}).name AS prod_well_name, ({first('dd', 'well')}).run AS draft_dev_run,
       ({first('pd', 'well', 'bore')}).uid AS wb_prod_well_uid, ({first('pd', 'well', 'bore')}).run AS wb_prod_dev_run,
       ({first('dd', 'well', 'bore')}).uid AS wb_draft_well_uid, ({first('dd', 'well', 'bore')}).run AS wb_draft_dev_run,
       count(DISTINCT well_uid) AS well_count, {listed('well.name', 'well_names')}, {listed('well.run', 'dev_runs')},
       {listed('exposure', 'exposures')}, {listed('pd', 'drilling_dates')}
FROM r GROUP BY base_parcel
"""


OPEN_CLEARANCE_WELLS_SQL = """
SELECT well_uid, clearance_status FROM wells
WHERE clearance_status IS NOT NULL AND substr(ltrim(clearance_status), 1, 1) NOT IN ('3', '4')
"""


def _shift_sql(x: str, offset: tuple[str, int]) -> str:
    unit, n = offset
    return f"CAST({x} + INTERVAL ({n}) {'DAY' if unit == 'days' else 'MONTH'} AS DATE)"


def review_deadlines_sql() -> str:
    from terratitle.policies import TIL, WBCO

    parts = []
    for p in (TIL, WBCO):
        pairs = unit_pairs_sql(p.units)
        if p.needs_open_clearance:
            pairs = f"SELECT * FROM ({pairs}) WHERE well_uid IN (SELECT well_uid FROM ({OPEN_CLEARANCE_WELLS_SQL}))"
        parts.append(f"""
SELECT '{p.name}' AS policy, review_base, earliest_date,
       {_shift_sql('earliest_date', p.evaluation_offset)} AS evaluation_date,
       {_shift_sql('earliest_date', p.review_offset)} AS review_date,
       {_shift_sql('earliest_date', p.short_term_offset)} AS short_term_date,
       year({_shift_sql('earliest_date', p.review_offset)}) AS review_year,
       year({_shift_sql('earliest_date', p.short_term_offset)}) AS short_term_year
FROM (
    SELECT {sq.review_base('pr.parcel_link')} AS review_base, min(m.start_date) AS earliest_date
    FROM ({pairs}) pr
    JOIN milestones m ON m.well_uid = pr.well_uid AND m.schedule = 'production'
         AND m.milestone = '{p.milestone}' AND m.start_date IS NOT NULL
    GROUP BY 1
)""")
    return " UNION ALL ".join(parts)


def workdays_in_year_sql() -> str:
    return f"""
SELECT policy, review_base, review_date,
       CASE WHEN review_date < DATE '2024-01-01'
            THEN floor(datediff('day', DATE '2023-06-30', DATE '2023-12-31') * 0.6876)::BIGINT
            ELSE 251 END AS workdays
FROM ({review_deadlines_sql()})
"""
