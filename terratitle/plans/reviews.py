"""Ownership reviews ahead of first sales (TIL) and of horizontal drilling (WBCO).

Both reviews are one pipeline run under a ``ReviewPolicy``; ``ReviewInputs``
plans the parts they share (wellbore stages, attached ownership, tract
factors, analyst rates) once, so the combined review reads each table once:

1. footprint - every parcel in each eligible unit of each well (shuffle on unit, then well/parcel)
2. schedule  - the earliest production milestone per well (pre-aggregated per well, then joined)
3. rollup    - one grouping per review base: lists, earliest date, first well and dev run;
               the review dates are expressions over the earliest date
4. workload  - county ownership density and team throughput of all policies, each from one pass
               over the rights, joined on state *and* county
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions.geography import STATE_BY_COUNTY, link_county, link_state, literal_map
from terratitle.functions.text import sorted_set, text_contains, text_is
from terratitle.operators import ownership as own
from terratitle.operators import wells as wl
from terratitle.operators import workforce as wf
from terratitle.operators.sequence import sequence_number
from terratitle.policies import TIL, WBCO, ReviewPolicy, WorkdayPolicy
from terratitle.sources import LandTables


class ReviewInputs:
    """Intermediate results shared by the reviews over one table set, each planned once."""

    def __init__(self, t: LandTables, excluded_names: tuple[str, ...] = (), out_of_unit: bool = False,
                 policies: tuple[ReviewPolicy, ...] = (TIL, WBCO)):
        """``excluded_names`` are analysts who don't count for the throughput; with ``out_of_unit``
        the reviews also cover parcels that a wellbore crosses outside its well's units."""
        self.t = t
        self.excluded_names = excluded_names
        self.out_of_unit = out_of_unit
        self.policies = policies

    @cached_property
    def stages(self) -> DataFrame:
        return wl.wellbore_stage(self.t.crossings)

    @cached_property
    def open_wells(self) -> DataFrame:
        return wl.open_clearance_wells(self.t.wells).select("well_uid")

    @cached_property
    def incomplete(self) -> DataFrame:
        return own.first_incomplete_tract(self.t.tract_parcels)

    def footprint(self, policy: ReviewPolicy) -> DataFrame:
        eligible = wl.eligible_well_units(self.t.wells, self.t.well_units, policy.units)
        pairs = wl.unit_parcel_footprint(eligible, self.t.unit_parcels, self.stages)
        if self.out_of_unit:
            crossed = self.stages.join(eligible, "well_uid", "left_semi")
            pairs = pairs.unionByName(wl.out_of_unit_parcels(eligible, self.t.unit_parcels, crossed))
        if policy.needs_open_clearance:
            pairs = pairs.join(self.open_wells, "well_uid", "left_semi")
        return pairs

    def deadlines(self, policy: ReviewPolicy) -> DataFrame:
        return wl.review_deadlines(
            self.footprint(policy), self.t.milestones, policy.milestone,
            policy.review_offset, policy.short_term_offset, policy.evaluation_offset,
        )

    @cached_property
    def densities(self) -> DataFrame:
        types = {p.name: p.density_types for p in self.policies}
        return own.ownership_density(self.t.rights, self.t.tract_parcels, self.t.parcels, types)

    @cached_property
    def daily_rates(self) -> DataFrame:
        types = {p.name: p.throughput_types for p in self.policies}
        return wf.analyst_daily_rate(self.t.rights, self.t.staff, types, self.excluded_names)


def dev_run_starts(milestones: DataFrame, wells: DataFrame, milestone: str) -> DataFrame:
    """Per dev run id: earliest production ``milestone`` date of its wells, and its name."""
    starts = (
        milestones.where(
            (F.col("schedule") == F.lit(wl.PRODUCTION))
            & (F.col("milestone") == F.lit(milestone))
            & F.col("start_date").isNotNull()
            & F.col("dev_run_id").isNotNull()
        )
        .groupBy("dev_run_id")
        .agg(F.min("start_date").alias("run_start"))
    )
    names = wells.where(F.col("dev_run_id").isNotNull()).groupBy("dev_run_id").agg(
        F.min("dev_run_name").alias("dev_run_name")
    )
    return starts.join(names, "dev_run_id", "left")


REVIEW_COLUMNS = (
    "state", "county", "parcel_number", "pieces", "wells", "dates", "earliest_date",
    "earliest_dev_run_date", "earliest_dev_run", "earliest_well", "dev_runs",
    "evaluation_date", "review_year", "review_date", "short_term_year", "short_term_date",
    "rights_count", "avg_rights_per_parcel", "mt_factor", "adjusted_rights_per_parcel",
    "rights_per_analyst_day", "analyst_workdays_per_parcel", "workdays_in_year", "first_incomplete_tract",
)


def review_report(t: LandTables, policy: ReviewPolicy, as_of: dt.date, workdays: WorkdayPolicy = WorkdayPolicy(),
                  excluded_names: tuple[str, ...] = (), out_of_unit: bool = False) -> DataFrame:
    """One row per review parcel: deadlines, wells and dev runs, and the analyst workload.

    The options are those of ``ReviewInputs``.
    """
    inputs = ReviewInputs(t, excluded_names, out_of_unit, (policy,))
    return with_workload(review_parcels(inputs, policy), inputs, as_of, workdays).select(*REVIEW_COLUMNS)


def review_parcels(inputs: ReviewInputs, policy: ReviewPolicy) -> DataFrame:
    """One row per review parcel: its deadlines, wells and dev runs, tagged with the policy."""
    tables = inputs.t
    per_well = (
        tables.milestones.where(
            (F.col("schedule") == F.lit(wl.PRODUCTION))
            & (F.col("milestone") == F.lit(policy.milestone))
            & F.col("start_date").isNotNull()
        )
        .groupBy("well_uid")
        .agg(F.min("start_date").alias("well_date"), F.min("dev_run_id").alias("_milestone_run"))
    )
    if policy.name == "til":
        # First sales are scheduled per development run: a well's run is the one its
        # milestone rows name, dated by the run's earliest first sales.
        runs = dev_run_starts(tables.milestones, tables.wells, policy.milestone).select(
            F.col("dev_run_id").alias("_milestone_run"), F.col("run_start").alias("run_date"), "dev_run_name"
        )
        wells = tables.wells.select("well_uid", "well_name")
        rows = (
            inputs.footprint(policy).join(per_well, "well_uid").join(wells, "well_uid", "left")
            .join(runs, "_milestone_run", "left")
        )
    else:
        # Wellbore clearance is per well: the run is the well's own, dated by its milestone.
        wells = tables.wells.select("well_uid", "well_name", "dev_run_name")
        rows = (
            inputs.footprint(policy).join(per_well, "well_uid").join(wells, "well_uid", "left")
            .withColumn("run_date", F.col("well_date"))
        )

    first = F.min(F.struct(F.col("well_date").alias("d"), F.col("well_uid").alias("w"),
                           F.col("well_name").alias("n"), F.col("dev_run_name").alias("r")))
    first_run = F.min(F.when(F.col("dev_run_name").isNotNull() & F.col("run_date").isNotNull(),
                             F.struct(F.col("run_date").alias("d"), F.col("dev_run_name").alias("r"))))
    rolled = rows.groupBy("review_base").agg(
        sorted_set("parcel_link").alias("pieces"),
        sorted_set("well_name").alias("wells"),
        sorted_set(F.date_format("well_date", "yyyy-MM-dd")).alias("dates"),
        sorted_set("dev_run_name").alias("dev_runs"),
        F.min("well_date").alias("earliest_date"),
        first.alias("_first"),
        first_run.alias("_run"),
    )
    review_date = wl.shift_date("earliest_date", policy.review_offset)
    short_term = wl.shift_date("earliest_date", policy.short_term_offset)
    return rolled.select(
        F.lit(policy.name).alias("policy"),
        F.lit(policy.category).alias("category"),
        link_state("review_base").alias("state"),
        link_county("review_base").alias("county"),
        F.col("review_base").alias("parcel_number"),
        "pieces", "wells", "dates", "earliest_date",
        F.col("_run.d").alias("earliest_dev_run_date"),
        F.col("_run.r").alias("earliest_dev_run"),
        F.col("_first.n").alias("earliest_well"),
        "dev_runs",
        wl.shift_date("earliest_date", policy.evaluation_offset).alias("evaluation_date"),
        F.year(review_date).alias("review_year"),
        review_date.alias("review_date"),
        F.year(short_term).alias("short_term_year"),
        short_term.alias("short_term_date"),
    )


def with_workload(rows: DataFrame, inputs: ReviewInputs, as_of: dt.date, workdays: WorkdayPolicy) -> DataFrame:
    """Review parcels with their county's ownership density and the analyst time they need."""
    # Report rows carry a county only from the 17-county table, so only those density rows
    # can match: at most one per policy and table county, a size bound by construction.
    in_table = F.col("state") == literal_map(STATE_BY_COUNTY)[F.col("county")]
    dens = F.broadcast(
        inputs.densities.where(in_table).select("policy", "state", "county", "rights_count", *own.DENSITY_FIGURES)
    )
    # The team throughput is one value per policy: attach all as a scalar subquery, not a join.
    rates = wf.team_throughput(inputs.daily_rates).agg(
        F.map_from_entries(F.collect_list(F.struct("policy", "throughput"))).alias("rates")
    )
    incomplete = inputs.incomplete.select(
        F.col("parcel_link").alias("parcel_number"), F.col("tract_name").alias("first_incomplete_tract")
    )
    out = (
        rows.join(dens, ["policy", "state", "county"], "left")
        .join(incomplete, "parcel_number", "left")
        .withColumn("rights_per_analyst_day", rates.scalar()[F.col("policy")])
    )
    r = F.col("rights_per_analyst_day")
    ok = r.isNotNull() & (r != 0)
    return out.select(
        "policy",
        "category",
        *REVIEW_COLUMNS[:21],
        F.when(ok, F.round(F.col("adjusted_rights_per_parcel") / r, 2)).cast("double").alias(
            "analyst_workdays_per_parcel"
        ),
        wf.workdays_in_year("review_date", as_of, workdays).alias("workdays_in_year"),
        "first_incomplete_tract",
    )


def combined_review(t: LandTables, as_of: dt.date, donor: own.DonorRule = own.DonorRule(),
                    workdays: WorkdayPolicy = WorkdayPolicy(), excluded_names: tuple[str, ...] = (),
                    out_of_unit: bool = False) -> DataFrame:
    """Both reviews tagged by category, the donor county's figures borrowed, analyst need computed.

    Rows of the two categories never coincide (the tag differs), so the tagged
    union needs no de-duplication.  The donor side is one density row per
    policy, so imputation never adds or multiplies rows.  The options are those
    of ``ReviewInputs``.
    """
    inputs = ReviewInputs(t, excluded_names, out_of_unit)
    parts = [review_parcels(inputs, p) for p in inputs.policies]
    rows = with_workload(parts[0].unionByName(parts[1]), inputs, as_of, workdays)
    prefix = F.substring("parcel_number", 1, 2)
    rows = rows.withColumn(
        "state",
        F.when(F.col("state").isNull() & (prefix == F.lit("39")), F.lit("OH"))
        .when(F.col("state").isNull() & (prefix == F.lit("54")), F.lit("WV"))
        .otherwise(F.col("state")),
    )
    filled = own.impute_from_donor(rows, ["policy"], donor, source=inputs.densities)
    r = F.col("rights_per_analyst_day")
    ok = r.isNotNull() & (r != 0)
    recomputed = F.when(ok, F.round(F.col("adjusted_rights_per_parcel") / r, 4))
    workdays_per_parcel = F.coalesce(F.col("analyst_workdays_per_parcel"), recomputed.cast("double"))
    return filled.withColumn("analyst_workdays_per_parcel", workdays_per_parcel).withColumn(
        "analyst_need",
        F.when(F.col("workdays_in_year") != 0, F.col("analyst_workdays_per_parcel") / F.col("workdays_in_year")),
    ).select(*REVIEW_COLUMNS, "category", "imputed", "analyst_need")


def rebuild_table(df: DataFrame, table: str, partitions: int) -> DataFrame:
    """Replace the managed table ``table`` with ``df``, rows spread evenly, and read it back.

    The catalog drops and recreates the table's own data; no caller-given path
    is ever deleted.
    """
    df.repartition(partitions).write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def analyst_capacity_plan(combined: DataFrame) -> DataFrame:
    """Analysts needed per review category, state, county and review year."""
    return combined.groupBy("category", "state", "county", "review_year").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.sum("analyst_workdays_per_parcel").alias("analyst_workdays"),
        F.sum("analyst_need").alias("analysts_needed"),
    )


def title_analysts(staff: DataFrame) -> DataFrame:
    """One row with the number of active title analysts."""
    active = staff.where(text_contains("job_title", "title") & text_is("contact_status", "TRUE"))
    return active.agg(F.countDistinct("user_id").alias("analysts"))


def review_backlog_forecast(combined: DataFrame, analysts: F.Column, as_of: dt.date, workdays: WorkdayPolicy = WorkdayPolicy()) -> DataFrame:
    """All reviews in order of their deadlines, with the day on which ``analysts`` people finish each.

    The team works through one queue, and each analyst on ``workdays.ratio`` of all days.
    Reviews without a known effort are left out; without analysts nothing is finished.
    """
    effort = F.col("analyst_workdays_per_parcel").cast("decimal(18,4)")
    rows = combined.where(F.col("analyst_workdays_per_parcel").isNotNull()).select(
        "category", "parcel_number", "state", "county", F.col("review_date").alias("ooc_review_date"), effort.alias("effort")
    )
    queue = sequence_number(rows, [F.col(c).asc() for c in ("ooc_review_date", "category", "parcel_number")], "place", totals={"backlog": "effort"})
    # In ten-thousandths, so that whole days are exact.
    units = (F.col("backlog") * 10_000).cast("bigint")
    per_day = analysts * int(Decimal(workdays.ratio) * 10_000)
    finish = F.when(per_day > 0, F.date_add(F.lit(as_of), F.call_function("div", units + per_day - 1, per_day).cast("int")))
    return queue.withColumn("finish_date", finish).select(
        "place", "category", "parcel_number", "state", "county", "ooc_review_date",
        F.col("backlog").cast("decimal(28,4)").alias("backlog_workdays"),
        "finish_date",
        F.when(F.col("finish_date").isNotNull(), F.greatest(F.lit(0), F.datediff("finish_date", "ooc_review_date"))).alias("days_late"),
    )


def review_workload_by_month(combined: DataFrame) -> DataFrame:
    """Analyst workdays due per review month and category, with the parcels behind them.

    Reviews are due by their review date; grouping by its month shows when the
    ownership work lands on the team.
    """
    return combined.groupBy("category", F.trunc("review_date", "month").alias("review_month")).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.countDistinct("county").alias("counties"),
        F.sum("analyst_workdays_per_parcel").alias("analyst_workdays"),
        F.min("short_term_date").alias("first_short_term_date"),
    )


# The same results in plain SQL (DuckDB, over the raw tables).


def review_report_sql(policy: ReviewPolicy, as_of: dt.date, workdays: WorkdayPolicy = WorkdayPolicy()) -> str:
    from terratitle.functions import sql_fragments as sq
    from terratitle.operators.ownership import FIRST_INCOMPLETE_TRACT_SQL, ownership_density_sql
    from terratitle.operators.wells import OPEN_CLEARANCE_WELLS_SQL, _shift_sql, unit_pairs_sql
    from terratitle.operators.workforce import TEAM_THROUGHPUT_SQL

    pairs = unit_pairs_sql(policy.units)
    if policy.needs_open_clearance:
        pairs = f"SELECT * FROM ({pairs}) WHERE well_uid IN (SELECT well_uid FROM ({OPEN_CLEARANCE_WELLS_SQL}))"
    if policy.name == "til":
        run_join = f"""
LEFT JOIN (
    SELECT m.dev_run_id, min(m.start_date) AS run_date,
           (SELECT min(w2.dev_run_name) FROM wells w2 WHERE w2.dev_run_id = m.dev_run_id) AS dev_run_name
    FROM milestones m
    WHERE m.schedule = 'production' AND m.milestone = '{policy.milestone}' AND m.start_date IS NOT NULL
      AND m.dev_run_id IS NOT NULL
    GROUP BY m.dev_run_id
) r ON r.dev_run_id = pw.run_id"""
        run_cols = "r.run_date, r.dev_run_name"
    else:
        run_join = ""
        run_cols = "pw.well_date AS run_date, w.dev_run_name"
    def sorted_set(x: str) -> str:
        listed = f"list_sort(list_distinct(list({x})))"
        return f"CASE WHEN len({listed}) > 0 THEN {listed} END"

    return f"""
WITH pw AS (
    SELECT well_uid, min(start_date) AS well_date, min(dev_run_id) AS run_id FROM milestones
    WHERE schedule = 'production' AND milestone = '{policy.milestone}' AND start_date IS NOT NULL
    GROUP BY well_uid
),
rows AS (
    SELECT {sq.review_base('p.parcel_link')} AS rb, p.parcel_link, p.well_uid, pw.well_date, w.well_name, {run_cols}
    FROM ({pairs}) p JOIN pw USING (well_uid) LEFT JOIN wells w ON w.well_uid = p.well_uid {run_join}
),
firsts AS (
    SELECT rb, well_name AS earliest_well,
           row_number() OVER (PARTITION BY rb ORDER BY well_date, well_uid) AS rn FROM rows
),
runs AS (
    SELECT rb, run_date, dev_run_name,
           row_number() OVER (PARTITION BY rb ORDER BY run_date, dev_run_name) AS rn
    FROM rows WHERE run_date IS NOT NULL AND dev_run_name IS NOT NULL
),
rolled AS (
    SELECT rb, {sorted_set('parcel_link')} AS pieces, {sorted_set('well_name')} AS wells,
           {sorted_set("strftime(well_date, '%Y-%m-%d')")} AS dates, {sorted_set('dev_run_name')} AS dev_runs,
           min(well_date) AS earliest_date
    FROM rows GROUP BY rb
),
counties(prefix, st, county) AS (VALUES {sq.COUNTY_VALUES}),
dens AS (SELECT * FROM ({ownership_density_sql()}) WHERE policy = '{policy.name}'),
tp AS (SELECT throughput FROM ({TEAM_THROUGHPUT_SQL}) WHERE policy = '{policy.name}'),
inc AS ({FIRST_INCOMPLETE_TRACT_SQL})
SELECT {sq.link_state('g.rb')} AS state, cn.county, g.rb AS parcel_number, g.pieces, g.wells, g.dates,
       g.earliest_date, ru.run_date AS earliest_dev_run_date, ru.dev_run_name AS earliest_dev_run,
       f.earliest_well, g.dev_runs,
       {_shift_sql('g.earliest_date', policy.evaluation_offset)} AS evaluation_date,
       year({_shift_sql('g.earliest_date', policy.review_offset)}) AS review_year,
       {_shift_sql('g.earliest_date', policy.review_offset)} AS review_date,
       year({_shift_sql('g.earliest_date', policy.short_term_offset)}) AS short_term_year,
       {_shift_sql('g.earliest_date', policy.short_term_offset)} AS short_term_date,
       d.rights_count, d.avg_rights_per_parcel, d.mt_factor, d.adjusted_rights_per_parcel,
       (SELECT throughput FROM tp) AS rights_per_analyst_day,
       CASE WHEN (SELECT throughput FROM tp) <> 0
            THEN round(d.adjusted_rights_per_parcel / (SELECT throughput FROM tp), 2) END::DOUBLE
           AS analyst_workdays_per_parcel,
       CASE WHEN {_shift_sql('g.earliest_date', policy.review_offset)} < DATE '{workdays.year_end}' + 1
            THEN floor(datediff('day', DATE '{as_of}', DATE '{workdays.year_end}') * {workdays.ratio})::BIGINT
            ELSE {workdays.full_year} END AS workdays_in_year,
       inc.tract_name AS first_incomplete_tract
FROM rolled g
LEFT JOIN counties cn ON cn.prefix = substr(g.rb, 1, 6)
LEFT JOIN firsts f ON f.rb = g.rb AND f.rn = 1
LEFT JOIN runs ru ON ru.rb = g.rb AND ru.rn = 1
LEFT JOIN dens d ON d.state = {sq.link_state('g.rb')} AND d.county = cn.county
LEFT JOIN inc ON inc.parcel_link = g.rb
"""


def combined_review_sql(as_of: dt.date, donor: own.DonorRule = own.DonorRule()) -> str:
    figures = own.DENSITY_FIGURES
    replaced = ", ".join(f"CASE WHEN _rcp THEN coalesce({c}, _d_{c}) ELSE {c} END AS {c}" for c in figures)
    borrowed = " OR ".join(f"({c} IS NULL AND _d_{c} IS NOT NULL)" for c in figures)
    columns = ", ".join(c for c in REVIEW_COLUMNS if c != "analyst_workdays_per_parcel")
    return f"""
WITH u0 AS (
    SELECT *, 'TIL' AS category FROM ({review_report_sql(TIL, as_of)})
    UNION ALL SELECT *, 'WBCO' AS category FROM ({review_report_sql(WBCO, as_of)})
),
u AS (
    SELECT * REPLACE (CASE WHEN state IS NULL AND substr(parcel_number, 1, 2) = '39' THEN 'OH'
                           WHEN state IS NULL AND substr(parcel_number, 1, 2) = '54' THEN 'WV'
                           ELSE state END AS state)
    FROM u0
),
d AS (
    SELECT state, upper(policy) AS category, {", ".join(f"{c} AS _d_{c}" for c in figures)}
    FROM ({own.ownership_density_sql()}) WHERE state = '{donor.state}' AND county = '{donor.donor}'
),
j AS (
    SELECT u.*, {", ".join(f"d._d_{c}" for c in figures)},
           coalesce(u.state = '{donor.state}' AND u.county = '{donor.recipient}', false) AS _rcp
    FROM u LEFT JOIN d ON d.state = u.state AND d.category = u.category
),
k AS (
    SELECT j.* REPLACE ({replaced}), coalesce(_rcp AND ({borrowed}), false) AS imputed FROM j
),
m AS (
    SELECT k.*, coalesce(analyst_workdays_per_parcel,
                         CASE WHEN rights_per_analyst_day <> 0
                              THEN round(adjusted_rights_per_parcel / rights_per_analyst_day, 4) END::DOUBLE) AS _awpp
    FROM k
)
SELECT {columns.replace("rights_per_analyst_day, workdays_in_year", "rights_per_analyst_day, _awpp AS analyst_workdays_per_parcel, workdays_in_year")},
       category, imputed,
       CASE WHEN workdays_in_year <> 0 THEN _awpp / workdays_in_year END AS analyst_need
FROM m
"""


def analyst_capacity_plan_sql(as_of: dt.date) -> str:
    return f"""
SELECT category, state, county, review_year, count(*) AS parcels,
       sum(analyst_workdays_per_parcel) AS analyst_workdays, sum(analyst_need) AS analysts_needed
FROM ({combined_review_sql(as_of)}) GROUP BY 1, 2, 3, 4
"""


def review_backlog_forecast_sql(as_of: dt.date, workdays: WorkdayPolicy = WorkdayPolicy()) -> str:
    return f"""
WITH a AS (SELECT count(DISTINCT user_id) * {int(Decimal(workdays.ratio) * 10_000)} AS per_day FROM staff
           WHERE lower(job_title) LIKE '%title%' AND lower(trim(contact_status)) = 'true'),
q AS (
    SELECT row_number() OVER o AS place, category, parcel_number, state, county, review_date AS ooc_review_date,
           sum(analyst_workdays_per_parcel::DECIMAL(18,4)) OVER o AS backlog_workdays
    FROM ({combined_review_sql(as_of)}) WHERE analyst_workdays_per_parcel IS NOT NULL
    WINDOW o AS (ORDER BY review_date, category, parcel_number)
),
f AS (
    SELECT q.*, CASE WHEN per_day > 0 THEN DATE '{as_of}' + (((backlog_workdays * 10000)::BIGINT + per_day - 1) // per_day)::INTEGER END AS finish_date
    FROM q CROSS JOIN a
)
SELECT *, CASE WHEN finish_date IS NOT NULL THEN greatest(0, finish_date - ooc_review_date)::INTEGER END AS days_late FROM f
"""


def review_workload_by_month_sql(as_of: dt.date) -> str:
    return f"""
SELECT category, date_trunc('month', review_date)::DATE AS review_month, count(*) AS parcels,
       count(DISTINCT county) AS counties, sum(analyst_workdays_per_parcel) AS analyst_workdays,
       min(short_term_date) AS first_short_term_date
FROM ({combined_review_sql(as_of)}) GROUP BY 1, 2
"""
