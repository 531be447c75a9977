"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the raw land tables as ``{name}.parquet``.
Jobs with a policy parameter (til / wbco / budget) return every policy, tagged
in a ``policy`` column; jobs with an as-of date use ``AS_OF`` (2023-06-30).
Each job ends in an explicit projection to its published columns and types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.functions.geography import county_rows
from terratitle.operators import budget as bd
from terratitle.operators import graph
from terratitle.operators import models as ml
from terratitle.operators import ownership as own
from terratitle.operators import parcels as pc
from terratitle.operators import references as rf
from terratitle.operators import schedule as sc
from terratitle.operators import sketches as sk
from terratitle.operators import titles as tt
from terratitle.operators import units as un
from terratitle.operators import wells as wl
from terratitle.operators import workforce as wf
from terratitle.plans import budget as bp
from terratitle.plans import publishing as pb
from terratitle.plans import reviews as rv
from terratitle.plans import sheets as sh
from terratitle.policies import (
    AS_OF,
    BUDGET_SCENARIOS,
    MEDIUM_LOW,
    REVIEW_POLICIES,
    SCENARIOS,
    SINCE,
    UNIT_POLICIES,
    DonorRule,
    ProductivityPolicy,
    WorkdayPolicy,
)
from terratitle.sources import SCHEMAS, LandTables
from terratitle.sources import ingest
from terratitle.streaming import jobs as streams


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _split_spec(spec: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in spec:
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    return parts + [cur]


def _typed(df: DataFrame, spec: str) -> DataFrame:
    """Project to ``"name type, ..."`` in that order, casting each column."""
    cols = []
    for part in _split_spec(spec):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def _tables(spark: SparkSession, tables_dir: str) -> LandTables:
    return LandTables(spark, tables_dir)


def _plan(spark: SparkSession, tables_dir: str) -> bp.BudgetPlan:
    return bp.BudgetPlan(_tables(spark, tables_dir), AS_OF)


# --- parcels ---------------------------------------------------------------

def base_parcel_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct parcel link of crossings, unit parcels and parcels with its budget and review base."""
    t = _tables(spark, tables_dir)
    return pc.base_parcel_ids(t.crossings, t.unit_parcels, t.parcels)


def parcel_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, county and budget base of every parcel record, from its link prefix."""
    return pc.parcel_geography(_tables(spark, tables_dir).parcels)


def split_parcel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget base: its split pieces, their effective acreage and the total."""
    return _typed(
        pc.split_parcel_rollup(_tables(spark, tables_dir).parcels),
        "base_parcel string, pieces array<string>, piece_count bigint, acres array<decimal(18,6)>, "
        "total_acres decimal(24,6)",
    )


def duplicate_parcel_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel links claimed by more than one parcel record, with their ids."""
    return pc.duplicate_parcel_links(_tables(spark, tables_dir).parcels)


def leased_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget bases with at least one healthy land agreement, and how many."""
    return pc.leased_parcels(_tables(spark, tables_dir).agreements)


def best_workflow_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget base, the most advanced title workflow status and its rank."""
    return pc.best_workflow_status(_tables(spark, tables_dir).parcels)


def normalize_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw state and county spelling of parcels, tracts and orders with its clean form."""
    t = _tables(spark, tables_dir)
    return pc.normalize_place_names(t.parcels, t.tract_parcels, t.title_orders)


def repair_order_parcel_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title order, its parcel link rebuilt from county and parcel text when missing."""
    return pc.repair_order_parcel_ids(_tables(spark, tables_dir).title_orders)


# --- wells, units and schedule -----------------------------------------------

def eligible_well_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-unit overlaps that count under each planning policy (til, wbco, budget)."""
    t = _tables(spark, tables_dir)
    return _union(
        [
            wl.eligible_well_units(t.wells, t.well_units, p).select(F.lit(name).alias("policy"), "well_uid", "unit_uid")
            for name, p in UNIT_POLICIES.items()
        ]
    )


def wellbore_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and crossed parcel, the wellbore stage that counts."""
    return wl.wellbore_stage(_tables(spark, tables_dir).crossings)


def unit_parcel_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel of each eligible unit of each well, labelled by how the bore touches it, per review policy."""
    t = _tables(spark, tables_dir)
    stages = wl.wellbore_stage(t.crossings)
    out = []
    for name in ("til", "wbco"):
        eligible = wl.eligible_well_units(t.wells, t.well_units, UNIT_POLICIES[name])
        out.append(
            wl.unit_parcel_footprint(eligible, t.unit_parcels, stages).select(F.lit(name).alias("policy"), "*")
        )
    return _union(out)


def out_of_unit_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossed parcels outside all of the well's eligible units, per review policy."""
    t = _tables(spark, tables_dir)
    stages = wl.wellbore_stage(t.crossings)
    out = []
    for name in ("til", "wbco"):
        eligible = wl.eligible_well_units(t.wells, t.well_units, UNIT_POLICIES[name])
        out.append(wl.out_of_unit_parcels(eligible, t.unit_parcels, stages).select(F.lit(name).alias("policy"), "*"))
    return _union(out)


def well_parcel_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and parcel, the strongest exposure (wellbore, air curve, buffer, unit only)."""
    return _plan(spark, tables_dir).exposure


def parcel_exposure_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget base near scheduled wells, its exposure tier and well count."""
    return _plan(spark, tables_dir).tiers


def earliest_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget base, the first production and draft drilling dates and the wells behind them."""
    return _plan(spark, tables_dir).earliest


def parcel_well_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget base near scheduled wells: its wells, dev runs, exposure kinds and pieces."""
    plan = _plan(spark, tables_dir)
    return sc.parcel_well_rollup(plan.exposure, plan.t.milestones, plan.t.wells)


def open_clearance_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose wellbore clearance is still open."""
    return wl.open_clearance_wells(_tables(spark, tables_dir).wells)


def review_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy and review base: earliest milestone and the review dates counted back."""
    inputs = rv.ReviewInputs(_tables(spark, tables_dir))
    return _union(
        [inputs.deadlines(p).select(F.lit(name).alias("policy"), "*") for name, p in REVIEW_POLICIES.items()]
    ).select(
        "policy", "review_base", "earliest_date", "evaluation_date", "review_date", "short_term_date",
        "review_year", "short_term_year",
    )


def workdays_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy and review base, the working days left in the review's year."""
    return review_deadlines(spark, tables_dir).select(
        "policy", "review_base", "review_date", wf.workdays_in_year("review_date", AS_OF, WorkdayPolicy()).alias("workdays")
    )


def well_milestone_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well, milestone and schedule: first start, distinct dates and rows."""
    return sc.well_milestone_dates(_tables(spark, tables_dir).milestones)


def schedule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date that a schedule ever stated, with the period in which it stood."""
    return sc.schedule_history(_tables(spark, tables_dir).milestones)


def schedule_slip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and milestone in both schedules, how many days the draft moves the date."""
    return sc.schedule_slip(_tables(spark, tables_dir).milestones)


def dev_run_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per development run, the earliest production first-sales date of its wells."""
    t = _tables(spark, tables_dir)
    return sc.dev_run_start_dates(t.milestones, t.wells)


def well_dev_run_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The development run of every well name seen in the crossing layers."""
    t = _tables(spark, tables_dir)
    return sc.well_dev_run_by_name(t.crossings, t.wells)


def unscheduled_exposed_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells that touch parcels but have no dated horizontal drilling milestone."""
    plan = _plan(spark, tables_dir)
    return sc.unscheduled_exposed_wells(plan.exposure, plan.t.milestones, plan.t.wells)


def dev_run_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per development run: when drilling starts and the clearance and title work still open before it."""
    return bp.dev_run_readiness(_tables(spark, tables_dir), AS_OF)


def dev_run_exposure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per development run: scheduled wells and base parcels per exposure tier."""
    plan = _plan(spark, tables_dir)
    return sc.dev_run_exposure_summary(plan.exposure, plan.t.milestones, plan.t.wells)


def fee_in_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit parcel paired with each active fee agreement on it."""
    t = _tables(spark, tables_dir)
    return un.fee_in_unit(t.unit_parcels, t.agreements)


def unit_fee_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: distinct parcels, those with an active fee agreement, and the share."""
    t = _tables(spark, tables_dir)
    return un.unit_fee_share(t.unit_parcels, un.fee_parcels(t.unit_parcels, t.agreements))


def small_lot_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit name, the small-lot counts and whether the unit is crowded with small lots."""
    return un.small_lot_units(_tables(spark, tables_dir).unit_parcels)


def parcels_in_multiple_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel links inside two or more units, with the units and their summed share."""
    return un.parcels_in_multiple_units(_tables(spark, tables_dir).unit_parcels)


def unit_acreage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well and parcel: eligible units, summed share inside them and summed acreage."""
    t = _tables(spark, tables_dir)
    return un.unit_acreage_share(t.wells, t.well_units, t.unit_parcels)


# --- title orders ------------------------------------------------------------

def best_title_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel link, the title order on hand and the title rank it provides."""
    return tt.best_title_order(_tables(spark, tables_dir).title_orders)


def latest_title_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel link, the newest graded title order placed since 2020."""
    return tt.latest_title_order(_tables(spark, tables_dir).title_orders)


def order_cost_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title order, its spend date and cost stage as of the as-of date."""
    return tt.order_cost_stage(_tables(spark, tables_dir).title_orders, AS_OF).select(
        "order_id", "spend_date", "cost_stage"
    )


def overdue_title_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open title orders past their vendor deadline, with days overdue."""
    return tt.overdue_title_orders(_tables(spark, tables_dir).title_orders, AS_OF)


def vendor_overdue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: open orders past deadline, total and worst days overdue."""
    return tt.vendor_overdue_summary(tt.overdue_title_orders(_tables(spark, tables_dir).title_orders, AS_OF))


def vendor_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: received orders and the spread of days from order to receipt."""
    return tt.vendor_turnaround(_tables(spark, tables_dir).title_orders)


def parcel_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel link: orders, first and last order dates, kinds, cancellations and cost."""
    return tt.parcel_order_history(_tables(spark, tables_dir).title_orders)


def historic_title_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual cost of recent standup opinions and abstracts per state, county and type."""
    return tt.historic_title_cost(_tables(spark, tables_dir).title_orders)


def title_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and estimated title cost per spend month and cost stage."""
    return tt.title_spend_by_month(_tables(spark, tables_dir).title_orders, AS_OF)


# --- budget --------------------------------------------------------------------

def rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active forecast unit costs per plan year, state and county, one column per action."""
    return bd.rate_card(_tables(spark, tables_dir).forecasts)


def title_needed_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel and scenario, the title rank it needs."""
    return _typed(
        _plan(spark, tables_dir).needed(SCENARIOS),
        "base_parcel string, scenario string, tier int, acreage decimal(24,6), leased boolean, needed_rank int",
    )


def order_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel and scenario: needed versus on-hand title and the order to place."""
    return _plan(spark, tables_dir).actions(SCENARIOS).select(
        "base_parcel", "scenario", "needed_rank", "available_rank", "covered", "action", "action_class"
    )


def parcel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel and schedule: plan year of its first development and the rates that apply."""
    return _plan(spark, tables_dir).rates


def cost_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel and scenario: projected, in-flight, paid and consolidated cost."""
    return _plan(spark, tables_dir).buckets(SCENARIOS)


def heirship_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel, the expected heirship research cost (0 once title work is complete)."""
    return _plan(spark, tables_dir).heirship()


def default_spend_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel, when title money is expected to be spent."""
    return _plan(spark, tables_dir).spend()


def title_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title budget: per base parcel and scenario, need, action, cost buckets, spend date and heirship."""
    return bp.title_budget(_tables(spark, tables_dir), AS_OF, BUDGET_SCENARIOS)


def title_order_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title order still to place, most urgent first, with its running cost."""
    return bp.title_order_queue(_tables(spark, tables_dir), AS_OF)


def draft_schedule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget scenario and spend year, what adopting the draft drilling schedule does to title cost."""
    return bp.draft_schedule_impact(_tables(spark, tables_dir), AS_OF)


def budget_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base parcel and scenario, what changed in the title budget since an earlier day."""
    return bp.budget_changes(_tables(spark, tables_dir), SINCE, AS_OF)


def title_budget_medium_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title budget under the Medium Low scenario."""
    return bp.title_budget(_tables(spark, tables_dir), AS_OF, (MEDIUM_LOW,))


def budget_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget totals per scenario, state, county and spend year."""
    return bp.budget_by_year(bp.title_budget(_tables(spark, tables_dir), AS_OF, BUDGET_SCENARIOS, sentinels=False))


def budget_by_dev_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget totals per scenario and development run."""
    return bp.budget_by_dev_run(bp.title_budget(_tables(spark, tables_dir), AS_OF, BUDGET_SCENARIOS, sentinels=False))


def county_title_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county under the Current policy: exposed bases, title on hand, still to order."""
    return bp.county_title_coverage(_plan(spark, tables_dir).actions(SCENARIOS))


def exposed_parcels_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposed base parcels that never had a title order on any piece."""
    return bp.exposed_parcels_without_orders(_plan(spark, tables_dir))


# --- ownership and workforce -----------------------------------------------------

def tract_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and county, one over the mean parcels per completed tract name."""
    return own.tract_factor(_tables(spark, tables_dir).tract_parcels)


def _ownership(t: LandTables) -> DataFrame:
    return own.ownership_by_parcel(t.rights, t.tract_parcels, t.parcels)


def ownership_by_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ownership right with owner type and interest, on the parcels of its tract."""
    return _ownership(_tables(spark, tables_dir))


def _density(t: LandTables) -> DataFrame:
    return rv.ReviewInputs(t).densities


def ownership_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy, state and county: rights per parcel and the tract-adjusted figure."""
    return _density(_tables(spark, tables_dir))


def donor_county_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy and table county, density figures with the recipient's gaps filled from the donor."""
    t = _tables(spark, tables_dir)
    counties = spark.createDataFrame(
        [(name, st, county) for name in REVIEW_POLICIES for st, county in county_rows()],
        "policy string, state string, county string",
    )
    dens = _density(t).select("policy", "state", "county", *own.DENSITY_FIGURES)
    rows = counties.join(dens, ["policy", "state", "county"], "left")
    return own.impute_from_donor(rows, ["policy"], DonorRule()).select(
        "policy", "state", "county", *own.DENSITY_FIGURES, "imputed"
    )


def _daily(t: LandTables) -> DataFrame:
    return rv.ReviewInputs(t).daily_rates


def analyst_daily_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy and analyst: active days, rights created and whole rights per day."""
    return _daily(_tables(spark, tables_dir))


def team_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy, the unweighted mean of the analysts' whole daily rates."""
    return wf.team_throughput(_daily(_tables(spark, tables_dir))).select("policy", "analysts", "throughput")


def county_review_workdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review policy and county, analyst workdays needed per parcel."""
    t = _tables(spark, tables_dir)
    return wf.county_review_workdays(_density(t), wf.team_throughput(_daily(t)))


def team_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: team by the ordered rules, reports-to and activity label."""
    return wf.team_assignment(_tables(spark, tables_dir).staff, ProductivityPolicy().rules)


def analyst_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title analyst in a team: pseudonym, active days, rights and mean per day."""
    t = _tables(spark, tables_dir)
    p = ProductivityPolicy()
    return wf.analyst_productivity(t.rights, t.staff, p.rules, p.since, p.types, p.excluded_suffix)


def first_incomplete_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel link, the lowest-id unfinished non-apportionment tract and open tract count."""
    return own.first_incomplete_tract(_tables(spark, tables_dir).tract_parcels)


def unit_ownership_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drilling unit and mineral owner: net acres, leased acres and the owner's share of the unit."""
    t = _tables(spark, tables_dir)
    return own.unit_ownership(t.rights, t.tract_parcels, t.parcels, t.unit_parcels)


def owner_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner keys written in two or more raw spellings."""
    return own.owner_name_variants(_tables(spark, tables_dir).rights)


def owner_concentration_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, the ten owners with the most net acreage in unit-formation rights."""
    return own.owner_concentration(_ownership(_tables(spark, tables_dir)), top=10)


def busiest_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty tracts carrying the most ownership rights."""
    t = _tables(spark, tables_dir)
    return own.busiest_tracts(t.rights, t.tract_parcels, top=20)


def suspense_rights_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tract, the rights recommended for pay suspense."""
    return own.suspense_rights_by_tract(_tables(spark, tables_dir).rights)


def rights_monthly_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rights created per month and owner type, with tracts and creators involved."""
    return own.rights_monthly_by_type(_tables(spark, tables_dir).rights)


# --- review reports ------------------------------------------------------------

def til_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership review ahead of first sales: per review base, deadlines and workload."""
    return rv.review_report(_tables(spark, tables_dir), REVIEW_POLICIES["til"], AS_OF)


def wbco_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership review ahead of horizontal drilling for wells with an open clearance."""
    return rv.review_report(_tables(spark, tables_dir), REVIEW_POLICIES["wbco"], AS_OF)


def combined_review_rebuild(spark: SparkSession, tables_dir: str, database: str = "land_reports") -> DataFrame:
    """Rebuild the stored combined review table ``<database>.combined_review`` and return it."""
    rows = rv.combined_review(_tables(spark, tables_dir), AS_OF)
    ingest.ensure_database(spark, database)
    return rv.rebuild_table(rows, f"`{database}`.`combined_review`", spark.sparkContext.defaultParallelism)


def analyst_capacity_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysts needed per review category, state, county and review year."""
    return rv.analyst_capacity_plan(rv.combined_review(_tables(spark, tables_dir), AS_OF))


def review_workload_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst workdays due per review month and category."""
    return rv.review_workload_by_month(rv.combined_review(_tables(spark, tables_dir), AS_OF))


def review_backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews in order of their deadlines, and which of them today's analysts finish too late."""
    t = _tables(spark, tables_dir)
    return rv.review_backlog_forecast(rv.combined_review(t, AS_OF), rv.title_analysts(t.staff).scalar(), AS_OF)


# --- sources, streams and iterative jobs ----------------------------------------------

def dangling_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between the raw tables: rows and values that lead nowhere."""
    t = _tables(spark, tables_dir)
    return rf.dangling_references({name: t.table(name) for name in SCHEMAS})


def publish_reports(spark: SparkSession, tables_dir: str, database: str = "land_reports") -> DataFrame:
    """Publish the planning reports in the catalog under their names; rows and columns of each."""
    t = _tables(spark, tables_dir)
    reports = {
        "fee_in_unit": lambda: un.fee_in_unit(t.unit_parcels, t.agreements),
        "til_review": lambda: rv.review_report(t, REVIEW_POLICIES["til"], AS_OF),
        "wbco_review": lambda: rv.review_report(t, REVIEW_POLICIES["wbco"], AS_OF),
        "title_budget": lambda: bp.title_budget(t, AS_OF, BUDGET_SCENARIOS),
    }
    return pb.publish(spark, reports, {"combined_review_rebuild": lambda: rv.combined_review(t, AS_OF)}, database)


def export_planning_sheets(spark: SparkSession, tables_dir: str, database: str = "planning_sheets") -> DataFrame:
    """Write the title budget and the combined review as comma-separated text; one row per written line."""
    t = _tables(spark, tables_dir)
    budget = sh.export_sheet(title_budget(spark, tables_dir), "title_budget", ["budget_key"], 2, database)
    review = rv.combined_review(t, AS_OF)
    return budget.unionByName(sh.export_sheet(review, "combined_review_rebuild", ["parcel_number", "category"], 4, database))


def ingest_land_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files with their declared schemas into managed tables; rows per table."""
    return ingest.ingest_land_tables(spark, tables_dir)


def quarantine_bad_parcel_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed parcel links of every linked table; counts per table."""
    return ingest.quarantine_bad_parcel_links(spark, tables_dir)


def milestone_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current schedule table maintained from milestones read as a stream."""
    return streams.milestone_upsert(spark, tables_dir)


def rights_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rights per creator and day, maintained from rights read as a stream."""
    return streams.rights_daily_stream(spark, tables_dir)


def title_orders_weekly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly title orders and estimated spend per county, maintained from a stream."""
    return streams.title_orders_weekly_stream(spark, tables_dir)


def schedule_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well, milestone and schedule: how the reported date moved between extracts."""
    return streams.schedule_change_stream(spark, tables_dir)


def unit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units grouped by shared parcels into connected clusters."""
    return graph.unit_clusters(_tables(spark, tables_dir).unit_parcels)


def reporting_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff contact, steps to the top of its reports-to chain and that top contact."""
    return graph.reporting_chain(_tables(spark, tables_dir).staff)


def approx_distinct_owners_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, an estimate of distinct owners (HLL sketch) and exact rights."""
    return sk.approx_distinct_owners(_ownership(_tables(spark, tables_dir)))


def approx_title_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order type, approximate median and 90th percentile of actual title cost."""
    return sk.approx_cost_quantiles(_tables(spark, tables_dir).title_orders)


def creator_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff accounts that created at least one percent of all ownership rights."""
    return sk.heavy_creators(_tables(spark, tables_dir).rights)


def title_turnaround_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days to receipt and receipt date for every open title order."""
    return ml.title_turnaround_model(_tables(spark, tables_dir).title_orders)[1]


def title_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted actual cost for every title order not yet costed."""
    return ml.title_cost_model(_tables(spark, tables_dir).title_orders)[1]
