"""The title budget: per base parcel and scenario, what to order and what it costs.

Plan shape.  Every fact is computed once per ``BudgetPlan`` and keyed by the
base parcel:

* development - exposure pairs rolled up once (tier, wells, first dates);
* pieces      - acreage of the split pieces, from the parcel records;
* workflow    - the most advanced workflow status, from the parcel records;
* leases      - healthy agreements per base;
* on hand     - the best title order per link, carrying its cost stage and costs;
* rates       - the small rate card, joined on (plan year, state, county).

These are joined on ``base_parcel`` and each parcel row is then expanded into
one row per scenario in place (``inline``), so the scenarios add no join or
shuffle; the order action, cost buckets, spend date and heirship cost are
column expressions over that row.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terratitle.functions.geography import link_county, link_state
from terratitle.functions.lookups import NO_TITLE_RANK
from terratitle.functions.parcel_ids import budget_base
from terratitle.functions.text import text_is
from terratitle.operators import budget as bd
from terratitle.operators.joins import RATE_CARD_ROWS, bounded_broadcast
from terratitle.operators import parcels as pc
from terratitle.operators import titles as tt
from terratitle.operators.sequence import sequence_number
from terratitle.operators import wells as wl
from terratitle.policies import BUDGET_SCENARIOS, BUDGET_UNITS, CURRENT, NeedPolicy
from terratitle.sources import SCHEMAS, LandTables

SENTINEL_TEXT = "BLANK"
SENTINEL_DATE = dt.date(1900, 1, 1)


class BudgetPlan:
    """The budget's intermediate results over one table set, each planned once."""

    def __init__(self, t: LandTables, as_of: dt.date):
        self.t = t
        self.as_of = as_of

    @cached_property
    def exposure(self) -> DataFrame:
        eligible = wl.eligible_well_units(self.t.wells, self.t.well_units, BUDGET_UNITS)
        return wl.well_parcel_exposure(self.t.crossings, eligible, self.t.unit_parcels)

    @cached_property
    def development(self) -> DataFrame:
        return wl.base_development(self.exposure, self.t.milestones, self.t.wells)

    @cached_property
    def tiers(self) -> DataFrame:
        return self.development.select("base_parcel", "tier", "wells")

    @cached_property
    def earliest(self) -> DataFrame:
        return self.development.select(*wl.EARLIEST_COLUMNS)

    @cached_property
    def pieces(self) -> DataFrame:
        return pc.split_parcel_rollup(self.t.parcels)

    @cached_property
    def leased(self) -> DataFrame:
        return pc.leased_parcels(self.t.agreements)

    @cached_property
    def workflow(self) -> DataFrame:
        return pc.best_workflow_status(self.t.parcels)

    @cached_property
    def best_orders(self) -> DataFrame:
        """Best order per link with its spend date, cost stage and costs (no second pass)."""
        return tt.best_title_order(
            self.t.title_orders,
            {
                "spend_date": tt.spend_date(),
                "cost_stage": tt.cost_stage(self.as_of),
                "title_cost": F.col("title_cost"),
                "estimated_cost": F.col("estimated_cost"),
                "certifier": F.col("certifier"),
            },
        )

    @cached_property
    def staged_orders(self) -> DataFrame:
        return tt.order_cost_stage(self.t.title_orders, self.as_of)

    @cached_property
    def card(self) -> DataFrame:
        return bd.rate_card(self.t.forecasts)

    @cached_property
    def rates(self) -> DataFrame:
        return bd.parcel_rates(self.earliest, self.card)

    def needed(self, scenarios: Sequence[NeedPolicy]) -> DataFrame:
        return bd.title_needed_by_scenario(self.tiers, self.pieces, self.leased, scenarios)

    def actions(self, scenarios: Sequence[NeedPolicy]) -> DataFrame:
        return bd.order_action(self.needed(scenarios), self.best_orders)

    def buckets(self, scenarios: Sequence[NeedPolicy]) -> DataFrame:
        return bd.cost_buckets(self.actions(scenarios), self.rates, self.best_orders, self.staged_orders)

    def spend(self) -> DataFrame:
        return bd.default_spend_date(self.earliest, self.best_orders, self.staged_orders, self.as_of)

    def heirship(self) -> DataFrame:
        return bd.heirship_cost(self.tiers, self.workflow)

    def parcel_rows(self, draft_date: str = "draft_date") -> DataFrame:
        """One row per base parcel near scheduled wells with every budget input attached.

        The draft rates are those of the year of ``draft_date``.
        """
        orders = self.best_orders.select(
            F.col("parcel_link").alias("base_parcel"),
            "order_id",
            F.col("order_type").alias("title_order_type"),
            F.col("order_status").alias("title_order_status"),
            F.col("quality").alias("title_quality"),
            "available_rank", "spend_date", "cost_stage", "title_cost", "estimated_cost", "certifier",
        ).withColumnRenamed("spend_date", "_order_spend")
        rows = (
            self.development
            .join(
                self.pieces.select("base_parcel", F.col("total_acres").alias("acreage"), "pieces", F.col("acres").alias("piece_acres")),
                "base_parcel",
                "left",
            )
            .join(self.leased.select("base_parcel", F.lit(True).alias("_leased")), "base_parcel", "left")
            .join(self.workflow, "base_parcel", "left")
            .join(orders, "base_parcel", "left")
        )
        prod_year, prod_branch = bd.plan_year("prod_date")
        draft_year, _ = bd.plan_year(draft_date)
        keyed = rows.select(
            "*",
            F.coalesce("_leased", F.lit(False)).alias("leased"),
            link_state(F.substring(F.trim("base_parcel"), 1, 6)).alias("state"),
            link_county(F.substring(F.trim("base_parcel"), 1, 6)).alias("county"),
            prod_year.alias("plan_year"),
            prod_branch.alias("plan_year_branch"),
            draft_year.alias("_draft_year"),
        ).drop("_leased")
        card = bounded_broadcast(self.card, RATE_CARD_ROWS)
        prod_card = card.select(
            F.col("plan_year").alias("_py"), F.col("state").alias("_ps"), F.col("county").alias("_pc"),
            *[F.col(c).alias(f"_{c}") for c in bd.RATE_COLUMNS],
        )
        draft_card = card.select(
            F.col("plan_year").alias("_dy"), F.col("state").alias("_ds"), F.col("county").alias("_dc"),
            *[F.col(c).alias(f"_d_{c}") for c in bd.RATE_COLUMNS],
        )
        return (
            keyed.join(
                prod_card,
                (F.col("plan_year") == F.col("_py")) & (F.col("state") == F.col("_ps")) & (F.col("county") == F.col("_pc")),
                "left",
            )
            .join(
                draft_card,
                (F.col("_draft_year") == F.col("_dy")) & (F.col("state") == F.col("_ds")) & (F.col("county") == F.col("_dc")),
                "left",
            )
            .drop("_py", "_ps", "_pc", "_dy", "_ds", "_dc", "_draft_year")
        )


def fill_sentinels(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Report form: NULL text becomes BLANK, numbers 0 and dates 1900-01-01, except ``keep``."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            out.append(c)
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(SENTINEL_TEXT)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.coalesce(c, F.lit(SENTINEL_DATE)).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


BUDGET_KEEP = ("spend_date", "spend_year", "defaulted", "leased", "covered")


def title_budget(t: LandTables, as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS,
                 sentinels: bool = True) -> DataFrame:
    """Per base parcel and scenario: need, on-hand title, order action, cost buckets,
    spend date, heirship cost, and the wells, pieces and rates behind them."""
    plan = BudgetPlan(t, as_of)
    rows = plan.parcel_rows()
    per_scenario = F.array(
        *[
            F.struct(
                F.lit(p.name).alias("_scenario"),
                F.lit(p.label or p.name).alias("_label"),
                F.lit(p.key_suffix).alias("_suffix"),
                bd.needed_rank(p).alias("needed_rank"),
            )
            for p in scenarios
        ]
    )
    expanded = rows.select("*", F.inline(per_scenario)).withColumn(
        "available_rank", F.coalesce("available_rank", F.lit(NO_TITLE_RANK)).cast("int")
    )
    covered, action, action_class = bd.action_columns(F.col("needed_rank"), F.col("available_rank"))
    with_action = expanded.select("*", covered.alias("covered"), action.alias("action"),
                                  action_class.alias("action_class"))
    b = bd.bucket_columns(F.col("action"), F.col("covered"), F.col("cost_stage"), F.col("title_cost"),
                          F.col("estimated_cost"), "_")
    spend = bd.spend_with_default(F.col("_order_spend"), F.col("prod_date"), as_of)
    heir, heir_full = bd.heirship_columns(F.col("county"), F.col("workflow_status"))
    out = with_action.select(
        F.concat(F.col("base_parcel"), F.col("_suffix")).alias("budget_key"),
        "base_parcel",
        F.col("_label").alias("scenario"),
        "state", "county", "tier", "acreage", "leased",
        "needed_rank", "available_rank", "covered", "action", "action_class",
        "order_id", "title_order_type", "title_order_status", "title_quality", "cost_stage",
        b["unit_rate"].alias("unit_rate"),
        bd.priced(F.col("action"), "_d_").cast("decimal(18,2)").alias("draft_unit_rate"),
        b["projected_cost"].alias("projected_cost"),
        b["in_flight_cost"].alias("in_flight_cost"),
        b["paid_cost"].alias("paid_cost"),
        b["consolidated_cost"].alias("consolidated_cost"),
        b["final_cost_type"].alias("final_cost_type"),
        "workflow_status",
        F.coalesce(F.col("workflow_rank"), F.lit(0)).cast("int").alias("workflow_rank"),
        "prod_date", "prod_well_uid", "prod_dev_run", "draft_date", "draft_well_uid",
        "wb_prod_date", "wb_draft_date", "plan_year", "plan_year_branch",
        spend.alias("spend_date"),
        F.year(spend).alias("spend_year"),
        F.col("_order_spend").isNull().alias("defaulted"),
        heir.alias("heirship_cost"),
        heir_full.alias("heirship_cost_incl_complete"),
        "certifier", "title_cost", "estimated_cost",
        "prod_well_name", "draft_dev_run",
        "wb_prod_well_uid", "wb_prod_dev_run", "wb_draft_well_uid", "wb_draft_dev_run",
        F.col("wells").alias("well_count"), "well_names", "dev_runs", "exposures", "drilling_dates",
        "pieces", "piece_acres",
        *[F.col(f"_{c}").alias(c) for c in bd.RATE_COLUMNS],
        *[F.col(f"_d_{c}").alias(f"draft_{c}") for c in bd.RATE_COLUMNS],
    )
    return fill_sentinels(out, keep=BUDGET_KEEP) if sentinels else out


def draft_schedule_impact(t: LandTables, as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS) -> DataFrame:
    """Per scenario and spend year: parcels and title cost as scheduled, and with the draft schedule adopted.

    Adopting it gives every well its draft drilling date, or its production date if it
    has none.  Exposure, needed title and existing orders stay, so each parcel is worked
    out once and counted in the spend year of either plan.
    """
    rows = BudgetPlan(t, as_of).parcel_rows("adopted_date")
    ranks = F.array(*[F.struct(F.lit(p.name).alias("scenario"), bd.needed_rank(p).alias("needed_rank")) for p in scenarios])
    covered, action, _ = bd.action_columns(F.col("needed_rank"), F.coalesce("available_rank", F.lit(NO_TITLE_RANK)))
    planned = rows.select("*", F.inline(ranks)).select("*", covered.alias("covered"), action.alias("action"))

    def plan(date: str, rates: str, production: bool) -> F.Column:
        spend = bd.spend_with_default(F.col("_order_spend"), F.col(date), as_of)
        order = [F.col(c) for c in ("action", "covered", "cost_stage", "title_cost", "estimated_cost")]
        cost, none = bd.bucket_columns(*order, rates)["consolidated_cost"], F.lit(0).cast("decimal(18,2)")
        return F.struct(
            F.year(spend).alias("spend_year"),
            F.lit(int(production)).alias("production_parcels"),
            F.lit(int(not production)).alias("draft_parcels"),
            (cost if production else none).alias("production_cost"),
            (none if production else cost).alias("draft_cost"),
        )

    both = F.inline(F.array(plan("prod_date", "_", True), plan("adopted_date", "_d_", False)))
    counts, costs = ("production_parcels", "draft_parcels"), ("production_cost", "draft_cost")
    totals = planned.select("scenario", both).groupBy("scenario", "spend_year").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.sum(c).cast("decimal(28,2)").alias(c) for c in costs]
    )
    return totals.withColumn("cost_change", (F.col("draft_cost") - F.col("production_cost")).cast("decimal(28,2)"))


def known_on(t: LandTables, day: dt.date) -> LandTables:
    """The tables as they stood when ``day`` ended: without later schedule rows, title orders and invoices."""
    after = F.lit(day + dt.timedelta(days=1))
    invoiced = F.when(F.col("date_invoiced") <= F.lit(day), F.col("date_invoiced"))
    changed = {
        "milestones": t.milestones.where(F.col("loaded_at") < after),
        "title_orders": t.title_orders.where(F.col("created_at") < after).withColumn("date_invoiced", invoiced),
    }
    return LandTables.from_frames(t.spark, {name: changed.get(name, t.table(name)) for name in SCHEMAS})


def budget_changes(t: LandTables, since: dt.date, as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS) -> DataFrame:
    """Per base parcel and scenario, how action and cost differ between the budgets known on two days.

    ``change`` is "new" for parcels that only the later day has, else "action" or "cost";
    rows that stayed the same are left out.  Schedules only gain rows, so no parcel of the
    earlier day is missing later, and the changes add up to the difference of the totals.
    """
    if as_of < since:
        raise ValueError(f"as_of {as_of} lies before since {since}")

    def budget(day: dt.date, name: str) -> DataFrame:
        def planned(needed: F.Column) -> F.Column:
            covered, action, _ = bd.action_columns(needed, F.coalesce("available_rank", F.lit(NO_TITLE_RANK)))
            order = [F.col(c) for c in ("cost_stage", "title_cost", "estimated_cost")]
            return F.struct(action.alias("action"), bd.bucket_columns(action, covered, *order, "_")["consolidated_cost"].alias("cost"))

        rows = BudgetPlan(known_on(t, day), day).parcel_rows()
        return rows.select("base_parcel", F.transform(F.array(*[bd.needed_rank(p) for p in scenarios]), planned).alias(name))

    def both(place: int, scenario: NeedPolicy) -> F.Column:
        values = [F.col(day)[place][c].alias(f"{day}_{c}") for c in ("action", "cost") for day in ("old", "new")]
        return F.struct(F.lit(scenario.name).alias("scenario"), *values)

    days = budget(as_of, "new").join(budget(since, "old"), "base_parcel", "left")
    rows = days.select("base_parcel", F.col("old").isNull().alias("_added"), F.inline(F.array(*[both(i, p) for i, p in enumerate(scenarios)])))
    change = (
        F.when(F.col("_added"), F.lit("new"))
        .when(~F.col("old_action").eqNullSafe(F.col("new_action")), F.lit("action"))
        .when(~F.col("old_cost").eqNullSafe(F.col("new_cost")), F.lit("cost"))
    )
    difference = F.coalesce("new_cost", F.lit(0)) - F.coalesce("old_cost", F.lit(0))
    return rows.select(
        "base_parcel", "scenario", change.alias("change"), "old_action", "new_action", "old_cost", "new_cost",
        difference.cast("decimal(18,2)").alias("cost_change"),
    ).where(F.col("change").isNotNull())


QUEUE_COLUMNS = ("place", "base_parcel", "state", "county", "tier", "action", "order_by", "days_left", "cost", "running_cost")


def title_order_queue(t: LandTables, as_of: dt.date, scenario: NeedPolicy = CURRENT) -> DataFrame:
    """Every title order still to place under a policy, most urgent first, with its running cost.

    An order is due three years ahead of the parcel's first drilling.  Parcels without a
    date come last; ties go to the stronger exposure tier, then to the parcel's id.
    """
    rows = BudgetPlan(t, as_of).parcel_rows().withColumn("needed_rank", bd.needed_rank(scenario))
    _, action, action_class = bd.action_columns(F.col("needed_rank"), F.coalesce("available_rank", F.lit(NO_TITLE_RANK)))
    order_by = F.date_sub("prod_date", bd.DEFAULT_SPEND_LEAD_DAYS)
    waiting = rows.where(action_class.isin("New", "Upgrade")).select(
        "base_parcel", "state", "county", "tier", action.alias("action"), order_by.alias("order_by"),
        F.datediff(order_by, F.lit(as_of)).alias("days_left"), bd.priced(action, "_").cast("decimal(18,2)").alias("cost"),
    )
    order = [F.col("order_by").asc_nulls_last(), F.col("tier").asc(), F.col("base_parcel").asc()]
    queue = sequence_number(waiting, order, "place", totals={"running_cost": "cost"})
    return queue.withColumn("running_cost", F.col("running_cost").cast("decimal(28,2)")).select(*QUEUE_COLUMNS)


def dev_run_readiness(t: LandTables, as_of: dt.date) -> DataFrame:
    """Per development run with scheduled drilling: its start, and the clearances and parcels still open before it.

    A parcel counts once in each run whose wells it is exposed to.  It is uncovered if the
    Current policy needs title that isn't on hand, and unfinished until its workflow ends.
    """
    plan = BudgetPlan(t, as_of)
    dates = wl.well_schedule_dates(t.milestones).where(F.col("prod_date").isNotNull()).select("well_uid", "prod_date")
    wells = t.wells.where(F.col("dev_run_name").isNotNull()).select("well_uid", "dev_run_name").join(dates, "well_uid")
    waiting = t.clearances.where(wl.is_open_clearance("status")).select("well_uid", "dev_run_name", F.lit(True).alias("_open")).distinct()
    runs = wells.join(waiting, ["well_uid", "dev_run_name"], "left").groupBy("dev_run_name").agg(
        F.countDistinct("well_uid").alias("wells"),
        F.min("prod_date").alias("drilling_start"),
        F.countDistinct(F.when(F.col("_open"), F.col("well_uid"))).alias("open_clearances"),
    )
    title = plan.actions((CURRENT,)).select("base_parcel", (~F.col("covered")).alias("_uncovered"))
    done = plan.workflow.where(text_is("workflow_status", "Title Complete")).select("base_parcel", F.lit(True).alias("_done"))
    exposed = plan.exposure.join(wells, "well_uid").select("dev_run_name", budget_base("parcel_link").alias("base_parcel")).distinct()
    parcels = exposed.join(title, "base_parcel", "left").join(done, "base_parcel", "left").groupBy("dev_run_name").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count_if("_uncovered").alias("uncovered"),
        F.count_if(F.col("_done").isNull()).alias("unfinished"),
    )
    return runs.join(parcels, "dev_run_name", "left").select(
        "dev_run_name", "wells", "drilling_start",
        F.datediff("drilling_start", F.lit(as_of)).alias("days_to_start"),
        "open_clearances",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("parcels", "uncovered", "unfinished")],
    )


def budget_by_year(budget: DataFrame) -> DataFrame:
    """Budget totals per scenario, state, county and spend year."""
    return budget.groupBy("scenario", "state", "county", "spend_year").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.sum("projected_cost").cast("decimal(28,2)").alias("projected_cost"),
        F.sum("in_flight_cost").cast("decimal(28,2)").alias("in_flight_cost"),
        F.sum("paid_cost").cast("decimal(28,2)").alias("paid_cost"),
        F.sum("consolidated_cost").cast("decimal(28,2)").alias("consolidated_cost"),
        F.sum("heirship_cost").cast("decimal(28,2)").alias("heirship_cost"),
    )


def county_title_coverage(acts: DataFrame) -> DataFrame:
    """Per county under the Current policy: exposed bases, title on hand, still to order."""
    rows = acts.where(F.col("scenario") == F.lit("Current"))
    return rows.groupBy(link_state("base_parcel").alias("state"), link_county("base_parcel").alias("county")).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(F.col("available_rank") < 4, F.lit(1))).alias("with_title"),
        F.count(F.when(F.col("covered"), F.lit(1))).alias("covered"),
        F.count(F.when(F.col("action_class") == F.lit("New"), F.lit(1))).alias("to_order"),
        F.count(F.when(F.col("action_class") == F.lit("Upgrade"), F.lit(1))).alias("to_upgrade"),
    )


def exposed_parcels_without_orders(plan: BudgetPlan) -> DataFrame:
    """Exposed base parcels that never had a title order on any piece."""
    ordered = (
        pc.with_order_links(plan.t.title_orders)
        .where(F.col("parcel_link").isNotNull())
        .select(F.substring_index("parcel_link", "_", 1).alias("base_parcel"))
    )
    return plan.tiers.join(ordered, "base_parcel", "left_anti").select("base_parcel", "tier", "wells")


def budget_by_dev_run(budget: DataFrame) -> DataFrame:
    """Budget totals per scenario and development run of each parcel's first development.

    Development runs are how drilling is scheduled, so this is the budget in the
    order the title team will meet it; parcels without a run form their own row.
    """
    return budget.groupBy("scenario", F.col("prod_dev_run").alias("dev_run_name")).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.min("prod_date").alias("first_development"),
        F.count(F.when(F.col("action_class") == F.lit("New"), F.lit(1))).alias("orders_to_place"),
        F.count(F.when(F.col("action_class") == F.lit("Upgrade"), F.lit(1))).alias("upgrades"),
        F.sum("projected_cost").cast("decimal(28,2)").alias("projected_cost"),
        F.sum("consolidated_cost").cast("decimal(28,2)").alias("consolidated_cost"),
        F.sum("heirship_cost").cast("decimal(28,2)").alias("heirship_cost"),
    )


# The same results in plain SQL (DuckDB, over the raw tables).


def title_budget_sql(as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS) -> str:
    from terratitle.functions import sql_fragments as sq
    from terratitle.operators.parcels import BEST_WORKFLOW_STATUS_SQL, SPLIT_PARCEL_ROLLUP_SQL
    from terratitle.operators.titles import best_title_order_sql
    from terratitle.operators.wells import development_details_sql, earliest_sql

    labels = ", ".join(f"('{p.name}', '{p.label or p.name}', '{p.key_suffix}')" for p in scenarios)

    def text(x: str, name: str) -> str:
        return f"coalesce({x}, '{SENTINEL_TEXT}') AS {name}"

    def num(x: str, name: str) -> str:
        return f"coalesce({x}, 0) AS {name}"

    def day(x: str, name: str) -> str:
        return f"coalesce({x}, DATE '{SENTINEL_DATE}') AS {name}"

    return f"""
WITH lab(scenario, label, suffix) AS (VALUES {labels}),
n AS ({bd.title_needed_sql(scenarios)}),
a AS ({bd.order_action_sql(scenarios)}),
c AS ({bd.cost_buckets_sql(scenarios, as_of)}),
b AS ({best_title_order_sql(", certifier, title_cost, estimated_cost")}),
w AS ({BEST_WORKFLOW_STATUS_SQL}),
e AS ({earliest_sql()}),
r AS (SELECT * FROM ({bd.parcel_rates_sql()}) WHERE schedule = 'production'),
rd AS (SELECT * FROM ({bd.parcel_rates_sql()}) WHERE schedule = 'draft'),
x AS ({development_details_sql()}),
sp AS ({SPLIT_PARCEL_ROLLUP_SQL}),
s AS ({bd.default_spend_date_sql(as_of)}),
h AS ({bd.heirship_cost_sql()}),
counties(prefix, st, county) AS (VALUES {sq.COUNTY_VALUES})
SELECT {text("a.base_parcel || lab.suffix", "budget_key")}, {text("a.base_parcel", "base_parcel")},
       {text("lab.label", "scenario")}, {text(sq.link_state("a.base_parcel"), "state")}, {text("cn.county", "county")},
       {num("n.tier", "tier")}, {num("n.acreage", "acreage")}, n.leased,
       {num("a.needed_rank", "needed_rank")}, {num("a.available_rank", "available_rank")}, a.covered,
       {text("a.action", "action")}, {text("a.action_class", "action_class")},
       {num("b.order_id", "order_id")}, {text("b.order_type", "title_order_type")},
       {text("b.order_status", "title_order_status")}, {text("b.quality", "title_quality")},
       {text("c.cost_stage", "cost_stage")}, {num("c.unit_rate", "unit_rate")}, {num("c.draft_unit_rate", "draft_unit_rate")},
       {num("c.projected_cost", "projected_cost")}, {num("c.in_flight_cost", "in_flight_cost")},
       {num("c.paid_cost", "paid_cost")}, {num("c.consolidated_cost", "consolidated_cost")},
       {text("c.final_cost_type", "final_cost_type")},
       {text("w.workflow_status", "workflow_status")}, {num("w.workflow_rank", "workflow_rank")},
       {day("e.prod_date", "prod_date")}, {num("e.prod_well_uid", "prod_well_uid")}, {text("e.prod_dev_run", "prod_dev_run")},
       {day("e.draft_date", "draft_date")}, {num("e.draft_well_uid", "draft_well_uid")},
       {day("e.wb_prod_date", "wb_prod_date")}, {day("e.wb_draft_date", "wb_draft_date")},
       {num("r.plan_year", "plan_year")}, {num("r.branch", "plan_year_branch")},
       s.spend_date, s.spend_year, s.defaulted,
       {num("h.heirship_cost", "heirship_cost")}, {num("h.heirship_cost_incl_complete", "heirship_cost_incl_complete")},
       {text("b.certifier", "certifier")}, {num("b.title_cost", "title_cost")}, {num("b.estimated_cost", "estimated_cost")},
       {text("x.prod_well_name", "prod_well_name")}, {text("x.draft_dev_run", "draft_dev_run")},
       {num("x.wb_prod_well_uid", "wb_prod_well_uid")}, {text("x.wb_prod_dev_run", "wb_prod_dev_run")},
       {num("x.wb_draft_well_uid", "wb_draft_well_uid")}, {text("x.wb_draft_dev_run", "wb_draft_dev_run")},
       {num("x.well_count", "well_count")}, x.well_names, x.dev_runs, x.exposures, x.drilling_dates,
       sp.pieces, sp.acres AS piece_acres,
       {", ".join(num(f"r.{c}", c) for c in bd.RATE_COLUMNS)},
       {", ".join(num(f"rd.{c}", f"draft_{c}") for c in bd.RATE_COLUMNS)}
FROM a
JOIN lab ON lab.scenario = a.scenario
JOIN n ON n.base_parcel = a.base_parcel AND n.scenario = a.scenario
JOIN c ON c.base_parcel = a.base_parcel AND c.scenario = a.scenario
LEFT JOIN b ON b.parcel_link = a.base_parcel
LEFT JOIN w ON w.base_parcel = a.base_parcel
LEFT JOIN e ON e.base_parcel = a.base_parcel
LEFT JOIN r ON r.base_parcel = a.base_parcel
LEFT JOIN rd ON rd.base_parcel = a.base_parcel
LEFT JOIN x ON x.base_parcel = a.base_parcel
LEFT JOIN sp ON sp.base_parcel = a.base_parcel
LEFT JOIN s ON s.base_parcel = a.base_parcel
LEFT JOIN h ON h.base_parcel = a.base_parcel
LEFT JOIN counties cn ON cn.prefix = substr(a.base_parcel, 1, 6)
"""


def draft_schedule_impact_sql(as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS) -> str:
    """The buckets and spend dates of both plans; the draft one over milestones that hold its dates."""
    adopted = """(
    SELECT m.* REPLACE (CASE WHEN m.schedule = 'production' THEN coalesce(d.start_date, m.start_date) ELSE m.start_date END AS start_date)
    FROM (SELECT * FROM milestones UNION ALL
          SELECT * REPLACE ('production' AS schedule) FROM milestones WHERE schedule = 'draft') m
    LEFT JOIN (SELECT well_uid, min(start_date) AS start_date FROM milestones
               WHERE schedule = 'draft' AND milestone = 'Horizontal_Drilling' GROUP BY 1) d
    ON d.well_uid = m.well_uid AND m.milestone = 'Horizontal_Drilling'
)"""
    plan = f"""
SELECT c.scenario, s.spend_year, count(*) AS parcels, sum(c.consolidated_cost) AS cost
FROM ({bd.cost_buckets_sql(scenarios, as_of)}) c JOIN ({bd.default_spend_date_sql(as_of)}) s USING (base_parcel) GROUP BY 1, 2
"""
    return f"""
WITH p AS ({plan}), d AS ({plan.replace("FROM milestones", f"FROM {adopted} milestones")})
SELECT coalesce(p.scenario, d.scenario) AS scenario, coalesce(p.spend_year, d.spend_year) AS spend_year,
       coalesce(p.parcels, 0) AS production_parcels, coalesce(d.parcels, 0) AS draft_parcels,
       coalesce(p.cost, 0) AS production_cost, coalesce(d.cost, 0) AS draft_cost,
       coalesce(d.cost, 0) - coalesce(p.cost, 0) AS cost_change
FROM p FULL JOIN d ON d.scenario = p.scenario AND d.spend_year IS NOT DISTINCT FROM p.spend_year
"""


def budget_changes_sql(since: dt.date, as_of: dt.date, scenarios: Sequence[NeedPolicy] = BUDGET_SCENARIOS) -> str:
    def budget(day: dt.date) -> str:
        buckets = re.sub(r"\b(milestones|title_orders)\b", r"known_\1", bd.cost_buckets_sql(scenarios, day))
        return f"""
    WITH known_milestones AS (SELECT * FROM milestones WHERE loaded_at < DATE '{day}' + 1),
    known_title_orders AS (
        SELECT * REPLACE (CASE WHEN date_invoiced <= DATE '{day}' THEN date_invoiced END AS date_invoiced)
        FROM title_orders WHERE created_at < DATE '{day}' + 1)
    SELECT base_parcel, scenario, action, consolidated_cost AS cost FROM ({buckets})"""

    return f"""
SELECT n.base_parcel, n.scenario,
       CASE WHEN o.base_parcel IS NULL THEN 'new' WHEN o.action IS DISTINCT FROM n.action THEN 'action' ELSE 'cost' END AS change,
       o.action AS old_action, n.action AS new_action, o.cost AS old_cost, n.cost AS new_cost,
       coalesce(n.cost, 0) - coalesce(o.cost, 0) AS cost_change
FROM ({budget(as_of)}) n LEFT JOIN ({budget(since)}) o ON o.base_parcel = n.base_parcel AND o.scenario = n.scenario
WHERE o.base_parcel IS NULL OR o.action IS DISTINCT FROM n.action OR o.cost IS DISTINCT FROM n.cost
"""


def title_order_queue_sql(as_of: dt.date, scenario: NeedPolicy = CURRENT) -> str:
    from terratitle.functions import sql_fragments as sq
    from terratitle.operators.wells import earliest_sql, tier_sql

    return f"""
WITH q AS (
    SELECT c.base_parcel, {sq.link_state('c.base_parcel')} AS state, cn.county, t.tier, c.action, e.prod_date - {bd.DEFAULT_SPEND_LEAD_DAYS} AS order_by,
           datediff('day', DATE '{as_of}', e.prod_date - {bd.DEFAULT_SPEND_LEAD_DAYS})::INTEGER AS days_left, c.unit_rate AS cost
    FROM ({bd.cost_buckets_sql((scenario,), as_of)}) c JOIN ({tier_sql()}) t USING (base_parcel) JOIN ({earliest_sql()}) e USING (base_parcel)
    LEFT JOIN (VALUES {sq.COUNTY_VALUES}) cn(prefix, st, county) ON cn.prefix = substr(c.base_parcel, 1, 6)
    WHERE c.action_class IN ('New', 'Upgrade')
)
SELECT row_number() OVER o AS place, base_parcel, state, county, tier, action, order_by, days_left, cost,
       coalesce(sum(cost) OVER o, 0) AS running_cost
FROM q WINDOW o AS (ORDER BY order_by NULLS LAST, tier, base_parcel)
"""


def dev_run_readiness_sql(as_of: dt.date) -> str:
    from terratitle.operators.parcels import BEST_WORKFLOW_STATUS_SQL
    from terratitle.operators.wells import exposure_sql

    return f"""
WITH w AS (
    SELECT w.dev_run_name, w.well_uid, min(m.start_date) AS start FROM wells w JOIN milestones m USING (well_uid)
    WHERE w.dev_run_name IS NOT NULL AND m.schedule = 'production' AND m.milestone = 'Horizontal_Drilling'
      AND m.start_date IS NOT NULL GROUP BY 1, 2
),
b AS (SELECT DISTINCT w.dev_run_name, split_part(e.parcel_link, '_', 1) AS base_parcel FROM w JOIN ({exposure_sql(BUDGET_UNITS)}) e USING (well_uid)),
p AS (
    SELECT b.dev_run_name, count(*) AS parcels, count(*) FILTER (WHERE NOT a.covered) AS uncovered,
           count(*) FILTER (WHERE coalesce(lower(trim(s.workflow_status)), '') <> 'title complete') AS unfinished
    FROM b LEFT JOIN ({bd.order_action_sql((CURRENT,))}) a USING (base_parcel)
    LEFT JOIN ({BEST_WORKFLOW_STATUS_SQL}) s USING (base_parcel) GROUP BY 1
)
SELECT w.dev_run_name, count(*) AS wells, min(w.start) AS drilling_start,
       datediff('day', DATE '{as_of}', min(w.start))::INTEGER AS days_to_start,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM clearances c WHERE c.well_uid = w.well_uid AND c.dev_run_name = w.dev_run_name
           AND substr(ltrim(c.status), 1, 1) NOT IN ('3', '4'))) AS open_clearances,
       coalesce(any_value(p.parcels), 0) AS parcels, coalesce(any_value(p.uncovered), 0) AS uncovered,
       coalesce(any_value(p.unfinished), 0) AS unfinished
FROM w LEFT JOIN p USING (dev_run_name) GROUP BY 1
"""


def budget_by_year_sql(as_of: dt.date) -> str:
    return f"""
SELECT scenario, state, county, spend_year, count(*) AS parcels,
       sum(projected_cost) AS projected_cost, sum(in_flight_cost) AS in_flight_cost, sum(paid_cost) AS paid_cost,
       sum(consolidated_cost) AS consolidated_cost, sum(heirship_cost) AS heirship_cost
FROM ({title_budget_sql(as_of).replace("'BLANK'", "NULL")}) GROUP BY 1, 2, 3, 4
"""


def budget_by_dev_run_sql(as_of: dt.date) -> str:
    nulls = title_budget_sql(as_of).replace("'BLANK'", "NULL").replace(f"DATE '{SENTINEL_DATE}'", "NULL")
    return f"""
SELECT scenario, prod_dev_run AS dev_run_name, count(*) AS parcels, min(prod_date) AS first_development,
       count(*) FILTER (WHERE action_class = 'New') AS orders_to_place,
       count(*) FILTER (WHERE action_class = 'Upgrade') AS upgrades,
       sum(projected_cost) AS projected_cost, sum(consolidated_cost) AS consolidated_cost,
       sum(heirship_cost) AS heirship_cost
FROM ({nulls}) GROUP BY 1, 2
"""
