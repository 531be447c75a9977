"""Title budget: needed versus on-hand title, the order to place and what it costs.

Scenarios are not separate copies of the pipeline: the per-parcel facts are
computed once and each parcel row is expanded into one row per scenario with
``inline(array(struct...))``, so adding a scenario adds no join or shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions.geography import link_county, link_state
from terratitle.functions.lookups import HEIRSHIP_BASE_COST, NO_TITLE_RANK, heirship_rate
from terratitle.functions.text import text_is
from terratitle.operators.joins import RATE_CARD_ROWS, bounded_broadcast
from terratitle.policies import NeedPolicy

# Forecast actions of the rate card and the cost column each becomes.
RATE_ACTIONS: dict[str, str] = {
    "Order Targeted Scope": "targeted_cost",
    "Order SUAB": "abstract_cost",
    "Convert to SUTO": "upgrade_cost",
    "Order SUTO": "opinion_cost",
}
RATE_COLUMNS = tuple(RATE_ACTIONS.values())

NO_TITLE_NEEDED = "No Title Needed"
UPGRADE = "Upgrade Abstract to Opinion"
ORDER_OPINION = "Order Standup Opinion"
ORDER_ABSTRACT = "Order Standup Abstract"
ORDER_TARGETED = "Order Targeted Scope Abstract"
# Rate-card cost column that prices each order action.
ACTION_RATE: dict[str, str] = {
    UPGRADE: "upgrade_cost",
    ORDER_OPINION: "opinion_cost",
    ORDER_ABSTRACT: "abstract_cost",
    ORDER_TARGETED: "targeted_cost",
}
DEFAULT_SPEND_LEAD_DAYS = 1095


def rate_card(forecasts: DataFrame) -> DataFrame:
    """Active unit costs per plan year, state and county, one column per title action."""
    rows = forecasts.where(
        (F.trim("status") == F.lit("Active")) & F.trim("action").isin(*RATE_ACTIONS)
    ).select("plan_year", "state", "county", F.trim("action").alias("action"), "unit_cost")
    return rows.groupBy("plan_year", "state", "county").agg(
        *[
            F.min(F.when(F.col("action") == F.lit(action), F.col("unit_cost"))).cast("decimal(18,2)").alias(name)
            for action, name in RATE_ACTIONS.items()
        ]
    )


def needed_rank(policy: NeedPolicy) -> F.Column:
    """Required rank under ``policy`` from columns tier, acreage, leased and base_parcel."""
    small = F.col("acreage") < F.lit(policy.small_acres)
    large = F.col("acreage") >= F.lit(policy.small_acres)
    wv = F.col("base_parcel").startswith("54")
    tier = F.col("tier")
    return (
        F.when((tier == 1) & small & ~wv, F.lit(policy.tier1_small))
        .when(tier == 1, F.lit(policy.tier1_other))
        .when((tier == 2) & wv, F.lit(policy.tier2_wv))
        .when((tier == 2) & small, F.lit(policy.tier2_small))
        .when(tier == 2, F.lit(policy.tier2_large))
        .when((tier == 3) & large, F.lit(policy.tier3_large))
        .when((tier == 3) & F.col("leased"), F.lit(policy.tier3_small_leased))
        .when(tier == 3, F.lit(policy.tier3_small_unleased))
        .cast("int")
    )


def title_needed_by_scenario(tiers: DataFrame, rollup: DataFrame, leased: DataFrame,
                             scenarios: Sequence[NeedPolicy]) -> DataFrame:
    """One row per base parcel and scenario with the title rank it needs."""
    base = (
        tiers.select("base_parcel", "tier")
        .join(rollup.select("base_parcel", F.col("total_acres").alias("acreage")), "base_parcel", "left")
        .join(leased.select("base_parcel", F.lit(True).alias("_leased")), "base_parcel", "left")
        .select("base_parcel", "tier", "acreage", F.coalesce("_leased", F.lit(False)).alias("leased"))
    )
    per_scenario = F.array(
        *[F.struct(F.lit(p.name).alias("scenario"), needed_rank(p).alias("needed_rank")) for p in scenarios]
    )
    return base.select("base_parcel", "tier", "acreage", "leased", F.inline(per_scenario)).select(
        "base_parcel", "scenario", "tier", "acreage", "leased", "needed_rank"
    )


def action_columns(n: F.Column, a: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(covered, action, action_class) from needed rank ``n`` and available rank ``a``.

    Lower ranks are stronger, so title on hand covers the need when n >= a.
    """
    covered = n >= a
    action = (
        F.when(covered, F.lit(NO_TITLE_NEEDED))
        .when((n == 1) & (a == 2), F.lit(UPGRADE))
        .when(n == 1, F.lit(ORDER_OPINION))
        .when(n == 2, F.lit(ORDER_ABSTRACT))
        .when(n == 3, F.lit(ORDER_TARGETED))
    )
    action_class = (
        F.when(covered, F.lit("None"))
        .when((n == 1) & (a == 2), F.lit("Upgrade"))
        .when(n <= 3, F.lit("New"))
    )
    return covered, action, action_class


def order_action(needed: DataFrame, best_orders: DataFrame) -> DataFrame:
    """Compare needed and on-hand title per base parcel and scenario; name the order to place."""
    on_hand = best_orders.select(F.col("parcel_link").alias("base_parcel"), F.col("available_rank").alias("_avail"))
    rows = needed.join(on_hand, "base_parcel", "left").withColumn(
        "available_rank", F.coalesce("_avail", F.lit(NO_TITLE_RANK)).cast("int")
    )
    covered, action, action_class = action_columns(F.col("needed_rank"), F.col("available_rank"))
    return rows.select(
        "base_parcel", "scenario", "needed_rank", "available_rank",
        covered.alias("covered"), action.alias("action"), action_class.alias("action_class"),
        *[c for c in ("tier", "acreage", "leased") if c in needed.columns],
    )


def plan_year(date_col: str) -> tuple[F.Column, F.Column]:
    """Budget plan year of a date and the branch that produced it (3 for a NULL date)."""
    y = F.year(F.col(date_col))
    year = F.when(y <= 2021, y).when(y <= 2024, F.lit(2022)).otherwise(y - 3).cast("int")
    branch = F.when(y <= 2021, F.lit(1)).when(y <= 2024, F.lit(2)).otherwise(F.lit(3)).cast("int")
    return year, branch


def parcel_rates(earliest: DataFrame, card: DataFrame) -> DataFrame:
    """Per base parcel and schedule: plan year of its first development date and its rates."""
    dates = earliest.select(
        "base_parcel",
        F.inline(
            F.array(
                F.struct(F.lit("production").alias("schedule"), F.col("prod_date").alias("plan_date")),
                F.struct(F.lit("draft").alias("schedule"), F.col("draft_date").alias("plan_date")),
            )
        ),
    )
    year, branch = plan_year("plan_date")
    keyed = dates.select(
        "base_parcel", "schedule", "plan_date", year.alias("plan_year"), branch.alias("branch"),
        link_state(F.substring(F.trim("base_parcel"), 1, 6)).alias("state"),
        link_county(F.substring(F.trim("base_parcel"), 1, 6)).alias("county"),
    )
    card = bounded_broadcast(card, RATE_CARD_ROWS)
    return keyed.join(card, ["plan_year", "state", "county"], "left").select(
        "base_parcel", "schedule", "plan_date", "plan_year", "branch", "state", "county", *RATE_COLUMNS
    )


def heirship_columns(county: F.Column, workflow_status: F.Column) -> tuple[F.Column, F.Column]:
    """(cost, cost including complete): base cost x county rate, 0 once title work is complete."""
    cost = (F.lit(HEIRSHIP_BASE_COST).cast("decimal(10,0)") * heirship_rate(county)).cast("decimal(18,2)")
    complete = F.coalesce(text_is(workflow_status, "Title Complete"), F.lit(False))
    return F.when(complete, F.lit(0)).otherwise(cost).cast("decimal(18,2)"), cost


def heirship_cost(tiers: DataFrame, workflow: DataFrame) -> DataFrame:
    """Per base parcel: heirship research cost from its county rate, 0 once title is complete."""
    rows = tiers.select("base_parcel", link_county("base_parcel").alias("county")).join(
        workflow.select("base_parcel", "workflow_status"), "base_parcel", "left"
    )
    cost, full = heirship_columns(F.col("county"), F.col("workflow_status"))
    return rows.select("base_parcel", "county", cost.alias("heirship_cost"), full.alias("heirship_cost_incl_complete"))


def spend_with_default(order_spend: F.Column, prod_date: F.Column, as_of: dt.date) -> F.Column:
    """The order's spend date, else the later of ``as_of`` and development minus three years."""
    fallback = F.when(prod_date.isNotNull(), F.greatest(F.lit(as_of), F.date_sub(prod_date, DEFAULT_SPEND_LEAD_DAYS)))
    return F.coalesce(order_spend, fallback)


def default_spend_date(earliest: DataFrame, best_orders: DataFrame, staged_orders: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Per base parcel: when title money is spent, defaulting from the development date."""
    if "spend_date" in best_orders.columns:
        order_dates = best_orders.select(F.col("parcel_link").alias("base_parcel"), F.col("spend_date").alias("_order_spend"))
    else:
        order_dates = best_orders.select(F.col("parcel_link").alias("base_parcel"), "order_id").join(
            staged_orders.select("order_id", F.col("spend_date").alias("_order_spend")), "order_id"
        )
    rows = earliest.select("base_parcel", "prod_date").join(
        order_dates.select("base_parcel", "_order_spend"), "base_parcel", "left"
    )
    spend = spend_with_default(F.col("_order_spend"), F.col("prod_date"), as_of)
    return rows.select(
        "base_parcel",
        spend.alias("spend_date"),
        F.year(spend).alias("spend_year"),
        F.col("_order_spend").isNull().alias("defaulted"),
    )


def priced(action: F.Column, prefix: str) -> F.Column:
    """Unit rate of an order action from rate columns named ``{prefix}{cost column}``."""
    out = F.when(action == F.lit(NO_TITLE_NEEDED), F.lit(0).cast("decimal(18,2)"))
    for name, column in ACTION_RATE.items():
        out = out.when(action == F.lit(name), F.col(f"{prefix}{column}"))
    return out


def bucket_columns(action: F.Column, covered: F.Column, stage: F.Column, title_cost: F.Column,
                   estimated_cost: F.Column, rate_prefix: str) -> dict[str, F.Column]:
    """Projected, in-flight, paid and consolidated cost and the final cost type.

    "Committed" means the on-hand order is In-flight or Incurred; a committed
    order counts toward in-flight or paid cost only when it covers the need,
    and a committed order that is too weak is reported as Projected with no
    projected cost.  NULL amounts end as 0.
    """
    committed = F.coalesce(stage.isin("In-flight", "Incurred"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    unit_rate = priced(action, rate_prefix)
    money = "decimal(18,2)"
    return {
        "unit_rate": unit_rate.cast(money),
        "projected_cost": F.when(~committed, F.coalesce(unit_rate, zero)).otherwise(zero).cast(money),
        "in_flight_cost": F.when(covered & (stage == F.lit("In-flight")), F.coalesce(estimated_cost, zero))
        .otherwise(zero).cast(money),
        "paid_cost": F.when(covered & (stage == F.lit("Incurred")), F.coalesce(title_cost, zero))
        .otherwise(zero).cast(money),
        "consolidated_cost": F.when(committed, F.coalesce(title_cost, estimated_cost, unit_rate, zero))
        .otherwise(F.coalesce(unit_rate, zero)).cast(money),
        "final_cost_type": F.when(committed & covered, stage).otherwise(F.lit("Projected")),
    }


def cost_buckets(actions: DataFrame, rates: DataFrame, best_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per base parcel and scenario: projected, in-flight, paid and consolidated cost.

    The action is priced from the production-schedule rate card.  "Committed"
    means the on-hand order is In-flight or Incurred; a committed order counts
    toward in-flight or paid cost only when it covers the need, and a committed
    order that is too weak is reported as Projected with no projected cost.
    """
    prod_rates = rates.where(F.col("schedule") == F.lit("production")).select(
        "base_parcel", *[F.col(c).alias(f"_{c}") for c in RATE_COLUMNS]
    )
    draft_rates = rates.where(F.col("schedule") == F.lit("draft")).select(
        "base_parcel", *[F.col(c).alias(f"_d_{c}") for c in RATE_COLUMNS]
    )
    carried = {"cost_stage", "title_cost", "estimated_cost"} <= set(best_orders.columns)
    if carried:
        orders = best_orders.select(
            F.col("parcel_link").alias("base_parcel"), "order_id", "cost_stage", "title_cost", "estimated_cost"
        )
    else:
        orders = best_orders.select(F.col("parcel_link").alias("base_parcel"), "order_id").join(
            staged_orders.select("order_id", "cost_stage", "title_cost", "estimated_cost"), "order_id"
        )
    rows = (
        actions.join(prod_rates, "base_parcel", "left")
        .join(draft_rates, "base_parcel", "left")
        .join(orders, "base_parcel", "left")
    )

    b = bucket_columns(F.col("action"), F.col("covered"), F.col("cost_stage"), F.col("title_cost"),
                       F.col("estimated_cost"), "_")
    draft_rate = priced(F.col("action"), "_d_")
    return rows.select(
        "base_parcel",
        "scenario",
        "action",
        "action_class",
        "covered",
        F.col("order_id").alias("order_id"),
        "cost_stage",
        b["unit_rate"].alias("unit_rate"),
        draft_rate.cast("decimal(18,2)").alias("draft_unit_rate"),
        b["projected_cost"].alias("projected_cost"),
        b["in_flight_cost"].alias("in_flight_cost"),
        b["paid_cost"].alias("paid_cost"),
        b["consolidated_cost"].alias("consolidated_cost"),
        b["final_cost_type"].alias("final_cost_type"),
    )


# The same results in plain SQL (DuckDB, over the raw tables) of the budget queries.

RATE_CARD_SQL = "SELECT plan_year, state, county, " + ", ".join(
    f"min(unit_cost) FILTER (WHERE trim(action) = '{a}') AS {c}" for a, c in RATE_ACTIONS.items()
) + (
    " FROM forecasts WHERE trim(status) = 'Active' AND trim(action) IN ("
    + ", ".join(f"'{a}'" for a in RATE_ACTIONS)
    + ") GROUP BY 1, 2, 3"
)


def _scenario_values(scenarios: Sequence[NeedPolicy]) -> str:
    return ", ".join(
        f"('{p.name}', {p.tier1_small}, {p.tier1_other}, {p.tier2_small}, {p.tier2_large}, {p.tier2_wv}, "
        f"{p.tier3_large}, {p.tier3_small_leased}, {p.tier3_small_unleased})"
        for p in scenarios
    )


def title_needed_sql(scenarios: Sequence[NeedPolicy]) -> str:
    from terratitle.operators.parcels import LEASED_PARCELS_SQL, SPLIT_PARCEL_ROLLUP_SQL
    from terratitle.operators.wells import tier_sql

    return f"""
WITH t AS ({tier_sql()}), r AS ({SPLIT_PARCEL_ROLLUP_SQL}), l AS ({LEASED_PARCELS_SQL}),
s(scenario, t1s, t1o, t2s, t2l, t2w, t3l, t3sl, t3su) AS (VALUES {_scenario_values(scenarios)})
SELECT t.base_parcel, s.scenario, t.tier, r.total_acres AS acreage, l.base_parcel IS NOT NULL AS leased,
       (CASE WHEN t.tier = 1 AND r.total_acres < 5 AND t.base_parcel NOT LIKE '54%' THEN t1s
             WHEN t.tier = 1 THEN t1o
             WHEN t.tier = 2 AND t.base_parcel LIKE '54%' THEN t2w
             WHEN t.tier = 2 AND r.total_acres < 5 THEN t2s
             WHEN t.tier = 2 THEN t2l
             WHEN r.total_acres >= 5 THEN t3l
             WHEN l.base_parcel IS NOT NULL THEN t3sl
             ELSE t3su END)::INTEGER AS needed_rank
FROM t CROSS JOIN s
LEFT JOIN r ON r.base_parcel = t.base_parcel
LEFT JOIN l ON l.base_parcel = t.base_parcel
"""


def order_action_sql(scenarios: Sequence[NeedPolicy]) -> str:
    from terratitle.operators.titles import best_title_order_sql

    return f"""
WITH n AS ({title_needed_sql(scenarios)}), b AS ({best_title_order_sql()}),
j AS (SELECT n.base_parcel, n.scenario, n.needed_rank, coalesce(b.available_rank, 4) AS available_rank
      FROM n LEFT JOIN b ON b.parcel_link = n.base_parcel)
SELECT base_parcel, scenario, needed_rank, available_rank, needed_rank >= available_rank AS covered,
       CASE WHEN needed_rank >= available_rank THEN '{NO_TITLE_NEEDED}'
            WHEN needed_rank = 1 AND available_rank = 2 THEN '{UPGRADE}'
            WHEN needed_rank = 1 THEN '{ORDER_OPINION}'
            WHEN needed_rank = 2 THEN '{ORDER_ABSTRACT}'
            WHEN needed_rank = 3 THEN '{ORDER_TARGETED}' END AS action,
       CASE WHEN needed_rank >= available_rank THEN 'None'
            WHEN needed_rank = 1 AND available_rank = 2 THEN 'Upgrade'
            WHEN needed_rank <= 3 THEN 'New' END AS action_class
FROM j
"""


def parcel_rates_sql() -> str:
    from terratitle.functions import sql_fragments as sq
    from terratitle.operators.wells import earliest_sql

    return f"""
WITH e AS ({earliest_sql()}), c AS ({RATE_CARD_SQL}),
counties(prefix, st, county) AS (VALUES {sq.COUNTY_VALUES}),
d AS (SELECT base_parcel, 'production' AS schedule, prod_date AS plan_date FROM e
      UNION ALL SELECT base_parcel, 'draft', draft_date FROM e),
k AS (
    SELECT d.*, year(plan_date) AS y, {sq.link_state('substr(trim(base_parcel), 1, 6)')} AS state, cn.county
    FROM d LEFT JOIN counties cn ON cn.prefix = substr(d.base_parcel, 1, 6)
),
y AS (
    SELECT k.*, (CASE WHEN y <= 2021 THEN y WHEN y <= 2024 THEN 2022 ELSE y - 3 END)::INTEGER AS plan_year,
           (CASE WHEN y <= 2021 THEN 1 WHEN y <= 2024 THEN 2 ELSE 3 END)::INTEGER AS branch
    FROM k
)
SELECT y.base_parcel, y.schedule, y.plan_date, y.plan_year, y.branch, y.state, y.county,
       c.targeted_cost, c.abstract_cost, c.upgrade_cost, c.opinion_cost
FROM y LEFT JOIN c ON c.plan_year = y.plan_year AND c.state = y.state AND c.county = y.county
"""


def heirship_cost_sql() -> str:
    from terratitle.functions import sql_fragments as sq
    from terratitle.functions.lookups import HEIRSHIP_DEFAULT_RATE, HEIRSHIP_RATES
    from terratitle.operators.parcels import BEST_WORKFLOW_STATUS_SQL
    from terratitle.operators.wells import tier_sql

    rates = " ".join(f"WHEN '{k}' THEN {v}" for k, v in HEIRSHIP_RATES.items())
    cost = f"(10200 * CASE cn.county {rates} ELSE {HEIRSHIP_DEFAULT_RATE} END)"
    return f"""
WITH t AS ({tier_sql()}), w AS ({BEST_WORKFLOW_STATUS_SQL}),
counties(prefix, st, county) AS (VALUES {sq.COUNTY_VALUES})
SELECT t.base_parcel, cn.county,
       CASE WHEN lower(trim(w.workflow_status)) = 'title complete' THEN 0 ELSE {cost} END AS heirship_cost,
       {cost} AS heirship_cost_incl_complete
FROM t LEFT JOIN counties cn ON cn.prefix = substr(t.base_parcel, 1, 6)
LEFT JOIN w ON w.base_parcel = t.base_parcel
"""


def default_spend_date_sql(as_of: dt.date) -> str:
    from terratitle.operators.titles import best_title_order_sql, order_cost_stage_sql
    from terratitle.operators.wells import earliest_sql

    return f"""
WITH e AS ({earliest_sql()}), b AS ({best_title_order_sql()}), s AS ({order_cost_stage_sql(as_of)}),
o AS (SELECT b.parcel_link, s.spend_date FROM b JOIN s USING (order_id)),
j AS (SELECT e.base_parcel, e.prod_date, o.spend_date AS os FROM e LEFT JOIN o ON o.parcel_link = e.base_parcel)
SELECT base_parcel,
       coalesce(os, CASE WHEN prod_date IS NOT NULL THEN greatest(DATE '{as_of}', prod_date - 1095) END) AS spend_date,
       year(coalesce(os, CASE WHEN prod_date IS NOT NULL THEN greatest(DATE '{as_of}', prod_date - 1095) END))
           AS spend_year,
       os IS NULL AS defaulted
FROM j
"""


def county_title_coverage_sql(scenarios: Sequence[NeedPolicy]) -> str:
    from terratitle.functions import sql_fragments as sq

    return f"""
WITH a AS ({order_action_sql(scenarios)}),
counties(prefix, st, county) AS (VALUES {sq.COUNTY_VALUES})
SELECT {sq.link_state('a.base_parcel')} AS state, cn.county,
       count(*) AS parcels,
       count(*) FILTER (WHERE available_rank < 4) AS with_title,
       count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE action_class = 'New') AS to_order,
       count(*) FILTER (WHERE action_class = 'Upgrade') AS to_upgrade
FROM a LEFT JOIN counties cn ON cn.prefix = substr(a.base_parcel, 1, 6)
WHERE a.scenario = 'Current'
GROUP BY 1, 2
"""


def exposed_parcels_without_orders_sql() -> str:
    from terratitle.operators.titles import orders_with_links_sql
    from terratitle.operators.wells import tier_sql

    return f"""
SELECT base_parcel, tier, wells FROM ({tier_sql()}) t
WHERE NOT EXISTS (
    SELECT 1 FROM ({orders_with_links_sql()}) o
    WHERE o.parcel_link IS NOT NULL AND split_part(o.parcel_link, '_', 1) = t.base_parcel
)
"""


def cost_buckets_sql(scenarios: Sequence[NeedPolicy], as_of: dt.date) -> str:
    from terratitle.operators.titles import best_title_order_sql, order_cost_stage_sql

    return f"""
WITH a AS ({order_action_sql(scenarios)}),
r AS ({parcel_rates_sql()}),
p AS (SELECT * FROM r WHERE schedule = 'production'),
d AS (SELECT * FROM r WHERE schedule = 'draft'),
o AS (
    SELECT b.parcel_link, b.order_id, s.cost_stage, t.title_cost, t.estimated_cost
    FROM ({best_title_order_sql()}) b JOIN ({order_cost_stage_sql(as_of)}) s USING (order_id)
    JOIN title_orders t USING (order_id)
),
j AS (
    SELECT a.base_parcel, a.scenario, a.action, a.action_class, a.covered, o.order_id, o.cost_stage,
           o.title_cost, o.estimated_cost, a.action AS j_action,
           p.targeted_cost AS p_t, p.abstract_cost AS p_a, p.upgrade_cost AS p_u, p.opinion_cost AS p_o,
           d.targeted_cost AS d_t, d.abstract_cost AS d_a, d.upgrade_cost AS d_u, d.opinion_cost AS d_o,
           coalesce(o.cost_stage IN ('In-flight', 'Incurred'), false) AS committed
    FROM a LEFT JOIN p USING (base_parcel) LEFT JOIN d USING (base_parcel)
    LEFT JOIN o ON o.parcel_link = a.base_parcel
),
k AS (
    SELECT *,
           CASE j_action WHEN '{NO_TITLE_NEEDED}' THEN 0 WHEN '{UPGRADE}' THEN p_u WHEN '{ORDER_OPINION}' THEN p_o
                WHEN '{ORDER_ABSTRACT}' THEN p_a WHEN '{ORDER_TARGETED}' THEN p_t END AS rate,
           CASE j_action WHEN '{NO_TITLE_NEEDED}' THEN 0 WHEN '{UPGRADE}' THEN d_u WHEN '{ORDER_OPINION}' THEN d_o
                WHEN '{ORDER_ABSTRACT}' THEN d_a WHEN '{ORDER_TARGETED}' THEN d_t END AS drate
    FROM j
)
SELECT base_parcel, scenario, action, action_class, covered, order_id, cost_stage,
       rate AS unit_rate, drate AS draft_unit_rate,
       CASE WHEN NOT committed THEN coalesce(rate, 0) ELSE 0 END AS projected_cost,
       CASE WHEN covered AND cost_stage = 'In-flight' THEN coalesce(estimated_cost, 0) ELSE 0 END AS in_flight_cost,
       CASE WHEN covered AND cost_stage = 'Incurred' THEN coalesce(title_cost, 0) ELSE 0 END AS paid_cost,
       CASE WHEN committed THEN coalesce(title_cost, estimated_cost, rate, 0) ELSE coalesce(rate, 0) END
           AS consolidated_cost,
       CASE WHEN committed AND covered THEN cost_stage ELSE 'Projected' END AS final_cost_type
FROM k
"""
