"""Hand-computed cases of the budget rule tables, and invariants of the budget report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from terratitle.operators import budget as bd
from terratitle.operators import titles as tt
from terratitle.plans import budget as bp
from terratitle.plans import jobs
from terratitle.policies import AS_OF, CURRENT, IDEAL, MEDIUM, MEDIUM_LOW, SCENARIOS

from conftest import frame, tables_dir


@pytest.mark.parametrize(
    "tier, acreage, base, leased, expected",
    [
        (1, "2", "42-059-1", False, (3, 1, 3, 1)),
        (1, "2", "54-103-1", False, (1, 1, 1, 1)),
        (1, None, "42-059-1", False, (1, 1, 1, 1)),
        (2, "2", "42-059-1", False, (3, 1, 3, 3)),
        (2, None, "42-059-1", False, (1, 1, 1, 3)),
        (2, "2", "54-103-1", False, (1, 1, 1, 1)),
        (3, "7", "42-059-1", False, (2, 2, 2, 3)),
        (3, "4.9", "42-059-1", True, (3, 2, 3, 3)),
        (3, "4.9", "42-059-1", False, (4, 2, 3, 3)),
        (3, None, "42-059-1", False, (4, 2, 3, 3)),
    ],
)
def test_needed_rank_table(spark, tier, acreage, base, leased, expected):
    row = spark.createDataFrame(
        [(tier, Decimal(acreage) if acreage else None, base, leased)],
        "tier int, acreage decimal(24,6), base_parcel string, leased boolean",
    )
    got = row.select(*[bd.needed_rank(p).alias(p.name) for p in (CURRENT, IDEAL, MEDIUM, MEDIUM_LOW)]).first()
    assert tuple(got) == expected


@pytest.mark.parametrize(
    "needed, available, expected",
    [
        (3, 2, ("No Title Needed", "None")),
        (1, 2, ("Upgrade Abstract to Opinion", "Upgrade")),
        (1, 4, ("Order Standup Opinion", "New")),
        (2, 3, ("Order Standup Abstract", "New")),
        (3, 4, ("Order Targeted Scope Abstract", "New")),
        (4, 4, ("No Title Needed", "None")),
    ],
)
def test_order_action_table(spark, needed, available, expected):
    row = spark.createDataFrame([(needed, available)], "n int, a int")
    covered, action, action_class = bd.action_columns(F.col("n"), F.col("a"))
    got = row.select(action, action_class).first()
    assert tuple(got) == expected


def test_cost_stage_window_edges(spark):
    orders = frame(spark, "title_orders", [
        {"order_id": 1, "order_status": "Title Received", "date_received": AS_OF - dt.timedelta(days=180),
         "created_at": dt.datetime(2020, 1, 1)},
        {"order_id": 2, "order_status": "title received ", "date_received": AS_OF - dt.timedelta(days=181),
         "created_at": dt.datetime(2020, 1, 1)},
        {"order_id": 3, "order_status": "Needs Ordered", "created_at": dt.datetime(2020, 1, 1, 23, 0)},
        {"order_id": 4, "order_status": "Something Else", "vendor_due": dt.date(2022, 1, 1),
         "created_at": dt.datetime(2020, 1, 1)},
    ])
    got = {r.order_id: (r.cost_stage, r.spend_date) for r in tt.order_cost_stage(orders, AS_OF).collect()}
    assert got[1] == ("In-flight", AS_OF - dt.timedelta(days=135))
    assert got[2][0] == "Incurred"
    assert got[3] == ("Projected", dt.date(2020, 1, 1))
    assert got[4] == (None, dt.date(2022, 2, 15))


def test_cancelled_best_order_hides_a_valid_one(spark):
    orders = frame(spark, "title_orders", [
        {"order_id": 1, "parcel_link": "42-059-1", "order_type": "Standup Title Opinion",
         "order_status": "Title Canceled", "quality": "A - Marketable", "created_at": dt.datetime(2021, 1, 1)},
        {"order_id": 2, "parcel_link": "42-059-1", "order_type": "Standup Abstract",
         "order_status": "Title Received", "quality": "B - Minor", "created_at": dt.datetime(2021, 1, 1)},
        {"order_id": 3, "parcel_link": "42-059-2", "order_type": "coal title ",
         "order_status": "Title Received", "quality": None, "created_at": dt.datetime(2021, 1, 1)},
        {"order_id": 4, "parcel_link": "42-059-2", "order_type": "Targeted Scope Abstract",
         "order_status": "Title Ordered", "quality": "c", "created_at": dt.datetime(2021, 1, 1)},
    ])
    got = {r.parcel_link: (r.order_id, r.available_rank) for r in tt.best_title_order(orders).collect()}
    assert got == {"42-059-2": (4, 3)}


def test_heirship_example(spark):
    tiers = spark.createDataFrame([("54-103-1", 1, 1), ("42-003-1", 1, 1), ("39-013-9", 3, 1)],
                                  "base_parcel string, tier int, wells bigint")
    workflow = spark.createDataFrame([("54-103-1", "Title Complete", 11)],
                                     "base_parcel string, workflow_status string, workflow_rank int")
    got = {r.base_parcel: (r.heirship_cost, r.heirship_cost_incl_complete)
           for r in bd.heirship_cost(tiers, workflow).collect()}
    assert got["54-103-1"] == (Decimal("0.00"), Decimal("1458.60"))
    assert got["42-003-1"] == (Decimal("20.40"), Decimal("20.40"))
    assert got["39-013-9"] == (Decimal("10.20"), Decimal("10.20"))


def test_plan_year_branches(spark):
    df = spark.createDataFrame([(dt.date(2021, 5, 1),), (dt.date(2024, 1, 1),), (dt.date(2026, 1, 1),), (None,)],
                               "d date")
    year, branch = bd.plan_year("d")
    assert [tuple(r) for r in df.select(year, branch).collect()] == [(2021, 1), (2022, 2), (2023, 3), (None, 3)]


@pytest.fixture(scope="module")
def budget(spark):
    return bp.title_budget(jobs._tables(spark, tables_dir()), AS_OF, sentinels=False).cache()


def test_budget_key_unique_and_rows_per_scenario(spark, budget):
    tiers = jobs.parcel_exposure_tier(spark, tables_dir()).count()
    assert budget.count() == tiers * 3
    assert budget.select("budget_key").distinct().count() == budget.count()


def test_budget_agrees_with_its_parts(spark, budget):
    actions = jobs.order_action(spark, tables_dir()).where(F.col("scenario") != "Medium Low")
    label = F.when(F.col("scenario") == "Current", "Current (Reduced)").otherwise(F.col("scenario"))
    want = actions.select("base_parcel", label.alias("scenario"), "needed_rank", "available_rank", "action")
    got = budget.select("base_parcel", "scenario", "needed_rank", "available_rank", "action")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    buckets = jobs.cost_buckets(spark, tables_dir()).where(F.col("scenario") != "Medium Low")
    cols = ["projected_cost", "in_flight_cost", "paid_cost", "consolidated_cost", "final_cost_type"]
    w = buckets.select("base_parcel", label.alias("scenario"), *cols)
    g = budget.select("base_parcel", "scenario", *cols)
    assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0
    spend = jobs.default_spend_date(spark, tables_dir())
    g = budget.where(F.col("scenario") == "Ideal").select("base_parcel", "spend_date", "spend_year", "defaulted")
    assert g.exceptAll(spend).count() == 0 and spend.exceptAll(g).count() == 0


def test_ideal_never_needs_less_than_medium_or_current(spark):
    needed = jobs.title_needed_by_scenario(spark, tables_dir())
    wide = needed.groupBy("base_parcel").pivot("scenario", [p.name for p in SCENARIOS]).agg(F.first("needed_rank"))
    assert wide.where((F.col("Ideal") > F.col("Medium")) | (F.col("Medium") > F.col("Current"))).count() == 0


def test_committed_but_too_weak_is_projected_with_zero(spark, budget):
    rows = budget.where(F.col("cost_stage").isin("In-flight", "Incurred") & ~F.col("covered"))
    assert rows.where((F.col("final_cost_type") != "Projected") | (F.col("projected_cost") != 0)).count() == 0


def test_committed_upgrade_case_buckets(spark):
    row = spark.createDataFrame(
        [("Upgrade Abstract to Opinion", False, "Incurred", Decimal("900.00"), None, Decimal("1500.00"))],
        "action string, covered boolean, cost_stage string, title_cost decimal(18,2), "
        "estimated_cost decimal(18,2), _upgrade_cost decimal(18,2)",
    ).withColumn("_opinion_cost", F.lit(None).cast("decimal(18,2)")).withColumn(
        "_abstract_cost", F.lit(None).cast("decimal(18,2)")).withColumn(
        "_targeted_cost", F.lit(None).cast("decimal(18,2)"))
    b = bd.bucket_columns(F.col("action"), F.col("covered"), F.col("cost_stage"), F.col("title_cost"),
                          F.col("estimated_cost"), "_")
    got = row.select(*[c.alias(k) for k, c in b.items()]).first()
    assert got.final_cost_type == "Projected"
    assert (got.projected_cost, got.in_flight_cost, got.paid_cost) == (0, 0, 0)
    assert got.consolidated_cost == Decimal("900.00")


def test_spend_date_without_order_or_development_is_null(spark):
    row = spark.createDataFrame([(None, None), (None, dt.date(2030, 1, 1)), (None, dt.date(2024, 1, 1))],
                                "o date, p date")
    got = [r[0] for r in row.select(bd.spend_with_default(F.col("o"), F.col("p"), AS_OF)).collect()]
    assert got == [None, dt.date(2027, 1, 2), AS_OF]


def test_budget_by_dev_run_totals_match_the_budget(spark, budget):
    by_run = bp.budget_by_dev_run(budget)
    assert by_run.agg(F.sum("parcels")).first()[0] == budget.count()
    total = budget.agg(F.sum("projected_cost")).first()[0]
    assert by_run.agg(F.sum("projected_cost")).first()[0] == total


def test_medium_low_budget_uses_its_own_ranks(spark):
    low = jobs.title_budget_medium_low(spark, tables_dir()).select("base_parcel", "needed_rank", "scenario")
    want = jobs.title_needed_by_scenario(spark, tables_dir()).where(F.col("scenario") == "Medium Low").select(
        "base_parcel", "needed_rank", "scenario")
    assert low.exceptAll(want).count() == 0 and want.exceptAll(low).count() == 0


def test_budget_heirship_and_workflow_agree_with_their_queries(spark, budget):
    heir = jobs.heirship_cost(spark, tables_dir()).select("base_parcel", "heirship_cost", "heirship_cost_incl_complete")
    got = budget.where(F.col("scenario") == "Ideal").select("base_parcel", "heirship_cost", "heirship_cost_incl_complete")
    assert got.exceptAll(heir).count() == 0 and heir.exceptAll(got).count() == 0
    wf = jobs.best_workflow_status(spark, tables_dir())
    joined = budget.join(wf.withColumnRenamed("workflow_rank", "_r"), "base_parcel", "left")
    assert joined.where(F.coalesce(F.col("_r"), F.lit(0)) != F.col("workflow_rank")).count() == 0
    tiers = jobs.parcel_exposure_tier(spark, tables_dir())
    got = budget.where(F.col("scenario") == "Ideal").select("base_parcel", "tier")
    assert got.exceptAll(tiers.select("base_parcel", "tier")).count() == 0
