"""Plan checks: built-in expressions only, no cartesian products or nested-loop joins,
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from terratitle.plans import jobs

from conftest import tables_dir

# Jobs that run eagerly (streams, writes, iterations) are checked by their own tests.
EAGER = {
    "ingest_land_tables", "quarantine_bad_parcel_links", "milestone_upsert", "rights_daily_stream",
    "title_orders_weekly_stream", "schedule_change_stream", "unit_clusters", "reporting_chain",
    "title_turnaround_model", "title_cost_model", "combined_review_rebuild", "publish_reports", "title_order_queue",
    "review_backlog_forecast",
}
REPORTS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in EAGER
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir()))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.open_clearance_wells(spark, tables_dir()))
    assert "ReadSchema: struct<well_uid:bigint,clearance_status:string>" in plan
    assert "PushedFilters: [IsNotNull(clearance_status)]" in plan
    plan = _plan(jobs.fee_in_unit(spark, tables_dir()))
    assert "IsNotNull(parcel_link)" in plan


@pytest.mark.parametrize(
    "name, partial",
    [
        ("owner_concentration_top10", "10, Partial"),
        ("best_title_order", "partial_min(struct"),
        ("vendor_turnaround", "partial_percentile"),
        ("analyst_daily_rate", "partial_count"),
    ],
)
def test_hot_keys_are_combined_before_the_shuffle(spark, name, partial):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, tables_dir()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert partial in plan
    assert plan.index(partial) > plan.index("Exchange")


def test_hot_keyed_lookups_are_broadcast_even_at_scale(spark):
    """With size-based broadcasts off (as for large inputs), the parcel side is never
    hash-partitioned on plan year and county, nor the rights on the creating account."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        budget = _plan(jobs.title_budget(spark, tables_dir()))
        review = _plan(jobs.til_review(spark, tables_dir()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan in (budget, review):
        for line in plan.split("\n"):
            if "SortMergeJoin" not in line:
                continue
            assert "plan_year" not in line and "created_by" not in line, line
            # County-keyed joins are allowed only between per-county aggregates (NULL-safe form).
            if "county" in line:
                assert "coalesce(county" in line, line
    assert "BroadcastHashJoin" in budget and "BroadcastHashJoin" in review


def test_reviews_read_the_rights_once_for_density_and_once_for_throughput(spark):
    """Without adaptive execution the plan shows which exchanges are reused before it runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.analyst_capacity_plan(spark, tables_dir()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    rights = [line for line in plan.split("\n") if "FileScan" in line and "rights.parquet" in line]
    assert 1 <= len(rights) <= 2, rights
