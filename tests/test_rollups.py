"""Rollups of the budget and the combined review equal the same totals computed in
plain Python over their input rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from terratitle.plans import budget as bp
from terratitle.plans import jobs
from terratitle.plans import reviews as rv
from terratitle.policies import AS_OF

from conftest import tables_dir


@pytest.fixture(scope="module")
def budget_rows(spark):
    df = bp.title_budget(jobs._tables(spark, tables_dir()), AS_OF, sentinels=False).cache()
    return df, df.collect()


@pytest.fixture(scope="module")
def combined_rows(spark):
    df = rv.combined_review(jobs._tables(spark, tables_dir()), AS_OF).cache()
    return df, df.collect()


def _sum(values):
    return sum((v for v in values if v is not None), Decimal(0))


def test_budget_by_year(budget_rows):
    df, rows = budget_rows
    want = defaultdict(list)
    for r in rows:
        want[(r.scenario, r.state, r.county, r.spend_year)].append(r)
    got = {(r.scenario, r.state, r.county, r.spend_year): r for r in bp.budget_by_year(df).collect()}
    assert set(got) == set(want)
    for key, group in want.items():
        g = got[key]
        assert g.parcels == len(group)
        assert g.projected_cost == _sum(r.projected_cost for r in group)
        assert g.consolidated_cost == _sum(r.consolidated_cost for r in group)
        assert g.heirship_cost == _sum(r.heirship_cost for r in group)


def test_budget_by_dev_run(budget_rows):
    df, rows = budget_rows
    want = defaultdict(list)
    for r in rows:
        want[(r.scenario, r.prod_dev_run)].append(r)
    got = {(r.scenario, r.dev_run_name): r for r in bp.budget_by_dev_run(df).collect()}
    assert set(got) == set(want)
    for key, group in want.items():
        assert got[key].parcels == len(group)
        assert got[key].orders_to_place == sum(r.action_class == "New" for r in group)
        dates = [r.prod_date for r in group if r.prod_date is not None]
        assert got[key].first_development == (min(dates) if dates else None)


def test_analyst_capacity_plan(combined_rows):
    df, rows = combined_rows
    want = defaultdict(list)
    for r in rows:
        want[(r.category, r.state, r.county, r.review_year)].append(r)
    got = {(r.category, r.state, r.county, r.review_year): r for r in rv.analyst_capacity_plan(df).collect()}
    assert set(got) == set(want)
    for key, group in want.items():
        need = [r.analyst_need for r in group if r.analyst_need is not None]
        assert got[key].parcels == len(group)
        assert (got[key].analysts_needed is None) == (not need)
        if need:
            assert abs(got[key].analysts_needed - sum(need)) < 1e-9


def test_review_workload_by_month(combined_rows):
    df, rows = combined_rows
    want = defaultdict(list)
    for r in rows:
        want[(r.category, r.review_date.replace(day=1))].append(r)
    got = {(r.category, r.review_month): r for r in rv.review_workload_by_month(df).collect()}
    assert set(got) == set(want)
    for key, group in want.items():
        assert got[key].parcels == len(group)
        assert got[key].counties == len({r.county for r in group if r.county is not None})
