"""Approximate queries stay within their stated error; models beat their baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from terratitle.functions.text import norm, owner_key
from terratitle.operators import models as ml
from terratitle.plans import jobs

from conftest import tables_dir


def test_distinct_owner_estimates_within_five_percent(spark):
    est = jobs.approx_distinct_owners_by_county(spark, tables_dir())
    exact = (
        jobs.ownership_by_parcel(spark, tables_dir())
        .where(F.col("owner_name_text").isNotNull())
        .groupBy("state", "county")
        .agg(F.countDistinct(owner_key("owner_name_text")).alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = est.join(exact, [est.state.eqNullSafe(exact.state), est.county.eqNullSafe(exact.county)]).collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        assert r.rights == r.n
        if r.exact < 100:
            assert r.owners_estimate == r.exact
        else:
            assert abs(r.owners_estimate - r.exact) <= 0.05 * r.exact


def test_cost_quantiles_within_rank_error(spark):
    q = {r.order_type.lower(): r for r in jobs.approx_title_cost_quantiles(spark, tables_dir()).collect()}
    orders = jobs._tables(spark, tables_dir()).title_orders.where(
        F.col("title_cost").isNotNull() & F.col("order_type").isNotNull()
    )
    costs = {}
    for r in orders.select(norm("order_type").alias("k"), "title_cost").collect():
        costs.setdefault(r.k, []).append(r.title_cost)
    assert set(q) == set(costs)
    for k, values in costs.items():
        values.sort()
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, q[k].p50), (0.9, q[k].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
        assert q[k].p50 <= q[k].p90 and q[k].n == n


def test_heavy_creators_cover_one_percent(spark):
    rights = jobs._tables(spark, tables_dir()).rights
    n = rights.count()
    exact = {r.created_by: r["count"] for r in rights.groupBy("created_by").count().collect()}
    got = {r.created_by: r.approx_rights for r in jobs.creator_heavy_hitters(spark, tables_dir()).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(v - exact[c]) <= 0.001 * n for c, v in got.items())


def _holdout_check(labelled, label, model, baseline):
    assert ml.holdout_mae(model, labelled, label) <= ml.holdout_mae(baseline, labelled, label) + 1e-9


def test_turnaround_model_beats_baseline(spark):
    orders = jobs._tables(spark, tables_dir()).title_orders
    model, preds = ml.title_turnaround_model(orders)
    _holdout_check(ml.turnaround_labelled(orders), "days", model, ml.TURNAROUND_BASELINE)
    open_orders = orders.where(F.col("date_ordered").isNotNull() & F.col("date_received").isNull()).count()
    assert preds.count() == open_orders
    assert preds.where((F.col("predicted_days") < 0) | F.col("predicted_received").isNull()).count() == 0


def test_cost_model_beats_baseline(spark):
    orders = jobs._tables(spark, tables_dir()).title_orders
    model, preds = ml.title_cost_model(orders)
    labelled = ml.cost_features(orders).where(F.col("title_cost").isNotNull())
    _holdout_check(labelled, "title_cost", model, ml.COST_BASELINE)
    assert preds.count() == orders.where(F.col("title_cost").isNull()).count()
    assert preds.where(F.col("predicted_cost") < 0).count() == 0
