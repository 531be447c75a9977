"""Hand-worked cases: queues with running totals, joined lists and figures as text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from terratitle.functions import fixed_text, joined_list
from terratitle.operators.sequence import sequence_number
from terratitle.plans import jobs, reviews
from terratitle.policies import AS_OF


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_totals_cross_partitions(spark, partitions):
    rows = spark.range(100).select(F.col("id").alias("k"), F.when(F.col("id") % 10 != 0, F.col("id")).alias("v"))
    found = sequence_number(rows.repartition(7), [F.col("k").desc()], "n", partitions, {"total": "v"}).orderBy("n").collect()
    total = 0
    for place, row in enumerate(found, 1):
        total += row.v or 0
        assert (row.n, row.k, row.total) == (place, 100 - place, total)


def test_the_queue_ends_with_the_sum_of_all_costs(spark):
    queue = jobs.title_order_queue(spark, tables_dir())
    rows, last, costs = queue.agg(F.count("*"), F.max("place"), F.sum("cost")).first()
    assert rows == last and queue.where(F.col("place") == last).first().running_cost == costs
    waiting = jobs.order_action(spark, tables_dir()).where("scenario = 'Current' AND action_class IN ('New', 'Upgrade')")
    assert rows == waiting.count()


def test_reviews_finish_in_order_of_their_deadlines(spark):
    day = dt.date(2023, 7, 1)
    rows = [("WBCO", "b", 1.0, day), ("TIL", "c", 0.6876, day), ("TIL", "a", 2.0, dt.date(2024, 1, 1)), ("TIL", "d", None, day)]
    combined = spark.createDataFrame([(*row, "PA", "Greene") for row in rows],
                                     "category string, parcel_number string, analyst_workdays_per_parcel double, review_date date, state string, county string")
    found = reviews.review_backlog_forecast(combined, F.lit(1), AS_OF).orderBy("place").collect()
    assert [(r.parcel_number, r.backlog_workdays, r.finish_date, r.days_late) for r in found] == [
        ("c", Decimal("0.6876"), dt.date(2023, 7, 1), 0), ("b", Decimal("1.6876"), dt.date(2023, 7, 3), 2), ("a", Decimal("3.6876"), dt.date(2023, 7, 6), 0),
    ]
    assert {r.finish_date for r in reviews.review_backlog_forecast(combined, F.lit(0), AS_OF).collect()} == {None}


def test_lists_keep_repeated_values(spark):
    rows = spark.createDataFrame([("x", 3, "b"), ("x", 1, "b"), ("x", 2, None), ("x", 4, "a"), ("y", 1, None)], "g string, o int, v string")
    found = rows.groupBy("g").agg(joined_list("v", "o").alias("all"), joined_list("v", "o", " / ").alias("wide")).collect()
    assert {tuple(r) for r in found} == {("x", "b,b,a", "b / b / a"), ("y", None, None)}


@pytest.mark.parametrize("value, text", [("2.345", "2.35"), ("-2.345", "-2.35"), ("-0.004", "0.00"), ("1234567.5", "1234567.50"), ("0.005", "0.01"), (None, None)])
def test_figures_in_fixed_places(spark, value, text):
    row = spark.sql(f"SELECT CAST({'NULL' if value is None else repr(value)} AS decimal(18,6)) AS d, CAST({'NULL' if value is None else repr(value)} AS double) AS f")
    assert tuple(row.select(fixed_text("d"), fixed_text("f")).first()) == (text, text)
