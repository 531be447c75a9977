"""Late, repeated and oddly written rows count exactly once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from conftest import frame, tables
from pyspark.sql import functions as F

from terratitle.operators import budget, ownership, titles
from terratitle.plans.budget import title_budget
from terratitle.policies import AS_OF, CURRENT
from terratitle.sources import SchemaMismatch, ingest
from terratitle.streaming import jobs


def test_stream_counts_old_rows_and_resumes(spark, tmp_path):
    def add(number: int, days: list[str]) -> None:
        rows = [{"right_id": number * 10 + i, "created_by": 7, "created_at": dt.datetime.fromisoformat(d)} for i, d in enumerate(days)]
        frame(spark, "rights", rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "rights.parquet"))

    def counts() -> dict[str, int]:
        return {str(r["day"]): r["rights"] for r in jobs.rights_daily_stream(spark, str(tmp_path)).collect()}

    add(1, ["2023-05-02", "2023-05-02"])
    assert counts() == {"2023-05-02": 2}
    add(2, ["2019-01-03"])  # four years older than what has been seen
    assert counts() == {"2023-05-02": 2, "2019-01-03": 1}
    assert counts() == {"2023-05-02": 2, "2019-01-03": 1}


def test_repeated_tract_link_attaches_a_right_once(spark):
    land = tables(
        spark,
        rights=[{"right_id": 1, "tract_id": 5, "record_type": "WI", "interest": Decimal("0.5"), "unit_formation": True}],
        tract_parcels=[{"link_id": i, "tract_id": 5, "tract_name": "T", "parcel_id": 9} for i in (1, 2)],
        parcels=[{"parcel_id": 9, "parcel_link": "42-059-1", "gross_acreage": Decimal(10)}],
    )
    rows = ownership.ownership_by_parcel(land.rights, land.tract_parcels, land.parcels).collect()
    assert [(r["right_id"], r["parcel_id"], float(r["net_acres"])) for r in rows] == [(1, 9, 5.0)]


def test_rates_ignore_a_leading_space(spark):
    dates = spark.createDataFrame(
        [(" 42-059-7", dt.date(2023, 5, 1), None)], "base_parcel string, prod_date date, draft_date date"
    )
    card = budget.rate_card(frame(spark, "forecasts", []))
    rows = budget.parcel_rates(dates, card).collect()
    assert {(r["state"], r["county"]) for r in rows} == {("PA", "Greene")}


def test_mean_cost_is_rounded_once(spark):
    # 20,001 orders whose true mean is just below 1.005
    costs = spark.range(20001).selectExpr("CAST(CASE WHEN id < 10000 THEN 1.01 ELSE 1.00 END AS decimal(18,2)) AS title_cost")
    order = frame(spark, "title_orders", [{"order_type": "Standup Abstract", "state": "PA", "date_ordered": dt.date(2023, 1, 2)}])
    rows = titles.historic_title_cost(order.drop("title_cost").crossJoin(costs), dt.date(2020, 1, 1)).collect()
    assert [(r["orders"], r["mean_cost"]) for r in rows] == [(20001, Decimal("1.00"))]


def _well_files(spark, folder, second):
    whole = frame(spark, "wells", [{"well_uid": 1, "well_name": "One"}])
    path = os.path.join(folder, "wells.parquet")
    whole.coalesce(1).write.parquet(path)
    second(frame(spark, "wells", [{"well_uid": 2, "well_name": "Two"}])).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("change", [
    lambda df: df.drop("status"),
    lambda df: df.withColumn("more", F.lit(1)),
    lambda df: df.withColumn("well_name", F.lit(2)),
])
def test_ingest_refuses_a_table_with_one_differing_file(spark, change):
    folder = tempfile.mkdtemp(prefix="part files 100% ")
    _well_files(spark, folder, change)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_land_tables(spark, folder, database="land_parts", names=("wells",))


def test_ingest_accepts_files_with_empty_columns(spark):
    folder = tempfile.mkdtemp(prefix="part files 100% ")
    _well_files(spark, folder, lambda df: df)
    counts = ingest.ingest_land_tables(spark, folder, database="land_parts_2", names=("wells",)).collect()
    assert [tuple(r) for r in counts] == [("wells", 2, 2)]


def test_title_budget_shows_what_lies_behind_a_parcel(spark):
    link, day = "42-059-1", dt.date
    drill = lambda well, schedule, start: {"well_uid": well, "milestone": "Horizontal_Drilling", "schedule": schedule, "start_date": start}
    t = tables(
        spark,
        wells=[{"well_uid": 1, "well_name": "One", "dev_run_name": "Run A", "status": "Planned"},
               {"well_uid": 2, "well_name": "Two", "dev_run_name": "Run B", "status": "Planned"}],
        well_units=[{"well_uid": w, "unit_uid": 5, "unit_name": "U", "unit_status": "Planned", "intersect_length": 5000.0, "well_stage": "Lateral"} for w in (1, 2)],
        unit_parcels=[{"unit_uid": 5, "parcel_link": link, "unit_name": "U"}],
        crossings=[{"well_uid": 2, "parcel_link": link, "well_name": "Two", "well_stage": "Lateral", "layer": "lateral"}],
        milestones=[drill(1, "production", day(2024, 1, 1)), drill(2, "production", day(2024, 3, 1)), drill(2, "draft", day(2024, 2, 1))],
        parcels=[{"parcel_id": 1, "parcel_link": link, "gross_acreage": Decimal(3)},
                 {"parcel_id": 2, "parcel_link": link + "_1", "gross_acreage": Decimal(4)}],
        title_orders=[{"order_id": 9, "parcel_link": link, "order_type": "Title Opinion", "order_status": "Complete",
                       "certifier": "C. Made-up", "title_cost": Decimal(100), "estimated_cost": Decimal(90)}],
    )
    row = title_budget(t, AS_OF, (CURRENT,)).first()
    assert (row.well_count, row.well_names, row.dev_runs) == (2, ["One", "Two"], ["Run A", "Run B"])
    assert len(row.exposures) == 2 and row.drilling_dates == [day(2024, 1, 1), day(2024, 3, 1)]
    assert (row.prod_well_name, row.prod_dev_run, row.draft_dev_run) == ("One", "Run A", "Run B")
    assert (row.wb_prod_well_uid, row.wb_prod_dev_run, row.wb_draft_well_uid, row.wb_draft_dev_run) == (2, "Run B", 2, "Run B")
    assert (row.pieces, row.piece_acres) == ([link, link + "_1"], [3, 4])
    assert (row.certifier, row.title_cost, row.estimated_cost) == ("C. Made-up", 100, 90)
    assert (row.opinion_cost, row.draft_opinion_cost) == (0, 0)  # no forecast for that year
