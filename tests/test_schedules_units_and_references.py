"""Hand-worked cases: schedule versions, unit ownership, dangling references, the draft
schedule's effect, readiness of development runs, and publishing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import frame, tables, tables_dir
from pyspark.sql import functions as F

from terratitle.operators import ownership, references, schedule
from terratitle.plans import budget, jobs, publishing
from terratitle.policies import AS_OF, CURRENT
from terratitle.sources import SCHEMAS

LINK = "42-059-1"


def _drill(well: int, which: str, start: dt.date | None, loaded: int = 1) -> dict:
    return {"well_uid": well, "milestone": "Horizontal_Drilling", "schedule": which, "start_date": start, "loaded_at": dt.datetime(2023, 1, loaded)}


def test_a_returning_date_is_a_new_version(spark):
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    stated = [(1, may), (2, may), (3, june), (3, may), (4, None), (5, None), (6, june)]
    rows = [_drill(1, "draft", start, day) for day, start in stated] * 2
    found = schedule.schedule_history(frame(spark, "milestones", rows)).orderBy("version").collect()
    day = lambda n: dt.datetime(2023, 1, n)
    assert [(r.version, r.start_date, r.valid_from, r.valid_to, r.moved_days) for r in found] == [
        (1, may, day(1), day(3), None), (2, june, day(3), day(4), 31), (3, None, day(4), day(6), None), (4, june, day(6), None, None),
    ]


def test_the_last_version_is_the_current_schedule(spark):
    history = jobs.schedule_history(spark, tables_dir()).where("valid_to IS NULL")
    current = jobs.milestone_upsert(spark, tables_dir())
    columns = ["well_uid", "milestone", "schedule", "start_date"]
    assert history.select(columns).exceptAll(current.select(columns)).count() == 0
    assert history.count() == current.count()


def test_shares_of_a_unit(spark):
    right = lambda i, owner, interest, **more: {
        "right_id": i, "tract_id": 5, "record_type": "mineral ", "owner_name_text": owner, "interest": interest and Decimal(interest), "unit_formation": True, **more
    }
    t = tables(
        spark,
        rights=[right(1, "Ann  Lee", "0.5", wi_status=" leased"), right(2, " ANN LEE", "0.25"), right(3, "Bo", "0.25"), right(4, "Bo", None),
                right(5, "Cy", "0.5", record_type="WI"), right(6, None, "0.5")],
        tract_parcels=[{"link_id": i, "tract_id": 5, "tract_name": "T", "parcel_id": p} for i, p in enumerate((1, 1, 2, 3))],
        parcels=[{"parcel_id": p, "parcel_link": f"42-059-{p}", "gross_acreage": acres} for p, acres in ((1, Decimal(10)), (2, Decimal(20)), (3, None))],
        unit_parcels=[{"unit_uid": u, "parcel_link": f"42-059-{p}", "percent_in_unit": part}
                      for u, p, part in ((7, 1, 0.5), (7, 1, 0.5), (7, 1, 0.25), (7, 2, 0.5), (8, 2, None), (9, 2, 0.0), (7, 3, 1.0))],
    )
    found = {(r.unit_uid, r.owner_key): tuple(r)[2:] for r in ownership.unit_ownership(t.rights, t.tract_parcels, t.parcels, t.unit_parcels).collect()}
    assert found == {
        (7, "ANN LEE"): (2, 2, 0.75 * (7.5 + 10), 0.5 * (7.5 + 10), 0.75),
        (7, "BO"): (1, 2, 0.25 * (7.5 + 10), 0.0, 0.25),
        (9, "ANN LEE"): (2, 1, 0.0, 0.0, None),
        (9, "BO"): (1, 1, 0.0, 0.0, None),
    }


def test_unit_shares_add_up_to_one(spark):
    totals = jobs.unit_ownership_deck(spark, tables_dir()).groupBy("unit_uid").agg(F.sum("unit_share").alias("share"), F.sum("net_acres").alias("acres"))
    assert totals.where("acres != 0 AND abs(share - 1) > 1e-9").isEmpty()


def test_references_that_lead_nowhere(spark):
    t = tables(
        spark,
        parcels=[{"parcel_id": 1, "parcel_link": "42-059-A "}, {"parcel_id": 2, "parcel_link": None}],
        title_orders=[{"order_id": i, "parcel_link": link} for i, link in enumerate(["42-059-a", "42-059-B", "42-059-b ", "42-059-B", None, " 42-059-A"])],
        wells=[{"well_uid": 1}],
        milestones=[{"well_uid": 2}] * 3 + [{"well_uid": 1}],
    )
    found = {r.child: (r.parent, *tuple(r)[2:]) for r in references.dangling_references({n: t.table(n) for n in SCHEMAS}).collect()}
    assert len(found) == 13
    assert found["title_orders.parcel_link"] == ("parcels.parcel_link", 6, 1, 4, 2)
    assert found["milestones.well_uid"] == ("wells.well_uid", 4, 0, 3, 1)
    assert found["staff.manager_contact_id"] == ("staff.contact_id", 0, 0, 0, 0)


@pytest.fixture(scope="module")
def planned(spark):
    """Two runs whose wells cross pieces of the same lot; the draft moves the first well to 2028."""
    well = lambda uid, run: {"well_uid": uid, "well_name": f"W{uid}", "dev_run_name": run, "status": "Planned"}
    return tables(
        spark,
        wells=[well(1, "Run A"), well(2, "Run A"), well(3, "Run B"), well(4, "Run C"), well(5, None)],
        crossings=[{"well_uid": w, "parcel_link": link, "well_stage": "Lateral", "layer": "lateral"}
                   for w, link in ((1, LINK + "_1"), (2, LINK + "_2"), (3, LINK), (1, "42-059-2"), (5, "42-059-3"))],
        milestones=[_drill(1, "production", dt.date(2025, 1, 1)), _drill(1, "draft", dt.date(2028, 1, 1)), _drill(2, "production", dt.date(2026, 7, 1)),
                    _drill(3, "production", dt.date(2023, 6, 1)), _drill(4, "draft", dt.date(2025, 1, 1)), _drill(5, "production", dt.date(2025, 1, 1))],
        parcels=[{"parcel_id": 1, "parcel_link": LINK, "gross_acreage": Decimal(9)},
                 {"parcel_id": 2, "parcel_link": "42-059-2", "gross_acreage": Decimal(9), "workflow_status": "title complete "}],
        forecasts=[{"forecast_id": y, "plan_year": y, "state": "PA", "county": "Greene", "status": "Active", "action": "Order SUTO", "unit_cost": Decimal(c)}
                   for y, c in ((2022, 100), (2025, 700))],
        clearances=[{"clearance_id": i, "well_uid": w, "dev_run_name": run, "status": status}
                    for i, (w, run, status) in enumerate([(1, "Run A", " 1 - open"), (1, "Run A", "2"), (2, "Run Z", "1"), (3, "Run B", "4 done"), (2, "Run A", None)])],
    )


def test_readiness_of_development_runs(planned):
    found = {r.dev_run_name: tuple(r)[1:] for r in budget.dev_run_readiness(planned, AS_OF).collect()}
    assert found == {
        "Run A": (2, dt.date(2025, 1, 1), 551, 1, 2, 2, 1),
        "Run B": (1, dt.date(2023, 6, 1), -29, 0, 1, 1, 1),
    }


def test_adopting_the_draft_moves_cost_to_its_year(planned):
    found = {r.spend_year: tuple(r)[2:] for r in budget.draft_schedule_impact(planned, AS_OF, (CURRENT,)).collect()}
    # 42-059-2 moves from 2025 to 2028, hence from spending in 2023 at 100 to spending in 2025 at 700.
    assert found == {2023: (3, 2, 300, 200, -100), 2025: (0, 1, 0, 700, 700)}


def test_without_dated_draft_rows_nothing_changes(spark):
    t = jobs._tables(spark, tables_dir())
    t._frames["milestones"] = t.milestones.withColumn("start_date", F.when(F.col("schedule") != "draft", F.col("start_date")))
    assert budget.draft_schedule_impact(t, AS_OF).where("cost_change != 0 OR production_parcels != draft_parcels").isEmpty()


def test_density_of_rights_without_a_county_uses_the_default_factor(spark):
    t = tables(
        spark,
        rights=[{"right_id": i, "tract_id": tract, "record_type": "WI", "owner_name": "A", "owner_name_text": "A", "unit_formation": True} for i, tract in enumerate((1, 1, 2))],
        tract_parcels=[{"tract_id": 1, "tract_name": "T", "parcel_id": 1, "tract_state": "PA", "tract_status": "Complete"},
                       {"tract_id": 1, "tract_name": "T", "parcel_id": 3, "tract_state": "PA", "tract_status": "Complete"},
                       {"tract_id": 2, "tract_name": "U", "parcel_id": 2, "tract_state": "PA", "tract_county": "Greene", "tract_status": "Complete"}],
        parcels=[{"parcel_id": 1, "parcel_link": "42-059-1", "state": "PA"}, {"parcel_id": 2, "parcel_link": "42-059-2", "state": "PA", "county": "Greene"}],
    )
    found = ownership.ownership_density(t.rights, t.tract_parcels, t.parcels, {"wbco": "mineral_wi"}).collect()
    assert {r.county: (r.mt_factor, r.adjusted_rights_per_parcel) for r in found} == {None: (Decimal("0.75"), Decimal("1.5")), "Greene": (1, 1)}


def test_a_publication_replaces_whatever_had_the_name(spark):
    rows = lambda n: lambda: spark.range(n).withColumn("made", F.lit(n))
    spark.range(9).createOrReplaceTempView("made_view")
    for n in (3, 2):
        done = publishing.publish(spark, {"made_view": rows(n)}, {"made_table": rows(n)}, "made_reports").collect()
        assert [tuple(r) for r in done] == [("made_view", "view", n, 2), ("made_table", "table", n, 2)]
        assert spark.sql("SELECT sum(made) FROM made_view").first()[0] == n * n
    done = publishing.publish(spark, {"made_table": rows(1)}, {"made_view": lambda: spark.range(0)}, "made_reports").collect()
    assert [tuple(r) for r in done] == [("made_table", "view", 1, 2), ("made_view", "table", 0, 1)]
