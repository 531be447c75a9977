"""Small examples with results worked out by hand: one for each query, with its edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from conftest import frame

from terratitle.operators import budget, ownership, parcels, schedule, titles, units, wells
from terratitle.policies import AS_OF, UNIT_POLICIES

JAN, FEB, MAR, APR = (dt.date(2023, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def table(spark):
    """Makes a table from its name, some column names and rows of their values; other columns are NULL."""
    return lambda name, columns, *rows: frame(spark, name, [dict(zip(columns.split(), row, strict=True)) for row in rows])


def same(found, *rows: tuple) -> None:
    assert Counter(map(repr, map(tuple, found.collect()))) == Counter(map(repr, rows))


# --- units and agreements ---------------------------------------------------------

UNIT_PARCELS = [(1, "U1", "42-059-1 "), (1, "U1", "42-059-1 "), (1, "U1", "42-059-2"), (2, "U2", "42-059-3"), (2, "U2", None), (3, "U3", None)]


def _agreements(table):
    return table(
        "agreements", "parcel_link agreement_number agreement_type arrangement_status",
        ("42-059-1", "A", " Fee ", "ACTIVE"), ("42-059-1", "B", "fee", "active "), ("42-059-2", "C", "lease", "Active"),
        ("42-059-2", "D", "fee", None), ("42-059-3", "E", "fee", "Expired"), (None, "F", "fee", "Active"),
    )


def test_fee_agreements_of_each_unit_parcel(table):
    found = units.fee_in_unit(table("unit_parcels", "unit_uid unit_name parcel_link", *UNIT_PARCELS), _agreements(table))
    same(found.select("unit_uid", "parcel_link", "agreement_number"), *[(1, "42-059-1 ", number) for number in "AABB"])


def test_share_of_parcels_with_a_fee_agreement(table):
    inside = table("unit_parcels", "unit_uid unit_name parcel_link", *UNIT_PARCELS)
    found = units.unit_fee_share(inside, units.fee_parcels(inside, _agreements(table)))
    same(found, (1, 2, 1, D("0.5000")), (2, 1, 0, D("0.0000")), (3, 0, 0, None))


def test_units_crowded_with_small_lots(table):
    lots = lambda unit, small, large: [(unit, f"{unit}-{i}", 2.9 if i < small else 3.0) for i in range(small + large)]
    rows = lots("crowded", 82, 19) + lots("four fifths", 88, 22) + lots("hundred", 100, 0) + [("no links", None, 1.0)]
    found = units.small_lot_units(table("unit_parcels", "unit_name parcel_link gross_acre", *rows, rows[0]))
    same(
        found,
        ("crowded", 101, 82, 81.19, True), ("four fifths", 110, 88, 80.0, False),
        ("hundred", 100, 100, 100.0, False), ("no links", 0, 0, None, False),
    )


def test_parcels_in_several_units(table):
    rows = (2, "a", 0.25), (1, "a", 0.5), (1, "a", 0.5), (1, "a", None), (1, "b", 1.0), (1, "b", 0.5), (1, None, 1.0), (2, None, 1.0)
    same(units.parcels_in_multiple_units(table("unit_parcels", "unit_uid parcel_link percent_in_unit", *rows)), ("a", 2, [1, 2], 0.75))


def test_share_of_a_parcel_in_the_eligible_units_of_a_well(table):
    found = units.unit_acreage_share(
        table("wells", "well_uid status", (1, "3_Drilling"), (2, "7_Producing"), (3, None)),
        table(
            "well_units", "well_uid unit_uid unit_name unit_status intersect_length well_stage",
            (1, 10, "B", "Planned", 26.0, " lateral"), (1, 10, "B", "Planned", 26.0, " lateral"), (1, 11, "A", "Planned", 30.0, "Lateral"),
            (1, 12, "C", "Now Producing", 30.0, "Lateral"), (1, 13, "D", "Planned", 25.0, "Lateral"), (1, 14, "E", None, 30.0, "Lateral"),
            (2, 10, "B", "Planned", 30.0, "Lateral"), (3, 10, "B", "Planned", 30.0, "Lateral"),
        ),
        table(
            "unit_parcels", "unit_uid unit_name parcel_link percent_in_unit intersect_acreage",
            (10, "B", "a", 0.5, 1.5), (10, "B", "a", 0.5, 1.5), (11, "A", "a", 0.25, 2.0), (11, "A", "b", None, 4.0),
            (12, "C", "a", 0.1, 9.0), (13, "D", "a", 0.1, 9.0), (14, "E", "a", 0.1, 9.0), (10, "B", None, 0.1, 9.0),
        ),
    )
    same(found, (1, "a", "A,B", 75.0, 3.5), (1, "b", "A", None, 4.0))


# --- parcels ----------------------------------------------------------------------

def test_links_of_several_parcel_records(table):
    found = parcels.duplicate_parcel_links(
        table("parcels", "parcel_id parcel_link", (3, "42-059-1"), (1, " 42-059-1 "), (2, "42-059-2"), (4, "x"), (5, "X"), (6, None), (7, None))
    )
    same(found, ("42-059-1", 2, [1, 3]))


def test_healthy_agreements_make_a_parcel_leased(table):
    found = parcels.leased_parcels(
        table("agreements", "parcel_link health_flag", (" 42-059-1_2", "y "), ("42-059-1", "Y"), ("42-059-1", "N"), ("42-059-2", "N"), ("42-059-3", None))
    )
    same(found, ("42-059-1", 2))


def test_state_and_county_come_from_the_link(table):
    found = parcels.parcel_geography(
        table(
            "parcels", "parcel_id parcel_link state county",
            (1, " 42-059-7_1", "WV", "Marion"), (2, "54-999-7", None, None), (3, "39-013", None, None), (4, "11-059-1", "PA", "Greene"), (5, None, "PA", "Greene"),
        )
    )
    same(
        found,
        (1, "42-059-7_1", "PA", "Greene", "42-059-7"), (2, "54-999-7", "WV", None, "54-999-7"), (3, "39-013", "OH", "Belmont", "39-013"),
        (4, "11-059-1", None, None, "11-059-1"), (5, None, None, None, None),
    )


# --- wells and their schedule -------------------------------------------------------

MILESTONES = "well_uid milestone schedule start_date dev_run_id"


def test_units_that_count_under_each_policy(table):
    statuses = table("wells", "well_uid status", (1, "0_Tentative"), (2, "3_Drilling"), (3, "9_Abandoned"), (4, None))
    overlays = table(
        "well_units", "well_uid unit_uid unit_status intersect_length well_stage",
        *[(well, 10, "Planned", 25.1, "LATERAL ") for well in (1, 2, 2, 3, 4, 5)], (2, 11, "Producing", 30.0, "Lateral"),
        (2, 12, None, 30.0, "Lateral"), (2, 13, "Planned", 25.0, "Lateral"), (2, 14, "Planned", None, "Lateral"), (2, 15, "Planned", 30.0, "Swing"),
    )
    pairs = lambda name: wells.eligible_well_units(statuses, overlays, UNIT_POLICIES[name]).select("well_uid", "unit_uid")
    same(pairs("til"), (2, 10), (2, 11), (2, 12))
    same(pairs("wbco"), (2, 10))
    same(pairs("budget"), (1, 10), (2, 10))


def test_the_stage_of_a_bore_that_counts(table):
    found = wells.wellbore_stage(
        table(
            "crossings", "well_uid parcel_link well_stage layer",
            (1, "a", "Swing", "lateral"), (1, "a", " lateral", "lateral"), (1, "a", "Lateral", "lateral"), (1, "b", "Swing", "lateral"),
            (1, "b", "Abandoned Lateral", "lateral"), (1, "c", "ABANDONED", "lateral"), (1, "d", None, "lateral"), (1, None, "Lateral", "lateral"), (1, "e", "Lateral", "buffer"),
        )
    )
    assert [(r.well_uid, r.parcel_link, r.well_stage.lower()) for r in found.orderBy("parcel_link").collect()] == [(1, "a", "lateral"), (1, "b", "swing")]


def test_wells_with_an_open_clearance(table):
    found = wells.open_clearance_wells(
        table("wells", "well_uid clearance_status", (1, "1_Open"), (2, " 3_Cleared"), (3, "4_Waived"), (4, None), (5, " 2_Review"), (6, ""))
    )
    same(found, (1, "1_Open"), (5, " 2_Review"), (6, ""))


def test_the_first_drilling_near_a_parcel(spark, table):
    near = spark.createDataFrame(
        [(2, "p_1", 1), (1, "p_2", 4), (3, "p", 2), (4, "p", 1), (4, "q", 3), (5, "r", 1)],
        "well_uid long, parcel_link string, exposure_rank int",
    )
    drilling = "Horizontal_Drilling"
    dates = table(
        "milestones", MILESTONES,
        (2, drilling, "production", FEB, 7), (2, drilling, "production", MAR, 7), (1, drilling, "production", FEB, 7), (3, drilling, "draft", JAN, 7),
        (3, drilling, "production", None, 7), (4, drilling, "production", APR, 7), (5, drilling, "draft", None, 7), (5, "First_Sales", "production", JAN, 7),
    )
    found = wells.earliest_development(near, dates, table("wells", "well_uid dev_run_name", (1, "one"), (2, "two"), (3, "three")))
    same(
        found.select("base_parcel", "prod_date", "prod_well_uid", "prod_dev_run", "draft_date", "draft_well_uid", "wb_prod_date", "wb_draft_date"),
        ("p", FEB, 1, "one", JAN, 3, FEB, JAN), ("q", APR, 4, None, None, None, None, None),
    )


def test_dates_of_each_milestone(table):
    rows = table(
        "milestones", MILESTONES,
        (1, "First_Sales", "production", MAR, 7), (1, "First_Sales", "production", FEB, 7), (1, "First_Sales", "production", FEB, 7),
        (1, "First_Sales", "production", None, 7), (1, "First_Sales", "draft", JAN, 7), (2, "First_Sales", "draft", None, 7), (2, "First_Sales", "production", JAN, None),
    )
    same(
        schedule.well_milestone_dates(rows),
        (1, "First_Sales", "production", FEB, 2, 4), (1, "First_Sales", "draft", JAN, 1, 1), (2, "First_Sales", "draft", None, 0, 1), (2, "First_Sales", "production", JAN, 1, 1),
    )
    same(schedule.schedule_slip(rows), (1, "First_Sales", FEB, JAN, -31))
    names = table("wells", "well_uid dev_run_id dev_run_name", (5, 7, "b"), (6, 7, "a"), (7, 7, None))
    same(schedule.dev_run_start_dates(rows, names), (7, "a", FEB, 1))


def test_parcels_near_the_wells_of_a_development_run(spark, table):
    near = spark.createDataFrame(
        [(1, "p_1", "Wellbore", 1), (2, "p_2", "Non_Wellbore", 4), (2, "q", "Wellbore Buffer", 3), (3, "p", "Non_Wellbore", 4), (4, "p", "Wellbore", 1), (5, "p", "Aircurve", 2), (5, "p_1", "Aircurve", 2)],
        "well_uid long, parcel_link string, exposure string, exposure_rank int",
    )
    drilling = "Horizontal_Drilling"
    dates = table(
        "milestones", MILESTONES,
        *[(well, drilling, "production", JAN, 7) for well in (1, 2, 2, 4)], (3, drilling, "draft", FEB, 7), (5, drilling, "production", None, 7), (5, "First_Sales", "draft", JAN, 7),
    )
    known = table(
        "wells", "well_uid well_name dev_run_name status", (1, "w1", "north", None), (2, "w2", "north", None), (3, "w3", "south", None), (4, "w4", None, None), (5, "w5", "south", "3_Drilling")
    )
    same(schedule.dev_run_exposure_summary(near, dates, known), ("north", 2, 1, 1, 0), ("south", 1, 0, 0, 1))
    same(schedule.unscheduled_exposed_wells(near, dates, known), (5, "w5", "3_Drilling", 2))
    rollup = schedule.parcel_well_rollup(near, dates, known).select("base_parcel", "well_count", "dev_runs", "exposures", "pieces")
    same(rollup, ("p", 4, ["north", "south"], ["Non_Wellbore", "Wellbore"], ["p", "p_1", "p_2"]), ("q", 1, ["north"], ["Wellbore Buffer"], ["q"]))


def test_development_runs_by_the_names_of_wells(table):
    found = schedule.well_dev_run_by_name(
        table("crossings", "well_name layer", ("Ash 1", "lateral"), (" ash 1", "buffer"), ("Ash 1", "buffer"), ("Oak", "lateral"), ("Elm", "lateral"), (None, "lateral")),
        table("wells", "well_name dev_run_id dev_run_name", ("ASH 1 ", 1, "b"), ("ash 1", 2, "a"), ("Oak", None, "c"), ("Ash 1", 3, None)),
    )
    same(found, ("Ash 1", "a"), (" ash 1", "a"), ("Oak", None), ("Elm", None))


# --- title orders and costs -----------------------------------------------------------

def test_the_rates_of_a_county(table):
    found = budget.rate_card(
        table(
            "forecasts", "plan_year state county status action unit_cost",
            (2023, "PA", "Greene", "Active", "Order SUAB", D(9)), (2023, "PA", "Greene", "Active", " Order SUAB ", D(7)), (2023, "PA", "Greene", "Draft", "Order SUAB", D(1)),
            (2023, "PA", "Greene", "Active", "Order SUTO", D(20)), (2023, "PA", "Greene", "Active", "Other", D(2)), (2024, "PA", "Greene", "Active", "Convert to SUTO", D(5)),
            (2025, "PA", "Greene", "Inactive", "Order SUTO", D(5)), (2025, "PA", "Greene", "Active", "Other", D(5)),
        )
    )
    same(found, (2023, "PA", "Greene", None, D("7.00"), None, D("20.00")), (2024, "PA", "Greene", None, None, D("5.00"), None))


def test_the_newest_graded_order(table):
    day = dt.date(2020, 1, 1)
    found = titles.latest_title_order(
        table(
            "title_orders", "order_id parcel_link order_type quality date_ordered",
            (1, "a", "Abstract", "b", FEB), (2, "a", "Abstract", "A", FEB), (3, "a", "Abstract", "a", FEB), (4, "a", " coal title", "A", MAR),
            (5, "a", "Abstract", None, MAR), (6, "b", "Abstract", "A", day), (7, "c", "Abstract", "A", day + dt.timedelta(1)), (8, None, "Abstract", "A", MAR), (9, "d", None, "A", MAR),
        )
    )
    same(found.select("parcel_link", "order_id"), ("a", 2), ("c", 7))


def test_orders_past_their_deadline(table):
    yesterday = AS_OF - dt.timedelta(1)
    found = titles.overdue_title_orders(
        table(
            "title_orders", "order_id order_status date_received vendor_due vendor_expected",
            (1, " title ordered", None, yesterday, None), (2, "Title Ordered", None, AS_OF, JAN), (3, "Title Ordered", None, None, yesterday),
            (4, "Title Ordered", JAN, JAN, None), (5, "Title Ordered", None, None, None), (6, "Canceled", None, JAN, None), (7, None, None, JAN, None),
        ),
        AS_OF,
    )
    same(found.select("order_id", "due_date", "days_overdue"), (1, yesterday, 1), (3, yesterday, 1))


def test_vendors_with_overdue_orders(spark):
    overdue = spark.createDataFrame(
        [(1, "Ann", JAN, 5), (2, " ann ", FEB, 3), (3, None, MAR, 2), (4, "Bo", JAN, 1)], "order_id long, certifier string, due_date date, days_overdue int"
    )
    same(titles.vendor_overdue_summary(overdue), ("Ann", 2, 8, 5, JAN), ("Bo", 1, 1, 1, JAN), (None, 1, 2, 2, MAR))


def test_days_from_order_to_receipt(table):
    after = lambda vendor, days: (vendor, JAN, JAN + dt.timedelta(days))
    rows = [after("Ann", 0), after(" ann", 1), after("ANN", 2), after("Ann", 9), after("Bo", 3), after("Bo", -1), after(None, 3), ("Bo", JAN, None)]
    same(titles.vendor_turnaround(table("title_orders", "certifier date_ordered date_received", *rows)), ("ANN", 4, 3.0, 1.5, 9, 9), ("Bo", 1, 3.0, 3.0, 3, 3))


def test_the_orders_of_a_parcel(table):
    found = titles.parcel_order_history(
        table(
            "title_orders", "order_id parcel_link order_type order_status date_ordered title_cost",
            (1, "a", " Opinion", "canceled - no title ", MAR, D("1.10")), (2, "a", "Abstract", "Title Canceled", JAN, None), (3, "a", "Opinion", "Canceled", None, D("2.20")),
            (4, "b", None, None, None, None), (5, None, "Opinion", None, JAN, D(1)),
        )
    )
    same(found, ("a", 3, JAN, MAR, ["Abstract", "Opinion"], 2, D("3.30")), ("b", 1, None, None, None, 0, D("0.00")))


# --- ownership ------------------------------------------------------------------------

def test_the_first_tract_with_open_title_work(table):
    found = ownership.first_incomplete_tract(
        table(
            "tract_parcels", "tract_id tract_name tract_status parcel_link_text",
            (1, "T1", " complete", "a"), (2, "Apportionment T2", "Open", "a"), (4, "T4", "Open", "a"), (3, "T3", "In Work", "a"), (3, "T3", "In Work", "a"),
            (5, "T5", None, "a"), (6, "T6", "Open", None), (7, "T7", "Complete", "b"),
        )
    )
    same(found, ("a", 3, "T3", "In Work", 2))


def test_owners_and_tracts_of_rights(table):
    time = lambda day: dt.datetime.combine(day, dt.time(23, 59))
    rights = table(
        "rights", "right_id tract_id record_type owner_name_text suspense_recommended comments created_by created_at",
        (1, 1, " mineral", "Ann  Lee", True, " ", 1, time(JAN)), (2, 2, "Mineral", "ann lee", True, "call", 1, time(JAN + dt.timedelta(30))),
        (3, 2, "wi", "Bo", True, None, 2, time(FEB)), (4, 2, "other", "Bo", False, "call", 2, time(FEB)), (5, 3, None, "ANN LEE ", None, "call", 2, time(FEB)),
    )
    same(ownership.owner_name_variants(rights), ("ANN LEE", 3, 3, 3))
    same(ownership.suspense_rights_by_tract(rights), (1, 1, 1, time(JAN), 0), (2, 2, 2, time(FEB), 1))
    same(ownership.rights_monthly_by_type(rights), (JAN, "Mineral", 2, 2, 1), (FEB, "WI", 1, 1, 1), (FEB, None, 2, 2, 1))
    links = table("tract_parcels", "tract_id tract_name parcel_id", (2, "b", 1), (2, "a", 1), (2, "c", None), (3, "x", 4))
    same(ownership.busiest_tracts(rights, links, top=2), (1, 2, "a", 3, 2, 1), (2, 1, None, 1, 1, 0))


def test_the_owners_with_most_acreage_in_a_county(spark):
    rows = [
        ("PA", "Greene", "Ann  Lee", D("1.5"), 1), ("PA", "Greene", " ann lee", D("1.5"), 1), ("PA", "Greene", "Cy", D(3), 2), ("PA", "Greene", "Bo", D(4), 3), ("PA", "Greene", "Di", D(1), 4),
        ("WV", "Greene", "Di", D(-1), 5), ("PA", None, "Bo", D(9), 6), ("PA", "Greene", None, D(9), 7), ("PA", "Greene", "Ed", None, 8),
    ]
    owned = spark.createDataFrame(rows, "state string, county string, owner_name_text string, net_acres decimal(20,8), right_id long")
    same(
        ownership.owner_concentration(owned, top=3),
        ("PA", "Greene", 1, "BO", D("4.00000000"), 1), ("PA", "Greene", 2, "ANN LEE", D("3.00000000"), 1), ("PA", "Greene", 3, "CY", D("3.00000000"), 1),
        ("WV", "Greene", 1, "DI", D("-1.00000000"), 1),
    )
