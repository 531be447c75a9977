"""Hand-computed cases of the review rules, and invariants of the combined review."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from terratitle.operators import ownership as own
from terratitle.operators import wells as wl
from terratitle.operators import workforce as wf
from terratitle.plans import jobs
from terratitle.plans import reviews as rv
from terratitle.policies import AS_OF, TIL, WBCO, DonorRule

from conftest import frame, tables, tables_dir


def test_review_dates_count_back_with_month_clamping(spark):
    pairs = spark.createDataFrame([(1, "42-059-5_1", "Wellbore", "42-059-5")],
                                  "well_uid bigint, parcel_link string, footprint string, review_base string")
    miles = frame(spark, "milestones", [
        {"well_uid": 1, "milestone": "First_Sales", "start_date": dt.date(2025, 3, 31), "schedule": "production",
         "loaded_at": dt.datetime(2024, 1, 1)},
        {"well_uid": 1, "milestone": "Horizontal_Drilling", "start_date": dt.date(2025, 3, 31),
         "schedule": "production", "loaded_at": dt.datetime(2024, 1, 1)},
        {"well_uid": 1, "milestone": "First_Sales", "start_date": dt.date(2020, 1, 1), "schedule": "draft",
         "loaded_at": dt.datetime(2024, 1, 1)},
    ])
    til = wl.review_deadlines(pairs, miles, TIL.milestone, TIL.review_offset, TIL.short_term_offset).first()
    wbco = wl.review_deadlines(pairs, miles, WBCO.milestone, WBCO.review_offset, WBCO.short_term_offset).first()
    assert til.review_date == dt.date(2025, 1, 15) and til.evaluation_date == dt.date(2022, 3, 31)
    assert wbco.short_term_date == dt.date(2023, 9, 30) and wbco.review_date == dt.date(2023, 3, 31)


def test_workdays_in_year(spark):
    df = spark.createDataFrame([(dt.date(2023, 8, 1),), (dt.date(2024, 1, 1),)], "review_date date")
    got = [r[0] for r in df.select(wf.workdays_in_year("review_date", dt.date(2023, 6, 30))).collect()]
    assert got == [126, 251]


def test_tract_factor_counts_empty_tracts(spark):
    tp = frame(spark, "tract_parcels", [
        {"link_id": 1, "tract_id": 10, "tract_name": "A", "tract_state": "PA", "tract_county": "Greene",
         "tract_status": "Complete", "parcel_id": 1},
        {"link_id": 2, "tract_id": 11, "tract_name": "B ", "tract_state": "pa", "tract_county": "greene county",
         "tract_status": "complete", "parcel_id": 2},
        {"link_id": 3, "tract_id": 11, "tract_name": "B", "tract_state": "PA", "tract_county": "Greene",
         "tract_status": "Complete", "parcel_id": 3},
        {"link_id": 4, "tract_id": 12, "tract_name": "B", "tract_state": "PA", "tract_county": "Greene",
         "tract_status": "Complete", "parcel_id": 4},
        {"link_id": 5, "tract_id": 13, "tract_name": "C", "tract_state": "PA", "tract_county": "Fayette",
         "tract_status": "Complete", "parcel_id": None},
    ])
    got = {r.county: (r.tract_names, r.mean_parcels, r.factor) for r in own.tract_factor(tp).collect()}
    assert got["Greene"] == (2, Decimal("2.00000"), Decimal("0.50000"))
    assert got["Fayette"] == (1, Decimal("0.00000"), None)


def test_density_default_factor(spark):
    rights = frame(spark, "rights", [
        {"right_id": i, "tract_id": i % 4, "record_type": "Royalty", "owner_name": "n", "owner_name_text": "n",
         "unit_formation": True} for i in range(10)
    ])
    links = frame(spark, "tract_parcels", [{"link_id": i, "tract_id": i, "tract_name": "T", "parcel_id": i} for i in range(4)])
    parcels = frame(spark, "parcels", [
        {"parcel_id": i, "parcel_link": f"42-059-{i}", "state": "PA", "county": "Greene"} for i in range(4)
    ])
    rows = own.ownership_density(rights, links, parcels, {"til": "other", "wbco": "mineral_wi"}).collect()
    assert [r.policy for r in rows] == ["til"]
    row = rows[0]
    assert (row.rights_count, row.parcel_count) == (10, 4)
    assert row.avg_rights_per_parcel == Decimal("2.50000")
    assert row.adjusted_rights_per_parcel == Decimal("1.87500")


def test_whole_daily_rate(spark):
    rights = frame(spark, "rights", [
        {"right_id": i, "tract_id": 1, "record_type": "Royalty", "owner_name_text": "x", "created_by": 7,
         "suspense_recommended": False, "created_at": dt.datetime(2022, 3, 1 + (i % 2), 10)}
        for i in range(7)
    ])
    staff = frame(spark, "staff", [{"contact_id": 70, "user_id": 7, "full_name": "A", "job_title": "Title Analyst"}])
    row = wf.analyst_daily_rate(rights, staff, {"til": "other"}).first()
    assert (row.active_days, row.rights_created, row.daily_rate) == (2, 7, Decimal("3.00"))


def test_donor_fills_only_recipient_without_adding_rows(spark):
    rows = spark.createDataFrame(
        [
            ("TIL", "PA", "Clinton", None, None, None),
            ("TIL", "PA", "Lycoming", Decimal("2.0"), Decimal("0.5"), Decimal("1.0")),
            ("TIL", "PA", "Lycoming", Decimal("2.0"), Decimal("0.5"), Decimal("1.0")),
            ("TIL", "PA", "Lycoming", Decimal("2.0"), Decimal("0.5"), Decimal("1.0")),
            ("TIL", "PA", "Greene", None, None, None),
            ("WBCO", "PA", "Clinton", Decimal("9.0"), None, None),
        ],
        "category string, state string, county string, avg_rights_per_parcel decimal(18,5), "
        "mt_factor decimal(10,5), adjusted_rights_per_parcel decimal(18,5)",
    )
    out = own.impute_from_donor(rows, ["state", "category"], DonorRule())
    assert out.count() == rows.count()
    got = {(r.category, r.county): (r.avg_rights_per_parcel, r.imputed) for r in out.collect()}
    assert got[("TIL", "Clinton")] == (Decimal("2.00000"), True)
    assert got[("TIL", "Greene")] == (None, False)
    assert got[("WBCO", "Clinton")] == (Decimal("9.00000"), False)


def test_combined_review_keeps_one_row_per_review_row(spark):
    combined = jobs.combined_review_rebuild(spark, tables_dir())
    til = jobs.til_review(spark, tables_dir()).count()
    wbco = jobs.wbco_review(spark, tables_dir()).count()
    assert combined.count() == til + wbco
    assert combined.select("category", "parcel_number").distinct().count() == til + wbco
    need = combined.where(F.col("analyst_need").isNotNull()).first()
    assert need is None or need.analyst_need >= 0


def test_productivity_labels_are_consecutive(spark):
    rows = jobs.analyst_productivity(spark, tables_dir()).orderBy("full_name", "created_by").collect()
    assert [r.analyst_label for r in rows] == [f"Title Analyst {i}" for i in range(1, len(rows) + 1)]


def test_buffer_beats_unit_and_abandoned_stages_match_nothing(spark):
    crossings = frame(spark, "crossings", [
        {"well_uid": 1, "parcel_link": "42-059-1", "well_name": "W", "layer": "buffer_100ft"},
        {"well_uid": 1, "parcel_link": "42-059-2", "well_name": "W", "layer": "lateral", "well_stage": "Swing - Abandoned"},
        {"well_uid": 1, "parcel_link": "42-059-3", "well_name": "W", "layer": "lateral", "well_stage": " swing "},
        {"well_uid": 1, "parcel_link": "42-059-3", "well_name": "W", "layer": "lateral", "well_stage": "Lateral"},
    ])
    eligible = spark.createDataFrame([(1, 9)], "well_uid bigint, unit_uid bigint")
    unit_parcels = frame(spark, "unit_parcels", [
        {"unit_uid": 9, "unit_name": "U", "parcel_link": p} for p in ("42-059-1", "42-059-2", "42-059-4")
    ])
    got = {r.parcel_link: r.exposure for r in wl.well_parcel_exposure(crossings, eligible, unit_parcels).collect()}
    assert got == {"42-059-1": "Wellbore Buffer", "42-059-2": "Non_Wellbore", "42-059-3": "Wellbore",
                   "42-059-4": "Non_Wellbore"}


def test_analyst_cutoff_ignores_the_session_time_zone(spark):
    rights = frame(spark, "rights", [
        {"right_id": 1, "tract_id": 1, "record_type": "WI", "owner_name_text": "x", "created_by": 7,
         "suspense_recommended": False, "created_at": dt.datetime(2020, 12, 31, 20, 0)},
        {"right_id": 2, "tract_id": 1, "record_type": "WI", "owner_name_text": "x", "created_by": 7,
         "suspense_recommended": False, "created_at": dt.datetime(2021, 1, 1, 3, 0)},
    ])
    staff = frame(spark, "staff", [{"contact_id": 70, "user_id": 7, "full_name": "A", "job_title": "Title Analyst"}])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert wf.analyst_daily_rate(rights, staff, {"wbco": "all"}).first().rights_created == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reviews_agree_with_deadlines_density_and_workdays(spark):
    deadlines = jobs.review_deadlines(spark, tables_dir())
    density = jobs.ownership_density(spark, tables_dir())
    for policy, job in (("til", jobs.til_review), ("wbco", jobs.wbco_review)):
        report = job(spark, tables_dir())
        want = deadlines.where(F.col("policy") == policy).select(
            F.col("review_base").alias("parcel_number"), "earliest_date", "review_date", "short_term_date")
        got = report.select("parcel_number", "earliest_date", "review_date", "short_term_date")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        joined = report.where(F.col("rights_count").isNotNull()).join(
            density.where(F.col("policy") == policy).select(
                "state", "county", F.col("adjusted_rights_per_parcel").alias("_adj")),
            ["state", "county"],
        )
        assert joined.where(F.col("_adj") != F.col("adjusted_rights_per_parcel")).count() == 0


def test_team_rules_first_match_on_own_or_manager_name(spark):
    from terratitle.policies import DEFAULT_TEAM_RULES, TeamRule

    # Made-up staff directory for the test.
    staff = frame(spark, "staff", [
        {"contact_id": 1, "user_id": 1, "full_name": "Dana Top", "job_title": "Director, Title", "contact_status": "TRUE"},
        {"contact_id": 2, "user_id": 2, "full_name": "Sam Lead", "job_title": "Title Supervisor",
         "contact_status": "FALSE", "manager_contact_id": 1},
        {"contact_id": 3, "user_id": 3, "full_name": "Ari North", "job_title": "Title Analyst",
         "contact_status": None, "manager_contact_id": 2},
        {"contact_id": 4, "user_id": 4, "full_name": "Kim South", "job_title": "Title Analyst",
         "contact_status": "Unknown", "manager_contact_id": 2},
        {"contact_id": 9, "user_id": 4, "full_name": "Kim South (old)", "manager_contact_id": None},
    ])
    rules = (TeamRule("self", "South Team", ("Kim South",)), TeamRule("manager", "North Team", ("Sam Lead",)),
             *DEFAULT_TEAM_RULES)
    got = {r.user_id: (r.team, r.reports_to, r.active_status) for r in wf.team_assignment(staff, rules).collect()}
    assert got == {
        1: (None, None, "Active"),
        2: ("Title Team Leaders", "Dana Top", "Inactive"),
        3: ("North Team", "Sam Lead", "<CHECK>"),
        4: ("South Team", "Sam Lead", "<CHECK>"),
    }


def review_tables(spark):
    """One well in one unit with one parcel; its bore also crosses a parcel outside the unit."""
    day = dt.datetime(2022, 3, 1, 10)
    right = {"tract_id": 5, "record_type": "Royalty", "owner_name": "n", "owner_name_text": "n", "unit_formation": True,
             "suspense_recommended": False}
    return tables(
        spark,
        wells=[{"well_uid": 1, "well_name": "W1", "status": "1_Planned"}],
        well_units=[{"well_uid": 1, "unit_uid": 9, "unit_name": "U", "well_stage": "Lateral", "intersect_length": 100.0}],
        unit_parcels=[{"unit_uid": 9, "unit_name": "U", "parcel_link": "42-059-1_1"}],
        crossings=[{"well_uid": 1, "parcel_link": p, "layer": "lateral", "well_stage": "Lateral"}
                   for p in ("42-059-1_1", "42-059-2_1")],
        milestones=[{"well_uid": 1, "milestone": "First_Sales", "schedule": "production", "start_date": dt.date(2025, 1, 1)}],
        parcels=[{"parcel_id": 1, "parcel_link": "42-059-1_1", "state": "PA", "county": "Greene"}],
        tract_parcels=[{"link_id": 1, "tract_id": 5, "tract_name": "T", "parcel_id": 1}],
        rights=[right | {"right_id": i, "created_by": 7 if i < 4 else 8, "created_at": day} for i in range(10)],
        staff=[{"contact_id": 70, "user_id": 7, "full_name": "Made-up A", "job_title": "Title Analyst"},
               {"contact_id": 80, "user_id": 8, "full_name": "Made-up B", "job_title": "Title Analyst"}],
    )


def test_excluded_analysts_do_not_count_for_the_throughput(spark):
    t = review_tables(spark)
    everyone = rv.combined_review(t, AS_OF).first()
    assert (everyone.parcel_number, everyone.rights_per_analyst_day) == ("42-059-1", Decimal("5.00"))
    one = rv.combined_review(t, AS_OF, excluded_names=("Made-up B",)).first()
    assert one.rights_per_analyst_day == Decimal("4.00")
    assert one.adjusted_rights_per_parcel == Decimal("7.50000") and one.analyst_workdays_per_parcel == 1.88


def test_parcels_outside_the_units_are_reviewed_on_request(spark):
    t = review_tables(spark)
    numbers = lambda df: sorted(r.parcel_number for r in df.collect())
    assert numbers(rv.review_report(t, TIL, AS_OF)) == ["42-059-1"]
    assert numbers(rv.review_report(t, TIL, AS_OF, out_of_unit=True)) == ["42-059-1", "42-059-2"]
    assert numbers(rv.combined_review(t, AS_OF, out_of_unit=True)) == ["42-059-1", "42-059-2"]
