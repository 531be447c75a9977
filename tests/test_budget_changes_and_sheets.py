"""What changed in the budget between two days, and reports written for spreadsheets."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal
from pathlib import Path

import pytest
from conftest import assert_same_rows, duck, tables_dir
from pyspark.sql import functions as F

from terratitle.plans import budget as bp
from terratitle.plans import jobs, sheets
from terratitle.policies import AS_OF, SINCE
from terratitle.sources import LandTables


@pytest.mark.parametrize("since, as_of", [(dt.date(2021, 6, 30), SINCE), (SINCE, AS_OF)])
def test_changes_equal_their_sql(spark, since, as_of):
    changes = bp.budget_changes(LandTables(spark, tables_dir()), since, as_of)
    assert_same_rows(changes, duck(tables_dir()), bp.budget_changes_sql(since, as_of))


def test_changes_add_up_to_the_difference_of_the_totals(spark):
    t = LandTables(spark, tables_dir("sf0.001"))

    def totals(day):
        budget = bp.title_budget(bp.known_on(t, day), day, sentinels=False)
        names = {"Current (Reduced)": "Current"}
        return {names.get(r.scenario, r.scenario): r.total for r in budget.groupBy("scenario").agg(F.sum("consolidated_cost").alias("total")).collect()}

    before, after = totals(SINCE), totals(AS_OF)
    changes = bp.budget_changes(t, SINCE, AS_OF).groupBy("scenario").agg(F.sum("cost_change").alias("total"))
    found = {r.scenario: r.total for r in changes.collect()}
    assert {s: found.get(s, 0) for s in after} == {s: after[s] - before.get(s, 0) for s in after}


def test_equal_days_have_no_changes(spark):
    t = LandTables(spark, tables_dir("sf0.001"))
    assert bp.budget_changes(t, AS_OF, AS_OF).isEmpty()
    with pytest.raises(ValueError):
        bp.budget_changes(t, AS_OF, SINCE)


REPORT = "id string, acres decimal(18,6), share double, day date, wells array<string>, parts array<decimal(18,6)>, n int, ok boolean"


def test_lines_of_a_sheet(spark):
    rows = [
        ("a", Decimal("2.345"), -0.001, dt.date(2023, 1, 2), ["A", "B"], [Decimal("1.005"), Decimal("2")], 1234, True),
        (' say "no" ', Decimal("-0.5"), 1234567.125, None, ["C"], None, None, None),
        ("two\nlines", None, float("nan"), None, [], [Decimal("3")], 0, False),
        (None, Decimal("0"), None, None, None, None, -1, None),
    ]
    lines = sheets.sheet_lines(spark.createDataFrame(rows, REPORT), "report", ["n", "id"], 2).collect()
    assert [r.line for r in lines] == [
        'a,2.35,0.00,2023-01-02,"A,B","1.01,2.00",1234,true',
        '" say ""no"" ",-0.50,1234567.13,,C,,,',
        '"two\nlines",,,,,3.00,0,false',
        ",0.00,,,,,-1,",
    ]
    assert lines[0].row_key == "1234-a" and lines[0].sheet == "report"


def _files(spark, table):
    return [Path(f.removeprefix("file://")).read_text() for f in spark.table(table).inputFiles()]


def test_every_file_begins_with_the_column_names(spark):
    report = spark.range(100).select(F.concat(F.lit('x,"\n'), "id").alias("name"), "id")
    for rows in (report.repartition(5), report.where("id < 7").repartition(3), report.where("id < 0")):
        found = sheets.export_sheet(rows, "files", ["id"], 2, "sheet_tests")
        read = [list(csv.reader(io.StringIO(text))) for text in _files(spark, "sheet_tests.files")]
        assert read and all(file[0] == ["name", "id"] for file in read)
        assert sorted(row for file in read for row in file[1:]) == sorted([r.name, str(r.id)] for r in rows.collect())
        assert found.count() == rows.count()


def test_both_reports_are_exported_whole(spark):
    folder = tables_dir("sf0.001")
    sheet = jobs.export_planning_sheets(spark, folder, "sheet_tests")
    keys = {tuple(r) for r in sheet.select("sheet", "row_key").collect()}
    budget = jobs.title_budget(spark, folder).select("budget_key").collect()
    assert {k for name, k in keys if name == "title_budget"} == {r.budget_key for r in budget}
    assert sheet.count() == len(keys) > len(budget) > 0
