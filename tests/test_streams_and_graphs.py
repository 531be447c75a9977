"""Streaming jobs resume without double counting and match batch results; the upsert is
order-free and idempotent; the graph jobs agree with hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from terratitle.operators import graph
from terratitle.streaming import jobs as streams

from conftest import frame


def _write_parts(df, folder, name, parts):
    """Append one file per part to a table folder, in order, so a stream sees several batches.

    A part is a list of right ids, or an integer matched against a ``_part`` column.
    """
    path = os.path.join(folder, f"{name}.parquet")
    for part in parts:
        rows = df.where(F.col("right_id").isin(part)) if isinstance(part, list) else df.where(F.col("_part") == part)
        rows.drop("_part").coalesce(1).write.mode("append").parquet(path)
    return path


def _rights(spark):
    base = dt.datetime(2022, 1, 3, 9)
    rows = []
    for i in range(30):
        at = base + dt.timedelta(days=i % 10, hours=i % 3)
        rows.append({"right_id": i, "tract_id": i % 4, "record_type": "WI", "owner_name_text": "o",
                     "suspense_recommended": False, "created_by": 1 + i % 3, "created_at": at})
    # A late row: created long before the others but delivered last.
    rows.append({"right_id": 99, "tract_id": 1, "record_type": "WI", "owner_name_text": "o",
                 "suspense_recommended": False, "created_by": 1, "created_at": dt.datetime(2021, 2, 1, 8)})
    return frame(spark, "rights", rows)


def test_rights_stream_resumes_and_counts_late_rows_once(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    rights = _rights(spark)
    _write_parts(rights, folder, "rights", [list(range(0, 15)), list(range(15, 30))])
    first = streams.rights_daily_stream(spark, folder, out_dir=out)
    assert first.agg(F.sum("rights")).first()[0] == 30
    _write_parts(rights, folder, "rights", [[99]])
    final = streams.rights_daily_stream(spark, folder, out_dir=out)
    batch = rights.groupBy("created_by", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rights"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_weekly_orders_stream_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="orders-in-")
    rows = [{"order_id": i, "state": ["PA", "pa ", None][i % 3], "county": "Greene County",
             "estimated_cost": None if i % 4 == 0 else 10 + i, "created_at": dt.datetime(2022, 5, 1 + i % 20)}
            for i in range(40)]
    from decimal import Decimal
    for r in rows:
        r["estimated_cost"] = None if r["estimated_cost"] is None else Decimal(r["estimated_cost"])
    orders = frame(spark, "title_orders", rows).withColumn("_part", (F.col("order_id") % 3).cast("int"))
    _write_parts(orders, folder, "title_orders", [0, 1, 2])
    got = streams.title_orders_weekly_stream(spark, folder, out_dir=tempfile.mkdtemp(prefix="orders-out-"))
    want = streams.orders_per_county_week(frame(spark, "title_orders", rows))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("week") != F.date_trunc("week", F.col("week")).cast("date")).count() == 0


def _milestone(well, date, loaded, run=None, schedule="production"):
    return {"well_uid": well, "milestone": "Spud", "schedule": schedule, "start_date": date, "dev_run_id": run,
            "loaded_at": loaded}


def test_upsert_is_order_free_and_idempotent(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    a = frame(spark, "milestones", [_milestone(1, dt.date(2023, 1, 1), t1), _milestone(2, None, t2)])
    b = frame(spark, "milestones", [_milestone(1, dt.date(2023, 5, 1), t2), _milestone(2, dt.date(2024, 1, 1), t1),
                                    _milestone(1, None, t2, run=5)])
    ab = streams.upsert_current(streams.upsert_current(None, a), b)
    ba = streams.upsert_current(streams.upsert_current(None, b), a)
    twice = streams.upsert_current(ab, b)
    assert ab.exceptAll(ba).count() == 0 and ba.exceptAll(ab).count() == 0
    assert twice.exceptAll(ab).count() == 0 and ab.exceptAll(twice).count() == 0
    got = {r.well_uid: (r.start_date, r.loaded_at) for r in ab.collect()}
    assert got == {1: (dt.date(2023, 5, 1), t2), 2: (None, t2)}


def test_milestone_upsert_stream_resumes(spark):
    folder = tempfile.mkdtemp(prefix="miles-in-")
    table = tempfile.mkdtemp(prefix="miles-table-")
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    first = frame(spark, "milestones", [_milestone(1, dt.date(2023, 1, 1), t2), _milestone(2, dt.date(2023, 2, 1), t1)])
    second = frame(spark, "milestones", [_milestone(1, dt.date(2020, 1, 1), t1), _milestone(2, dt.date(2024, 2, 1), t2)])
    path = os.path.join(folder, "milestones.parquet")
    first.coalesce(1).write.mode("append").parquet(path)
    streams.milestone_upsert(spark, folder, table_dir=table)
    second.coalesce(1).write.mode("append").parquet(path)
    got = {r.well_uid: r.start_date for r in streams.milestone_upsert(spark, folder, table_dir=table).collect()}
    assert got == {1: dt.date(2023, 1, 1), 2: dt.date(2024, 2, 1)}


def test_reporting_chain_depths_and_cycles(spark):
    # Made-up staff: a chain of three, a dangling manager, and a two-person cycle.
    staff = frame(spark, "staff", [
        {"contact_id": 1, "user_id": 1, "full_name": "Top", "manager_contact_id": None},
        {"contact_id": 2, "user_id": 2, "full_name": "Mid", "manager_contact_id": 1},
        {"contact_id": 3, "user_id": 3, "full_name": "Low", "manager_contact_id": 2},
        {"contact_id": 4, "user_id": 4, "full_name": "Lost", "manager_contact_id": 999},
        {"contact_id": 5, "user_id": 5, "full_name": "Loop A", "manager_contact_id": 6},
        {"contact_id": 6, "user_id": 6, "full_name": "Loop B", "manager_contact_id": 5},
        {"contact_id": 7, "user_id": 7, "full_name": "Into loop", "manager_contact_id": 5},
        {"contact_id": 8, "user_id": 8, "full_name": "Own manager", "manager_contact_id": 8},
    ])
    got = {r.contact_id: (r.depth, r.top_contact_id, r.top_name) for r in graph.reporting_chain(staff).collect()}
    assert got == {
        1: (0, 1, "Top"), 2: (1, 1, "Top"), 3: (2, 1, "Top"), 4: (0, 4, "Lost"),
        5: (None, None, None), 6: (None, None, None), 7: (None, None, None), 8: (None, None, None),
    }


def test_unit_clusters_follow_chains_of_shared_parcels(spark):
    links = [(10, "a"), (11, "a"), (11, "b"), (12, "b"), (12, "c"), (13, "c"), (20, "x"), (30, None), (14, "d")]
    links += [(14, "e"), (13, "e")]
    up = frame(spark, "unit_parcels", [{"unit_uid": u, "parcel_link": p, "unit_name": str(u)} for u, p in links])
    got = {r.unit_uid: (r.cluster_id, r.cluster_size, r.shared_parcels) for r in graph.unit_clusters(up).collect()}
    assert got[10] == (10, 5, 4) and got[14] == (10, 5, 4)
    assert got[20] == (20, 1, 0) and got[30] == (30, 1, 0)


def test_bucketed_ingest_round_trips(spark):
    from conftest import tables_dir
    from terratitle.sources import LandTables, ingest

    counts = {r.table_name: (r.rows, r.distinct_rows)
              for r in ingest.ingest_land_tables(spark, tables_dir("sf0.001"), database="land_bucketed",
                                                 buckets=4).collect()}
    stored = LandTables.from_catalog(spark, "land_bucketed")
    raw = LandTables(spark, tables_dir("sf0.001"))
    for name in ("rights", "crossings", "staff"):
        assert stored.table(name).count() == raw.table(name).count() == counts[name][0]
        assert stored.table(name).exceptAll(raw.table(name)).count() == 0
    assert counts["rights"][1] <= counts["rights"][0]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.rights.join(stored.tract_parcels, "tract_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_ingest_rejects_a_mismatched_schema(spark):
    import pytest
    from terratitle.sources import SchemaMismatch, ingest

    folder = tempfile.mkdtemp(prefix="bad-schema-")
    spark.createDataFrame([(1, "x")], "well_uid string, well_name string").write.parquet(
        os.path.join(folder, "wells.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_land_tables(spark, folder, database="land_bad", names=("wells",))


def test_quarantine_keeps_rows_whole(spark):
    from terratitle.sources import ingest

    folder = tempfile.mkdtemp(prefix="links-in-")
    out = tempfile.mkdtemp(prefix="links-out-")
    # Made-up links, some deliberately malformed for the test.
    rows = {"crossings": [{"well_uid": 1, "parcel_link": "42-059-1", "well_name": "W", "layer": "lateral"},
                          {"well_uid": 2, "parcel_link": "42-59-1", "well_name": "W", "layer": "lateral"},
                          {"well_uid": 3, "parcel_link": None, "well_name": "W", "layer": "buffer_100ft"},
                          {"well_uid": 4, "parcel_link": " 54-103-0007_12 ", "well_name": "W", "layer": "lateral"}]}
    for name in ("crossings", "unit_parcels", "parcels", "title_orders", "agreements"):
        frame(spark, name, rows.get(name, [])).write.parquet(os.path.join(folder, f"{name}.parquet"))
    counts = {r.table_name: r for r in ingest.quarantine_bad_parcel_links(spark, folder, out).collect()}
    assert (counts["crossings"].rows_total, counts["crossings"].rows_null_link, counts["crossings"].rows_malformed) == (4, 1, 1)
    bad = spark.read.parquet(os.path.join(out, "quarantine", "crossings")).collect()
    assert [(r.well_uid, r.parcel_link, r.source_table) for r in bad] == [(2, "42-59-1", "crossings")]
    passed = spark.read.parquet(os.path.join(out, "passed", "crossings"))
    assert sorted(r.well_uid for r in passed.collect()) == [1, 3, 4]


def test_schedule_change_stream_resumes_and_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="changes-in-")
    out = tempfile.mkdtemp(prefix="changes-out-")
    t = [dt.datetime(2022, 1, d) for d in range(1, 6)]
    first = [_milestone(1, dt.date(2023, 1, 1), t[0]), _milestone(1, dt.date(2023, 2, 1), t[1]),
             _milestone(2, dt.date(2023, 5, 1), t[0]), _milestone(2, dt.date(2023, 5, 1), t[0])]
    second = [_milestone(1, dt.date(2023, 3, 1), t[2]), _milestone(2, dt.date(2023, 4, 1), t[3]),
              _milestone(3, None, t[4]), _milestone(1, dt.date(2022, 12, 1), t[2])]
    path = os.path.join(folder, "milestones.parquet")
    frame(spark, "milestones", first).coalesce(1).write.mode("append").parquet(path)
    streams.schedule_change_stream(spark, folder, out_dir=out)
    frame(spark, "milestones", second).coalesce(1).write.mode("append").parquet(path)
    got = {r.well_uid: (r.first_start, r.latest_start, r.changes, r.shift_days)
           for r in streams.schedule_change_stream(spark, folder, out_dir=out).collect()}
    assert got == {
        1: (dt.date(2023, 1, 1), dt.date(2023, 3, 1), 3, 59),
        2: (dt.date(2023, 5, 1), dt.date(2023, 4, 1), 1, -30),
    }


def test_ingest_rerun_leaves_one_identical_copy(spark):
    from conftest import tables_dir
    from terratitle.sources import ingest

    first = sorted(tuple(r) for r in ingest.ingest_land_tables(spark, tables_dir("sf0.001"), database="land_rerun").collect())
    before = spark.table("land_rerun.rights")
    snapshot = before.collect()
    second = sorted(tuple(r) for r in ingest.ingest_land_tables(spark, tables_dir("sf0.001"), database="land_rerun").collect())
    assert first == second
    assert sorted(map(tuple, spark.table("land_rerun.rights").collect())) == sorted(map(tuple, snapshot))
    assert [t.name for t in spark.catalog.listTables("land_rerun")].count("rights") == 1


def test_compacted_stream_state_matches_batch(spark):
    from terratitle.streaming.incremental import incremental

    folder = tempfile.mkdtemp(prefix="compact-in-")
    out = tempfile.mkdtemp(prefix="compact-out-")
    rights = _rights(spark)
    _write_parts(rights, folder, "rights", [list(range(i, i + 4)) for i in range(0, 32, 4)] + [[99]])
    got = incremental(
        spark, folder, "rights", "compact", streams.rights_per_creator_day,
        ["created_by", "day"], streams.RIGHTS_DAILY_SCHEMA, out_dir=out, files_per_batch=1, compact_every=3,
    )
    assert os.path.isdir(os.path.join(out, "snapshot"))
    want = streams.rights_per_creator_day(rights)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_laws_over_generated_batches(spark):
    import random

    rng = random.Random(5)
    day = dt.date(2023, 1, 1)
    rows = []
    for i in range(120):
        rows.append(_milestone(
            rng.randint(1, 6),
            None if rng.random() < 0.2 else day + dt.timedelta(days=rng.randint(0, 40)),
            dt.datetime(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 5)),
            run=None if rng.random() < 0.3 else rng.randint(1, 3),
            schedule=rng.choice(["production", "draft"]),
        ))
    batches = [frame(spark, "milestones", rows[i::3]) for i in range(3)]
    whole = streams.upsert_current(None, frame(spark, "milestones", rows))
    want = sorted(map(tuple, whole.collect()))
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 1, 0]):
        current = None
        for i in order:
            current = streams.upsert_current(current, batches[i])
        assert sorted(map(tuple, current.collect())) == want


def test_a_replaced_file_is_counted_afresh(spark, tmp_path):
    def put(name, rows):
        frame(spark, name, rows).coalesce(1).write.parquet(str(tmp_path / f"{name}-{len(rows)}"))
        part = next((tmp_path / f"{name}-{len(rows)}").glob("part-*"))
        (tmp_path / f"{name}.parquet").write_bytes(part.read_bytes())

    for n in (10, 25, 5):
        put("rights", [{"right_id": i, "created_by": i, "created_at": dt.datetime(2024, 1, 1)} for i in range(n)])
        put("milestones", [_milestone(i, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)) for i in range(n)])
        for _ in range(2):
            assert [r.rights for r in streams.rights_daily_stream(spark, str(tmp_path)).collect()] == [1] * n
            assert streams.milestone_upsert(spark, str(tmp_path), str(tmp_path / "out")).count() == n


def test_state_lies_in_the_same_folder_in_the_next_application(tmp_path):
    code = """
import sys
from pyspark.sql import SparkSession
from terratitle.session import lasting_dir
for _ in range(2):
    spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
    print("state", lasting_dir(spark, "job", "/tables"))
    spark.stop()
"""
    run = subprocess.run([sys.executable, "-c", code, str(tmp_path)], capture_output=True, text=True, check=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    first, second = [line for line in run.stdout.splitlines() if line.startswith("state ")]
    assert first == second
