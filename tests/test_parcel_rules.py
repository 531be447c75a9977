"""Hand-computed cases for parcel ids, geography, text cleaning and lookups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from terratitle.functions import clean_county, clean_state, owner_key
from terratitle.functions.parcel_ids import budget_base, review_base, well_formed_link
from terratitle.operators import parcels as pc

from conftest import frame


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_suffix_bases(spark):
    assert one(spark, budget_base, "42-059-7_12") == "42-059-7"
    assert one(spark, review_base, "42-059-7_12") == "42-059-7_"
    assert one(spark, review_base, "42-059-7_1") == "42-059-7"
    assert one(spark, budget_base, "42-059-7") == "42-059-7"
    assert one(spark, review_base, "42-059-7") == "42-059-7"


def test_link_format(spark):
    assert one(spark, well_formed_link, " 42-059-000123_2 ")
    assert not one(spark, well_formed_link, "42-59-000123")
    assert not one(spark, well_formed_link, "42-059-12_a")


def test_place_name_cleaning(spark):
    assert one(spark, clean_state, " west virginia ") == "WV"
    assert one(spark, clean_state, "pa ") == "PA"
    assert one(spark, clean_state, "  ") is None
    assert one(spark, clean_county, "  greene   COUNTY ") == "Greene"
    assert one(spark, clean_county, "Greene") == "Greene"
    assert one(spark, clean_county, "county") is None
    assert one(spark, owner_key, "  ann   lee\tsmith ") == "ANN LEE SMITH"


def test_order_link_repair(spark):
    orders = frame(spark, "title_orders", [
        {"order_id": 1, "county": "Greene", "parcel_text": "77"},
        {"order_id": 2, "county": "harrison county", "state": "WV", "parcel_text": " 5_1"},
        {"order_id": 3, "county": "Harrison", "state": "PA", "parcel_text": "5"},
        {"order_id": 4, "county": "Wetzel", "parcel_text": None},
        {"order_id": 5, "parcel_link": "54-103-9", "county": "Greene"},
        {"order_id": 6, "county": "Tyler", "parcel_text": "8"},
    ])
    got = {r.order_id: (r.parcel_link, r.repaired) for r in pc.repair_order_parcel_ids(orders).collect()}
    assert got == {
        1: ("42-059-77", True),
        2: ("54-033-5_1", True),
        3: (None, False),
        4: ("54-103-", True),
        5: ("54-103-9", False),
        6: (None, False),
    }


def test_split_pieces_sum_once(spark):
    parcels = frame(spark, "parcels", [
        {"parcel_id": 1, "parcel_link": "42-059-9_1", "name": "a", "gross_acreage": Decimal("2.5")},
        {"parcel_id": 2, "parcel_link": "42-059-9_1", "name": "dup", "gross_acreage": Decimal("99")},
        {"parcel_id": 3, "parcel_link": "42-059-9_2", "name": "b", "gross_acreage": Decimal("1"),
         "post_drilling_acreage": Decimal("3.0")},
        {"parcel_id": 4, "parcel_link": "42-059-8", "name": "c"},
    ])
    rows = {r.base_parcel: r for r in pc.split_parcel_rollup(parcels).collect()}
    assert rows["42-059-9"].pieces == ["42-059-9_1", "42-059-9_2"]
    assert rows["42-059-9"].total_acres == Decimal("5.5")
    assert rows["42-059-8"].total_acres is None and rows["42-059-8"].acres == [None]


def test_workflow_rank_takes_published_order(spark):
    parcels = frame(spark, "parcels", [
        {"parcel_id": 1, "parcel_link": "42-059-1_1", "name": "a", "workflow_status": "Requires Analyst Evaluation"},
        {"parcel_id": 2, "parcel_link": "42-059-1_2", "name": "b", "workflow_status": "title complete "},
        {"parcel_id": 3, "parcel_link": "42-059-2", "name": "c", "workflow_status": None},
        {"parcel_id": 4, "parcel_link": "42-059-3", "name": "d", "workflow_status": "On Hold - Legal"},
    ])
    got = {r.base_parcel: (r.workflow_status, r.workflow_rank) for r in pc.best_workflow_status(parcels).collect()}
    assert got == {"42-059-1": ("title complete ", 11), "42-059-2": (None, 1), "42-059-3": ("On Hold - Legal", 12)}


def test_empty_lists_are_null(spark):
    from terratitle.functions import sorted_set

    df = spark.createDataFrame([("a", None), ("a", None), ("b", "y"), ("b", "x"), ("b", "x")], "k string, v string")
    got = {r.k: r.vs for r in df.groupBy("k").agg(sorted_set("v").alias("vs")).collect()}
    assert got == {"a": None, "b": ["x", "y"]}


def test_sequence_numbers_are_consecutive_across_partitions(spark):
    from terratitle.operators.sequence import sequence_number

    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    numbered = sequence_number(df, [F.col("g"), F.col("k")], "n", partitions=7)
    rows = numbered.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 5001))
    assert [(r.g, r.k) for r in rows] == sorted((r.g, r.k) for r in rows)


def test_tables_publish_as_views(spark):
    from conftest import tables_dir
    from terratitle.sources import LandTables

    t = LandTables(spark, tables_dir())
    t.register_views(prefix="raw_")
    assert spark.sql("SELECT count(*) AS n FROM raw_wells").first().n == t.wells.count()


def test_cleaning_laws_over_generated_spellings(spark):
    import random

    from terratitle.functions.geography import COUNTIES

    rng = random.Random(11)
    words = [name for *_, name in COUNTIES] + ["Pennsylvania", "West Virginia", "Ohio", "Kentucky", "PA", "wv"]

    def dirty(word):
        w = "".join(c.upper() if rng.random() < 0.3 else c.lower() for c in word)
        w = w.replace(" ", " " * rng.randint(1, 3))
        if rng.random() < 0.4:
            w += rng.choice([" County", " county", "  COUNTY"])
        return " " * rng.randint(0, 2) + w + " " * rng.randint(0, 2)

    raw = [dirty(rng.choice(words)) for _ in range(600)] + ["", "   ", None, "County"]
    df = spark.createDataFrame([(x,) for x in raw], "raw string")
    out = df.select(
        "raw",
        clean_county("raw").alias("c"),
        clean_county(clean_county("raw")).alias("cc"),
        clean_county(F.upper(F.concat(F.lit("  "), "raw"))).alias("cu"),
        clean_state("raw").alias("s"),
        clean_state(clean_state("raw")).alias("ss"),
        clean_state(F.lower("raw")).alias("sl"),
        owner_key("raw").alias("k"),
        owner_key(F.lower("raw")).alias("kl"),
    ).collect()
    for r in out:
        assert r.c == r.cc == r.cu, r
        assert r.s == r.ss == r.sl, r
        assert r.k == r.kl, r
