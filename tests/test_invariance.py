"""Results do not depend on input order, input partitioning or shuffle partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terratitle.operators import titles as tt
from terratitle.plans import budget as bp
from terratitle.plans import reviews as rv
from terratitle.policies import AS_OF, TIL
from terratitle.sources import TABLE_NAMES, LandTables

from conftest import tables_dir

QUERIES = {
    "best_title_order": lambda t: tt.best_title_order(t.title_orders),
    "title_budget": lambda t: bp.title_budget(t, AS_OF, sentinels=False),
    "til_review": lambda t: rv.review_report(t, TIL, AS_OF),
}


def _shuffled(spark, partitions: int, seed: int) -> LandTables:
    raw = LandTables(spark, tables_dir())
    frames = {n: raw.table(n).orderBy(F.rand(seed)).repartition(partitions) for n in TABLE_NAMES}
    return LandTables.from_frames(spark, frames)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_under_reordering_and_repartitioning(spark, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        base = _rows(QUERIES[name](LandTables(spark, tables_dir())))
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = _rows(QUERIES[name](_shuffled(spark, 5, 7)))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        second = _rows(QUERIES[name](_shuffled(spark, 2, 99)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == first == second
