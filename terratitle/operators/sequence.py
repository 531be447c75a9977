"""Consecutive numbers and running totals over a total order without a single-partition window.

Rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row counts of all earlier partitions.  Only one row per
partition reaches the small offsets table, so no task ever holds all rows.
The numbered partitions are checkpointed once (into the shared checkpoint
folder), so the offsets and the local numbers always describe the same
partitioning, whatever the shuffle order of a recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terratitle.session import shared_dir


def sequence_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None,
                    totals: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order`` (which must be a total order).

    ``totals`` names columns to add, each the sum of another column up to and including the row.
    """
    totals = dict(totals or {})
    shared_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    in_order = Window.partitionBy("_pid").orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns(
        {"_local": F.row_number().over(in_order), **{f"_to_{new}": F.sum(F.coalesce(c, F.lit(0))).over(so_far) for new, c in totals.items()}}
    ).checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(f"_sum_{new}") for new, c in totals.items()]
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    offsets = sizes.select("_pid", before("_n").alias("_offset"), *[before(f"_sum_{new}").alias(f"_before_{new}") for new in totals])
    numbers = {name: (F.col("_offset") + F.col("_local")).cast("bigint")}
    numbers |= {new: F.col(f"_before_{new}") + F.col(f"_to_{new}") for new in totals}
    return local.join(F.broadcast(offsets), "_pid").withColumns(numbers).select(*df.columns, *numbers)
