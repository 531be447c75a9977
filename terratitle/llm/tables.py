"""Helpers shared by the operators: reading tables, storing what is used twice, text keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.session import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back.

    For results that several later steps read: they are computed once, and a
    lost executor costs no more than reading them again.  Where rows are large,
    ``rows_at_once`` bounds how many of them a reader holds in memory.
    """
    path = f"{run_dir(df.sparkSession, job)}/rows"
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes what a query shuffled as soon as that query ends.

    For jobs of several large steps that each read stored rows: no later step
    needs the shuffles of an earlier one, which otherwise fill the disks until
    the next garbage collection.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores before them where ``df`` has such columns."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes that together tell texts apart; NULL counts as the empty text."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("key_1"), F.xxhash64(F.lit("second"), whole).alias("key_2")]


def uniform(value: Column) -> Column:
    """A 64-bit hash as a number from 0 (included) to 1 (excluded)."""
    return F.shiftrightunsigned(value, 11) * F.lit(2.0**-53)
