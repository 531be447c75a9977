"""Ingest the raw land files into managed tables, and quarantine malformed parcel links.

Ingest reads every file with its declared schema and fails on any difference
instead of coercing; each table is then written with ``saveAsTable`` in
overwrite mode, so a rerun after an interrupted run rewrites every table and
leaves exactly one complete copy of each.

When the target database does not exist yet it is created in a fresh folder
of the warehouse, so a new session never collides with the files of an earlier one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.functions.parcel_ids import LINK_PATTERN, well_formed_link
from terratitle.sources.catalog import read_table
from terratitle.sources.schemas import LINK_COLUMNS, TABLE_NAMES


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, in ``location`` or a fresh folder of the warehouse."""
    if spark.catalog.databaseExists(database):
        return
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    where = location or f"{warehouse}/{database}-{uuid.uuid4().hex}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


# Join keys the large tables are bucketed on, so repeated jobs join them without a shuffle:
# overlays and schedule by well or unit, ownership rights and tract links by tract.
BUCKET_KEYS: dict[str, str] = {
    "wells": "well_uid",
    "crossings": "well_uid",
    "milestones": "well_uid",
    "well_units": "unit_uid",
    "unit_parcels": "unit_uid",
    "rights": "tract_id",
    "tract_parcels": "tract_id",
}


def ingest_land_tables(spark: SparkSession, tables_dir: str, database: str = "land_raw",
                       location: str | None = None, names: tuple[str, ...] = TABLE_NAMES,
                       buckets: int | None = None) -> DataFrame:
    """Load each raw file into ``database.<name>``; return rows and distinct rows per table.

    With ``buckets``, the large tables are bucketed (and sorted) on their main
    join key, so later joins between co-bucketed tables skip the shuffle.
    """
    frames = {name: read_table(spark, tables_dir, name, strict=True) for name in names}
    ensure_database(spark, database, location)
    counts = []
    for name, df in frames.items():
        target = f"`{database}`.`{name}`"
        writer = df.write.mode("overwrite").format("parquet")
        if buckets and name in BUCKET_KEYS:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
        writer.saveAsTable(target)
        stored = spark.table(target)
        # One pass: group identical rows (NULLs compare equal), then count groups and members.
        counts.append(
            stored.groupBy(*stored.columns)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            )
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, counts)


def split_by_link(df: DataFrame, link_col: str = "parcel_link") -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): rows with a non-NULL malformed link go to quarantine."""
    bad = F.col(link_col).isNotNull() & ~well_formed_link(link_col)
    return df.where(~bad), df.where(bad)


def quarantine_bad_parcel_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                database: str = "land_links") -> DataFrame:
    """Write malformed-link rows of each linked table to quarantine, pass the rest on, count both.

    Quarantined rows keep every original column plus ``source_table``; passed
    rows are written unchanged.  They become the managed tables
    ``<database>.quarantine_<table>`` and ``<database>.passed_<table>``, replaced on
    every run.  With ``out_dir`` they are folders there instead, ``quarantine/<table>``
    and ``passed/<table>``, and existing output is never replaced (the write fails).
    """

    def written(df: DataFrame, part: str, name: str) -> DataFrame:
        if out_dir:
            df.write.parquet(f"{out_dir}/{part}/{name}")
            return spark.read.schema(df.schema).parquet(f"{out_dir}/{part}/{name}")
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{part}_{name}`")
        return spark.table(f"`{database}`.`{part}_{name}`")

    if not out_dir:
        ensure_database(spark, database)
    counts = []
    for name, link in LINK_COLUMNS.items():
        passed, bad = split_by_link(read_table(spark, tables_dir, name), link)
        bad = written(bad.withColumn("source_table", F.lit(name)), "quarantine", name)
        passed = written(passed, "passed", name)
        # Counted from the link columns just written, so the raw rows aren't parsed again.
        links = passed.select(link, F.lit(0).alias("bad")).union(bad.select(link, F.lit(1)))
        counts.append(
            links.agg(
                F.count(F.lit(1)).alias("rows_total"),
                F.count(F.when(F.col(link).isNull(), F.lit(1))).alias("rows_null_link"),
                F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("rows_malformed"),
            ).select(F.lit(name).alias("table_name"), "rows_total", "rows_null_link", "rows_malformed")
        )
    return reduce(DataFrame.unionByName, counts)


# The same results in plain SQL (DuckDB, over the raw tables) of the counts both jobs report.

INGEST_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows"
    for name in TABLE_NAMES
)

QUARANTINE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_total, "
    f"count(*) FILTER (WHERE {link} IS NULL) AS rows_null_link, "
    f"count(*) FILTER (WHERE {link} IS NOT NULL AND NOT regexp_matches(trim({link}), '{LINK_PATTERN}')) "
    f"AS rows_malformed FROM {name}"
    for name, link in LINK_COLUMNS.items()
)
