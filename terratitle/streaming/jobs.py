"""Streaming jobs: rights per creator and day, weekly title orders, schedule changes,
and the current-schedule upsert.

Each ``*_stream`` job runs its stream to the end of the available input and
returns the maintained result, which equals the same aggregation over the
whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.functions.text import clean_county, clean_state
from terratitle.session import lasting_dir
from terratitle.sources.schemas import SCHEMAS
from terratitle.streaming.incremental import incremental, read_if_there, read_stream, state_dir

RIGHTS_DAILY_SCHEMA = "created_by bigint, day date, rights bigint, first_at timestamp_ntz, last_at timestamp_ntz"
WEEKLY_ORDERS_SCHEMA = "state string, county string, week date, orders bigint, estimated_cost decimal(28,2)"


def rights_per_creator_day(rights: DataFrame) -> DataFrame:
    """Rights per creator and calendar day of creation, first and last creation time."""
    rows = rights.withColumn("_day", F.to_date("created_at").cast("timestamp"))
    return rows.groupBy("created_by", "_day").agg(
        F.count(F.lit(1)).alias("rights"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    ).select("created_by", F.to_date("_day").alias("day"), "rights", "first_at", "last_at")


def rights_daily_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    return incremental(
        spark, tables_dir, "rights", "rights_daily_stream",
        rights_per_creator_day, ["created_by", "day"], RIGHTS_DAILY_SCHEMA,
        out_dir, files_per_batch,
    ).select("created_by", "day", "rights", "first_at", "last_at")


def orders_per_county_week(orders: DataFrame) -> DataFrame:
    """Title orders and summed estimated cost per clean state, county and ISO week (Monday)."""
    rows = orders.withColumn("_week", F.date_trunc("week", F.col("created_at")).cast("date").cast("timestamp"))
    return rows.groupBy(
        clean_state("state").alias("state"), clean_county("county").alias("county"), "_week"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("estimated_cost"), F.lit(0)).cast("decimal(28,2)").alias("estimated_cost"),
    ).select("state", "county", F.to_date("_week").alias("week"), "orders", "estimated_cost")


def title_orders_weekly_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    return incremental(
        spark, tables_dir, "title_orders", "title_orders_weekly_stream",
        orders_per_county_week, ["state", "county", "week"], WEEKLY_ORDERS_SCHEMA,
        out_dir, files_per_batch,
    ).select("state", "county", "week", "orders", "estimated_cost")


def schedule_dates_by_key(milestones: DataFrame) -> DataFrame:
    """Per well, milestone and schedule: first- and latest-loaded dates and the distinct dates."""
    dated = milestones.where(F.col("start_date").isNotNull())
    order = F.struct(F.col("loaded_at"), F.col("start_date"))
    return dated.groupBy("well_uid", "milestone", "schedule").agg(
        F.min_by("start_date", F.struct(F.col("loaded_at"), (-F.datediff("start_date", F.lit("1970-01-01"))))).alias(
            "first_start"
        ),
        F.max_by("start_date", order).alias("latest_start"),
        F.collect_set("start_date").alias("dates"),
    )


def schedule_changes(states: DataFrame) -> DataFrame:
    """Keys whose extracts gave at least two distinct dates, with the shift."""
    return states.where(F.size("dates") >= 2).select(
        "well_uid", "milestone", "schedule", "first_start", "latest_start",
        (F.size("dates") - 1).cast("bigint").alias("changes"),
        F.datediff("latest_start", "first_start").cast("int").alias("shift_days"),
    )


def schedule_change_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    state = incremental(
        spark, tables_dir, "milestones", "schedule_change_stream", schedule_dates_by_key,
        ["well_uid", "milestone", "schedule"],
        "well_uid bigint, milestone string, schedule string, first_start date, latest_start date, dates array<date>",
        out_dir, files_per_batch,
    )
    return schedule_changes(state)


# --- current schedule upsert ------------------------------------------------

MILESTONE_KEY = ("well_uid", "milestone", "schedule")


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the current schedule: per key the greatest loaded_at wins,
    then the later start_date (NULL last), then the greater dev_run_id (NULL last).

    The choice is a maximum under a total order of the row, so merging is
    idempotent and independent of batch order.
    """
    cols = ["well_uid", "milestone", "schedule", "start_date", "dev_run_id", "loaded_at"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    best = F.max(F.struct("loaded_at", "start_date", "dev_run_id"))
    return rows.groupBy(*MILESTONE_KEY).agg(best.alias("_b")).select(
        *MILESTONE_KEY, "_b.start_date", "_b.dev_run_id", "_b.loaded_at"
    )


def milestone_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Maintain the current-schedule table from milestones read as a stream; return it.

    Micro-batch ``n`` writes version ``v=n`` from version ``n-1`` and its rows,
    each attempt into its own folder; a replayed batch adds an identical copy
    (the merge is idempotent), nothing is deleted, and the checkpoint lets a
    stopped run resume at the next batch.
    """
    out = state_dir(spark, table_dir or lasting_dir(spark, "milestone_upsert", tables_dir), tables_dir, "milestones")
    source = read_stream(spark, tables_dir, "milestones", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = spark.read.parquet(f"{out}/v={batch_id - 1}").drop("attempt") if batch_id > 0 else None
        upsert_current(previous, batch).write.parquet(f"{out}/v={batch_id}/attempt={uuid.uuid4().hex}")

    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    versions = read_if_there(spark, out)
    newest = versions.agg(F.max("v")).first()[0] if versions is not None else None
    if newest is None:
        return upsert_current(None, spark.createDataFrame([], SCHEMAS["milestones"]))
    return upsert_current(None, spark.read.parquet(f"{out}/v={newest}").drop("attempt"))


# The same results in plain SQL (DuckDB, over the whole tables): what each maintained result equals.

RIGHTS_DAILY_STREAM_SQL = """
SELECT created_by, CAST(created_at AS DATE) AS day, count(*) AS rights,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM rights GROUP BY 1, 2
"""


def title_orders_weekly_sql() -> str:
    from terratitle.functions import sql_fragments as sq

    return f"""
SELECT {sq.clean_state('state')} AS state, {sq.clean_county('county')} AS county,
       date_trunc('week', created_at)::DATE AS week, count(*) AS orders,
       coalesce(sum(estimated_cost), 0) AS estimated_cost
FROM title_orders GROUP BY 1, 2, 3
"""


SCHEDULE_CHANGE_STREAM_SQL = """
WITH d AS (SELECT * FROM milestones WHERE start_date IS NOT NULL),
k AS (
    SELECT well_uid, milestone, schedule, count(DISTINCT start_date) AS n FROM d GROUP BY 1, 2, 3
    HAVING count(DISTINCT start_date) >= 2
),
f AS (
    SELECT well_uid, milestone, schedule, start_date,
           row_number() OVER (PARTITION BY well_uid, milestone, schedule ORDER BY loaded_at, start_date DESC) AS rn
    FROM d
),
l AS (
    SELECT well_uid, milestone, schedule, start_date,
           row_number() OVER (PARTITION BY well_uid, milestone, schedule ORDER BY loaded_at DESC, start_date DESC) AS rn
    FROM d
)
SELECT k.well_uid, k.milestone, k.schedule, f.start_date AS first_start, l.start_date AS latest_start,
       k.n - 1 AS changes, datediff('day', f.start_date, l.start_date)::INTEGER AS shift_days
FROM k
JOIN f ON f.well_uid = k.well_uid AND f.milestone = k.milestone AND f.schedule = k.schedule AND f.rn = 1
JOIN l ON l.well_uid = k.well_uid AND l.milestone = k.milestone AND l.schedule = k.schedule AND l.rn = 1
"""

MILESTONE_UPSERT_SQL = """
SELECT well_uid, milestone, schedule, start_date, dev_run_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY well_uid, milestone, schedule
                                 ORDER BY loaded_at DESC, start_date DESC NULLS LAST, dev_run_id DESC NULLS LAST) AS rn
    FROM milestones
) WHERE rn = 1
"""
