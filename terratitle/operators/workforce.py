"""Title staff: who is an analyst, how fast they work, teams and reporting lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terratitle.functions.text import text_contains, text_in
from terratitle.operators.joins import STAFF_ROWS, bounded_broadcast
from terratitle.policies import MINERAL_AND_WI, TeamRule, WorkdayPolicy

ANALYST_SINCE = dt.datetime(2021, 1, 1)


def wall_clock(value: dt.datetime) -> F.Column:
    """A timestamp_ntz literal: the same wall-clock time in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def primary_staff(staff: DataFrame) -> DataFrame:
    """One staff row per user account: the one with the lowest contact_id."""
    cols = [c for c in staff.columns if c not in ("user_id", "contact_id")]
    best = F.min(F.struct("contact_id", *cols))
    return staff.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(best.alias("_s")).select(
        "user_id", "_s.*"
    )


def with_manager(people: DataFrame, staff: DataFrame) -> DataFrame:
    """Attach each person's manager (the staff row of their manager_contact_id)."""
    managers = staff.select(
        F.col("contact_id").alias("_m_contact"),
        F.col("full_name").alias("manager_name"),
        F.col("manager_contact_id").alias("manager_manager_id"),
    )
    return people.join(managers, F.col("manager_contact_id") == F.col("_m_contact"), "left").withColumn(
        "has_manager", F.col("_m_contact").isNotNull()
    ).drop("_m_contact")


def team_of(rules: Sequence[TeamRule]) -> F.Column:
    """Team of the first matching rule, NULL when none matches."""
    out = None
    for rule in rules:
        if rule.side == "self":
            name, top = F.col("full_name"), F.col("manager_contact_id").isNull()
        elif rule.side == "manager":
            name, top = F.col("manager_name"), F.col("has_manager") & F.col("manager_manager_id").isNull()
        else:
            raise ValueError(f"unknown rule side {rule.side!r}")
        cond = top if rule.top_level and not rule.names else name.isin(*rule.names)
        out = F.when(cond, F.lit(rule.team)) if out is None else out.when(cond, F.lit(rule.team))
    return out if out is not None else F.lit(None).cast("string")


def active_status(c: str = "contact_status") -> F.Column:
    return (
        F.when(F.col(c) == F.lit("TRUE"), F.lit("Active"))
        .when(F.col(c) == F.lit("FALSE"), F.lit("Inactive"))
        .otherwise(F.lit("<CHECK>"))
    )


def team_assignment(staff: DataFrame, rules: Sequence[TeamRule]) -> DataFrame:
    """Per user: team by ordered rules on own or manager's name, reports-to and status."""
    people = with_manager(primary_staff(staff), staff)
    return people.select(
        "user_id",
        "full_name",
        F.col("manager_name").alias("reports_to"),
        team_of(rules).alias("team"),
        active_status().alias("active_status"),
    )


def _counted_types(kind: str) -> F.Column:
    if kind == "other":
        return ~text_in("record_type", MINERAL_AND_WI)
    if kind == "mineral_wi":
        return text_in("record_type", MINERAL_AND_WI)
    if kind == "all":
        return F.lit(True)
    raise ValueError(f"unknown record type set {kind!r}")


def analyst_rights(rights: DataFrame, staff: DataFrame, since: dt.datetime,
                   excluded_names: Sequence[str] = ()) -> DataFrame:
    """Rights created after ``since`` by staff whose job title mentions title work."""
    people = primary_staff(staff).where(text_contains("job_title", "title"))
    if excluded_names:
        people = people.where(~F.col("full_name").isin(*excluded_names))
    rows = rights.where(F.col("created_at") > wall_clock(since)).select("created_by", "created_at", "record_type")
    creators = bounded_broadcast(people.select(F.col("user_id").alias("created_by")), STAFF_ROWS)
    return rows.join(creators, "created_by", "left_semi")


def daily_rates(rows: DataFrame) -> DataFrame:
    """Per creator: distinct active days and rights created."""
    return rows.groupBy("created_by").agg(
        F.countDistinct(F.to_date("created_at")).alias("active_days"),
        F.count(F.lit(1)).alias("rights_created"),
    )


def analyst_daily_rate(rights: DataFrame, staff: DataFrame, types: Mapping[str, str],
                       excluded_names: Sequence[str] = (), since: dt.datetime = ANALYST_SINCE) -> DataFrame:
    """Per policy and analyst: active days, rights created and whole rights per active day.

    ``types`` names the record types that each policy counts; the rights are read once for all.
    """
    per_day = (
        analyst_rights(rights, staff, since, excluded_names)
        .groupBy("created_by", F.to_date("created_at").alias("_day"))
        .agg(*[F.count(F.when(_counted_types(kind), F.lit(1))).alias(f"_{p}") for p, kind in types.items()])
    )
    per_policy = [
        F.struct(
            F.lit(p).alias("policy"),
            F.count(F.when(F.col(f"_{p}") > 0, F.lit(1))).alias("active_days"),
            F.sum(f"_{p}").alias("rights_created"),
        )
        for p in types
    ]
    rates = (
        per_day.groupBy("created_by")
        .agg(F.array(*per_policy).alias("_policies"))
        .select("created_by", F.inline("_policies"))
        .where(F.col("active_days") > 0)
    )
    whole = F.expr("rights_created div active_days")
    return rates.select(
        "policy", "created_by", "active_days", "rights_created", whole.cast("decimal(10,2)").alias("daily_rate")
    )


def team_throughput(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the analysts' whole daily rates (2 dp) and how many were averaged."""
    return daily.groupBy("policy").agg(
        F.count(F.lit(1)).alias("analysts"),
        F.round(F.avg("daily_rate"), 2).cast("decimal(6,2)").alias("throughput"),
    )


def analyst_productivity(rights: DataFrame, staff: DataFrame, rules: Sequence[TeamRule],
                         since: dt.datetime, types: Sequence[str], excluded_suffix: str) -> DataFrame:
    """Per title analyst in a team: pseudonym, active days, rights and mean per active day."""
    people = primary_staff(staff).where(
        text_contains("job_title", "title") & ~F.col("full_name").endswith(excluded_suffix)
    )
    rows = rights.where((F.col("created_at") > wall_clock(since)) & text_in("record_type", types)).select(
        "created_by", "created_at"
    )
    creators = bounded_broadcast(people.select(F.col("user_id").alias("created_by")), STAFF_ROWS)
    rates = daily_rates(rows.join(creators, "created_by", "left_semi"))
    teamed = (
        rates.join(with_manager(people, staff).withColumnRenamed("user_id", "created_by"), "created_by")
        .withColumn("team", team_of(rules))
        .where(F.col("team").isNotNull())
    )
    avg = F.round(
        F.col("rights_created").cast("decimal(20,0)") / F.col("active_days").cast("decimal(20,0)"), 4
    ).cast("decimal(10,4)")
    # One row per staff account is left here, few enough for a single window.
    by_name = Window.orderBy(F.col("full_name").asc_nulls_first(), F.col("created_by").asc())
    labelled = teamed.withColumn("_n", F.row_number().over(by_name))
    return labelled.select(
        "created_by",
        "full_name",
        "job_title",
        "contact_status",
        active_status().alias("active_status"),
        F.col("manager_name").alias("reports_to"),
        "team",
        F.concat(F.lit("Title Analyst "), F.col("_n").cast("string")).alias("analyst_label"),
        "active_days",
        "rights_created",
        avg.alias("avg_per_active_day"),
    )


def workdays_in_year(review_date: str, as_of: dt.date, policy: WorkdayPolicy = WorkdayPolicy()) -> F.Column:
    """Working days left in the review's year: a share of the days to year end, or a full year."""
    left = F.datediff(F.lit(policy.year_end), F.lit(as_of)).cast("decimal(10,0)")
    part = F.floor(left * F.lit(Decimal(policy.ratio))).cast("bigint")
    cutoff = policy.year_end + dt.timedelta(days=1)
    return F.when(F.col(review_date) < F.lit(cutoff), part).otherwise(F.lit(policy.full_year).cast("bigint"))


def county_review_workdays(density: DataFrame, throughput: DataFrame) -> DataFrame:
    """Analyst workdays per parcel per county and policy: adjusted rights / throughput."""
    rows = density.join(throughput.select("policy", "throughput"), "policy", "left")
    ok = F.col("throughput").isNotNull() & (F.col("throughput") != 0)
    days = F.when(ok, F.round(F.col("adjusted_rights_per_parcel") / F.col("throughput"), 2))
    return rows.select(
        "policy", "state", "county", "adjusted_rights_per_parcel", "throughput",
        days.cast("double").alias("workdays_per_parcel"),
    )


# The same results in plain SQL (DuckDB, over the raw tables) of the workforce queries.

PRIMARY_STAFF_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY contact_id) AS rn FROM staff WHERE user_id IS NOT NULL
) WHERE rn = 1
"""

ANALYST_DAILY_RATE_SQL = f"""
WITH a AS (SELECT user_id FROM ({PRIMARY_STAFF_SQL}) WHERE lower(job_title) LIKE '%title%'),
r AS (
    SELECT created_by, created_at, record_type FROM rights
    WHERE created_at > TIMESTAMP '2021-01-01 00:00:00' AND created_by IN (SELECT user_id FROM a)
)
SELECT 'til' AS policy, created_by, count(DISTINCT CAST(created_at AS DATE)) AS active_days, count(*) AS rights_created,
       (count(*) // count(DISTINCT CAST(created_at AS DATE)))::DECIMAL(10, 2) AS daily_rate
FROM r WHERE lower(trim(record_type)) NOT IN ('mineral', 'wi') GROUP BY created_by
UNION ALL
SELECT 'wbco', created_by, count(DISTINCT CAST(created_at AS DATE)), count(*),
       (count(*) // count(DISTINCT CAST(created_at AS DATE)))::DECIMAL(10, 2)
FROM r GROUP BY created_by
"""

TEAM_THROUGHPUT_SQL = f"""
SELECT policy, count(*) AS analysts, round(avg(daily_rate), 2) AS throughput
FROM ({ANALYST_DAILY_RATE_SQL}) GROUP BY policy
"""


def county_review_workdays_sql() -> str:
    from terratitle.operators.ownership import ownership_density_sql

    return f"""
SELECT d.policy, d.state, d.county, d.adjusted_rights_per_parcel, t.throughput,
       CASE WHEN t.throughput IS NOT NULL AND t.throughput <> 0
            THEN round(d.adjusted_rights_per_parcel / t.throughput, 2) END::DOUBLE AS workdays_per_parcel
FROM ({ownership_density_sql()}) d LEFT JOIN ({TEAM_THROUGHPUT_SQL}) t USING (policy)
"""


STATUS_SQL = "CASE s.contact_status WHEN 'TRUE' THEN 'Active' WHEN 'FALSE' THEN 'Inactive' ELSE '<CHECK>' END"
LEADER_TEAM_SQL = "CASE WHEN m.contact_id IS NOT NULL AND m.manager_contact_id IS NULL THEN 'Title Team Leaders' END"

TEAM_ASSIGNMENT_SQL = f"""
SELECT s.user_id, s.full_name, m.full_name AS reports_to, {LEADER_TEAM_SQL} AS team, {STATUS_SQL} AS active_status
FROM ({PRIMARY_STAFF_SQL}) s LEFT JOIN staff m ON m.contact_id = s.manager_contact_id
"""

ANALYST_PRODUCTIVITY_SQL = f"""
WITH a AS (
    SELECT s.*, m.full_name AS reports_to, {LEADER_TEAM_SQL} AS team
    FROM ({PRIMARY_STAFF_SQL}) s LEFT JOIN staff m ON m.contact_id = s.manager_contact_id
    WHERE lower(s.job_title) LIKE '%title%' AND NOT ends_with(s.full_name, ' (Inactive)')
),
r AS (
    SELECT created_by, count(DISTINCT CAST(created_at AS DATE)) AS d, count(*) AS n FROM rights
    WHERE created_at > TIMESTAMP '2021-01-01 00:00:00' AND lower(trim(record_type)) IN ('mineral', 'wi')
    GROUP BY 1
),
t AS (SELECT a.*, r.d, r.n FROM r JOIN a ON a.user_id = r.created_by WHERE a.team IS NOT NULL)
SELECT t.user_id AS created_by, t.full_name, t.job_title, t.contact_status,
       CASE t.contact_status WHEN 'TRUE' THEN 'Active' WHEN 'FALSE' THEN 'Inactive' ELSE '<CHECK>' END AS active_status,
       t.reports_to, t.team,
       'Title Analyst ' || CAST(row_number() OVER (ORDER BY t.full_name, t.user_id) AS VARCHAR) AS analyst_label,
       t.d AS active_days, t.n AS rights_created, round(t.n / t.d, 4) AS avg_per_active_day
FROM t
"""
