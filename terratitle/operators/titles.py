"""Title orders: which order counts as on hand, when money is spent, vendor timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.functions.lookups import AVAILABLE_RANK, NON_TITLE_ORDER_TYPES, available_rank
from terratitle.functions.text import clean_county, clean_state, norm, text_in, text_is
from terratitle.operators.parcels import with_order_links

SPEND_LAG_DAYS = 45
IN_FLIGHT_WINDOW_DAYS = 180
RECENT_SINCE = dt.date(2020, 1, 1)

RECEIVED_STATUSES = ("Title Received", "Title Received (Not Yet Checked In)")
PROJECTED_STATUSES = ("Needs Ordered", "Needs Ordered - On Hold", "Needs Evaluated", "Canceled - No Title")
CANCELED_STATUSES = ("Title Canceled", "Canceled - No Title")
# Order types whose historic cost is tracked, in output spelling.
HISTORIC_TYPES = ("Standup Title Opinion", "Standup Abstract")


def _epoch_days(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def title_orders_on_links(title_orders: DataFrame) -> DataFrame:
    """Orders with repaired links; orders whose link stays unknown are dropped."""
    return with_order_links(title_orders).where(F.col("parcel_link").isNotNull())


def best_title_order(title_orders: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Per link: the order that counts as on hand, and the title rank it provides.

    Coal, surface and untyped orders never count.  Orders rank by the first
    letter of their quality grade (NULL first, case ignored), then newest
    ordered, then order id.  A link whose first order is cancelled or has no
    status has nothing on hand, even if a later order is valid.  ``extra``
    columns (by name, computed over the orders) ride along with the chosen order.
    """
    rows = title_orders_on_links(title_orders).where(
        F.col("order_type").isNotNull() & ~text_in("order_type", NON_TITLE_ORDER_TYPES)
    )
    first = F.min(
        F.struct(
            F.lower(F.substring("quality", 1, 1)).alias("q"),
            F.col("date_ordered").isNull().alias("undated"),
            (-_epoch_days("date_ordered")).alias("newest"),
            F.col("order_id").alias("order_id"),
            F.col("order_type").alias("order_type"),
            F.col("order_status").alias("order_status"),
            F.col("quality").alias("quality"),
            *[c.alias(name) for name, c in (extra or {}).items()],
        )
    )
    best = rows.groupBy("parcel_link").agg(first.alias("_b")).select("parcel_link", "_b.*")
    return best.where(F.col("order_status").isNotNull() & ~text_is("order_status", "Title Canceled")).select(
        "parcel_link",
        "order_id",
        "order_type",
        "order_status",
        "quality",
        available_rank("order_type").alias("available_rank"),
        *(extra or {}).keys(),
    )


def latest_title_order(title_orders: DataFrame, since: dt.date = RECENT_SINCE) -> DataFrame:
    """Per link: the newest graded title order placed after ``since``."""
    rows = title_orders_on_links(title_orders).where(
        F.col("quality").isNotNull()
        & F.col("order_type").isNotNull()
        & ~text_in("order_type", NON_TITLE_ORDER_TYPES)
        & (F.col("date_ordered") > F.lit(since))
    )
    first = F.min(
        F.struct(
            (-_epoch_days("date_ordered")).alias("newest"),
            F.lower("quality").alias("q"),
            "order_id", "order_type", "order_status", "date_ordered", "quality",
        )
    )
    return rows.groupBy("parcel_link").agg(first.alias("_b")).select(
        "parcel_link", "_b.order_id", "_b.order_type", "_b.order_status", "_b.date_ordered", "_b.quality"
    )


def spend_date() -> F.Column:
    """When an order's money is spent: invoice date, else receipt/expected/due + 45 days, else creation."""
    return F.coalesce(
        F.col("date_invoiced"),
        F.date_add("date_received", SPEND_LAG_DAYS),
        F.date_add("vendor_expected", SPEND_LAG_DAYS),
        F.date_add("vendor_due", SPEND_LAG_DAYS),
        F.to_date("created_at"),
    )


def cost_stage(as_of: dt.date) -> F.Column:
    """Incurred, In-flight or Projected by order status as of ``as_of``; NULL otherwise."""
    window_start = as_of - dt.timedelta(days=IN_FLIGHT_WINDOW_DAYS)
    recent = (F.col("date_received") >= F.lit(window_start)) & F.col("date_invoiced").isNull()
    return (
        F.when(text_in("order_status", RECEIVED_STATUSES), F.when(recent, F.lit("In-flight")).otherwise(F.lit("Incurred")))
        .when(text_is("order_status", "Title Ordered"), F.lit("In-flight"))
        .when(text_is("order_status", "Final Review Complete - Limited Scope"), F.lit("Incurred"))
        .when(text_in("order_status", PROJECTED_STATUSES), F.lit("Projected"))
    )


def order_cost_stage(title_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per order: spend date and cost stage, with the order's costs."""
    return title_orders.select(
        "order_id",
        spend_date().alias("spend_date"),
        cost_stage(as_of).alias("cost_stage"),
        "title_cost",
        "estimated_cost",
    )


def overdue_title_orders(title_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders past their vendor deadline as of ``as_of``."""
    due = F.coalesce(F.col("vendor_due"), F.col("vendor_expected"))
    rows = with_order_links(title_orders).where(
        text_is("order_status", "Title Ordered") & F.col("date_received").isNull() & (due < F.lit(as_of))
    )
    return rows.select(
        "order_id",
        "parcel_link",
        "certifier",
        "date_ordered",
        due.alias("due_date"),
        F.datediff(F.lit(as_of), due).cast("int").alias("days_overdue"),
    )


def vendor_overdue_summary(overdue: DataFrame) -> DataFrame:
    """Per vendor: open orders past their deadline, total and worst days overdue, oldest due date.

    Vendors group case- and space-blind and show their smallest trimmed spelling;
    orders without a certifier form their own row.
    """
    return overdue.groupBy(norm("certifier").alias("_vendor")).agg(
        F.min(F.trim("certifier")).alias("vendor"),
        F.count(F.lit(1)).alias("overdue_orders"),
        F.sum("days_overdue").cast("bigint").alias("total_days_overdue"),
        F.max("days_overdue").alias("max_days_overdue"),
        F.min("due_date").alias("oldest_due_date"),
    ).drop("_vendor")


def vendor_turnaround(title_orders: DataFrame) -> DataFrame:
    """Per vendor: received orders and the spread of days from order to receipt."""
    rows = title_orders.where(
        F.col("certifier").isNotNull()
        & F.col("date_ordered").isNotNull()
        & F.col("date_received").isNotNull()
        & (F.col("date_received") >= F.col("date_ordered"))
    ).select(
        norm("certifier").alias("_vendor"),
        F.trim("certifier").alias("_spelling"),
        F.datediff("date_received", "date_ordered").alias("days"),
    )
    return rows.groupBy("_vendor").agg(
        F.min("_spelling").alias("vendor"),
        F.count(F.lit(1)).alias("received_orders"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"),
        F.max("days").cast("int").alias("max_days"),
    ).drop("_vendor")


def parcel_order_history(title_orders: DataFrame) -> DataFrame:
    """Per link: how much title research was ordered, when, of which kinds, and cancelled."""
    rows = title_orders_on_links(title_orders)
    types = F.array_sort(F.collect_set(F.trim("order_type")))
    return rows.groupBy("parcel_link").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("date_ordered").alias("first_ordered"),
        F.max("date_ordered").alias("last_ordered"),
        F.when(F.size(types) > 0, types).alias("types"),
        F.count(F.when(text_in("order_status", CANCELED_STATUSES), F.lit(1))).alias("canceled"),
        F.coalesce(F.sum("title_cost"), F.lit(0)).cast("decimal(28,2)").alias("total_cost"),
    )


def historic_title_cost(title_orders: DataFrame, since: dt.date = RECENT_SINCE) -> DataFrame:
    """Mean actual cost of recent standup opinions and abstracts per state, county and type."""
    canonical = F.lit(None).cast("string")
    for name in HISTORIC_TYPES:
        canonical = F.when(text_is("order_type", name), F.lit(name)).otherwise(canonical)
    rows = title_orders.where((F.col("date_ordered") > F.lit(since)) & text_in("order_type", HISTORIC_TYPES))
    return rows.groupBy(
        clean_state("state").alias("state"), clean_county("county").alias("county"), canonical.alias("order_type")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("title_cost").alias("costed"),
        F.round(F.sum("title_cost").cast("decimal(38,12)") / F.count("title_cost"), 2).cast("decimal(18,2)").alias("mean_cost"),
    )


def title_spend_by_month(title_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Actual and estimated order cost per spend month and cost stage."""
    staged = order_cost_stage(title_orders, as_of).where(F.col("spend_date").isNotNull())
    return staged.groupBy(F.trunc("spend_date", "month").alias("month"), "cost_stage").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("title_cost"), F.lit(0)).cast("decimal(28,2)").alias("actual_cost"),
        F.coalesce(F.sum("estimated_cost"), F.lit(0)).cast("decimal(28,2)").alias("estimated_cost"),
    )


# The same results in plain SQL (DuckDB, over the raw tables) of the title order queries.


def _sql_names(values) -> str:
    return ", ".join("'" + v.lower() + "'" for v in values)


AVAILABLE_RANK_SQL = (
    "(CASE "
    + " ".join(
        f"WHEN lower(trim(order_type)) IN ({_sql_names(names)}) THEN {rank}" for rank, names in AVAILABLE_RANK.items()
    )
    + " ELSE 4 END)::INTEGER"
)


def orders_with_links_sql() -> str:
    from terratitle.operators.parcels import REPAIR_ORDER_PARCEL_IDS_SQL

    return (
        f"SELECT t.* EXCLUDE (parcel_link), f.parcel_link FROM title_orders t "
        f"JOIN ({REPAIR_ORDER_PARCEL_IDS_SQL}) f USING (order_id)"
    )


def best_title_order_sql(extra: str = "") -> str:
    return f"""
SELECT parcel_link, order_id, order_type, order_status, quality, {AVAILABLE_RANK_SQL} AS available_rank{extra}
FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_link ORDER BY lower(substr(quality, 1, 1)) ASC NULLS FIRST,
                                 date_ordered DESC NULLS LAST, order_id) AS rn
    FROM ({orders_with_links_sql()})
    WHERE parcel_link IS NOT NULL AND order_type IS NOT NULL
      AND lower(trim(order_type)) NOT IN ({_sql_names(NON_TITLE_ORDER_TYPES)})
)
WHERE rn = 1 AND order_status IS NOT NULL AND lower(trim(order_status)) <> 'title canceled'
"""


def latest_title_order_sql() -> str:
    return f"""
SELECT parcel_link, order_id, order_type, order_status, date_ordered, quality
FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_link ORDER BY date_ordered DESC, lower(quality), order_id) AS rn
    FROM ({orders_with_links_sql()})
    WHERE parcel_link IS NOT NULL AND quality IS NOT NULL AND order_type IS NOT NULL
      AND lower(trim(order_type)) NOT IN ({_sql_names(NON_TITLE_ORDER_TYPES)})
      AND date_ordered > DATE '{RECENT_SINCE}'
) WHERE rn = 1
"""


def cost_stage_sql(as_of: dt.date) -> str:
    return f"""(CASE
    WHEN lower(trim(order_status)) IN ({_sql_names(RECEIVED_STATUSES)}) THEN
        CASE WHEN date_received >= DATE '{as_of}' - {IN_FLIGHT_WINDOW_DAYS} AND date_invoiced IS NULL
             THEN 'In-flight' ELSE 'Incurred' END
    WHEN lower(trim(order_status)) = 'title ordered' THEN 'In-flight'
    WHEN lower(trim(order_status)) = 'final review complete - limited scope' THEN 'Incurred'
    WHEN lower(trim(order_status)) IN ({_sql_names(PROJECTED_STATUSES)}) THEN 'Projected'
END)"""


SPEND_DATE_SQL = (
    f"coalesce(date_invoiced, date_received + {SPEND_LAG_DAYS}, vendor_expected + {SPEND_LAG_DAYS}, "
    f"vendor_due + {SPEND_LAG_DAYS}, CAST(created_at AS DATE))"
)


def order_cost_stage_sql(as_of: dt.date) -> str:
    return f"SELECT order_id, {SPEND_DATE_SQL} AS spend_date, {cost_stage_sql(as_of)} AS cost_stage FROM title_orders"


def overdue_title_orders_sql(as_of: dt.date) -> str:
    return f"""
SELECT order_id, parcel_link, certifier, date_ordered, coalesce(vendor_due, vendor_expected) AS due_date,
       datediff('day', coalesce(vendor_due, vendor_expected), DATE '{as_of}')::INTEGER AS days_overdue
FROM ({orders_with_links_sql()})
WHERE lower(trim(order_status)) = 'title ordered' AND date_received IS NULL
  AND coalesce(vendor_due, vendor_expected) < DATE '{as_of}'
"""


VENDOR_TURNAROUND_SQL = """
WITH b AS (
    SELECT lower(trim(certifier)) AS k, trim(certifier) AS spelling, date_received - date_ordered AS days
    FROM title_orders
    WHERE certifier IS NOT NULL AND date_ordered IS NOT NULL AND date_received IS NOT NULL
      AND date_received >= date_ordered
),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY days) AS rn, count(*) OVER (PARTITION BY k) AS n FROM b)
SELECT min(spelling) AS vendor, count(*) AS received_orders, avg(days) AS mean_days,
       median(days)::DOUBLE AS median_days, min(days) FILTER (WHERE rn * 10 >= 9 * n)::INTEGER AS p90_days,
       max(days)::INTEGER AS max_days
FROM r GROUP BY k
"""


def parcel_order_history_sql() -> str:
    types = "list_sort(list_distinct(list(trim(order_type))))"
    return f"""
SELECT parcel_link, count(*) AS orders, min(date_ordered) AS first_ordered, max(date_ordered) AS last_ordered,
       CASE WHEN len({types}) > 0 THEN {types} END AS types,
       count(*) FILTER (WHERE lower(trim(order_status)) IN ({_sql_names(CANCELED_STATUSES)})) AS canceled,
       coalesce(sum(title_cost), 0) AS total_cost
FROM ({orders_with_links_sql()}) WHERE parcel_link IS NOT NULL GROUP BY parcel_link
"""


def historic_title_cost_sql() -> str:
    from terratitle.functions import sql_fragments as sq

    canonical = " ".join(f"WHEN lower(trim(order_type)) = '{n.lower()}' THEN '{n}'" for n in HISTORIC_TYPES)
    cents = "sum(title_cost * 100)::HUGEINT"
    return f"""
SELECT {sq.clean_state('state')} AS state, {sq.clean_county('county')} AS county,
       CASE {canonical} END AS order_type,
       count(*) AS orders, count(title_cost) AS costed,
       CASE WHEN count(title_cost) > 0
            THEN ((2 * {cents} + count(title_cost)) // (2 * count(title_cost))) / 100.0 END AS mean_cost
FROM title_orders
WHERE date_ordered > DATE '{RECENT_SINCE}' AND lower(trim(order_type)) IN ({_sql_names(HISTORIC_TYPES)})
GROUP BY 1, 2, 3
"""


def title_spend_by_month_sql(as_of: dt.date) -> str:
    return f"""
SELECT date_trunc('month', {SPEND_DATE_SQL})::DATE AS month, {cost_stage_sql(as_of)} AS cost_stage,
       count(*) AS orders, coalesce(sum(title_cost), 0) AS actual_cost,
       coalesce(sum(estimated_cost), 0) AS estimated_cost
FROM title_orders WHERE {SPEND_DATE_SQL} IS NOT NULL GROUP BY 1, 2
"""


def vendor_overdue_summary_sql(as_of: dt.date) -> str:
    return f"""
SELECT min(trim(certifier)) AS vendor, count(*) AS overdue_orders, sum(days_overdue)::BIGINT AS total_days_overdue,
       max(days_overdue) AS max_days_overdue, min(due_date) AS oldest_due_date
FROM ({overdue_title_orders_sql(as_of)}) GROUP BY lower(trim(certifier))
"""
