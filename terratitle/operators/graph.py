"""Iterative graph work as repeated DataFrame joins.

* ``reporting_chain`` follows reports-to links by pointer jumping: each round
  doubles the distance a pointer covers, so ``ceil(log2 n) + 1`` rounds reach
  every top manager; pointers still unresolved then sit on a cycle.
* ``unit_clusters`` finds connected components of units linked by shared
  parcels on the unit-parcel bipartite graph (never materialising unit pairs),
  with min-label propagation plus pointer jumping until no label changes.

Both cut lineage every round with ``DataFrame.checkpoint`` into the session's
shared checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terratitle.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reporting_chain(staff: DataFrame) -> DataFrame:
    """Per contact: steps to the top of its reports-to chain and that top contact."""
    nodes = staff.select("contact_id", "manager_contact_id", "full_name").where(F.col("contact_id").isNotNull())
    ids = nodes.select(F.col("contact_id").alias("_known"))
    start = nodes.join(ids, F.col("manager_contact_id") == F.col("_known"), "left").select(
        "contact_id",
        F.when(F.col("_known").isNotNull(), F.col("manager_contact_id")).otherwise(F.col("contact_id")).alias("ptr"),
        F.when(F.col("_known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("_known").isNull().alias("done"),
    )
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = _cut(start)
    for _ in range(rounds):
        ahead = state.select(
            F.col("contact_id").alias("_c"), F.col("ptr").alias("_p"),
            F.col("dist").alias("_d"), F.col("done").alias("_done"),
        )
        state = _cut(
            state.join(ahead, F.col("ptr") == F.col("_c"), "left").select(
                "contact_id",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_p")).alias("ptr"),
                F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_d")).alias("dist"),
                (F.col("done") | F.col("_done")).alias("done"),
            )
        )
    names = nodes.select(F.col("contact_id").alias("_t"), F.col("full_name").alias("top_name"))
    out = state.select(
        "contact_id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_contact_id"),
    )
    return out.join(names, F.col("top_contact_id") == F.col("_t"), "left").select(
        "contact_id", "depth", "top_contact_id", "top_name"
    )


def unit_clusters(unit_parcels: DataFrame) -> DataFrame:
    """Per unit: its cluster (smallest unit id of its component), cluster size, shared parcels."""
    edges = _cut(unit_parcels.where(F.col("unit_uid").isNotNull()).select("unit_uid", "parcel_link").distinct())
    linked = edges.where(F.col("parcel_link").isNotNull())
    units = edges.select("unit_uid").distinct()
    labels = _cut(units.select("unit_uid", F.col("unit_uid").alias("label")))
    changed = True
    while changed:
        # Smallest label among each parcel's units, sent back to every unit of the parcel.
        per_parcel = linked.join(labels, "unit_uid").groupBy("parcel_link").agg(F.min("label").alias("_pl"))
        offer = linked.join(per_parcel, "parcel_link").groupBy("unit_uid").agg(F.min("_pl").alias("_offer"))
        hooked = labels.join(offer, "unit_uid", "left").select(
            "unit_uid", F.least("label", F.coalesce("_offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        # Roots adopt the best offer made to any of their members.
        root_offer = hooked.groupBy(F.col("_old").alias("_root")).agg(F.min("label").alias("_root_label"))
        hooked = hooked.join(root_offer, F.col("unit_uid") == F.col("_root"), "left").select(
            "unit_uid", F.least("label", F.coalesce("_root_label", "label")).alias("label"), "_old"
        )
        # Pointer jumping: take the label of the unit the label names.
        jump = hooked.select(F.col("unit_uid").alias("_j"), F.col("label").alias("_jl"))
        nxt = hooked.join(jump, F.col("label") == F.col("_j"), "left").select(
            "unit_uid", F.least("label", F.coalesce("_jl", "label")).alias("label"), "_old"
        )
        nxt = _cut(nxt)
        changed = not nxt.where(F.col("label") != F.col("_old")).isEmpty()
        labels = nxt.drop("_old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    shared = (
        linked.groupBy("parcel_link")
        .agg(F.countDistinct("unit_uid").alias("_units"), F.min("unit_uid").alias("_any"))
        .where(F.col("_units") >= 2)
        .join(labels.select(F.col("unit_uid").alias("_any"), "label"), "_any")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("shared_parcels"))
    )
    return (
        labels.join(sizes, "label")
        .join(shared, "label", "left")
        .select(
            "unit_uid",
            F.col("label").alias("cluster_id"),
            "cluster_size",
            F.coalesce("shared_parcels", F.lit(0)).cast("bigint").alias("shared_parcels"),
        )
    )


# The same results in plain SQL (DuckDB, over the raw tables): the same answers by recursive search.

REPORTING_CHAIN_SQL = """
WITH RECURSIVE known AS (SELECT contact_id, manager_contact_id, full_name FROM staff WHERE contact_id IS NOT NULL),
walk(start, cur, steps, path) AS (
    SELECT contact_id, contact_id, 0, [contact_id] FROM known
    UNION ALL
    SELECT w.start, k.manager_contact_id, w.steps + 1, list_append(w.path, k.manager_contact_id)
    FROM walk w JOIN known k ON k.contact_id = w.cur
    WHERE k.manager_contact_id IN (SELECT contact_id FROM known) AND NOT list_contains(w.path, k.manager_contact_id)
),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start),
judged AS (
    SELECT l.*, (k.manager_contact_id IS NULL OR k.manager_contact_id NOT IN (SELECT contact_id FROM known)) AS ends
    FROM last l JOIN known k ON k.contact_id = l.cur
)
SELECT j.start AS contact_id, (CASE WHEN j.ends THEN j.steps END)::INTEGER AS depth,
       CASE WHEN j.ends THEN j.cur END AS top_contact_id, CASE WHEN j.ends THEN k.full_name END AS top_name
FROM judged j LEFT JOIN known k ON k.contact_id = j.cur
"""

UNIT_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unit_uid, parcel_link FROM unit_parcels WHERE unit_uid IS NOT NULL AND parcel_link IS NOT NULL
),
e AS (SELECT DISTINCT a.unit_uid AS u, b.unit_uid AS v FROM links a JOIN links b USING (parcel_link)),
units AS (SELECT DISTINCT unit_uid FROM unit_parcels WHERE unit_uid IS NOT NULL),
reach(u, v) AS (SELECT unit_uid, unit_uid FROM units UNION SELECT r.u, e.v FROM reach r JOIN e ON e.u = r.v),
cl AS (SELECT u AS unit_uid, min(v) AS cluster_id FROM reach GROUP BY u),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM cl GROUP BY 1),
shared AS (
    SELECT cl.cluster_id, count(*) AS shared_parcels FROM (
        SELECT parcel_link, min(unit_uid) AS any_unit FROM links GROUP BY 1 HAVING count(DISTINCT unit_uid) >= 2
    ) s JOIN cl ON cl.unit_uid = s.any_unit GROUP BY 1
)
SELECT cl.unit_uid, cl.cluster_id, sizes.cluster_size, coalesce(shared.shared_parcels, 0) AS shared_parcels
FROM cl JOIN sizes USING (cluster_id) LEFT JOIN shared USING (cluster_id)
"""
