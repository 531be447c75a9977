"""References between the raw tables: how many lead nowhere.

Reports join the tables on these references and lose, or leave blank, what has no partner.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child column -> parent column, both as table.column.
REFERENCES: dict[str, str] = {
    "crossings.well_uid": "wells.well_uid",
    "well_units.well_uid": "wells.well_uid",
    "milestones.well_uid": "wells.well_uid",
    "clearances.well_uid": "wells.well_uid",
    "unit_parcels.unit_uid": "well_units.unit_uid",
    "crossings.parcel_link": "parcels.parcel_link",
    "unit_parcels.parcel_link": "parcels.parcel_link",
    "title_orders.parcel_link": "parcels.parcel_link",
    "agreements.parcel_link": "parcels.parcel_link",
    "tract_parcels.parcel_id": "parcels.parcel_id",
    "rights.tract_id": "tract_parcels.tract_id",
    "rights.created_by": "staff.user_id",
    "staff.manager_contact_id": "staff.contact_id",
}


def _key(column: str) -> F.Column:
    """A reference as text; parcel links compare ignoring case and trailing spaces."""
    return F.lower(F.rtrim(column)) if column == "parcel_link" else F.col(column).cast("string")


def _keys(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """(column, key) of every row of a table, read once for all its columns."""
    return table.select(F.inline(F.array(*[F.struct(F.lit(f"{name}.{c}").alias("column"), _key(c).alias("key")) for c in columns])))


def dangling_references(tables: Mapping[str, DataFrame], references: Mapping[str, str] = REFERENCES) -> DataFrame:
    """Per reference: the child's rows, those without a value, and rows and values that the parent lacks.

    Both sides are reduced before they meet: the children to counted keys, the parents to
    distinct ones.  So a well or an account with a large share of all rows is one row in the join.
    """

    def keys(columns: set[str]) -> DataFrame:
        names = sorted({c.split(".")[0] for c in columns})
        return reduce(DataFrame.unionByName, [_keys(tables[n], n, sorted(c.split(".")[1] for c in columns if c.startswith(f"{n}."))) for n in names])

    parent_of = F.create_map(*[F.lit(x) for pair in references.items() for x in pair])
    children = keys(set(references)).groupBy(F.col("column").alias("child"), "key").agg(F.count(F.lit(1)).alias("rows"))
    parents = keys(set(references.values())).distinct().select(F.col("column").alias("parent"), "key", F.lit(True).alias("known"))
    matched = children.withColumn("parent", parent_of[F.col("child")]).join(parents, ["parent", "key"], "left")
    dangling = F.col("key").isNotNull() & F.col("known").isNull()
    counts = matched.groupBy("child").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(dangling, F.col("rows"))).alias("dangling_rows"),
        F.count_if(dangling).alias("dangling_keys"),
    )
    every = counts.sparkSession.createDataFrame(list(references.items()), "child string, parent string")
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_rows", "dangling_rows", "dangling_keys")]
    return every.join(counts, "child", "left").select("child", "parent", *figures)


def _reference_sql(child: str, parent: str) -> str:
    table, column = child.split(".")
    other, key = parent.split(".")
    text = (lambda c: f"lower(rtrim({c}))") if column == "parcel_link" else (lambda c: c)
    lacks = f"{column} IS NOT NULL AND {text(column)} NOT IN (SELECT {text(key)} FROM {other} WHERE {key} IS NOT NULL)"
    return f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS rows, count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({lacks}) AS dangling_rows, count(DISTINCT {text(column)}) FILTER ({lacks}) AS dangling_keys FROM {table}"""


DANGLING_REFERENCES_SQL = " UNION ALL ".join(_reference_sql(*pair) for pair in REFERENCES.items())
