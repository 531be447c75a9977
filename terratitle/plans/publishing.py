"""Publishing reports in the catalog, so that others can query them in SQL by name.

A view needs stored rows behind it, as reports are planned in Python: they lie in a
managed table of their own, which each publication replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from terratitle.sources.ingest import ensure_database

Report = Callable[[], DataFrame]


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def publish_view(spark: SparkSession, name: str, rows: DataFrame, database: str) -> None:
    """Make the view ``name`` stand for ``rows``, which are stored in ``database``."""
    stored = f"`{database}`.`{name}_rows`"
    rows.write.mode("overwrite").format("parquet").saveAsTable(stored)
    if spark.catalog.tableExists(name) and not _is_view(spark, name):
        spark.sql(f"DROP TABLE `{name}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {stored}")


def publish_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Make the table ``name`` hold ``rows``, in its present place or a new folder of the warehouse."""
    if _is_view(spark, name):
        spark.sql(f"DROP VIEW `{name}`")
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == rows.dtypes:
            rows.write.insertInto(name, overwrite=True)
            return
        spark.sql(f"DROP TABLE `{name}`")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    rows.write.format("parquet").option("path", f"{warehouse}/{name}-{uuid.uuid4().hex}").saveAsTable(name)


def publish(spark: SparkSession, views: Mapping[str, Report], tables: Mapping[str, Report], database: str) -> DataFrame:
    """Publish reports under their names in the current database; name, kind, rows and columns of each.

    A name that is taken, by an earlier publication or anything else, stands for the new
    report afterwards; that includes a temporary view, which would hide it.
    """
    ensure_database(spark, database)
    done = []
    for kind, reports in (("view", views), ("table", tables)):
        for name, report in reports.items():
            rows = report()
            spark.catalog.dropTempView(name)
            if kind == "view":
                publish_view(spark, name, rows, database)
            else:
                publish_table(spark, name, rows)
            published = spark.table(name)
            done.append((name, kind, published.count(), len(published.columns)))
    return spark.createDataFrame(done, "report string, kind string, rows bigint, columns int")
