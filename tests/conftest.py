"""Shared fixtures: one local Spark session, the test tables and a DuckDB view set."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from terratitle.sources.schemas import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="terratitle-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("terratitle-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_cell(x) for x in v.tolist())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_cell(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, columns in the same order."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    got = normalise(spark_df.collect())
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )


def frame(spark: SparkSession, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from partial rows; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **frames):
    """A LandTables of the given partial-row lists; every other table is empty."""
    from terratitle.sources import LandTables

    return LandTables.from_frames(
        spark, {name: frame(spark, name, frames.get(name, [])) for name in SCHEMAS}
    )
