"""Loading the raw land tables from a folder of Parquet files.

``LandTables(spark, root)`` gives each table as a lazily planned DataFrame,
projected to its declared columns so Catalyst prunes everything a job does not
touch down to the Parquet scan.  A table is read from ``{root}/{name}.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terratitle.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _drop_nullability(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise SchemaMismatch unless ``found`` has exactly the declared names and types."""
    declared = declared or SCHEMAS[name]
    got, want = _drop_nullability(found), _drop_nullability(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"{name}: schema differs from its declaration; missing {missing}, unexpected {extra}"
        )


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Raise SchemaMismatch unless every file of a table has exactly the declared columns.

    Spark reads all footers in parallel and merges them, which shows added columns
    and other types.  A column that a file lacks reads as NULL there, so only files
    in which some column is NULL throughout are then looked at one by one.
    """
    declared = SCHEMAS[name]
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: the types of a column differ between files") from error
    check_schema(name, merged, declared)
    filled = [F.count(column) for column in declared.names]
    files = spark.read.schema(declared).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
    for row in files.agg(F.array_min(F.array(*filled)).alias("least")).where("least = 0").toLocalIterator():
        check_schema(name, spark.read.parquet(unquote(row["file"])).schema, declared)


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one raw table with its declared schema (no footer inference over the files).

    ``strict`` first compares the schema of every file with the declaration and
    fails on any difference instead of coercing.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_files(spark, path, name)
    return spark.read.schema(declared).parquet(path)


class LandTables:
    """The raw land tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown land table {name!r}")
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, prefix: str = "") -> None:
        """Publish every table as a temporary view ``{prefix}{name}`` for SQL users."""
        for name in TABLE_NAMES:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "LandTables":
        """The managed tables of ``database`` (as written by ingest), keeping their bucketing."""
        out = cls(spark, f"<catalog {database}>")
        for name in TABLE_NAMES:
            out._frames[name] = spark.table(f"`{database}`.`{name}`").select(*SCHEMAS[name].names)
        return out

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "LandTables":
        """Wrap DataFrames built elsewhere (tests, upstream jobs) as a table set."""
        out = cls(spark, "<in-memory>")
        for name, df in frames.items():
            out._frames[name] = df.select(*[f.name for f in SCHEMAS[name].fields])
        return out
