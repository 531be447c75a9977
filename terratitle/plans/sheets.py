"""Reports as comma-separated text files that spreadsheets open.

Each line is put together by column expressions, so the format is the same whatever
a report holds: figures in fixed places, and quotation marks only where a text needs them.
The files belong to a table of the catalog, which each export replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terratitle.functions import fixed_text
from terratitle.session import run_dir
from terratitle.sources.ingest import ensure_database


def plain_text(value: Column, kind: T.DataType, places: int) -> Column:
    """A value as text: figures in ``places`` decimals, dates as yyyy-MM-dd, lists joined by commas."""
    if isinstance(kind, T.ArrayType):
        return F.array_join(F.transform(value, lambda item: plain_text(item, kind.elementType, places)), ",")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return fixed_text(F.when(~F.isnan(value), value), places)
    return fixed_text(value, places) if isinstance(kind, T.DecimalType) else value.cast("string")


def sheet_value(field: T.StructField, places: int) -> Column:
    """A column as it stands in the file: NULL is empty, and text with a comma, quotation mark or line break is quoted."""
    text = F.coalesce(plain_text(F.col(f"`{field.name}`"), field.dataType, places), F.lit(""))
    if not isinstance(field.dataType, (T.StringType, T.ArrayType)):
        return text
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def sheet_lines(report: DataFrame, name: str, key: Sequence[str], places: int) -> DataFrame:
    """Per row of ``report``: sheet, row_key (the ``key`` columns joined by hyphens) and line."""
    line = F.concat_ws(",", *[sheet_value(field, places) for field in report.schema.fields])
    return report.select(F.lit(name).alias("sheet"), F.concat_ws("-", *key).alias("row_key"), line.alias("line"))


def export_sheet(report: DataFrame, name: str, key: Sequence[str], places: int, database: str) -> DataFrame:
    """Write a report to the text files of the table ``database.name`` and return its ``sheet_lines``.

    Every file begins with the column names, also that of an empty report.  The lines are
    stored first, so that the report is worked out once.
    """
    spark = report.sparkSession
    lines = sheet_lines(report, name, key, places)
    path = f"{run_dir(spark, 'sheets')}/lines"
    lines.write.parquet(path)
    stored = spark.read.schema(lines.schema).parquet(path)
    names = F.lit(",".join(report.columns))
    # A task writes one file; the lower 33 bits of this id count its rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = stored.select(F.when(first, F.concat_ws("\n", names, "line")).otherwise(F.col("line")).alias("value"))
    if stored.isEmpty():
        text = spark.range(0, 1, 1, 1).select(names.alias("value"))
    ensure_database(spark, database)
    text.write.mode("overwrite").format("text").saveAsTable(f"`{database}`.`{name}`")
    return stored
