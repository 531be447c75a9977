"""Sharding by bytes: sampled splitters cut the documents into ranges, ranges into shards.

Documents are ordered by a hash of their text, so copies lie side by side.  A
size-weighted sample of the keys gives quantile boundaries, hence ranges of
about equal weight that are sorted apart from each other.  A range that still
comes out overfull is subdivided by a second hash of the text, or by row where a
single text fills it (one may make up a third of the table).  Exact sums per range then tell where each document lies in the
whole order, and equal stretches of that order are the shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terratitle.llm.tables import read, stored, uniform

SAMPLES_PER_RANGE = 32


def _splitters(keys: np.ndarray, copies: np.ndarray, ranges: int) -> np.ndarray:
    """Sorted lower bounds of all ranges but the first; a key that fills a range gets one to itself."""
    sample = np.sort(np.repeat(keys, copies))
    if not len(sample):
        return sample
    bounds, times = np.unique(sample[np.arange(1, ranges) * len(sample) // ranges], return_counts=True)
    alone = bounds[(times > 1) & (bounds < np.iinfo(np.int64).max)]
    return np.union1d(bounds, alone + 1)


def _range_of(splitters: np.ndarray, first: np.ndarray, parts: np.ndarray):
    """A column function: the range of a key, subdivided into ``parts``.

    Texts keep their copies together; only a range of a single text is subdivided by row.
    """
    single = np.zeros(len(splitters) + 1, bool)
    single[1:-1] = np.diff(splitters) == 1

    @F.pandas_udf("int")
    def cell(key: pd.Series, text_spread: pd.Series, spread: pd.Series) -> pd.Series:
        at = np.searchsorted(splitters, key.to_numpy(), side="right")
        place = np.where(single[at], spread.to_numpy(), text_spread.to_numpy())
        return pd.Series((first[at] + (place * parts[at]).astype(np.int64)).astype(np.int32))

    return cell


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> DataFrame:
    """Every row of ``docs`` with a shard from 0 to ``shards - 1``; shards have near-equal bytes.

    A row's size is its text's UTF-8 bytes plus one, so NULL and empty texts
    count one.  Copies of a text share a shard, unless together they outweigh
    the largest single document: then they are spread over neighbouring shards.
    Repeated rows and NULL ids are ordinary rows; an empty table gives no rows.

    Returns doc_id, size, text_crc32, shard and slot (the place in the shard, from 0).
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            uniform(F.xxhash64(id_column, F.monotonically_increasing_id())).alias("spread"),
        ),
        "sharding",
    )
    count, total, largest = rows.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # Weight by size plus the mean size: no range then has many times the usual bytes or rows.
    weight = F.col("size") + F.lit(total / count)
    ranges = max(16 * shards, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rate = ranges * samples_per_range / (2 * total)
    sample = (
        rows.select("key", F.floor(weight * rate + F.col("spread")).cast("long").alias("copies"))
        .where("copies > 0")
        .toPandas()
    )
    splitters = _splitters(sample["key"].to_numpy(np.int64), sample["copies"].to_numpy(np.int64), ranges)

    def loads(cell) -> tuple[pd.DataFrame, DataFrame]:
        placed = rows.withColumn("cell", cell("key", uniform(F.xxhash64("key")), "spread"))
        sums = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.sum(weight).alias("weight"))
        return sums.toPandas().sort_values("cell"), placed

    whole = np.arange(len(splitters) + 1)
    found, _ = loads(_range_of(splitters, whole, np.ones_like(whole)))
    parts = np.ones_like(whole)
    parts[found["cell"]] = np.ceil(found["weight"] / (2 * total / ranges) / 1.5).clip(lower=1)
    found, placed = loads(_range_of(splitters, np.cumsum(parts) - parts, parts))
    starts = spark.createDataFrame(
        pd.DataFrame(
            {
                "cell": found["cell"],
                "rows_before": found["rows"].cumsum() - found["rows"],
                "bytes_before": found["bytes"].cumsum() - found["bytes"],
            }
        ),
        "cell int, rows_before long, bytes_before long",
    )

    in_order = Window.partitionBy("cell").orderBy("key", "spread")
    same_text = Window.partitionBy("cell", "key")
    at = F.col("bytes_before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    sharded = stored(
        placed.join(F.broadcast(starts), "cell")  # a row for each range
        .withColumn("at", at)
        .withColumn("place", F.col("rows_before") + F.row_number().over(in_order) - 1)
        .withColumn("from", F.when(F.sum("size").over(same_text) <= largest, F.min("at").over(same_text)).otherwise(F.col("at")))
        .select("doc_id", "size", "text_crc32", F.floor(F.col("from") / F.lit(math.ceil(total / shards))).cast("int").alias("shard"), "place"),
        "sharding",
    )
    first = {r["shard"]: r["first"] for r in sharded.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    first_place = F.element_at(F.array(*[F.lit(first.get(s, 0)).cast("long") for s in range(shards)]), F.col("shard") + 1)
    return sharded.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first_place).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, for workers that read one shard each."""
    return shard_by_bytes(read(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
