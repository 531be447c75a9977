"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block.  A histogram of each
query's scores tells which bin holds its kth largest score; that bin is divided
again until it is a single value or little is left above its lower edge.  Then only
scores from that edge on are kept and ranked, so no task ever sorts all scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terratitle.llm.tables import read, stored
from terratitle.llm.vector_search import ranked, usable

SCALE = 1024
BINS = 256
BLOCK = 4096


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x turned into floor(scale * x)."""
    return vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """(block, ids, values): ``size`` rows or so in each block, as bytes."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = np.stack(rows["vector"]).astype("<f8").tobytes()
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "values": [values]})

    count = max(1, math.ceil(rows.count() / size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    names = ["block", "ids", "values"]
    made = dealt.groupBy("block").applyInPandas(join, "block int, ids binary, values binary")
    return stored(made.toDF(*(f"{prefix}_{n}" for n in names)), "top-scores")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query with all ``vectors`` but its own.

    Both have (vec_id, vector) with whole numbers as doubles.  Scores are exact: products
    that may pass 2^53 are summed as integers, and those that may pass 2^62 are refused.  Returns query_id, rank (from 1), vec_id and score (long);
    ties go to the smaller vec_id.  With fewer vectors there are fewer rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, query_longest = vectors.agg(F.max(length)).first()[0], queries.agg(F.max(length)).first()[0]
    if longest is None or query_longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bound = math.ceil(longest * query_longest * (1 + 1e-9)) + 1  # no product is larger
    if bound >= 1 << 62:
        raise ValueError("the inner products of these vectors may not fit a long")
    number = np.float64 if bound < 1 << 53 else np.int64
    rows, asked = _blocks(vectors, BLOCK, "v"), _blocks(queries, BLOCK // 4, "q")
    # A set of queries against all vectors: each pair of blocks is scored in one step.
    every = F.sequence(F.lit(0), F.lit(asked.agg(F.max("q_block")).first()[0]))
    pairs = rows.withColumn("q_block", F.explode(every))

    def scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, own = np.frombuffer(row.v_ids, "<i8"), np.frombuffer(row.q_ids, "<i8")
        values, wanted = (np.frombuffer(x).astype(number).reshape(n, -1) for x, n in ((row.v_values, len(ids)), (row.q_values, len(own))))
        found = wanted @ values.T
        found[own[:, None] == ids] = -2 * bound  # below every score and every range
        return own, ids, found

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, _, found = scores(row)
                low, width = (np.frombuffer(x, "<i8").astype(number)[:, None] for x in (row.low, row.width))
                # Bin -1 is below the range and left out; what lies above it counts in the last bin.
                place = ((found - low) // width).clip(-1, BINS)
                query, _ = np.nonzero(place >= 0)
                cells = np.bincount(query * (BINS + 1) + place[place >= 0].astype(np.int64), minlength=len(own) * (BINS + 1))
                at = np.flatnonzero(cells)
                yield pd.DataFrame({"query_id": own[at // (BINS + 1)], "bin": at % (BINS + 1), "scores": cells[at]})

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, ids, found = scores(row)
                query, place = np.nonzero(found >= np.frombuffer(row.low, "<i8").astype(number)[:, None])
                score = found[query, place]
                order = np.lexsort((ids[place], -score, query))
                query, place, score = query[order], place[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k  # of many ties in a block, k are enough
                yield pd.DataFrame({"query_id": own[query[first]], "vec_id": ids[place[first]], "score": score[first].astype(np.int64)})

    def edges(ranges: DataFrame) -> DataFrame:
        """The query blocks with each query's range, in the order of the block's ids."""

        def join(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("query_id")
            out = {"q_block": rows["q_block"].iloc[:1]}
            return pd.DataFrame(out | {c: [rows[c].to_numpy("<i8").tobytes()] for c in ("low", "width")})

        return asked.join(ranges.groupBy("q_block").applyInPandas(join, "q_block int, low binary, width binary"), "q_block")

    width = -(-2 * bound // BINS)
    count = asked.agg(F.max("q_block")).first()[0] + 1
    ranges = queries.select(
        F.col("vec_id").alias("query_id"),
        F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("q_block"),
        F.lit(-bound).cast("long").alias("low"),
        F.lit(width).cast("long").alias("width"),
    )
    from_top = Window.partitionBy("query_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        bins = pairs.join(edges(ranges), "q_block").mapInPandas(histogram, "query_id long, bin long, scores long")
        above = bins.groupBy("query_id", "bin").agg(F.sum("scores").alias("scores")).withColumn("above", F.sum("scores").over(from_top))
        kth = above.where(F.col("above") >= k).groupBy("query_id").agg(F.max("bin").alias("bin"), F.min("above").alias("above"))
        # A query with fewer than k candidates keeps its range, and so all of them.
        ranges = stored(
            ranges.select("query_id", "q_block", "low", "width").join(kth, "query_id", "left").select(
                "query_id",
                "q_block",
                (F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("width")).alias("low"),
                F.lit(-(-width // BINS)).cast("long").alias("width"),
                F.coalesce("above", F.lit(0)).alias("above"),
            ),
            "top-scores",
        )
        if width == 1 or ranges.where(F.col("above") > 4 * k).isEmpty():
            break
        width = -(-width // BINS)
    found = pairs.join(edges(ranges), "q_block").mapInPandas(select, "query_id long, vec_id long, score long")
    return ranked(found, k)


def embedding_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 10 best matches of every hundredth embedding, on components scaled to whole numbers."""
    vectors = whole_numbers(usable(read(spark, tables_dir, "embeddings"), zero=True))
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"), 10)
