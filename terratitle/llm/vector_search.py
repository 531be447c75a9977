"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are extended by one component so that all have the same length: the
largest inner product is then the smallest distance.  A random rotation spreads
that distance evenly over the components.  Vectors are dealt to the lists of the
nearest of some centres, and a query is compared with the vectors of a few lists.
There the rotated vectors are scanned in column blocks: after each block a
hypothesis test on the partial distance abandons the candidates that are very
unlikely to be among the nearest.  Survivors are scored on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terratitle.llm.tables import read, stored

SAMPLE = 20_000  # vectors that the centres are fitted on
MOST_LISTS = 1024
BLOCK = 4096  # vectors or queries that meet in one task at a time
COLUMNS = 24
DOUBT = 1.2  # higher: fewer candidates are abandoned wrongly


def usable(vectors: DataFrame, zero: bool = False) -> DataFrame:
    """(vec_id, vector) as doubles, from (vec_id, embedding).

    Left out are vectors that are NULL or hold NULL or non-finite components,
    zero vectors unless ``zero``, and those of another length than most have.
    """
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.coalesce(F.forall("vector", sound), F.lit(False))
    )
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means on the sample; a centre that loses all its vectors stays where it was."""
    centres = sample[np.random.default_rng(1).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(queries: np.ndarray, turned_queries: np.ndarray, rows: np.ndarray, turned: np.ndarray, own: np.ndarray, k: int):
    """The k best rows found for each query: arrays (query, row, score), sorted by query and score.

    The ``turned`` vectors are extended and rotated.  ``own`` is the row that is the
    query itself, or -1.  Ties go to the row that comes first.
    """
    width, both = turned.shape[1], (turned[:1] ** 2).sum() + (turned_queries**2).sum(axis=1)
    query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    reach = np.full(len(queries), np.inf)  # squared distance of each query's kth best so far
    start = rows[:512]
    if len(start) > k:  # the first rows set a limit: k of them, besides the query itself, are at least this near
        enough = np.partition(queries @ start.T, len(start) - k - 1, axis=1)[:, len(start) - k - 1]
        reach = both - 2 * enough

    def within(distance: np.ndarray, limit: np.ndarray, seen: int) -> np.ndarray:
        # The partial distance, scaled to all components, is seldom off by more than this factor.
        slack = 1.0 if seen >= width else (1 + DOUBT / math.sqrt(seen)) ** 2
        return distance * (width / min(seen, width)) <= limit * slack + 1e-9 * both.max()

    first = 0
    while first < len(rows):
        some = turned[first : first + BLOCK]
        left, right = turned_queries[:, :COLUMNS], some[:, :COLUMNS]
        partial = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        q, r = np.nonzero(within(partial, reach[:, None], COLUMNS))
        distance = partial[q, r]
        for at in range(COLUMNS, width, COLUMNS):
            distance = distance + ((turned_queries[q, at : at + COLUMNS] - some[r, at : at + COLUMNS]) ** 2).sum(axis=1)
            stay = within(distance, reach[q], at + COLUMNS)
            q, r, distance = q[stay], r[stay], distance[stay]
        r = r + first
        other = own[q] != r
        q, r = q[other], r[other]
        query, row = np.concatenate([query, q]), np.concatenate([row, r])
        score = np.concatenate([score, (queries[q] * rows[r]).sum(axis=1)])
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        reach[query[last]] = both[query[last]] - 2 * score[last]
        query, row, score = (x[place < k] for x in (query, row, score))
        first += len(some)
    return query, row, score


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: float = 0.75) -> DataFrame:
    """Each query's ``k`` largest inner products found among ``vectors``, without the query's own row.

    Both have (vec_id, vector), as ``usable`` returns them; ids are taken to be
    distinct, and rows with the query's id never count as its neighbours.  A query
    is compared with the share ``probes`` of the lists.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id.  Fewer candidates
    give fewer rows.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count("*"), F.max(squares)).first()
    result = "query_id long, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = vectors.orderBy(F.xxhash64("vec_id", "vector")).select("vector").limit(SAMPLE)
    sample = np.stack(drawn.toPandas()["vector"])
    lists = min(MOST_LISTS, math.ceil(math.sqrt(count) / 8))
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(sample.shape[1] + 1,) * 2))[0]

    def extended(x: np.ndarray, query: bool = False) -> np.ndarray:
        last = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
        return np.column_stack([x, last]) @ rotation

    centres = _centres(extended(sample), lists)
    probed = max(1, math.ceil(probes * len(centres)))

    def deal(as_queries: bool):
        def to_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    near = extended(np.stack(batch["vector"]), as_queries) @ centres.T - (centres**2).sum(axis=1) / 2
                    yield batch.assign(list=list(np.argsort(-near, axis=1)[:, : probed if as_queries else 1].astype(np.int32)))

        return to_lists

    schema = "vec_id long, vector array<double>, list array<int>"
    listed = stored(vectors.mapInPandas(deal(False), schema).withColumn("list", F.element_at("list", 1)), "vectors")
    asked = stored(queries.mapInPandas(deal(True), schema).withColumn("list", F.explode("list")), "vectors")
    # Long lists, and lists that many queries probe, are split into blocks; every pair of blocks is a task of its own.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(listed, "vector_blocks").join(blocks(asked, "query_blocks"), "list"))  # a row for each list

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (
            rows.join(sizes, "list")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select("list", "vector_block", "query_block", "vec_id", "vector")
            .groupBy("list", "vector_block", "query_block")
        )

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        turned, out = extended(vectors), []
        for at in range(0, len(queries), 256):
            some = queries.iloc[at : at + 256]
            own_ids, own = some["vec_id"].to_numpy(), np.stack(some["vector"])
            place = np.searchsorted(ids, own_ids).clip(max=len(ids) - 1)
            itself = np.where(ids[place] == own_ids, place, -1)
            query, row, score = _nearest(own, extended(own, True), vectors, turned, itself, k)
            out.append(pd.DataFrame({"query_id": own_ids[query], "vec_id": ids[row], "score": score}))
        return pd.concat(out)

    found = placed(asked, "query_block", "vector_block").cogroup(placed(listed, "vector_block", "query_block")).applyInPandas(compare, result)
    return ranked(found, k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of (query_id, vec_id, score) for each query, ties to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = usable(read(spark, tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
