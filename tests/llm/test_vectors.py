"""Vector searches against brute force."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np

from terratitle.llm import top_scores, vector_search

# Spark's Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


def _table(spark, vectors):
    odd = [(10_000, None), (10_020, [0.0] * 16), (10_040, [float("nan")] * 16), (10_060, [None] * 16), (10_080, [1.0])]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _best(vectors, every, k):
    scores = vectors[::every] @ vectors.T
    for n, own in enumerate(range(0, len(vectors), every)):
        order = np.lexsort((np.arange(len(vectors)), -scores[n]))
        yield own, [(int(i), scores[n][i]) for i in order if i != own][:k]


def test_neighbours_recall_and_scores(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]  # a third are copies
    usable = vector_search.usable(_table(spark, vectors))
    assert usable.count() == 1500
    found = vector_search.nearest_neighbours(usable, usable.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for own, best in _best(vectors, 20, 20):
        rows = found[found["query_id"] == own].sort_values("rank")
        assert np.allclose(rows["score"], vectors[rows["vec_id"]] @ vectors[own]) and own not in set(rows["vec_id"])
        hits += len({i for i, _ in best} & set(rows["vec_id"])) / 20
    assert hits / 75 >= 0.9
    assert vector_search.nearest_neighbours(usable.limit(0), usable, 20).count() == 0


def test_top_scores_are_exact_with_many_ties(spark):
    vectors = np.floor(np.random.default_rng(2).normal(size=(900, 16)) * 1024) / 1024
    vectors[::3] = vectors[0]
    whole = top_scores.whole_numbers(vector_search.usable(_table(spark, vectors).where("vec_id < 10000"), zero=True))
    found = top_scores.top_scores(whole, whole.where("vec_id % 100 = 0"), 10).toPandas().sort_values(["query_id", "rank"])
    for own, best in _best(vectors * 1024, 100, 10):
        rows = found[found["query_id"] == own]
        assert list(zip(rows["vec_id"], rows["score"], strict=True)) == best
