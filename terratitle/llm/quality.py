"""Document quality from text statistics, scored by gradient-boosted trees.

The statistics describe a text's characters, words and lines, whatever its
language: repeated words and lines, symbols, capitals, digits, layout.  The trees
are fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from terratitle.llm.boosted_trees import BoostedTrees, fit
from terratitle.llm.tables import read, uniform

TRAINING_ROWS = 20_000
THRESHOLD = 0.3

# Byte classes whose shares are features; bytes from 128 on belong to letters of other scripts.
_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>{}[]=_~^`",
    b"#$%&*+@",
    bytes(range(128, 256)),
]
_IN_CLASS = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES], axis=1).astype(float)


def text_statistics(text: str | None) -> np.ndarray:
    """The features of one text; NULL and empty texts give zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(len(_CLASSES) + 9)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    classes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _IN_CLASS / len(raw)
    pairs = len(words) - 1
    return np.concatenate(
        [
            classes,
            [
                np.log(len(words)),
                len(raw) / len(words),
                len(set(words)) / len(words),
                len(set(words)) / np.sqrt(len(words)),
                sum(map(bytes.__eq__, words, words[1:])) / max(pairs, 1),
                len(set(zip(words, words[1:]))) / max(pairs, 1),
                len(set(lines)) / len(lines),
                len(words) / len(lines),
                max(map(len, words)),
            ],
        ]
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(x) for x in texts])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents whose labels are kept for testing; a NULL id is never one."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted to ``labels`` (doc_id and a column of 0 and 1) of documents that aren't held out.

    About ``rows`` labelled ids are taken by a hash of their id.  Of repeated ids
    one row counts; ids with contradicting labels, NULL labels and labels without
    a document are left out.  Without labels the model answers one half.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
    )
    share = rows / max(known.count(), 1)
    sample = known.where(uniform(F.xxhash64("doc_id")) < share).select("doc_id", "label")
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # about ``rows`` ids
        .select("doc_id", F.struct(_statistics("text").alias("x"), "label").alias("case"))
        .groupBy("doc_id")
        .agg(F.min("case").alias("case"))
        .select("doc_id", "case.x", "case.label")
        .toPandas()
        .sort_values("doc_id")
    )
    features = np.stack(found["x"]) if len(found) else np.zeros((0, len(text_statistics(""))))
    return fit(features, found["label"].to_numpy(float))


def quality_score(model: BoostedTrees):
    """A column function from text to the probability that it is good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(np.stack([text_statistics(x) for x in texts])) if len(texts) else [], dtype=float)

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from the labels of four fifths of the labelled documents."""
    docs = read(spark, tables_dir, "documents")
    score = quality_score(train(docs, read(spark, tables_dir, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with the columns of ``docs``."""
    return docs.where(quality_score(train(docs, labels))("text") >= threshold)
