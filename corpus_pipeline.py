"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all that the one before it
kept, and returns documents; the last one returns the pieces of the sequences.
``run`` writes every stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terratitle.llm.packing import pack_documents
from terratitle.llm.quality import keep_good
from terratitle.llm.secrets import redact_secrets
from terratitle.llm.simhash import keep_one_of_each
from terratitle.llm.tables import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read(spark, tables_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
