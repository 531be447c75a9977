"""How the sources of a corpus differ in the words they use.

Every source of a language gives each common term a smoothed share of its words.
Two sources are compared by merging their sorted arrays of term ids and shares: a
search of the shorter array in the longer one prices the terms that both have, what
is left on either side is priced against the other side's share of an unseen term,
and terms that neither has are priced all at once.

The terms of a language are dealt into ranges and its sources into tiles, and a task
merges the pairs of two tiles within one range.  So neither a large vocabulary nor a
source with a third of all documents comes together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terratitle.llm.tables import read, stored
from terratitle.llm.words import separators, slices, split_words

UNIT = 1_000_000_000  # shares count in parts of this
RANGE_TERMS = 1 << 15  # terms of one language in a range, about
TILE_SOURCES = 64
_LETTERS = bytes(b for b in range(128) if chr(b).isalpha())
_KINDS = separators(bytes(set(range(128)) - set(_LETTERS)))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: how often the term occurs and in how many documents.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for first, rows in slices(batch.column(2)):
                words = split_words(batch.column(2).slice(first, rows), _KINDS)
                known = max(1, len(words.known))
                # Each term once per document first, then once per group.
                in_row, times = np.unique(words.row * known + words.word, return_counts=True)
                keys = group[first + in_row // known] * known + in_row % known
                order = np.argsort(keys, kind="stable")
                keys, times = keys[order], times[order]
                at = np.flatnonzero(np.diff(keys, prepend=-1))
                if not len(at):
                    continue
                where, term = np.divmod(keys[at], known)
                columns = [
                    lang.dictionary.take(pa.array(where // len(source.dictionary))),
                    source.dictionary.take(pa.array(where % len(source.dictionary))),
                    words.known.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.add.reduceat(times, at)),
                    pa.array(np.diff(at, append=len(keys))),
                ]
                yield pa.record_batch(columns, ["lang", "source", "term", "times", "documents"])

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = texts.mapInArrow(count, "lang string, source string, term string, times long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def _share(times: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (times + 2) / (total + 2 * terms)), exact for any counts."""
    whole = F.lit(UNIT).cast("decimal(10,0)") * (times + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, (total + 2 * terms).cast("decimal(20,0)"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)): how far two shares of a term lie apart."""
    return (p - q) ** 2 // (p + q)


def merged_distance(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """The summed distance of two sources over ``terms`` terms.

    Each has its sorted term ids, their shares and its share of an unseen term.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids, shares, unseen), (other_ids, other_shares, other_unseen) = a, b
    at = np.searchsorted(other_ids, ids)
    common = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    common[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), bool)
    alone[at[common]] = False
    absent = terms - len(ids) - int(alone.sum())
    both = distance(shares[common], other_shares[at[common]]).sum()
    one_sided = distance(shares[~common], other_unseen).sum() + distance(other_shares[alone], unseen).sum()
    return int(both + one_sided) + absent * ((unseen - other_unseen) ** 2 // (unseen + other_unseen))


def _merge_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of sources of one cell: within a tile, or between two tiles."""
    rows = rows.sort_values(["tile", "source"])
    arrays = []
    for row in rows.itertuples():
        order = np.argsort(row.ids)
        arrays.append((row.ids[order], row.shares[order], int(row.unseen)))
    tiles, names, found = rows["tile"].tolist(), rows["source"].tolist(), []
    two_tiles = rows["low"].iloc[0] != rows["high"].iloc[0]
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            if not two_tiles or tiles[i] != tiles[j]:
                found.append((rows["lang"].iloc[0], names[i], names[j], merged_distance(arrays[i], arrays[j], int(rows["terms"].iloc[0]))))
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source.

    ``docs`` has text, lang and source; other columns are left out, NULLs count as
    empty, repeated rows count each time, and very long texts count whole.  A term
    counts if at least ``min_documents`` documents of the language have it.  Returns
    lang, source, part, item, value and rank:

    * part ``pair``: every other source of the language, the most distant first;
      0 for all if no term of the language counts;
    * part ``term``: the ``top`` terms that the source uses more than its language.

    An empty table gives no rows.
    """
    groups = stored(docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct(), "divergence")
    counts = stored(term_counts(docs), "divergence")
    per_term = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("lang_times"))
    common = per_term.where(F.col("documents") >= min_documents).select("lang", "term", "lang_times", F.monotonically_increasing_id().alias("id"))
    common = stored(common, "divergence")
    per_lang = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(per_lang, "lang", "left").select(
        "lang",
        F.coalesce("terms", F.lit(0)).alias("terms"),
        F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
        F.greatest(F.lit(1), F.ceil(F.coalesce("terms", F.lit(0)) / RANGE_TERMS)).cast("int").alias("ranges"),
        F.ceil(F.col("sources") / TILE_SOURCES).cast("int").alias("tiles"),
    )

    entries = counts.select("lang", "source", "term", "times").join(common, ["lang", "term"])
    totals = entries.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sized = stored(
        groups.join(totals, ["lang", "source"], "left").join(langs, "lang").withColumn("total", F.coalesce("total", F.lit(0))), "divergence"
    )
    share = _share(F.col("times"), F.col("total"), F.col("terms"))
    lang_share = _share(F.col("lang_times"), F.col("lang_total"), F.col("terms"))
    shares = entries.join(sized, ["lang", "source"]).select(
        "lang", "source", "term", "id", F.pmod(F.xxhash64("id"), "ranges").cast("int").alias("range"), share.alias("share"), lang_share.alias("lang_share")
    )

    marking = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"),
    )
    return _pairs(shares, sized, common).unionByName(marking).transform(_ranked, top)


def _pairs(shares: DataFrame, sized: DataFrame, common: DataFrame) -> DataFrame:
    """The distance of every pair of sources of a language, given for both."""
    terms = common.join(sized.select("lang", "ranges").distinct(), "lang")
    terms = terms.groupBy("lang", F.pmod(F.xxhash64("id"), "ranges").cast("int").alias("range")).agg(F.count("*").alias("terms"))
    arrays = shares.groupBy("lang", "source", "range").agg(F.collect_list(F.struct("id", "share")).alias("entries"))
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    every = sized.select("lang", "source", unseen.alias("unseen"), "tiles", F.explode(F.sequence(F.lit(0), F.col("ranges") - 1)).alias("range"))
    every = every.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    none = F.array().cast("array<long>")
    cells = (
        every.join(arrays, ["lang", "source", "range"], "left")
        .join(terms, ["lang", "range"], "left")
        .select(
            "lang", "source", "range", "unseen", "tile",
            F.coalesce("entries.id", none).alias("ids"),
            F.coalesce("entries.share", none).alias("shares"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
            other.alias("other"),
        )
        .select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    merged = cells.groupBy("lang", "range", "low", "high").applyInPandas(_merge_tiles, "lang string, source string, item string, value long")
    summed = merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return summed.select("lang", F.inline(both), "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _ranked(rows: DataFrame, top: int) -> DataFrame:
    """Rows with their rank within group and part; of the terms only the first ``top``."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part: rows.where(F.col("part") == part).withColumn("rank", F.row_number().over(order))
    return ranked("pair").unionByName(ranked("term").where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words, language by language."""
    return source_divergence(read(spark, tables_dir, "documents"))
