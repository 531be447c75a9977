"""Phrases whose words stand together far more often than by chance, mined set by set.

The occurrences of words are stored as relations sorted by piece of text and position.
A relation is merge-joined with itself at adjacent positions, which gives the
occurrences of phrases one word longer.  These are counted by phrase, and only the
occurrences of frequent phrases go on to the next length.

A relation is kept in blocks of a bounded number of positions.  A block holds a
number per position (none between pieces) and lists what its numbers stand for, so
that phrases are counted and looked up once per block: a word that makes up a third
of a corpus costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terratitle.llm.tables import read, shuffles_removed, stored
from terratitle.llm.words import separators, slices, split_words

BLOCK_POSITIONS = 1 << 20
BLOCKS_AT_ONCE = 8
NONE = -1  # at positions without a frequent phrase, and between pieces
_KINDS = separators(b" \t", b".,;:!?\n\x0b\x0c\r")
_SALTS = 64
_NUMBER_BITS = 21  # a number within a block needs no more


def _one_row(block: dict[str, pa.Array | int]) -> pa.RecordBatch:
    """A block as a row: arrays become lists."""
    lists = {k: v if isinstance(v, int) else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in block.items()}
    return pa.record_batch([pa.array([v], pa.int32()) if isinstance(v, int) else v for v in lists.values()], list(lists))


def word_blocks(docs: DataFrame, longest: int) -> DataFrame:
    """The word occurrences of ``docs``: own, at, and lang, phrase and times of each number in ``at``.

    A block's first ``own`` positions are its own; the few after them only complete phrases.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, texts = batch.column(0).dictionary_encode(), batch.column(1)
            for first, rows in slices(texts):
                words = split_words(texts.slice(first, rows), _KINDS)
                if not len(words.word):
                    continue
                known = len(words.known)
                keys = lang.indices.to_numpy()[first + words.row].astype(np.int64) * known + words.word
                place = np.arange(len(keys)) + np.cumsum(np.diff(words.piece, prepend=words.piece[0]) > 0)
                spread = np.full(place[-1] + 1, NONE, np.int64)
                spread[place] = keys
                for start in range(0, len(spread), BLOCK_POSITIONS):
                    at = spread[start : start + BLOCK_POSITIONS + longest - 1]
                    own = min(BLOCK_POSITIONS, len(at))
                    numbers, found, times = _numbered(at, own)
                    yield _one_row(
                        {
                            "own": own,
                            "at": pa.array(numbers),
                            "lang": lang.dictionary.take(pa.array(found // known)),
                            "phrase": words.known.take(pa.array(found % known)).cast(pa.string()),
                            "times": pa.array(times),
                        }
                    )

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "own int, at array<int>, lang array<string>, phrase array<string>, times array<long>"
    # A task's number and the block's place in it, in few enough bits to leave room for a number within the block.
    row = F.monotonically_increasing_id()
    return texts.mapInArrow(cut, schema).withColumn("block", F.shiftright(row, 33) * (1 << 16) + row.bitwiseAND(F.lit((1 << 33) - 1)))


def _numbered(keys: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys as numbers from 0 (NONE stays), the key of each number, and its times in the first ``own`` places."""
    found = np.unique(keys)
    found = found[found != NONE]
    numbers = np.searchsorted(found, keys).astype(np.int32)
    numbers[keys == NONE] = NONE
    mine = numbers[:own]
    return numbers, found, np.bincount(mine[mine != NONE], minlength=len(found)).astype(np.int64)


def longer_blocks(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrences of phrases one word longer: own, at, and first, last and times of each number in ``at``.

    ``frequent`` has the block, number and id of the phrases that go on.  A longer
    phrase is known by the ids of the phrases it begins and ends with, which overlap
    but for one word.
    """

    def merge(rows: pa.Table) -> pa.Table:
        own = rows["own"][0].as_py()
        at, number, ids = (rows[c][0].values.to_numpy() for c in ("at", "number", "id"))
        new = np.full(max(at.max(), number.max()) + 2, NONE, np.int64)
        new[number] = np.arange(len(number))
        at = new[at]  # the last entry stands for NONE
        here, after = at[:-1], at[1:]
        keys = np.where((here != NONE) & (after != NONE), here * len(ids) + after, NONE)
        numbers, found, times = _numbered(keys, own)
        first, last = ids[found // len(ids)], ids[found % len(ids)]
        longer = _one_row({"own": own, "at": pa.array(numbers), "first": pa.array(first), "last": pa.array(last), "times": pa.array(times)})
        return pa.Table.from_batches([longer]).append_column("block", rows["block"])

    known = frequent.groupBy("block").agg(F.collect_list(F.struct("number", "id")).alias("known"))
    rows = blocks.select("block", "own", "at").join(known, "block").select("block", "own", "at", "known.number", "known.id")
    schema = "own int, at array<int>, first array<long>, last array<long>, times array<long>, block long"
    return rows.groupBy("block").applyInArrow(merge, schema)


def _listed(blocks: DataFrame, *names: str) -> DataFrame:
    """What the numbers of each block stand for: a row per place, which is a block and a number in one."""
    place = F.shiftleft("block", _NUMBER_BITS) + F.col("pos")
    return blocks.select("block", F.posexplode(F.arrays_zip(*names, "times"))).select(place.alias("place"), "col.*")


def _written(rows: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    with shuffles_removed(rows.sparkSession):
        return stored(rows, "phrases", rows_at_once)


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> tuple[DataFrame, list[DataFrame]]:
    """The words of each lang (lang, n), and for each length the phrases that occur ``least`` times or more.

    Phrases have id, lang, phrase, a (how often it occurs), and the counts of its
    beginnings and endings, by their length.
    """
    blocks = _written(word_blocks(docs, longest), BLOCKS_AT_ONCE)
    names, levels = ["lang", "phrase"], []
    totals = _listed(blocks, "lang").groupBy("lang").agg(F.sum("times").alias("n"))
    for length in range(1, longest + 1):
        listed = _listed(blocks, *names)
        if length < longest:
            # Counts go back to the blocks in the same shuffle; a phrase has a row for each block at most.
            same = Window.partitionBy(*names)
            counted = listed.select("place", *names, F.sum("times").over(same).alias("a"), F.min("place").over(same).alias("id"))
            marked = _written(counted.where(F.col("a") >= least))
            found = marked.where(F.col("place") == F.col("id")).select("id", *names, "a")  # its first place is a phrase's id
        else:
            found = listed.groupBy(*names).agg(F.sum("times").alias("a")).where(F.col("a") >= least)
        if length == 1:
            phrases = found.select("*", F.array("a").alias("heads"), F.array("a").alias("tails"))
        else:
            begin = levels[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"), "heads")
            end = levels[-1].select(F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("word"), "tails")
            phrases = found.join(begin, "first").join(end, "last").select(
                *(["id"] if length < longest else []), "lang", F.concat_ws(" ", "begin", "word").alias("phrase"), "a",
                F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails"), *names,
            )
        levels.append(_written(phrases))
        if length < longest:
            number = F.col("place").bitwiseAND(F.lit((1 << _NUMBER_BITS) - 1)).cast("int")
            blocks = longer_blocks(blocks, marked.select(F.shiftright("place", _NUMBER_BITS).alias("block"), number.alias("number"), "id"))
            if length + 1 < longest:
                blocks = _written(blocks, BLOCKS_AT_ONCE)
        names = ["first", "last"]
    return totals, levels


def _exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def weakest_cut(length: int) -> Column:
    """(score, k, l, r) of the cut at which a phrase of ``length`` words holds together least."""
    whole = F.lit(1_000_000).cast("decimal(7,0)") * _exact(F.col("a")) * _exact(F.col("a"))
    cuts = []
    for k in range(1, length):
        left, right = F.element_at("heads", k), F.element_at("tails", length - k)
        score = F.call_function("div", whole, _exact(left) * _exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, percent: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each lang whose parts belong together most.

    ``docs`` has text and lang; other columns are left out.  NULL texts are empty, a
    NULL lang counts as ``und``, repeated rows count each time, and texts of any
    length count whole.  Punctuation and line ends part pieces, which no phrase spans.

    A phrase that occurs ``a`` times, cut into parts that occur l and r times, scores
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts.  Phrases that
    mostly (``percent``) occur inside one longer phrase are left out.  Ties go to the
    more frequent phrase, then to the smaller text.  An empty table gives no rows.

    Returns lang, rank, phrase, a, l, r, n (the words of the lang) and score.
    """
    totals, levels = frequent_phrases(docs, least, longest)
    scored = []
    for length in range(2, longest + 1):
        phrases = levels[length - 1]
        if length < longest:
            inside = levels[length].select(F.explode(F.array("first", "last")).alias("id"), F.col("a").alias("longer"))
            phrases = phrases.join(inside.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left")
            phrases = phrases.where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
        scored.append(phrases.select("lang", "phrase", "a", weakest_cut(length).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    rows = scored[0]
    for more in scored[1:]:
        rows = rows.unionByName(more)
    # The best of each part of a lang first, so that no task sorts a whole lang.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that hold together most, in each language of all documents."""
    return collocations(read(spark, tables_dir, "documents"))
