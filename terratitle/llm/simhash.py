"""Near-duplicate documents by SimHash, found through a Gray-order hierarchical index.

A document's fingerprint has 64 bits, one for each bit position that is set in
over half of its shingles' hashes.  Two fingerprints with at most three differing
bits agree in at least two of five bit blocks, so every pair of blocks deals the
distinct fingerprints into groups that hold all possible partners.

Within a group the fingerprints are sorted by Gray rank, which puts similar bit
patterns side by side, and a binary tree is built over that order: an upper node
keeps the bits on which everything below it agrees.  Searching the tree against
itself, whole subtrees are pruned as soon as the bits they agree on differ too
often, and whole subtrees are linked at once when they can't differ enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from terratitle.llm.components import smallest_reachable
from terratitle.llm.tables import free_names, read, stored, text_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
GROUP_LIMIT = 4096  # larger groups are searched in blocks, pair by pair
_PAIRS_AT_ONCE = 1 << 20
_HASHES_AT_ONCE = 1 << 16
_BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit, bits


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; zero without words.

    A-Z are lower-cased, and ASCII white space parts words.  Shingles count as
    often as they occur; a text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) >= shingle_words:
        shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf(LongType())
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return column


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in reflected Gray order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(starts: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The trees over sorted fingerprints whose groups begin at ``starts``, from the leaves up.

    Each level has, by node: the bits that all below agree on (as a mask), those
    bits, the first leaf and the number of leaves, and two children in the level
    below (-1: no second one).
    """
    count = len(prints)
    group = np.cumsum(np.isin(np.arange(count), starts)) - 1
    agreed, pattern, first, size = np.full(count, ~np.uint64(0)), prints, np.arange(count), np.ones(count, np.int64)
    levels = [(agreed, pattern, first, size, first, first)]
    while len(group) > len(starts):
        place = np.arange(len(group)) - np.searchsorted(group, group)
        left = np.flatnonzero(place % 2 == 0)
        right = np.minimum(left + 1, len(group) - 1)
        paired = (right > left) & (group[right] == group[left])
        right = np.where(paired, right, left)
        agreed = agreed[left] & agreed[right] & ~(pattern[left] ^ pattern[right])
        size = size[left] + np.where(paired, size[right], 0)
        pattern, first, group = pattern[left] & agreed, first[left], group[left]
        levels.append((agreed, pattern, first, size, left, np.where(paired, right, -1)))
    return levels


def _roots(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root``, each leaf's smallest linked leaf, after linking a[i] with b[i]."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def linked(starts: np.ndarray, prints: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint the first of its group that it is linked to, directly or through others.

    ``prints`` is sorted by group and Gray rank; ``starts`` has each group's first place.
    """
    levels, root = _levels(starts, prints), np.arange(len(prints))
    top = np.arange(len(starts))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > _PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        agreed, pattern, first, size, left, right = levels[level]
        both = agreed[a] & agreed[b]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & both)
        near = differ <= distance
        close = near & (differ + np.bitwise_count(~both) <= distance)  # whatever the other bits are
        root = _roots(first[a[close]], first[b[close]], root)
        if level == 0:
            continue
        alike = a[close & (a == b)]  # everything below such a node is linked
        leaves = size[alike]
        members = np.arange(leaves.sum()) + np.repeat(first[alike] - leaves.cumsum() + leaves, leaves)
        root = _roots(np.repeat(first[alike], leaves), members, root)
        a, b = a[near & ~close], b[near & ~close]
        inner = a == b
        pairs = [
            (left[a], left[b]),
            (left[a], right[b]),
            (right[a][~inner], left[b][~inner]),
            (right[a], right[b]),
        ]
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        there = (a >= 0) & (b >= 0)
        a, b = a[there], b[there]
        if level == 1:  # leaves already linked need no second look
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        if len(a):
            work.append((level - 1, a, b))
    return root


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has a column of distinct fingerprints.  A group of n linked
    fingerprints gives at most n - 1 links for each pair of blocks, never all pairs.
    """
    if distance > len(_BLOCKS) - 2:
        raise ValueError("more bits may differ than the blocks allow for")
    masks = [sum(((1 << n) - 1) << s for s, n in pair) for pair in combinations(_BLOCKS, len(_BLOCKS) - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(signed)])
    dealt = prints.select("fingerprint", F.explode(keys).alias("at")).select("at.table", "at.key", "fingerprint")
    groups = dealt.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    # A large group is cut into blocks, and each pair of blocks is searched by itself.
    blocks = F.ceil(F.col("members") / GROUP_LIMIT).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(block, other) * blocks + F.greatest(block, other))
    rows = dealt.join(groups, ["table", "key"]).select("table", "key", F.explode(F.array_distinct(pairs)).alias("cell"), "fingerprint")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            bits = rows["fingerprint"].to_numpy().view(np.uint64)
            group = rows.groupby(["table", "key", "cell"], sort=False).ngroup().to_numpy()
            order = np.lexsort((gray_rank(bits), group))
            bits, group = bits[order], group[order]
            root = linked(np.flatnonzero(np.diff(group, prepend=-1)), bits)
            found = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": bits[found].view(np.int64), "b": bits[root[found]].view(np.int64)})

        kept: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = (batch[["table", "key", "cell"]] == batch[["table", "key", "cell"]].iloc[-1]).all(axis=1)
            kept.append(batch[~last])
            if not last.all():  # the last group may go on in the next batch
                if len(whole := pd.concat(kept)):
                    yield links(whole)
                kept = []
            kept.append(batch[last])
        if kept:
            yield links(pd.concat(kept))

    spread = rows.repartition("table", "key", "cell").sortWithinPartitions("table", "key", "cell")
    return spread.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its fingerprint and component.

    Documents are in one component if a chain of links joins them; its id is its
    smallest doc_id (NULL ids don't count, so it is NULL if all are).  Texts
    without words share fingerprint zero.  ``group`` is a fingerprint that stands
    for the component, and key_1 and key_2 are hashes of the text.
    """
    rows = stored(
        docs.select(F.col("doc_id"), _fingerprints(shingle_words)("text").alias("fingerprint"), *text_key(F.col("text"))), "simhash"
    )
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = smallest_reachable(stored(near_links(prints, distance), "simhash"))
    named = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = named.select("fingerprint", "group").join(ids, "group")
    return rows.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "key_1", "key_2")


def document_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the id of their group of near copies."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with the columns of ``docs``."""
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "key_1", "key_2"))
    kept = near_duplicates(docs, shingle_words, distance).groupBy("group").agg(best.alias("best")).select("best.*")
    names = free_names(docs, *kept.columns)
    identity = [F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), *text_key(F.col("text"))]
    marked = docs.withColumns(dict(zip(names, identity, strict=True)))
    return marked.join(kept.toDF(*names), names, "left_semi").dropDuplicates(names).select(*docs.columns)
