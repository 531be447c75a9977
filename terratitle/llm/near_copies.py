"""Near-duplicate documents by the words they share: a set similarity join along chosen paths.

A document is its set of word shingles, and MinHash gives every set a sketch: the
least shingle under each of many hash functions.  A tree starts with all sets in one
node.  A node picks one or two of the functions and deals its sets to children by
their least shingles, so similar sets tend to go down the same path; small nodes are
compared exhaustively, and independent trees are repeated until hardly a link is missed.

Groups of near copies don't get small by branching.  So a first tree compares each set
with the first one of its node and with many of the others, and its links are joined
into components.  From then on only nodes that hold several components count, and only
sets that may be linked to another component are compared.  A large node with one main
component compares the few other sets with all of it, block by block.

Sketches only choose what to compare: every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.components import smallest_reachable
from terratitle.llm.tables import read, stored
from terratitle.llm.words import separators, slices, split_words

SHINGLE_WORDS = 4
PERCENT = 80
SKETCH = 64  # hash functions
TREES = 5
DEPTH = 4
NODE_SETS = 256  # a node with more sets, or with more shingles than the next line says, is large
NODE_SHINGLES = 1 << 21
DEALS = 3  # ways in which the first tree deals a large node into parts
BUCKET_SHINGLES = 1 << 21  # shingles that a task holds at once, about
_KINDS = separators(b" \t\n\x0b\x0c\r")
_RANDOM = np.random.default_rng(42)
_FACTORS = _RANDOM.integers(0, 1 << 63, SKETCH, np.uint64) * 2 + 1
_TERMS = _RANDOM.integers(0, 1 << 63, SKETCH, np.uint64)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * 2 + 1  # for the words of a shingle
_ROWS_AT_ONCE = 1 << 13


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles; a shorter text is one shingle."""
    import xxhash

    for first, rows in slices(texts):
        words = split_words(texts.slice(first, rows), _KINDS)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.known.to_pylist()), np.uint64, len(words.known))[words.word]
        ends = np.cumsum(np.bincount(words.row, minlength=rows))
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
            length = min(shingle_words, end - start)
            if not length:
                yield np.zeros(0, np.uint64)
                continue
            mixed = np.full(end - start - length + 1, length, np.uint64)
            for k in range(length):
                mixed += hashes[start + k : end - length + k + 1] * _PLACES[k]
            yield np.unique(mixed ^ (mixed >> np.uint64(29)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """A number for the least element of a set under each hash function."""
    least = np.full(SKETCH, ~np.uint64(0))
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        np.minimum(least, (hashes[at : at + _ROWS_AT_ONCE, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return (least * _FACTORS[0] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def alike(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _possible_share(percent: int) -> int:
    """Equal places in two sketches below which a link is out of the question (four standard deviations)."""
    p = percent / 100
    return int(SKETCH * p - 4 * (SKETCH * p * (1 - p)) ** 0.5)


def _candidates(cell: np.ndarray, label: np.ndarray, size: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell that may be linked, the rows being sorted by cell.

    ``label`` may change between steps: rows with equal labels are left out.
    """
    least = _possible_share(percent)
    here, step = np.arange(len(cell)), 0
    while len(here):
        step += 1
        here = here[here + step < len(cell)]
        here = here[cell[here] == cell[here + step]]
        a = here[label[here] != label[here + step]]
        low, high = np.minimum(size[a], size[a + step]), np.maximum(size[a], size[a + step])
        a = a[100 * low >= percent * high]
        a = a[(sketches[a] == sketches[a + step]).sum(axis=1) >= least]
        if len(a):
            yield a, a + step


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)


def _bucketed(rows: DataFrame) -> DataFrame:
    """``rows`` with a bucket: whole cells, with a bounded number of shingles together."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    return rows.withColumn("bucket", F.pmod(F.xxhash64("cell"), F.lit(total // BUCKET_SHINGLES + 1)))


def chosen_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, repeated or not.

    The ids are turned into bitmaps, one bit for a row of the corpus.  So they stay small
    enough for the planner to send them to all tasks long after the ids themselves are not,
    and the texts and sketches of all other rows are dropped where they are read.
    """
    part, bit = F.bitmap_bucket_number("id"), F.bitmap_bit_position("id")
    bitmaps = stored(ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")), "near-copies")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("part", part).join(bitmaps, "part").where(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(*rows.columns)


def confirmed_links(cells: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets within each cell, directly or through others.

    ``cells`` has cell, id, label and size; sets with the same label are joined already.
    """

    def promising(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        cell, label, size = (rows[c].to_numpy() for c in ("cell", "label", "size"))
        kept = np.zeros(len(cell), bool)
        for a, b in _candidates(cell, label, size, _sketches(rows["sketch"]), percent):
            kept[a] = kept[b] = True
        return rows.select(["cell", "id", "label", "size"]).filter(pa.array(kept))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        cell, label, size, ids = (rows[c].to_numpy() for c in ("cell", "label", "size", "id"))
        different, where = np.unique(ids, return_index=True)
        texts = rows["text"].take(pa.array(where)).combine_chunks()
        known = list(shingle_sets(texts, shingle_words))
        place = np.searchsorted(different, ids)
        label, found = label.copy(), []
        for a, b in _candidates(cell, label, size, _sketches(rows["sketch"]), percent):
            for i, j in zip(a, b, strict=True):
                if label[i] != label[j] and alike(known[place[i]], known[place[j]], percent):
                    found.append((ids[i], ids[j]))
                    start, end = np.searchsorted(cell, cell[i]), np.searchsorted(cell, cell[i], side="right")
                    own = label[start:end]
                    own[own == label[j]] = label[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    cells = stored(cells, "near-copies")
    sketched = _bucketed(cells).join(chosen_rows(sets.select("id", "sketch"), cells), "id")
    kept = stored(sketched.groupBy("bucket").applyInArrow(promising, "cell long, id long, label long, size long"), "near-copies")
    with_text = _bucketed(kept).join(chosen_rows(texts.select("id", "sketch", "text"), kept), "id")
    return stored(with_text.groupBy("bucket").applyInArrow(compare, "a long, b long"), "near-copies")


def _children(node: Column) -> Column:
    """The nodes to which ``node`` deals a set: one always, in every fourth node two."""
    child = lambda k: F.xxhash64(node, F.lit(k), F.element_at("sketch", F.pmod(F.xxhash64(node, F.lit(k)), F.lit(SKETCH)).cast("int") + 1))
    return F.when(F.pmod(F.xxhash64(node, F.lit("two")), F.lit(4)) == 0, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _open_nodes(members: DataFrame) -> DataFrame:
    """The members (node, id, label, size) of nodes that hold several labels.

    With the node's blocks, its first set, its most frequent label and how many sets have another one.
    """
    labels = members.groupBy("node", "label").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"), F.min("id").alias("first"))
    blocks = F.ceil(F.greatest(F.sum("sets") / NODE_SETS, F.sum("shingles") / NODE_SHINGLES)).cast("int")
    main = F.max(F.struct("sets", "label"))
    nodes = labels.groupBy("node").agg(
        F.count("*").alias("labels"), blocks.alias("blocks"), F.min("first").alias("first"), main["label"].alias("main"), (F.sum("sets") - main["sets"]).alias("others")
    )
    return members.join(nodes.where("labels > 1").drop("labels"), "node")


def _first_tree(sets: DataFrame) -> DataFrame:
    """Cells of one branching: small nodes, and of a large one several deals into parts that all have its first set."""
    node = F.explode(_children(F.lit(0).cast("long"))).alias("node")
    members = stored(_open_nodes(sets.select(node, "id", F.col("id").alias("label"), "size")), "near-copies")
    deals = F.sequence(F.lit(1), F.when(F.col("blocks") > 1, DEALS).otherwise(1))
    part = lambda number: F.xxhash64("node", "deal", number.cast("int")).alias("cell")
    dealt = members.select("*", F.explode(deals).alias("deal"))
    own = dealt.select(part(F.pmod(F.xxhash64("id", "deal"), "blocks")), "id", "label", "size")
    first = dealt.where("id = first and blocks > 1").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number"))
    return own.unionByName(first.select(part(F.col("number")), "id", "label", "size")).distinct()


def _all_trees(sets: DataFrame, labels: DataFrame, trees: int) -> DataFrame:
    """Cells of ``trees`` trees.

    A node becomes a cell once it is small.  In a large one with a main component the few
    other sets are compared with each block of it; any other large node branches again.
    """
    labelled = sets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    labelled = stored(labelled, "near-copies")
    dealt, cells = labelled.withColumn("node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long")))), []
    for depth in range(1, DEPTH + 1):
        below = dealt.select(F.explode(_children(F.col("node"))).alias("node"), "id", "label", "size")
        members = stored(_open_nodes(below), "near-copies")
        ready = (F.col("blocks") == 1) | (F.col("others") <= NODE_SETS) | F.lit(depth == DEPTH)
        own = F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        blocks = F.when(F.col("label") == F.col("main"), own).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
        placed = members.where(ready).select("node", F.explode(blocks).alias("block"), "id", "label", "size")
        cells.append(placed.select(F.xxhash64("node", "block").alias("cell"), "id", "label", "size"))
        large = members.where(~ready)
        if large.isEmpty():
            break
        dealt = large.select("node", "id", "label", "size").join(labelled.select("id", "sketch"), "id")
    every = cells[0]
    for more in cells[1:]:
        every = every.unionByName(more)
    return every


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, trees: int = TREES) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the size of its shingle set and its component.

    Two documents are linked if their sets share ``percent`` of their union, and a
    component is all that links join; its id is its smallest doc_id (NULL ids don't
    count, so it is NULL if all are).  Documents without words are linked with nothing.
    Equal sets are compared as one, repeated rows are copies, texts of any length
    count whole, and other columns are left out.  An empty table gives no rows.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, keys, sketches = [], [], []
            for hashes in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                sketches.append(sketch(hashes))
            flat = pa.array(np.concatenate(sketches)) if sketches else pa.array([], pa.int32())
            sketched = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * SKETCH, pa.int32()), flat)
            columns = [*batch.columns, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), sketched]
            yield pa.record_batch(columns, ["doc_id", "text", "size", "key", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    described = texts.mapInArrow(describe, "doc_id long, text string, size long, key binary, sketch array<int>")
    rows = stored(described.withColumn("id", F.monotonically_increasing_id()), "near-copies")
    # One document stands for all with the same set.
    same = stored(rows.where("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.min("doc_id").alias("first_doc")), "near-copies")
    sets = stored(chosen_rows(rows.select("id", "size", "sketch"), same), "near-copies")

    links = confirmed_links(_first_tree(sets), sets, rows, shingle_words, percent)
    labels = smallest_reachable(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    more = confirmed_links(_all_trees(sets, labels, trees), sets, rows, shingle_words, percent)
    groups = smallest_reachable(links.unionByName(more)).select(F.col("node").alias("id"), F.col("component").alias("group"))

    named = same.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    ids = named.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    of_key = named.join(ids, "group").select("key", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "size", "key").join(of_key, "key", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of near copies, of which the first is kept."""
    found = near_copies(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
