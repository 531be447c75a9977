"""Packing tokenised documents into fixed-length sequences by cutting-stock column generation.

Full sequences are cut off long documents first.  What remains of each document
is shorter than a sequence, and a histogram of those lengths is a cutting-stock
problem: a linear program chooses how often to use each pattern (a set of
lengths that share a sequence), and a knapsack dynamic program finds the next
pattern worth adding.  The histogram has at most one entry per length, so the
program stays small for any corpus.

Each task then ranks its documents by length and deals them to the rounded
patterns.  Documents that no good pattern takes are laid end to end and cut at
the sequence length, so only the last sequence of a task can have a gap.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.tables import read, stored

SEQUENCE_LENGTH = 2048
UNIT = 16  # lengths in the linear program are multiples of this
END_ID = 1
ENCODED_ROWS = 500  # a task hands on so many encoded texts at a time, and uses their memory again
PLACES = "array<struct<start: long, length: long, sequence_id: long, offset: long>>"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def byte_level_encoder(path: str):
    """A fast encoder for a byte-level BPE vocabulary in the tokenizers library's JSON format.

    With ``allowed_special="all"`` it gives the file's added tokens their own ids, as that library does.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    vocabulary, special = settings["model"]["vocab"], {t["content"]: t["id"] for t in settings["added_tokens"]}
    # The format writes each byte as a printable character: itself if printable, else the next from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in vocabulary.items() if piece not in special}
    # The format's own pattern with possessive repeats: the same pieces, found without stepping back.
    pattern = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@cache
def _library_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode_text(text: str, path: str) -> np.ndarray:
    """A text's ids.  Very long runs of white space are beyond the fast encoder, so the library encodes such texts."""
    try:
        return byte_level_encoder(path).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(_library_encoder(path).encode(text, add_special_tokens=False).ids, "<u4")


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and their count; NULL texts count as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, b.num_rows, ENCODED_ROWS)):
            ids = [np.concatenate([encode_text(text.as_py(), vocabulary), end]) for text in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64())],
                ["doc_id", "ids", "tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, tokens long")


def _best_pattern(widths: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: how often to take each width within capacity for the greatest worth."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(widths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fit := fits[room]:
            gains = worth[:fit] + best[room - widths[:fit]]
            k = gains.argmax()
            if gains[k] > best[room]:
                best[room], taken[room] = gains[k], k
    counts, room = np.zeros(len(widths)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= widths[taken[room]]
    return best[capacity], counts


def cutting_patterns(demand: dict[int, int], capacity: int, gap: float = 3e-3) -> list[tuple[dict[int, int], float]]:
    """Patterns ({width: times}) with how often the linear program uses each, most used first.

    Column generation with an explicit basis inverse: the program's dual prices
    are what the widths are worth in the knapsack, whose best pattern enters the
    basis.  It ends when no pattern pays, or when the sequences used are within
    ``gap`` of the demand's total width, which no packing can beat.
    """
    widths = np.array(sorted(w for w, n in demand.items() if n > 0))
    if not len(widths):
        return []
    need = np.array([demand[w] for w in widths], float)
    times = capacity // widths
    patterns, inverse, used = np.diag(times).astype(float), np.diag(1 / times), need / times
    for _ in range(100 * capacity):
        worth, pattern = _best_pattern(widths, inverse.sum(axis=0).clip(min=0), capacity)
        if worth <= 1 + gap or used.sum() <= (1 + gap) * (need @ widths) / capacity:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = ratios.argmin()
        used = (used - ratios[out] * step).clip(min=0)
        used[out] = ratios[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return [
        ({int(widths[i]): int(patterns[i, p]) for i in np.flatnonzero(patterns[:, p])}, float(used[p]))
        for p in np.argsort(-used, kind="stable")
        if used[p] > 1e-9
    ]


def _deal(lengths: np.ndarray, patterns: list, share: float, capacity: int, unit: int) -> tuple[list[list[int]], list[int]]:
    """Rounded patterns applied to documents ranked by length: filled sequences, and who is left."""
    widths = -(-lengths // unit)
    ranked: dict[int, list[int]] = {}
    for i in np.argsort(-lengths, kind="stable"):
        ranked.setdefault(int(widths[i]), []).append(int(i))
    full = [(p, used) for p, used in patterns if sum(w * n for w, n in p.items()) >= capacity - 1]
    sequences = []
    for most in ([int(used * share) for _, used in full], [len(lengths)] * len(full)):  # the program's mix, then what fits
        for (pattern, _), limit in zip(full, most, strict=True):
            fits = min(limit, *(len(ranked.get(w, ())) // n for w, n in pattern.items()))
            for _ in range(fits):
                sequences.append([ranked[w].pop() for w, n in pattern.items() for _ in range(n)])
    return sequences, sorted(i for left in ranked.values() for i in left)


def pack(tokens: DataFrame, length: int = SEQUENCE_LENGTH, unit: int = UNIT) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens; each id lies in exactly one piece.

    ``tokens`` has doc_id, ids and tokens, as ``tokenize`` returns them, and must
    give the same rows when read again.  The ids of a piece are those from
    ``start`` on in its document, and lie from ``offset`` on in their sequence.
    Repeated rows and NULL ids are documents of their own; no rows give no rows.
    """
    if length % unit:
        raise ValueError("the sequence length must be a multiple of the unit")
    rest = F.col("tokens") % length
    histogram = tokens.where(rest > 0).groupBy(F.ceil(rest / unit).cast("int").alias("width")).count().collect()
    documents = sum(r["count"] for r in histogram)
    patterns = cutting_patterns({r["width"]: r["count"] for r in histogram}, length // unit)

    @F.arrow_udf(PLACES)
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_id = TaskContext.get().partitionId() << 32
        open_id = filled = 0  # the sequence that takes what no pattern takes, and how full it is
        for batch in batches:
            counts = batch.to_numpy(zero_copy_only=False)
            rests = counts % length
            pieces: list[list[tuple]] = [[] for _ in counts]  # (start, length, sequence_id, offset)
            for i in np.flatnonzero(counts >= length):
                for start in range(0, int(counts[i] - rests[i]), length):
                    pieces[i].append((start, length, next_id, 0))
                    next_id += 1
            short = np.flatnonzero(rests)
            dealt, left = _deal(rests[short], patterns, len(short) / max(documents, 1), length // unit, unit)
            for members in dealt:
                offset = 0
                for i in short[members]:
                    pieces[i].append((counts[i] - rests[i], rests[i], next_id, offset))
                    offset += rests[i]
                next_id += 1
            for i in short[left]:
                start = counts[i] - rests[i]
                while start < counts[i]:
                    if not filled:
                        open_id, next_id = next_id, next_id + 1
                    taken = min(counts[i] - start, length - filled)
                    pieces[i].append((start, taken, open_id, filled))
                    start, filled = start + taken, (filled + taken) % length
            rows = np.array([piece for own in pieces for piece in own], np.int64).reshape(-1, 4)
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            columns = [pa.array(np.ascontiguousarray(column)) for column in rows.T]
            yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "sequence_id", "offset"]))

    # Only the counts go to Python: the ids are many times as large, and are cut where they lie.
    placed = tokens.select("doc_id", "ids", F.col("tokens").alias("doc_tokens"), place.asNondeterministic()("tokens").alias("places"))
    ids = F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return placed.select("doc_id", "ids", "doc_tokens", F.inline("places")).select(
        "doc_id", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents (doc_id, text) once and pack them; columns as ``pack`` returns them."""
    return pack(stored(tokenize(docs, vocabulary or tokenizer_file()), "packing"), length)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed for training at 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
