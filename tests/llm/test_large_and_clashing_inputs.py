"""Very long texts, many copies, large numbers and columns named like internal ones.

All texts, credentials and personal data are made up.
"""

from __future__ import annotations

import os
import re
import time
from pathlib import Path

import numpy as np
import pytest

from terratitle.llm import licenses, packing, secrets, sharding, simhash, spans, surrogates, top_scores

# Spark's Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

CLASHING = "doc_id long, text string, secrets string, _secrets int, key_1 string, _key_1 string, kinds int, _kinds int, _id int, id string, changes int, `group` int, no_id int"


def _log(lines: int) -> str:
    return "".join(f"2024-01-01 é login from 10.{i % 250}.{i // 250 % 250}.{i % 7} token=abc{i:08d} ok\n" for i in range(lines))


def test_long_white_space_gets_the_librarys_ids():
    file = packing.tokenizer_file()
    text = "a" + " " * 3_000_000 + "b <|endoftext|>"
    assert packing.encode_text(text, file).tolist() == packing._library_encoder(file).encode(text, add_special_tokens=False).ids
    assert packing.encode_text("a  b", file).tolist() == packing._library_encoder(file).encode("a  b", add_special_tokens=False).ids


def test_white_space_at_the_end_is_within_the_fast_encoder():
    file = packing.tokenizer_file()
    text = "don't  stop" + " " * 1_000_000
    ids = packing.byte_level_encoder(file).encode(text, allowed_special="all")
    assert ids == packing._library_encoder(file).encode(text, add_special_tokens=False).ids


def test_packing_sends_only_counts_to_python(spark):
    """Workers that exchange whole documents' ids with Spark can stall on large tables."""
    whole = {i: np.arange(i, i + n, dtype="<u4").tobytes() for i, n in enumerate([1, 40, 16, 33, 7, 100, 32])}
    tokens = spark.createDataFrame([(i, ids, len(ids) // 4) for i, ids in whole.items()], "doc_id long, ids binary, tokens long")
    packed = packing.pack(tokens, 32, 16)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan
    assert set(re.findall(r"place\((\w+)#", plan)) == {"tokens"}
    pieces, sequences = {}, {}
    for p in packed.collect():
        assert len(p["ids"]) == 4 * p["length"] and p["doc_tokens"] == len(whole[p["doc_id"]]) // 4
        pieces.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert {i: b"".join(ids for _, ids in sorted(own)) for i, own in pieces.items()} == whole
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 32


@pytest.mark.parametrize("lines", [0, 1, 127, 128, 129, 300])
def test_spans_at_the_edges_of_chunks(spark, lines):
    text = _log(lines)
    row = spark.createDataFrame([(text,)], "text string").select(spans.matches("text", r"token=(\w+)", 1).alias("m"))
    got = [(m["start"], m["end"], m["part"]) for m in row.first()["m"]]
    assert got == [(m.start(), m.end(), m[1]) for m in re.finditer(r"token=(\w+)", text)]
    clean = secrets.redact_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"]
    assert clean == re.sub(r"token=\w+", "[secret]", text)


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(operator, lines: int) -> float:
        docs = spark.createDataFrame([(1, _log(lines))], "doc_id long, text string")
        start = time.monotonic()
        operator(docs).collect()
        return time.monotonic() - start

    for operator in (secrets.redact_secrets, lambda docs: surrogates.replace_personal_data(docs, "key")):
        seconds(operator, 100)
        assert seconds(operator, 40_000) < 60  # nearly 3 MB


def test_columns_of_the_caller_survive(spark):
    prose = "the old mill by the river ground corn for all the villages of the valley until the flood"
    rows = [(i, text, f"own {i}", i, "k1", "k2", 3, 4, 5, "id", 6, 7, 8) for i, text in enumerate([prose, prose, "password=hunter22 and mail a.b@example.org", None])]
    docs = spark.createDataFrame(rows, CLASHING)
    others = [c for c in docs.columns if c != "text"]
    sorted_rows = lambda df: sorted(map(tuple, df.select(*[f"`{c}`" for c in others]).collect()))
    redacted = secrets.redact_secrets(docs)
    assert redacted.columns == docs.columns and sorted_rows(redacted) == sorted_rows(docs)
    assert redacted.where("doc_id = 2").first()["text"] == "[secret] and mail a.b@example.org"
    assert sorted_rows(surrogates.replace_personal_data(docs, "key")) == sorted_rows(docs)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted_rows(kept) == sorted_rows(docs.where("doc_id != 1"))


def test_copies_share_a_shard(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('made up text number ', id div 4) AS text")
    large = spark.createDataFrame([(-1, "word " * 2000)], "doc_id long, text string")
    shards = sharding.shard_by_bytes(docs.union(large), 8)
    assert shards.groupBy("text_crc32", "size").agg({"shard": "min"}).count() == shards.select("text_crc32", "size", "shard").distinct().count()


def test_scores_beyond_doubles_are_exact(spark):
    draw = np.random.default_rng(3).integers(-(1 << 28), 1 << 28, (40, 6))
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(draw)], "vec_id long, vector array<double>")
    found = top_scores.top_scores(vectors, vectors.where("vec_id < 5"), 3).collect()
    exact = [[int(sum(int(a) * int(b) for a, b in zip(q, v, strict=True))) for v in draw] for q in draw[:5]]
    want = [(q, rank, i, exact[q][i]) for q in range(5) for rank, i in enumerate(sorted((i for i in range(40) if i != q), key=lambda i: (-exact[q][i], i))[:3], 1)]
    assert sorted(map(tuple, found)) == want and max(row[3] for row in want) > 1 << 53


@pytest.mark.parametrize("operator", [secrets.find_secrets, secrets.redact_secrets, simhash.near_duplicates, licenses.find_licenses, lambda d: surrogates.replace_personal_data(d, "k")])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
