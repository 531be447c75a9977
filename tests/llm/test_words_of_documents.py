"""Phrases, near copies and source differences, each against a brute-force version.

All texts are made up.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from terratitle.llm import divergence, near_copies, phrases, words

# Spark's Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

COLUMNS = "doc_id long, text string, lang string, source string, id long, label long, term string, share long, node long, block int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts() -> list[tuple]:
    """Random prose with copies, near copies, shared passages, NULLs and odd texts."""
    draw = random.Random(7)
    syllables = "an be co du el fi go ha".split()
    word = lambda: "".join(draw.choices(syllables, k=draw.choice([1, 1, 2, 3])))
    prose = lambda n: " ".join(word() + draw.choice(["", "", "", "", ",", ".", "\n", " "]) for _ in range(n))
    passage, base = prose(40), prose(150).split(" ")
    texts = [prose(draw.randrange(5, 120)) for _ in range(60)] + [prose(60) + passage for _ in range(6)]
    for _ in range(50):  # a group of near copies
        near = list(base)
        for _ in range(draw.randrange(6)):
            near[draw.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += [None, "", " \t\n", "one", "one", "two words", "Two Words", "Ünï codé ÄB ab", "a" * 5000, "Be " * 4000, passage, passage, None]
    rows = [(i, text, draw.choice(["en", "de", None]), draw.choice(["x", "y", "z", "", None])) for i, text in enumerate(texts)]
    rows += [rows[0], rows[70], (None, texts[3], "en", "x"), (999, texts[80], "fr", "alone")]
    return [(*row, 1, 2, "t", 3, 4, 5) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def _sorted(found) -> list[tuple]:
    return sorted((tuple(row) for row in found), key=repr)


def test_words_keep_rows_and_pieces(rows):
    texts = [row[1] or "" for row in rows]
    kinds = words.separators(b" \t", b".,;:!?\n\x0b\x0c\r")
    found = words.split_words(pa.array(["left out", *texts]).slice(1), kinds)
    want, piece = [], -1
    for row, text in enumerate(texts):
        for part in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece += 1
            want += [(lower(word), row, piece) for word in re.findall(r"[^\x20\x09]+", part)]
    assert list(zip(found.known.take(pa.array(found.word)).to_pylist(), found.row.tolist(), found.piece.tolist(), strict=True)) == want
    parts = list(words.slices(pa.array(texts), 500))
    assert sum(rows for _, rows in parts) == len(texts) and len(parts) > 10


def _collocations(rows, least: int, top: int) -> list[tuple]:
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, times in counts.items():
        phrases = {p: a for p, a in times.items() if " " in p and a >= least}
        scored = []
        for phrase, a in phrases.items():
            parts = phrase.split(" ")
            if any(100 * b >= 50 * a for longer, b in phrases.items() if longer.count(" ") == 2 and len(parts) == 2 and f" {phrase} " in f" {longer} "):
                continue
            cuts = []
            for k in range(1, len(parts)):
                left, right = times[" ".join(parts[:k])], times[" ".join(parts[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), (phrase, a, left, right, total[lang], score)))
        out += [(lang, rank, *row[-1]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("positions", [1 << 20, 61])
def test_collocations_equal_brute_force(docs, rows, monkeypatch, positions):
    monkeypatch.setattr(phrases, "BLOCK_POSITIONS", positions)
    found = phrases.collocations(docs, least=5, top=60).collect()
    assert _sorted(found) == _sorted(_collocations(rows, 5, 60))
    assert len(found) > 50


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    row = spark.createDataFrame([(a, [left, a], [right, a])], "a long, heads array<long>, tails array<long>")
    assert row.select(phrases.weakest_cut(2).alias("cut")).first()["cut"]["score"] == 1_000_000 * a * a // (left * right)


def _components(rows, shingle_words: int, percent: int) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        size = min(shingle_words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    first = {}
    for g, (doc_id, *_) in zip(group, rows, strict=True):
        first[g] = min(first.get(g, 1 << 60), 1 << 60 if doc_id is None else doc_id)
    return [(row[0], len(sets[i]), first[group[i]] if sets[i] else row[0]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("node_sets", [256, 6])
def test_near_copies_equal_brute_force(docs, rows, monkeypatch, node_sets):
    monkeypatch.setattr(near_copies, "NODE_SETS", node_sets)
    found = near_copies.near_copies(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert _sorted(found.collect()) == _sorted(_components(rows, 4, 80))


def test_rows_are_chosen_by_their_ids(spark):
    ids = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 65537, 1 << 33, (1 << 33) + 5, (3 << 33) + 40000]
    rows = spark.createDataFrame([(i, str(i)) for i in ids + [2, 9, 32770, (1 << 33) + 1, 5 << 33]], "id long, text string")
    chosen = near_copies.chosen_rows(rows, spark.createDataFrame([(i,) for i in ids + ids[:3]], "id long"))
    assert sorted(chosen.collect()) == [(i, str(i)) for i in sorted(ids)]


def test_similarity_at_the_limit():
    a = np.arange(9, dtype=np.uint64)
    assert near_copies.alike(a, a[:8], 80) and near_copies.alike(np.append(a, 20), np.append(a[1:], 21), 72)
    assert near_copies.alike(a[:8], a[:10], 80) and not near_copies.alike(a, np.append(a[:7], 30), 80)


def _divergence(rows, least: int, top: int) -> list[tuple]:
    times, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups.add((lang, source))
        times[lang, source].update(found)
        documents[lang].update(set(found))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in documents[lang].items() if n >= least]
        sources = [source for of, source in groups if of == lang]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 2) // total for term in kept}

        own = {source: shares(times[lang, source]) for source in sources}
        whole = shares(sum((times[lang, source] for source in sources), Counter()))
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], whole[t]), t.encode(), t) for t in kept if times[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("terms, sources", [(1 << 15, 64), (5, 2)])
def test_divergence_equals_brute_force(docs, rows, monkeypatch, terms, sources):
    monkeypatch.setattr(divergence, "RANGE_TERMS", terms)
    monkeypatch.setattr(divergence, "TILE_SOURCES", sources)
    found = divergence.source_divergence(docs, min_documents=4, top=5).collect()
    assert _sorted(found) == _sorted(_divergence(rows, 4, 5))
    assert {row["part"] for row in found} == {"pair", "term"}


def test_sources_without_common_terms_are_all_alike(spark):
    docs = spark.createDataFrame([("one", "en", "a"), (None, "en", "b"), ("", None, None)], "text string, lang string, source string")
    assert _sorted(divergence.source_divergence(docs).collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


@pytest.mark.parametrize("operator", [phrases.collocations, near_copies.near_copies, divergence.source_divergence])
def test_an_empty_table_gives_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0
