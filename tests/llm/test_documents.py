"""Operators on documents, against plain Python versions and exact round trips.

All texts, names and credentials are made up.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pytest

from terratitle.llm import boosted_trees, licenses, packing, piece_tokenizer, quality, secrets, sharding, simhash, surrogates

# Spark's Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

PROSE = "the river ran past the old mill and over a low stone weir into the wide quiet valley below it "
ODD_TEXTS = [
    None, "", " ", "one", "two words", PROSE, PROSE, PROSE + "once", "\n\n\n", "ÄÖÜ ß 漢字 😀 ▁x  y",
    PROSE * 400, "a" * 30_000, "<|endoftext|> \x00 tab\tend ",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts with a NULL id, repeated rows and columns named like the operators' own."""
    rows = [(i, text, "x", i) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x", 0), (3, "one", "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, score long")


def test_shards_are_even_gapless_and_complete(spark, docs):
    many = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'copy', repeat('word ', CAST(id % 90 AS int))) AS text")
    rows = sharding.shard_by_bytes(many, 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and sizes.max() - sizes.min() <= 4 * rows["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(docs, 3).count() == docs.count()
    assert sharding.shard_by_bytes(docs.limit(0), 3).count() == 0


def test_packing_is_a_round_trip_with_little_padding(spark, docs):
    from tokenizers import Tokenizer

    file = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL AND doc_id != 3"), file, 256).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 256).all()
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        text = next(r["text"] for r in docs.where(f"doc_id = {doc_id}").collect()) or ""
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert rows["start"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
    sequences = pieces["sequence_id"].nunique()
    assert sequences - pieces["length"].sum() / 256 < 1 + 0.05 * sequences
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_patterns_cover_the_demand():
    demand = {3: 40, 5: 30, 7: 20, 9: 10}
    patterns = packing.cutting_patterns(demand, 16)
    assert all(sum(w * n for w, n in p.items()) <= 16 for p, _ in patterns)
    for width, need in demand.items():
        assert sum(p.get(width, 0) * used for p, used in patterns) == pytest.approx(need)


def test_trees_learn_and_predict_unseen_rows():
    rows = np.random.default_rng(3).normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert boosted_trees.fit(rows[:0], labels[:0]).predict(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_every_document(spark, docs):
    labels = spark.createDataFrame([(5, 1), (10, 0), (11, 0), (7, None)], "doc_id long, quality int")
    score = quality.quality_score(quality.train(docs, labels))
    scores = [r[0] for r in docs.select(score("text")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=packing.tokenizer_file("piece_bpe_32k.model"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = piece_tokenizer.encode_and_decode(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["pieces"] == " ".join(map(str, ids)) and row["decoded"] == library.decode(ids)


def test_simhash_groups_equal_brute_force(spark, docs):
    rng = np.random.default_rng(5)
    prints = np.unique(np.array([int(rng.integers(2**62)) ^ 0 for _ in range(40)], np.uint64))
    near = [int(p) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6)))) for p in prints for _ in range(20)]
    prints = np.unique(np.array(near, np.uint64))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    link, root = np.bitwise_count(prints[:, None] ^ prints) <= 3, np.arange(len(prints))
    while ((lower := np.where(link, root, len(prints)).min(axis=1)) != root).any():
        root = lower
    assert (simhash.linked(np.array([0]), prints) == root).all()

    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2, 8)} == {0}  # no words
    assert {r["component_id"] for r in rows if r["doc_id"] in (5, 6)} == {5}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["group"] for r in rows})


def test_secrets_equal_plain_expressions(spark):
    texts = [
        "token=token:abcdef password:token:abcdefgh", "é😀 API_KEY = \"abc.def/1\" AKIA" + "A1" * 10 + "x" + "deadbeef" * 5,
        "secret=short toKEN='longenough'", None, "", "AKIAAKIA" + "B" * 11 + " AKIA" + "C" * 16, "0123456789abcdef" * 9,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    for row in secrets.find_secrets(docs).collect():
        want = []
        for rule in secrets.RULES:
            for m in re.finditer(rule.pattern, row["text"] or "", re.ASCII):
                want += [(m.start(), m.end(), rule.kind)] * (len(m[rule.group]) >= rule.least)
        assert sorted((s["start"], s["end"], s["kind"]) for s in row["secrets"]) == sorted(want)
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[2] == "secret=short [secret]'" and clean[3] is None and clean[6] == "[secret]"


def test_no_part_of_a_private_key_survives(spark):
    lines = ["MIIEow" + "Ab3/" * 14 + "xY", *["q+Z9" * 16] * 2000, "c2hvcnQ="]  # made up for the test
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    encrypted = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = {
        "\n".join(["see", begin, *lines, end, "and so on"]): "see\n[secret]\nand so on",
        "\r\n".join(["see", begin, *lines, "and so on"]): "see\r\n[secret]\r\nand so on",
        "see " + " ".join([begin, *lines[:-1], "and so on"]): "see [secret] and so on",
        "key: '" + "\\n".join([begin, *lines]) + "' and so on": "key: '[secret]' and so on",
        begin + "\n" + encrypted + "\n".join(lines): "[secret]",
        "\n".join([begin.replace("RSA", "PGP").replace("KEY", "KEY BLOCK"), "", *lines, "=aB3d"]): "[secret]",
        f"A key starts with {begin} and has lines.": "A key starts with [secret] and has lines.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("(abc|xyz)[0-9]*") == [frozenset({"abc"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[0-9a-f]+") is None and secrets.trigram_query("(abcd)?") is None


def test_surrogates_keep_type_format_and_identity(spark):
    rows = [
        (1, "Call +1 (427) 555-5262 or 427.555.5262, mail The.42@mail6.Example.com."),
        (2, "Mr. John Smith met Frau Anna Weber. Mr Smith: the.42@mail6.example.com, 144.137.247.239"),
        (3, None), (4, ""), (5, "Nothing private in version 1.2 of 2024."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    phones = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})\.(\d{3})\.(\d{4}), mail (\S+)\.", out[1]["text"])
    assert phones.groups()[:3] == phones.groups()[3:6] != ("427", "555", "5262")
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Frau (\w+) (\w+)\. Mr (\w+): (\S+), (\S+)", out[2]["text"])
    assert names[2] == names[5] != "Smith" and names[2] != names[4] and names[6] == phones[7]
    assert names[1] in surrogates.GIVEN["male", "latin"] and names[3] in surrogates.GIVEN["female", "latin"]
    assert [out[i]["text"] for i in (3, 4, 5)] == [None, "", rows[4][1]]


def test_surrogates_replace_whole_names_and_later_mentions(spark):
    rows = [  # made up for the test
        (1, "Mr. John Smith came. Later Smith left, and John's dog too. Smithy stayed."),
        (2, "Mr. McDonald, Mr. John Paul Smith-O'Brien and Frau Eva M. von der Leyden met. Leyden spoke."),
        (3, "Call +44 20 7946 0958 or 020 7946 0958, +33 1 23 45 67 89 or 01 23 45 67 89, 5551234567, 8 (495) 123-45-67."),
        (4, "Cards 3782 822463 10005, 378282246310005 and 3056 930902 5904."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Later (\w+) left, and (\w+)'s dog too\. Smithy stayed\.", out[1])
    assert first[1] == first[4] != "John" and first[2] == first[3] != "Smith"
    second = re.fullmatch(r"Mr\. (\w+), Mr\. (\w+) (\w+) (\w+) and Frau (\w+) M\. von der (\w+) met\. (\w+) spoke\.", out[2])
    assert second[2] == first[1] and second[6] == second[7]
    assert not {"McDonald", "Paul", "Eva", "Leyden"} & set(second.groups())
    form = lambda text: re.sub("[0-9]", "0", text)
    assert [form(out[i]) for i in (3, 4)] == [form(rows[i - 1][1]) for i in (3, 4)]
    numbers = re.findall(r"\+?[0-9][0-9 ()-]+[0-9]", out[3])
    assert numbers[0].startswith("+44 ") and numbers[0][4:] == numbers[1][1:]
    assert numbers[2].startswith("+33 ") and numbers[2][4:] == numbers[3][1:]
    assert not set(numbers) & set(re.findall(r"\+?[0-9][0-9 ()-]+[0-9]", rows[2][1]))
    cards = re.findall("[0-9][0-9 ]+[0-9]", out[4])
    assert cards[0].replace(" ", "") == cards[1] != "378282246310005" and cards[2] != "3056 930902 5904"


def test_license_notices(spark):
    text = "Some prose.\nreleased under the MIT license\nA licence to do as one likes, released from all cares."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [(r["doc_id"], r["kind"], r["place"], r["license"], r["similarity"]) for r in found] == [(1, "line", 1, "MIT", 1.0)]


def test_license_notices_inside_longer_passages(spark):
    isc = next(notice for name, notice in licenses.TEMPLATES if name == "ISC")
    rows = [
        (1, "2020 Foo Inc. Licensed under the MIT License. All rights reserved."),
        (2, "A tool by Foo, made for the work of many years.\nIt is free. " + isc.replace("purpose with", "purpose\nwith") + "\nNo more is said here " * 3),
        (3, "Some words first.\nLicensed under the MIT License.\nAnd many more words that follow it."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kind"], r["license"], r["similarity"]) for r in found) == [
        (1, "line", "MIT", 1.0), (2, "paragraph", "ISC", 1.0), (3, "line", "MIT", 1.0),
    ]
