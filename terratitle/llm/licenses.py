"""Licence notices in documents, matched to templates by the Dice coefficient.

Lines and paragraphs are normalised to lower-case words.  A passage matches a
template if the Dice coefficient of their sets of word bigrams is high enough.
Two sets can only reach it if their sizes are close, so a table that lists, for
every size, the templates within reach prunes the comparisons by an equality join.
For the same reason a matching passage holds most of a template's bigrams, hence at
least one of a few telling words, and texts without any of these are passed over.
A notice inside a longer line or paragraph is found the same way: stretches as long as
the template are laid around its telling words.  Everything runs on built-in functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.spans import holds_any, once
from terratitle.llm.tables import read

LEAST = 0.8
# Usual notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License v3.0."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


STRETCHES = "array<struct<order:double,start:int,end:int,license:string>>"
WORD = r"[\p{L}\p{N}]+"


def bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case; a single word stands for itself."""
    return word_pairs(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbours in an array of words; a single word stands for itself."""

    def pairs(words: Column) -> Column:
        following = F.slice(words, F.lit(2), F.size(words))
        both = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.when(F.size(words) > 1, F.slice(both, F.lit(1), F.size(words) - 1)).otherwise(words))

    return once(words, pairs)


def telling_words(notice: str, least: float) -> set[str]:
    """Words of which every passage that reaches ``least`` holds one: they cover more bigrams than it can lack."""
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = set(zip(words, words[1:], strict=False))
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(p) for p in pairs) > len(pairs) * (1 - least / (2 - least)):
            break
        chosen.add(word)
    return chosen


def _anchors(templates: list[tuple[str, str]], least: float) -> list[tuple]:
    """(word, license, notice, before, length): where each telling word stands in its template."""
    rows = []
    for name, notice in templates:
        words, telling = re.findall(r"[^\W_]+", notice.lower()), telling_words(notice, least)
        rows += [(word, name, notice, i, len(words)) for i, word in enumerate(words) if word in telling]
    return rows


def _inside(passage: Column, anchors: Column, least: float) -> Column:
    """Disjoint stretches of a passage that match a template, the most similar first: (similarity, license, passage).

    Those within one line of several are left to that line.
    """
    lines = F.split(passage, r"\n")
    words = F.flatten(F.transform(lines, lambda x, i: F.transform(F.regexp_extract_all(x, F.lit(WORD), F.lit(0)), lambda w: F.struct(w.alias("word"), i.alias("line")))))

    none = F.from_json(F.lit("[]"), STRETCHES)

    def stretches(words: Column) -> Column:
        def measured(a: Column, i: Column) -> Column:
            start = F.greatest(i - a["before"], F.lit(0))
            part = F.slice(words, start + 1, a["length"])
            pairs = word_pairs(F.transform(part, lambda w: F.lower(w["word"])))
            return once(pairs, lambda p: F.struct(
                (-2 * F.size(F.array_intersect(p, a["template"])) / (F.size(p) + F.size(a["template"]))).alias("order"),
                start.alias("start"), (start + F.size(part)).alias("end"), a["license"].alias("license"),
            ))

        at = lambda w, i: F.coalesce(F.transform(F.try_element_at(anchors, F.lower(w["word"])), lambda a: measured(a, i)), none)
        near = F.filter(F.flatten(F.transform(words, at)), lambda s: s["order"] <= -least)
        apart = lambda known, s: F.when(F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), known).otherwise(F.array_append(known, s))
        chosen = F.aggregate(F.array_sort(near), none, apart)
        line = lambda i: F.get(words, i)["line"]
        own = F.filter(chosen, lambda s: (F.size(lines) == 1) | (line(s["start"]) != line(s["end"] - 1)))
        text = lambda s: F.array_join(F.transform(F.slice(words, s["start"] + 1, s["end"] - s["start"]), lambda w: w["word"]), " ")
        return F.transform(own, lambda s: F.struct((-s["order"]).alias("similarity"), s["license"].alias("license"), text(s).alias("passage")))

    return once(words, stretches)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match a template, each with its best one.

    Passages are lines, and paragraphs of several lines; where one doesn't match as
    a whole, each stretch of its words that does.  Returns doc_id, kind (line or
    paragraph), place (from 0 among its kind), license, similarity and the passage
    (of a stretch, the words).  Ties go to the larger name.  NULL and empty texts match nothing;
    repeated rows and passages each give their own matches.
    """
    known = docs.sparkSession.createDataFrame(templates or TEMPLATES, "license string, notice string")
    known = known.select("license", bigrams(F.col("notice")).alias("template")).withColumn("size", F.size("template"))
    # 2 |A and B| / (|A| + |B|) is at most 2 min / (|A| + |B|).
    low, high = F.ceil(F.col("size") * least / (2 - least) - 1e-9), F.floor(F.col("size") * (2 - least) / least + 1e-9)
    by_size = (
        known.select("license", "template", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("size"))
        .groupBy("size")
        .agg(F.collect_list(F.struct("license", "template")).alias("near"))  # a few templates for each size
    )

    def passages(kind: str, separator: str) -> Column:
        numbered = F.transform(
            F.split("text", separator), lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), x.alias("passage"))
        )
        return numbered if kind == "line" else F.filter(numbered, lambda x: F.contains(x["passage"], F.lit("\n")))

    telling = sorted({word for _, notice in templates or TEMPLATES for word in telling_words(notice, least)})
    holds_one = lambda column: once(F.lower(column), lambda low: holds_any(low, telling))
    parts = docs.where(holds_one("text")).select("doc_id", F.explode(F.concat(passages("line", r"\n"), passages("paragraph", r"\n\s*\n"))).alias("at"))
    pairs = parts.select("doc_id", "at.*").where(holds_one("passage")).select("*", bigrams(F.col("passage")).alias("pairs")).withColumn("size", F.size("pairs"))
    dice = lambda t: 2 * F.size(F.array_intersect("pairs", t["template"])) / (F.col("size") + F.size(t["template"]))
    best = F.array_max(F.transform("near", lambda t: F.struct(dice(t).alias("similarity"), t["license"].alias("license"))))
    anchors = docs.sparkSession.createDataFrame(_anchors(templates or TEMPLATES, least), "word string, license string, notice string, before int, length int")
    entry = F.struct("license", bigrams(F.col("notice")).alias("template"), "before", "length")
    by_word = anchors.groupBy("word").agg(F.collect_list(entry).alias("at")).agg(F.map_from_entries(F.collect_list(F.struct("word", "at"))).alias("anchors"))
    whole = F.array(F.struct("best.similarity", "best.license", "passage"))
    return (
        pairs.join(F.broadcast(by_size), "size", "left")
        .withColumn("best", best)
        .crossJoin(F.broadcast(by_word))  # a single row
        .withColumn("found", F.when(F.col("best.similarity") >= least, whole).otherwise(_inside(F.col("passage"), F.col("anchors"), least)))
        .select("doc_id", "kind", "place", F.explode("found").alias("found"))
        .select("doc_id", "kind", "place", "found.license", "found.similarity", "found.passage")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents, to keep or drop texts by their terms."""
    return find_licenses(read(spark, tables_dir, "documents"))
