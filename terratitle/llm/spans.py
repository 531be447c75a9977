"""Finding and replacing matches of patterns with built-in functions only.

Positions count characters (code points) from 0, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 128


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _last(items: Column) -> Column:
    return F.element_at(items, -1)


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK items; a single empty one if it is empty."""
    last = F.greatest(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))
    return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(items, c * CHUNK + 1, F.lit(CHUNK)))


def _totals_before(lengths: Column) -> Column:
    """For each number of an array the sum of all before it.

    Appending copies an array, so sums are built in chunks: the work grows with the array, not its square.
    """
    add = lambda done, x: F.array_append(done, _last(done) + x)
    start = F.array(F.lit(0))
    within = F.transform(_chunks(lengths), lambda chunk: F.aggregate(chunk, start, add))

    def shift(sums: Column) -> Column:
        before = F.aggregate(sums, start, lambda done, chunk: add(done, _last(chunk)))
        moved = lambda known: F.transform(sums, lambda chunk, c: F.transform(F.slice(chunk, F.lit(1), F.size(chunk) - 1), lambda x: x + F.get(known, c)))
        return F.flatten(once(before, moved))

    return once(within, shift)


def matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """All leftmost non-overlapping matches: an array of (start, end, whole, part), part being ``group``."""

    def locate(found: Column) -> Column:
        lengths = F.transform(found, lambda m: F.length(m["before"]) + F.length(m["whole"]))

        def span(starts: Column) -> Column:
            def at(m: Column, i: Column) -> Column:
                start = F.get(starts, i) + F.length(m["before"])
                return F.struct(start.alias("start"), (start + F.length(m["whole"])).alias("end"), m["whole"].alias("whole"), m["part"].alias("part"))

            return F.transform(found, at)

        return once(_totals_before(lengths), span)

    pattern = F.lit(pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    return once(F.arrays_zip(before.alias("before"), whole.alias("whole"), part.alias("part")), locate)


def disjoint(spans: Column, schema: str, merge) -> Column:
    """Sorted ``spans`` without overlaps: one that begins before the last one ends becomes ``merge(last, span)`` with it."""
    many, one = F.from_json(F.lit("[]"), f"array<{schema}>"), F.from_json(F.lit("[]"), schema)
    state = lambda full, part, last: F.struct(full.alias("full"), part.alias("part"), last.alias("last"))

    def step(at: Column, span: Column) -> Column:
        last = F.get(at["last"], F.lit(0))
        overlaps = F.coalesce(span["start"] < last["end"], F.lit(False))
        grown = F.concat(at["part"], at["last"])  # short, as each step copies it
        done = F.size(at["part"]) >= 15
        moved = state(F.when(done, F.array_append(at["full"], grown)).otherwise(at["full"]), F.when(done, one).otherwise(grown), F.array(span))
        return F.when(overlaps, state(at["full"], at["part"], F.array(merge(last, span)))).otherwise(moved)

    def merged(known: Column) -> Column:
        followers = F.arrays_zip(F.transform(known, lambda s: s["end"]).alias("end"), F.slice(F.transform(known, lambda s: s["start"]), F.lit(2), F.size(known)).alias("start"))
        folded = F.aggregate(known, state(many, one, one), step, lambda at: F.concat(F.flatten(at["full"]), at["part"], at["last"]))
        return F.when(F.exists(followers, lambda s: s["start"] < s["end"]), folded).otherwise(known)

    return once(spans, merged)


def holds_any(text: Column, words: list[str]) -> Column:
    """Whether a text contains one of a few words: far cheaper than an expression of alternatives."""
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(text, w))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted, disjoint ``spans`` (start, end, put) replaced by its ``put``.

    The text is first cut into stretches with a chunk of spans each, as finding a character means counting from the start.
    """

    def fill(known: Column) -> Column:
        end_before = lambda i: F.coalesce(F.get(known, i - 1)["end"], F.lit(0))

        def stretch(chunk: Column, c: Column) -> Column:
            begin = F.when(c == 0, F.lit(0)).otherwise(end_before(c * CHUNK))

            def put(own: Column) -> Column:
                def piece(s: Column, i: Column) -> Column:
                    after = F.when(i == 0, begin).otherwise(F.get(chunk, i - 1)["end"])
                    return F.concat(F.substring(own, after - begin + 1, s["start"] - after), s["put"])

                return F.array_join(F.transform(chunk, piece), "")

            return once(F.substring(text, begin + 1, _last(chunk)["end"] - begin), put)

        tail = F.substring(text, _last(known)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(_chunks(known), stretch), ""), tail)

    return once(spans, lambda known: F.when(F.size(known) > 0, fill(known)).otherwise(text))
