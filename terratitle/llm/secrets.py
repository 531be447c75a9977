"""Secrets in documents: credentials, access keys and long hexadecimal strings.

Each rule is a regular expression.  From it a Boolean trigram query is derived:
the trigrams that a match must contain, as alternatives of sets.  An inverted
index lists, for each trigram in these queries, the texts that hold it; postings
are intersected by text, and only candidates are verified with the expression.
Rules from which no trigram follows scan every text.

Everything runs on built-in functions.  Documents are never shuffled while the
candidates are few enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.spans import disjoint, matches, replaced
from terratitle.llm.tables import free_names, read, stored, text_key

BROADCAST_CANDIDATES = 1_000_000
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# A private key runs from its header to its END line.  Where that is missing (a text cut short), it runs to the end
# of the base64 lines, which may be joined by spaces or by written-out line ends.  Possessive repeats need no stack.
KEY_LINE = (
    r"""(?:\s|\\+[nr]|["'>#])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+"""
    r"""|[A-Za-z0-9+/=]{32,}+|[A-Za-z0-9+/=]++(?=[ \t\r]*+(?![^\n"'\\])))"""
)
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----"
    r"(?:(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]*PRIVATE KEY[A-Z ]*-----"
    rf"|(?:{KEY_LINE})*+)"
)

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Runs below 24 characters would be dropped anyway; asking for them here spares a match for each letter a to f.
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", PRIVATE_KEY, 27),
)


def _literals(items) -> list[str]:
    """What a sequence of parsed parts must contain, as alternative texts; U+0000 stands for anything."""
    found = [""]
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            step = [chr(value).lower()]
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            step = [chr(v).lower() for _, v in value]
        elif name == "SUBPATTERN":
            step = _literals(value[3])
        elif name == "BRANCH":
            step = [text for branch in value[1] for text in _literals(branch)]
        elif name == "MAX_REPEAT" and value[1] == 1:
            step = ["", *_literals(value[2])]
        else:
            step = ["\0"]
        longer = list(dict.fromkeys(a + b for a in found for b in step))
        found = longer if len(longer) <= MOST_ALTERNATIVES else [a + "\0" for a in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams that hold a match; None if a match can do without any."""
    texts = _literals(regex_parser.parse(pattern))
    sets = {frozenset(p[i : i + 3] for p in text.split("\0") for i in range(len(p) - 2)) for text in texts}
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, key_1, key_2), a row for each distinct text that holds the trigram."""
    low = docs.select(*text_key(F.col("text")), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("key_1", "key_2", F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(key_1, key_2, kinds): the rules whose trigram query a text satisfies, for texts that satisfy any."""
    trigrams = sorted({t for query in queries.values() for group in query for t in group})
    bit = {t: F.element_at("has", i + 1) for i, t in enumerate(trigrams)}
    has = F.array(*[F.max(F.col("trigram") == t) for t in trigrams]).alias("has")
    both, either = lambda a, b: a & b, lambda a, b: a | b
    kinds = [
        F.when(reduce(either, [reduce(both, [bit[t] for t in sorted(group)]) for group in query]), F.lit(kind))
        for kind, query in queries.items()
    ]
    held = index.groupBy("key_1", "key_2").agg(has)
    return held.select("key_1", "key_2", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with a new ``column``: an array of (start, rank, end, kind), sorted; rank is the rule's place.

    Positions count characters.  NULL and empty texts have no secrets; repeated
    rows are kept, and texts of any length are searched whole.  An earlier column
    of that name is replaced.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    marked = docs
    if queries:
        index = postings(docs, sorted({t for query in queries.values() for group in query for t in group}))
        found = stored(candidates(index, queries), "secrets")
        if found.count() <= BROADCAST_CANDIDATES:
            found = F.broadcast(found)
        key_1, key_2 = text_key(F.col("text"))
        names = free_names(docs, "key_1", "key_2", "kinds")
        marked = docs.withColumns({names[0]: key_1, names[1]: key_2}).join(found.toDF(*names), names[:2], "left")

    def spans(rank: int, rule: Rule) -> Column:
        located = F.transform(
            F.filter(matches(F.col("text"), rule.pattern, rule.group), lambda m: F.length(m["part"]) >= rule.least),
            lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")),
        )
        asked = F.array_contains(names[2], rule.kind) if rule.kind in queries else F.lit(True)
        return F.when(asked & F.col("text").rlike(rule.pattern), located)

    each = [F.coalesce(spans(rank, rule), F.from_json(F.lit("[]"), SECRETS)) for rank, rule in enumerate(rules)]
    return marked.select(*[c for c in docs.columns if c != column], F.array_sort(F.flatten(F.array(*each))).alias(column))


SECRETS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the number and places of the secrets in their whole text."""
    base = "assign", "access", "hex"
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[number(kind) for kind in base],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones by a single mark."""

    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"), F.lit(mark).alias("put"))
    (column,) = free_names(docs, "secrets")
    places = F.transform(column, lambda s: span(s["start"], s["end"]))
    joined = disjoint(places, "array<struct<start:int,end:int,put:string>>", lambda last, s: span(last["start"], F.greatest(last["end"], s["end"])))
    clean = F.when(F.size(column) > 0, replaced(F.col("text"), joined)).otherwise(F.col("text"))
    return find_secrets(docs, column=column).withColumn("text", clean).select(*docs.columns)
