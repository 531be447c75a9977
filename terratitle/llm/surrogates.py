"""Personal data replaced by surrogates of the same type and format.

E-mail addresses, telephone, card and social-security numbers, IP addresses and
names are found in whole texts.  A form of address introduces a name; from then on
each of its words is a name wherever it stands in that text.  An entity is what the
mentions have in common (a number's digits, an address in lower case, a name), so
all its mentions get the same surrogate, each in its own format.  Surrogates are
drawn with a secret key: digits for digits, and names of the same gender and
script.  Collisions are checked over the whole corpus: an entity whose surrogate
is taken, or is itself a real entity, draws again until all are distinct.

Everything runs on built-in functions, and only texts with personal data are joined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.spans import disjoint, holds_any, matches, once, replaced
from terratitle.llm.tables import free_names, read, stored, text_key

# In this order: where two kinds overlap, the first one counts.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# 16 or 19 digits in fours, 15 as 4-6-5 and 14 as 4-6-4.
CARD = (
    r"(?<![0-9.-])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}"
    r"|3[0689][0-9]{2}([ -]?)[0-9]{6}\3[0-9]{4})(?![0-9])"
)
# Three, three and four digits; any number with its country code; ten digits in a row (from 2 on: times start with 1);
# and the usual French, British, German and Russian ways to write a number within the country.
AREA_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
PHONE = (
    rf"(?=[+(0-9])(?<![0-9.])(?:{AREA_PHONE}|(?:\+|00(?=[1-9][0-9]{{0,2}}[ .-]))[1-9](?:[ .()-]{{0,2}}[0-9]){{7,14}}|[2-9][0-9]{{9}}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|\(?0[1-9][0-9]{1,3}\)?[ -][0-9]{3,4} ?[0-9]{3,4}"
    r"|8[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}-[0-9]{2}-[0-9]{2})(?![0-9])"
)
# Country codes of one and two digits; all others have three.
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
IP = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
# The form of address tells the gender; up to four capitalised words follow, with initials and particles between them.
SIR = ["Mr", "Mr.", "Herr", "Monsieur", "Señor", "Sr.", "Господин"]
MADAM = ["Mrs", "Mrs.", "Ms", "Ms.", "Miss", "Frau", "Madame", "Señora", "Sra.", "Госпожа"]
NAME = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{Lu}))++"
BETWEEN = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|la|las|los|du|di|da|dos|zu|y|e) ?)*+"


def _after(titles: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, titles))}) "


KINDS = {
    "email": EMAIL,
    "card": CARD,
    "phone": PHONE,
    "social": SOCIAL,
    "ip": IP,
}
NAMES = "surname", "male", "female"  # in this order: a word that is a surname once is one in the whole text

# Given names and syllables of invented surnames, by script.
GIVEN = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Tomas", "Victor"],
    ("female", "latin"): ["Alice", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Ines", "Julia", "Laura", "Maria", "Nora", "Olivia", "Rosa", "Vera"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан", "Тимур"],
    ("female", "cyrillic"): ["Алина", "Белла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Раиса", "Софья"],
}
SYLLABLES = {
    "latin": ["ba", "del", "fo", "gri", "hen", "ka", "lor", "mi", "nov", "pe", "ras", "sti", "tol", "ur", "ven", "zam"],
    "cyrillic": ["ба", "дел", "фо", "гри", "хен", "ка", "лор", "ми", "нов", "пе", "рас", "сти", "тол", "ур", "вен", "зам"],
}
MENTIONS = "array<struct<start:int,rank:int,end:int,kind:string,whole:string>>"


def _introduced(text: Column) -> Column:
    """The words of all names after a form of address: arrays ``surname``, ``male`` and ``female``."""

    def full(titles: list[str]) -> Column:
        found = F.regexp_extract_all(text, F.lit(f"{_after(titles)}({BETWEEN}{NAME}(?: {BETWEEN}{NAME}){{0,3}})"), F.lit(1))
        return F.transform(found, lambda name: F.regexp_extract_all(name, F.lit(NAME), F.lit(0)))

    given = lambda names: F.flatten(F.transform(names, lambda words: F.slice(words, F.lit(1), F.size(words) - 1)))
    last = lambda names: F.transform(names, lambda words: F.element_at(words, -1))
    return once(
        F.struct(full(SIR).alias("sir"), full(MADAM).alias("madam")),
        lambda n: F.struct(
            F.array_distinct(F.concat(last(n["sir"]), last(n["madam"]))).alias("surname"),
            F.array_distinct(given(n["sir"])).alias("male"),
            F.array_distinct(given(n["madam"])).alias("female"),
        ),
    )


def _named(text: Column, rank: int) -> Column:
    """Every mention of an introduced name's words in the text, as ``mentions`` lists them."""

    def places(known: Column) -> Column:
        words = F.array_distinct(F.concat(*[known[kind] for kind in NAMES]))
        longest_first = F.transform(F.array_sort(F.transform(words, lambda w: F.struct(-F.length(w), w.alias("word")))), lambda w: w["word"])
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(longest_first, "|"), F.lit(r")(?![\p{L}\p{M}])"))
        kind = lambda word: F.coalesce(*[F.when(F.array_contains(known[kind], word), F.lit(kind)) for kind in NAMES])
        found = F.transform(
            matches(text, pattern),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), kind(m["part"]).alias("kind"), m["part"].alias("whole")
            ),
        )
        return F.when(F.size(words) > 0, found)

    return F.when(holds_any(text, [f"{title} " for title in SIR + MADAM]), once(_introduced(text), places))


def mentions(text: Column) -> Column:
    """The personal data of a text: a sorted array of disjoint (start, rank, end, kind, whole).

    Where two kinds overlap, the one that starts first counts, and then the one listed first.
    """

    def of(rank: int, kind: str) -> Column:
        found = F.transform(
            matches(text, KINDS[kind]),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["part"].alias("whole")
            ),
        )
        likely = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9][0-9.() -]{6}")
        return F.when(likely & text.rlike(KINDS[kind]), found)

    none = F.from_json(F.lit("[]"), MENTIONS)
    each = [*[of(rank, kind) for rank, kind in enumerate(KINDS)], _named(text, len(KINDS))]
    every = F.array_sort(F.flatten(F.array(*[F.coalesce(found, none) for found in each])))
    return disjoint(every, MENTIONS, lambda last, later: last)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _within_country(phone: Column) -> Column:
    """A telephone number's digits without country code and leading zero."""
    abroad = F.regexp_replace(_digits(phone), rf"^(?:00)?(?:{COUNTRY})0?", "")
    return (
        F.when(phone.rlike(f"^(?:{AREA_PHONE})$") | phone.startswith("8"), F.right(_digits(phone), F.lit(10)))
        .when(phone.rlike(r"^(?:\+|00)"), abroad)
        .otherwise(F.regexp_replace(_digits(phone), "^0", ""))
    )


def entity(kind: Column, whole: Column) -> Column:
    """What mentions of the same person or account share: a telephone number within its country, for example."""
    return (
        F.when(kind == "email", F.lower(whole))
        .when(kind == "phone", _within_country(whole))
        .when(kind.isin("card", "social"), _digits(whole))
        .otherwise(whole)
    )


def draw(kind: Column, value: Column, attempt: int, key: str) -> Column:
    """A surrogate entity of the same kind; other attempts give other ones."""
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.lit(str(attempt))), 256)

    def number(place: int, base: int) -> Column:
        return F.pmod(F.xxhash64(code, F.lit(place)), F.lit(base))

    def pick(names: list[str], place: int) -> Column:
        return F.element_at(F.array(*[F.lit(n) for n in names]), (number(place, len(names)) + 1).cast("int"))

    # Every attempt makes names longer, so there is always a free one.
    def given(gender: str, script: str) -> Column:
        return F.concat_ws("-", *[pick(GIVEN[gender, script], place) for place in range(attempt + 1)])

    def surname(script: str) -> Column:
        return F.initcap(F.concat(*[pick(SYLLABLES[script], place) for place in range(attempt + 4)]))

    def in_script(name) -> Column:
        return F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))

    address = F.concat_ws(".", *[(number(place, size) + 1).cast("string") for place, size in enumerate((223, 254, 254, 254))])
    digits = F.concat(*[F.lpad(number(place, 10**8).cast("string"), 8, "0") for place in range(3)])
    mail = F.concat(F.lower(pick(GIVEN["female", "latin"] + GIVEN["male", "latin"], 0)), F.lit("."), F.substring(code, 1, 12), F.lit("@example.com"))
    return (
        F.when(kind == "email", mail)
        .when(kind == "ip", address)
        .when(kind == "male", in_script(lambda script: given("male", script)))
        .when(kind == "female", in_script(lambda script: given("female", script)))
        .when(kind == "surname", in_script(surname))
        .otherwise(F.left(digits, F.length(value)))
    )


def surrogate_map(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct entities; surrogates are distinct and none is an entity itself."""
    settled, attempt = None, 0
    names = entities.select("kind", F.col("value").alias("surrogate"))
    waiting = entities.select("kind", "value")
    while True:
        drawn = waiting.withColumn("surrogate", draw(F.col("kind"), F.col("value"), attempt, key))
        taken = names if settled is None else names.union(settled.select("kind", "surrogate"))
        winners = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        won = stored(winners.select("kind", "value", "surrogate"), "surrogates")
        settled = won if settled is None else settled.union(won)
        waiting = stored(waiting.join(won, ["kind", "value"], "left_anti"), "surrogates")
        if waiting.isEmpty():
            return settled
        attempt += 1


def in_format(kind: Column, whole: Column, surrogate: Column) -> Column:
    """A surrogate written as the mention is: its digits take the places of the mention's last digits."""
    letters = F.split(whole, "")
    count = lambda part: F.length(_digits(part))
    digit = lambda c, i: F.substring(surrogate, F.length(surrogate) - count(F.substring(whole, i + 1, F.length(whole))) + 1, F.lit(1))
    new = lambda c, i: F.when(c.rlike("[0-9]") & (count(F.substring(whole, i + 1, F.length(whole))) <= F.length(surrogate)), digit(c, i)).otherwise(c)
    upper = (F.upper(whole) == whole) & (kind == "email")
    return F.when(kind.isin("card", "phone", "social"), F.array_join(F.transform(letters, new), "")).otherwise(
        F.when(upper, F.upper(surrogate)).otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``replaced``, the number of mentions.

    NULL and empty texts stay as they are, with zero mentions; repeated rows get
    the same text, and texts of any length are searched whole.  The same key gives
    the same surrogates for the same corpus.  Of the other columns only one named
    ``replaced`` is lost.
    """
    key_1, key_2 = text_key(F.col("text"))
    *keys, listed = free_names(docs, "key_1", "key_2", "changes")
    columns = [c for c in docs.columns if c != "replaced"]
    found = stored(
        docs.select(key_1.alias(keys[0]), key_2.alias(keys[1]), mentions(F.col("text")).alias("found"))
        .where(F.size("found") > 0)
        .groupBy(keys)
        .agg(F.first("found").alias("found"))
        .select(*keys, F.explode("found").alias("m"))
        .select(*keys, "m.*", entity(F.col("m.kind"), F.col("m.whole")).alias("value")),
        "surrogates",
    )
    drawn = surrogate_map(found.select("kind", "value").distinct(), key)
    put = F.struct("start", "end", in_format(F.col("kind"), F.col("whole"), F.col("surrogate")).alias("put"))
    changes = found.join(drawn, ["kind", "value"]).groupBy(keys).agg(F.array_sort(F.collect_list(put)).alias(listed))
    return (
        docs.withColumns({keys[0]: key_1, keys[1]: key_2})
        .join(changes, keys, "left")
        .withColumn("text", F.when(F.col(listed).isNotNull(), replaced(F.col("text"), F.col(listed))).otherwise(F.col("text")))
        .select(*columns, F.coalesce(F.size(listed), F.lit(0)).alias("replaced"))
    )


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; the key is fixed here so that runs agree."""
    return replace_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"), "corpus")
