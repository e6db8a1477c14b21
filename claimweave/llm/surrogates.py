"""Replacing personal data by surrogates of the same kind.

Mail addresses, phone, card, social security and account numbers, network
addresses, access tokens and titled names are found by pattern.  A keyed hash
of what was found decides each character of its surrogate, so the same entity
gets the same surrogate everywhere and nobody without the key can tell one from
the other.  Surrogates keep the entity's kind, length, separators, case and
script; names keep title and gender; card and account numbers keep valid check
digits.  A name is replaced part by part, so a surname has one surrogate with
and without a given name, and where it stands alone later in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.llm.tables import checkpointed

_MALE = "Mr|Herr|Monsieur|Señor|Г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Г-жа"
# Patterns of the kinds of entity; the first that fits decides.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "address6": (r"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                 r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"),
    "access": r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "token": r"(?<![A-Za-z0-9])(?=[0-9a-f]*[0-9])[0-9a-f]{32,}(?![A-Za-z0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Groups of three and four digits, groups of two, a long last group, and international numbers without separators.
    "phone": (r"(?<![\d+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
              r"|(?:\+\d{1,3}[ .-]?(?:\(0\))?\d|0\d)(?:[ .-]\d{2}){4}"
              r"|\+\d{1,3}[ .-]\(?\d{2,5}\)?[ ./-]\d{5,8}|\+\d{8,15})(?!\d)"),
    "name": rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Country code of a phone number: what stands before a separator, or else by the numbering plan.
_COUNTRY = (r"^\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
# Texts without a digit, a mail sign or a title hold no entity.
_SIGN = rf"[0-9@]|(?:{_MALE}|{_FEMALE})\.? "
# Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul"),
    ("latin", "female"): ("Alice", "Clara", "Diana", "Elena", "Eva", "Greta", "Helen", "Julia", "Laura", "Maria", "Nina", "Sara"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел", "Юрий"),
    ("cyrillic", "female"): ("Алла", "Вера", "Дарья", "Елена", "Зоя", "Ирина", "Лидия", "Мария", "Нина", "Ольга"),
}


# Times that a given name tries to find a free one in the list.
LISTED_ATTEMPTS = 4


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest."""
    place = (at * 4) % 60 + 1 if isinstance(at, int) else ((at * 4) % 60 + 1).cast("int")
    return F.conv(F.substring(digest, place, 4), 16, 10).cast("int")


def _keyed(key: str, parts: list[Column]) -> Column:
    """Keyed digest of some strings, hashed twice so that nothing can be appended."""
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat_ws("\u0001", F.lit(key), *parts), 256)), 256)


def _scrambled(text: Column, key: str, parts: list[Column], fixed: Column | int = 0) -> Column:
    """``text`` with letters and digits after the first ``fixed`` characters replaced within their script and case."""
    def letter(c: Column, i: Column) -> Column:
        n = _number(_keyed(key, [*parts, i.cast("string")]), 0)
        return (F.when(i < fixed, c).when(c.rlike("[0-9]"), (n % 10).cast("string"))
                .when(c.rlike(r"\p{IsCyrillic}"), F.substring(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), n % 27 + 1, 1))
                .when(c.rlike(r"\p{IsGreek}"), F.substring(F.lit("αβγδεζηθικλμνξοπρστυφχψω"), n % 24 + 1, 1))
                .when(c.rlike(r"\p{L}"), F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, 1))
                .otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike(r"\p{Lu}"), F.upper(letter(c, i))).otherwise(letter(c, i))), "")


def _digit_sum(number: Column) -> Column:
    """Sum of the digits of a card number, every second one from the right doubled; a multiple of 10 for real cards."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    weighed = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def _card(entity: Column, scrambled: Column) -> Column:
    """A scrambled card number with a last digit that makes it valid."""
    rest = F.left(scrambled, F.length(entity) - 1)
    return F.concat(rest, ((10 - _digit_sum(F.concat(rest, F.lit("0"))) % 10) % 10).cast("string"))


def _account(scrambled: Column) -> Column:
    """A scrambled account number with check digits, third and fourth, that make it valid."""
    rest = F.substring(scrambled, F.lit(5), F.length(scrambled))
    code = F.concat(F.replace(rest, F.lit(" ")), F.left(scrambled, F.lit(2)), F.lit("00"))
    left = F.aggregate(F.split(code, ""), F.lit(0), lambda n, c: (
        n * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("int")) % 97)
    return F.concat(F.left(scrambled, F.lit(2)), F.lpad((98 - left).cast("string"), 2, "0"), rest)


def kind_of(entity: Column) -> Column:
    """Kind of what a pattern found; null for long numbers that are no card, like lists of years.

    A surname that stands alone has the kind ``name`` too.
    """
    found = F
    for kind, pattern in PATTERNS.items():
        if kind == "card":
            # A number with a wrong check digit may still be a phone number dialled with leading zeros.
            found = found.when(entity.rlike(f"^(?:{pattern})$"), F.when(_digit_sum(entity) % 10 == 0, kind)
                               .when(entity.rlike("^00[1-9][0-9 -]{9,16}$"), "phone"))
        else:
            found = found.when(entity.rlike(f"^(?:{pattern})$"), kind)
    return found.otherwise("name")


def parts_of(entity: Column) -> Column:
    """``(kind, part)`` of each part of an entity with a surrogate of its own: a name's given name and surname, or all of it."""
    words, kind = F.split(entity, " "), kind_of(entity)
    gender = F.when(entity.rlike(f"^(?:{_MALE})\\.? "), "male").otherwise("female")
    part = lambda kind, text: F.struct(kind.alias("kind"), text.alias("part"))
    surname = part(F.lit("surname"), F.element_at(words, -1))
    return (F.when(kind.isNull(), F.array().cast("array<struct<kind:string,part:string>>"))
            .when(kind != "name", F.array(part(kind, entity)))
            .when(F.size(words) > 2, F.array(part(gender, F.get(words, F.lit(1))), surname)).otherwise(F.array(surname)))


def surrogate(kind: Column, part: Column, key: str, attempt: Column) -> Column:
    """Surrogate of a part of an entity; another ``attempt`` gives another one.

    A token of hexadecimal digits stays one, network addresses lie in private
    ranges, phone numbers keep their country code, card and account numbers
    their first characters, mail addresses their top domain.  Given names come
    from a list of their gender and script; those that find no free name there
    are scrambled like surnames.
    """
    seed = [attempt.cast("string"), part]
    digest = _keyed(key, seed)
    script = F.when(part.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    scrambled = lambda fixed=0: _scrambled(part, key, seed, fixed)
    listed = F.coalesce(*(F.when((script == s) & (kind == g), F.element_at(
        F.array(*map(F.lit, names)), _number(digest, 0) % len(names) + 1)) for (s, g), names in GIVEN_NAMES.items()))
    hexadecimal = F.substring(F.concat(digest, _keyed(key, [digest]), _keyed(key, [digest, digest])), F.lit(1), F.length(part))
    address = F.concat_ws(".", F.lit("10"), *((_number(digest, i) % 256).cast("string") for i in range(3)))
    address6 = F.concat_ws(":", F.lit("fd00"), *(F.substring(digest, 4 * i + 1, 4) for i in range(7)))
    domain = F.concat(F.lit("."), F.substring_index(part, ".", -1))
    email = F.concat(_scrambled(F.left(part, F.length(part) - F.length(domain)), key, seed), domain)
    made = {"email": email, "address": address, "address6": address6, "access": scrambled(4), "token": hexadecimal,
            "account": _account(scrambled(2)), "card": _card(part, scrambled(1)), "security": scrambled(),
            "phone": scrambled(F.length(F.regexp_extract(part, _COUNTRY, 0))), "surname": scrambled()}
    found = F.when(kind.isin("male", "female"), F.when(attempt < LISTED_ATTEMPTS, listed).otherwise(scrambled()))
    for name, column in made.items():
        found = found.when(kind == name, column)
    return found


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``(kind, part, surrogate, attempt)`` of different parts, all surrogates of a kind different and none a real part.

    Where surrogates clash, the smallest part keeps its own and the others try
    again, until none clash.  Given names are few, so a surrogate may be
    somebody else's real given name, but never one's own.
    """
    kind, part, attempt = F.col("kind"), F.col("part"), F.col("attempt")
    made = checkpointed(parts.select("kind", "part", F.lit(0).alias("attempt"))
                        .withColumn("surrogate", surrogate(kind, part, key, attempt)))
    real = made.filter(~kind.isin("male", "female")).select("kind", part.alias("surrogate"), F.lit(True).alias("real"))
    while True:
        keepers = made.groupBy("kind", "surrogate").agg(F.min("part").alias("keeper"))
        clash = (part != F.col("keeper")) | F.col("real").isNotNull() | (part == F.col("surrogate"))
        judged = checkpointed(made.join(keepers, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                              .select("kind", "part", "attempt", "surrogate", clash.alias("clash")))
        if judged.filter("clash").isEmpty():
            return made.select("kind", "part", "surrogate", "attempt")
        moved = judged.select("kind", "part", (attempt + F.col("clash").cast("int")).alias("attempt"), "surrogate", "clash")
        made = checkpointed(moved.select("kind", "part", "attempt", F.when(F.col("clash"), surrogate(kind, part, key, attempt))
                                         .otherwise(F.col("surrogate")).alias("surrogate")))


def _with_entities(texts: DataFrame) -> DataFrame:
    """``texts`` with what the patterns find in each, the pattern used, and the parts of each find.

    A document that names somebody is searched for that surname alone too.
    """
    text, none = F.col("text"), F.array().cast("array<string>")
    first = F.coalesce(F.when(text.rlike(_SIGN), F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))), none)
    rows = texts.withColumn("found", first)
    names = F.filter("found", lambda e: e.rlike(f"^(?:{PATTERNS['name']})$"))
    rows = rows.withColumn("surnames", F.array_join(F.array_distinct(F.transform(names, lambda e: F.element_at(F.split(e, " "), -1))), "|"))
    alone = F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}'-])(?:"), "surnames", F.lit(r")(?![\p{L}'-])"))
    rows = rows.withColumn("pattern", F.when(F.col("surnames") != "", alone).otherwise(ANY_ENTITY))
    rows = rows.withColumn("found", F.when(F.col("surnames") != "", F.regexp_extract_all(text, F.col("pattern"), F.lit(0)))
                           .otherwise(F.col("found")))
    return rows.withColumn("parts", F.transform("found", parts_of)).drop("surnames")


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_entities, text)``, one row per row of ``docs``, entities replaced in the text.

    Texts without entities are unchanged, a null text stays null; ids may be
    null or repeated, and equal texts are changed alike.  Surrogates are made
    in place from the key; only the few that clashed and had to try again are
    brought to the documents that hold them.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    held = (_with_entities(rows.select("text")).select(F.xxhash64("text").alias("row_hash"), F.flatten("parts").alias("parts"))
            .select("row_hash", F.inline(F.array_distinct("parts"))))
    retried = checkpointed(assign_surrogates(held.select("kind", "part").distinct(), key).filter("attempt > 0"))
    named = F.concat_ws(":", "kind", "part")
    special = (held.distinct().join(retried, ["kind", "part"]).groupBy("row_hash")
               .agg(F.map_from_entries(F.collect_list(F.struct(named.alias("named"), "surrogate"))).alias("special")))
    rows = _with_entities(rows.withColumn("row_hash", F.xxhash64("text")).join(special, "row_hash", "left"))

    def replaced(entity: Column, parts: Column) -> Column:
        made = F.transform(parts, lambda p: F.coalesce(F.element_at("special", F.concat_ws(":", p["kind"], p["part"])),
                                                       surrogate(p["kind"], p["part"], key, F.lit(0))))
        titled = entity.rlike(f"^(?:{PATTERNS['name']})$")
        return (F.when(F.size(parts) == 0, entity).when(titled, F.concat_ws(" ", F.substring_index(entity, " ", 1), made))
                .otherwise(F.element_at(made, 1)))

    made = F.zip_with("found", "parts", replaced)
    between = F.split("text", F.col("pattern"), -1)
    text = F.array_join(F.flatten(F.zip_with(between, made, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return rows.select("doc_id", F.size(F.filter("parts", lambda p: F.size(p) > 0)).alias("n_entities"),
                       F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"))
