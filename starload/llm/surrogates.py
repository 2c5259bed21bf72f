"""Replacement of personal data by surrogates.

Detected entities are replaced by made-up ones of the same type and form: a
phone number keeps its punctuation, an e-mail address its pattern of letters
and digits in their script, a card number gets a valid check digit, and a name after a
title the gender that the title shows.  A secret key decides the surrogate, so
an entity gets the same one wherever and in whatever form it occurs, and nobody
without the key can trace it back.  No two entities share a surrogate, and no
surrogate is itself an entity of the corpus: those that clash are drawn anew.

A name that follows a title somewhere in a document is replaced wherever it
stands in that document, with or without a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_root

MALE = r"Mr|Sir|Herr|Herrn|Señor|Sr(?=\.)|Monsieur|Господин"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Madame|Mme|Госпожа"
ANY_GENDER = "Dr|Doctor|Prof|Professor"
_TITLE = rf"(?:{MALE}|{FEMALE}|{ANY_GENDER})(?!\p{{L}})"
#: A genitive 's is not part of a name.
_NAME = rf"(?!{_TITLE})\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:['’-](?!s(?!\p{{L}}))[\p{{L}}\p{{M}}]++)*+"
_INITIALS = r"(?:\p{Lu}\.-?)+(?!\p{L})"
#: Words between a title and a name, or between names, that stay.
_BETWEEN = r"(?:(?:von|vom|van|der|den|de|del|della|di|da|du|dos|la|le|zu|zur|bin|al|Dr\.|Prof\.) )*+"

#: What counts as an entity, by type and in order of precedence.
PATTERNS = {
    # Runs start at their first character and are never taken apart again, so long ones without an @ cost one pass.
    "email": r"(?<![\p{L}\p{N}_%+-])(?<![\p{L}\p{N}_%+-]\.)[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+"
             r"@(?:[\p{L}\p{N}-]{1,63}\.){1,20}\p{L}{2,63}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "ip6": r"(?<![\p{L}\d:])(?=[\p{L}:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}(?![\p{L}\d:])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "insured": r"(?<![\p{L}\d-])\d{3}-\d\d-\d{4}(?![\p{L}\d-])",
    "card": r"(?<![\p{L}\d])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\d])",
    "phone": r"(?<![\p{L}\d])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\)|0\d{1,3})[ .-]\d{3,4}[ .-]\d{3,4}"
             r"|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"  # without a country code: North American groups only
             r"|\+\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ ./-]?\d){6,14}"  # any groups after a country code
             r"|0\d(?:[ .-]?\d\d){4}|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}"  # groups of two
             r"|(?:\(0\d{1,4}\)|0\d{1,4})[ /-]{1,3}\d{5,8}|0[1-9]\d{7,10})(?![\p{L}\d])",  # one long group
    "person": rf"(?<!\p{{L}}){_TITLE}\.?(?: {_BETWEEN}(?:{_INITIALS}|{_NAME}))+",
}
ANY = "|".join(PATTERNS.values())
#: Quick to test and true of every text with an entity.
HINT = rf"@|\d[ .)-]{{0,2}}\d|(?:{MALE}|{FEMALE}|{ANY_GENDER})\.? \p{{L}}"

ATTEMPTS = 20

#: Given names by gender and script, and syllables that family names are made of.
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Nils Oscar Paul",
    ("female", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helen Ines Julia Karin Laura Maria Nora Olga Paula",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл",
    ("female", "cyrillic"): "Алла Вера Галина Дарья Елена Зоя Инна Лидия",
}
SYLLABLES = {"latin": "bar cor dal fen gar hol kes lan mor nel pas rin sol tam ver win",
             "cyrillic": "бар вен гор дал зор кам лен мор"}


def _drawn(key: str, turn: Column, below: int) -> Column:
    """A number under ``below`` that the key, the entity, its attempt and ``turn`` decide."""
    drawn = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", "attempt", turn), 256)
    return (F.conv(F.substring(drawn, 1, 12), 16, 10).cast("long") % below).cast("int")


def _pick(words: str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words.split())), number + 1)


def _digits(key: str, count: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _drawn(key, i, 10).cast("string")), "")


def _with_check_digit(body: Column) -> Column:
    """``body`` and the digit that makes its Luhn sum a multiple of ten."""
    def weighted(i: Column) -> Column:
        digit = F.substring(body, F.length(body) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), lambda so_far, i: so_far + weighted(i))
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _local_part(key: str) -> Column:
    """The part of an address before @, with other letters and digits in the same places."""
    def other(char: Column, at: Column) -> Column:
        return (F.when(char.rlike(r"\p{N}"), _drawn(key, at, 10).cast("string"))
                .when(char.rlike(r"\p{IsCyrillic}"), F.substring(F.lit("абвгдежзиклмнопрстуф"), _drawn(key, at, 20) + 1, F.lit(1)))
                .when(char.rlike(r"\p{L}"), F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _drawn(key, at, 26) + 1, F.lit(1)))
                .otherwise(char))

    # Each new attempt adds a letter, so short addresses don't run out of surrogates.
    more = F.concat(F.split_part("identity", F.lit("@"), F.lit(1)), F.repeat(F.lit("x"), F.col("attempt")))
    return F.array_join(F.transform(F.split(more, ""), other), "")


def _surrogate(key: str) -> Column:
    """The surrogate for ``kind``, ``identity`` and ``attempt``: digits for numbers, else the text itself."""
    length = F.length("identity")
    cyrillic = F.col("identity").rlike(r"\p{IsCyrillic}")
    names = F.lit(None).cast("string")
    for (gender, script), pool in GIVEN.items():
        turns = F.sequence(F.lit(0), F.col("attempt"))  # Anna, then Anna-Laura, and so on
        name = F.array_join(F.transform(turns, lambda i: _pick(pool, _drawn(key, i, len(pool.split())))), "-")
        names = F.when((F.col("kind") == gender) & (cyrillic if script == "cyrillic" else ~cyrillic), name).otherwise(names)
    turns = F.sequence(F.lit(0), F.col("attempt") + 2)
    family = F.when(cyrillic, F.array_join(F.transform(turns, lambda i: _pick(SYLLABLES["cyrillic"], _drawn(key, i, 8))), "")) \
        .otherwise(F.array_join(F.transform(turns, lambda i: _pick(SYLLABLES["latin"], _drawn(key, i, 16))), ""))
    return (F.when(F.col("kind") == "email", F.concat(_local_part(key), F.lit("@mail"), _drawn(key, F.lit("host"), 1000), F.lit(".example.com")))
            .when(F.col("kind") == "ip", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_drawn(key, i, 254) + 1).cast("string")), "."))
            .when(F.col("kind") == "card", _with_check_digit(_digits(key, length - 1)))
            .when(F.col("kind") == "phone", _digits(key, length))
            .when(F.col("kind") == "family", F.initcap(family))
            .when(F.col("kind") == "initials", F.array_join(F.transform(F.sequence(F.lit(0), F.col("attempt")), lambda i: F.concat(
                F.upper(F.substring(F.when(cyrillic, "абвгдежзиклмнопрстуф").otherwise("abcdefghijklmnopqrst"), _drawn(key, i, 20) + 1, F.lit(1))), F.lit("."))), ""))
            .otherwise(names))


def _gender(said: Column) -> Column:
    return F.when(said.rlike(rf"^(?:{MALE})(?!\p{{L}})"), "male").otherwise("female")


def _names(text: Column) -> Column:
    """(name, kind) for the names that follow titles in a text."""
    def parts(said: Column) -> Column:
        words = F.split(said, " ")
        return F.transform(words, lambda word, at: F.struct(
            word.alias("name"), F.when(at == F.size(words) - 1, "family").otherwise(_gender(said)).alias("kind"), at.alias("at")))

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0)), parts))
    return F.filter(found, lambda n: (n["at"] > 0) & n["name"].rlike(r"^\p{Lu}[\p{L}\p{M}'’-]+$"))


def _entities(names: Column) -> Column:
    """The pattern of all entities of a text in which ``names`` follow titles."""
    forms = F.array_distinct(F.flatten(F.transform(names, lambda n: F.array(n["name"], F.upper(n["name"])))))
    again = F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?=s?(?!\p{L}))"))
    return F.when(F.size(names) > 0, again).otherwise(F.lit(ANY))


def _mentions(docs: DataFrame) -> DataFrame:
    """(__text_key, at, part, said, kind, identity): entities in the order of each text, people word by word.

    Titles and words like "von" are parts without a kind.
    """
    said = F.col("said")
    kind = F.when(said.contains("@"), "email").when(said.rlike(rf"^(?:{PATTERNS['ip']})$"), "ip") \
        .when(said.rlike(rf"^(?:{PATTERNS['card']})$"), "card").when(said.rlike(r"\d"), "phone") \
        .when(said.rlike(rf"^{_TITLE}\.? "), "person").otherwise("again")
    whole = docs.select("__text_key", "__names", F.posexplode(
        F.regexp_extract_all("text", F.col("__entities"), F.lit(0))).alias("at", "said")).withColumn("kind", kind)
    first = F.filter("__names", lambda n: F.lower(n["name"]) == F.lower("said"))[0]["kind"]
    parts = (whole.withColumn("kind", F.when(F.col("kind") == "again", first).otherwise(F.col("kind")))
             .withColumn("gender", _gender(said))
             .withColumn("words", F.when(F.col("kind") == "person", F.split("said", " ")).otherwise(F.array("said")))
             .select("__text_key", "at", "kind", "gender", F.size("words").alias("n"), F.posexplode("words").alias("part", "said")))
    exact = F.when(F.col("kind") != "person", F.col("kind")).when((F.col("part") == 0) | said.rlike(rf"^{_BETWEEN.replace(' ', '')}$"), None) \
        .when(said.rlike(rf"^{_INITIALS}$"), "initials").when(F.col("part") == F.col("n") - 1, "family").otherwise(F.col("gender"))
    identity = F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("said", r"\D", "")).otherwise(F.lower("said"))
    return parts.select("__text_key", "at", "part", "said", exact.alias("kind"), identity.alias("identity"))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct (kind, identity); no surrogate occurs twice or as an identity.

    Each round draws anew for those that clash with an entity or with a
    surrogate given before.  Names grow with each attempt.  Numbers can't, so after
    ``ATTEMPTS`` rounds a number may get a surrogate that is itself in the
    corpus, though never one that another number has.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    first = F.row_number().over(Window.partitionBy("kind", "clash").orderBy("attempt", "identity"))
    taken = entities.select("kind", F.col("identity").alias("clash"), F.lit(True).alias("real"))
    while True:
        drawn = drawn.withColumn("surrogate", _surrogate(key)).withColumn("clash", F.lower("surrogate"))
        drawn = (drawn.withColumn("again", first > 1).join(taken, ["kind", "clash"], "left")
                 .withColumn("again", F.col("again") | (F.col("real").isNotNull() & (F.col("attempt") < ATTEMPTS))).drop("clash", "real").checkpoint())
        if drawn.filter("again").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        drawn = drawn.select("kind", "identity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _in_form(said: Column, digits: Column) -> Column:
    """``said`` with its digits replaced by ``digits`` in turn."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))
    return F.aggregate(F.split(said, ""), start, lambda so_far, char: F.when(
        char.rlike(r"\d"), F.struct(F.concat(so_far["out"], F.substring(digits, so_far["used"] + 1, F.lit(1))).alias("out"),
                                    (so_far["used"] + 1).alias("used"))
    ).otherwise(F.struct(F.concat(so_far["out"], char).alias("out"), so_far["used"].alias("used"))), lambda end: end["out"])


def replace_entities(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``; all other columns stay.

    ``count_as`` names a column to add with the number of entities replaced.
    Texts without entities, null ones among them, are passed through unread by
    the joins.  Repeated rows get equal texts.
    """
    shared_root(docs.sparkSession)
    columns = [c for c in docs.columns if c != count_as]
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    found = docs.select(*columns).filter(hinted).withColumn("__text_key", F.md5("text"))
    found = found.withColumn("__names", _names(F.col("text"))).withColumn("__entities", _entities(F.col("__names")))
    mentions = _mentions(found).distinct().checkpoint()
    table = surrogate_table(mentions.filter("kind is not null").select("kind", "identity").distinct(), key)
    said = F.when(F.col("kind").isin("card", "phone"), _in_form(F.col("said"), F.col("surrogate"))) \
        .otherwise(F.coalesce("surrogate", "said"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "part", said.alias("new"))))
    spoken = (mentions.join(table, ["kind", "identity"], "left").groupBy("__text_key", "at")
              .agg(F.array_join(F.transform(ordered, lambda p: p["new"]), " ").alias("new"))
              .groupBy("__text_key").agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("__said")))
    between = F.split("text", F.col("__entities"), -1)
    text = F.array_join(F.zip_with(between, F.col("__said"), lambda b, s: F.concat(b, F.coalesce(s["new"], F.lit("")))), "")
    changed = (found.join(spoken, "__text_key", "left")
               .withColumn("text", F.when(F.col("__said").isNull(), F.col("text")).otherwise(text)))
    count = [] if count_as is None else [F.coalesce(F.size("__said"), F.lit(0)).cast("int").alias(count_as)]
    none = [] if count_as is None else [F.lit(0).alias(count_as)]
    return changed.select(*columns, *count).union(docs.filter(~hinted).select(*columns, *none))
