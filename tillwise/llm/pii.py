"""Replacing personal data by consistent stand-ins.

Mail addresses, phone numbers, IP addresses, card and account numbers, access
tokens and names after a form of address are replaced by invented values of the
same kind and format.  What a value names is told apart from how it is written:
numbers count by their digits, mail addresses without regard to case, and names
word by word, so that "Mr Smith" and "Mr. John Smith" keep a common surname.
A stand-in depends on a secret key and on what is named alone, so it is the same
in all documents and runs.  All are checked together: if two would get the same
stand-in, or one would get a value that occurs in the corpus, it is drawn anew;
this is usual for given names, as the list of them is short.

Everything is made of built-in functions.  Only the values found travel between
tasks, and of the texts only those that contain any.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import ensure_checkpoint_dir

#: What may follow in a password without quotes.  A quote or bracket that closes
#: something around it, and signs that end a sentence, don't belong to it.
_SECRET_SIGN = (
    r"(?:[^\s\"'<,;.)]|[,;.)](?=[,;.)]{0,3}+\S)|[\"'](?=[^\s,;:.)\]}>\"'])|<(?!/?\p{L}[^<>]{0,200}>))"
)
#: One part of a name: a word with a capital (McDonald, O'Brien, Smith-Jones) or
#: initials, after words such as "de la" if there are any.
_NAME_PART = (
    r"(?:(?:van|von|de|del|di|da|du|dos)(?: (?:der|den|la|las|los))? )?"
    r"\p{Lu}(?:['’]?[\p{L}\p{M}]++(?:['’-]\p{Lu}['’]?[\p{L}\p{M}]++)*+|\.(?:-?\p{Lu}\.)*+|(?= \p{Lu}|$))"
)
_NAME = rf"\.? {_NAME_PART}(?:(?: |(?<=\.)){_NAME_PART})*+"
#: Kinds of values with the patterns that find them, the first that fits counts.
#: No pattern can start inside a longer run of its own characters, so long runs
#: are read once.
PATTERNS = {
    # First, as a part of a password can look like one of the others.
    "password": (
        r"(?<=[=:\"' ])(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?)(?![\s\"'])"
        # "The secret: nobody knows" is no secret.
        r"(?!(?<=(?i:secret|token): )\p{L}++ \p{Ll})"
        r"(?:(?<=\")(?:[^\"\\\n]|\\.)++(?=\")|(?<=')(?:[^'\\\n]|\\.)++(?=')|" + _SECRET_SIGN + "{4,}+|(?<==)" + _SECRET_SIGN + "{1,3}+)"
    ),
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?<![\p{L}\p{N}])(?:(?=[a-f]{0,31}\d)[\da-f]{32,}+|(?=[A-F]{0,31}\d)[\dA-F]{32,}+|(?:AKIA|ASIA)[\dA-Z]{16}|gh[opsu]_[\dA-Za-z]{36})(?![\p{L}\p{N}])|(?<=[Bb]earer )[\w.~+/-]{16,}+=*",
    "ip": r"(?<![\d.])(?<!(?i:version|release|build)[ :=]{1,2})(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "ip6": (
        r"(?<![\w:.])(?=[a-fA-F:]{0,30}\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
        r"|[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5}::(?:[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5})?)(?![\w:])"
    ),
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[\dA-Z]{4}){3,7}(?: ?[\dA-Z]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}+-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d{2}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])",
    "phone": (
        r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{2,4}[ /-]\d{5,8}|0\d{2,3} \d{4} \d{4})(?!\d)"
    ),
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "woman": r"(?<!\p{L})(?:Mrs|Ms|Miss(?! (?:America|Earth|International|Universe|World)\b)|Frau|Mme|Madame|Señora|Sra|Госпожа|г-жа)" + _NAME,
    "man": r"(?<!\p{L})(?:Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|г-н)" + _NAME,
    # These forms of address don't tell man and woman apart.
    "person": r"(?<!\p{L})(?:Dr|Prof)" + _NAME,
}
ANY = "|".join(PATTERNS.values())
#: Every value holds one of these, which is quick to see.
HINT = r"[\d@=]|(?i:password|passwd|pwd|secret|token|key)[\"']? ?:|(?:Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа|г-жа|Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|г-н|Dr|Prof)\.? \p{L}|[Bb]earer "
WOMEN = ["Anna", "Clara", "Elena", "Emma", "Irene", "Julia", "Laura", "Lena", "Maria", "Marta", "Nina", "Olga", "Paula", "Rosa", "Sara", "Vera"]
MEN = ["Adam", "Anton", "Boris", "Daniel", "David", "Emil", "Erik", "Felix", "Ivan", "Jonas", "Leon", "Martin", "Oskar", "Peter", "Robert", "Viktor"]
#: Calling codes of countries; all others have three digits.
CALLING_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A letter or digit of a number, except the 0 in "+44 (0)20".
_SIGN = r"(?!(?<=\()0\))[\p{L}\p{N}]"
#: Initials are exchanged within these.
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщэюя", "àáâãäåçèéêëìíîïñòóôõöøùúûüýčďěłňřśšťůźżž"]
LATIN, CYRILLIC = "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз"


def _stream(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the value and the attempt."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), value), 512)


def _formatted(value: Column, stream: Column) -> Column:
    """The value with each digit replaced by a digit and each letter by a letter
    of the same case and script; other signs stay."""
    digits = F.translate(stream, "abcdef", "012345")
    latin = F.translate(stream, "0123456789abcdef", "bcdfghjklmnprstv")
    cyrillic = F.translate(stream, "0123456789abcdef", "бвгджзклмнпрстфх")

    def other(sign: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(128)) + 1
        letter = F.when(sign.rlike(r"\p{IsCyrillic}"), F.substring(cyrillic, at, F.lit(1))).otherwise(F.substring(latin, at, F.lit(1)))
        return (
            F.when(sign.rlike(r"\p{N}"), F.substring(digits, at, F.lit(1)))
            .when(sign.rlike(r"\p{Lu}"), F.upper(letter)).when(sign.rlike(r"\p{L}"), letter).otherwise(sign)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _checksum(digits: Column) -> Column:
    """Luhn sum of a text of digits, modulo 10."""
    def weight(digit: Column, i: Column) -> Column:
        double = digit.cast("int") * (1 + i % 2)
        return F.when(double > 9, double - 9).otherwise(double)

    weights = F.transform(F.reverse(F.split(digits, "")), weight)
    return F.aggregate(weights, F.lit(0), lambda total, x: total + x) % 10


def _card(value: Column, stream: Column) -> Column:
    """A number with a valid check digit gets one with a valid check digit."""
    made = _formatted(value, stream)
    start = F.substring(made, F.lit(1), F.length(made) - 1)
    body = F.regexp_replace(start, r"\D", "")
    valid = _checksum(F.regexp_replace(value, r"\D", "")) == 0
    return F.when(valid, F.concat(start, (10 - _checksum(F.concat(body, F.lit("0")))) % 10)).otherwise(made)


def _number(stream: Column, start: int, digits: int = 2) -> Column:
    return F.conv(F.substring(stream, start, digits), 16, 10).cast("int")


def _name(word: Column, stream: Column, attempt: Column, given: list[str] | None = None) -> Column:
    """A surname, or one of the ``given`` names, in lower case and the script of
    ``word``.  Later attempts are longer, so there are always enough."""
    syllables = F.array(*[F.lit(c + v) for c in "bdgklmnprstvz" for v in "aeiou"][:64])
    parts = F.transform(
        F.sequence(F.lit(0), F.least(2 + attempt, F.lit(30))),
        lambda i: F.get(syllables, F.conv(F.substring(stream, i * 2 + 5, F.lit(2)), 16, 10).cast("int") % 64),
    )
    name = F.concat(F.array_join(parts, ""), F.lit("n"))
    if given:
        first = F.get(F.array(*[F.lit(n.lower()) for n in given]), _number(stream, 1) % len(given))
        name = F.when(attempt == 0, first).otherwise(F.concat(first, F.array_join(F.slice(parts, F.lit(1), attempt), "")))
    return F.when(word.rlike(r"\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC)).otherwise(name)


def _initials(key: str, word: Column) -> Column:
    """Each letter exchanged for another one, different letters for different ones."""
    shift = int(hashlib.sha256(key.encode()).hexdigest(), 16) % 25 + 1
    return F.translate(word, "".join(ALPHABETS), "".join(a[shift:] + a[:shift] for a in ALPHABETS))


def kind_of(value: Column) -> Column:
    """The kind of a value that the patterns found; null for a password, which
    only the text before it tells."""
    kinds = F.lit(None)
    for kind, pattern in reversed(PATTERNS.items()):
        kinds = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(kinds)
    return kinds


def _name_words(value: Column) -> Column:
    """The words of a name without the form of address."""
    return F.split(F.regexp_replace(value, r"^\S+ ", ""), r" |(?<=\.)(?=\p{Lu}\p{L})")


def _named(kind: Column, value: Column) -> Column:
    """What a value names, however it is written: an array of ``kind`` and
    ``entity``, one for each word of a name and a single one otherwise."""
    words = _name_words(value)

    def word_kind(word: Column, i: Column) -> Column:
        return (
            F.when(~word.rlike(r"^\p{Lu}"), F.lit("particle"))
            .when(word.rlike(r"^\p{Lu}(?:\.(?:-?\p{Lu}\.)*)?$"), F.lit("initials"))
            .when((i == 0) & (F.size(words) > 1), F.when(kind != "person", kind).when(word.endswith("a"), "woman").otherwise("man"))
            .otherwise(F.lit("surname"))
        )

    signs = F.array_join(F.regexp_extract_all(value, F.lit(_SIGN), F.lit(0)), "")
    entity = (
        F.when(kind.isin("mail", "ip6") | value.rlike(r"^[\dA-F]{32,}$"), F.lower(value))
        .when((kind == "phone") & ~value.startswith("+"), F.concat(F.lit("1"), signs))
        .when(kind.isin("phone", "card", "account"), signs).otherwise(value)
    )
    names = F.transform(words, lambda word, i: F.struct(word_kind(word, i).alias("kind"), F.lower(word).alias("entity")))
    # Of equal digests one may be taken for a token and one for a password.
    # Nothing is left to replace in a masked password such as "********".
    kind = (
        F.when(entity.rlike(r"^[\da-f]{32,}$"), F.lit("token"))
        .when(~entity.rlike(r"[\p{L}\p{N}]"), F.lit("particle")).otherwise(kind)
    )
    return F.when(kind.isin("woman", "man", "person"), names).otherwise(F.array(F.struct(kind.alias("kind"), entity.alias("entity"))))


def _stand_in(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    stream = _stream(key, kind, entity, attempt)
    ip = F.concat_ws(".", *[(_number(stream, 1 + 2 * i) % 254 + 1).cast("string") for i in range(4)])
    domain = F.concat(F.translate(F.substring(stream, 101, 8), "0123456789abcdef", "bcdfghjklmnprstv"), F.lit(".example.org"))
    mail = F.concat(_formatted(F.substring_index(entity, "@", 1), stream), F.lit("@"), domain)
    country = F.when(kind == "phone", F.regexp_extract(entity, CALLING_CODE, 0)).otherwise(F.substring(entity, 1, 2))
    rest = F.concat(country, _formatted(F.substring(entity, F.length(country) + 1, F.length(entity)), stream))
    return (
        F.when(kind == "mail", mail).when(kind == "ip", ip).when(kind == "card", _card(entity, stream))
        .when(kind == "woman", _name(entity, stream, attempt, WOMEN)).when(kind == "man", _name(entity, stream, attempt, MEN))
        .when(kind == "surname", _name(entity, stream, attempt))
        .when(kind == "initials", _initials(key, entity)).when(kind == "particle", entity)
        .when(kind.isin("phone", "account"), rest)
        .when(kind == "ip6", F.array_join(F.transform(
            F.split(entity, ""), lambda sign, i: F.when(sign == ":", sign).otherwise(F.substring(stream, i + 1, F.lit(1)))
        ), ""))
        .when(entity.rlike("^[\\da-f]+$"), F.substring(F.repeat(stream, F.ceil(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity)))
        # Later attempts are longer, as a value like "12****" has few others of its format.
        .otherwise(F.concat(_formatted(entity, stream), F.substring(stream, F.lit(1), F.greatest(attempt - 8, F.lit(0)))))
    )


def _written(kind: Column, value: Column, made: Column) -> Column:
    """The stand-ins ``made`` for what ``value`` names, written like ``value``."""
    one = F.get(made, F.lit(0))
    words = F.zip_with(
        _name_words(value), made,
        lambda word, new: F.when(~word.rlike(r"^\p{Lu}"), new).when(word.rlike(r"^\p{Lu}{2}") & (word == F.upper(word)), F.upper(new))
        .when(word.rlike(r"^\p{Lu}\."), F.upper(new)).otherwise(F.initcap(new)),
    )
    signs = F.split(F.when((kind == "phone") & ~value.startswith("+"), F.substring(one, 2, 1000)).otherwise(one), "")
    number = F.transform(F.split(value, _SIGN, -1), lambda part, i: F.concat(part, F.coalesce(F.get(signs, i), F.lit(""))))
    return (
        F.when(kind.isin("woman", "man", "person"), F.concat_ws(" ", F.substring_index(value, " ", 1), F.array_join(words, " ")))
        .when(kind.isin("phone", "card", "account"), F.array_join(number, ""))
        .when(((kind == "mail") | value.rlike(r"^[\dA-F]{32,}$")) & (value == F.upper(value)), F.upper(one)).otherwise(one)
    )


def stand_ins(found: DataFrame, key: str) -> DataFrame:
    """A ``stand_in`` for every distinct ``value`` of ``found``, none of them a
    value itself unless it has no letter or digit.  Different things named have
    different stand-ins."""
    kind = F.coalesce(kind_of(F.col("value")), F.lit("password"))
    values = found.select("value").distinct().withColumn("kind", kind)
    values = values.withColumn("named", _named(F.col("kind"), F.col("value"))).checkpoint()
    table = values.select(F.explode("named").alias("named")).distinct().select("named.*", F.lit(0).alias("attempt"))
    # Common given names and initials may serve as stand-ins for others.
    taken = table.where(~F.col("kind").isin("woman", "man", "initials", "particle"))
    taken = taken.select(F.col("entity").alias("made"), F.lit(True).alias("taken")).distinct()
    order = Window.partitionBy("made", "settled").orderBy("kind", "entity")
    settled = F.when(F.col("kind").isin("initials", "particle"), F.col("kind")).otherwise("")
    while True:
        drawn = table.withColumn("made", _stand_in(key, F.col("kind"), F.col("entity"), F.col("attempt"))).withColumn("settled", settled)
        drawn = drawn.join(taken, "made", "left").withColumn(
            "again", (F.col("settled") == "") & (F.col("taken").isNotNull() | (F.row_number().over(order) > 1))
        )
        drawn = drawn.select("kind", "entity", "attempt", "made", "again").checkpoint()
        if not drawn.where("again").limit(1).count():
            break
        table = drawn.select("kind", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    drawn = drawn.select(F.struct("kind", "entity").alias("named"), "made")
    parts = values.select("value", F.col("kind"), F.posexplode("named").alias("place", "named")).join(drawn, "named")
    made = parts.groupBy("value", "kind").agg(F.sort_array(F.collect_list(F.struct("place", "made"))).alias("parts"))
    return made.select("value", _written(F.col("kind"), F.col("value"), F.col("parts.made")).alias("stand_in"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; columns and number
    of rows stay, and so do texts without personal data and null texts.

    Names are found after a form of address only."""
    ensure_checkpoint_dir(docs.sparkSession)
    concerned = F.coalesce(F.col(text).rlike(HINT) & F.col(text).rlike(ANY), F.lit(False))
    digest = F.md5(F.col(text).cast("binary"))
    own = docs.where(concerned).select(digest.alias("text_key"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("values"))
    own = own.groupBy("text_key").agg(F.first("values").alias("values")).checkpoint()
    found = own.select("text_key", F.posexplode("values").alias("place", "value"))
    found = found.join(stand_ins(found, key), "value").groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "stand_in"))).alias("stand_ins")
    )
    between = F.transform(
        F.split(F.col("row")[text], ANY, -1), lambda part, i: F.concat(part, F.coalesce(F.get(F.col("stand_ins.stand_in"), i), F.lit("")))
    )
    changed = docs.where(concerned).select(F.struct("*").alias("row"), digest.alias("text_key")).join(found, "text_key")
    new = {c: F.col("row")[c] for c in docs.columns} | {text: F.array_join(between, "")}
    return docs.where(~concerned).union(changed.select(*[value.alias(c) for c, value in new.items()]))
