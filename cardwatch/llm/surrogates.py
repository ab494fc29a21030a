"""Personal data replaced by surrogates that read like the original.

E-mail and IP addresses, phone, card, account and social security numbers are found by
pattern, names of persons by known given names, titles and the words before them. Where
a text names a person once, the name is also replaced where it stands alone. Each gets a replacement of its own kind that a secret key
determines: digits for digits in the same layout, a given name of the same gender
and script, a surname with the same ending for gender. One person or number gets
one surrogate in all documents, however it is written, so references stay
intact. Different ones get different surrogates: all entities are checked against
each other and against the surrogates' originals, and those that clash draw again.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.storage import materialize

#: Common given names by script and gender; a name is replaced by another of its list.
GIVEN = [
    ["James", "John", "Robert", "Michael", "William", "David", "Thomas", "Peter", "Paul", "Daniel", "Martin", "Hans",
     "Ahmed", "Ali", "Carlos", "Diego", "Erik", "Hiroshi", "Jan", "José", "Juan", "Kenji", "Lars", "Luca", "Marco",
     "Mohammed", "Omar", "Pedro", "Pierre", "Raj", "Sven", "Wei", "Yusuf"],
    ["Mary", "Anna", "Linda", "Elizabeth", "Susan", "Sarah", "Julia", "Laura", "Emma", "Maria", "Claudia", "Sophie",
     "Aisha", "Amina", "Carmen", "Chiara", "Fatima", "Ingrid", "Isabel", "Lucía", "Mei", "Priya", "Yuki", "Zeynep"],
    ["Иван", "Александр", "Сергей", "Дмитрий", "Андрей", "Алексей", "Михаил", "Николай", "Павел", "Олег"],
    ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана", "Екатерина", "Юлия"],
]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Doctor", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: Words before the full name of a person, whatever the name.
CUES = ["name is", "signed by", "Signed by", "written by", "Written by", "interview with", "Interview with"]
LATIN = ["ba", "den", "fol", "gar", "hil", "kem", "lor", "mun", "nor", "pel", "ris", "sam", "tor", "vin", "wes", "zan"]
CYRILLIC = ["ба", "вор", "гал", "дем", "жур", "зим", "кар", "лед", "мор", "нов", "пол", "руд", "сав", "тар", "фед", "шил"]

_given = "|".join(name for names in GIVEN for name in names)
_titles, _cues = "|".join(TITLES), "|".join(CUES)
_name = r"\p{Lu}\p{Ll}+"
IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: Public, local and link-local addresses of version 6, in full or shortened.
IPV6 = r"(?:[23][0-9a-fA-F]{3}|[fF][c-eC-E][0-9a-fA-F]{2})(?::[0-9a-fA-F]{1,4}){0,6}:(?::?[0-9a-fA-F]{1,4}){1,7}(?![0-9A-Za-z:])"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Country codes of phone numbers with one or two digits; all others have three.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}"
IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
#: In one piece or in fours; four years in a row are no card.
CARD = r"(?:[0-9]{16}|(?!19|20)[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
#: A further digit of a phone number. Past a space it may not begin an IP address or a card number.
DIGIT = rf"(?:[ ()-]{{1,4}}+(?!{IP}|{CARD}))?[0-9]"
_apart = r"(?<![A-Za-z0-9_])(?<![0-9]\.)"
#: Phone numbers without a country: ten digits as 3-3-4, which +1 has, or a leading 0. Dates and ISBNs are none.
AMERICAN = rf"(?:\([2-9][0-9]{{2}}\) ?|{_apart}[2-9][0-9]{{2}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])"
TRUNK = (
    rf"{_apart}(?<!ISBN:? ?)\(?0[1-9](?![ ./-][0-9]{{2}}[ ./-][0-9]{{4}})"
    rf"(?:[0-9]{{0,3}}\)?[ /-]{{1,3}}[0-9]{{6,8}}|[0-9]{{7,10}}|(?:\.[0-9]{{2}}){{4}}|(?:{DIGIT}){{7,9}})(?![0-9])"
)
FORMS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    "iban": rf"(?<![A-Za-z0-9]){IBAN}",
    "ipv6": rf"(?<![0-9A-Za-z:]){IPV6}",
    "social": rf"(?<![0-9-]){SOCIAL}",
    "ip": rf"(?<![0-9.]){IP}",
    # Numbers of +1 and +7 have 11 digits, others 7 to 15.
    "phone": rf"\+(?:[17](?:{DIGIT}){{10}}|[0-9](?:{DIGIT}){{6}}(?:(?! (?:{AMERICAN}|{TRUNK})){DIGIT}){{0,8}})(?![0-9])"
    rf"|{AMERICAN}|{TRUNK}",
    "card": rf"(?<![0-9]){CARD}",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_given})(?= \p{{Lu}}\p{{Ll}})",
    "surname": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_given}|{_titles})\.? )(?!(?:{_titles})(?!\p{{L}})){_name}",
    "full": rf"(?=\p{{Lu}})(?:(?<=(?:{_cues}) ){_name}(?= \p{{Lu}}\p{{Ll}})|(?<=(?:{_cues}) \p{{Lu}}\p{{Ll}}{{1,20}} ){_name})",
}
ENTITY = "|".join(FORMS.values())
#: Where a person was named once, the name alone means the same person.
MENTION = rf"{ENTITY}|(?<!\p{{L}})\p{{Lu}}\p{{Ll}}++(?!\p{{L}})"
#: Tells quickly that a text holds none; it is true wherever ENTITY matches.
HINT = rf"[0-9]{{3}}|[A-Z]{{2}}[0-9]{{2}}|[23fF][0-9a-fA-F]{{3}}:|(?:{_cues}) \p{{Lu}}|[0-9]\.[0-9]|\+[0-9]|0[1-9]|@|(?=\p{{Lu}})(?:{_given}|{_titles})\.? \p{{Lu}}"
FEMALE = "(ова|ева|ина|ая)$"


def kind_of(found: Column) -> Column:
    given = F.array(*[F.lit(name) for names in GIVEN for name in names])
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(F.contains(found, F.lit("@")), "email")
        .when(found.rlike(f"^{IBAN}$"), "iban")
        .when(found.rlike(f"^{IPV6}$"), "ipv6")
        .when(found.rlike(f"^{SOCIAL}$"), "social")
        .when(found.startswith("+"), "phone")
        .when(digits == "", F.when(F.array_contains(given, found), "given").otherwise("surname"))
        .when(found.rlike(f"^{IP}$"), "ip")
        .otherwise(F.when(F.length(digits) == 16, "card").otherwise("phone"))
    )


def identity(found: Column, kind: Column) -> Column:
    """What stays the same however an entity is written."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(kind.isin("email", "ipv6"), F.lower(found))
        .when(kind == "iban", F.replace(found, F.lit(" "), F.lit("")))
        .when((kind == "phone") & found.rlike(r"^\(?[2-9]"), F.concat(F.lit("1"), digits))
        .when(kind.isin("phone", "card", "social"), digits)
        .when((kind == "surname") & found.rlike(FEMALE), F.regexp_replace(found, "(а|ая)$", ""))
        .otherwise(found)
    )


def number(seed: Column, at: int | Column, below: int) -> Column:
    """A number from the seed's hexadecimal digits at a place."""
    part = F.substring(seed, F.lit(at) if isinstance(at, int) else at, F.lit(6))
    return F.conv(part, 16, 10).cast("int") % below


def with_card_check(digits: Column) -> Column:
    """Fifteen digits and the sixteenth that makes them a valid card number."""
    each = F.transform(F.split(digits, ""), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(each, F.lit(0), lambda a, d: a + d.cast("int") - F.when(d > 9, 9).otherwise(0))
    return F.concat(digits, ((10 - total % 10) % 10).cast("string"))


def with_account_check(country: Column, account: Column) -> Column:
    """An international account number with its two check digits."""
    chars = F.split(F.concat(account, country, F.lit("00")), "")
    value = lambda c: F.when(c.rlike("[0-9]"), F.conv(c, 10, 10).cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(chars, F.lit(0), lambda a, c: (a * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def other_given_names(secret: str) -> dict[str, str]:
    """Each given name's surrogate: the next one when its list is ordered by the key."""
    pairs = {}
    for names in GIVEN:
        ring = sorted(names, key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"))
        pairs |= zip(ring, ring[1:] + ring[:1])
    return pairs


def drawn(kind: Column, one: Column, seed: Column, attempt: Column, secret: str) -> Column:
    """The surrogate's identity. Later attempts at a surname are longer, so there are always enough."""

    def surname(parts: list[str]) -> Column:
        pick = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.array(*map(F.lit, parts))[number(seed, 6 * i + 1, len(parts))])
        return F.initcap(F.array_join(pick, ""))

    digits = F.translate(seed, "abcdef", "274951")
    given = F.create_map(*[F.lit(name) for pair in other_given_names(secret).items() for name in pair])[one]
    # A country stays if enough digits remain to tell numbers apart.
    country = F.regexp_extract(one, f"^(?:{COUNTRY})(?=[0-9]{{6}})|^[0-9]", 0)
    account = F.substring(one, F.lit(5), F.length(one))
    mixed = F.transform(F.split(account, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, i + 1, F.lit(1))).otherwise(c))
    size = F.length(F.regexp_extract(one, "^[^@]+", 0))
    letters = F.translate(F.sha2(seed, 512), "0123456789", "ghijkmnpqr")
    return (
        F.when(kind == "email", F.concat(F.substring(letters, F.lit(1), F.greatest(size, F.lit(8))), F.lit("@mail.example")))
        .when(kind == "ip", F.concat_ws(".", 240 + number(seed, 1, 15), number(seed, 7, 256), number(seed, 13, 256), number(seed, 19, 256)))
        .when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(seed, 4 * i + 1, 4) for i in range(6)]))
        .when(kind == "iban", with_account_check(F.substring(one, 1, 2), F.array_join(mixed, "")))
        .when(kind == "card", with_card_check(F.concat(F.substring(one, 1, 1), F.substring(digits, 2, 14))))
        # No social security number begins with 9.
        .when(kind == "social", F.concat(F.lit("9"), F.substring(digits, 2, 8)))
        .when(kind == "phone", F.concat(country, F.substring(digits, F.lit(2), F.length(one) - F.length(country))))
        .when(kind == "given", given)
        .otherwise(F.when(one.rlike(r"\p{IsCyrillic}"), F.concat(surname(CYRILLIC), F.lit("ов"))).otherwise(surname(LATIN)))
    )


def written(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of what it replaces; a phone number without its country has the last digits."""
    n_digits = lambda part: F.length(F.regexp_replace(part, "[^0-9]", ""))
    place = lambda i: n_digits(F.substring(found, F.lit(1), i + 1)) + F.length(surrogate) - n_digits(found)
    digits = F.transform(
        F.split(found, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(surrogate, place(i), F.lit(1))).otherwise(c)
    )
    return (
        F.when(kind.isin("phone", "card", "social"), F.array_join(digits, ""))
        .when((kind == "iban") & found.contains(" "), F.rtrim(F.regexp_replace(surrogate, "(.{4})", "$1 ")))
        .when((kind == "surname") & found.rlike(FEMALE), F.concat(surrogate, F.lit("а")))
        .otherwise(surrogate)
    )


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, one) -> plus `surrogate`, different for each entity and never another's original."""
    seed = F.sha2(F.concat_ws("\n", F.lit(secret), "kind", "attempt", "one"), 256)
    known = materialize(entities.select("kind", "one").distinct())
    tried = known.withColumn("attempt", F.lit(0))
    originals = known.where("kind <> 'given'").select("kind", F.col("one").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        drawn_now = materialize(tried.withColumn("surrogate", drawn(F.col("kind"), F.col("one"), seed, F.col("attempt"), secret)))
        first = drawn_now.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "one")).alias("first"))
        judged = drawn_now.join(first, ["kind", "surrogate"]).join(originals, ["kind", "surrogate"], "left")
        clash = F.col("real").isNotNull() | (F.col("first.one") != F.col("one"))
        if judged.where(clash).limit(1).count() == 0:
            return drawn_now.select("kind", "one", "surrogate")
        tried = judged.select("kind", "one", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data replaced in `text`, plus `n_replaced`.

    All rows and columns stay, but for one named `n_replaced`. Null and empty texts, and texts without personal
    data, are unchanged. Documents meet their surrogates by a hash of key and text,
    which spreads them evenly; equal rows share them.
    """
    docs, given = docs.drop("n_replaced"), F.col(text)
    has = F.coalesce(given.rlike(HINT) & given.rlike(ENTITY), F.lit(False))
    mark = F.xxhash64(F.lit("row"), key, text)
    found = docs.where(has).select(
        mark.alias("_mark"), F.explode(F.array_distinct(F.regexp_extract_all(given, F.lit(ENTITY), F.lit(0)))).alias("found")
    )
    found = found.withColumn("kind", kind_of(F.col("found"))).withColumn("one", identity(F.col("found"), F.col("kind")))
    found = materialize(found.distinct())
    named = found.join(distinct_surrogates(found, secret), ["kind", "one"]).select(
        "_mark", F.col("kind").isin("given", "surname").alias("name"), F.struct("found", written(F.col("found"), F.col("kind"), F.col("surrogate")).alias("new")).alias("pair")
    )
    # Words are looked up among names only, which are few beside the numbers of a long list.
    maps = named.groupBy("_mark").agg(
        F.map_from_entries(F.collect_list("pair")).alias("_new"),
        F.map_from_entries(F.collect_list(F.when(F.col("name"), F.col("pair")))).alias("_names"),
    )
    joined = docs.withColumn("_mark", mark).join(maps, "_mark", "left")
    parts = F.arrays_zip(F.split(given, MENTION, -1).alias("gap"), F.regexp_extract_all(given, F.lit(MENTION), F.lit(0)).alias("old"))
    new = lambda old: F.when(old.rlike("[0-9@:]"), F.col("_new")[old]).otherwise(F.col("_names")[old])
    pieces = F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(new(p["old"]), p["old"], F.lit(""))))
    return joined.select(
        *[F.when(F.col("_new").isNotNull(), F.array_join(pieces, "")).otherwise(given).alias(c) if c == text else c for c in docs.columns],
        F.coalesce(F.size("_new"), F.lit(0)).alias("n_replaced"),
    )
