"""Replace personal data by consistent stand-ins, with Spark's own expressions.

Each detected value gets a keyed surrogate of its own kind, script and format:
letters become letters of the same alphabet and case, vowels stay vowels,
digits stay digits, separators stay. A name keeps its ending, which carries its
gender in most languages, and its title. The same value gets the same surrogate
in every document. Surrogates that two values share, or that are themselves
values of the corpus, are drawn again until none is left; where a short value has
too few stand-ins, they grow longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.expressions import once
from emporium.session import shared_root

_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Don|Doña|Signor|Signora|господин|госпожа)"

#: Characters of an IBAN after its check digits, and the countries that have so many.
_ACCOUNTS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST",
    22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
_LETTERED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{size // 4}}}" + (rf" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "")
    for size, countries in _ACCOUNTS.items()
)
#: Accounts of digits, of any country and length.
_DIGIT_IBAN = r"[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?"

#: Kind: pattern. The first kind that matches counts.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": rf"(?<!\w)(?=[A-Z]{{2}}\d{{2}})(?:{_LETTERED_IBAN}|{_DIGIT_IBAN})(?!\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?![\w-])",
    "ip": r"(?<![\w.-])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w-]|\.\d)",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,12}(?:[ .-]\d{2,8}){0,5}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\w-])",
    "name": rf"(?=[MDPHFSг])\b{_TITLE}\.? \p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?",
}
#: All kinds in one pattern without groups.
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: The same without IBANs that hold letters.
_UNLETTERED = "|".join(f"(?:{pattern})" for pattern in (PATTERNS | {"iban": rf"(?<!\w){_DIGIT_IBAN}(?!\w)"}).values())

#: Characters that stand in for each other.
ALPHABETS = (
    "0123456789",
    "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóú", "ÁÉÍÓÚ", "àèìòùâêîôû", "ÀÈÌÒÙÂÊÎÔÛ", "äöü", "ÄÖÜ",
    "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "ãåæëïñõøýÿąćčďđęěğłńňőœřśşšťůűźżžßçșț", "ÃÅÆËÏÑÕØÝŸĄĆČĎĐĘĚĞŁŃŇŐŒŘŚŞŠŤŮŰŹŻŽÇȘȚ",
    "ёйъьіїєґўјљњћџ", "ЁЙЪЬІЇЄҐЎЈЉЊЋЏ", "άέήίόύώϊϋς", "ΆΈΉΊΌΎΏΪΫ",
    "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)

#: Letters at a name's end that stay.
NAME_ENDING = 2
#: Draws of the same length; each later one is two characters longer.
SHORT_DRAWS = 20


def _kind(value: Column) -> Column:
    kinds = [F.when(value.rlike(rf"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items() if kind != "name"]
    return F.coalesce(*kinds, F.lit("name"))


def _stand_in(character: Column, number: Column) -> Column:
    """The character of the same alphabet that ``number`` picks. Letters of other
    alphabets become Latin ones."""
    own = F.get(F.filter(F.array(*map(F.lit, ALPHABETS)), lambda letters: F.instr(letters, character) > 0), F.lit(0))
    latin = F.when(character.rlike(r"\p{Lu}"), "BCDFGHJKLMNPQRSTVWXYZ").when(character.rlike(r"\p{L}"), "bcdfghjklmnpqrstvwxyz")
    pick = lambda letters: F.substring(letters, (F.pmod(number, F.length(letters)) + 1).cast("int"), F.lit(1))
    return F.coalesce(once(F.coalesce(own, latin), pick), character)


def _check_digit(digits: Column) -> Column:
    """The digit that completes a payment card's number."""
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(F.pmod(size - place, F.lit(2)) == 0, 2 * digit).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add), F.lit(10)).cast("string")


def _changed(text: Column, digest: Column, first: Column, last: Column) -> Column:
    """``text`` with stand-ins for its characters from ``first`` to ``last``."""

    def change(plan: Column) -> Column:
        def one(character: Column, place: Column) -> Column:
            inside = (place >= plan["first"]) & (place < plan["last"])
            return F.when(inside, _stand_in(character, F.xxhash64(plan["digest"], place))).otherwise(character)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    return once(F.struct(digest.alias("digest"), first.alias("first"), last.alias("last")), change)


def surrogate(value: Column, kind: Column, key: Column, draw: Column) -> Column:
    """The ``draw``-th stand-in for a value under a secret key.

    Upper and lower case make no difference. A domain keeps its last label, a
    card its first digit and a valid check digit, a phone number its country
    code. A name changes word by word, so that a surname alone gets what it
    gets beside a first name.
    """
    digest = lambda text: F.sha2(F.concat_ws("\x00", key, kind, F.lower(text), draw).cast("binary"), 256)
    ending = lambda word: F.when(F.length(word) > NAME_ENDING + 2, NAME_ENDING).otherwise(0)

    def with_check_digit(card: Column) -> Column:
        body = F.substring(card, F.lit(1), F.length(card) - 1)
        return once(body, lambda body: F.concat(body, once(F.regexp_replace(body, r"\D", ""), _check_digit)))

    def stand_in(value: Column) -> Column:
        # Places up to ``first`` and after ``last`` stay as they are.
        country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d\d", 0))
        first = F.when(kind == "card", 1).when(kind == "iban", 2).when((kind == "phone") & value.startswith("+"), country).otherwise(0)
        last = F.length(value) - F.when(kind == "email", F.length(F.substring_index(value, ".", -1)) + 1).otherwise(0)
        changed = _changed(value, digest(value), first, last)
        word_by_word = lambda word, place: F.when(place == 0, word).otherwise(_changed(word, digest(word), F.lit(0), F.length(word) - ending(word)))
        name = F.array_join(F.transform(F.split(value, " "), word_by_word), " ")
        octet = lambda own: lambda _, place: (F.pmod(F.xxhash64(own, place), F.lit(254)) + 1).cast("string")
        octets = once(digest(value), lambda own: F.array_join(F.transform(F.split(value, r"\."), octet(own)), "."))
        other = once(changed, lambda text: F.when(kind == "card", with_check_digit(text)).otherwise(text))
        return F.when(kind == "name", name).when(kind == "ip", octets).otherwise(other)

    return once(value, stand_in)


def _lengthened(value: Column, kind: Column, draw: Column) -> Column:
    """``value`` with more characters to change from draw ``SHORT_DRAWS`` on."""
    more = F.greatest(F.lit(0), draw - SHORT_DRAWS + 1)
    in_name = F.regexp_replace(value, F.lit(r"( \p{Lu})([^ ]*)$"), F.concat(F.lit("$1"), F.repeat(F.lit("na"), more), F.lit("$2")))
    longer = F.when(kind == "name", in_name).when(kind == "email", F.concat(F.repeat(F.lit("na"), more), value))
    longer = longer.when(kind == "phone", F.concat(value, F.repeat(F.lit("00"), more)))
    return F.when(more > 0, longer.otherwise(value)).otherwise(value)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for each distinct ``value``.

    Of the values that share a surrogate the first keeps it; the others draw
    again, as do values whose surrogate is a value itself, until none is left.
    """
    # Few bytes, but much work for each: keep them in many tasks.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = values.distinct().repartition(tasks, "value").withColumn("kind", _kind(F.col("value")))
    # Spellings in other case are one value with one surrogate, apart from case.
    settled = values.withColumns({"draw": F.lit(0), "same": F.lower("value")})
    drawn = lambda frame: frame.withColumn("surrogate", surrogate(_lengthened(F.col("value"), F.col("kind"), F.col("draw")), F.col("kind"), F.lit(key), F.col("draw"))).checkpoint()
    settled = drawn(settled)
    taken = settled.select(F.col("same").alias("clash")).distinct().withColumn("real", F.lit(True))
    while True:
        owners = settled.groupBy(F.lower("surrogate").alias("clash")).agg(F.min("same").alias("owner"), F.max("same").alias("last"))
        owners = owners.join(taken, "clash", "left").where("real or owner < last")
        again = owners.select("clash", F.when(F.col("real"), F.lit(None)).otherwise(F.col("owner")).alias("owner"))
        judged = settled.join(again.withColumn("hit", F.lit(True)), F.lower("surrogate") == F.col("clash"), "left")
        redraw = F.col("hit") & ~F.col("same").eqNullSafe(F.col("owner"))
        judged = judged.withColumn("redraw", F.coalesce(redraw, F.lit(False))).drop("clash", "owner", "hit")
        if judged.where("redraw").isEmpty():
            break
        settled = drawn(judged.withColumn("draw", F.col("draw") + F.col("redraw").cast("int")).drop("redraw", "surrogate"))
    return settled.select("value", "kind", "surrogate")


def _is_iban(value: Column) -> Column:
    """Whether the check digits are right; A to Z count as 10 to 35."""
    account = F.regexp_replace(value, " ", "")
    characters = F.split(F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4)), "")

    def add(rest: Column, character: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), character) - 1
        return F.pmod(rest * F.when(number > 9, 100).otherwise(10) + number, F.lit(97))

    return F.aggregate(F.filter(characters, lambda c: c != ""), F.lit(0), add) == 1


def _pieces(text: Column) -> Column:
    """array<struct<gap, value>>: each value with the text before it; the last
    piece has what follows the last value."""

    def cut(text: Column, pattern: str) -> Column:
        take = lambda group: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern}|\z)"), F.lit(group))
        return F.arrays_zip(take(1).alias("gap"), take(2).alias("value"))

    # Accounts with letters need right check digits; else they may hold other values.
    doubtful = lambda value: value.rlike(rf"^(?:{_LETTERED_IBAN})$") & value.rlike("^.{4}.*[A-Z]") & ~_is_iban(value)
    again = lambda p: F.concat(F.array(F.struct(p["gap"].alias("gap"), F.lit("").alias("value"))), cut(p["value"], _UNLETTERED))
    return F.flatten(F.transform(cut(text, ANY), lambda p: F.when(doubtful(p["value"]), again(p)).otherwise(F.array(p))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the column ``n_replaced``.

    Finds email addresses, IBANs, payment cards, IPv4 addresses, US social
    security and phone numbers, and names after a title. All columns stay, a
    column called n_replaced is replaced; texts without personal data, null and
    empty ones are unchanged. Repeated rows get equal texts. ``key`` is secret:
    it decides the surrogates, and another key gives others. Only documents
    with personal data are shuffled.
    """
    shared_root(docs.sparkSession)
    docs = docs.drop("n_replaced")
    # Most texts have neither a digit nor an at sign; they skip most patterns.
    has = (F.col("text").rlike(r"[\d@]") & F.col("text").rlike(ANY)) | F.col("text").rlike(PATTERNS["name"])
    has = F.coalesce(has, F.lit(False))
    clean = docs.where(~has).withColumn("n_replaced", F.lit(0).cast("long"))
    found = docs.where(has).select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), "text")
    found = found.select("row", F.sha2(F.col("text").cast("binary"), 256).alias("text_key"), _pieces(F.col("text")).alias("pieces")).checkpoint()
    mentions = found.select("text_key", F.explode(F.array_distinct(F.transform("pieces", lambda p: p["value"]))).alias("value")).where("value <> ''").distinct()
    named = assign_surrogates(mentions.select("value"), key)
    by_text = mentions.join(named, "value").groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates"))
    replaced = F.array_join(F.transform("pieces", lambda p: F.concat(p["gap"], F.coalesce(F.element_at("surrogates", p["value"]), p["value"]))), "")
    count = F.size(F.filter("pieces", lambda p: p["value"] != "")).cast("long")
    changed = found.join(by_text, "text_key", "left").withColumn("row", F.col("row").withField("text", replaced))
    return clean.unionByName(changed.select("row.*", count.alias("n_replaced")))
