"""Pseudonyms for personal data that keep its format.

Card, phone and social security numbers, network addresses and dates are permuted within their format by a
Feistel network: digits stay digits, a valid card number or date stays valid, and with one key
equal values get equal pseudonyms in all documents, however they are written.  Email addresses,
whose parts have no fixed format, get an address made from a keyed hash.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.columns import let

#: An address begins where no character of one stands before it, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
_YEAR, _PART = "(?:19|20)[0-9]{2}", "[0-3]?[0-9]"
#: Year first, or last with day and month in either order.
DATE = (
    rf"(?<![0-9]){_YEAR}-[01][0-9]-[0-3][0-9](?![0-9])|(?<![0-9])(?<![0-9][./-])(?:"
    + "|".join(f"{_YEAR}{x}{_PART}{x}{_PART}|{_PART}{x}{_PART}{x}{_YEAR}" for x in ("[.]", "/", "-"))
    + ")(?![0-9]|[./-][0-9])"
)
#: United States social security numbers; areas 000, 666 and from 900, group 00 and serial 0000 aren't given out.
SOCIAL = r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z]|-[0-9])"
#: Groups of four, or 4-6-5 and 4-6-4; years in a row are no card.
CARD = (
    r"(?<![0-9A-Za-z])(?!(?:(?:1[0-9]|20)[0-9]{2}[ -]){3})(?:[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])"
)
#: Groupings of phone numbers.  Without a plus sign, brackets or a leading 0, only those that other numbers rarely have.
PHONES = (
    r"(?:\+|00)33[ .-]?(?:\(0\)[ .-]?)?[1-9](?:[ .-]?[0-9]{2}){4}",
    r"(?:\+|00)[1-9][0-9]{7,14}",
    r"(?:\+|00)[1-9][0-9]{0,2}[ .-][0-9]{2,3}[ .-][0-9]{2,3}(?:[ .-][0-9]{2}){2,3}",
    r"(?:\+|00)[1-9][0-9]{0,2}[ .-]?(?:\(0\)[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"(?:[0-9]{1,3}[ .-]?)?\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"0[1-9](?:[ .-]?[0-9]{2}){4}",
    r"0?[1-9][0-9]{1,2}[ .-][0-9]{3}[ .-][0-9]{2}[ .-][0-9]{2}",
    r"0[1-9][0-9]{0,3}[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}",
    r"1?[2-9][0-9]{2}[2-9][0-9]{6}",
    r"[6-9][0-9]{2}[ -][0-9]{3}[ -][0-9]{3}",
)
PHONE = r"(?<![0-9A-Za-z])(?<![0-9][.,])(?:" + "|".join(f"{p}(?![0-9A-Za-z]|[.,][0-9])" for p in PHONES) + ")"
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE))
ROUNDS = 8
#: Names the key in the session's settings.
KEY_SETTING = "spark.leadroi.pseudonymKey"
#: Days from 1900 to 2099, as a product.
DAY_PARTS = (17, 4297)


def _feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str) -> Column:
    """A keyed permutation of pairs (high, low) below the two sizes, as a struct (a, b)."""
    number = lambda x: F.conv(F.substring(F.sha2(x.cast("binary"), 256), 1, 15), 16, 10).cast("long")
    state = lambda a, b, m, n: F.struct(a.alias("a"), b.alias("b"), m.alias("m"), n.alias("n"))
    long = lambda x: x.cast("long")

    def turn(s: Column, i: Column) -> Column:
        mixed = (s["a"] + number(F.concat_ws(":", F.lit(key), i, s["m"], s["b"])) % s["m"]) % s["m"]
        return state(s["b"], mixed, s["n"], s["m"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(long(high), long(low), long(high_size), long(low_size)), turn)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    mixed = _feistel(F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, n - half).cast("long"), size(half), size(n - half), key)
    return F.concat(F.lpad(mixed["a"].cast("string"), half, "0"), F.lpad(mixed["b"].cast("string"), n - half, "0"))


def _luhn(payload: Column) -> Column:
    """The check digit that completes a card number."""
    doubled = F.aggregate(
        F.filter(F.split(F.reverse(payload), ""), lambda d: d != ""),
        F.struct(F.lit(0).alias("sum"), F.lit(2).alias("times")),
        lambda a, d: F.struct(
            (a["sum"] + F.floor(d.cast("int") * a["times"] / 10).cast("int") + d.cast("int") * a["times"] % 10).alias("sum"),
            (3 - a["times"]).alias("times"),
        ),
        lambda a: a["sum"],
    )
    return ((10 - doubled % 10) % 10).cast("string")


def _laid_out(digits: Column, pattern: Column) -> Column:
    """The digits in the places that digits have in another text."""
    return F.aggregate(
        F.split(pattern, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda a, c: F.when(
            c.rlike("[0-9]"), F.struct(F.concat(a["out"], F.substring(digits, a["next"], F.lit(1))).alias("out"), (a["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["next"].alias("next"))),
        lambda a: a["out"],
    )


def _moved_date(value: Column, key: str) -> Column:
    """Another date, written like the given one; null for what only looks like a date.

    Where day and month could be either, the month comes first between slashes and the day elsewhere.
    """
    part = lambda i: F.get(F.split(value, "[./-]"), F.lit(i))
    number = lambda i: part(i).cast("int")
    year_first = F.length(part(0)) == 4
    month_first = (number(0) <= 12) & (value.contains("/") | (number(1) > 12))
    year = F.when(year_first, part(0)).otherwise(part(2))
    month = F.when(year_first | ~month_first, part(1)).otherwise(part(0))
    day = F.when(year_first, part(2)).when(month_first, part(1)).otherwise(part(0))
    start = F.lit("1900-01-01").cast("date")
    days = F.datediff(F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"), start)
    moved = _feistel(F.floor(days / DAY_PARTS[1]), days % DAY_PARTS[1], F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1]), key)
    date = F.date_add(start, (moved["a"] * DAY_PARTS[1] + moved["b"]).cast("int"))
    mark = F.substring(F.regexp_replace(value, "[0-9]", ""), 1, 1)
    padded = F.least(*[F.length(part(i)) for i in range(3)]) == 2

    def written(d: Column) -> Column:
        year = F.year(d).cast("string")
        month, day = (F.when(padded, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string")) for x in (F.month(d), F.day(d)))
        joined = lambda *parts: F.concat(parts[0], mark, parts[1], mark, parts[2])
        return F.when(year_first, joined(year, month, day)).when(month_first, joined(month, day, year)).otherwise(joined(day, month, year))

    return let(date, written)


def _moved_social(digits: Column, key: str) -> Column:
    """The digits of another social security number that could be given out."""
    area, group, serial = (F.substring(digits, at, n).cast("int") for at, n in ((1, 3), (4, 2), (6, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    moved = _feistel(place, (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key)
    new_area = moved["a"] + F.when(moved["a"] >= 665, 2).otherwise(1)
    numbers = ((new_area, 3), (F.floor(moved["b"] / 9999) + 1, 2), (moved["b"] % 9999 + 1, 4))
    return F.concat(*[F.lpad(x.cast("string"), n, "0") for x, n in numbers])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL; what only looks like a date stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    is_card = value.rlike(f"^(?:{CARD})$") & (_luhn(payload) == F.substring(digits, -1, 1))
    card = _permuted_digits(payload, key)
    octet = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("int")
    address = _feistel(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), F.lit(65536), F.lit(65536), key)
    octets = [F.floor(address[h] / 256) if i == 0 else address[h] % 256 for h in "ab" for i in (0, 1)]
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)).cast("binary"), 256), 1, 16), F.lit("@example.invalid"))
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(f"^(?:{ADDRESS})$"), F.concat_ws(".", *octets))
        .when(value.rlike(f"^(?:{DATE})$"), F.coalesce(_moved_date(value, key), value))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _laid_out(_moved_social(digits, key), value))
        .when(is_card, _laid_out(F.concat(card, _luhn(card)), value))
        .otherwise(_laid_out(_permuted_digits(digits, key), value))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """The same rows, with personal data in the text column replaced by pseudonyms.

    `count` names a column to add with the number of values replaced.  A null text stays null.
    """
    whole = F.col(f"`{text}`")
    some = F.coalesce(whole.rlike(PERSONAL), F.lit(False))
    held = docs.withColumn("__found", F.when(some, F.regexp_extract_all(whole, F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>")))
    held = held.withColumn("__new", F.transform("__found", lambda m: pseudonym(m, key)))
    joined = F.array_join(F.zip_with(F.split(whole, PERSONAL, -1), F.concat("__new", F.array(F.lit(""))), lambda gap, x: F.concat(gap, x)), "")
    clean = F.when(F.size("__found") > 0, joined).otherwise(whole)
    added = [F.size("__found").cast("long").alias(count)] if count else []
    return held.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns], *added)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many values were.

    The key is a secret: who knows it can undo the pseudonyms.  It comes from the setting
    spark.leadroi.pseudonymKey; without one, each call draws a key that nobody learns, and
    pseudonyms agree within that result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or token_hex(32)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key, count="n_replaced")
