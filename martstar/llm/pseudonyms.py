"""Format-preserving pseudonyms for personal data in texts.

Values are found by pattern, validated, and permuted by a keyed Feistel network
within their own format: a card number becomes another valid card number, a date
another date in the same notation, a mail address another one of equal shape.
Equal values get equal pseudonyms in every document, so records stay linked;
different values get different ones, and only the key can tell them.

A value is a row of symbols, each with the number of values it may take. One
half of the row is shifted, symbol by symbol, by a keyed hash of the other half,
and the halves take turns. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: The next digit of a phone number, after separators if any; a card number behind it isn't part of it.
_NEXT = r"(?:[ ./()-]{0,3}(?!\b(?:{cards})\b)[0-9])"
COUNTRY_CODE = (r"(?:\+|\b00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})")
#: With a country code (ten more digits after +1), with an area code in brackets or after 0, or as 3, 3 and 4 digits.
PHONES = (rf"(?:(?:\+|\b00)1{_NEXT}{{10}}|(?!(?:\+|00)1){COUNTRY_CODE}{_NEXT}{{5,12}}"
          rf"|\([0-9]{{2,5}}\){_NEXT}{{5,9}}|(?<![0-9][.,:/-])\b(?:0[1-9]{_NEXT}{{7,10}}"
          r"|[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}))(?![0-9])")

YEAR, MONTHS = "[12][0-9]{3}", "January February March April May June July August September October November December".split()
MONTH, SHORT_MONTH = f"(?:{'|'.join(MONTHS)})", f"(?:{'|'.join(m[:3] for m in MONTHS)})"
#: Notations of dates. With slashes the month comes first, unless that number is above 12.
DATES = {
    "yyyy-MM-dd": f"{YEAR}-[01][0-9]-[0-3][0-9]", "yyyy/MM/dd": f"{YEAR}/[01][0-9]/[0-3][0-9]",
    "dd.MM.yyyy": rf"[0-3][0-9]\.[01][0-9]\.{YEAR}", "d.M.yyyy": rf"[0-3]?[0-9]\.[01]?[0-9]\.{YEAR}",
    "MM/dd/yyyy": f"(?:0[1-9]|1[0-2])/[0-3][0-9]/{YEAR}", "dd/MM/yyyy": f"(?:1[3-9]|[23][0-9])/[01][0-9]/{YEAR}",
    "M/d/yyyy": f"(?:0?[1-9]|1[0-2])/[0-3]?[0-9]/{YEAR}", "d/M/yyyy": f"(?:1[3-9]|[23][0-9])/[1-9]/{YEAR}",
    "d MMMM yyyy": f"[0-3]?[0-9] {MONTH} {YEAR}", "d MMM yyyy": f"[0-3]?[0-9] {SHORT_MONTH} {YEAR}",
    "MMMM d, yyyy": f"{MONTH} [0-3]?[0-9], {YEAR}", "MMM d, yyyy": f"{SHORT_MONTH} [0-3]?[0-9], {YEAR}",
}
#: What stands before a secret, as in ``password=``, ``token: `` or ``"api_key": "``.
SECRET = r"(?<=[=:][ \"]{0,2})(?<=\b(?i:password|passwd|token|secret|api[_-]?key)\"?[ ]?[=:][ \"]{0,2})"

#: What is looked for, by kind. Card numbers, IBANs, dates and IPv4 addresses are also validated.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}.'_%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.[A-Za-z]{2,}",
    "key": rf"\b(?:AKIA[0-9A-Z]{{16}}|[0-9a-f]{{32,64}})\b|{SECRET}[^\s\"',;]+",
    "date": rf"\b(?:{'|'.join(DATES.values())})(?:\b|(?=T[0-9]))",
    "insurance": r"(?<![0-9]-)\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b(?!-[0-9])",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "iban": r"\b(?:" + "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                                for length, names in IBAN_LENGTHS.items()) + r")\b",
    "address": r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b",
    "card": r"\b(?:{cards})\b",  # the text's own valid card numbers
    "phone": PHONES,
}
#: 13 to 19 digits, which may run on into a neighbouring number.
CARD_DIGITS = r"[0-9](?:[ -]?[0-9]){12,18}\b"
#: Cards are written unbroken, in fours, or as 4, 6 and 4 or 5 digits. No card starts with 19 or 20, but years do.
CARD_LAYOUTS = (r"^(?:[0-9]{13,19}|(?!19|20)[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b",
                r"^(?!19|20)[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}\b")
#: Dates are permuted among the 184 x 397 days from 1700 to 1899, or among the 270 x 271 days after, which end in May 2100.
FIRST_DAY, OLD_SIZES, DAY_SIZES = "1900-01-01", (184, 397), (270, 271)
#: United States social security numbers: areas 001 to 899 without 666, groups from 01 and serial numbers from 0001.
INSURANCE_SIZES = (898, 99, 9999)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shifted(own: Column, other: Column, sizes: Column, seed: Column) -> Column:
    basis = F.concat_ws(":", seed, F.array_join(other.cast("array<string>"), ","))

    def moved(value: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("#", basis, i.cast("string")), 256)
        return F.pmod(value + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.get(sizes, i))

    return F.transform(own, moved)


def feistel(symbols: Column, sizes: Column, key: str) -> Column:
    """Permute rows of symbols (array<bigint>) whose i-th symbol lies in [0, sizes[i])."""
    half = F.floor(F.size(symbols) / 2).cast("int")
    left_sizes, right_sizes = F.slice(sizes, 1, half), F.slice(sizes, half + 1, F.size(sizes) - half)
    start = F.struct(F.slice(symbols, 1, half).alias("left"),
                     F.slice(symbols, half + 1, F.size(symbols) - half).alias("right"))

    def turn(halves: Column, i: Column) -> Column:
        seed, left, right = F.concat(F.lit(f"{key}:"), i.cast("string")), halves["left"], halves["right"]
        return F.when(i % 2 == 0, F.struct(_shifted(left, right, left_sizes, seed).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), _shifted(right, left, right_sizes, seed).alias("right")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: F.concat(h["left"], h["right"]))


def _characters(text: Column, key: str) -> Column:
    """Permute digits, letters A-Z and letters À-Ö, each among its kind and case; other characters stay."""

    def first(c: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65)
                .when(c.rlike("[à-ö]"), 224).when(c.rlike("[À-Ö]"), 192))

    # a hexadecimal digest or address stays one
    letters = F.when(text.rlike("^(?:[0-9a-f]{32,64}|[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]+)$"), 6).otherwise(26)

    def size(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), letters).when(c.rlike("[À-Öà-ö]"), 23).otherwise(1).cast("long")

    chars = F.split(text, "")
    symbols = F.transform(chars, lambda c: F.coalesce(F.ascii(c) - first(c), F.lit(0)).cast("long"))
    return F.array_join(F.zip_with(chars, feistel(symbols, F.transform(chars, size), key),
                                   lambda c, m: F.coalesce(F.char(first(c) + m), c)), "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(text: Column, symbols: Column) -> Column:
    """``text`` with its digits and capitals replaced in order by ``symbols``."""
    before = lambda i: F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), "[^0-9A-Z]", ""))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("[0-9A-Z]"), F.substr(symbols, before(i), F.lit(1))).otherwise(c)), "")


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card_numbers(text: Column) -> Column:
    """All valid card numbers in ``text`` as written, without neighbouring numbers.

    Digits in another layout count if they stand alone and hold no number in a usual one.
    """
    valid = lambda c: (c != "") & _valid(_digits(c))
    starts = F.regexp_extract_all(text, F.lit(rf"\b(?=({CARD_DIGITS}))"), F.lit(1))
    usual = F.filter(F.flatten(F.transform(starts, lambda s: F.array(
        *[F.regexp_extract(s, layout, 0) for layout in CARD_LAYOUTS]))), valid)
    alone = F.regexp_extract_all(text, F.lit(rf"(?<![0-9][ -])\b{CARD_DIGITS}(?![ -][0-9])"), F.lit(0))
    return _let(usual, lambda u: F.concat(u, F.filter(alone, lambda a: valid(a) & ~F.exists(u, lambda c: F.contains(a, c)))))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last one makes the number valid again."""
    body = F.substr(_digits(value), F.lit(1), F.length(_digits(value)) - 1)
    last = F.array(*[F.lit(str(d)) for d in range(10)])
    moved = _let(_characters(body, key), lambda m: F.concat(
        m, F.get(F.filter(last, lambda d: _valid(F.concat(m, d))), F.lit(0))))
    return F.when(_valid(_digits(value)), _let(moved, lambda m: _refilled(value, m)))


def _remainder(iban: Column) -> Column:
    """An IBAN's remainder by 97, with its first four characters at the end and letters as 10 to 35; 1 if valid."""
    chars = F.split(F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4))), "")
    return F.aggregate(chars, F.lit(0), lambda total, c: F.when(
        c.rlike("[0-9]"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: str) -> Column:
    """The country stays, the account is permuted, and new check digits make the number valid again."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country = F.substr(plain, F.lit(1), F.lit(2))
    moved = _let(_characters(F.substr(plain, F.lit(5)), key), lambda m: F.concat(
        country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), m))).cast("string"), 2, "0"), m))
    return F.when(_remainder(plain) == 1, _let(moved, lambda m: _refilled(value, m)))


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<bigint>")
    moved = feistel(octets, F.array_repeat(F.lit(256).cast("long"), 4), key)
    return F.when(F.forall(octets, lambda o: o < 256), F.array_join(moved.cast("array<string>"), "."))


def _sizes(*sizes: int) -> Column:
    return F.array(*[F.lit(s).cast("long") for s in sizes])


def _insurance(value: Column, key: str) -> Column:
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("long") for i in range(3))
    moved = feistel(F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1), _sizes(*INSURANCE_SIZES), key)
    return _let(moved, lambda m: F.format_string(
        "%03d-%02d-%04d", m[0] + F.when(m[0] >= 665, 2).otherwise(1), m[1] + 1, m[2] + 1))


def _date(value: Column, key: str) -> Column:
    """A real date within the permuted days becomes another one in the same notation, the same for all notations."""
    form = F.coalesce(*[F.when(value.rlike(f"^{pattern}$"), F.lit(form)) for form, pattern in DATES.items()])
    start, old_days = F.lit(FIRST_DAY).cast("date"), OLD_SIZES[0] * OLD_SIZES[1]
    day = F.datediff(F.try_to_timestamp(value, form).cast("date"), start).cast("long")

    def moved(day: Column) -> Column:
        old = day < 0
        place, sizes = F.when(old, day + old_days).otherwise(day), F.when(old, _sizes(*OLD_SIZES)).otherwise(_sizes(*DAY_SIZES))
        symbols = F.array(F.floor(place / sizes[1]), place % sizes[1])
        return _let(feistel(symbols, sizes, key), lambda m: F.date_add(
            start, (m[0] * sizes[1] + m[1] - F.when(old, old_days).otherwise(0)).cast("int")))

    return _let(day, lambda d: F.when(d.between(-old_days, DAY_SIZES[0] * DAY_SIZES[1] - 1),
                                      F.call_function("date_format", moved(d), form)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; one that isn't valid for its kind stays as it is."""

    def kind(name: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[name]})$".replace("{cards}", "(?!)"))

    host = F.substring_index(value, "@", -1)
    ending = F.regexp_extract(host, r"\.[^.]*$", 0)
    country = F.regexp_extract(value, f"^{COUNTRY_CODE}", 0)
    email = F.concat(_characters(F.substring_index(value, "@", 1), f"{key}:email"), F.lit("@"),
                     _characters(F.substr(host, F.lit(1), F.length(host) - F.length(ending)), f"{key}:host"), ending)
    phone = F.concat(country, _characters(F.substr(value, F.length(country) + 1, F.length(value)), f"{key}:phone"))
    return F.coalesce(F.when(kind("email"), email).when(kind("date"), _date(value, f"{key}:date"))
                      .when(kind("insurance"), _insurance(value, f"{key}:insurance")).when(kind("ipv6"), _characters(value, f"{key}:ipv6"))
                      .when(kind("iban"), _iban(value, f"{key}:iban")).when(kind("address"), _address(value, f"{key}:address"))
                      .when(value.rlike(f"^{CARD_DIGITS}$") & _valid(_digits(value)), _card(value, f"{key}:card"))
                      .when(kind("phone"), phone).otherwise(_characters(value, f"{key}:key")), value)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its whole text with pseudonyms, and ``n_values``, the number of values replaced.

    Mail addresses keep their last part and phone numbers their country code. Null
    text stays null with no values; empty texts, repeated rows and null ids pass
    through; an empty table gives no rows.
    """
    found = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    cards = F.when(F.col("_text").rlike(CARD_DIGITS), F.array_join(_card_numbers(F.col("_text")), "|"))
    found = found.withColumn("_cards", F.when(cards != "", cards).otherwise("(?!)"))  # (?!) matches nothing
    anything = F.replace(F.lit("|".join(PATTERNS.values())), F.lit("{cards}"), F.col("_cards"))
    found = found.withColumn("_values", F.when(F.col("_text").rlike("[0-9@=:]"),
                                               F.regexp_extract_all("_text", anything, F.lit(0))))
    gaps = F.split("_text", anything, -1)
    replaced = _let(gaps, lambda g: F.concat(g[0], F.array_join(F.transform(F.col("_values"), lambda v, i: F.concat(
        pseudonym(v, key), F.get(g, i + 1))), "")))
    some = F.size("_values") > 0
    return found.select(id_col, F.when(some, replaced).otherwise(F.col("_text")).alias(text_col),
                        F.when(some, F.size("_values")).otherwise(0).cast("long").alias("n_values"))
