"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes each value within its format: digits stay digits at the
same places, dates stay dates, IP addresses stay IP addresses. Equal values get equal
pseudonyms in all documents, so records stay linked, and only the key leads back.
Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
"""Feistel rounds; an even number, so that both halves end where they began."""

EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"
# The first group tells addresses from other text with colons: global ones begin with 2 or 3, local ones with fc, fd or fe.
IPV6_ADDRESS = (r"(?<![\w:.])(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})"
                r"(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}:(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
DATE = (r"(?<![\w/-])(?:19|20)\d\d(?:-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!(?!T\d\d)[\w-])"
        r"|/(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])(?![\w/]))")
WRITTEN_DATE = r"(?<![\w./-])(?:0?[1-9]|[12]\d|3[01])(?:/(?:0?[1-9]|[12]\d|3[01])/|\.(?:0?[1-9]|[12]\d|3[01])\.|-(?:0?[1-9]|[12]\d|3[01])-)(?:19|20)\d\d(?!\w|[./-]\d)"
SHORT_DATE = r"(?<![\w./-])(?:0[1-9]|[12]\d|3[01])(?:/(?:0[1-9]|[12]\d|3[01])/|\.(?:0[1-9]|[12]\d|3[01])\.)\d\d(?!\w|[./-]\d)"
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
_MONTH = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
NAMED_DATE = rf"(?<!\w)(?:(?:0?[1-9]|[12]\d|3[01]) {_MONTH}|{_MONTH} (?:0?[1-9]|[12]\d|3[01]),?) (?:19|20)\d\d(?!\w)"
IBAN = (r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?!\w)")
PHONE = (r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}[.-]\d{4}"
         r"|(?:1[.-])?(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\d{3} \d{3} \d{4})|0\d{2,4}[ /-]\d{6,8})(?!\w)")
# Ten digits that begin with 1 are mostly times in seconds.
PLAIN_PHONE = r"(?<![\w.,])[02-9]\d{9}(?!\w|[.,]\d)"
ACCOUNT = r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{3}(?:-\d{2}-| \d{2} )\d{4})(?!\w)"
PERSONAL = "|".join((EMAIL, IP_ADDRESS, IPV6_ADDRESS, DATE, WRITTEN_DATE, SHORT_DATE, NAMED_DATE, IBAN, PHONE, PLAIN_PHONE, ACCOUNT))

FIRST_DAY, DAYS = "1900-01-01", (319, 229)
"""Dates are permuted within the 319 * 229 days of the years 1900 to 2099."""
FIRST_SHORT_DAY, SHORT_DAYS = "2000-01-01", (75, 487)
"""Dates with two-digit years are permuted within the 75 * 487 days of one century."""


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permute_pair(left: Column, right: Column, sizes: tuple[int | Column, int | Column], key: str) -> Column:
    """Permute a pair of numbers below ``sizes``; returns them as fields ``a`` and ``b``."""
    def step(pair, turn):
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn, pair["m"], pair["b"]), 256)
        mask = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + mask, pair["m"]).alias("b"), pair["n"].alias("m"), pair["m"].alias("n"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     F.lit(sizes[0]).cast("long").alias("m"), F.lit(sizes[1]).cast("long").alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permute_text(text: Column, key: str, digits: str | None = None) -> Column:
    """Permute a text among those with digits, capitals and small letters at the same places.

    With ``digits``, the text consists of these, and each may become any other.
    """
    def shifted(char, by):
        if digits:
            return F.substring(F.lit(digits), F.pmod(F.position(char, F.lit(digits)) - 1 + by, F.lit(len(digits))) + 1, F.lit(1))
        turn = lambda first, size: F.char(first + F.pmod(F.ascii(char) - first + by, size))
        return (F.when(char.rlike("[0-9]"), turn(48, 10)).when(char.rlike("[a-z]"), turn(97, 26))
                .when(char.rlike("[A-Z]"), turn(65, 26)).otherwise(char))

    def step(halves, turn):
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn, halves["b"]), 512)
        by = lambda k: F.conv(F.substring(digest, F.pmod(k, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        mixed = F.array_join(F.transform(F.split(halves["a"], ""), lambda char, k: shifted(char, by(k))), "")
        return F.struct(halves["b"].alias("a"), mixed.alias("b"))

    # A single character has no second half to be mixed with.
    alone = shifted(text, F.conv(F.substring(F.sha2(F.lit(key), 256), 1, 4), 16, 10).cast("int"))
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda halves: F.concat(halves["a"], halves["b"]))
    return F.when(F.length(text) == 1, alone).otherwise(mixed)


def _refilled(value: Column, new: Column, kind: str) -> Column:
    """``value`` with its characters of ``kind`` replaced by those of ``new``, in order; others stay in place."""
    place = lambda k: F.length(F.regexp_replace(F.substring(value, F.lit(1), k + 1), f"[^{kind}]", ""))
    return _with(new, lambda text: F.array_join(F.transform(F.split(value, ""), lambda char, k: F.when(
        char.rlike(f"[{kind}]"), F.substring(text, place(k), F.lit(1))).otherwise(char)), ""))


def _number(value: Column, key: str) -> Column:
    """Permute the digits and leave other characters in place; a valid check digit stays valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    checked = F.call_function("luhn_check", digits) & (F.length(digits) >= 13)

    def with_check_digit(body):
        return F.concat(body, F.filter(F.split(F.lit("0123456789"), ""), lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])

    permuted = F.when(checked, _with(_permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key), with_check_digit)
                      ).otherwise(_permute_text(digits, key))
    return _refilled(value, permuted, "0-9")


def _iban(value: Column, key: str) -> Column:
    """Permute the account and give it new check digits; the country stays.

    With wrong check digits, a text in groups is permuted as a number, and one without spaces stays.
    """
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def remainder(text):  # of the division by 97, with A to Z as 10 to 35
        number = lambda char: F.when(char.rlike("[0-9]"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return F.aggregate(F.split(text, ""), F.lit(0), lambda rest, char: _with(
            number(char), lambda n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97))

    fresh = lambda new: F.concat(country, F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0"), new)
    return (F.when(remainder(F.concat(account, F.substring(plain, 1, 4))) == 1, _refilled(value, _with(_permute_text(account, key), fresh), "A-Z0-9"))
            .when(value.contains(" "), _number(value, key)).otherwise(value))


def _ip_address(value: Column, key: str) -> Column:
    part = lambda k: F.split_part(value, F.lit("."), F.lit(k)).cast("int")
    mixed = _permute_pair(part(1) * 256 + part(2), part(3) * 256 + part(4), (65536, 65536), key)
    return _with(mixed, lambda m: F.concat_ws(".", *[x for half in "ab" for x in (F.floor(m[half] / 256), m[half] % 256)]))


def _ipv6_address(value: Column, key: str) -> Column:
    """Permute all hexadecimal digits but the first four, which tell the kind of address."""
    rest = F.lower(F.substring(value, F.lit(5), F.length(value)))
    digits = F.replace(rest, F.lit(":"), F.lit(""))
    return F.concat(F.substring(value, 1, 4), _refilled(rest, _permute_text(digits, key, "0123456789abcdef"), "0-9a-f"))


def _other_day(day: Column, key: str, short: Column | bool = False) -> Column:
    """Another day of the same span, for ``short`` dates that of one century; null stays null."""
    either = lambda usual, other: F.when(short, other).otherwise(usual) if isinstance(short, Column) else F.lit(usual)
    first, sizes = either(FIRST_DAY, FIRST_SHORT_DAY).cast("date"), tuple(map(either, DAYS, SHORT_DAYS))
    number = F.datediff(day, first)
    mixed = _permute_pair(F.floor(number / sizes[1]), number % sizes[1], sizes, key)
    return F.date_add(first, (mixed["a"] * sizes[1] + mixed["b"]).cast("int"))


def _date(value: Column, key: str) -> Column:
    """Another date of the form year, month, day; text that is no day of the calendar stays."""
    day = F.date_format(_other_day(F.translate(value, "/", "-").try_cast("date"), key), "yyyy-MM-dd")
    return F.coalesce(F.when(value.contains("/"), F.translate(day, "-", "/")).otherwise(day), value)


def _written_date(value: Column, key: str) -> Column:
    """Another date in the same order of day and month, with the same separators.

    With slashes the month comes first, else the day, unless the calendar rules that out.
    Dates in the rarer order stay among those whose day can't be a month, so none meets
    a date in the usual order. A year of two digits stays one. Text that is no day of the calendar stays.
    """
    mark = F.regexp_extract(value, "[./-]", 0)
    parts = F.split(value, "[./-]")
    short = F.length(parts[2]) == 2
    year = F.when(short, F.concat(F.lit("20"), parts[2])).otherwise(parts[2])
    date = lambda month, day: F.concat_ws("-", year, F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")).try_cast("date")

    def written(day, month_first):
        new_year = F.substring(F.date_format(day, "yyyy"), F.when(short, 3).otherwise(1), F.lit(4))
        dd, mm = F.date_format(day, "dd"), F.date_format(day, "MM")
        return F.concat(F.when(month_first, mm).otherwise(dd), mark, F.when(month_first, dd).otherwise(mm), mark, new_year)

    slashes = mark == "/"
    usual = F.when(slashes, date(0, 1)).otherwise(date(1, 0))
    rare = F.when(slashes, date(1, 0)).otherwise(date(0, 1))
    # Three in five days are late enough, so the walk ends long before its 60 steps.
    late = F.aggregate(F.sequence(F.lit(1), F.lit(60)), _other_day(rare, key, short),
                       lambda day, _: F.when(F.dayofmonth(day) > 12, day).otherwise(_other_day(day, key, short)))
    return F.when(usual.isNotNull(), written(_other_day(usual, key, short), slashes)).when(rare.isNotNull(), written(late, ~slashes)).otherwise(value)


def _named_date(value: Column, key: str) -> Column:
    """Another date with its month in English, in the same order; text that is no day of the calendar stays."""
    name, numbers = F.regexp_extract(value, "[A-Za-z]+", 0), F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    month = F.array_position(F.lit([m[:3] for m in MONTHS]), F.substring(name, 1, 3)).cast("string")
    day = F.concat_ws("-", numbers[1], F.lpad(month, 2, "0"), F.lpad(numbers[0], 2, "0")).try_cast("date")

    def written(new):
        full = F.element_at(F.lit(list(MONTHS)), F.month(new))
        new_name = F.when((F.length(name) == 3) & (name != "May"), F.substring(full, 1, 3)).otherwise(full)
        new_day, new_year = F.dayofmonth(new).cast("string"), F.year(new).cast("string")
        comma = F.when(value.contains(","), ", ").otherwise(" ")
        return F.when(value.rlike("^[0-9]"), F.concat_ws(" ", new_day, new_name, new_year)).otherwise(F.concat(new_name, F.lit(" "), new_day, comma, new_year))

    return F.when(day.isNull(), value).otherwise(_with(_other_day(day, key), written))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value, by its format. Mail addresses keep their domain."""
    name = F.split_part(value, F.lit("@"), F.lit(1))
    return (F.when(value.contains("@"), F.concat(_permute_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _ip_address(value, key))
            .when(value.contains(":"), _ipv6_address(value, key))
            .when(value.rlike("[a-z]"), _named_date(value, key))
            .when(value.rlike(r"^\d{4}([/-])\d\d\1\d\d$"), _date(value, key))
            .when(value.rlike(r"^\d\d?([./-])\d\d?\1\d{2}(?:\d\d)?$"), _written_date(value, key))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .otherwise(_number(value, key)))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace every personal value in ``column``; all rows and other columns stay as they are.

    Personal are mail and IP addresses, dates in digits or with an English month, phone numbers, and account (also IBAN),
    card and social security numbers. Null and empty texts, and texts without such values, do not change.
    """
    text = F.col(f"`{column}`")
    found, between = F.regexp_extract_all(text, F.lit(PERSONAL), 0), F.split(text, PERSONAL, -1)
    replaced = _with(found, lambda values: F.array_join(F.transform(
        between, lambda part, k: F.concat(part, F.coalesce(pseudonym(F.get(values, k), key), F.lit("")))), ""))
    return docs.withColumn(column, F.when(text.rlike(PERSONAL), replaced).otherwise(text))
