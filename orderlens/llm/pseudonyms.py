"""Replace personal data by keyed pseudonyms of the same format.

Card, phone and social-security numbers, IP addresses and dates are permuted
within their format by a Feistel network keyed with a secret: equal values
get equal pseudonyms in every document, different values different ones, and
a card number stays a valid one.  E-mail addresses and assigned secrets get
keyed digests.  Numbers that fail their check (such as a card number's check
digit) are left alone.  All expressions are Spark's own.

Phone numbers are found in groups of 3, 3 and 4 digits, or in any grouping
after a plus sign.  Dates are written year-month-day, or with day and month in
either order before the year, which always has four digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What a secret is assigned to, and the way to the value.
ASSIGNED = r"""(?i:token|secret|password|passwd|key)["']? ?[=:] ?["']?"""
# A value that is too short to tell by its length: after a clear name, six characters or more with a digit or sign
# among them, so that prose after a colon stays.  Signs that end a sentence or a quotation do not belong to it.
SHORT_SECRET = (r"""(?i:token|secret|password|passwd|(?<=api|[_-])key)["']? ?[=:] ?["']?(?!https?:)"""
                r"""(?=[^\s"'<>,;]{0,64}[0-9!@#$%^&*?+=_~-])[^\s"'<>,;]{6,}(?<![.:)])""")
IP = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
YEAR, DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
# Day and month in either order, with the same sign twice.
DAY_FIRST = rf"(?<![\d./])(?:{'|'.join(f'{DAY}{sign}{DAY}{sign}{YEAR}' for sign in ('[.]', '/', '-'))})(?![\d/-]|\.\d)"
# Country codes, and the zero that is only dialled inside the country.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": SHORT_SECRET + "|" + ASSIGNED + "[A-Za-z0-9_+/-]{16}[A-Za-z0-9_+/.=~-]*(?<![.~])",
    "ip": IP,
    # An address or date after the number does not belong to it.
    "phone": r"(?<![\d+])(?:(?:\+?1[ .-]?|\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             rf"|\+[1-9](?:(?! (?:{IP}|{DAY_FIRST}|{YEAR}-\d\d-\d\d))[ .()/-]{{0,2}}\d){{7,14}})(?!\d)",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)",
    "date": rf"(?<![\d-]){YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])|{DAY_FIRST}",
}


# What starts a number is tried before the number patterns, which keeps the scan of plain prose fast.
# The groups of "card" come first, so their numbers hold.
NUMBERS = "(?=[+(0-9])(?:" + "|".join(PATTERNS[x] for x in ("card", "ip", "phone", "ssn", "date")) + ")|" + PATTERNS["secret"]


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _permuted(key: str, kind: Column, one: Column, two: Column, sizes: tuple[Column, Column]) -> Column:
    """Feistel network of eight rounds on a pair of numbers below ``sizes``; returns the pair as ``one`` and ``two``."""
    def step(pair: Column, turn: Column) -> Column:
        def moved(value: Column, other: Column, size: Column) -> Column:
            noise = F.conv(F.substring(_digest(key, kind, turn, other), 1, 15), 16, 10).cast("bigint")
            return (value + noise % size) % size
        return F.when(turn % 2 == 0, F.struct(moved(pair["one"], pair["two"], sizes[0]).alias("one"),
                                              pair["two"].alias("two"))).otherwise(
            F.struct(pair["one"].alias("one"), moved(pair["two"], pair["one"], sizes[1]).alias("two")))
    first = F.struct(one.cast("bigint").alias("one"), two.cast("bigint").alias("two"))
    return F.aggregate(F.array(*map(F.lit, range(8))), first, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another number with as many digits (2 to 19)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = [F.pow(F.lit(10), x).cast("bigint") for x in (half, n - half)]
    pair = _permuted(key, F.concat(F.lit(kind), n), F.substring(digits, F.lit(1), half),
                     F.substring(digits, half + 1, n), (power[0], power[1]))
    return F.concat(F.lpad(pair["one"].cast("string"), half, F.lit("0")),
                    F.lpad(pair["two"].cast("string"), n - half, F.lit("0")))


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one doubled, from the last but one."""
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(i % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _card(key: str, digits: Column) -> Column:
    body = _permuted_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
    return F.transform(F.array(body), lambda b: F.concat(
        b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]


def _in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by ``digits``, one after another."""
    at = F.sequence(F.lit(1), F.length(found))
    return F.transform(F.array(digits), lambda new: F.array_join(F.transform(at, lambda i: F.when(
        F.substring(found, i, F.lit(1)).between("0", "9"),
        F.substring(new, F.length(_digits(F.substring(found, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substring(found, i, F.lit(1)))), ""))[0]


def _moved_day(key: str, date: Column) -> Column:
    """Another date; null for null."""
    day = F.date_diff(date, F.lit("1900-01-01").cast("date"))
    pair = _permuted(key, F.lit("date"), F.floor(day / 256) % 256, day % 256, (F.lit(256), F.lit(256)))
    moved = F.floor(day / 65536) * 65536 + pair["one"] * 256 + pair["two"]
    return F.date_add(F.lit("1900-01-01").cast("date"), moved.cast("int"))


def _date(key: str, found: Column) -> Column:
    """Another date in the same format; null when there is no such date.

    With slashes the month comes first, else the day, unless the numbers only
    allow the other order.  Those dates are moved on until they allow it only
    as well, so different dates never become the same text.
    """
    part = F.transform(F.split(found, "[./-]"), lambda x: x.cast("int"))
    sign = F.regexp_extract(found, "[./-]", 0)
    other = F.when(sign == "/", part[0] > 12).otherwise(part[1] > 12)
    month_first = (sign == "/") != other
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", part[2], F.when(month_first, part[0]).otherwise(part[1]),
                                         F.when(month_first, part[1]).otherwise(part[0])), "yyyy-MM-dd")
    # A step ends the way with a chance of 3 in 5, so 64 are enough.
    clear = F.aggregate(F.array(*map(F.lit, range(64))), _moved_day(key, date), lambda at, _: F.when(
        other & (F.dayofmonth(at) <= 12), _moved_day(key, at)).otherwise(at))

    def written(new: Column) -> Column:
        def two(x: Column) -> Column:
            return F.when(F.length(found) == 10, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
        day, month = two(F.dayofmonth(new)), two(F.month(new))
        return F.concat(F.when(month_first, month).otherwise(day), sign, F.when(month_first, day).otherwise(month),
                        sign, F.year(new).cast("string"))

    return F.when(found.rlike(r"^\d{4}"), _moved_day(key, F.try_to_date(found, "yyyy-MM-dd")).cast("string")).otherwise(
        F.transform(F.array(clear), written)[0])


def _ssn(key: str, digits: Column) -> Column:
    """Another valid social-security number: invalid ones are permuted on until they are valid."""
    def valid(x: Column) -> Column:
        return x.rlike("^(?!000|666|9)...(?!00)..(?!0000)")
    # A step ends the way with a chance of 8 in 9, so 32 are enough.
    return F.aggregate(F.array(*map(F.lit, range(32))), _permuted_digits(key, "ssn", digits), lambda at, _: F.when(
        valid(at), at).otherwise(_permuted_digits(key, "ssn", at)))


def _ip(key: str, found: Column) -> Column:
    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    pair = _permuted(key, F.lit("ip"), part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)))
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *[
        x.cast("string") for side in ("one", "two") for x in (F.shiftright(p[side], 8), p[side] % 256)]))[0]


def _email(key: str, found: Column) -> Column:
    name, domain = F.substring_index(found, "@", 1), F.lower(F.substring_index(found, "@", -1))
    return F.concat(F.lit("user-"), F.substring(_digest(key, F.lit("email"), name, domain), 1, 12), F.lit("@d-"),
                    F.substring(_digest(key, F.lit("domain"), domain), 1, 8), F.lit(".invalid"))


def _secret(key: str, found: Column) -> Column:
    """The name that the secret is assigned to, then a digest as long as the secret."""
    name = F.regexp_extract(found, "^" + ASSIGNED, 0)
    size = F.length(found) - F.length(name)
    value = F.right(found, size)

    def chained(first: Column) -> Column:
        """``first`` and digests made from it, so that a long value is read only once."""
        more = F.transform(F.sequence(F.lit(1), F.ceil(size / 64).cast("int")), lambda i: _digest(key, first, i))
        return F.substring(F.concat(first, F.array_join(more, "")), F.lit(1), size)

    return F.concat(name, F.transform(F.array(_digest(key, F.lit("secret"), value)), chained)[0])


def _number(key: str, found: Column) -> Column:
    """Pseudonym of a value that ``NUMBERS`` has found; the value itself when it fails its check."""
    def whole(kind: str) -> Column:
        # Look-around needs the text around the value, which is not here.
        return found.rlike("^(?:" + PATTERNS[kind] + ")$")

    def of(digits: Column) -> Column:
        size = F.length(digits)
        country = F.when(found.startswith("+"), F.length(_digits(F.regexp_extract(found, COUNTRY, 0)))).otherwise(
            F.greatest(size - 10, F.lit(0)))
        phone = F.transform(F.array(country), lambda n: F.concat(
            F.left(digits, n), _permuted_digits(key, "phone", F.right(digits, size - n))))[0]
        return (F.when(whole("phone"), phone).when(whole("ssn"), _ssn(key, digits))
                .when(_luhn_sum(digits) % 10 == 0, _card(key, digits)).otherwise(digits))

    return (F.when(~found.rlike("^[+(0-9]"), _secret(key, found)).when(whole("ip"), _ip(key, found))
            .when(whole("date"), F.coalesce(_date(key, found), found))
            .otherwise(_in_format(found, F.transform(F.array(_digits(found)), of)[0])))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The documents with personal data in ``text_col`` replaced, and all other columns as they are.

    ``count_col`` adds how many values were replaced.  Null texts stay null,
    with no values.  ``key`` is the secret that pseudonyms depend on.
    """
    def renamed(named: Callable[[str, Column], Column]) -> Callable[[Column], Column]:
        return lambda x: F.struct(x.alias("old"), named(key, x).alias("new"))

    # The row travels whole, so that no helper column can clash with one of its own.
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
                         F.struct(F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n")).alias("done"))
    for pattern, named, may in ((PATTERNS["email"], _email, "@"), (NUMBERS, _number, "[0-9=:]")):
        now = F.col("done.text")
        found = F.when(now.rlike(may) & now.rlike(pattern), F.transform(
            F.regexp_extract_all(now, F.lit(pattern), F.lit(0)),
            renamed(named)))
        marked = marked.withColumn("found", found)
        parts = F.zip_with(F.split(now, pattern, -1), F.col("found.new"),
                           lambda between, name: F.concat(between, F.coalesce(name, F.lit(""))))
        changed = F.size(F.filter("found", lambda x: x["old"] != x["new"]))
        marked = marked.withColumn("done", F.when(F.col("found").isNull(), F.col("done")).otherwise(
            F.struct(F.array_join(parts, "").alias("text"), (F.col("done.n") + changed).alias("n"))))
    own = {text_col: F.col("done.text"), **({count_col: F.col("done.n")} if count_col else {})}
    names = [*docs.columns, *([count_col] if count_col and count_col not in docs.columns else [])]
    return marked.select([(own[c] if c in own else F.col("row").getField(c)).alias(c) for c in names])
