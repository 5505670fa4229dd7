"""Reusable column expressions.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python per
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a fixed-point decimal: every price and freight carries
# cents, so the sum is exact and does not depend on partitioning or order.
MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits, then optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Line revenue, price plus freight; null when either part is null."""
    return col(price) + col(freight)


def money(c: str | Column) -> Column:
    """A money value as an exact decimal; NaN and unreadable values become null."""
    return col(c).try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values, returned as a double; null when all are null."""
    return F.sum(money(c)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Mean of the non-null money values: exact sum divided by their count."""
    return F.sum(money(c)).cast("double") / F.count(money(c))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar date of ``end`` minus calendar date of ``start``, in days."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def flag(condition: Column) -> Column:
    """A 1/0 integer flag; a null condition gives 0."""
    return F.coalesce(condition.cast("int"), F.lit(0))


def bands(value: Column, limits: Sequence[tuple[float, str]], otherwise: str, *, at_least: bool) -> Column:
    """Label a value by the first band whose limit it meets.

    With ``at_least`` the test is ``value >= limit`` (bands listed high to low),
    otherwise ``value < limit`` (bands listed low to high).  A null value falls
    through to ``otherwise``.
    """
    expr = None
    for limit, label in limits:
        cond = value >= F.lit(limit) if at_least else value < F.lit(limit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


# An integral value written as a plain decimal number: digits with an optional all-zero fraction.
WHOLE_NUMBER = r"^([+-]?[0-9]+)(\.0+)?$"


def plain_number(c: str | Column, to_type: str) -> Column:
    """Parse text as ``to_type`` when, trimmed, it is a plain decimal number.

    Anything else, including empty text, ``N/A``, thousands separators and
    values that do not fit the type, becomes null.  Integer types accept
    ``12`` and ``12.0`` but not ``12.5``.
    """
    text = F.trim(col(c))
    if to_type in ("int", "bigint", "smallint", "tinyint"):
        return F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, WHOLE_NUMBER, 1).try_cast(to_type))
    value = text.try_cast(to_type)
    return F.when(text.rlike(PLAIN_NUMBER) & (F.abs(value) != F.lit(float("inf"))), value)


def split_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Stable bucket of a key: the first 8 hex digits of md5('<seed>:<key>') mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient that is 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def nulls_last(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def packed(text: str | Column) -> Column:
    """A text as bytes, in half the space when it is lower-case hex, as most ids are; equal only for equal texts.

    The first byte tells which form follows.
    """
    text = col(text)
    half = F.unhex(text)
    return (F.when(F.lower(F.hex(half)) == text, F.concat(F.lit(b"\x00"), half))
            .otherwise(F.concat(F.lit(b"\x01"), text.cast("binary"))))


def unpacked(data: str | Column) -> Column:
    """The text of ``packed`` bytes."""
    data = col(data)
    rest = F.substring(data, 2, 2**31 - 1)
    return F.when(F.substring(data, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
