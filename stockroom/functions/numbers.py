"""Numeric helpers: typed parsing, truncating means, guarded ratios and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import _col, strip_quotes

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer text, with quotes removed, as an integer; null if it is not one."""
    text = strip_quotes(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast(type_name))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text, with quotes removed, as ``decimal(precision, scale)``; else null."""
    text = strip_quotes(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def int_avg(total: Column | str, count: Column | str) -> Column:
    """Integer mean truncated toward zero, as SQL integer ``AVG`` gives it.

    ``t - t % n`` is the multiple of ``n`` nearest zero (the remainder takes the
    sign of ``t``), so the division below is exact; ``floor`` would differ below zero.
    """
    t = _col(total).cast("bigint")
    n = _col(count).cast("bigint")
    return F.when(n != 0, ((t - t % n) / n).cast("bigint"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is zero or null."""
    return F.try_divide(_col(num).cast("double"), F.when(_col(den) != 0, _col(den).cast("double")))


def clamp_at_zero(c: Column | str) -> Column:
    return F.greatest(F.lit(0), _col(c))


def band(c: Column | str, bounds: Sequence[tuple[object, str]], default: str) -> Column:
    """Label by the first inclusive upper bound reached; null takes ``default``."""
    value = _col(c)
    expr = None
    for bound, label in bounds:
        cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def grade_code(abc: Column | str, xyz: Column | str) -> Column:
    """Nine-cell grade such as ``AX``; null when either class is null."""
    return F.concat(_col(abc), _col(xyz))


def cast_or_null(c: Column | str, type_name: str) -> Column:
    """Cast cleaned text to ``type_name``; text that is not one gives null."""
    if type_name in ("int", "bigint", "smallint"):
        return parse_int(c, type_name)
    if type_name.startswith("decimal"):
        precision, scale = (int(x) for x in type_name[8:-1].split(","))
        return parse_decimal(c, precision, scale)
    return strip_quotes(c).try_cast(type_name)


def cast_strict(c: Column | str, type_name: str) -> Column:
    """Like :func:`cast_or_null`, but text that does not parse fails the query."""
    text = strip_quotes(c)
    value = cast_or_null(c, type_name)
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a {type_name}: "), text))
                  ).otherwise(value).cast(type_name)
