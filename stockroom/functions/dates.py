"""Dates as the extracts write them: ISO text, spreadsheet serial days, or junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import _col, strip_quotes

# Spreadsheet serial day numbers count from this day (serial 1 = 1899-12-31).
SERIAL_EPOCH = "1899-12-30"
# The largest serial a spreadsheet accepts (9999-12-31).
SERIAL_MAX = 2958465
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SERIAL_PATTERN = r"^[0-9]+$"
MISSING_TEXTS = ("", "n/a")


def iso_date(c: Column | str) -> Column:
    """A valid calendar date written ``yyyy-mm-dd``, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("date"))


def _serial_number(text: Column) -> Column:
    n = F.when(text.rlike(SERIAL_PATTERN), text.try_cast("bigint"))
    return F.when((n >= 1) & (n <= SERIAL_MAX), n)


def serial_date(c: Column | str) -> Column:
    """An integer n in 1..2958465 read as 1899-12-30 plus n days, else null."""
    n = _serial_number(_col(c))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int"))


def mixed_date(c: Column | str) -> Column:
    """Decode a raw date: quotes removed, then ISO text, else a serial, else null."""
    text = strip_quotes(c)
    return F.coalesce(iso_date(text), serial_date(text))


def date_form(c: Column | str) -> Column:
    """Classify a raw date text as ``iso``, ``serial``, ``missing`` or ``invalid``."""
    text = strip_quotes(c)
    return (
        F.when(text.isNull() | text.isin(*MISSING_TEXTS), F.lit("missing"))
        .when(iso_date(text).isNotNull(), F.lit("iso"))
        .when(_serial_number(text).isNotNull(), F.lit("serial"))
        .otherwise(F.lit("invalid"))
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(_col(end), _col(start))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def timestamp_lit(value) -> Column:
    """A timestamp literal read in the session time zone, like the stored timestamps."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")
