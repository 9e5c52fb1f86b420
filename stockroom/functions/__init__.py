"""Column expressions built from Spark built-ins; none of them runs Python per row."""

from stockroom.functions.dates import (
    date_form,
    days_between,
    iso_date,
    mixed_date,
    month_end,
    month_start,
    timestamp_lit,
    serial_date,
)
from stockroom.functions.numbers import (
    band,
    cast_or_null,
    cast_strict,
    clamp_at_zero,
    grade_code,
    int_avg,
    parse_decimal,
    parse_int,
    safe_ratio,
)
from stockroom.functions.text import clean_text, parse_sku, strip_quotes

__all__ = [
    "cast_or_null",
    "cast_strict",
    "band",
    "clamp_at_zero",
    "clean_text",
    "date_form",
    "days_between",
    "grade_code",
    "int_avg",
    "iso_date",
    "mixed_date",
    "month_end",
    "month_start",
    "parse_decimal",
    "parse_int",
    "parse_sku",
    "safe_ratio",
    "serial_date",
    "strip_quotes",
    "timestamp_lit",
]
