"""Text cleaning and the SKU key format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove every double-quote character, inner ones too.  Nothing is trimmed.

    Most values hold no quote; testing first skips building a new string for them.
    """
    text = _col(c)
    return F.when(text.contains('"'), F.replace(text, F.lit('"'), F.lit(""))).otherwise(text)


clean_text = strip_quotes


def parse_sku(c: Column | str) -> Column:
    """Split a ``store_city_brand`` key into a struct of its parts.

    The city may itself contain underscores, so the store is the text before the
    first underscore and the brand the text after the last.  A key with fewer than
    two underscores gives null parts.
    """
    key = _col(c)
    pattern = r"^([^_]*)_(.*)_([^_]*)$"
    ok = key.rlike(pattern)
    store_part = F.when(ok, F.regexp_extract(key, pattern, 1))
    return F.struct(
        store_part.alias("store_part"),
        F.when(ok, F.regexp_extract(key, pattern, 2)).alias("city_part"),
        F.when(ok, F.regexp_extract(key, pattern, 3)).alias("brand_part"),
        F.when(store_part.rlike(r"^[+-]?[0-9]+$"), store_part.try_cast("int")).alias("store_id"),
    )
