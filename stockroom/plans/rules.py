"""Rules that tie the columns of an extract line together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import days_between, mixed_date, parse_decimal, parse_int, parse_sku, strip_quotes

MAX_LEAD_DAYS = 180


def _checked(cond: Column, *needs: Column) -> Column:
    """``cond``, or null where a value that it needs is null."""
    return F.when(reduce(Column.__and__, [v.isNotNull() for v in needs]), cond)


def key_matches() -> Column:
    """The SKU key names the line's own store and brand."""
    key, store, brand = parse_sku(strip_quotes("inventory_id")), parse_int("store"), strip_quotes("brand")
    return _checked((key["store_id"] == store) & (key["brand_part"] == brand), key["store_id"], key["brand_part"], store, brand)


def amount_matches(quantity: str, price: str, amount: str) -> Column:
    """Quantity times price is exactly the amount."""
    units, unit_price, total = parse_int(quantity), parse_decimal(price), parse_decimal(amount)
    return _checked(units * unit_price == total, units, unit_price, total)


def lead_time_plausible() -> Column:
    """Goods arrive on the day of the order or up to half a year later."""
    ordered, received = mixed_date("po_date"), mixed_date("receiving_date")
    return _checked(days_between(ordered, received).between(0, MAX_LEAD_DAYS), ordered, received)


RULES = {
    "opening_stock": {"key_matches": key_matches},
    "sales_log": {"key_matches": key_matches,
                  "amount_matches": lambda: amount_matches("sales_quantity", "sales_price", "sales_dollars")},
    "purchase_lines": {"key_matches": key_matches,
                       "amount_matches": lambda: amount_matches("quantity", "purchase_price", "dollars"),
                       "lead_time_plausible": lead_time_plausible},
}


def rule_counts(raw: DataFrame, extract: str) -> DataFrame:
    """Lines that keep, break or cannot answer each rule of ``extract``, all counted in one pass."""
    rules = RULES[extract]
    kept = raw.select(*[rule().alias(name) for name, rule in rules.items()])
    counts = kept.agg(*[F.struct(F.lit(name).alias("rule"), F.count_if(F.col(name)).alias("passed_lines"),
                                 F.count_if(~F.col(name)).alias("broken_lines"),
                                 F.count_if(F.col(name).isNull()).alias("unchecked_lines")).alias(name) for name in rules])
    return counts.select(F.lit(extract).alias("extract"), F.inline(F.array(*rules)))


def broken_lines(raw: DataFrame, extract: str) -> DataFrame:
    """The raw lines that break a rule, with the names of those they break in ``broken_rules``."""
    broken = F.array_compact(F.array(*[F.when(~rule(), F.lit(name)) for name, rule in RULES[extract].items()]))
    return raw.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)
