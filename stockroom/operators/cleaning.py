"""Typing and cleaning of the raw extracts.

Every text value loses its double quotes (wherever they stand) and is otherwise
kept exactly: no trimming, no case folding.  Numbers and dates are parsed from
the cleaned text.  A row whose required numbers or dates do not parse is not
typed at all: it goes to a quarantine table with its raw values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import iso_date, mixed_date, parse_decimal, parse_int, strip_quotes


@dataclass(frozen=True)
class Field:
    name: str          # cleaned column name
    source: str        # raw column name
    kind: str          # text, int, bigint, decimal, total, iso_date, mixed_date, timestamp
    required: bool = False  # a parse failure quarantines the row


def _typed(f: Field) -> Column:
    raw = F.col(f.source)
    if f.kind == "text":
        return strip_quotes(raw)
    if f.kind in ("int", "bigint"):
        return parse_int(raw, f.kind)
    if f.kind == "decimal":
        return parse_decimal(raw, 10, 2)
    if f.kind == "total":  # of many lines, so wider than a price
        return parse_decimal(raw, 20, 2)
    if f.kind == "iso_date":
        return iso_date(strip_quotes(raw))
    if f.kind == "mixed_date":
        return mixed_date(raw)
    if f.kind == "timestamp":
        return strip_quotes(raw).try_cast("timestamp")
    raise ValueError(f"unknown kind {f.kind}")


OPENING = (
    Field("sku_id", "inventory_id", "text"),
    Field("store_id", "store", "int", True),
    Field("city", "city", "text"),
    Field("brand_id", "brand", "text"),
    Field("description", "description", "text"),
    Field("size", "size", "text"),
    Field("on_hand", "on_hand", "int", True),
    Field("price", "price", "decimal", True),
    Field("start_date", "start_date", "iso_date", True),
)

CLOSING = (
    Field("sku_id", "inventory_id", "text"),
    Field("store_id", "store", "int", True),
    Field("city", "city", "text"),
    Field("brand_id", "brand", "text"),
    Field("description", "description", "text"),
    Field("size", "size", "text"),
    Field("on_hand", "on_hand", "int", True),
    Field("price", "price", "decimal", True),
    Field("end_date", "end_date", "iso_date", True),
)

SALES = (
    Field("sku_id", "inventory_id", "text"),
    Field("store_id", "store", "int", True),
    Field("brand_id", "brand", "text"),
    Field("description", "description", "text"),
    Field("size", "size", "text"),
    Field("quantity", "sales_quantity", "int", True),
    Field("amount", "sales_dollars", "decimal", True),
    Field("price", "sales_price", "decimal", True),
    Field("sales_date", "sales_date", "iso_date", True),
    Field("volume_ml", "volume", "decimal", True),
    Field("classification", "classification", "text"),
    Field("excise_tax", "excise_tax", "decimal", True),
    Field("vendor_id", "vendor_no", "int", True),
    Field("vendor_name", "vendor_name", "text"),
    Field("loaded_at", "loaded_at", "timestamp"),
)

PURCHASES = (
    Field("sku_id", "inventory_id", "text"),
    Field("store_id", "store", "int", True),
    Field("brand_id", "brand", "text"),
    Field("description", "description", "text"),
    Field("size", "size", "text"),
    Field("vendor_id", "vendor_number", "int", True),
    Field("vendor_name", "vendor_name", "text"),
    Field("po_number", "po_number", "bigint", True),
    Field("order_date", "po_date", "mixed_date"),
    Field("receiving_date", "receiving_date", "mixed_date"),
    Field("invoice_date", "invoice_date", "mixed_date"),
    Field("pay_date", "pay_date", "mixed_date"),
    Field("purchase_price", "purchase_price", "decimal", True),
    Field("quantity", "quantity", "int", True),
    Field("amount", "dollars", "decimal", True),
    Field("classification", "classification", "text"),
    Field("loaded_at", "loaded_at", "timestamp"),
)

INVOICES = (
    Field("po_number", "po_number", "bigint", True),
    Field("vendor_id", "vendor_number", "int", True),
    Field("vendor_name", "vendor_name", "text"),
    Field("order_date", "po_date", "mixed_date"),
    Field("invoice_date", "invoice_date", "mixed_date"),
    Field("pay_date", "pay_date", "mixed_date"),
    Field("quantity", "quantity", "bigint", True),
    Field("amount", "dollars", "total", True),
    Field("freight", "freight", "total", True),
    Field("approval", "approval", "text"),
)

PRICE_LIST = (
    Field("brand_id", "brand", "text"),
    Field("description", "description", "text"),
    Field("price", "price", "decimal", True),
    Field("size", "size", "text"),
    Field("volume_ml", "volume", "decimal"),
    Field("classification", "classification", "text"),
    Field("purchase_price", "purchase_price", "decimal"),
    Field("vendor_id", "vendor_number", "int"),
    Field("vendor_name", "vendor_name", "text"),
)

ORDER_LINES = (
    Field("po_number", "po_number", "bigint", True),
    Field("sku_id", "inventory_id", "text"),
    Field("vendor_id", "vendor_number", "int", True),
    Field("order_date", "po_date", "mixed_date"),
    Field("expected_date", "expected_date", "mixed_date"),
    Field("quantity", "ordered_quantity", "bigint", True),
)

SPECS = {
    "opening_stock": OPENING,
    "closing_stock": CLOSING,
    "sales_log": SALES,
    "purchase_lines": PURCHASES,
    "purchase_invoices": INVOICES,
    "price_list": PRICE_LIST,
    "order_lines": ORDER_LINES,
}

def clean(raw: DataFrame, spec: tuple[Field, ...]) -> DataFrame:
    """Typed, cleaned rows of a raw extract; rows that fail to parse are left out.

    Each value is parsed once.  A filter on the parsed values would be pushed
    below the projection and re-parse every field, so the rows are kept by
    exploding a zero-or-one element array instead; unused columns still prune.
    """
    nulls = {f.name: f"_raw_null_{f.name}" for f in spec if f.required}
    typed = raw.select(*[_typed(f).alias(f.name) for f in spec],
                       *[F.col(f.source).isNull().alias(nulls[f.name]) for f in spec if f.required])
    ok = F.lit(True)
    for name, null_flag in nulls.items():
        ok = ok & (F.col(null_flag) | F.col(name).isNotNull())
    keep = F.explode(F.when(ok, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return typed.select(*[f.name for f in spec], keep.alias("_keep")).drop("_keep")


def quarantine(raw: DataFrame, spec: tuple[Field, ...]) -> DataFrame:
    """Raw rows whose required numbers or dates do not parse, with the failing fields named."""
    bad = [F.when(F.col(f.source).isNotNull() & _typed(f).isNull(), F.lit(f.name))
           for f in spec if f.required]
    reasons = F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>")
    return (raw.select("*", reasons.alias("failed_fields"))
            .where(F.size("failed_fields") > 0))


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    return clean(raw, SPECS[table])


def quarantine_table(raw: DataFrame, table: str) -> DataFrame:
    return quarantine(raw, SPECS[table])


def repair_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove leftover double quotes from stored key columns (only rows that hold one change)."""
    return df.withColumns({
        c: F.when(F.col(c).contains('"'), strip_quotes(c)).otherwise(F.col(c)) for c in cols})
