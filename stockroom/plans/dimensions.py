"""Product, SKU, store and vendor dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.operators.relational import date_spine, one_per_key, priority_union, union_distinct

SKU_SOURCES = ("opening", "sales", "purchases")


def sku_tuples(df: DataFrame) -> DataFrame:
    return df.where(F.col("sku_id").isNotNull()).select("sku_id", "store_id", "brand_id").distinct()


def dim_sku_sourced(opening: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """The SKU bridge with the source of each row: opening first, then sales, then purchases."""
    return priority_union([sku_tuples(opening), sku_tuples(sales), sku_tuples(purchases)],
                          ["sku_id"], SKU_SOURCES)


def dim_sku(opening: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct (sku, store, brand) tuples; later sources only add SKUs earlier ones lack."""
    return dim_sku_sourced(opening, sales, purchases).drop("source")


def sku_brand(bridge: DataFrame) -> DataFrame:
    """One brand per SKU from the bridge (the greatest if a SKU has two tuples)."""
    return bridge.groupBy("sku_id").agg(F.max("brand_id").alias("brand_id"))


def dim_store(opening: DataFrame) -> DataFrame:
    """Distinct store and city pairs as written in opening stock."""
    return opening.select("store_id", "city").distinct()


def dim_vendor(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct vendor id and name pairs seen in purchase and sales lines."""
    return union_distinct(purchases.select("vendor_id", "vendor_name"),
                          sales.select("vendor_id", "vendor_name"))


def vendor_names(vendors: DataFrame) -> DataFrame:
    """One name per vendor: the smallest of its spellings."""
    return vendors.groupBy("vendor_id").agg(F.min("vendor_name").alias("vendor_name"))


def estimate_products(sales: DataFrame) -> DataFrame:
    """Per sold brand: greatest description and size, highest sales price."""
    return (sales.where(F.col("brand_id").isNotNull()).groupBy("brand_id")
            .agg(F.max("description").alias("description"), F.max("size").alias("size"),
                 F.max("price").alias("est_price")))


def latest_vendor_per_brand(purchases: DataFrame) -> DataFrame:
    """Vendor of each brand's latest receipt; the lowest vendor id among same-day receipts."""
    lines = purchases.where(F.col("brand_id").isNotNull() & F.col("receiving_date").isNotNull())
    best = F.max(F.struct(F.col("receiving_date").alias("d"), (-F.col("vendor_id")).alias("v")))
    return (lines.groupBy("brand_id").agg(best.alias("_best"))
            .select("brand_id", F.col("_best.d").alias("last_received"),
                    (-F.col("_best.v")).cast("int").alias("vendor_id")))


def opening_products(opening: DataFrame) -> DataFrame:
    """Each opening brand's attributes from its row with the lowest store and SKU."""
    rows = opening.where(F.col("brand_id").isNotNull())
    first = one_per_key(rows, ["brand_id"],
                        [F.col("store_id").asc_nulls_last(), F.col("sku_id").asc_nulls_last(),
                         F.col("description").asc_nulls_last(), F.col("size").asc_nulls_last(),
                         F.col("price").asc_nulls_last()])
    return first.select("brand_id", "description", "size", F.col("price").alias("list_price"))


def dim_product_sourced(opening: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products with the source that supplied them (opening or sales)."""
    from_opening = opening_products(opening).withColumn("source", F.lit("opening"))
    sold_only = (estimate_products(sales)
                 .join(from_opening.select("brand_id"), "brand_id", "left_anti")
                 .select("brand_id", "description", "size",
                         F.col("est_price").alias("list_price"), F.lit("sales").alias("source")))
    vendors = latest_vendor_per_brand(purchases).select("brand_id", "vendor_id")
    return from_opening.unionByName(sold_only).join(vendors, "brand_id", "left")


def dim_product(opening: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per opening or sold brand with description, size, list price and vendor."""
    return dim_product_sourced(opening, sales, purchases).select(
        "brand_id", "description", "size", "list_price", "vendor_id")


def date_range(sales: DataFrame, purchases: DataFrame, settings: Settings = DEFAULTS) -> tuple[dt.date, dt.date]:
    """The first and last day of sales, receipts and the reporting year.

    A mistyped serial day can name any century, so only the years beside the reporting
    year count.
    """
    dates = (sales.select(F.col("sales_date").alias("date"))
             .unionByName(purchases.select(F.col("receiving_date").alias("date"))))
    near = dates.where(F.abs(F.year("date") - settings.period_start.year) <= 1)
    first, last = near.agg(F.min("date"), F.max("date")).first()
    return (min(first or settings.period_start, settings.period_start),
            max(last or settings.period_end, settings.period_end))


def dim_date(spark, start, end) -> DataFrame:
    """Calendar dimension: one row per day with year, quarter, month, day and month-end flag."""
    days = date_spine(spark, start, end)
    return days.select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                       F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                       (F.col("date") == F.last_day("date")).alias("is_month_end"))
