"""Movement lines summed per SKU, brand, vendor and day.

Every report needs the same few sums over the lines.  The totals keep the lines' column
names, so a plan that sums, lists or takes a maximum works on either; one that counts
lines sums ``lines``.  Totals of several batches lie side by side as lines would, and
need no merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES_TOTALS = ("store_id int, sku_id string, brand_id string, vendor_id int, vendor_name string, sales_date date, "
                "quantity bigint, amount decimal(20,2), price decimal(10,2), description string, size string, lines bigint")
PURCHASE_TOTALS = ("store_id int, sku_id string, brand_id string, vendor_id int, vendor_name string, order_date date, "
                   "receiving_date date, quantity bigint, lines bigint")


def sales_totals(sales: DataFrame) -> DataFrame:
    """Units, revenue and lines per SKU, brand, vendor, texts and sales day, with the greatest price.

    A SKU hardly changes its texts.  As keys they cost few rows more, while the greatest text
    of each group would make Spark sort all lines instead of hashing them.  Only the totals are
    sorted: with equal texts side by side they take less room.
    """
    return sales.groupBy("store_id", "sku_id", "brand_id", "vendor_id", "vendor_name", "sales_date", "description", "size").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"), F.max("price").alias("price"),
        F.count("*").alias("lines")).sortWithinPartitions("store_id", "sku_id", "sales_date")


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Units and lines per SKU, brand, vendor, order day and receiving day."""
    return purchases.groupBy("store_id", "sku_id", "brand_id", "vendor_id", "vendor_name", "order_date",
                             "receiving_date").agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))


def line_count(df: DataFrame) -> Column:
    """How many lines a row of ``df`` stands for."""
    return F.col("lines") if "lines" in df.columns else F.lit(1)
