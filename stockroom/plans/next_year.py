"""The opening stock of the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_skus(rows: DataFrame) -> DataFrame:
    """One row per SKU of a stock count: summed units, greatest brand and price."""
    texts = ("store_id", "city", "brand_id", "description", "size", "price")
    return (rows.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
            .agg(F.sum("on_hand").alias("on_hand"), *[F.max(c).alias(c) for c in texts]))


def next_opening(closing: DataFrame, opening: DataFrame, book: DataFrame, first_day: dt.date) -> DataFrame:
    """The year-end count, and for SKUs that nobody counted the stock that the books still show.

    ``book`` has the ``stock_qty`` of each opening SKU at the end of the year.
    """
    count = counted_skus(closing).withColumn("source", F.lit("count"))
    missed = (book.where("stock_qty > 0").select("sku_id", "stock_qty").join(count.select("sku_id"), "sku_id", "left_anti")
              .join(counted_skus(opening), "sku_id").withColumn("on_hand", F.col("stock_qty")).drop("stock_qty")
              .withColumn("source", F.lit("book")))
    return count.unionByName(missed).withColumn("start_date", F.lit(first_day))
