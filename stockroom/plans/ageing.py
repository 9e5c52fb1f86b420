"""How long the stock on hand has been lying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import clamp_at_zero


def stock_age(skus: DataFrame, segments: DataFrame, purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """The stock of ``as_of`` by the day it came, if units leave in the order they came.

    The stock then consists of the latest receipts; what these do not cover is opening
    stock.  Receipts are summed per SKU and day first, so a SKU has at most one row a day.
    """
    day = F.lit(as_of)
    stock = (segments.where((F.col("seg_start") <= day) & (F.col("seg_end") >= day) & (F.col("balance") > 0))
             .select("sku_id", "store_id", "price", clamp_at_zero(F.col("balance")).alias("stock_qty"))
             .join(skus.select("sku_id", "start_date"), "sku_id"))
    received = (purchases.where(F.col("receiving_date") <= day).groupBy("sku_id", "receiving_date")
                .agg(F.sum("quantity").alias("qty")).where("qty > 0"))
    layers = (stock.join(received, "sku_id").where(F.col("receiving_date") >= F.col("start_date"))
              .select(*stock.columns, F.lit("receipt").alias("source"), F.col("receiving_date").alias("since"), "qty"))
    opening = stock.select("*", F.lit("opening").alias("source"), F.col("start_date").alias("since"),
                           F.col("stock_qty").alias("qty"))
    later = (Window.partitionBy("sku_id").orderBy(F.col("source").desc(), F.col("since").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("stock_qty") - F.coalesce(F.sum("qty").over(later), F.lit(0))
    units = layers.unionByName(opening).withColumn("units", F.least("qty", left)).where("units > 0")
    return units.select("sku_id", "source", "since", "store_id", "units", F.datediff(day, "since").alias("age_days"),
                        (F.col("units") * F.col("price")).alias("stock_value"))
