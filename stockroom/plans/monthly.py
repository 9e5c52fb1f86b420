"""Monthly sales joined with monthly stock: the turnover fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import safe_ratio


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per store, SKU and month with at least one sales line."""
    return (sales.where(F.col("sales_date").isNotNull())
            .groupBy("store_id", "sku_id", F.year("sales_date").alias("year"),
                     F.month("sales_date").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("sales_qty"),
                 F.sum("amount").cast("decimal(20,2)").alias("sales_amount")))


def monthly_summary(sales: DataFrame, stock: DataFrame, exact_avg: bool = False) -> DataFrame:
    """Monthly sales with start, end and mean stock and turnover = units / mean stock.

    Both sides are reduced to SKU-month before the join.  Months without stock
    history keep null stock and turnover; stock that did not sell has no row.
    """
    avg_col = "avg_stock_exact" if exact_avg else "avg_stock"
    stock_side = stock.select("sku_id", "year", "month", "start_stock", "end_stock",
                              F.col(avg_col).alias("avg_stock"))
    joined = monthly_sales(sales).join(stock_side, ["sku_id", "year", "month"], "left")
    return joined.select(
        "store_id", "sku_id", "year", "month", "sales_qty", "sales_amount",
        "start_stock", "end_stock", "avg_stock",
        safe_ratio("sales_qty", "avg_stock").alias("turnover"))
