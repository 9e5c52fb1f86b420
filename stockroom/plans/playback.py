"""The stock position over a range of days, as the dashboard plays it back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import clamp_at_zero
from stockroom.operators.relational import expand_days
from stockroom.plans.position import deviation, with_measures
from stockroom.plans.timeline import demand_events, spells


def position_spells(segments: DataFrame, sales: DataFrame, bridge_brand: DataFrame, lead_time: DataFrame,
                    products: DataFrame, start: dt.date, end: dt.date, settings: Settings = DEFAULTS) -> DataFrame:
    """The measures of ``inventory_position`` for every opening SKU and day, one row per unchanged spell.

    A SKU's position changes when its balance does and when a day's sales enter or leave
    the demand window; only then is it worked out.
    """
    inside = segments.where((F.col("seg_end") >= F.lit(start)) & (F.col("seg_start") <= F.lit(end)))
    stock = inside.select("sku_id", F.greatest("seg_start", F.lit(start)).alias("day"),
                          F.struct("balance", "store_id", "price").alias("held"))
    events = stock.unionByName(demand_events(sales, start, end, settings), allowMissingColumns=True)
    rows = spells(events, end, ["units", "sum_sq"], ["held"]).where(F.col("held").isNotNull())
    quantity = clamp_at_zero(F.col("held.balance")).cast("bigint")
    rows = rows.select("sku_id", "held.store_id", "valid_from", "valid_to", "units",
                       deviation("units", "sum_sq", settings.demand_days).alias("sigma"), quantity.alias("stock_qty"),
                       (quantity * F.col("held.price")).cast("decimal(18,2)").alias("stock_value"))
    return with_measures(rows, bridge_brand, lead_time, products, settings)


def status_by_day(rows: DataFrame) -> DataFrame:
    """Per day, store and stock status: SKUs, their value and the brands to reorder."""
    days = rows.select(expand_days(F.col("valid_from"), F.col("valid_to")).alias("stock_date"), "store_id", "status",
                       "stock_value", F.when(F.col("suggested_qty") > 0, F.col("brand_id")).alias("to_reorder"))
    return days.groupBy("stock_date", "store_id", "status").agg(
        F.count("*").alias("sku_count"), F.coalesce(F.sum("stock_value"), F.lit(0)).alias("stock_value"),
        F.count_distinct("to_reorder").alias("brands_to_reorder"))
