"""What was ordered from vendors against what arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import safe_ratio


def open_orders(ordered: DataFrame, purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders and SKUs of which fewer units had arrived by ``as_of`` than were ordered by then.

    ``ordered`` has one row per order line, without repeats.  Both sides are summed per
    order and SKU before they meet.
    """
    day = F.lit(as_of)
    items = (ordered.where(F.col("order_date") <= day).groupBy("po_number", "sku_id")
             .agg(F.min("vendor_id").alias("vendor_id"), F.sum("quantity").alias("ordered_qty"),
                  F.max("expected_date").alias("expected_date")))
    arrived = (purchases.where(F.col("receiving_date") <= day).groupBy("po_number", "sku_id")
               .agg(F.sum("quantity").alias("received_qty")))
    both = items.join(arrived, ["po_number", "sku_id"], "left").fillna(0, ["received_qty"])
    late = F.datediff(day, "expected_date")
    return both.where("ordered_qty > received_qty").select(
        "po_number", "sku_id", "vendor_id", "ordered_qty", "received_qty",
        (F.col("ordered_qty") - F.col("received_qty")).alias("open_qty"), "expected_date",
        F.when(late > 0, late).when(late <= 0, 0).alias("days_overdue"))


def vendor_fill_rate(ordered: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per vendor the share of ordered units that arrived, and that arrived when promised.

    An excess on one order and SKU does not make up for what another lacks.
    """
    keys = ["vendor_id", "po_number", "sku_id"]
    items = ordered.groupBy(*keys).agg(F.sum("quantity").alias("ordered"),
                                       F.max("expected_date").alias("due"))
    arrived = purchases.groupBy(*keys, "receiving_date").agg(F.sum("quantity").alias("units"))
    in_time = F.col("due").isNull() | (F.col("receiving_date") <= F.col("due"))
    per_item = (items.join(arrived, keys, "left").groupBy(*keys, "ordered")
                .agg(F.sum("units").alias("delivered"),
                     F.sum(F.when(in_time, F.col("units"))).alias("on_time")))

    def counted(units: str):
        return F.sum(F.least(F.greatest(F.coalesce(units, F.lit(0)), F.lit(0)), "ordered"))

    totals = per_item.groupBy("vendor_id").agg(
        F.sum("ordered").alias("ordered_units"), counted("delivered").alias("delivered_units"),
        counted("on_time").alias("on_time_units"))
    return totals.select("*", safe_ratio("delivered_units", "ordered_units").alias("fill_rate"),
                         safe_ratio("on_time_units", "ordered_units").alias("on_time_rate"))


def draft_orders(wanted: DataFrame, open_items: DataFrame, unit_costs: DataFrame, as_of: dt.date,
                 lost_after: int = 30) -> DataFrame:
    """What to order of each SKU to reorder, less what is already on its way.

    ``wanted`` is a replenishment list and ``open_items`` come from :func:`open_orders`.
    Items without a date or more than ``lost_after`` days overdue are no longer expected.
    """
    expected = open_items.where(F.col("expected_date") >= F.lit(as_of - dt.timedelta(days=lost_after)))
    coming = expected.groupBy("sku_id").agg(F.sum("open_qty").alias("on_order_qty"))
    rows = wanted.join(coming, "sku_id", "left").fillna(0, ["on_order_qty"]).where("suggested_qty > on_order_qty")
    order_qty = F.col("suggested_qty") - F.col("on_order_qty")
    return rows.join(unit_costs, "brand_id", "left").select(
        "vendor_id", "store_id", "sku_id", "brand_id", "suggested_qty", "on_order_qty", order_qty.alias("order_qty"),
        "unit_cost", (order_qty * F.col("unit_cost")).alias("amount"))
