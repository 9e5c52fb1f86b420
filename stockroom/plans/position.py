"""Stock position of every opening SKU on a day: demand, cover, safety stock, reorder.

The dashboard measures have no published formula; these follow the textbook
reorder-point model:

* demand: units sold in the last ``demand_days`` days (days without sales count
  as 0), their daily mean and sample deviation sigma;
* lead time L: the brand's mean lead days, the default when unknown, floored at 0;
* safety stock = ceil(z * sigma * sqrt(L)); reorder point = ceil(units * L / days)
  + safety stock; suggested order = max(0, reorder point - stock);
* status, first match: stockout_risk (no stock or below the reorder point),
  slow_moving (no demand or cover above ``slow_days``), excess (cover above
  ``healthy_days``), else healthy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import safe_ratio
from stockroom.plans.snapshot import stock_on


def recent_demand(sales: DataFrame, as_of: dt.date,
                  settings: Settings = DEFAULTS) -> DataFrame:
    """Units sold per SKU in the trailing window ending ``as_of``, with their deviation.

    Daily totals are summed, and squared, per SKU; the sample variance of the
    ``days`` daily values (zeros included) is ``(days * sum_sq - sum^2) / (days * (days - 1))``,
    exact in integers.
    """
    days = settings.demand_days
    first = as_of - dt.timedelta(days=days - 1)
    daily = (sales.where(F.col("sales_date").between(F.lit(first), F.lit(as_of)))
             .groupBy("sku_id", "sales_date").agg(F.sum("quantity").cast("bigint").alias("units")))
    per_sku = daily.groupBy("sku_id").agg(F.sum("units").alias("units"),
                                          F.sum(F.col("units") * F.col("units")).alias("sum_sq"))
    return per_sku.select("sku_id", "units", deviation("units", "sum_sq", days).alias("sigma"))


def deviation(units: str, sum_sq: str, days: int) -> Column:
    """The sample deviation of ``days`` daily values, from their sum and sum of squares."""
    var = (F.lit(days) * F.col(sum_sq) - F.col(units) * F.col(units)).cast("double") / F.lit(days * (days - 1))
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def usable_lead_days(settings: Settings = DEFAULTS) -> Column:
    """A brand's mean lead days, the default where unknown, and never below 0."""
    return F.greatest(F.lit(0), F.coalesce(F.col("avg_lead_days"), F.lit(settings.default_lead_days))).cast("int")


def days_of_cover(pos: DataFrame) -> DataFrame:
    """Stock over mean daily sales; null without demand."""
    cover = F.when(F.col("avg_daily_sales") > 0, safe_ratio("stock_qty", "avg_daily_sales"))
    return pos.withColumn("days_of_cover", cover)


def safety_stock(pos: DataFrame, z: float = DEFAULTS.service_z) -> DataFrame:
    """ceil(z * sigma * sqrt(lead days)): more buffer for erratic demand and long leads."""
    return pos.withColumn("safety_stock",
                          F.ceil(F.lit(z) * F.col("sigma") * F.sqrt("lead_days")).cast("bigint"))


def reorder_point(pos: DataFrame, days: int = DEFAULTS.demand_days) -> DataFrame:
    """Demand over the lead time, ceil(units * L / days) computed exactly, plus safety stock."""
    cycle = F.ceil((F.col("units") * F.col("lead_days")).cast("double") / F.lit(days)).cast("bigint")
    return pos.withColumn("reorder_point", cycle + F.col("safety_stock"))


def suggested_order(pos: DataFrame) -> DataFrame:
    """Units to order up to the reorder point, and their amount at list price."""
    qty = F.greatest(F.lit(0), F.col("reorder_point") - F.col("stock_qty")).cast("bigint")
    return pos.withColumns({
        "suggested_qty": qty,
        "suggested_amount": (qty * F.col("list_price")).cast("decimal(20,2)")})


def stock_status(pos: DataFrame, healthy_days: int = DEFAULTS.healthy_days,
                 slow_days: int = DEFAULTS.slow_days) -> DataFrame:
    """The first matching state: stockout_risk, slow_moving, excess, else healthy."""
    status = (F.when((F.col("stock_qty") == 0) | (F.col("stock_qty") < F.col("reorder_point")),
                     F.lit("stockout_risk"))
              .when((F.col("avg_daily_sales") <= 0) | (F.col("days_of_cover") > slow_days),
                    F.lit("slow_moving"))
              .when(F.col("days_of_cover") > healthy_days, F.lit("excess"))
              .otherwise(F.lit("healthy")))
    return pos.withColumn("status", status)


def inventory_position(segments: DataFrame, sales: DataFrame, bridge_brand: DataFrame,
                       lead_time: DataFrame, products: DataFrame, as_of: dt.date,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """One row per opening SKU on ``as_of`` with the replenishment measures."""
    stock = stock_on(segments, as_of).join(recent_demand(sales, as_of, settings), "sku_id", "left")
    return with_measures(stock, bridge_brand, lead_time, products, settings).select(
        "store_id", "sku_id", "brand_id", "stock_qty", "stock_value", "avg_daily_sales", "sigma",
        "lead_days", "days_of_cover", "safety_stock", "reorder_point", "suggested_qty",
        "suggested_amount", "status")


def with_measures(stock: DataFrame, bridge_brand: DataFrame, lead_time: DataFrame, products: DataFrame,
                  settings: Settings = DEFAULTS) -> DataFrame:
    """``stock`` with all measures; it has ``stock_qty`` and the ``units`` and ``sigma`` of recent demand, null without any."""
    pos = (stock.join(bridge_brand, "sku_id", "left")
           .join(lead_time.select("brand_id", "avg_lead_days"), "brand_id", "left")
           .join(products.select("brand_id", "list_price"), "brand_id", "left"))
    units = F.coalesce(F.col("units"), F.lit(0))
    pos = pos.withColumns({
        "units": units, "avg_daily_sales": (units / F.lit(settings.demand_days)).cast("double"),
        "sigma": F.coalesce(F.col("sigma"), F.lit(0.0)), "lead_days": usable_lead_days(settings)})
    pos = safety_stock(days_of_cover(pos), settings.service_z)
    pos = suggested_order(reorder_point(pos, settings.demand_days))
    return stock_status(pos, settings.healthy_days, settings.slow_days)


def avg_daily_sales(sales: DataFrame, skus: DataFrame, start: dt.date, end: dt.date,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Trailing mean and deviation of daily units per opening SKU for each day in range.

    Each day's sales feed the ``days`` windows that contain it, so the work stays
    proportional to the sales lines; the SKU-day grid is made only for the output.
    """
    days = settings.demand_days
    first = start - dt.timedelta(days=days - 1)
    daily = (sales.where(F.col("sales_date").between(F.lit(first), F.lit(end)))
             .groupBy("sku_id", "sales_date").agg(F.sum("quantity").cast("bigint").alias("units")))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")
    spread = (daily.select("sku_id", "units", "sales_date", offsets)
              .select("sku_id", "units", F.date_add("sales_date", F.col("_k")).alias("stock_date"))
              .where(F.col("stock_date").between(F.lit(start), F.lit(end))))
    windows = spread.groupBy("sku_id", "stock_date").agg(
        F.sum("units").alias("units_7d"), F.sum(F.col("units") * F.col("units")).alias("sum_sq"))
    grid = skus.select("sku_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("stock_date"))
    joined = grid.join(windows, ["sku_id", "stock_date"], "left")
    units = F.coalesce(F.col("units_7d"), F.lit(0)).cast("bigint")
    sum_sq = F.coalesce(F.col("sum_sq"), F.lit(0))
    var = ((F.lit(days) * sum_sq - units * units).cast("double") / F.lit(days * (days - 1)))
    return joined.select("stock_date", "sku_id", units.alias("units_7d"),
                         (units / F.lit(days)).cast("double").alias("avg_daily_sales"),
                         F.sqrt(F.greatest(var, F.lit(0.0))).alias("sigma"))
