"""Jobs for buyers: open orders, vendor reliability, transfers, stock age and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs.common import Run, conform
from stockroom.jobs.replenishment import MID_DECEMBER, YEAR_END, replenishment_list
from stockroom.operators.cleaning import clean_table
from stockroom.plans import ageing, costing, forecast, orders, transfers
from stockroom.session import run_dir
from stockroom.sources.tables import export_by, read_table, write_table

LAST_MONTH = dt.date(2016, 12, 1)
ORDERS_PER_TASK = 100  # each is a file of its own, which takes far longer to create than to fill


def order_lines(run: Run) -> DataFrame:
    """The typed order lines, each once; lines that repeat another in every value are replays."""
    return clean_table(run.x.raw("order_lines").distinct(), "order_lines")


def open_orders(spark: SparkSession, folder: str, as_of: dt.date = MID_DECEMBER) -> DataFrame:
    """What is ordered but not delivered on a day, and how long it is overdue."""
    run = Run(spark, folder)
    return conform(orders.open_orders(order_lines(run), run.x.purchases, as_of),
                   "po_number bigint, sku_id string, vendor_id int, ordered_qty bigint, received_qty bigint, "
                   "open_qty bigint, expected_date date, days_overdue int")


def vendor_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, the share of ordered units delivered, and delivered on time."""
    run = Run(spark, folder)
    return conform(orders.vendor_fill_rate(order_lines(run), run.x.purchases),
                   "vendor_id int, ordered_units bigint, delivered_units bigint, on_time_units bigint, "
                   "fill_rate double, on_time_rate double")


def stock_age(spark: SparkSession, folder: str, as_of: dt.date = YEAR_END) -> DataFrame:
    """The stock on hand by the day it came, to find what to clear first."""
    run = Run(spark, folder)
    return conform(ageing.stock_age(run.skus, run.segments, run.x.purchases, as_of),
                   "sku_id string, source string, since date, store_id int, units bigint, age_days int, "
                   "stock_value decimal(18,2)")


def store_transfers(spark: SparkSession, folder: str, as_of: dt.date = YEAR_END) -> DataFrame:
    """Moves of overstocked brands to stores that would otherwise reorder them."""
    return conform(transfers.store_transfers(Run(spark, folder).position(as_of)),
                   "brand_id string, from_sku string, to_sku string, from_store int, to_store int, units bigint")


def demand_forecast(spark: SparkSession, folder: str, origin: dt.date = LAST_MONTH) -> DataFrame:
    """Expected unit sales of each SKU in the four weeks from a day on, beside the actual ones."""
    return conform(forecast.demand_forecast(Run(spark, folder).x.sales, origin),
                   "sku_id string, forecast_units double, last_units bigint, actual_units bigint")


def draft_purchase_orders(spark: SparkSession, folder: str, as_of: dt.date = MID_DECEMBER, out: str | None = None) -> DataFrame:
    """Turn a day's replenishment list into orders, less what vendors already owe.

    All lines are stored in ``out``/lines, and each order as text in a folder of its vendor
    and store below ``out``/orders.  SKUs without a vendor are in no order.
    """
    run, out = Run(spark, folder, totals=True), out or run_dir(spark, "purchase-orders")
    on_order = open_orders(spark, folder, as_of)
    rows = conform(orders.draft_orders(replenishment_list(spark, run, as_of), on_order, costing.lowest_cost(run.x.price_list), as_of),
                   "vendor_id int, store_id int, sku_id string, brand_id string, suggested_qty bigint, on_order_qty bigint, "
                   "order_qty bigint, unit_cost decimal(10,2), amount decimal(20,2)")
    write_table(rows, f"{out}/lines")
    lines = read_table(spark, f"{out}/lines")
    in_orders, order = lines.where("vendor_id is not null"), ["vendor_id", "store_id"]
    tasks = -(-in_orders.select(*order).distinct().count() // ORDERS_PER_TASK)
    export_by(in_orders, f"{out}/orders", order, ["sku_id"], max(1, tasks))
    return lines
