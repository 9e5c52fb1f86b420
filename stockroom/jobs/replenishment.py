"""Replenishment, overstock and grade reports for a chosen day.

``source`` is a folder of extracts or an opened warehouse
(:func:`stockroom.jobs.warehouse.open_warehouse`), whose stored tables then answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.config import DEFAULTS, Settings
from stockroom.jobs.common import Run, conform
from stockroom.plans import position, replay, reports
from stockroom.session import run_dir
from stockroom.sources.tables import export_by_store, read_export

YEAR_END = dt.date(2016, 12, 31)
MID_DECEMBER = dt.date(2016, 12, 15)

POSITION = ("store_id int, sku_id string, brand_id string, stock_qty bigint, "
            "stock_value decimal(18,2), avg_daily_sales double, sigma double, lead_days int, "
            "days_of_cover double, safety_stock bigint, reorder_point bigint, "
            "suggested_qty bigint, suggested_amount decimal(20,2), status string")
REPLENISHMENT = ("store_id int, sku_id string, brand_id string, description string, "
                 "grade string, stock_qty bigint, avg_daily_sales double, days_of_cover double, "
                 "lead_days int, safety_stock bigint, reorder_point bigint, suggested_qty bigint, "
                 "suggested_amount decimal(20,2), vendor_id int, vendor_name string")
EXPORT = ("store_id int, sku_id string, brand_id string, description string, grade string, "
          "stock_qty bigint, suggested_qty bigint, suggested_amount decimal(20,2), "
          "vendor_id int, vendor_name string")


def inventory_position(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Stock, demand, cover, safety stock, reorder point, order and status per SKU."""
    return conform(Run.over(spark, source, settings).position(as_of), POSITION)


def stock_on_hand(spark: SparkSession, source: str | Run, as_of: dt.date = MID_DECEMBER,
                  settings: Settings = DEFAULTS) -> DataFrame:
    """Stock per SKU on a day with product, grade, lead time and vendor attached."""
    run = Run.over(spark, source, settings)
    from stockroom.plans.snapshot import stock_on
    out = (stock_on(run.segments, as_of).join(run.bridge_brand, "sku_id", "left")
           .join(run.products, "brand_id", "left")
           .join(run.grades.select("brand_id", "abc", "xyz", "grade"), "brand_id", "left")
           .join(run.lead_time.select("brand_id", "avg_lead_days"), "brand_id", "left")
           .join(run.vendor_names, "vendor_id", "left"))
    return conform(out, "store_id int, sku_id string, brand_id string, description string, "
                        "size string, list_price decimal(10,2), stock_qty bigint, "
                        "stock_value decimal(18,2), abc string, xyz string, grade string, "
                        "avg_lead_days int, vendor_id int, vendor_name string")


def avg_daily_sales(spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> DataFrame:
    """Seven-day trailing mean and deviation of daily units per SKU and reporting day."""
    run = source if isinstance(source, Run) else Run(spark, source, settings)
    out = position.avg_daily_sales(run.x.sales, run.skus, settings.recent_start,
                                   settings.recent_end, settings)
    return conform(out, "stock_date date, sku_id string, units_7d bigint, "
                        "avg_daily_sales double, sigma double")


def company_kpis(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Headline figures of a day: stock value, brands to reorder, slow and at-risk SKUs."""
    run = Run.over(spark, source, settings)
    return conform(reports.company_kpis(run.position(as_of), as_of),
                   "as_of date, total_value decimal(28,2), brands_to_reorder bigint, "
                   "slow_moving_skus bigint, stockout_risk_skus bigint, sku_count bigint")


def store_overview(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Stores compared on a day: city, SKUs, value, brands to reorder, slow SKUs."""
    run = Run.over(spark, source, settings)
    return conform(reports.store_overview(run.position(as_of), run.stores),
                   "store_id int, city string, sku_count bigint, total_value decimal(28,2), "
                   "brands_to_reorder bigint, slow_moving_skus bigint")


def _replenishment(run: Run, as_of: dt.date, store_id: int | None = None) -> DataFrame:
    return reports.replenishment_list(run.position(as_of), run.products, run.grades,
                                      run.vendor_names, store_id)


def replenishment_list(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                       store_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """What to reorder on a day, with grade, measures, quantity, amount and vendor."""
    run = Run.over(spark, source, settings)
    return conform(_replenishment(run, as_of, store_id), REPLENISHMENT)


def replenishment_mix(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Share of brands to reorder per ABC class."""
    run = Run.over(spark, source, settings)
    return conform(reports.replenishment_mix(_replenishment(run, as_of), run.grades),
                   "abc string, brands bigint, share double")


def top_vendors(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END, k: int = 10,
                settings: Settings = DEFAULTS) -> DataFrame:
    """Vendors with the largest pending suggested order amount."""
    run = Run.over(spark, source, settings)
    return conform(reports.top_vendors(_replenishment(run, as_of), run.vendor_names, k),
                   "rank int, vendor_id int, vendor_name string, order_amount decimal(28,2), "
                   "brands bigint")


def export_replenishment_report(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                                path: str | None = None,
                                settings: Settings = DEFAULTS) -> DataFrame:
    """Write the replenishment list as CSV, one folder per store, and read it back."""
    run = Run.over(spark, source, settings)
    rows = conform(_replenishment(run, as_of), EXPORT)
    path = path or run_dir(spark, "replenishment_export")
    export_by_store(rows, path)
    schema = T._parse_datatype_string(EXPORT)
    return conform(read_export(spark, path, schema), EXPORT)


def cover_vs_value(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Stock value against days of cover per brand and status."""
    run = Run.over(spark, source, settings)
    return conform(reports.cover_vs_value(run.position(as_of)),
                   "brand_id string, status string, total_value decimal(28,2), "
                   "total_stock bigint, total_demand double, days_of_cover double")


def overstock_actions(spark: SparkSession, source: str | Run, as_of: dt.date = YEAR_END,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Excess and slow-moving stock at a month end with the suggested action."""
    run = Run.over(spark, source, settings)
    return conform(reports.overstock_actions(run.position(as_of), run.grades),
                   "store_id int, sku_id string, brand_id string, grade string, abc_used string, "
                   "status string, stock_qty bigint, days_of_cover double, action string")


def grade_matrix(spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> DataFrame:
    """The nine ABC-XYZ cells with brands, revenue, share and strategy."""
    run = Run.over(spark, source, settings)
    return conform(reports.grade_matrix(run.grades),
                   "abc string, xyz string, brands bigint, revenue decimal(28,2), "
                   "revenue_share double, strategy string")


def class_summary(spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> DataFrame:
    """Brands and revenue share per ABC class, brands and mean CV per XYZ class."""
    run = Run.over(spark, source, settings)
    return conform(reports.class_summary(run.grades),
                   "axis string, class_name string, brands bigint, revenue_share double, "
                   "mean_cv double")


def _monthly_rows(run: Run) -> DataFrame:
    return reports.monthly_with_brand(run.monthly_summary(), run.bridge_brand, run.products,
                                      run.grades)


def month_end_value_by_class(spark: SparkSession, source: str | Run,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Month-end stock value per month and ABC class."""
    run = Run.over(spark, source, settings)
    return conform(reports.month_end_value_by_class(_monthly_rows(run)),
                   "year int, month int, abc string, month_end_value decimal(28,2), skus bigint")


def stock_vs_sales_trend(spark: SparkSession, source: str | Run,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """Month-end stock value against monthly revenue."""
    run = Run.over(spark, source, settings)
    return conform(reports.stock_vs_sales_trend(_monthly_rows(run)),
                   "year int, month int, revenue decimal(28,2), month_end_value decimal(28,2)")


def turnover_matrix(spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> DataFrame:
    """Turnover by month and ABC class as a ratio of sums."""
    run = Run.over(spark, source, settings)
    return conform(reports.turnover_matrix(_monthly_rows(run)),
                   "year int, month int, turnover_a double, turnover_b double, turnover_c double")


def reorder_backtest(spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> DataFrame:
    """Stockout days per SKU in the books and with every order placed by the reorder rule."""
    run = Run.over(spark, source, settings)
    out = replay.reorder_replay(run.skus, run.segments, run.x.purchases, run.x.sales, run.bridge_brand, run.lead_time, settings)
    return conform(out, "sku_id string, store_id int, stockout_days int, replay_stockout_days int, avoided_days int, "
                        "ordered_units bigint")
