"""Dimension jobs: product, SKU bridge, store, vendor, grades and lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import parse_sku
from stockroom.jobs.common import Run, conform, store
from stockroom.plans import dimensions, grading, lead_time
from stockroom.sources.extracts import read_raw
from stockroom.functions import strip_quotes

PRODUCT = "brand_id string, description string, size string, list_price decimal(10,2), vendor_id int"
GRADE = ("brand_id string, total_sales decimal(22,2), abc string, avg_monthly_sales bigint, "
         "stddev_sales double, cv double, xyz string, grade string")
XYZ = ("brand_id string, observations bigint, avg_monthly_sales bigint, stddev_sales double, "
       "cv double, xyz string")
LEAD = "brand_id string, avg_lead_days int, min_lead_days int, max_lead_days int, order_count bigint"


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per opening or sold brand, with its current vendor."""
    run = Run(spark, folder)
    return store(conform(run.products, PRODUCT), "dim_product")


def dim_sku(spark: SparkSession, folder: str) -> DataFrame:
    """SKU bridge from opening stock, then sales, then purchases."""
    run = Run(spark, folder)
    return store(conform(run.bridge, "sku_id string, store_id int, brand_id string"), "dim_sku")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and their city as written in opening stock."""
    run = Run(spark, folder)
    return store(conform(run.stores, "store_id int, city string"), "dim_store")


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor numbers and names seen in purchase and sales lines."""
    run = Run(spark, folder)
    return store(conform(run.vendors, "vendor_id int, vendor_name string"), "dim_vendor")


def dim_date(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The calendar from the first to the last business date of the movement lines and the reporting year."""
    return Run(spark, folder, settings).calendar


def estimate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Description, size and price of every sold brand from its sales lines alone."""
    run = Run(spark, folder)
    return conform(dimensions.estimate_products(run.x.sales),
                   "brand_id string, description string, size string, est_price decimal(10,2)")


def latest_vendor_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchased brand's vendor of its most recent receipt."""
    run = Run(spark, folder)
    return conform(dimensions.latest_vendor_per_brand(run.x.purchases),
                   "brand_id string, last_received date, vendor_id int")


def parse_sku_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store, city and brand parts of every distinct SKU key in the extracts."""
    keys = None
    for table in ("opening_stock", "sales_log", "purchase_lines", "closing_stock"):
        k = read_raw(spark, folder, table).select(strip_quotes("inventory_id").alias("sku_id"))
        keys = k if keys is None else keys.unionByName(k)
    parts = keys.where(F.col("sku_id").isNotNull()).distinct().withColumn("p", parse_sku("sku_id"))
    return conform(parts.select("sku_id", "p.store_id", "p.city_part", "p.brand_part"),
                   "sku_id string, store_id int, city_part string, brand_part string")


def abc_classify(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Brands ranked by revenue and classed A, B or C by cumulative share."""
    run = Run(spark, folder, settings)
    return conform(run.abc, "brand_id string, total_sales decimal(22,2), "
                            "cumulative_share double, abc string")


def store_abc_classify(spark: SparkSession, folder: str,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Brands classed A, B or C within each store by their revenue in that store."""
    run = Run(spark, folder, settings)
    return conform(grading.store_abc_classify(run.x.sales, run.bridge, settings),
                   "store_id int, brand_id string, total_sales decimal(22,2), "
                   "cumulative_share double, abc string")


def xyz_classify(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Brands classed X, Y or Z by the variability of store-SKU monthly units."""
    run = Run(spark, folder, settings)
    return conform(run.xyz, XYZ)


def xyz_classify_brand_month(spark: SparkSession, folder: str,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """XYZ classes on one unit total per brand and month."""
    run = Run(spark, folder, settings)
    return conform(grading.xyz_classify(run.x.sales, run.bridge, settings, grain="brand_month"), XYZ)


def dim_brand_grade(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """ABC and XYZ classes per sold brand and their nine-cell grade."""
    run = Run(spark, folder, settings, totals=True)
    return store(conform(run.grades, GRADE), "dim_brand_grade")


def dim_lead_time(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-brand lead-time statistics, anomalies dropped, graded brands defaulted."""
    run = Run(spark, folder, settings, totals=True)
    return store(conform(run.lead_time, LEAD), "dim_lead_time")


def anomalous_lead_brands(spark: SparkSession, folder: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Brands whose mean lead time exceeds the plausible maximum."""
    run = Run(spark, folder, settings)
    return conform(lead_time.anomalous_lead_brands(run.x.purchases, settings),
                   "brand_id string, avg_lead_days int, min_lead_days int, max_lead_days int, "
                   "lines bigint")


def vendor_lead_time(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Lead time per vendor, to compare supplier reliability."""
    run = Run(spark, folder, settings)
    return conform(lead_time.vendor_lead_time(run.x.purchases, settings),
                   "vendor_id int, lines bigint, avg_lead_days double, min_lead_days int, "
                   "max_lead_days int, late_lines bigint")


def lead_time_profile(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One-row summary of usable lines, negative leads, anomalies and the normal range."""
    run = Run(spark, folder, settings)
    return conform(lead_time.lead_time_profile(run.x.purchases, settings),
                   "usable_lines bigint, unusable_lines bigint, negative_lead_lines bigint, "
                   "anomalous_brands bigint, normal_mean_lead double, normal_p10 int, "
                   "normal_p90 int")
