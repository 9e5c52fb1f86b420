"""Vendor invoicing reports: invoice and payment timeliness, freight cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs.common import Run, conform
from stockroom.plans import invoices


def vendor_invoice_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: how long after ordering and receiving it invoices, and how long payment takes."""
    run = Run(spark, folder)
    return conform(invoices.vendor_invoice_timeliness(run.x.invoices, run.x.purchases),
                   "vendor_id int, vendor_name string, invoices bigint, received_invoices bigint, "
                   "avg_order_to_invoice_days double, avg_receipt_to_invoice_days double, "
                   "avg_invoice_to_pay_days double, max_invoice_to_pay_days int, "
                   "invoiced_before_receipt bigint")


def freight_share_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Freight charged as a share of invoiced dollars per vendor and invoice month."""
    run = Run(spark, folder)
    return conform(invoices.freight_share_by_vendor(run.x.invoices),
                   "vendor_id int, year int, month int, invoices bigint, "
                   "dollars decimal(20,2), freight decimal(20,2), freight_share double")


def purchase_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: purchase-line cost against the catalogue's standard unit cost."""
    run = Run(spark, folder)
    return conform(invoices.purchase_price_variance(run.x.purchases, run.x.price_list),
                   "vendor_id int, lines bigint, valued_lines bigint, valued_units bigint, "
                   "paid decimal(22,2), at_standard decimal(22,2), variance decimal(22,2), "
                   "variance_share double, lines_off_standard bigint")
