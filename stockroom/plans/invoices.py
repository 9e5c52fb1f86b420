"""Vendor invoicing and cost: invoice and payment timeliness, freight, price variance.

Invoices are vendor documents, one per purchase order; exact duplicate rows are
the same document loaded twice and count once.  Every aggregate is a sum, count,
min or max, so Spark combines them map-side and a vendor holding most orders
still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numbers import safe_ratio


def order_receipts(purchases: DataFrame) -> DataFrame:
    """Per purchase order: the last receiving date among its lines."""
    return (purchases.where(F.col("po_number").isNotNull())
            .groupBy("po_number").agg(F.max("receiving_date").alias("last_received")))


def vendor_invoice_timeliness(invoices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per vendor: days from order and from last receipt to invoice, and from invoice to payment.

    Each gap is averaged over the invoices where both of its dates are known; an
    invoice whose order has no dated receipt only lacks the receipt gap.  An
    invoice dated before its order's last receipt counts as invoiced early.
    """
    docs = invoices.distinct().join(order_receipts(purchases), "po_number", "left")
    to_invoice = F.datediff("invoice_date", "last_received")
    to_pay = F.datediff("pay_date", "invoice_date")
    return docs.groupBy("vendor_id").agg(
        F.min("vendor_name").alias("vendor_name"),
        F.count("*").alias("invoices"),
        F.count(to_invoice).alias("received_invoices"),
        F.avg(F.datediff("invoice_date", "order_date")).alias("avg_order_to_invoice_days"),
        F.avg(to_invoice).alias("avg_receipt_to_invoice_days"),
        F.avg(to_pay).alias("avg_invoice_to_pay_days"),
        F.max(to_pay).alias("max_invoice_to_pay_days"),
        F.count_if(to_invoice < 0).alias("invoiced_before_receipt"))


def freight_share_by_vendor(invoices: DataFrame) -> DataFrame:
    """Per vendor and invoice month: invoiced dollars, freight, and freight over dollars.

    The share is a ratio of the month's sums (not a mean of per-invoice ratios)
    and is null where no dollars were invoiced.  Invoices without a date form
    their own month with null year and month rather than being dropped.
    """
    per_month = (invoices.distinct()
                 .groupBy("vendor_id", F.year("invoice_date").alias("year"),
                          F.month("invoice_date").alias("month"))
                 .agg(F.count("*").alias("invoices"),
                      F.sum("amount").alias("dollars"),
                      F.sum("freight").alias("freight")))
    return per_month.withColumn("freight_share", safe_ratio(F.col("freight"), F.col("dollars")))


def purchase_price_variance(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per vendor: what its lines cost against the catalogue's standard unit cost.

    Lines are first summed per vendor, brand and unit price, so the join to the
    catalogue sees a few rows per brand however many lines a brand has.  Only
    lines of catalogued brands with a unit price are valued; ``lines`` counts all
    of the vendor's lines with a brand.
    """
    per_price = (purchases.where(F.col("vendor_id").isNotNull() & F.col("brand_id").isNotNull())
                 .groupBy("vendor_id", "brand_id", "purchase_price")
                 .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units")))
    cost = (price_list.where(F.col("brand_id").isNotNull()).groupBy("brand_id")
            .agg(F.max("purchase_price").alias("unit_cost")))
    valued = per_price.join(cost, "brand_id", "left")
    known = F.col("unit_cost").isNotNull() & F.col("purchase_price").isNotNull()
    paid = F.when(known, F.col("purchase_price") * F.col("units"))
    standard = F.when(known, F.col("unit_cost") * F.col("units"))
    per_vendor = valued.groupBy("vendor_id").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(known, F.col("lines"))).alias("valued_lines"),
        F.sum(F.when(known, F.col("units"))).alias("valued_units"),
        F.sum(paid).alias("paid"),
        F.sum(standard).alias("at_standard"),
        F.sum(F.when(known & (F.col("purchase_price") != F.col("unit_cost")), F.col("lines")))
        .alias("lines_off_standard"))
    variance = F.col("paid") - F.col("at_standard")
    return per_vendor.select(
        "vendor_id", "lines", F.coalesce("valued_lines", F.lit(0)).alias("valued_lines"),
        "valued_units", "paid", "at_standard", variance.alias("variance"),
        safe_ratio(variance, F.col("at_standard")).alias("variance_share"),
        F.coalesce("lines_off_standard", F.lit(0)).alias("lines_off_standard"))
