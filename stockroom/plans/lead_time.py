"""Supplier lead time from order to receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import days_between, int_avg
from stockroom.operators.relational import delete_where, missing_from
from stockroom.plans.totals import line_count


def lead_lines(purchases: DataFrame) -> DataFrame:
    """Purchase lines whose order and receiving dates both decode, with their lead days."""
    return (purchases.where(F.col("order_date").isNotNull() & F.col("receiving_date").isNotNull())
            .withColumns({"lead": days_between("order_date", "receiving_date"), "lines": line_count(purchases)}))


def lead_time_stats(purchases: DataFrame) -> DataFrame:
    """Per brand: truncated mean, min and max lead days and the number of lines."""
    agg = (lead_lines(purchases).where(F.col("brand_id").isNotNull()).groupBy("brand_id")
           .agg(F.sum(F.col("lead") * F.col("lines")).alias("_sum"), F.sum("lines").alias("lines"),
                F.min("lead").cast("int").alias("min_lead_days"),
                F.max("lead").cast("int").alias("max_lead_days")))
    return agg.select("brand_id", int_avg("_sum", "lines").cast("int").alias("avg_lead_days"),
                      "min_lead_days", "max_lead_days", "lines")


def anomalous_lead_brands(purchases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Brands whose mean lead time exceeds the plausible maximum."""
    return lead_time_stats(purchases).where(F.col("avg_lead_days") > settings.max_lead_days)


def dim_lead_time(purchases: DataFrame, graded: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Lead-time statistics without anomalous brands; ``graded`` brands without a row get the default."""
    stats = delete_where(lead_time_stats(purchases),
                         F.col("avg_lead_days") > settings.max_lead_days)
    stats = stats.select("brand_id", "avg_lead_days", "min_lead_days", "max_lead_days",
                         F.col("lines").alias("order_count"))
    backfill = missing_from(graded.select("brand_id"), stats, ["brand_id"]).select(
        "brand_id", F.lit(settings.default_lead_days).cast("int").alias("avg_lead_days"),
        F.lit(None).cast("int").alias("min_lead_days"),
        F.lit(None).cast("int").alias("max_lead_days"),
        F.lit(None).cast("bigint").alias("order_count"))
    return stats.unionByName(backfill)


def vendor_lead_time(purchases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per vendor: lines, mean, min and max lead days and lines later than the norm."""
    return (lead_lines(purchases).groupBy("vendor_id")
            .agg(F.count("lead").alias("lines"),
                 F.avg("lead").cast("double").alias("avg_lead_days"),
                 F.min("lead").cast("int").alias("min_lead_days"),
                 F.max("lead").cast("int").alias("max_lead_days"),
                 F.count_if(F.col("lead") > settings.late_lead_days).alias("late_lines")))


def discrete_percentile(counts: DataFrame, value: str, weight: str, fraction: float) -> DataFrame:
    """Smallest ``value`` with at least ``fraction`` of the weight at or below it.

    ``counts`` holds one row per distinct value, so the ordered window below sees
    a table as large as the value range, not the lines.
    """
    cum = F.sum(weight).over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(weight).over(Window.partitionBy(F.lit(0)))
    ranked = counts.select(value, cum.alias("_cum"), total.alias("_total"))
    return ranked.where(F.col("_cum") >= F.lit(fraction) * F.col("_total")).agg(
        F.min(value).alias("p"))


def lead_time_profile(purchases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row: usable and unusable lines, negative leads, anomalous brands, normal range."""
    lines = purchases.select(
        "brand_id",
        F.when(F.col("order_date").isNotNull() & F.col("receiving_date").isNotNull(),
               days_between("order_date", "receiving_date")).alias("lead"))
    counts = lines.agg(
        F.count_if(F.col("lead").isNotNull()).alias("usable_lines"),
        F.count_if(F.col("lead").isNull()).alias("unusable_lines"),
        F.count_if(F.col("lead") < 0).alias("negative_lead_lines"))
    anomalous = anomalous_lead_brands(purchases, settings).select("brand_id")
    # Lines are counted per brand and lead value first, so a brand holding most
    # lines reaches the anti join as a few rows.
    per_brand_value = (lines.where(F.col("lead").isNotNull())
                       .groupBy("brand_id", "lead").agg(F.count("*").alias("n")))
    normal = per_brand_value.join(anomalous, "brand_id", "left_anti")
    per_value = normal.groupBy("lead").agg(F.sum("n").alias("n"))
    mean = per_value.select(F.sum(F.col("lead") * F.col("n")) / F.sum("n")).scalar()
    p10 = discrete_percentile(per_value, "lead", "n", 0.1).scalar()
    p90 = discrete_percentile(per_value, "lead", "n", 0.9).scalar()
    return counts.select(
        "usable_lines", "unusable_lines", "negative_lead_lines",
        anomalous.select(F.count("*")).scalar().alias("anomalous_brands"),
        mean.cast("double").alias("normal_mean_lead"),
        p10.cast("int").alias("normal_p10"), p90.cast("int").alias("normal_p90"))
