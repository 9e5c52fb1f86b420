"""Incremental loads: sales windows, new SKUs and restatement of late movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import timestamp_lit
from stockroom.plans.dimensions import sku_tuples
from stockroom.operators.relational import missing_from, priority_union


def loaded_between(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows whose ``loaded_at`` falls in the window ``(start, end]``."""
    return df.where((F.col("loaded_at") > timestamp_lit(start)) & (F.col("loaded_at") <= timestamp_lit(end)))


def window_key(start: dt.datetime, end: dt.datetime) -> str:
    return f"{start:%Y%m%dT%H%M%S}_{end:%Y%m%dT%H%M%S}"


def bridge_at(opening: DataFrame, sales: DataFrame, purchases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The SKU bridge of the opening stock and the lines loaded up to ``cutoff``."""
    before = F.col("loaded_at") <= timestamp_lit(cutoff)
    return priority_union([sku_tuples(opening), sku_tuples(sales.where(before)), sku_tuples(purchases.where(before))],
                          ["sku_id"], ["opening", "sales", "purchases"])


def new_skus(bridge: DataFrame, sales: DataFrame, purchases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows that lines loaded after ``cutoff`` add to ``bridge``: sales tuples, then purchase tuples.

    Only SKUs that the bridge (and, for purchases, the added sales rows) lack are added.
    """
    after = F.col("loaded_at") > timestamp_lit(cutoff)
    late_sales = missing_from(sku_tuples(sales.where(after)), bridge, ["sku_id"])
    late_purchases = missing_from(missing_from(sku_tuples(purchases.where(after)), bridge, ["sku_id"]),
                                  late_sales, ["sku_id"])
    return (late_sales.withColumn("source", F.lit("sales"))
            .unionByName(late_purchases.withColumn("source", F.lit("purchases"))))


def late_movement_restatement(opening: DataFrame, sales: DataFrame, purchases: DataFrame,
                              cutoff: dt.datetime, settings: Settings = DEFAULTS) -> DataFrame:
    """Opening SKUs whose snapshot changes because of lines loaded after ``cutoff``.

    A late movement changes every later balance, so each SKU is rebuilt from the
    first day of the month of its earliest late movement.
    """
    start, end = settings.period_start, min(settings.period_end, cutoff.date())
    late = (sales.select("sku_id", F.col("sales_date").alias("d"), "loaded_at")
            .unionByName(purchases.select("sku_id", F.col("receiving_date").alias("d"), "loaded_at"))
            .where((F.col("loaded_at") > timestamp_lit(cutoff)) & F.col("d").between(F.lit(start), F.lit(end))))
    opening_keys = opening.where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    per_sku = late.groupBy("sku_id").agg(F.trunc(F.min("d"), "month").alias("rebuild_from"),
                                         F.count("*").alias("late_lines"))
    return per_sku.join(opening_keys, "sku_id", "left_semi")
