"""Daily states per SKU, worked out only on the days when something changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings


def spells(events: DataFrame, end: dt.date, totals: Sequence[str] = (), states: Sequence[str] = ()) -> DataFrame:
    """What holds per SKU from one event day to the day before the next, up to ``end``.

    ``events`` has ``sku_id``, ``day`` and the named columns: ``totals`` add up over time,
    of ``states`` the latest non-null value holds (one per day at most).  One window per
    SKU does both; events of the same day share a spell, ``valid_from`` to ``valid_to``.
    """
    ordered = Window.partitionBy("sku_id").orderBy("day")
    to_date = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = events.where(F.col("day") <= F.lit(end)).select(
        "sku_id", F.col("day").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("day").over(ordered), 1), F.lit(end)).alias("valid_to"),
        *[F.coalesce(F.sum(c).over(to_date), F.lit(0)).cast("bigint").alias(c) for c in totals],
        *[F.last(c, ignorenulls=True).over(to_date).alias(c) for c in states])
    return out.where(F.col("valid_to") >= F.col("valid_from"))


def demand_events(sales: DataFrame, start: dt.date, end: dt.date, settings: Settings = DEFAULTS) -> DataFrame:
    """Changes of the units sold in the trailing demand window, and of the sum of their daily squares.

    A day's sales enter the window on that day and leave it ``demand_days`` later.
    """
    days = settings.demand_days
    daily = (sales.where(F.col("sku_id").isNotNull() & F.col("sales_date").between(F.lit(start - dt.timedelta(days=days - 1)), F.lit(end)))
             .groupBy("sku_id", "sales_date").agg(F.sum("quantity").cast("bigint").alias("units")))
    square = F.col("units") * F.col("units")
    both = F.explode(F.array(
        F.struct(F.greatest("sales_date", F.lit(start)).alias("day"), F.col("units"), square.alias("sum_sq")),
        F.struct(F.date_add("sales_date", days).alias("day"), (-F.col("units")).alias("units"), (-square).alias("sum_sq"))))
    return daily.select("sku_id", both.alias("change")).select("sku_id", "change.*")
