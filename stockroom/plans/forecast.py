"""Forecast of unit sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_forecast(sales: DataFrame, origin: dt.date, days: int = 28) -> DataFrame:
    """Units each SKU is expected to sell in the ``days`` from ``origin`` on.

    The forecast is the middle one of the last three periods of as many days, so a
    single promotion or a gap in supply does not carry over.  It knows no sales from
    ``origin`` on; those appear only as ``actual_units``.
    """
    offset = F.datediff("sales_date", F.lit(origin))

    def period(k: int):
        inside = (offset >= k * days) & (offset < (k + 1) * days)
        return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0))

    totals = (sales.where(F.col("sku_id").isNotNull() & F.col("sales_date").isNotNull()).groupBy("sku_id")
              .agg(period(0).alias("actual_units"), period(-1).alias("last_units"), period(-2).alias("second"),
                   period(-3).alias("third"), F.min(offset).alias("first")).where("first < 0"))
    before = ("last_units", "second", "third")
    middle = sum(map(F.col, before), F.lit(0)) - F.greatest(*before) - F.least(*before)
    return totals.select("sku_id", F.greatest(middle, F.lit(0)).cast("double").alias("forecast_units"),
                         "last_units", "actual_units")
