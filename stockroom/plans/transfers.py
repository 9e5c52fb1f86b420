"""Transfers of overstocked brands between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_transfers(position: DataFrame) -> DataFrame:
    """Serve each brand's needs, largest first, from the stores that can give most.

    Needs and gifts are each laid end to end, so that every unit has a place on two
    lines of equal scale.  Between two neighbouring ends, units go from one giver to one
    receiver.  A brand has at most one row per SKU in its window.
    """
    spare = F.col("stock_qty") - F.greatest("reorder_point", F.lit(0))
    gives = F.col("status").isin("excess", "slow_moving") & (spare > 0)
    needs = F.col("suggested_qty") > 0
    party = F.struct("sku_id", "store_id")
    sides = position.where(gives | needs).select(
        "brand_id", "sku_id", needs.alias("needs"), party.alias("party"),
        F.when(needs, F.col("suggested_qty")).otherwise(spare).alias("amount"))
    in_turn = (Window.partitionBy("brand_id", "needs").orderBy(F.col("amount").desc(), "sku_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = sides.withColumn("end", F.sum("amount").over(in_turn))
    back = Window.partitionBy("brand_id").orderBy(F.col("end").desc(), "needs")
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ends.select(
        "brand_id",
        F.last(F.when(~F.col("needs"), F.col("party")), ignorenulls=True).over(so_far).alias("giver"),
        F.last(F.when(F.col("needs"), F.col("party")), ignorenulls=True).over(so_far).alias("receiver"),
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"))
    return parts.where("units > 0 and giver is not null and receiver is not null").select(
        "brand_id", F.col("giver.sku_id").alias("from_sku"), F.col("receiver.sku_id").alias("to_sku"),
        F.col("giver.store_id").alias("from_store"), F.col("receiver.store_id").alias("to_store"), "units")
