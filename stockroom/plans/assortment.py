"""Brands that a store lacks although stores like it sell them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_likeness(ranges: DataFrame) -> DataFrame:
    """For each two stores, the brands that both carry over those that either does.

    ``ranges`` has one row per ``store_id`` and ``brand_id``.  The lists of stores per brand
    and of all stores are bounded by the number of stores; common brands are counted within
    each task before they are shuffled.  The quotient is a double, which still tells any two
    fractions apart whose denominators are below 2**26.
    """
    sizes = ranges.groupBy("store_id").agg(F.count("*").alias("brands"))
    stores = sizes.select(F.collect_set("store_id")).scalar()
    sold_in = ranges.groupBy("brand_id").agg(F.collect_set("store_id").alias("stores"))
    common = (sold_in.select("stores", F.explode("stores").alias("store_id")).select("store_id", F.explode("stores").alias("peer"))
              .groupBy("store_id", "peer").agg(F.count("*").alias("common")))
    pairs = (sizes.select("*", F.explode(stores).alias("peer")).where("store_id <> peer")
             .join(sizes.select(F.col("store_id").alias("peer"), F.col("brands").alias("peer_brands")), "peer")
             .join(common, ["store_id", "peer"], "left").fillna(0, ["common"]))
    return pairs.select("store_id", "peer", (F.col("common") / (F.col("brands") + F.col("peer_brands") - F.col("common"))).alias("likeness"))


def assortment_gaps(sales: DataFrame, opening: DataFrame, peers: int = 5) -> DataFrame:
    """Brands that over half of a store's ``peers`` most similar stores sell, but not the store itself.

    Brands in its opening stock are no gap.  ``peer_revenue`` is the mean over the peers that sell the brand.
    """
    named = F.col("store_id").isNotNull() & F.col("brand_id").isNotNull()
    sold = sales.where(named).groupBy("store_id", "brand_id").agg(F.sum("amount").alias("revenue"))
    nearest = Window.partitionBy("store_id").orderBy(F.col("likeness").desc(), "peer")
    chosen = (store_likeness(sold.select("store_id", "brand_id")).withColumn("rank", F.row_number().over(nearest))
              .where(F.col("rank") <= peers)
              .select("store_id", "peer", F.count("*").over(Window.partitionBy("store_id")).alias("peers")))
    offered = (chosen.join(sold.withColumnRenamed("store_id", "peer"), "peer").groupBy("store_id", "brand_id", "peers")
               .agg(F.count("*").alias("peers_selling"), F.sum("revenue").alias("revenue"))
               .where(2 * F.col("peers_selling") > F.col("peers")))
    carried = sold.select("store_id", "brand_id").union(opening.select("store_id", "brand_id"))
    return (offered.join(carried, ["store_id", "brand_id"], "left_anti")
            .select("store_id", "brand_id", "peers_selling", (F.col("revenue").cast("double") / F.col("peers_selling")).alias("peer_revenue")))
