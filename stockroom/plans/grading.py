"""ABC revenue classes, XYZ demand-stability classes and the nine-cell grade."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import band, grade_code, int_avg, safe_ratio
from stockroom.plans.dimensions import sku_brand
from stockroom.session import shared_dir

# Management strategy of each grade cell.
STRATEGIES = {
    "AX": "core, prevent stockouts",
    "AY": "hold safety stock",
    "AZ": "monitor closely",
    "BX": "manage normally",
    "BY": "stock moderately",
    "BZ": "reorder cautiously",
    "CX": "keep a small quantity",
    "CY": "decide case by case",
    "CZ": "review first for discontinuation",
}


def brand_revenue(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Total sales dollars per brand, each SKU counted for its one brand in the bridge.

    Lines are summed per SKU first (a partial aggregate, so a hot SKU costs one
    row per task), then mapped to brands.
    """
    per_sku = (sales.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
               .agg(F.sum("amount").alias("amount")))
    return (per_sku.join(sku_brand(bridge), "sku_id")
            .groupBy("brand_id").agg(F.sum("amount").cast("decimal(22,2)").alias("total_sales")))


def ranked_share(revenue: DataFrame) -> DataFrame:
    """Running revenue in descending order (ties by brand id) and the grand total.

    The brands are range-partitioned on the ranking and checkpointed, which fixes
    each row's partition.  One row per partition carries its subtotal; prefix
    offsets over those rows (bounded by the partition count) are broadcast back and
    a window inside each partition adds the rest, so no task sees all brands.
    """
    shared_dir(revenue.sparkSession)
    order = [F.col("total_sales").desc(), F.col("brand_id").asc()]
    ranged = (revenue.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy("_part").agg(F.sum("total_sales").alias("_sub"))
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_sub").over(Window.orderBy("_part")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy("_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grand_total = ranged.select(F.sum("total_sales")).scalar()
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn("running", F.col("_offset") + F.sum("total_sales").over(inside))
            .withColumn("grand_total", grand_total)
            .drop("_part", "_offset"))


def abc_classify(revenue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """A while the running share (the brand included) is within 70%, B within 90%, else C."""
    ranked = ranked_share(revenue)
    a, b = Decimal(settings.abc_a), Decimal(settings.abc_b)
    total = F.col("grand_total")
    running = F.col("running")
    abc = (F.when(total == 0, F.lit("C"))
           .when(running <= total * F.lit(a), F.lit("A"))
           .when(running <= total * F.lit(b), F.lit("B"))
           .otherwise(F.lit("C")))
    return ranked.select(
        "brand_id", "total_sales",
        safe_ratio(running, total).alias("cumulative_share"),
        abc.alias("abc"))


def store_abc_classify(sales: DataFrame, bridge: DataFrame,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """ABC classes within each store, by the brand's revenue in that store.

    The same bands as the chain-wide classes, ranked per store (ties by brand
    id).  Lines are summed per store and SKU before the bridge gives brands, and
    the ranking window holds one row per brand of a store, so a store with most
    of the lines still ranks only its brands.
    """
    per_sku = (sales.where(F.col("sku_id").isNotNull()).groupBy("store_id", "sku_id")
               .agg(F.sum("amount").alias("amount")))
    revenue = (per_sku.join(sku_brand(bridge), "sku_id")
               .groupBy("store_id", "brand_id")
               .agg(F.sum("amount").cast("decimal(22,2)").alias("total_sales")))
    in_store = Window.partitionBy("store_id")
    ordered = (in_store.orderBy(F.col("total_sales").desc(), F.col("brand_id").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum("total_sales").over(ordered)
    total = F.sum("total_sales").over(in_store)
    ranked = revenue.select("store_id", "brand_id", "total_sales",
                            running.alias("running"), total.alias("total"))
    a, b = Decimal(settings.abc_a), Decimal(settings.abc_b)
    abc = (F.when(F.col("total") == 0, F.lit("C"))
           .when(F.col("running") <= F.col("total") * F.lit(a), F.lit("A"))
           .when(F.col("running") <= F.col("total") * F.lit(b), F.lit("B"))
           .otherwise(F.lit("C")))
    return ranked.select("store_id", "brand_id", "total_sales",
                         safe_ratio(F.col("running"), F.col("total")).alias("cumulative_share"),
                         abc.alias("abc"))


def store_sku_month_units(sales: DataFrame) -> DataFrame:
    """Units per store, SKU and month with at least one sales line."""
    return (sales.where(F.col("sku_id").isNotNull() & F.col("sales_date").isNotNull())
            .groupBy("store_id", "sku_id", F.year("sales_date").alias("year"),
                     F.month("sales_date").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def variability(observations: DataFrame, keys: list[str], settings: Settings = DEFAULTS,
                exact_avg: bool = False) -> DataFrame:
    """Per key: observations, mean, sample deviation, CV and the XYZ class.

    A single observation gets deviation 0 and CV 0 but class Z; a zero mean gives
    a null CV and class Z.
    """
    agg = observations.groupBy(*keys).agg(
        F.count("units").alias("observations"),
        F.sum("units").alias("_sum"),
        F.stddev_samp("units").alias("_sd"))
    avg = (F.col("_sum") / F.col("observations")) if exact_avg else int_avg("_sum", "observations")
    single = F.col("observations") == 1
    sd = F.when(single, F.lit(0.0)).otherwise(F.col("_sd"))
    cv = F.when(single, F.lit(0.0)).otherwise(safe_ratio("_sd", avg))
    xyz = F.when(single, F.lit("Z")).otherwise(
        band(cv, [(settings.xyz_x, "X"), (settings.xyz_y, "Y")], "Z"))
    return agg.select(*keys, "observations", avg.alias("avg_monthly_sales"),
                      sd.cast("double").alias("stddev_sales"), cv.cast("double").alias("cv"),
                      F.when(cv.isNull(), F.lit("Z")).otherwise(xyz).alias("xyz"))


def xyz_classify(sales: DataFrame, bridge: DataFrame, settings: Settings = DEFAULTS,
                 grain: str = "sku_month", exact_avg: bool = False) -> DataFrame:
    """XYZ class per brand on store-SKU-month units, or on brand-month totals."""
    if grain == "sku_month":
        obs = (store_sku_month_units(sales).join(sku_brand(bridge), "sku_id")
               .select("brand_id", "units"))
    elif grain == "brand_month":
        obs = (sales.where(F.col("brand_id").isNotNull() & F.col("sales_date").isNotNull())
               .groupBy("brand_id", F.year("sales_date"), F.month("sales_date"))
               .agg(F.sum("quantity").cast("bigint").alias("units")))
    else:
        raise ValueError(f"unknown grain {grain}")
    return variability(obs, ["brand_id"], settings, exact_avg)


def dim_brand_grade(abc: DataFrame, xyz: DataFrame) -> DataFrame:
    """ABC joined with XYZ per brand, and the nine-cell grade."""
    return (abc.join(xyz, "brand_id")
            .select("brand_id", "total_sales", "abc", "avg_monthly_sales", "stddev_sales", "cv",
                    "xyz", grade_code("abc", "xyz").alias("grade")))


def graded_brands(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """The brands that :func:`dim_brand_grade` has a row for, without ranking them: those with a dated sale."""
    sold = sales.where(F.col("sales_date").isNotNull()).select("sku_id").distinct()
    return sku_brand(bridge).join(sold, "sku_id", "left_semi").where(F.col("brand_id").isNotNull()).select("brand_id").distinct()


def brand_grades(sales: DataFrame, bridge: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return dim_brand_grade(abc_classify(brand_revenue(sales, bridge), settings),
                           xyz_classify(sales, bridge, settings))
