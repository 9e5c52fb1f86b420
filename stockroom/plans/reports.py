"""Dashboard reports over the stock position, the grades and the monthly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import safe_ratio
from stockroom.plans.grading import STRATEGIES

ABC_CLASSES = ("A", "B", "C")
XYZ_CLASSES = ("X", "Y", "Z")


def headline_figures(pos: DataFrame, keys: list[str]) -> DataFrame:
    """Stock value, brands to reorder and SKU counts by status, per ``keys``."""
    return pos.groupBy(*keys).agg(
        F.count("*").alias("sku_count"),
        F.sum("stock_value").alias("total_value"),
        F.count_distinct(F.when(F.col("suggested_qty") > 0, F.col("brand_id"))).alias("brands_to_reorder"),
        F.count_if(F.col("status") == "slow_moving").alias("slow_moving_skus"),
        F.count_if(F.col("status") == "stockout_risk").alias("stockout_risk_skus"))


def company_kpis(pos: DataFrame, as_of) -> DataFrame:
    return headline_figures(pos, []).withColumn("as_of", F.lit(as_of))


def store_overview(pos: DataFrame, stores: DataFrame) -> DataFrame:
    city = stores.groupBy("store_id").agg(F.min("city").alias("city"))
    return headline_figures(pos, ["store_id"]).join(city, "store_id", "left")


def replenishment_list(pos: DataFrame, products: DataFrame, grades: DataFrame,
                       vendor_names: DataFrame, store_id: int | None = None) -> DataFrame:
    """Positions with something to order, with product, grade and vendor attached."""
    rows = pos.where(F.col("suggested_qty") > 0)
    if store_id is not None:
        rows = rows.where(F.col("store_id") == store_id)
    return (rows.join(products.select("brand_id", "description", "vendor_id"), "brand_id", "left")
            .join(grades.select("brand_id", "grade"), "brand_id", "left")
            .join(vendor_names, "vendor_id", "left"))


def replenishment_mix(replenishment: DataFrame, grades: DataFrame) -> DataFrame:
    """Share of the brands to reorder per ABC class (null for ungraded brands)."""
    brands = replenishment.select("brand_id").distinct()
    classed = brands.join(grades.select("brand_id", "abc"), "brand_id", "left")
    per_class = classed.groupBy("abc").agg(F.count("*").alias("brands"))
    return per_class.withColumn("share", safe_ratio("brands", F.sum("brands").over(Window.partitionBy())))


def top_vendors(replenishment: DataFrame, vendor_names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest pending order amount; ties to the lower id."""
    per_vendor = (replenishment.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
                  .agg(F.sum("suggested_amount").alias("order_amount"),
                       F.count_distinct("brand_id").alias("brands")))
    top = per_vendor.orderBy(F.col("order_amount").desc_nulls_last(), F.col("vendor_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("order_amount").desc_nulls_last(), F.col("vendor_id"))))
    return ranked.join(vendor_names, "vendor_id", "left")


def cover_vs_value(pos: DataFrame) -> DataFrame:
    """Per brand and status: value, stock, demand and the cover of the sums."""
    agg = pos.groupBy("brand_id", "status").agg(
        F.sum("stock_value").alias("total_value"), F.sum("stock_qty").alias("total_stock"),
        F.sum("avg_daily_sales").alias("total_demand"))
    return agg.withColumn("days_of_cover", F.when(F.col("total_demand") > 0,
                                                  safe_ratio("total_stock", "total_demand")))


def overstock_actions(pos: DataFrame, grades: DataFrame) -> DataFrame:
    """Excess and slow-moving positions with the action their class calls for."""
    rows = pos.where(F.col("status").isin("excess", "slow_moving"))
    graded = rows.join(grades.select("brand_id", "abc", "grade"), "brand_id", "left")
    abc_used = F.coalesce(F.col("abc"), F.lit("C"))
    action = F.when(abc_used.isin("A", "B"), F.lit("pause reordering")).otherwise(
        F.lit("stop or promote"))
    return graded.select("*", abc_used.alias("abc_used"), action.alias("action"))


def cells(spark: SparkSession) -> DataFrame:
    """The nine grade cells with their strategy (a fixed nine-row table)."""
    rows = [(a, x, STRATEGIES[a + x]) for a in ABC_CLASSES for x in XYZ_CLASSES]
    return spark.createDataFrame(rows, "abc string, xyz string, strategy string")


def with_total(per_class: DataFrame) -> DataFrame:
    """The few grouped rows with their summed revenue as ``_total``."""
    return per_class.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))


def grade_matrix(grades: DataFrame) -> DataFrame:
    """All nine cells with brand count, revenue and revenue share, empty ones as 0."""
    per_cell = grades.groupBy("abc", "xyz").agg(F.count("*").alias("brands"),
                                                F.sum("total_sales").alias("revenue"))
    out = F.broadcast(cells(grades.sparkSession)).join(with_total(per_cell), ["abc", "xyz"], "left")
    total = F.max("_total").over(Window.partitionBy())
    return out.select(
        "abc", "xyz", F.coalesce("brands", F.lit(0)).alias("brands"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        safe_ratio(F.coalesce("revenue", F.lit(0)), total).alias("revenue_share"), "strategy")


def class_summary(grades: DataFrame) -> DataFrame:
    """Brands and revenue share per ABC class and brands and mean CV per XYZ class."""
    spark = grades.sparkSession
    classes = spark.createDataFrame(
        [("abc", c) for c in ABC_CLASSES] + [("xyz", c) for c in XYZ_CLASSES],
        "axis string, class_name string")
    stacked = grades.select(
        F.explode(F.array(
            F.struct(F.lit("abc").alias("axis"), F.col("abc").alias("class_name"),
                     F.col("total_sales").alias("revenue"), F.lit(None).cast("double").alias("cv")),
            F.struct(F.lit("xyz").alias("axis"), F.col("xyz").alias("class_name"),
                     F.lit(None).cast(grades.schema["total_sales"].dataType).alias("revenue"),
                     F.col("cv").alias("cv")))).alias("r")).select("r.*")
    per_class = stacked.groupBy("axis", "class_name").agg(
        F.count("*").alias("brands"), F.sum("revenue").alias("revenue"), F.avg("cv").alias("mean_cv"))
    out = F.broadcast(classes).join(with_total(per_class), ["axis", "class_name"], "left")
    total = F.max("_total").over(Window.partitionBy())
    return out.select(
        "axis", "class_name", F.coalesce("brands", F.lit(0)).alias("brands"),
        F.when(F.col("axis") == "abc", safe_ratio(F.coalesce("revenue", F.lit(0)), total))
        .alias("revenue_share"),
        F.when(F.col("axis") == "xyz", F.col("mean_cv")).alias("mean_cv"))


def monthly_with_brand(monthly: DataFrame, bridge_brand: DataFrame, products: DataFrame,
                       grades: DataFrame) -> DataFrame:
    return (monthly.join(bridge_brand, "sku_id", "left")
            .join(products.select("brand_id", "list_price"), "brand_id", "left")
            .join(grades.select("brand_id", "abc"), "brand_id", "left"))


def month_end_value_by_class(rows: DataFrame) -> DataFrame:
    """Month-end stock value per month and ABC class over rows with known stock."""
    known = rows.where(F.col("end_stock").isNotNull())
    return known.groupBy("year", "month", "abc").agg(
        F.sum(F.col("end_stock") * F.col("list_price")).alias("month_end_value"),
        F.count("*").alias("skus"))


def stock_vs_sales_trend(rows: DataFrame) -> DataFrame:
    """Per month: revenue and month-end stock value."""
    value = F.when(F.col("end_stock").isNotNull() & F.col("list_price").isNotNull(),
                   F.col("end_stock") * F.col("list_price"))
    return rows.groupBy("year", "month").agg(
        F.sum("sales_amount").alias("revenue"),
        F.coalesce(F.sum(value), F.lit(0)).alias("month_end_value"))


def turnover_matrix(rows: DataFrame) -> DataFrame:
    """Turnover per month and ABC class: units sold over summed mean stock."""
    known = rows.where(F.col("avg_stock").isNotNull())
    out = known.groupBy("year", "month").agg(*[
        safe_ratio(F.sum(F.when(F.col("abc") == c, F.col("sales_qty"))),
                   F.sum(F.when(F.col("abc") == c, F.col("avg_stock")))).alias(f"turnover_{c.lower()}")
        for c in ABC_CLASSES])
    return out


def store_turnover(monthly: DataFrame) -> DataFrame:
    """Per store and month: units, revenue, summed mean stock and turnover as a ratio of sums.

    Only SKU-months with known stock count toward the stock and turnover, so a
    store is not flattered by sales of SKUs it never counted.
    """
    known = F.col("avg_stock").isNotNull()
    agg = monthly.groupBy("store_id", "year", "month").agg(
        F.sum("sales_qty").alias("sales_qty"), F.sum("sales_amount").alias("sales_amount"),
        F.sum(F.when(known, F.col("sales_qty"))).alias("_known_qty"),
        F.sum(F.when(known, F.col("avg_stock"))).alias("avg_stock"))
    return agg.withColumn("turnover", safe_ratio("_known_qty", "avg_stock")).drop("_known_qty")


def count_variance_by_brand(reconciliation: DataFrame, bridge_brand: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Year-end count minus book stock per brand, in units and at list price.

    Only SKUs with both a book and a counted quantity are compared; a negative
    difference is stock the books hold but the shelves do not (shrinkage).
    """
    both = reconciliation.where(F.col("difference").isNotNull())
    rows = (both.join(bridge_brand, "sku_id", "left")
            .join(products.select("brand_id", "list_price"), "brand_id", "left"))
    return rows.groupBy("brand_id").agg(
        F.count("*").alias("skus"), F.sum("book_qty").alias("book_qty"),
        F.sum("counted_qty").alias("counted_qty"), F.sum("difference").alias("difference"),
        F.count_if(F.col("difference") < 0).alias("short_skus"),
        F.sum(F.col("difference") * F.col("list_price")).alias("difference_value"))


def brand_position(pos: DataFrame, grades: DataFrame) -> DataFrame:
    """Per brand in stock: units, value, suggested order, and its revenue and ABC class if it is graded."""
    per_brand = pos.groupBy("brand_id").agg(*[F.sum(c).alias(c) for c in ("stock_qty", "stock_value", "suggested_qty")])
    return per_brand.join(grades.select("brand_id", "total_sales", "abc"), "brand_id", "left")
