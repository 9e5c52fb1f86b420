"""Jobs on daily stock: the snapshot, its slices and the monthly fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.jobs.common import Run, conform, store
from stockroom.operators.relational import slice_fact
from stockroom.plans import next_year, reports, snapshot
from stockroom.session import run_dir
from stockroom.sources.extracts import RAW_COLUMNS, extract_path
from stockroom.sources.tables import DAILY, overwrite_partitions, read_table, write_table

SNAPSHOT = ("stock_date date, store_id int, sku_id string, description string, "
            "stock_qty bigint, stock_value decimal(18,2)")
RECENT = "stock_date date, store_id int, sku_id string, stock_qty bigint, stock_value decimal(18,2)"
MONTHLY = ("store_id int, sku_id string, year int, month int, sales_qty bigint, "
           "sales_amount decimal(20,2), start_stock bigint, end_stock bigint, avg_stock bigint, "
           "turnover double")


TASK_ROWS = 1_000_000  # daily rows that a task sorts in memory, about 200 MB


def deal_out(segments: DataFrame, *keys: str) -> DataFrame:
    """``segments`` in ranges of ``keys``, so that each task turns its own into about ``TASK_ROWS`` daily rows.

    Segments are small and days many, so the size of what is shuffled doesn't tell how
    much a task will have to sort.  The days are counted first; ``segments`` should be stored.
    """
    days = segments.select(F.sum(F.datediff("seg_end", "seg_start") + 1)).first()[0] or 0
    tasks = min(segments.sparkSession.sparkContext.defaultParallelism, days // 100_000)
    return segments.repartitionByRange(max(1, tasks, -(-days // TASK_ROWS)), *keys)


def write_snapshot(segments: DataFrame, path: str, months: Iterable[int] | None = None,
                   settings: Settings = DEFAULTS) -> None:
    """Store the daily rows of ``segments`` by month, sorted by date, store and SKU in each file.

    Segments are dealt out by month, store and SKU and become days only in the tasks
    that write them.  With ``months`` only those are built.  The months written are
    replaced whole, so a refresh, a rerun, or a restart after a failure leaves exactly
    one row per SKU and day.
    """
    pieces = snapshot.by_month(segments)
    if months is not None:
        pieces = pieces.where(F.month("month_first").isin(*months))
    dealt = deal_out(pieces, "month_first", "store_id", "sku_id")
    rows = conform(snapshot.expand_segments(dealt, settings.period_start, settings.period_end), SNAPSHOT)
    overwrite_partitions(snapshot.with_month_key(rows).sortWithinPartitions("year_month", *snapshot.SNAPSHOT_KEYS),
                         path, ["year_month"], DAILY)


def daily_snapshot(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily stock and value of every opening SKU for every day of the year, stored by month."""
    run = Run(spark, folder, settings)
    path = run_dir(spark, "daily_snapshot")
    write_snapshot(store(run.segments, "stock-segments"), path, settings=settings)
    return conform(read_table(spark, path), SNAPSHOT)


def refresh_snapshot_months(spark: SparkSession, folder: str, months: Iterable[int] = (3, 12),
                            path: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild chosen months of the stored snapshot from the whole movement history.

    The balance is always recomputed from opening stock and every movement, never
    from a stored (floored) month end.  Only the chosen month partitions are
    replaced; twice-run or restarted jobs leave one row per SKU-day.
    """
    months = sorted(set(months))
    run = Run(spark, folder, settings)
    path = path or run_dir(spark, "snapshot")
    write_snapshot(store(run.segments, "stock-segments"), path, months, settings)
    keys = [f"{settings.period_start.year}-{m:02d}" for m in months]
    stored = read_table(spark, path).where(F.col("year_month").isin(keys))
    return conform(stored, RECENT)


def write_recent(segments: DataFrame, path: str, settings: Settings = DEFAULTS) -> None:
    """Store the reporting month plus a seven-day warm-up, sorted by date, store and SKU in each file.

    As in the snapshot, segments are dealt out and become days where they are written.
    """
    dealt = deal_out(snapshot.clip(segments, settings.warmup_start, settings.recent_end), "store_id", "sku_id")
    rows = conform(snapshot.recent_inventory(dealt, settings), RECENT)
    write_table(rows.sortWithinPartitions(*snapshot.SNAPSHOT_KEYS), path, layout=DAILY)


def recent_inventory(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The reporting month plus a seven-day warm-up, as the dashboard reads it."""
    run, path = Run(spark, folder, settings), run_dir(spark, "recent_inventory")
    write_recent(store(run.segments, "stock-segments"), path, settings)
    return conform(read_table(spark, path), RECENT)


def monthly_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per store, SKU and month: sales, start, end and mean stock, turnover."""
    run = Run(spark, folder, settings)
    return store(conform(run.monthly_summary(), MONTHLY), "monthly_summary")


def monthly_summary_exact_avg(spark: SparkSession, folder: str,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """The monthly summary with the true (not truncated) mean stock."""
    run = Run(spark, folder, settings)
    return conform(run.monthly_summary(exact_avg=True), MONTHLY.replace("avg_stock bigint",
                                                                        "avg_stock double"))


def monthly_stock(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per opening SKU and month: first-day, last-day and mean stock."""
    run = Run(spark, folder, settings)
    return conform(run.monthly_stock,
                   "sku_id string, store_id int, year int, month int, start_stock bigint, "
                   "end_stock bigint, avg_stock bigint, avg_stock_exact double")


def stockout_days(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per opening SKU: days without stock, first stockout and number of stockout runs."""
    run = Run(spark, folder, settings)
    return conform(snapshot.stockout_days(run.segments),
                   "sku_id string, store_id int, stockout_days int, first_stockout date, "
                   "stockout_spells int")


def negative_balance_days(spark: SparkSession, folder: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """SKU-days where sales exceed the recorded stock (hidden by the floor at zero)."""
    run = Run(spark, folder, settings)
    return conform(snapshot.negative_balance_days(run.segments),
                   "stock_date date, sku_id string, store_id int, raw_balance bigint")


def brand_daily_stock(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily stock units and value per brand across stores over the recent slice."""
    run = Run(spark, folder, settings, totals=True)
    rows = snapshot.brand_days(run.segments.join(run.bridge_brand, "sku_id"), settings.warmup_start, settings.recent_end)
    return conform(rows, "stock_date date, brand_id string, stores bigint, stock_qty bigint, "
                        "stock_value decimal(28,2)")


def store_date_slice(spark: SparkSession, folder: str, stores: Iterable[int] | None = None,
                     start: dt.date = dt.date(2016, 12, 1), end: dt.date = dt.date(2016, 12, 7),
                     classes: Iterable[str] = ("A",), settings: Settings = DEFAULTS) -> DataFrame:
    """Recent stock for chosen stores, dates and ABC classes, through the SKU bridge.

    Without ``stores`` the smallest store id of the opening stock is used.
    """
    run = Run(spark, folder, settings, totals=True)
    fact = snapshot.expand_segments(run.segments, start, end).drop("description")
    if stores is None:
        fact = fact.where(F.col("store_id") == run.skus.select(F.min("store_id")).scalar())
    brands = run.grades.where(F.col("abc").isin(list(classes))).select("brand_id")
    out = slice_fact(fact, run.bridge_brand, stores=None if stores is None else list(stores),
                     start=start, end=end, brand_filter=brands)
    return conform(out, RECENT)


def dead_stock(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Opening SKUs with no sale in the year that still hold stock at year end."""
    run = Run(spark, folder, settings)
    start, end = settings.period_start, settings.period_end
    sold = (run.x.sales.where(F.col("sales_date").between(F.lit(start), F.lit(end)))
            .select("sku_id").distinct())
    year_end = snapshot.stock_on(run.segments, end).where(F.col("stock_qty") > 0)
    brand = (run.x.opening.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
             .agg(F.max("brand_id").alias("brand_id")))
    received = (run.x.purchases.where(F.col("receiving_date").between(F.lit(start), F.lit(end)))
                .groupBy("sku_id").agg(F.sum("quantity").alias("received")))
    out = (year_end.join(sold, "sku_id", "left_anti").join(brand, "sku_id", "left")
           .join(received, "sku_id", "left")
           .withColumn("received", F.coalesce("received", F.lit(0))))
    return conform(out, "sku_id string, store_id int, brand_id string, stock_qty bigint, "
                        "stock_value decimal(18,2), received bigint")


def reconcile_year_end(run: Run) -> DataFrame:
    settings = run.settings
    book = snapshot.stock_on(run.segments, settings.period_end).select(
        "sku_id", F.col("store_id").alias("book_store"), F.col("stock_qty").alias("book_qty"))
    counted = (run.x.closing.where(F.col("sku_id").isNotNull()).groupBy("sku_id")
               .agg(F.sum("on_hand").alias("counted_qty"),
                    F.min("store_id").alias("count_store")))
    return book.join(counted, "sku_id", "full").select(
        "sku_id", F.coalesce("book_store", "count_store").alias("store_id"), "book_qty",
        "counted_qty", (F.col("counted_qty") - F.col("book_qty")).alias("difference"))


def year_end_reconciliation(spark: SparkSession, folder: str,
                            settings: Settings = DEFAULTS) -> DataFrame:
    """Book stock of the last day against the physical closing count per SKU."""
    return conform(reconcile_year_end(Run(spark, folder, settings)),
                   "sku_id string, store_id int, book_qty bigint, counted_qty bigint, "
                   "difference bigint")


def count_variance_by_brand(spark: SparkSession, folder: str,
                            settings: Settings = DEFAULTS) -> DataFrame:
    """Year-end count minus book stock per brand, in units and valued at list price."""
    run = Run(spark, folder, settings, totals=True)
    out = reports.count_variance_by_brand(reconcile_year_end(run), run.bridge_brand, run.products)
    return conform(out, "brand_id string, skus bigint, book_qty bigint, counted_qty bigint, "
                        "difference bigint, short_skus bigint, difference_value decimal(28,2)")


def store_turnover(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Turnover per store and month as units sold over summed mean stock."""
    run = Run(spark, folder, settings)
    return conform(reports.store_turnover(run.monthly_summary()),
                   "store_id int, year int, month int, sales_qty bigint, "
                   "sales_amount decimal(28,2), avg_stock bigint, turnover double")


def open_next_year(spark: SparkSession, folder: str, out: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The next year's opening stock, from the year-end count and, where nobody counted, from the books.

    It is stored in ``out`` as an opening extract, from which the stock jobs of the next
    year start; its column ``source`` tells ``count`` from ``book``.
    """
    run, out = Run(spark, folder, settings), out or run_dir(spark, "next-year")
    first_day = settings.period_end + dt.timedelta(days=1)
    rows = conform(next_year.next_opening(run.x.closing, run.x.opening, snapshot.stock_on(run.segments, settings.period_end), first_day),
                   "sku_id string, store_id int, city string, brand_id string, description string, size string, on_hand int, "
                   "price decimal(10,2), start_date date, source string")
    path, names = extract_path(out, "opening_stock"), RAW_COLUMNS["opening_stock"]
    write_table(rows.toDF(*names, "source"), path)
    return read_table(spark, path).toDF(*rows.columns)
