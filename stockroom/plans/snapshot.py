"""Daily stock of every opening SKU, built sparse and expanded last.

Stock on a day is ``max(0, opening + receipts to date - sales to date)``; the
floor applies to the output only, so a deficit absorbs later receipts.

The plan never crosses SKUs with days.  Movements are summed per SKU and day
(a partial aggregate before the shuffle, so a hot SKU sends at most one row per
day from each task), folded into one running balance per SKU by a window, and
kept as *segments*: a balance that holds from one movement day to the day
before the next.  Monthly figures, stockout runs and negative balances are read
from the segments directly; only the snapshot table itself expands them into
one row per day, after the last shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.functions import clamp_at_zero, month_end, month_start
from stockroom.operators.relational import expand_days

SNAPSHOT_KEYS = ("stock_date", "store_id", "sku_id")


def opening_skus(opening: DataFrame) -> DataFrame:
    """One row per opening SKU: summed count, earliest start, highest price, store."""
    return (opening.where(F.col("sku_id").isNotNull())
            .groupBy("sku_id")
            .agg(F.sum("on_hand").cast("bigint").alias("opening_qty"),
                 F.min("start_date").alias("start_date"),
                 F.max("price").alias("price"),
                 F.min("store_id").alias("store_id"),
                 F.max("description").alias("description")))


def movements(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Receipts (on their receiving date) and sales (negated) as signed quantities."""
    receipts = purchases.select("sku_id", F.col("receiving_date").alias("move_date"),
                                F.col("quantity").cast("bigint").alias("qty"))
    sold = sales.select("sku_id", F.col("sales_date").alias("move_date"),
                        (-F.col("quantity")).cast("bigint").alias("qty"))
    return (receipts.unionByName(sold)
            .where(F.col("sku_id").isNotNull() & F.col("move_date").isNotNull()))


def daily_net(moves: DataFrame, end: dt.date) -> DataFrame:
    """Net movement per SKU and day up to ``end``."""
    return (moves.where(F.col("move_date") <= F.lit(end))
            .groupBy("sku_id", "move_date").agg(F.sum("qty").alias("delta")))


def net_movements(purchases: DataFrame, sales: DataFrame, end: dt.date) -> DataFrame:
    """What movements up to ``end`` add to a SKU's balance, in few rows per SKU and day.

    Line totals have few already; summing them would only shuffle them once more.
    """
    moves = movements(purchases, sales)
    if "lines" in purchases.columns and "lines" in sales.columns:
        return moves.where(F.col("move_date") <= F.lit(end)).withColumnRenamed("qty", "delta")
    return daily_net(moves, end)


def balance_segments(skus: DataFrame, net: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Running balance per opening SKU as segments ``[seg_start, seg_end]``.

    Movements before the SKU's earliest start date are already in its count and
    are ignored; earlier ones that count are folded into the first day.  Every
    SKU gets a segment starting on the first day, so the segments tile the year.

    Movements and SKUs meet in one shuffle and one sort, without a join: start date, store,
    price and description ride on a seed row per SKU, and movements without one are dropped.
    A RANGE frame gives rows of the same day the same balance, and the empty segments of
    all but the last of them are dropped.
    """
    start, end = settings.period_start, settings.period_end
    moves = net.select("sku_id", F.greatest(F.col("move_date"), F.lit(start)).alias("day"), "delta",
                       F.col("move_date").alias("moved_on"))
    fixed = ["start_date", "store_id", "price", "description"]
    seeds = skus.select("sku_id", F.lit(start).alias("day"), F.col("opening_qty").alias("delta"), *fixed)
    ordered = Window.partitionBy("sku_id").orderBy("day")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    to_date = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = seeds.unionByName(moves, allowMissingColumns=True).select(
        "sku_id", "day", "delta", "moved_on", *[F.max(c).over(whole).alias(c) for c in fixed])
    segments = rows.where(F.col("moved_on").isNull() | (F.col("moved_on") >= F.col("start_date"))).select(
        "sku_id", "store_id", "price", "description",
        F.col("day").alias("seg_start"),
        F.coalesce(F.date_sub(F.lead("day").over(ordered), 1), F.lit(end)).alias("seg_end"),
        F.sum("delta").over(to_date).cast("bigint").alias("balance"),
    )
    return segments.where(F.col("seg_end") >= F.col("seg_start"))


def segments_from(opening: DataFrame, purchases: DataFrame, sales: DataFrame,
                  settings: Settings = DEFAULTS) -> DataFrame:
    return balance_segments(opening_skus(opening), net_movements(purchases, sales, settings.period_end), settings)


def clip(segments: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """The segments that touch ``[lo, hi]``, cut to it."""
    return (segments.where((F.col("seg_end") >= F.lit(lo)) & (F.col("seg_start") <= F.lit(hi)))
            .withColumn("seg_start", F.greatest("seg_start", F.lit(lo)))
            .withColumn("seg_end", F.least("seg_end", F.lit(hi))))


def brand_days(segments: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Stores, stock and value per brand and day of ``[lo, hi]``, from segments with a ``brand_id``.

    What a segment holds is added on its first day and taken off after its last.  These
    changes are summed per brand and day, and only the sums become days.  Segments tile the
    period, so a brand's stores are the same on every day.
    """
    inside, stock = clip(segments, lo, hi), clamp_at_zero(F.col("balance")).cast("bigint")
    value = (stock * F.col("price")).cast("decimal(18,2)")
    held = inside.select("brand_id", "seg_start", "seg_end", stock.alias("qty"), F.coalesce(value, F.lit(0)).cast("decimal(18,2)").alias("value"),
                         F.when(value.isNotNull(), 1).otherwise(0).alias("valued"))
    changes = held.select("brand_id", F.explode(F.array(
        F.struct(F.col("seg_start").alias("day"), "qty", "value", "valued"),
        F.struct(F.date_add("seg_end", 1).alias("day"), (-F.col("qty")).alias("qty"), (-F.col("value")).alias("value"),
                 (-F.col("valued")).alias("valued")))).alias("change")).select("brand_id", "change.*")
    stores = inside.where(F.col("store_id").isNotNull()).select("brand_id", "store_id").distinct().select(
        "brand_id", F.lit(lo).alias("day"), F.lit(1).alias("stores"))
    sums = ["qty", "value", "valued", "stores"]
    daily = (changes.where(F.col("day") <= F.lit(hi)).unionByName(stores, allowMissingColumns=True)
             .groupBy("brand_id", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)))
    by_day = Window.partitionBy("brand_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(hi))
    levels = daily.select("brand_id", "day", until.alias("until"), *(F.sum(c).over(by_day).alias(c) for c in sums))
    return levels.select(expand_days(F.col("day"), F.col("until")).alias("stock_date"), "brand_id", "stores",
                         F.col("qty").alias("stock_qty"), F.when(F.col("valued") > 0, F.col("value")).alias("stock_value"))


def expand_segments(segments: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Daily rows of the segments clipped to ``[lo, hi]``; other segments are skipped."""
    stock = clamp_at_zero(F.col("balance")).cast("bigint")
    return clip(segments, lo, hi).select(
        expand_days(F.col("seg_start"), F.col("seg_end")).alias("stock_date"),
        "store_id", "sku_id", "description",
        stock.alias("stock_qty"),
        (stock * F.col("price")).cast("decimal(18,2)").alias("stock_value"),
    )


def daily_snapshot(opening: DataFrame, purchases: DataFrame, sales: DataFrame,
                   settings: Settings = DEFAULTS, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """One row per opening SKU and day of the period, with stock and its value."""
    segments = segments_from(opening, purchases, sales, settings)
    return expand_segments(segments, start or settings.period_start, end or settings.period_end)


def recent_inventory(segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The dashboard slice: the reporting month plus a warm-up, without description."""
    return (expand_segments(segments, settings.warmup_start, settings.recent_end)
            .drop("description"))


def with_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", F.date_format("stock_date", "yyyy-MM"))


def by_month(segments: DataFrame) -> DataFrame:
    """Segments with all their columns, cut at month boundaries; ``month_first`` is the piece's month."""
    months = F.explode(F.sequence(month_start("seg_start"), month_start("seg_end"), F.expr("INTERVAL 1 MONTH")))
    return (segments.select("*", months.alias("month_first"))
            .withColumn("seg_start", F.greatest("seg_start", "month_first"))
            .withColumn("seg_end", F.least("seg_end", month_end("month_first"))))


def month_pieces(segments: DataFrame) -> DataFrame:
    """Each segment cut at month boundaries: one row per segment and month it touches."""
    months = F.explode(F.sequence(month_start("seg_start"), month_start("seg_end"),
                                  F.expr("INTERVAL 1 MONTH")))
    cut = segments.select("*", months.alias("month_first"))
    return cut.select(
        "sku_id", "store_id", "balance", "month_first",
        F.greatest("seg_start", "month_first").alias("piece_start"),
        F.least("seg_end", month_end("month_first")).alias("piece_end"),
    )


def monthly_stock(segments: DataFrame) -> DataFrame:
    """Per SKU and month: stock on day 1, on the last day, and mean daily stock."""
    pieces = month_pieces(segments)
    stock = clamp_at_zero(F.col("balance")).cast("bigint")
    days = F.datediff("piece_end", "piece_start") + 1
    agg = pieces.groupBy("sku_id", "month_first").agg(
        F.max("store_id").alias("store_id"),
        F.max(F.when(F.col("piece_start") == F.col("month_first"), stock)).alias("start_stock"),
        F.max(F.when(F.col("piece_end") == month_end("month_first"), stock)).alias("end_stock"),
        F.sum(stock * days).alias("stock_days"),
    )
    month_days = F.dayofmonth(month_end("month_first"))
    return agg.select(
        "sku_id", "store_id",
        F.year("month_first").alias("year"), F.month("month_first").alias("month"),
        "start_stock", "end_stock",
        F.floor(F.col("stock_days") / month_days).cast("bigint").alias("avg_stock"),
        (F.col("stock_days") / month_days).cast("double").alias("avg_stock_exact"),
    )


def stockout_days(segments: DataFrame) -> DataFrame:
    """Per SKU: days without stock, the first such day, and the number of zero runs."""
    zero = F.col("balance") <= 0
    w = Window.partitionBy("sku_id").orderBy("seg_start")
    flagged = segments.select(
        "sku_id", "store_id", "seg_start", "seg_end", zero.alias("is_zero"),
        F.lag(zero).over(w).alias("prev_zero"))
    days = F.datediff("seg_end", "seg_start") + 1
    return flagged.groupBy("sku_id").agg(
        F.max("store_id").alias("store_id"),
        F.coalesce(F.sum(F.when(F.col("is_zero"), days)), F.lit(0)).cast("int").alias("stockout_days"),
        F.min(F.when(F.col("is_zero"), F.col("seg_start"))).alias("first_stockout"),
        F.count_if(F.col("is_zero") & ~F.coalesce(F.col("prev_zero"), F.lit(False)))
        .cast("int").alias("stockout_spells"),
    )


def negative_balance_days(segments: DataFrame) -> DataFrame:
    """SKU-days whose unfloored balance is below zero."""
    neg = segments.where(F.col("balance") < 0)
    return neg.select(expand_days(F.col("seg_start"), F.col("seg_end")).alias("stock_date"),
                      "sku_id", "store_id", F.col("balance").alias("raw_balance"))


def stock_on(segments: DataFrame, day: dt.date) -> DataFrame:
    """Stock and value of every opening SKU on one day, read from its segment."""
    stock = clamp_at_zero(F.col("balance")).cast("bigint")
    return (segments.where((F.col("seg_start") <= F.lit(day)) & (F.col("seg_end") >= F.lit(day)))
            .select("sku_id", "store_id", stock.alias("stock_qty"),
                    (stock * F.col("price")).cast("decimal(18,2)").alias("stock_value")))


def month_keys(start: dt.date, end: dt.date) -> list[str]:
    """The ``year_month`` partition values covering ``[start, end]``."""
    keys, d = [], dt.date(start.year, start.month, 1)
    while d <= end:
        keys.append(f"{d:%Y-%m}")
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return keys


def read_slice(stored: DataFrame, start: dt.date, end: dt.date,
               stores: Iterable[int] | None = None) -> DataFrame:
    """Rows of a stored snapshot within ``[start, end]``, optionally for some stores.

    The month predicate prunes partitions (only the folders of those months are
    listed and read); the date and store predicates reach the Parquet reader,
    where the date-store-SKU file layout lets min/max statistics skip row groups.
    """
    out = (stored.where(F.col("year_month").isin(month_keys(start, end)))
           .where(F.col("stock_date").between(F.lit(start), F.lit(end))))
    if stores is not None:
        out = out.where(F.col("store_id").isin(list(stores)))
    return out.drop("year_month")
