"""A hot SKU holding over a third of all movement lines, spread over many partitions.

The daily stock must still equal a day-by-day recount, and the lines must be
combined map-side before they are shuffled to the per-SKU window.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.plans import snapshot

START, END = dt.date(2016, 1, 1), dt.date(2016, 12, 31)
DAYS = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]


def make_extracts(spark):
    rng = random.Random(7)
    skus = {"1_A_HOT": (500, START)} | {f"{i}_B_{i}": (rng.randint(0, 40), START)
                                       for i in range(2, 22)}
    # One SKU whose count is taken in March: its earlier movements are in the count.
    skus["30_C_30"] = (12, dt.date(2016, 3, 1))
    sales, receipts = [], []
    for _ in range(9000):
        sales.append(("1_A_HOT", rng.choice(DAYS), rng.randint(1, 6)))
    for _ in range(600):
        receipts.append(("1_A_HOT", rng.choice(DAYS), rng.randint(10, 60)))
    for sku in skus:
        if sku == "1_A_HOT":
            continue
        for _ in range(400):
            sales.append((sku, rng.choice(DAYS), rng.randint(1, 3)))
        for _ in range(40):
            receipts.append((sku, rng.choice(DAYS), rng.randint(1, 20)))
    opening = spark.createDataFrame(
        [(sku, int(sku.split("_")[0]), qty, start, Decimal("1.00"), "item")
         for sku, (qty, start) in skus.items()],
        "sku_id string, store_id int, on_hand int, start_date date, price decimal(10,2), "
        "description string")
    sales_df = spark.createDataFrame(sales, "sku_id string, sales_date date, quantity int")
    receipts_df = spark.createDataFrame(receipts,
                                        "sku_id string, receiving_date date, quantity int")
    return skus, sales, receipts, opening, sales_df.repartition(16), receipts_df.repartition(16)


def recount(skus, sales, receipts):
    """Stock per SKU and day the slow way: walk every day and apply that day's lines."""
    delta = defaultdict(int)
    for sku, day, qty in receipts:
        delta[(sku, day)] += qty
    for sku, day, qty in sales:
        delta[(sku, day)] -= qty
    out = {}
    for sku, (qty, start) in skus.items():
        balance = qty
        for day in DAYS:
            if day >= start:
                balance += delta[(sku, day)]
            out[(sku, day)] = max(0, balance)
    return out


def test_hot_sku_snapshot_matches_a_daily_recount(spark):
    skus, sales, receipts, opening, sales_df, receipts_df = make_extracts(spark)
    hot = sum(1 for s in sales + receipts if s[0] == "1_A_HOT")
    assert hot * 3 > len(sales) + len(receipts)
    snap = snapshot.daily_snapshot(opening, receipts_df, sales_df)
    got = {(r.sku_id, r.stock_date): r.stock_qty for r in snap.collect()}
    assert got == recount(skus, sales, receipts)


def test_line_totals_and_skus_meet_in_one_shuffle(spark):
    _, _, _, opening, sales_df, receipts_df = make_extracts(spark)
    summed = [df.withColumn("lines", F.lit(1)) for df in (receipts_df, sales_df)]  # totals say how many lines they stand for
    segments = snapshot.segments_from(opening, *summed)
    plan = segments._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2  # one of them sums opening stock
    lines = snapshot.segments_from(opening, receipts_df, sales_df)
    days = [snapshot.expand_segments(s, dt.date(2016, 1, 1), dt.date(2016, 12, 31)) for s in (segments, lines)]
    assert days[0].exceptAll(days[1]).isEmpty() and days[1].exceptAll(days[0]).isEmpty()


def test_lines_are_combined_before_the_shuffle(spark):
    _, _, _, _, sales_df, receipts_df = make_extracts(spark)
    net = snapshot.daily_net(snapshot.movements(receipts_df, sales_df), END)
    plan = net._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(sku_id")
    assert "partial_sum" in plan[exchange:]
    # What reaches the per-SKU window is one row per SKU and day, not one per line.
    hot_rows = net.where(F.col("sku_id") == "1_A_HOT").count()
    assert hot_rows <= len(DAYS)
