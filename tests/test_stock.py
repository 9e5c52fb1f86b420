"""Hand-worked daily stock and monthly summary cases."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.plans import monthly, snapshot
from tests.conftest import clean_frame

D = dt.date


@pytest.fixture(scope="module")
def extracts(spark):
    opening = clean_frame(spark, "opening_stock", [
        dict(inventory_id='"1_ALPHA_10"', store=1, city="ALPHA", brand="10", description="Gin",
             size="750mL", on_hand="10", price="2.50", start_date="2016-01-01"),
        # A second count of a SKU that starts later: movements before it are ignored.
        dict(inventory_id="2_BETA_11", store=2, city="BETA", brand="11", description="Rum",
             size="1L", on_hand='"5"', price="4.00", start_date="2016-03-01"),
    ])
    sales = clean_frame(spark, "sales_log", [
        dict(inventory_id="1_ALPHA_10", store=1, brand="10", sales_quantity=q, sales_dollars=a,
             sales_price="2.50", sales_date=d, volume="750", excise_tax="0.10", vendor_no=1,
             vendor_name="V", loaded_at="2016-02-01 00:00:00")
        for q, a, d in [("1", "2.50", "2016-01-02"), ("2", "5.00", "2016-01-02"),
                        ("6", "15.00", "2016-01-03"), ("9", "22.50", "2016-01-06")]
    ] + [
        dict(inventory_id="2_BETA_11", store=2, brand="11", sales_quantity="3",
             sales_dollars="12.00", sales_price="4.00", sales_date="2016-02-10", volume="1000",
             excise_tax="0.1", vendor_no=1, vendor_name="V", loaded_at="2016-02-11 00:00:00"),
        # Sold but never counted: no snapshot, monthly row with null stock.
        dict(inventory_id="9_GAMMA_12", store=9, brand="12", sales_quantity="2",
             sales_dollars="8.00", sales_price="4.00", sales_date="2016-01-15", volume="1000",
             excise_tax="0.1", vendor_no=1, vendor_name="V", loaded_at="2016-01-16 00:00:00"),
    ])
    purchases = clean_frame(spark, "purchase_lines", [
        dict(inventory_id="1_ALPHA_10", store=1, brand="10", vendor_number=1, vendor_name="V",
             po_number=1, po_date="2016-01-01", receiving_date=r, invoice_date="2016-01-09",
             pay_date="2016-01-20", purchase_price="1.00", quantity=q, dollars="1.00",
             classification="1", loaded_at="2016-01-10 00:00:00")
        for q, r in [("5", "2016-01-05"), ('"4"', "42377"), ("100", "n/a")]
    ])
    return opening, purchases, sales


def test_daily_levels_carry_forward_and_floor_output_only(extracts):
    opening, purchases, sales = extracts
    snap = snapshot.daily_snapshot(opening, purchases, sales)
    alpha = {r.stock_date: (r.stock_qty, r.stock_value) for r in
             snap.where(F.col("sku_id") == "1_ALPHA_10").collect()}
    assert len(alpha) == 366
    days = [alpha[D(2016, 1, d)][0] for d in range(1, 10)]
    assert days == [10, 7, 1, 1, 6, 0, 0, 1, 1]
    assert alpha[D(2016, 12, 31)][0] == 1
    assert str(alpha[D(2016, 1, 1)][1]) == "25.00"
    beta = {r.stock_date: r.stock_qty for r in snap.where(F.col("sku_id") == "2_BETA_11").collect()}
    # The sale of 10 February precedes the count of 1 March, so the count already has it.
    assert beta[D(2016, 1, 1)] == 5 and beta[D(2016, 2, 10)] == 5
    assert snap.where(F.col("sku_id") == "9_GAMMA_12").count() == 0


def test_monthly_summary(extracts):
    opening, purchases, sales = extracts
    segs = snapshot.segments_from(opening, purchases, sales)
    stock = snapshot.monthly_stock(segs)
    truncated = {(r.sku_id, r.month): r for r in monthly.monthly_summary(sales, stock).collect()}
    jan = truncated[("1_ALPHA_10", 1)]
    assert (jan.sales_qty, str(jan.sales_amount)) == (18, "45.00")
    assert (jan.start_stock, jan.end_stock, jan.avg_stock, jan.turnover) == (10, 1, 1, 18.0)
    assert ("1_ALPHA_10", 2) not in truncated
    gamma = truncated[("9_GAMMA_12", 1)]
    assert gamma.avg_stock is None and gamma.turnover is None and gamma.start_stock is None
    exact = {(r.sku_id, r.month): r for r in
             monthly.monthly_summary(sales, stock, exact_avg=True).collect()}
    assert exact[("1_ALPHA_10", 1)].avg_stock == pytest.approx(1.580645, abs=1e-6)
    assert exact[("1_ALPHA_10", 1)].turnover == pytest.approx(11.387755, abs=1e-6)
    feb = stock.where((F.col("sku_id") == "1_ALPHA_10") & (F.col("month") == 2)).first()
    assert (feb.start_stock, feb.end_stock, feb.avg_stock) == (1, 1, 1)


def test_stockouts_and_negative_balances(extracts):
    opening, purchases, sales = extracts
    segs = snapshot.segments_from(opening, purchases, sales)
    out = snapshot.stockout_days(segs).where(F.col("sku_id") == "1_ALPHA_10").first()
    assert (out.stockout_days, out.first_stockout, out.stockout_spells) == (2, D(2016, 1, 6), 1)
    neg = snapshot.negative_balance_days(segs).orderBy("stock_date").collect()
    assert [(r.stock_date, r.raw_balance) for r in neg] == [(D(2016, 1, 6), -3), (D(2016, 1, 7), -3)]


def test_segments_cut_by_month_cover_the_same_days(extracts):
    opening, purchases, sales = extracts
    segs = snapshot.segments_from(opening, purchases, sales)
    full = snapshot.expand_segments(segs, D(2016, 1, 1), D(2016, 12, 31))
    cut = snapshot.expand_segments(snapshot.by_month(segs), D(2016, 1, 1), D(2016, 12, 31))
    assert cut.exceptAll(full).count() == 0 and full.exceptAll(cut).count() == 0


def test_brand_days_equal_the_sums_of_daily_rows(spark):
    rng, rows = random.Random(5), []
    for i in range(30):
        day, price = dt.date(2016, 1, 1), rng.choice([None, Decimal("1.25"), Decimal("9.99")])
        while day <= dt.date(2016, 3, 31):
            end = min(day + dt.timedelta(rng.randint(0, 20)), dt.date(2016, 3, 31))
            rows.append((f"s{i}", ["a", "b", "c", None][i % 4], i % 5 or None, price, "", day, end, rng.randint(-3, 9)))
            day = end + dt.timedelta(1)
    segments = spark.createDataFrame(rows, "sku_id string, brand_id string, store_id int, price decimal(10,2), description string, "
                                           "seg_start date, seg_end date, balance bigint")
    lo, hi = dt.date(2016, 2, 3), dt.date(2016, 3, 5)
    brands = segments.select("sku_id", "brand_id").distinct()
    daily = snapshot.expand_segments(segments, lo, hi).join(brands, "sku_id").groupBy("stock_date", "brand_id").agg(
        F.count_distinct("store_id"), F.sum("stock_qty"), F.sum("stock_value"))
    found = snapshot.brand_days(segments, lo, hi).select("stock_date", "brand_id", "stores", "stock_qty", "stock_value")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, daily.collect())))
