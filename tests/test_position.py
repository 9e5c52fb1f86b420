"""Hand-worked replenishment case: demand, safety stock, reorder point and status."""

import datetime as dt

import pytest

from stockroom.plans import dimensions, grading, lead_time, position, snapshot
from tests.conftest import clean_frame

AS_OF = dt.date(2016, 12, 31)
TARGETS = {"1_A_10": 5, "2_A_10": 15, "3_A_10": 60, "4_A_10": 61, "5_A_10": 181}


def test_reorder_measures(spark):
    sold = {26: 4, 28: 4, 30: 4, 31: 2}
    opening = clean_frame(spark, "opening_stock", [
        dict(inventory_id=sku, store=int(sku[0]), city="A", brand="10", description="d",
             size="s", on_hand=str(t + sum(sold.values())), price="2.50", start_date="2016-01-01")
        for sku, t in TARGETS.items()])
    sales = clean_frame(spark, "sales_log", [
        dict(inventory_id=sku, store=int(sku[0]), brand="10", sales_quantity=str(q),
             sales_dollars="1.00", sales_price="2.50", sales_date=f"2016-12-{d}", volume="1",
             excise_tax="0.1", vendor_no=1, vendor_name="V", loaded_at="2017-01-01 00:00:00")
        for sku in TARGETS for d, q in sold.items()])
    # The receipt arrives after the period, so it sets the lead time without adding stock.
    purchases = clean_frame(spark, "purchase_lines", [
        dict(inventory_id="1_A_10", store=1, brand="10", vendor_number=1, vendor_name="V",
             po_number=1, po_date="2016-12-31", receiving_date="2017-01-04",
             invoice_date="2017-01-04", pay_date="2017-01-04", purchase_price="1.00",
             quantity="1", dollars="1.00", classification="1", loaded_at="2017-01-05 00:00:00")])
    segs = snapshot.segments_from(opening, purchases, sales)
    bridge = dimensions.dim_sku(opening, sales, purchases)
    grades = grading.brand_grades(sales, bridge)
    lt = lead_time.dim_lead_time(purchases, grades)
    products = dimensions.dim_product(opening, sales, purchases)
    pos = {r.sku_id: r for r in position.inventory_position(
        segs, sales, dimensions.sku_brand(bridge), lt, products, AS_OF).collect()}
    expected = {"1_A_10": (2.5, 10, "25.00", "stockout_risk"), "2_A_10": (7.5, 0, "0.00", "healthy"),
                "3_A_10": (30.0, 0, "0.00", "healthy"), "4_A_10": (30.5, 0, "0.00", "excess"),
                "5_A_10": (90.5, 0, "0.00", "slow_moving")}
    for sku, (cover, qty, amount, status) in expected.items():
        r = pos[sku]
        assert r.stock_qty == TARGETS[sku]
        assert (r.avg_daily_sales, r.sigma, r.lead_days) == (2.0, pytest.approx(2.0), 4)
        assert (r.safety_stock, r.reorder_point) == (7, 15)
        assert r.days_of_cover == pytest.approx(cover)
        assert (r.suggested_qty, str(r.suggested_amount), r.status) == (qty, amount, status)
    daily = position.avg_daily_sales(sales, snapshot.opening_skus(opening), dt.date(2016, 12, 31),
                                     dt.date(2016, 12, 31)).where("sku_id = '1_A_10'").first()
    assert (daily.units_7d, daily.avg_daily_sales) == (14, 2.0)
    assert daily.sigma == pytest.approx(2.0)
