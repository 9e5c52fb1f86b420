"""Hand-worked dimension cases: priorities, tie-breaks and null keys."""

from stockroom.plans import dimensions
from tests.conftest import clean_frame

OPEN = dict(city="C", size="750mL", on_hand="1", start_date="2016-01-01")
SALE = dict(size="1L", sales_quantity="1", sales_dollars="1.00", sales_date="2016-01-02",
            volume="750", excise_tax="0.1", vendor_no=9, loaded_at="2016-01-03 00:00:00")
BUY = dict(po_number=1, po_date="2016-01-01", invoice_date="2016-01-01", pay_date="2016-01-01",
           purchase_price="1.00", quantity="1", dollars="1.00", classification="1",
           loaded_at="2016-01-09 00:00:00")


def build(spark):
    opening = clean_frame(spark, "opening_stock", [
        dict(OPEN, inventory_id="2_C_10", store=2, brand="10", description="late", price="2.75"),
        dict(OPEN, inventory_id="1_C_10", store=1, brand="10", description="first", price="2.50"),
        dict(OPEN, inventory_id=None, store=3, brand="13", description="no key", price="1.00"),
    ])
    sales = clean_frame(spark, "sales_log", [
        dict(SALE, inventory_id="1_C_11", store=1, brand="11", description="b", sales_price="4.00",
             vendor_name="V9"),
        dict(SALE, inventory_id="1_C_11", store=1, brand="11", description="a", sales_price="5.00",
             vendor_name="V9"),
        dict(SALE, inventory_id="3_C_13", store=3, brand="13", description="x", sales_price="1.00",
             vendor_name="v9"),
    ])
    purchases = clean_frame(spark, "purchase_lines", [
        dict(BUY, inventory_id="1_C_10", store=1, brand="10", vendor_number=1, vendor_name="V1",
             receiving_date="2016-01-05"),
        dict(BUY, inventory_id="1_C_10", store=1, brand="10", vendor_number=3, vendor_name="V3",
             receiving_date="2016-01-08"),
        dict(BUY, inventory_id="1_C_10", store=1, brand="10", vendor_number=2, vendor_name="V2",
             receiving_date="42377"),
        dict(BUY, inventory_id="1_C_12", store=1, brand="12", vendor_number=2, vendor_name="V2",
             receiving_date="2016-01-08"),
    ])
    return opening, sales, purchases


def test_product_sku_and_vendor(spark):
    opening, sales, purchases = build(spark)
    products = {r.brand_id: r for r in dimensions.dim_product(opening, sales, purchases).collect()}
    assert set(products) == {"10", "11", "13"}
    assert (products["10"].description, str(products["10"].list_price)) == ("first", "2.50")
    assert products["10"].vendor_id == 2
    assert (products["11"].description, str(products["11"].list_price)) == ("b", "5.00")
    assert products["11"].vendor_id is None
    bridge = {(r.sku_id, r.brand_id) for r in dimensions.dim_sku(opening, sales, purchases).collect()}
    assert bridge == {("2_C_10", "10"), ("1_C_10", "10"), ("1_C_11", "11"), ("3_C_13", "13"),
                      ("1_C_12", "12")}
    sourced = {r.sku_id: r.source for r in
               dimensions.dim_sku_sourced(opening, sales, purchases).collect()}
    assert sourced["3_C_13"] == "sales" and sourced["1_C_12"] == "purchases"
    vendors = {(r.vendor_id, r.vendor_name) for r in dimensions.dim_vendor(purchases, sales).collect()}
    assert (9, "V9") in vendors and (9, "v9") in vendors
    names = {r.vendor_id: r.vendor_name for r in dimensions.vendor_names(
        dimensions.dim_vendor(purchases, sales)).collect()}
    assert names[9] == "V9"
