"""Hand-worked vendor invoicing cases: duplicates, missing receipts, early invoices, zero dollars."""

import random
from decimal import Decimal

import pytest

from stockroom.plans import invoices
from tests.conftest import clean_frame

# Made-up invoices and lines; vendor 7 has a duplicated document, an order that
# was never received and an invoice dated before the last receipt.
INVOICES = [
    dict(po_number=1, vendor_number=7, vendor_name="ACME", po_date="2016-01-01",
         invoice_date="2016-01-11", pay_date="2016-02-10", quantity=10, dollars="100.00",
         freight="2.00"),
    dict(po_number=1, vendor_number=7, vendor_name="ACME", po_date="2016-01-01",
         invoice_date="2016-01-11", pay_date="2016-02-10", quantity=10, dollars="100.00",
         freight="2.00"),
    dict(po_number=2, vendor_number=7, vendor_name="ACME", po_date="2016-01-20",
         invoice_date="2016-01-25", pay_date="2016-03-05", quantity=5, dollars="50.00",
         freight="1.50"),
    dict(po_number=3, vendor_number=7, vendor_name="ACME", po_date="2016-02-01",
         invoice_date="42405", pay_date="2016-02-20", quantity=1, dollars="0.00", freight="0.50"),
    dict(po_number=4, vendor_number=9, vendor_name="BOLT", po_date="2016-03-01",
         invoice_date=None, pay_date="2016-04-01", quantity=3, dollars="0.00", freight="0.00"),
]
LINES = [
    dict(inventory_id="1_A_10", store=1, brand="10", vendor_number=7, po_number=1,
         po_date="2016-01-01", receiving_date="2016-01-05", purchase_price="10.00", quantity=6,
         dollars="60.00"),
    dict(inventory_id="2_B_10", store=2, brand="10", vendor_number=7, po_number=1,
         po_date="2016-01-01", receiving_date="2016-01-08", purchase_price="10.00", quantity=4,
         dollars="40.00"),
    dict(inventory_id="1_A_11", store=1, brand="11", vendor_number=7, po_number=3,
         po_date="2016-02-01", receiving_date="2016-02-09", purchase_price="1.00", quantity=1,
         dollars="1.00"),
]


@pytest.fixture
def frames(spark):
    return (clean_frame(spark, "purchase_invoices", INVOICES),
            clean_frame(spark, "purchase_lines", LINES))


def test_timeliness_counts_each_document_once(spark, frames):
    inv, lines = frames
    got = {r.vendor_id: r for r in invoices.vendor_invoice_timeliness(inv, lines).collect()}
    acme = got[7]
    assert acme.invoices == 3
    # Order 2 has no receipt; order 3 (serial day 42405 = 2016-02-05) was invoiced early.
    assert acme.received_invoices == 2
    assert acme.avg_receipt_to_invoice_days == pytest.approx((3 + -4) / 2)
    assert acme.avg_order_to_invoice_days == pytest.approx((10 + 5 + 4) / 3)
    assert acme.avg_invoice_to_pay_days == pytest.approx((30 + 40 + 15) / 3)
    assert acme.max_invoice_to_pay_days == 40
    assert acme.invoiced_before_receipt == 1
    bolt = got[9]
    assert bolt.invoices == 1
    assert bolt.received_invoices == 0
    assert bolt.avg_invoice_to_pay_days is None
    assert bolt.invoiced_before_receipt == 0


def test_freight_share_is_a_ratio_of_monthly_sums(spark, frames):
    inv, _ = frames
    got = {(r.vendor_id, r.year, r.month): r
           for r in invoices.freight_share_by_vendor(inv).collect()}
    jan = got[(7, 2016, 1)]
    assert jan.invoices == 2
    assert float(jan.dollars) == 150.0 and float(jan.freight) == 3.5
    assert jan.freight_share == pytest.approx(3.5 / 150.0)
    # Zero dollars gives no share; an undated invoice keeps its own null month.
    assert got[(7, 2016, 2)].freight_share is None
    assert got[(9, None, None)].invoices == 1
    assert len(got) == 3


def test_price_variance_under_a_hot_brand_matches_line_by_line(spark):
    rng = random.Random(3)
    # Made-up lines: brand 10 holds most of them; brand 99 is not in the catalogue.
    lines = []
    for _ in range(3000):
        brand = rng.choice(["10", "10", "10", "20", "99"])
        lines.append((rng.choice([1, 2, 3]), brand,
                      Decimal(rng.choice(["5.00", "5.50", "4.75"])), rng.randint(1, 12)))
    lines.append((1, "20", None, 4))
    purchases = spark.createDataFrame(
        lines, "vendor_id int, brand_id string, purchase_price decimal(10,2), quantity int"
    ).repartition(16)
    catalogue = {"10": Decimal("5.00"), "20": Decimal("4.75")}
    prices = spark.createDataFrame(list(catalogue.items()),
                                   "brand_id string, purchase_price decimal(10,2)")
    got = {r.vendor_id: r for r in invoices.purchase_price_variance(purchases, prices).collect()}
    for vendor in (1, 2, 3):
        mine = [x for x in lines if x[0] == vendor]
        known = [x for x in mine if x[1] in catalogue and x[2] is not None]
        paid = sum(x[2] * x[3] for x in known)
        standard = sum(catalogue[x[1]] * x[3] for x in known)
        r = got[vendor]
        assert r.lines == len(mine)
        assert r.valued_lines == len(known)
        assert r.valued_units == sum(x[3] for x in known)
        assert r.paid == paid and r.at_standard == standard
        assert r.variance == paid - standard
        assert r.variance_share == pytest.approx(float((paid - standard) / standard))
        assert r.lines_off_standard == sum(1 for x in known if x[2] != catalogue[x[1]])
