"""Costs, purchase orders, line rules and the next year's opening, on small cases made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.config import Settings
from stockroom.jobs import ordering, stock
from stockroom.jobs.common import Run
from stockroom.plans import assortment, orders, snapshot
from stockroom.session import shared_dir
from tests.conftest import clean_frame


def new_folder(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def test_orders_leave_out_what_is_on_its_way(spark):
    day = dt.date(2016, 12, 15)
    wanted = spark.createDataFrame([(1, 7, s, "b", 5) for s in ("none", "some", "all", "lost", "undated")],
                                   "vendor_id int, store_id int, sku_id string, brand_id string, suggested_qty bigint")
    items = spark.createDataFrame([("some", 2, day), ("some", 1, day - dt.timedelta(30)), ("all", 5, day),
                                   ("lost", 5, day - dt.timedelta(31)), ("undated", 5, None)],
                                  "sku_id string, open_qty bigint, expected_date date")
    costs = spark.createDataFrame([("b", Decimal("2.50"))], "brand_id string, unit_cost decimal(10,2)")
    got = {r.sku_id: (r.on_order_qty, r.order_qty, float(r.amount)) for r in orders.draft_orders(wanted, items, costs, day).collect()}
    assert got == {"none": (0, 5, 12.5), "some": (3, 2, 5.0), "lost": (0, 5, 12.5), "undated": (0, 5, 12.5)}


def test_each_order_has_its_own_folder(spark, data_dir):
    out = new_folder(spark)
    lines = ordering.draft_purchase_orders(spark, f"{data_dir}/odd", out=out).where("vendor_id is not null")
    files = spark.read.option("header", True).csv(f"{out}/orders")
    keys = ["vendor_id", "store_id", "sku_id", "order_qty"]
    assert sorted(map(str, files.select(*[F.col(c).cast("string") for c in keys]).collect())) == \
        sorted(map(str, lines.select(*[F.col(c).cast("string") for c in keys]).collect()))
    assert files.count() > 0


def test_next_year_starts_from_the_count(spark, data_dir):
    out, folder = new_folder(spark), f"{data_dir}/odd"
    rows = {r.sku_id: r for r in stock.open_next_year(spark, folder, out).collect()}
    run = Run(spark, folder)
    counted = {r.sku_id: r.n for r in run.x.closing.groupBy("sku_id").agg(F.sum("on_hand").alias("n")).collect()}
    book = {r.sku_id: r.stock_qty for r in snapshot.stock_on(run.segments, dt.date(2016, 12, 31)).collect() if r.stock_qty}
    expected = {s: (n, "book") for s, n in book.items()} | {s: (n, "count") for s, n in counted.items() if s is not None}
    assert {s: (r.on_hand, r.source) for s, r in rows.items()} == expected
    # The stored table opens the next year; lines of this year no longer count, however late they arrive.
    opening = Run(spark, out).x.opening
    year = Settings(period_start=dt.date(2017, 1, 1), period_end=dt.date(2017, 12, 31))
    this_year = F.col("sales_date") < "2017-01-01", F.col("receiving_date") < "2017-01-01"
    segments = snapshot.segments_from(opening, run.x.purchases.where(this_year[1]), run.x.sales.where(this_year[0]), year)
    assert {r.sku_id: r.stock_qty for r in snapshot.stock_on(segments, dt.date(2017, 6, 1)).collect()} == \
        {s: r.on_hand for s, r in rows.items()}


def test_gaps_are_what_most_peers_sell(spark):
    ranges = {1: "abc", 2: "abcd", 3: "abd", 4: "xyz", 5: "ab"}
    sales = clean_frame(spark, "sales_log", [
        {"store": s, "brand": b, "inventory_id": f"{s}_X_{b}", "sales_dollars": f"{s}.00"} for s, brands in ranges.items() for b in brands])
    opening = clean_frame(spark, "opening_stock", [{"store": 5, "brand": "d", "inventory_id": "5_X_d"}])
    got = {(r.store_id, r.brand_id, r.peers_selling, r.peer_revenue) for r in assortment.assortment_gaps(sales, opening, peers=2).collect()}
    # Peers: 1 has 2 and 5; 2 has 1 and 3; 3 has 2 and 5; 4 has 1 and 2; 5 has 1 and 3, both alike.
    assert got == {(4, "a", 2, 1.5), (4, "b", 2, 1.5), (4, "c", 2, 1.5)}
