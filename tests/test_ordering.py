"""Stock age, transfers, forecasts, CSV files and key repair, on small cases made up for the tests."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from stockroom.jobs import ordering, repair
from stockroom.jobs.common import Run
from stockroom.plans import forecast, snapshot, transfers
from stockroom.session import shared_dir
from tests.conftest import clean_frame


def new_folder(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def test_stock_age_covers_the_stock_with_the_latest_receipts(spark, data_dir):
    folder = f"{data_dir}/odd"
    day = dt.date(2016, 12, 31)
    run = Run(spark, folder)
    left = {r.sku_id: r.stock_qty for r in snapshot.stock_on(run.segments, day).collect() if r.stock_qty}
    received, starts = {}, {r.sku_id: r.start_date for r in run.skus.collect()}
    for r in run.x.purchases.where(F.col("receiving_date") <= day).collect():
        if r.sku_id in starts and r.receiving_date >= starts[r.sku_id]:
            days = received.setdefault(r.sku_id, {})
            days[r.receiving_date] = days.get(r.receiving_date, 0) + r.quantity
    expected = {}
    for sku, stock in left.items():
        for since, qty in sorted(received.get(sku, {}).items(), reverse=True):
            units = min(stock, max(qty, 0))
            if units:
                expected[sku, "receipt", since] = units
                stock -= units
        if stock:
            expected[sku, "opening", starts[sku]] = stock
    got = ordering.stock_age(spark, folder, day).collect()
    assert {(r.sku_id, r.source, r.since): r.units for r in got} == expected
    assert len(got) == len(expected) > 0 and all(r.age_days == (day - r.since).days for r in got)


def test_transfers_serve_the_largest_needs_first(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        gives = rng.random() < 0.5
        amount = rng.randint(1, 9)
        rows.append((i, f"{i:03}", str(rng.randint(1, 8)), amount + 2 if gives else 0, 2 if gives else amount,
                     0 if gives else amount, rng.choice(["excess", "slow_moving"]) if gives else "stockout_risk"))
    table = spark.createDataFrame(rows, "store_id int, sku_id string, brand_id string, stock_qty bigint, "
                                        "reorder_point bigint, suggested_qty bigint, status string")
    expected = {}
    for brand in {r[2] for r in rows}:
        own = [r for r in rows if r[2] == brand]
        needs = sorted(([-r[5], r[1]] for r in own if r[5]))
        gifts = sorted(([-(r[3] - r[4]), r[1]] for r in own if not r[5]))
        while needs and gifts:
            units = min(-needs[0][0], -gifts[0][0])
            expected[gifts[0][1], needs[0][1]] = units
            for side in (needs, gifts):
                side[0][0] += units
                if not side[0][0]:
                    side.pop(0)
    got = transfers.store_transfers(table).collect()
    assert {(r.from_sku, r.to_sku): r.units for r in got} == expected and len(got) == len(expected)
    assert transfers.store_transfers(table.where("false")).count() == 0


def test_forecast_is_the_middle_period_and_ignores_later_sales(spark):
    origin = dt.date(2016, 12, 1)

    def line(sku, days, units):
        return dict(inventory_id=sku, store=1, brand="1", sales_quantity=units, sales_dollars="1.00", sales_price="1.00",
                    sales_date=origin + dt.timedelta(days), volume="750", excise_tax="0.10", vendor_no=1)

    lines = [line('"a"', -1, 9), line("a", -28, 1), line("a", -29, 4), line("a", -84, 3), line("a", -85, 50), line("a", 0, 7),
             line("a", 28, 99), line("b", -2, -5), line("c", 0, 5)]
    got = {r.sku_id: tuple(r)[1:] for r in forecast.demand_forecast(clean_frame(spark, "sales_log", lines), origin).collect()}
    assert got == {"a": (4.0, 10, 7), "b": (0.0, -5, 0)}


def test_key_repair_goes_on_after_a_stop(spark, monkeypatch):
    base = new_folder(spark)
    rows = [('"a"', 1, " x"), ("a", 1, " x"), ('b"', 2, '"y"'), (" c", 2, None), (None, 2, "z")]
    spark.createDataFrame(rows, "inventory_id string, store int, text string").write.partitionBy("store").parquet(f"{base}/t")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(repair, "overwrite_partitions", stop)
        try:
            repair.repair_stored_keys(spark, f"{base}/t", f"{base}/first", ["store"])
        except RuntimeError:
            pass
    for work, repaired in (("first", {1: 1, 2: 1}), ("first", {1: 1, 2: 1}), ("second", {1: 0, 2: 0})):
        found = {r.store: r for r in repair.repair_stored_keys(spark, f"{base}/t", f"{base}/{work}", ["store"]).collect()}
        assert {k: r.repaired_lines for k, r in found.items()} == repaired
        assert (found[1].lines, found[1].keys_after, found[2].lines, found[2].keys_after) == (2, 1, 3, 2)
        stored = sorted(map(repr, (tuple(r) for r in spark.read.parquet(f"{base}/t").select("inventory_id", "store", "text").collect())))
        assert stored == sorted(map(repr, [("a", 1, " x"), ("a", 1, " x"), ("b", 2, '"y"'), (" c", 2, None), (None, 2, "z")]))
