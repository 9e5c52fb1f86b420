"""Hand-worked ABC, XYZ and lead-time cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.plans import grading, lead_time
from tests.conftest import clean_frame


def abc_of(spark, revenues):
    rows = [(f"{i:03d}", Decimal(v)) for i, v in enumerate(revenues)]
    df = spark.createDataFrame(rows, "brand_id string, total_sales decimal(22,2)")
    return [r.abc for r in grading.abc_classify(df).orderBy("brand_id").collect()]


@pytest.mark.parametrize("revenues, expected", [
    (["700", "200", "100"], ["A", "B", "C"]),
    (["800", "200"], ["B", "C"]),
    (["400", "200", "200", "200"], ["A", "A", "B", "C"]),
    (["0", "0"], ["C", "C"]),
])
def test_abc_bounds_are_inclusive_and_ties_go_by_brand(spark, revenues, expected):
    assert abc_of(spark, revenues) == expected


def test_abc_over_many_partitions_matches_a_single_ordered_pass(spark):
    rows = [(f"b{i:05d}", Decimal((i * 7919) % 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "brand_id string, total_sales decimal(22,2)").repartition(16)
    got = {r.brand_id: (r.abc, r.cumulative_share) for r in grading.abc_classify(df).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(r[1] for r in rows)
    running = Decimal(0)
    for brand, value in ordered:
        running += value
        cls = "A" if running <= Decimal("0.70") * total else "B" if running <= Decimal("0.90") * total else "C"
        assert got[brand][0] == cls
        assert got[brand][1] == pytest.approx(float(running / total), rel=1e-12)


XYZ_CASES = [
    ([10, 10, 10], 10, 0.0, "X"),
    ([5, 10, 15], 10, 0.5, "X"),
    ([0, 10, 20], 10, 1.0, "Y"),
    ([1, 1, 28], 10, 1.558846, "Z"),
    ([1, 2], 1, 0.707107, "Y"),
    ([0, 1], 0, None, "Z"),
    ([7], 7, 0.0, "Z"),
]


def test_xyz_cases(spark):
    rows = [(f"b{i}", u) for i, (units, *_rest) in enumerate(XYZ_CASES) for u in units]
    obs = spark.createDataFrame(rows, "brand_id string, units long")
    got = {r.brand_id: r for r in grading.variability(obs, ["brand_id"]).collect()}
    for i, (_units, avg, cv, cls) in enumerate(XYZ_CASES):
        r = got[f"b{i}"]
        assert r.avg_monthly_sales == avg
        assert r.xyz == cls
        if cv is None:
            assert r.cv is None
        else:
            assert r.cv == pytest.approx(cv, abs=1e-6)
    assert got["b6"].stddev_sales == 0.0
    exact = {r.brand_id: r for r in grading.variability(obs, ["brand_id"], exact_avg=True).collect()}
    assert exact["b4"].cv == pytest.approx(0.471405, abs=1e-6) and exact["b4"].xyz == "X"


def test_xyz_grain(spark):
    line = dict(sales_price="1.00", volume="750", excise_tax="0.1", vendor_no=1,
                vendor_name="V", loaded_at="2016-03-01 00:00:00", brand="7")
    rows = []
    for sku, store, q in [("1_A_7", 1, "10"), ("2_B_7", 2, "100")]:
        for d in ("2016-01-10", "2016-02-10"):
            rows.append(dict(line, inventory_id=sku, store=store, sales_quantity=q,
                             sales_dollars=q, sales_date=d))
    sales = clean_frame(spark, "sales_log", rows)
    bridge = sales.select("sku_id", "store_id", "brand_id").distinct()
    sku = grading.xyz_classify(sales, bridge).first()
    assert (sku.avg_monthly_sales, sku.xyz) == (55, "Y")
    assert sku.cv == pytest.approx(0.944755, abs=1e-6)
    brand = grading.xyz_classify(sales, bridge, grain="brand_month").first()
    assert (brand.cv, brand.xyz) == (0.0, "X")


def test_lead_time_cases(spark):
    base = dict(store=1, vendor_number=1, vendor_name="V", po_number=1, invoice_date="2016-01-01",
                pay_date="2016-01-01", purchase_price="1.00", quantity="1", dollars="1.00",
                classification="1", loaded_at="2016-01-01 00:00:00")

    def line(brand, order, received):
        return dict(base, inventory_id=f"1_A_{brand}", brand=brand, po_date=order,
                    receiving_date=received)

    rows = [line("1", "2016-01-01", "2016-01-04"), line("1", "2016-01-01", "2016-01-05"),
            line("1", "n/a", "2016-01-05"),
            line("2", "2016-01-01", "2016-06-29"), line("2", "2016-01-01", "2016-06-30"),
            line("3", "2016-01-10", "2016-01-07"), line("3", "2016-01-10", "2016-01-06"),
            line("4", "2015-01-01", "2016-02-05"), line("6", "2015-01-01", "2016-02-05")]
    purchases = clean_frame(spark, "purchase_lines", rows)
    grades = spark.createDataFrame([(b,) for b in "12345"], "brand_id string")
    got = {r.brand_id: (r.avg_lead_days, r.min_lead_days, r.max_lead_days, r.order_count)
           for r in lead_time.dim_lead_time(purchases, grades).collect()}
    assert got == {"1": (3, 3, 4, 2), "2": (180, 180, 181, 2), "3": (-3, -4, -3, 2),
                   "4": (7, None, None, None), "5": (7, None, None, None)}
    anomalous = [r.brand_id for r in lead_time.anomalous_lead_brands(purchases).collect()]
    assert sorted(anomalous) == ["4", "6"]
    profile = lead_time.lead_time_profile(purchases).first()
    assert (profile.usable_lines, profile.unusable_lines, profile.negative_lead_lines,
            profile.anomalous_brands) == (8, 1, 2, 2)
    assert (profile.normal_p10, profile.normal_p90) == (-4, 181)
    assert profile.normal_mean_lead == pytest.approx((3 + 4 + 180 + 181 - 3 - 4) / 6)
    assert F is not None


def test_store_abc_ranks_within_each_store(spark):
    sales = spark.createDataFrame(
        [(1, "1_A_10", Decimal("70")), (1, "1_A_20", Decimal("20")), (1, "1_A_30", Decimal("10")),
         (2, "2_B_10", Decimal("5")), (2, "2_B_20", Decimal("5")),
         (3, "3_C_10", Decimal("0"))],
        "store_id int, sku_id string, amount decimal(10,2)")
    bridge = spark.createDataFrame(
        [(sku, int(sku[0]), sku.rsplit("_", 1)[1]) for sku in
         ["1_A_10", "1_A_20", "1_A_30", "2_B_10", "2_B_20", "3_C_10"]],
        "sku_id string, store_id int, brand_id string")
    got = {(r.store_id, r.brand_id): r.abc
           for r in grading.store_abc_classify(sales, bridge).collect()}
    assert got == {(1, "10"): "A", (1, "20"): "B", (1, "30"): "C",
                   (2, "10"): "A", (2, "20"): "C", (3, "10"): "C"}
