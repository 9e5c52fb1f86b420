"""The replayed reorder rule against a plain loop over days."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stockroom.jobs import replenishment
from stockroom.jobs.common import Run
from stockroom.plans import replay

START, END = dt.date(2016, 1, 1), dt.date(2016, 12, 31)
DAYS = [START + dt.timedelta(days=i) for i in range(366)]


def exact_point(window, lead):
    """The reorder point of seven daily totals, in whole numbers only."""
    units, squares = sum(window), sum(u * u for u in window)
    wanted = Fraction(165, 100) ** 2 * Fraction(7 * squares - units * units, 42) * lead
    safety = math.isqrt(math.floor(wanted))
    safety += safety * safety < wanted
    return math.ceil(Fraction(units * lead, 7)) + safety


def replay_by_day(opening, begins, lead, sold, received):
    """The replay of one SKU, one day at a time; ``sold`` and ``received`` hold units by date."""
    counted = {d: u for d, u in sold.items() if d >= begins}
    balance = opening + sum(u for d, u in received.items() if begins <= d < START) - sum(u for d, u in counted.items() if d < START)
    book, arrivals, on_order = balance, defaultdict(int), 0
    out = dict(stockout_days=0, replay_stockout_days=0, avoided_days=0, ordered_units=0)
    for day in DAYS:
        balance += arrivals[day] - counted.get(day, 0)
        on_order -= arrivals[day]
        book += (received.get(day, 0) if day >= begins else 0) - counted.get(day, 0)
        if day >= begins:
            point = exact_point([sold.get(day - dt.timedelta(days=k), 0) for k in range(7)], lead)
            missing = max(0, point - balance - on_order)
            arrivals[day + dt.timedelta(days=max(1, lead))] += missing
            on_order += missing
            out["ordered_units"] += missing
        out["stockout_days"] += book <= 0
        out["replay_stockout_days"] += balance <= 0
        out["avoided_days"] += book <= 0 < balance
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_replay_equals_a_loop_over_days(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    run = Run(spark, folder)
    lead = {r.brand_id: r.avg_lead_days for r in run.lead_time.collect()}
    brand = {r.sku_id: r.brand_id for r in run.bridge_brand.collect()}
    moves = {}
    for name, lines, day in (("sold", run.x.sales, "sales_date"), ("received", run.x.purchases, "receiving_date")):
        moves[name] = defaultdict(dict)
        for r in lines.dropna(subset=["sku_id", day]).groupBy("sku_id", F.col(day).alias("d")).agg(F.sum("quantity").alias("u")).collect():
            moves[name][r.sku_id][r.d] = r.u
    got = {r.sku_id: r for r in replenishment.reorder_backtest(spark, folder).collect()}
    skus = run.skus.collect()
    assert set(got) == {s.sku_id for s in skus}
    for s in skus:
        days = lead.get(brand.get(s.sku_id))
        expected = replay_by_day(s.opening_qty, s.start_date, max(0, 7 if days is None else days),
                                 moves["sold"][s.sku_id], moves["received"][s.sku_id])
        row = got[s.sku_id].asDict()
        assert {k: row[k] for k in expected} == expected, s.sku_id


def test_reorder_points_are_exact(spark):
    """Among random weeks there are some whose safety stock is a whole number before rounding."""
    rng = random.Random(1)
    weeks = [([rng.randrange(-2, 9) * rng.choice([1, 20]) for _ in range(7)], rng.randrange(0, 181)) for _ in range(3000)]
    weeks += [([20 * k, 0, 0, 0, 0, 0, 0], 7 * k) for k in range(1, 60)]
    rows = [(i, sum(w), sum(u * u for u in w), lead) for i, (w, lead) in enumerate(weeks)]
    df = spark.createDataFrame(rows, "i int, units bigint, sum_sq bigint, lead int")
    points = df.select("i", replay.exact_reorder_point(F.col("units"), F.col("sum_sq"), F.col("lead")).alias("p")).collect()
    assert {r.i: r.p for r in points} == {i: exact_point(w, lead) for i, (w, lead) in enumerate(weeks)}
