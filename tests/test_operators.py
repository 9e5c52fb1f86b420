"""Relational operators and cleaning helpers on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.functions import cast_or_null, cast_strict
from stockroom.operators.cleaning import quarantine_table, repair_keys
from stockroom.sources.extracts import normalize_headers
from stockroom.operators.relational import (cumulative_as_of, delete_where, densify, missing_from,
                                            priority_union, update_from, update_where)
from stockroom.plans.dimensions import dim_date
from tests.conftest import raw_frame


def test_casts(spark):
    df = spark.createDataFrame([('"12"',), ("1.5",), (None,)], "s string")
    assert [r[0] for r in df.select(cast_or_null("s", "int")).collect()] == [12, None, None]
    assert [str(r[0]) for r in df.select(cast_or_null("s", "decimal(10,2)")).collect()] == [
        "12.00", "1.50", "None"]
    with pytest.raises(Exception):
        df.select(cast_strict("s", "int")).collect()


def test_headers_and_key_repair(spark):
    df = spark.createDataFrame([('"1_A_2"', 'x"y')], '`"Store"` string, `"Brand"` string')
    clean = normalize_headers(df)
    assert clean.columns == ["Store", "Brand"]
    assert repair_keys(clean, ["Store"]).first() == ("1_A_2", 'x"y')


def test_quarantine_names_failed_fields(spark):
    raw = raw_frame(spark, "opening_stock", [
        dict(inventory_id="1_A_1", store=1, city="A", brand="1", on_hand="x1", price="2.50",
             start_date="2016-01-01"),
        dict(inventory_id="1_A_2", store=1, city="A", brand="2", on_hand="3", price="2.50",
             start_date="2016-02-30"),
        dict(inventory_id="1_A_3", store=1, city="A", brand="3", on_hand="3", price="2.50",
             start_date="2016-01-01")])
    bad = {r.inventory_id: r.failed_fields for r in quarantine_table(raw, "opening_stock").collect()}
    assert bad == {"1_A_1": ["on_hand"], "1_A_2": ["start_date"]}


def test_priority_union_and_missing_from(spark):
    a = spark.createDataFrame([("k1", 1)], "k string, v int")
    b = spark.createDataFrame([("k1", 2), ("k2", 2), (None, 2)], "k string, v int")
    out = {(r.k, r.v, r.source) for r in priority_union([a, b], ["k"], ["a", "b"]).collect()}
    assert out == {("k1", 1, "a"), ("k2", 2, "b"), (None, 2, "b")}
    blocker = spark.createDataFrame([(None, 0)], "k string, v int")
    assert missing_from(b, blocker, ["k"]).count() == 3


def test_update_helpers(spark):
    t = spark.createDataFrame([("a", 1, None), ("b", 2, None)], "k string, v int, w string")
    s = spark.createDataFrame([("a", 10, "x")], "k string, v int, w string")
    got = {r.k: (r.v, r.w) for r in update_from(t, s, ["k"], ["v", "w"]).collect()}
    assert got == {"a": (10, "x"), "b": (2, None)}
    upd = update_where(t, F.col("v") > 1, {"v": F.lit(0), "w": F.lit("z")})
    assert {r.k: (r.v, r.w) for r in upd.collect()} == {"a": (1, None), "b": (0, "z")}
    assert delete_where(t, F.col("w") == "q").count() == 2


def test_densify_and_carry_forward(spark):
    ents = spark.createDataFrame([("s",)], "k string")
    assert densify(ents, dt.date(2016, 2, 27), dt.date(2016, 3, 1)).count() == 4
    seeds = spark.createDataFrame([("s", dt.date(2016, 1, 1), 10)], "k string, d date, q long")
    moves = spark.createDataFrame([("s", dt.date(2016, 1, 1), -2), ("s", dt.date(2016, 1, 3), 5),
                                   ("s", dt.date(2016, 1, 3), 1)], "k string, d date, q long")
    rows = cumulative_as_of(seeds, moves, ["k"], "d", "q", dt.date(2016, 1, 31)).orderBy(
        "valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.total) for r in rows] == [(1, 2, 8), (3, 31, 14)]


def test_dim_date(spark):
    cal = dim_date(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    assert cal.count() == 366
    assert cal.where("is_month_end").count() == 12
    assert cal.where("date = '2016-02-29'").first().quarter == 1
