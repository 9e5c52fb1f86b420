import datetime as dt

from pyspark.sql import functions as F

from stockroom.functions import (band, date_form, grade_code, int_avg, mixed_date, parse_sku,
                                 safe_ratio, strip_quotes)


def test_mixed_dates(spark):
    rows = [('"2016-02-29"', dt.date(2016, 2, 29)), ("42370", dt.date(2016, 1, 1)),
            ("10547", dt.date(1928, 11, 15)), ("2016-02-30", None), ("n/a", None), ("", None),
            ("99999999", None), (None, None), ("2016-1-5", None), (" 42370", None)]
    df = spark.createDataFrame(rows, "raw string, expected date")
    got = df.select(mixed_date("raw").alias("d"), "expected").collect()
    assert [r.d for r in got] == [r.expected for r in got]


def test_date_forms(spark):
    rows = [("2016-02-29", "iso"), ("42370", "serial"), ("10547", "serial"),
            ("2016-02-30", "invalid"), ("n/a", "missing"), ("", "missing"), (None, "missing"),
            ("99999999", "invalid"), ("0", "invalid"), ("abc", "invalid"), ('"2016-03-01"', "iso")]
    df = spark.createDataFrame(rows, "raw string, expected string")
    got = df.select(date_form("raw").alias("f"), "expected").collect()
    assert [r.f for r in got] == [r.expected for r in got]


def test_strip_quotes_keeps_everything_else(spark):
    df = spark.createDataFrame([('"a "b" c "',), (" Cuvée ",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_quotes("s")).collect()]
    assert got == ["a b c ", " Cuvée ", None]


def test_parse_sku(spark):
    rows = [("1_PORT_DUNTON_10",), ("12_A B_7",), ("3_X",), ("x_CITY_5",), ("_C_",)]
    df = spark.createDataFrame(rows, "k string").select("k", parse_sku("k").alias("p"))
    got = {r.k: (r.p.store_id, r.p.city_part, r.p.brand_part) for r in df.collect()}
    assert got["1_PORT_DUNTON_10"] == (1, "PORT_DUNTON", "10")
    assert got["12_A B_7"] == (12, "A B", "7")
    assert got["3_X"] == (None, None, None)
    assert got["x_CITY_5"] == (None, "CITY", "5")
    assert got["_C_"] == (None, "C", "")


def test_int_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([(49, 31), (-7, 2), (7, 2), (5, 0)], "t long, n long")
    got = [r[0] for r in df.select(int_avg("t", "n")).collect()]
    assert got == [1, -3, 3, None]


def test_safe_ratio_and_band(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (0.5, 1.0), (3.0, 2.0)], "a double, b double")
    ratio = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert ratio == [None, None, 0.5, 1.5]
    labels = [r[0] for r in df.select(band(safe_ratio("a", "b"), [(0.5, "X"), (1.0, "Y")], "Z")).collect()]
    assert labels == ["Z", "Z", "X", "Z"]


def test_grade_code_null(spark):
    df = spark.createDataFrame([("A", "X"), ("B", None)], "a string, x string")
    assert [r[0] for r in df.select(grade_code("a", "x")).collect()] == ["AX", None]
