"""Stored tables: partition refreshes, reruns, exports and restarts never duplicate rows."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.jobs import incremental, stock
from stockroom.sources.extracts import RAW_COLUMNS, read_raw
from stockroom.sources.tables import EXACT_TEXT, export_by, export_by_store, read_export
from stockroom.streaming.monthly_sales import current_monthly_sales, run_monthly_sales
from tests.conftest import raw_frame


def test_refresh_months_twice_leaves_one_row_per_sku_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    first = stock.refresh_snapshot_months(spark, folder, [3, 12], path=path)
    n = first.count()
    stock.refresh_snapshot_months(spark, folder, [12], path=path)
    again = stock.refresh_snapshot_months(spark, folder, [3, 12], path=path)
    assert again.count() == n
    assert again.groupBy("stock_date", "sku_id").count().where("count > 1").count() == 0
    stored = spark.read.parquet(path)
    assert sorted(r[0] for r in stored.select("year_month").distinct().collect()) == ["2016-03",
                                                                                     "2016-12"]


def test_withdrawn_lines_leave_a_rerun_window(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/sales_log.parquet")
    base = tempfile.mkdtemp(prefix="sales-")
    path, window = f"{base}/t", (dt.datetime(2016, 6, 1), dt.datetime(2016, 7, 1))
    assert incremental.append_sales_batch(spark, f"{data_dir}/odd", *window, path=path).count() > 0
    raw.where(~F.col("loaded_at").between(*window)).write.parquet(f"{base}/sales_log.parquet")
    assert incremental.append_sales_batch(spark, base, *window, path=path).count() == 0
    assert incremental.append_sales_batch(spark, base, *window, path=f"{base}/new").count() == 0


def test_successive_merges_keep_one_row_per_sku_tuple(spark, data_dir):
    folder, path = f"{data_dir}/odd", tempfile.mkdtemp(prefix="skus-") + "/t"
    first = incremental.merge_new_skus(spark, folder, dt.datetime(2016, 3, 1), path).collect()
    assert incremental.merge_new_skus(spark, folder, dt.datetime(2016, 6, 1), path).count() == 0
    assert sorted(incremental.merge_new_skus(spark, folder, dt.datetime(2016, 3, 1), path).collect()) == sorted(first)
    stored = spark.read.parquet(path).select("sku_id", "store_id", "brand_id")
    assert stored.count() == stored.distinct().count()


def test_export_round_trip_with_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks and non-ASCII text.
    schema = T.StructType([T.StructField("store_id", T.IntegerType()),
                           T.StructField("sku_id", T.StringType()),
                           T.StructField("description", T.StringType()),
                           T.StructField("amount", T.DecimalType(20, 2))])
    rows = [(1, "1_A_1", 'Gin, "dry"', None), (1, "1_A_2", "Cuvée\nRosé", None),
            (2, "2_B_1", None, None), (2, "2_B_2", "", None), (2, "2_B_3", " lead", None), (2, "2_B_4", "trail ", None),
            (2, "2_B_5", "\\N", None), (2, "2_B_6", '""', None), (2, "2_B_7", "null", None)]
    df = spark.createDataFrame(rows, schema).withColumn("amount", F.lit("12.50").cast("decimal(20,2)"))
    path = tempfile.mkdtemp(prefix="export-") + "/t"
    export_by_store(df, path)
    back = read_export(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert {r[0] for r in spark.read.text(f"{path}/store_id=2").collect()} >= {'sku_id,description,amount'}


def test_stored_snapshot_slice_prunes_months_and_pushes_filters(spark, data_dir):
    from stockroom.jobs.common import Run
    from stockroom.plans import snapshot
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    full = stock.daily_snapshot(spark, f"{data_dir}/sf0.001")
    stock.write_snapshot(Run(spark, f"{data_dir}/sf0.001").segments, path)
    start, end = dt.date(2016, 11, 24), dt.date(2016, 12, 31)
    sliced = snapshot.read_slice(spark.read.parquet(path), start, end, stores=[1])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [year_month" in plan and "2016-11" in plan
    assert "PushedFilters: [IsNotNull(stock_date), IsNotNull(store_id)" in plan
    expected = full.where(F.col("stock_date").between(F.lit(start), F.lit(end))
                          & (F.col("store_id") == 1))
    assert sliced.exceptAll(expected).count() == 0 and expected.exceptAll(sliced).count() == 0


def test_a_task_writes_a_bounded_number_of_days(spark, monkeypatch):
    rows = [(f"{i}_X_1", i, dt.date(2016, 1, 1), dt.date(2016, 12, 31)) for i in range(40)]
    segments = spark.createDataFrame(rows, "sku_id string, store_id int, seg_start date, seg_end date")
    monkeypatch.setattr(stock, "TASK_ROWS", 500)
    dealt = stock.deal_out(segments, "store_id", "sku_id")
    assert dealt.rdd.getNumPartitions() == 30  # 40 years of 366 days
    assert dealt.count() == 40 and stock.deal_out(segments.where("false"), "sku_id").count() == 0


def test_days_that_repeat_take_little_space(spark):
    skus = spark.range(30_000).selectExpr(
        "concat('1_TOWN_', id) as sku_id", "1 as store_id", "cast(2.50 as decimal(10,2)) as price", "concat('brand ', id) as description",
        "date'2016-01-01' as seg_start", "date'2016-12-31' as seg_end", "id * 7919 % 500 as balance")
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    stock.write_snapshot(skus, path, [1])
    size = sum(f.stat().st_size for f in Path(path).rglob("*.parquet"))
    assert spark.read.parquet(path).count() == 31 * 30_000 and size < 31 * 30_000


def test_many_small_folders_are_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/t"
    export_by(spark.range(40).selectExpr("id % 20 as vendor", "id"), path, ["vendor"], ["id"], tasks=4)
    files = [f.name for f in Path(path).rglob("*.csv")]
    assert len({name.split("-")[1] for name in files}) == 4 and len(files) < 26


def test_csv_files_are_split_unless_a_value_has_a_line_break(spark):
    # Made-up price lists with quotes, commas and line breaks.
    names, base = RAW_COLUMNS["price_list"], tempfile.mkdtemp(prefix="csv-")
    def write(n, text):
        rows = spark.range(n, numPartitions=1).select(*(F.lit(text).alias(c) if c == "description" else F.col("id").cast("string").alias(c) for c in names))
        (rows.write.mode("append").option("header", True).option("quoteAll", True).option("escape", '"').options(**EXACT_TEXT)
         .csv(f"{base}/price_list.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        write(5000, 'Gin, "dry"')
        found = read_raw(spark, base, "price_list", "csv")
        assert found.rdd.getNumPartitions() > 4
        assert (found.count(), found.where(F.col("description") == 'Gin, "dry"').select("brand").distinct().count()) == (5000, 5000)
        write(7, "two\nlines")
        found = read_raw(spark, base, "price_list", "csv")
        assert found.rdd.getNumPartitions() > 4
        assert {r[0]: r[1] for r in found.groupBy("description").count().collect()} == {'Gin, "dry"': 5000, "two\nlines": 7}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_small_files_make_one_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    sales = raw_frame(spark, "sales_log", [
        {"inventory_id": f"1_X_{i % 3}", "store": 1, "brand": i % 3, "sales_quantity": 2, "sales_dollars": "4.00", "sales_price": "2.00",
         "sales_date": "2016-05-01", "loaded_at": "2016-05-02 00:00:00"} for i in range(60)])
    sales.repartition(6).write.parquet(f"{base}/landing")
    run_monthly_sales(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt")
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{base}/table").inputFiles()
    assert {f.split("/batch=")[1].split("/")[0] for f in files} == {"0"}
    assert sorted(r.lines for r in current_monthly_sales(spark, f"{base}/table").collect()) == [20, 20, 20]
