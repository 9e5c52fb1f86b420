"""Monthly sales totals per store and SKU, kept current as sales lines stream in.

No line is ever dropped as late: a line that arrives weeks after its sale is one more
addend of its month (:class:`~stockroom.streaming.sink.StreamedSums`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.cleaning import clean_table
from stockroom.sources.extracts import read_raw_stream
from stockroom.streaming.sink import StreamedSums

KEYS = ["store_id", "sku_id", "year", "month"]
TOTALS = "store_id int, sku_id string, year int, month int, sales_qty bigint, sales_amount decimal(20,2), lines bigint"


def monthly_sales_addends(sales: DataFrame) -> DataFrame:
    """What each sales line adds to the totals of its store, SKU and month."""
    return sales.where(F.col("sales_date").isNotNull()).select(
        "store_id", "sku_id", F.year("sales_date").alias("year"), F.month("sales_date").alias("month"),
        F.col("quantity").cast("bigint").alias("sales_qty"), F.col("amount").alias("sales_amount"),
        F.lit(1).cast("bigint").alias("lines"))


def run_monthly_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None, fmt: str = "parquet",
                      stored_schema=None) -> StreamingQuery:
    """Process every sales file that has landed in ``source`` and stop.

    Rerunning with the same ``checkpoint`` resumes after the last committed batch.
    """
    lines = clean_table(read_raw_stream(spark, source, "sales_log", fmt, files_per_batch,
                                        stored_schema=stored_schema),
                        "sales_log")
    query = (monthly_sales_addends(lines).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(StreamedSums(table, TOTALS, KEYS).add)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_monthly_sales(spark: SparkSession, table: str) -> DataFrame:
    return StreamedSums(table, TOTALS, KEYS).read(spark)
