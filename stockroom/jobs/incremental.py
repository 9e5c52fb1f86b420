"""Incremental load jobs that can be rerun without duplicating rows."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs.common import Run, conform
from stockroom.jobs.loading import SALES
from stockroom.plans import incremental
from stockroom.session import run_dir
from stockroom.sources.tables import write_table

BATCH = ("sku_id string, store_id int, brand_id string, quantity int, amount decimal(10,2), "
         "price decimal(10,2), sales_date date, vendor_id int, loaded_at timestamp")
BRIDGE = "sku_id string, store_id int, brand_id string, source string"


def append_sales_window(spark: SparkSession, folder: str, start: dt.datetime, end: dt.datetime,
                        path: str) -> DataFrame:
    """Load sales lines with ``loaded_at`` in ``(start, end]`` into the table at ``path``.

    Each window has its own partition folder and a run overwrites it whole, so a
    rerun replaces its rows, even with none if the source has withdrawn them, and
    other windows are untouched.
    """
    own = f"{path}/load_window={incremental.window_key(start, end)}"
    rows = incremental.loaded_between(Run(spark, folder).x.sales, start, end)
    write_table(conform(rows, SALES), own)
    return conform(spark.read.schema(SALES).parquet(own), BATCH)


def append_sales_batch(spark: SparkSession, folder: str,
                       start: dt.datetime = dt.datetime(2016, 6, 1),
                       end: dt.datetime = dt.datetime(2016, 7, 1),
                       path: str | None = None) -> DataFrame:
    """Append one load window of sales lines to the typed sales table; reruns replace it."""
    return append_sales_window(spark, folder, start, end, path or run_dir(spark, "sales"))


def stored_bridge(spark: SparkSession, path: str) -> DataFrame | None:
    """The SKU bridge at ``path`` with the ``batch`` that added each row; None if there is none yet."""
    try:
        return spark.read.schema(f"{BRIDGE}, batch string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_new_skus(spark: SparkSession, folder: str,
                   cutoff: dt.datetime = dt.datetime(2016, 10, 1),
                   path: str | None = None) -> DataFrame:
    """Add to the stored SKU bridge the keys first seen in lines loaded after ``cutoff``.

    Without a bridge at ``path``, that of the opening stock and the lines up to the
    cutoff is stored first.  Only SKUs that no other batch has stored are added, in a
    batch folder of their own that a rerun overwrites; the added rows are returned.
    """
    x = Run(spark, folder).x
    path = path or run_dir(spark, "dim_sku")
    if stored_bridge(spark, path) is None:
        write_table(conform(incremental.bridge_at(x.opening, x.sales, x.purchases, cutoff), BRIDGE), f"{path}/batch=base")
    batch = f"after_{cutoff:%Y%m%dT%H%M%S}"
    others = stored_bridge(spark, path).where(F.col("batch") != batch)
    write_table(conform(incremental.new_skus(others, x.sales, x.purchases, cutoff), BRIDGE), f"{path}/batch={batch}")
    return spark.read.schema(BRIDGE).parquet(f"{path}/batch={batch}")
