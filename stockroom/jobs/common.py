"""Shared intermediates of one run over a folder of extracts."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.plans import dimensions, grading, lead_time, monthly, position, snapshot, totals
from stockroom.plans.extracts import Extracts
from stockroom.session import run_dir
from stockroom.sources.tables import read_table, write_clustered, write_table


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select ``name type, ...`` in order, casting each column to its type."""
    cols = []
    for part in re.split(r",(?![^()]*\))", schema):
        name, type_name = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(type_name.strip()).alias(name))
    return df.select(*cols)


def store(df: DataFrame, name: str, partition_by: Sequence[str] = (),
          cluster: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    if cluster:
        write_clustered(df, path, cluster, partition_by)
    else:
        write_table(df, path, partition_by=partition_by)
    out = read_table(spark, path)
    return out.select(*df.columns)


def together(*steps: Callable[[], object]) -> list:
    """The results of steps that do not need each other, run at the same time."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


class LineTotals(Extracts):
    """Extracts whose movement lines are read once, into stored totals per SKU and day."""

    @cached_property
    def _stored(self) -> list[DataFrame]:
        lines = Extracts(self.spark, self.folder, self.fmt, self.after, self.until)
        return together(
            lambda: store(conform(totals.sales_totals(lines.sales), totals.SALES_TOTALS), "sales-totals"),
            lambda: store(conform(totals.purchase_totals(lines.purchases), totals.PURCHASE_TOTALS), "purchase-totals"))

    @property
    def sales(self) -> DataFrame:
        return self._stored[0]

    @property
    def purchases(self) -> DataFrame:
        return self._stored[1]


class Run:
    """Lazily built tables of one run, shared between the jobs that need them.

    A job that needs the movement lines several times sets ``totals``.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                 fmt: str = "parquet", totals: bool = False):
        self.spark = spark
        self.settings = settings
        self.x = (LineTotals if totals else Extracts)(spark, folder, fmt)

    @classmethod
    def of_lines(cls, spark: SparkSession, lines, settings: Settings = DEFAULTS) -> Run:
        """A run over given tables ``opening``, ``sales`` and ``purchases`` instead of a folder."""
        run = cls(spark, "", settings)
        run.x = lines
        return run

    @cached_property
    def skus(self) -> DataFrame:
        return snapshot.opening_skus(self.x.opening)

    @cached_property
    def segments(self) -> DataFrame:
        net = snapshot.net_movements(self.x.purchases, self.x.sales, self.settings.period_end)
        return snapshot.balance_segments(self.skus, net, self.settings)

    @cached_property
    def bridge(self) -> DataFrame:
        return dimensions.dim_sku(self.x.opening, self.x.sales, self.x.purchases)

    @cached_property
    def bridge_brand(self) -> DataFrame:
        return dimensions.sku_brand(self.bridge)

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.dim_product(self.x.opening, self.x.sales, self.x.purchases)

    @cached_property
    def vendors(self) -> DataFrame:
        return dimensions.dim_vendor(self.x.purchases, self.x.sales)

    @cached_property
    def vendor_names(self) -> DataFrame:
        return dimensions.vendor_names(self.vendors)

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.dim_store(self.x.opening)

    @cached_property
    def calendar(self) -> DataFrame:
        first, last = dimensions.date_range(self.x.sales, self.x.purchases, self.settings)
        return dimensions.dim_date(self.spark, first, last)

    @cached_property
    def abc(self) -> DataFrame:
        return grading.abc_classify(grading.brand_revenue(self.x.sales, self.bridge), self.settings)

    @cached_property
    def xyz(self) -> DataFrame:
        return grading.xyz_classify(self.x.sales, self.bridge, self.settings)

    @cached_property
    def grades(self) -> DataFrame:
        return grading.dim_brand_grade(self.abc, self.xyz)

    @cached_property
    def lead_time(self) -> DataFrame:
        return lead_time.dim_lead_time(self.x.purchases, grading.graded_brands(self.x.sales, self.bridge), self.settings)

    @cached_property
    def monthly_stock(self) -> DataFrame:
        return snapshot.monthly_stock(self.segments)

    def monthly_summary(self, exact_avg: bool = False) -> DataFrame:
        return monthly.monthly_summary(self.x.sales, self.monthly_stock, exact_avg)

    @cached_property
    def recent(self) -> DataFrame:
        return snapshot.recent_inventory(self.segments, self.settings)

    @classmethod
    def over(cls, spark: SparkSession, source: str | Run, settings: Settings = DEFAULTS) -> Run:
        """The tables behind a report: those of a stored warehouse, or a run over a folder of extracts."""
        return source if isinstance(source, Run) else cls(spark, source, settings, totals=True)

    def position(self, as_of: dt.date) -> DataFrame:
        return position.inventory_position(self.segments, self.x.sales, self.bridge_brand,
                                           self.lead_time, self.products, as_of, self.settings)
