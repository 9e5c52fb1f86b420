"""The cleaned extracts of one load, read lazily from a folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import timestamp_lit
from stockroom.operators.cleaning import clean_table, quarantine_table
from stockroom.sources.extracts import read_raw


class Extracts:
    """Raw and cleaned views of the extracts in ``folder``.

    Nothing is read until a table is used, and then only the columns that a job needs.
    With ``after`` and ``until``, sales and purchase lines loaded up to the first or
    after the second do not exist; a line without a load time counts as the oldest.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 after: dt.datetime | None = None, until: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.after, self.until = after, until

    def _arrived(self, lines: DataFrame) -> DataFrame:
        at = F.col("loaded_at").try_cast("timestamp")
        if self.after is not None:
            lines = lines.where(at > timestamp_lit(self.after))
        if self.until is not None:
            lines = lines.where(at.isNull() | (at <= timestamp_lit(self.until)))
        return lines

    def rejected(self, table: str) -> DataFrame:
        """The raw rows of ``table`` that do not parse."""
        rows = self.raw(table)
        return quarantine_table(self._arrived(rows) if "loaded_at" in rows.columns else rows, table)

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table, self.fmt)

    def cleaned(self, table: str) -> DataFrame:
        return clean_table(self.raw(table), table)

    @cached_property
    def opening(self) -> DataFrame:
        return self.cleaned("opening_stock")

    @cached_property
    def sales(self) -> DataFrame:
        return self._arrived(self.cleaned("sales_log"))

    @cached_property
    def purchases(self) -> DataFrame:
        return self._arrived(self.cleaned("purchase_lines"))

    @cached_property
    def invoices(self) -> DataFrame:
        return self.cleaned("purchase_invoices")

    @cached_property
    def closing(self) -> DataFrame:
        return self.cleaned("closing_stock")

    @cached_property
    def price_list(self) -> DataFrame:
        return self.cleaned("price_list")
