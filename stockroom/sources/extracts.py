"""The raw extracts, read with a fixed all-text schema.

Extracts arrive as spreadsheet exports: every value is text and may carry
literal double quotes.  Whatever the storage format, the readers below return
every column as a string, so one set of cleaning rules types them all.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.tables import EXACT_TEXT

# Column names of each raw extract, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "opening_stock": ("inventory_id", "store", "city", "brand", "description", "size",
                      "on_hand", "price", "start_date"),
    "closing_stock": ("inventory_id", "store", "city", "brand", "description", "size",
                      "on_hand", "price", "end_date"),
    "sales_log": ("inventory_id", "store", "brand", "description", "size", "sales_quantity",
                  "sales_dollars", "sales_price", "sales_date", "volume", "classification",
                  "excise_tax", "vendor_no", "vendor_name", "loaded_at"),
    "purchase_lines": ("inventory_id", "store", "brand", "description", "size", "vendor_number",
                       "vendor_name", "po_number", "po_date", "receiving_date", "invoice_date",
                       "pay_date", "purchase_price", "quantity", "dollars", "classification",
                       "loaded_at"),
    "purchase_invoices": ("po_number", "vendor_number", "vendor_name", "po_date", "invoice_date",
                          "pay_date", "quantity", "dollars", "freight", "approval"),
    "price_list": ("brand", "description", "price", "size", "volume", "classification",
                   "purchase_price", "vendor_number", "vendor_name"),
    "order_lines": ("order_line_id", "po_number", "inventory_id", "store", "brand", "vendor_number",
                    "po_date", "expected_date", "ordered_quantity"),
}


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of a raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip double quotes from column names so every column is addressable."""
    return df.toDF(*[c.replace('"', "") for c in df.columns])


def _as_text(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def extract_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{'csv' if fmt == 'csv' else fmt}"


def split_by_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files at ``path`` whose values have no line breaks, and those where some have.

    A value with a line break leaves a line with an odd number of quotes.
    """
    lines = spark.read.text(path)
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    broken = {r[0] for r in lines.where(odd).select(F.input_file_name()).distinct().collect()}
    files = lines.inputFiles()
    return [unquote(f) for f in files if f not in broken], [unquote(f) for f in files if f in broken]


def read_raw(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
             line_breaks: bool = True) -> DataFrame:
    """Read one raw extract from ``folder`` as all-text columns.

    CSV columns are found by their header names, without quotes and in any order, and
    stay text.  A missing column is an error.  Large files are read in pieces by several
    tasks.  With ``line_breaks`` values may contain some; each file where one does is read
    by one task.  Columnar files are read as stored and every column is cast to text.
    """
    path = extract_path(folder, table, fmt)
    if fmt == "csv":
        plain, broken = split_by_line_breaks(spark, path) if line_breaks else ([path], [])
        frames = [_as_text(normalize_headers(spark.read.option("header", True).option("escape", '"').option("multiLine", breaks)
                                             .options(**EXACT_TEXT).csv(files)), table)
                  for files, breaks in ((plain, False), (broken, True)) if files]
        return reduce(DataFrame.unionByName, frames)
    return _as_text(spark.read.format(fmt).load(path), table)


def read_raw_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                    files_per_batch: int | None = None, batch_bytes: int = 1 << 30,
                    stored_schema: T.StructType | None = None) -> DataFrame:
    """Read a landing folder of raw extract files as a stream of all-text rows.

    A batch takes ``files_per_batch`` files or, by default, as many as have ``batch_bytes``,
    so the number of batches follows from the amount of data, however many files it lies in.
    Columnar files are read with ``stored_schema`` (by default the schema of the
    files already landed) and cast to text.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.option(*limit)
    if fmt == "csv":
        return (reader.schema(raw_schema(table)).option("header", True)
                .option("escape", '"').csv(path))
    stored = stored_schema or spark.read.format(fmt).load(path).schema
    return _as_text(reader.schema(stored).format(fmt).load(path), table)


def read_opening(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The opening-stock extract as text."""
    return read_raw(spark, folder, "opening_stock", fmt)


def read_purchases(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The purchase-line extract as text."""
    return read_raw(spark, folder, "purchase_lines", fmt)


def read_sales(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The sales-line extract as text."""
    return read_raw(spark, folder, "sales_log", fmt)
