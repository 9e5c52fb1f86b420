"""Writing and reading the built tables.

Plain Parquet has no UPDATE or DELETE, so every change is a transformation
followed by a write; reruns replace what they wrote instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for null where every value is quoted.  Unicode reserves this code point, so no text holds it.
NULL_TEXT = "\uffff"
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "nullValue": NULL_TEXT, "emptyValue": ""}

COMPACT = {"compression": "zstd"}
# Daily rows hardly differ from those of the day before.  As plain values, in pages that span
# several days, the codec finds such repeats and stores them once.
DAILY = COMPACT | {"parquet.enable.dictionary": False, "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 1_000_000}


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = (), layout: dict = COMPACT) -> None:
    """Store a result as Parquet for later steps to scan."""
    writer = df.write.mode(mode).options(**layout)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Lay a table out by ``keys``: range-partitioned, then sorted inside each file.

    Files then cover narrow key ranges, so Parquet min/max statistics let date
    and store filters skip most row groups.
    """
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_table(laid_out, path, mode=mode, partition_by=partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], layout: dict = COMPACT) -> None:
    """Replace only the partitions present in ``df``; others keep their files.

    Spark's dynamic partition overwrite stages the new files and swaps whole
    partitions at commit, so a job that stops midway leaves the old partitions in
    place and a rerun replaces them once more instead of duplicating rows.
    """
    (df.write.mode("overwrite").options(**layout).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def export_by(df: DataFrame, path: str, folders: Sequence[str], order: Sequence[str], tasks: int | None = None) -> None:
    """Write delimited text with a header row, one folder per value of the ``folders`` columns.

    Rows are range-partitioned by ``folders`` and then ``order``, so each task writes
    few folders and one with most of the rows is split across tasks.  Few rows can make
    many folders; then ``tasks`` says how many shall write them.
    Values containing the delimiter, quotes or line breaks are quoted and their
    quotes escaped by doubling, and spaces at the ends of a text stay.  Null is an
    empty field and an empty text a pair of quotes.
    """
    keys = [*folders, *order]
    laid_out = df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    (laid_out.sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy(*folders)
     .option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .options(**EXACT_TEXT | {"nullValue": "", "emptyValue": '""'}).csv(path))


def export_by_store(df: DataFrame, path: str, store_col: str = "store_id",
                    order: Sequence[str] = ("sku_id",)) -> None:
    """Write delimited text, one folder per store."""
    export_by(df, path, [store_col], order)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back an export written by :func:`export_by_store`."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).options(**EXACT_TEXT).csv(path)
            .select(*[F.col(f.name) for f in schema.fields]))
