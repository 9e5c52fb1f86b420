"""Repair of keys in tables that are already stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.cleaning import repair_keys
from stockroom.sources.tables import overwrite_partitions, read_table, write_table


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has a table with rows."""
    try:
        return not read_table(spark, path).isEmpty()
    except AnalysisException:
        return False


def repair_stored_keys(spark: SparkSession, path: str, work: str, partition_by: Sequence[str],
                       key: str = "inventory_id") -> DataFrame:
    """Remove double quotes from ``key`` in the stored table at ``path``, in place.

    The repaired rows are first written to ``work``, a new folder for each repair, and
    replace the table only when complete.  After a stop midway, a call with the same
    ``work`` goes on from there, so no row is lost or doubled.  Returns, for each value
    of ``partition_by``, the rows, those repaired, and the distinct keys before and after.
    """
    staged, complete = f"{work}/rows", f"{work}/complete"
    if not is_stored(spark, complete):
        rows = read_table(spark, path)
        write_table(repair_keys(rows.withColumn("_key_before", F.col(key)), [key]), staged)
        write_table(spark.range(1), complete)
    repaired = read_table(spark, staged)
    # In ranges, a task sorts few rows and writes to few partitions.
    overwrite_partitions(repaired.drop("_key_before").repartitionByRange(*partition_by, key), path, partition_by)
    before = repaired.groupBy(*partition_by).agg(
        F.count_if(F.col("_key_before").contains('"')).alias("repaired_lines"),
        F.countDistinct("_key_before").alias("keys_before"))
    after = read_table(spark, path).groupBy(*partition_by).agg(
        F.count("*").alias("lines"), F.countDistinct(key).alias("keys_after"))
    return after.join(before, list(partition_by), "left")
