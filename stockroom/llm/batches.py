"""Helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text bytes that one numpy step works on; its scratch arrays are about 20 times as large.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of ``folder``, stored as Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def store(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which ends its lineage there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_size(batches: Iterator[pa.RecordBatch], column: str,
            max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in slices of about ``max_bytes`` (or list values) of ``column``.

    A slice holds at least one row, so a longer text comes alone and whole.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        start = size = 0
        for i, n in enumerate(lengths.to_pylist()):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text",
                carry: Sequence[str] = ("doc_id",), max_bytes: int = SLICE_BYTES) -> DataFrame:
    """The columns ``carry`` of ``df`` and those of ``schema``, which ``fn`` makes from each slice of rows.

    ``fn`` returns as many rows as it gets.  A column of ``df`` that has the name of
    a new one gives way to it.
    """
    arrow, new = arrow_schema(schema), StructType.fromDDL(schema)
    kept = [f for f in df.schema if f.name in carry and f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches, text, max_bytes):
            made = fn(part)
            columns = {f.name: part.column(f.name) for f in kept} | {
                f.name: made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type)
                for f in arrow}
            yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, StructType([*kept, *new]))


def map_groups(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text") -> DataFrame:
    """Only the columns of ``schema``, of which ``fn`` makes any number of rows from each slice."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches, text):
            made = fn(part)
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema that Spark expects for a DDL ``schema``."""
    return to_arrow_schema(StructType.fromDDL(schema))
