"""Relational building blocks: priority unions, top-1 per key, running sums, slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Overwrite several columns at once where ``cond`` holds on the old row."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.where(~cond.eqNullSafe(F.lit(True)))


def missing_from(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``existing``; null keys never block."""
    present = existing.select(*keys).dropna()
    return df.join(present, list(keys), "left_anti")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                cols: Sequence[str]) -> DataFrame:
    """Fill ``cols`` of matched target rows from ``source``; unmatched rows are kept."""
    renamed = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols],
                            F.lit(True).alias("_matched"))
    joined = target.join(renamed, list(keys), "left")
    return joined.withColumns({
        c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols
    }).drop("_matched", *[f"_new_{c}" for c in cols])


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Deduplicating union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def priority_union(dfs: Sequence[DataFrame], keys: Sequence[str],
                   source_names: Sequence[str] | None = None) -> DataFrame:
    """Append sources in order, each adding only keys that earlier ones lack.

    Rows are tagged with their priority and a key keeps the rows of its best
    source.  One shuffle by key replaces the chain of anti joins.
    """
    tagged = None
    for i, df in enumerate(dfs):
        t = df.withColumn("_priority", F.lit(i))
        if source_names:
            t = t.withColumn("source", F.lit(source_names[i]))
        tagged = t if tagged is None else tagged.unionByName(t)
    w = Window.partitionBy(*keys)
    return (tagged.withColumn("_best", F.min("_priority").over(w))
            .where(F.col("_priority") == F.col("_best")).drop("_priority", "_best"))


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order`` (Spark plans a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str,
                   tiebreak: Sequence[Column]) -> DataFrame:
    """The row with the latest non-null ``date`` per key, ties broken by ``tiebreak``."""
    return one_per_key(df.where(F.col(date).isNotNull()), keys, [F.col(date).desc(), *tiebreak])


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    if end < start:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def expand_days(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end``; empty when ``end`` precedes ``start``."""
    return F.explode(F.when(end >= start, F.sequence(start, end)).otherwise(F.array()))


def slice_fact(fact: DataFrame, bridge: DataFrame, *, stores: Sequence[int] | None = None,
               date_col: str = "stock_date", start: dt.date | None = None,
               end: dt.date | None = None, brand_filter: DataFrame | None = None) -> DataFrame:
    """Filter a SKU-level fact by store, date and a product-side brand set together.

    Store and date become scan predicates; the product side flows through the SKU
    bridge as semi joins, which never repeat fact rows.
    """
    out = fact
    if stores is not None:
        out = out.where(F.col("store_id").isin(list(stores)))
    if start is not None:
        out = out.where(F.col(date_col) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(date_col) <= F.lit(end))
    if brand_filter is not None:
        skus = bridge.join(brand_filter.select("brand_id").distinct(), "brand_id", "left_semi")
        out = out.join(skus.select("sku_id").distinct(), "sku_id", "left_semi")
    return out


def densify(entities: DataFrame, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """Every entity row repeated for each day from ``start`` to ``end``.

    Each row generates its own days, so the grid is built where the entities
    already are, without a cross join or a broadcast.
    """
    return entities.withColumn(name, F.explode(F.sequence(F.lit(start), F.lit(end))))


def cumulative_as_of(seeds: DataFrame, moves: DataFrame, keys: Sequence[str], date: str,
                     qty: str, end: dt.date) -> DataFrame:
    """Carry-forward running totals: per key, the total of ``qty`` dated up to each day.

    ``seeds`` holds one starting row per key (key columns, ``date``, ``qty``);
    ``moves`` holds dated quantities.  The result has one row per key and change
    day, with ``valid_from``/``valid_to`` bounds and the running ``total``;
    expand with :func:`expand_days` where daily rows are needed.
    """
    net = moves.groupBy(*keys, date).agg(F.sum(qty).alias(qty))
    rows = net.unionByName(seeds.select(*keys, date, qty))
    ordered = Window.partitionBy(*keys).orderBy(date)
    to_date = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select(
        *keys, F.col(date).alias("valid_from"),
        F.coalesce(F.date_sub(F.lead(date).over(ordered), 1), F.lit(end)).alias("valid_to"),
        F.sum(qty).over(to_date).alias("total"))
    return out.where(F.col("valid_to") >= F.col("valid_from"))
