"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import store


def connect(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node of ``links`` (``a``, ``b``).

    Links turn into stars step by step: each node hands its larger neighbours, then
    its smaller ones, over to the smallest node it sees, until nothing changes.  The
    number of steps grows with the logarithm of the graph, and a step keeps at most
    as many links as there were.  ``folder`` takes one table for each step.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  f"{folder}/0")
    step, before = 0, None
    while True:
        # Of one row at most, whatever the size of the graph.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before, step = now, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = store(smaller.select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a <> b").distinct(),
                      f"{folder}/{step}")
