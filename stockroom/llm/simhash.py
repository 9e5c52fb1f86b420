"""Near-duplicate documents by SimHash and BK-trees.

A fingerprint bit is 1 if more than half of the hashed word shingles of a text have
it.  Fingerprints that differ in few bits are linked, and linked documents form
groups.  Distinct fingerprints are dealt out into shards so that any two within the
radius meet: cut into radius + n blocks, they agree in at least n of them, and each
choice of n blocks is a shard key.  A shard's fingerprints form a BK-tree, where
children hang on edges numbered by their Hamming distance to the parent.  By the
triangle inequality, a search at distance d from a node has to follow only the edges
from d - radius to d + radius.  A shard reports who belongs together, not all pairs.

Shards are sent to tasks by key.  One with very many fingerprints goes to several
tasks, each of which holds the tree and searches it for its part of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import map_batches, store
from stockroom.llm.components import connect

BITS = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Words in a shingle, bits that linked fingerprints may differ in, searches of a task in one shard."""

    shingle: int = 4
    radius: int = 4
    searches: int = 20_000


DEFAULTS = SimHashSettings()


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text, A-Z in lower case and words split at ASCII white space; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 250):  # sums of 250 bits fit into a byte
        bits = np.unpackbits(hashes[part:part + 250].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, settings: SimHashSettings = DEFAULTS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every whole text; a null one has no words."""
    def run(batch: pa.RecordBatch) -> dict:
        own = [fingerprint(t, settings.shingle) for t in batch.column("text").to_pylist()]
        return {"fingerprint": np.array(own, np.uint64).view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), run, "fingerprint bigint")


def shard_masks(distinct: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    More blocks in a key make smaller shards but more of them; the choice is the one
    that compares the fewest fingerprints.
    """
    def work(n: int) -> float:
        return comb(radius + n, n) * (20 + distinct / 2 ** (BITS * n / (radius + n)))

    n = min(range(1, 5), key=work)
    cuts = [BITS * i // (radius + n) for i in range(radius + n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, n)]


class BKTrees:
    """A BK-tree for each shard, all in the same arrays and built level by level.

    A node is a row of ``values``.  ``edges`` has parent * 65 + distance of all
    children in order, ``children`` their nodes.
    """

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        first = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = first[1][first[2]]
        waiting = np.setdiff1d(np.arange(len(values)), first[1])
        at = self.roots[waiting]
        edges, children = [], []
        while len(waiting):
            key = at * (BITS + 1) + self.distance(waiting, at)
            edge, index, inverse = np.unique(key, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(waiting[index])
            at = waiting[index][inverse]
            rest = at != waiting
            waiting, at = waiting[rest], at[rest]
        edges, children = np.concatenate([*edges, []]).astype(np.int64), np.concatenate([*children, []]).astype(np.int64)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[a] ^ self.values[b]).astype(np.int64)

    def near(self, searches: np.ndarray, radius: int, most: int = 2_000_000):
        """Pairs (search, node) of the same shard within ``radius``, in blocks."""
        todo = [(searches, self.roots[searches])]
        while todo:
            rows, nodes = todo.pop()
            if len(rows) > most:  # bounds what is looked at together
                half = len(rows) // 2
                todo += [(rows[half:], nodes[half:]), (rows[:half], nodes[:half])]
                continue
            d = self.distance(rows, nodes)
            found = d <= radius
            yield rows[found], nodes[found]
            low = np.searchsorted(self.edges, nodes * (BITS + 1) + np.maximum(d - radius, 0))
            high = np.searchsorted(self.edges, nodes * (BITS + 1) + np.minimum(d + radius, BITS), side="right")
            n = high - low
            if total := int(n.sum()):
                next_edges = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(total)
                todo.append((np.repeat(rows, n), self.children[next_edges]))


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows connected by the pairs (a, b) and by ``labels`` so far the same smallest label."""
    while True:
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def link(distinct: DataFrame, count: int, settings: SimHashSettings = DEFAULTS) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of ``count`` distinct fingerprints within the radius."""
    masks = shard_masks(count, settings.radius)
    signed = [m - (1 << BITS if m >> (BITS - 1) else 0) for m in masks]
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("key")).select("fingerprint", "key.mask", "key.bits")
    large = (keyed.groupBy("mask", "bits").count().where(F.col("count") > settings.searches)
             .select("mask", "bits", F.ceil(F.col("count") / settings.searches).cast("int").alias("tasks")))
    spread = (keyed.join(large, ["mask", "bits"], "left").withColumn("tasks", F.coalesce("tasks", F.lit(1)))
              .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))))
    sent = spread.select("fingerprint", F.xxhash64("mask", "bits", "task").alias("shard"),
                         (F.pmod(F.xxhash64("fingerprint"), F.col("tasks")) == F.col("task")).alias("asks"))
    parts = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * len(masks) // 500_000)

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        values = table["fingerprint"].to_numpy()
        trees, labels = BKTrees(table["shard"].to_numpy(), values.view(np.uint64)), np.arange(len(values))
        for a, b in trees.near(np.flatnonzero(table["asks"].to_numpy()), settings.radius):
            unite(labels, a, b)
        rows = np.flatnonzero(labels != np.arange(len(values)))
        yield pa.RecordBatch.from_pydict({"a": values[rows], "b": values[labels[rows]]})

    return sent.repartition(parts, "shard").mapInArrow(run, "a bigint, b bigint")


def group(marks: DataFrame, folder: str, settings: SimHashSettings = DEFAULTS) -> DataFrame:
    """``marks`` (``doc_id``, ``fingerprint``) with ``component_id``, the smallest ``doc_id`` reachable by links.

    Equal fingerprints are linked as well, those of texts without words included.
    Rows with a null ``doc_id`` take part but name no group, so theirs is null if no
    other row is in it.  ``folder`` is a new one for the tables of this run.
    """
    marks = store(marks, f"{folder}/fingerprints")
    distinct = store(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    found = connect(link(distinct, distinct.count(), settings), f"{folder}/links")
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
