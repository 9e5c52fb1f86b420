"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

The vectors are dealt out to shards of a few thousand.  Each shard is a bulk-loaded
R-tree: rows are tiled by one coordinate after the other and packed into boxes, and
boxes into larger boxes.  The corners of a box bound the inner product with an anchor,
coordinate by coordinate, so a queue opens the most promising box first and leaves out
those outside the wanted scores or below the best ones found.  Every anchor visits every
shard, and the best of what the shards return is the exact answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.batches import arrow_schema, store

SHARD_ROWS = 4096
LEAF_ROWS = 256
FANOUT = 4
ANY = 1 << 62  # beyond every score
HITS = "anchor_id bigint, window_id bigint, item_id bigint, score bigint"


def tiled(rows: np.ndarray, points: np.ndarray, dim: int = 0) -> np.ndarray:
    """``rows`` in sort-tile-recursive order: slabs of one coordinate, each tiled by the next ones."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or dim == points.shape[1]:
        return rows
    slabs = int(np.ceil(leaves ** (1 / (points.shape[1] - dim))))
    rows, size = rows[np.argsort(points[rows, dim], kind="stable")], -(-leaves // slabs) * LEAF_ROWS
    return np.concatenate([tiled(rows[i:i + size], points, dim + 1) for i in range(0, len(rows), size)])


class BoxTree:
    """Vectors in leaves of ``LEAF_ROWS``, and the boxes around them in levels from the leaves up."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.concatenate([tiled(np.flatnonzero(labels == label), vectors) for label in np.unique(labels)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low = high = np.column_stack([self.vectors, self.labels])
        self.levels, size = [], LEAF_ROWS
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            size = FANOUT

    def search(self, vector: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], k: int,
               own_id: int) -> list[list[tuple[float, int]]]:
        """For each (lowest, highest) score of ``windows`` the best ``k`` rows as (-score, id), ties by id.

        Only rows whose label equals ``label`` count, or with ``same`` false only the
        others, and never the row ``own_id``.
        """
        vector = vector[:self.vectors.shape[1]]
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        found, floors, highest = [[] for _ in windows], [low for low, _ in windows], max(high for _, high in windows)
        queue = [(-float(ANY), len(self.levels), 0)]
        while queue and -queue[0][0] >= min(floors):
            _, level, node = heapq.heappop(queue)
            if level:
                # The uppermost box has no parent: it is opened from the level above it.
                inside = slice(node * FANOUT, (node + 1) * FANOUT)
                low, high = (side[inside] for side in self.levels[level - 1])
                least, most = (a[:, :-1] @ up + b[:, :-1] @ down for a, b in ((low, high), (high, low)))
                first, last = low[:, -1], high[:, -1]
                fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
                for i in np.flatnonzero(fits & (most >= min(floors)) & (least <= highest)).tolist():
                    heapq.heappush(queue, (-float(most[i]), level - 1, inside.start + i))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = self.vectors[rows] @ vector
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)
            for w, (_, high) in enumerate(windows):
                hits = np.flatnonzero(fits & (scores >= floors[w]) & (scores <= high))
                if len(hits):
                    new = zip((-scores[hits]).tolist(), self.ids[rows][hits].tolist())
                    found[w] = heapq.nsmallest(k, [*found[w], *new])
                    if len(found[w]) == k:
                        floors[w] = max(floors[w], -found[w][-1][0])
        return found


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return out


def join_trees(parts: list[pa.RecordBatch]) -> BoxTree | None:
    if not parts:
        return None
    rows = pa.Table.from_batches(parts).combine_chunks()
    ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
    return BoxTree(ids, labels, matrix(rows.column("vector").combine_chunks()))


def best_in_windows(items: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The best ``k`` of ``items`` for each anchor and each of its ``windows`` of scores.

    A shard's items come first in its task, as one tree; the anchors follow and are
    looked up batch by batch.
    """
    shards = max(1, -(-items.count() // SHARD_ROWS))
    dealt = items.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                         "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                            "vec_id", "label", "vector", "windows")
    both = dealt.unionByName(asking).repartition(2 * shards, "shard").sortWithinPartitions("shard", "asks")
    arrow = arrow_schema(HITS)

    def answers(tree: BoxTree, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        asked = zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "windows")), matrix(batch.column("vector")))
        for anchor, label, windows, vector in asked:
            found = tree.search(vector, label, same, [(w["low"], w["high"]) for w in windows], k, anchor)
            yield from ((anchor, w["id"], item, int(-score)) for w, best in zip(windows, found) for score, item in best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            marks = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks")])
            starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist()] if len(marks) else []
            for start, stop in zip(starts, [*starts[1:], len(marks)]):
                part = batch.slice(start, stop - start)
                if marks[start, 0] != shard:
                    shard, parts, tree = marks[start, 0], [], None
                if not marks[start, 1]:
                    parts.append(part)
                    continue
                tree = tree or join_trees(parts)
                rows = list(answers(tree, part)) if tree else []
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)],
                                                 schema=arrow)

    ranked = Window.partitionBy("anchor_id", "window_id").orderBy(F.col("score").desc(), "item_id")
    return both.mapInArrow(run, HITS).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` of each row, its components as whole numbers of 1/``scale``.

    Rows with a null label, vector or component, or one that is not finite, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def mine(rows: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors by
    these.  An anchor's positives are the rows of its label with the highest inner
    products, itself left out.  The negatives are the highest-scoring rows of other
    labels whose score is ``low_percent`` to ``high_percent`` of the positive's; ties go
    to the smaller id.  Scores are exact up to 2**53.  Shorter vectors count as filled up
    with zeros.  Unusable rows take no part (see :func:`whole_vectors`), other columns are
    left out, and an anchor without positives or negatives has no row.  The positives are
    stored under ``folder``.
    """
    items = whole_vectors(rows)
    anchors = items.where(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    near = store(best_in_windows(items, anchors.withColumn("windows", everything), True, positives).select(
        "anchor_id", F.col("item_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")
    score = F.col("positive_score")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("id"), F.ceil(score * low_percent / 100).alias("low"),
        F.floor(score * high_percent / 100).alias("high"))).alias("windows"))
    found = best_in_windows(items, anchors.join(wanted, "vec_id"), False, negatives)
    return (found.withColumnsRenamed({"window_id": "positive_id", "item_id": "negative_id", "score": "negative_score"})
            .join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
