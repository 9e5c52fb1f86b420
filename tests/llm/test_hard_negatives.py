"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int"


def made_up_vectors(n, dims, seed):
    """Invented vectors with copies, coarse values that tie, and rows that take no part."""
    rng = random.Random(seed)
    rows = [(i * 3, rng.choice([0, 0, 0, 1, 2]), [rng.randrange(-8, 9) / 16 + 0.001 for _ in range(dims)], 1) for i in range(n)]
    rows += [(10**6 + i, i % 3, rows[0][2], 1) for i in range(30)]
    return rows + [(1, None, [0.5] * dims, 1), (2, 0, None, 1), (4, 1, [None] * dims, 1), (5, 1, [math.nan] * dims, 1),
                   (7, 2, [math.inf] * dims, 1), (8, 2, [0.75], 1), (10, 2, [], 1)]


def plain(rows, is_anchor, positives, negatives):
    items = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, a in filter(lambda r: is_anchor(r[0]), items):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in items if i != anchor)
        for p, pid, _ in [s for s in scored if s[2] == own][:positives]:
            window = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, pid, rank, i, -p, -n) for rank, (n, i) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dims", [3, 16])
def test_negatives_equal_those_of_all_pairs(spark, folder, monkeypatch, dims):
    for name, size in (("SHARD_ROWS", 150), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_vectors(500, dims, seed=dims)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(df, F.col("vec_id") % 15 == 0, folder)
    expected = plain(rows, lambda i: i % 15 == 0, 5, 3)
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_boxes_are_left_out(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    tree = hard_negatives.BoxTree(np.arange(4000), np.zeros(4000, int), rng.integers(-100, 100, (4000, 2)).astype(float))
    opened = []
    monkeypatch.setattr(hard_negatives.heapq, "heappop", lambda q, pop=hard_negatives.heapq.heappop: opened.append(1) or pop(q))
    vector = np.array([3.0, -2.0])
    (best,) = tree.search(vector, 0, True, [(100, 300)], 4, -1)
    scores = tree.vectors @ vector
    assert best == sorted((-s, i) for s, i in zip(scores, tree.ids) if 100 <= s <= 300)[:4]
    assert len(opened) < 100  # of over 330 boxes


def test_no_rows(spark, folder):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0, folder).count() == 0
