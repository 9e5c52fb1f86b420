"""The trie of conversation prefixes: what conversations share, and what sharing it saves.

Each turn adds to a chained 128-bit digest, so a node of the trie is a distinct digest.
Conversations are worked on in shards of any kind: a shard lists its distinct digests,
gives each a slot in flat numpy arrays by a minimal perfect hash, scatters its counts
there and adds them up along parent slots, deepest nodes first.  Spark sums what shards
say about the same node.  So a prefix that very many conversations begin with is one
row from each shard, and no task holds a whole subtree.

Sums over subtrees count each node once: only the smallest conversation of a node
carries its values, and carries them up its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import arrow_schema, map_batches, map_groups, store

DIGEST = np.dtype([("high", "<u8"), ("low", "<u8")])
ROOT = bytes(DIGEST.itemsize)
NOTHING = hashlib.sha256(b"").hexdigest()
BLOCK = 4096  # ids that one row of a list of ids may span


class SlotTable:
    """A minimal perfect hash: n distinct digests get the slots 0 to n-1.

    At each level digests go to random places; those alone in theirs keep it, the others
    go on to the next level.  Each slot remembers its digest, so that every lookup is
    checked against it.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.stored, left, taken = [], np.empty_like(digests), digests, 0
        while len(left):
            places = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            kept = alone[places]
            self.stored[self.levels[-1][places[kept]]] = left[kept]
            left, taken = left[~kept], taken + int(kept.sum())

    @staticmethod
    def _place(digests: np.ndarray, level: int, room: int) -> np.ndarray:
        mixed = (digests["high"] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ digests["low"]) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(room)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; one that is not in the table is an error."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._place(digests[open_], level, len(slots))]
        if len(digests) and ((found < 0).any() or (self.stored[found] != digests).any()):
            raise KeyError("a digest is not in the table")
        return found


class Shard:
    """The nodes of some conversations, given as the digests of all their prefixes."""

    def __init__(self, paths: pa.Array):
        packed = b"".join(path or b"" for path in paths.to_pylist())
        digests, root = np.frombuffer(packed, DIGEST), np.frombuffer(ROOT, DIGEST)
        self.turns = pc.fill_null(pc.binary_length(paths), 0).to_numpy(zero_copy_only=False).astype(np.int64) // len(ROOT)
        self.starts = np.cumsum(self.turns) - self.turns
        self.table = SlotTable(np.unique(np.concatenate([digests, root])))
        self.slot, self.root = self.table.slots(digests), int(self.table.slots(root)[0])
        self.row = np.repeat(np.arange(len(paths)), self.turns)
        depth = np.arange(len(digests)) - self.starts[self.row] + 1
        self.parent, self.depth = np.full(self.size, -1), np.zeros(self.size, np.int64)
        self.parent[self.slot] = np.where(depth == 1, self.root, np.roll(self.slot, 1))
        self.depth[self.slot] = depth

    @property
    def size(self) -> int:
        return len(self.table.stored)

    def slot_at(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The slot of the prefix of ``depth`` turns of conversation ``row``."""
        at = np.minimum(self.starts[row] + np.maximum(depth, 1) - 1, max(0, len(self.slot) - 1))
        return np.where(depth == 0, self.root, self.slot[at] if len(self.slot) else self.root)

    def add_up(self, values: np.ndarray) -> None:
        """Add to each node's ``values`` those of its whole subtree, the deepest nodes first."""
        order = np.argsort(-self.depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[:-1]:
            np.add.at(values, self.parent[level], values[level])

    def digests(self, slots: np.ndarray) -> list[bytes]:
        packed = self.table.stored[slots].tobytes()
        return [packed[i:i + len(ROOT)] for i in range(0, len(packed), len(ROOT))]


def prefix_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the ``path`` of its prefix digests, and the ``chars`` of its turns' texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)  # the length tells where the text begins
    each = turns.select("conv_id", F.struct("turn", role.alias("role"), F.md5(named.cast("binary")).alias("digest"),
                                            F.length(text).alias("chars")).alias("said"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    rows = said.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("said"), F.col("said.chars").alias("chars"))

    def run(batch: pa.RecordBatch) -> dict:
        return {"path": [chained(said) for said in batch.column("said").to_pylist()]}

    return map_batches(rows, run, "path binary", text="said", carry=("conv_id", "chars"))


def chained(said: bytes) -> bytes:
    """The digest of each prefix, given those of the single turns."""
    digests = [ROOT]
    for i in range(0, len(said), len(ROOT)):
        digests.append(hashlib.blake2b(digests[-1] + said[i:i + len(ROOT)], digest_size=len(ROOT)).digest())
    return b"".join(digests[1:])


def count_members(paths: DataFrame) -> DataFrame:
    """One row per node: its parent, depth, last text's length, conversations and smallest ``conv_id``."""
    def run(batch: pa.RecordBatch) -> dict:
        shard, ids = Shard(batch.column("path")), batch.column("conv_id").to_numpy()
        chars, members = np.zeros(shard.size, np.int64), np.bincount(shard.slot, minlength=shard.size)
        chars[shard.slot] = pc.list_flatten(batch.column("chars")).to_numpy(zero_copy_only=False)
        first = np.full(shard.size, np.iinfo(np.int64).max)
        np.minimum.at(first, shard.slot, ids[shard.row])
        members[shard.root], first[shard.root] = len(ids), ids.min()
        parents = shard.digests(np.where(shard.parent < 0, shard.root, shard.parent))
        return {"node": shard.digests(np.arange(shard.size)), "depth": shard.depth, "chars": chars, "n_convs": members,
                "conv_id": first, "parent": [p if d else None for p, d in zip(parents, shard.depth)]}

    partial = map_groups(paths, run, "node binary, parent binary, depth bigint, chars bigint, n_convs bigint, "
                                     "conv_id bigint", text="path")
    return partial.groupBy("node").agg(F.min("parent").alias("parent"), *[F.min(c).alias(c) for c in ("depth", "chars")],
                                       F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def subtree_sums(paths: DataFrame, values: DataFrame) -> DataFrame:
    """Per node the sums of ``saved`` and ``leaf`` over its subtree.

    ``values`` has one row per node, under the ``conv_id`` and ``depth`` of a conversation
    that passes through it.
    """
    own = values.groupBy("conv_id").agg(*[F.collect_list(c).alias(c) for c in ("depth", "saved", "leaf")])

    def run(batch: pa.RecordBatch) -> dict:
        shard = Shard(batch.column("path"))
        row = pc.list_parent_indices(batch.column("depth")).to_numpy()
        depth, *carried = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("depth", "saved", "leaf"))
        sums, at = np.zeros((shard.size, 2), np.int64), shard.slot_at(row, depth)
        sums[at] = np.stack(carried, axis=1)
        shard.add_up(sums)
        used = np.flatnonzero(sums.any(axis=1))
        return {"node": shard.digests(used), "saved": sums[used, 0], "leaf": sums[used, 1]}

    partial = map_groups(paths.join(own, "conv_id"), run, "node binary, saved bigint, leaf bigint", text="path")
    return partial.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))


def ending_ids(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in blocks wherever they are; one task then hashes the blocks of a node
    in their order, without holding them.
    """
    ends = paths.select("conv_id", F.when(F.length("path") == 0, F.lit(ROOT)).otherwise(
        F.substring("path", -len(ROOT), len(ROOT))).alias("node"))
    blocks = (ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    schema = "node binary, ends_sha256 string"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if new == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = new, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(node, state.hexdigest())] if state else [])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], arrow)

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(run, schema)


def build(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    some without turns.  Turns are taken in the order of ``turn``, null first, ties by role
    and text, and repeated rows count as turns of their own.  A null role or text counts as
    empty.  Other columns are left out, and without conversations there are no rows.

    A node is named by its smallest conversation (``conv_id``) and ``depth``, its parent
    by ``parent_conv_id``.  ``n_convs`` conversations begin with it, ``n_children`` nodes
    follow it, ``n_leaves`` nodes of its subtree have none.  ``saved_tokens`` is the text,
    in characters, that a cache of all prefixes in the subtree spares, and ``ends_sha256``
    digests the ids that end there.  Intermediate tables go to ``folder``.
    """
    paths = store(prefix_digests(turns, conversations), f"{folder}/paths")
    nodes = store(count_members(paths), f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                          (F.col("n_children") == 0).cast("bigint").alias("leaf"))
    whole = nodes.join(subtree_sums(paths, values), "node", "left").join(ending_ids(paths), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
