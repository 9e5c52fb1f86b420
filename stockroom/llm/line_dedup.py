"""Reversible line deduplication with exact reference counts and cuckoo filters.

The *reference-count table* holds, for each distinct line key, the number of
documents that contain it.  Adding documents raises counts, deleting them lowers
counts, so the table is always what a fresh count would give.  Keys that reach the
limit of documents are *common*.  For them each shard of the key space has a cuckoo
filter: 32-bit fingerprints in buckets of four, with two possible buckets for each
key, from which keys can be removed again.

Documents are then cleaned where they lie: a line whose key is in its shard's
filter and not among the *exceptions* is dropped.  The exceptions are the rare keys
of the table that the filter takes for common ones.  They are found by asking the
filter about every key in the table, so the result is exact.  Filters are sent to
all executors only while they are small; beyond ``broadcast_bytes`` the keys of the
lines are joined with the common keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import map_batches, map_groups

KEY = "key_high bigint, key_low bigint"
CLEANED = "text string, n_lines bigint, n_dropped bigint"
BLANK = bytes(16)
MOST_EXCEPTIONS = 100_000
SLOTS = 4


@dataclass(frozen=True)
class LineSettings:
    """Lines in at least ``min_docs`` documents go.  A filter shard holds about ``shard_keys`` keys."""

    min_docs: int = 10
    shard_keys: int = 200_000
    broadcast_bytes: int = 64 << 20


DEFAULTS = LineSettings()


def split_lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def line_keys(lines: list[bytes]) -> list[bytes]:
    """A 128-bit key for each line, of its text in lower case (A-Z) without ASCII white space at its ends.

    Lines with nothing else have the key ``BLANK`` and are never counted or dropped.
    """
    return [xxhash.xxh3_128_digest(bare) if (bare := line.strip().lower()) else BLANK for line in lines]


def as_numbers(keys: list[bytes]) -> np.ndarray:
    """Keys as rows of two signed 64-bit numbers."""
    return np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)


def count_references(docs: DataFrame) -> DataFrame:
    """The reference-count table of ``docs``: ``key_high``, ``key_low``, ``n_docs``.

    A document counts once for a key, however often the line repeats in it.  A null
    text is one empty line.
    """
    def run(batch: pa.RecordBatch) -> dict:
        keys = as_numbers([k for t in batch.column("text").to_pylist()
                           for k in set(line_keys(split_lines(t))) - {BLANK}])
        return {"key_high": keys[:, 0], "key_low": keys[:, 1]}

    return map_groups(docs.select("text"), run, KEY).groupBy("key_high", "key_low").agg(F.count("*").alias("n_docs"))


def change_references(table: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """``table`` after documents were added and deleted; keys that no document has any more go."""
    parts = [table]
    if added is not None:
        parts.append(count_references(added))
    if deleted is not None:
        parts.append(count_references(deleted).withColumn("n_docs", -F.col("n_docs")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("key_high", "key_low").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


class CuckooFilter:
    """Approximate set of 128-bit keys that never misses one and can forget them again."""

    def __init__(self, capacity: int = 0, table: np.ndarray | None = None):
        size = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / (0.9 * SLOTS)))))
        self.table = np.zeros((size, SLOTS), np.uint32) if table is None else table

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        marks = (keys[:, 1] >> np.uint64(32)).astype(np.uint32)
        marks[marks == 0] = 1  # zero stands for a free slot
        first = (keys[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, place, mark):
        """The second bucket of a fingerprint; its second bucket is the first again."""
        return place ^ ((np.asarray(mark, np.uint64) * np.uint64(0x9E3779B1)).astype(np.int64) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys.  False if one found no place; the filter is then of no use."""
        return all(self._place(int(mark), [int(p) for p in places]) for mark, *places in zip(*self._places(keys)))

    def _place(self, mark: int, places: list[int]) -> bool:
        for at in places:
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        at = places[1]
        for step in range(500):
            slot = step % SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at = int(self._other(np.int64(at), mark))
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, *places in zip(*self._places(keys)):
            for at in places:
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of ``keys``, made larger until all have found a place."""
        made = cls(len(keys))
        while not made.insert(keys):
            made = cls(2 * made.table.size)
        return made


def in_shards(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("key_high", F.lit(shards)).cast("int"))


def build_filters(common: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of the keys ``common``: ``shard``, ``filter``."""
    def run(group: pa.Table) -> pa.Table:
        made = CuckooFilter.of(np.column_stack([group["key_high"], group["key_low"]]))
        return pa.table({"shard": group["shard"][:1], "filter": [made.table.tobytes()]})

    return (in_shards(common.select("key_high", "key_low"), shards).groupBy("shard")
            .applyInArrow(run, "shard int, filter binary"))


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """``filters`` of the common keys ``before``, changed into those of the common keys ``after``.

    Only shards with changed keys do any work: keys that are no longer common are
    deleted and new ones inserted.  A shard that gets too full is built again.
    """
    keys = ["key_high", "key_low"]
    both = in_shards(before.select(*keys, F.lit(True).alias("old")).join(
        after.select(*keys, F.lit(True).alias("new")), keys, "full"), shards)

    def run(stored: pa.Table, group: pa.Table) -> pa.Table:
        if not group.num_rows:
            return stored
        rows = np.column_stack([group["key_high"], group["key_low"]])
        old, new = (np.array(group[c].is_valid()) for c in ("old", "new"))
        content = stored["filter"][0].as_py() if stored.num_rows else b""
        made = CuckooFilter(table=np.frombuffer(content, np.uint32).reshape(-1, SLOTS).copy()) if content else None
        if made:
            made.delete(rows[old & ~new])
        if not made or not made.insert(rows[new & ~old]):
            made = CuckooFilter.of(rows[new])
        return pa.table({"shard": group["shard"][:1], "filter": [made.table.tobytes()]})

    return filters.groupBy("shard").cogroup(both.groupBy("shard")).applyInArrow(run, "shard int, filter binary")


class ShardedFilter:
    """All shards at once, as sent to the executors."""

    def __init__(self, filters: dict[int, bytes], shards: int):
        self.shards = shards
        self.filters = {k: CuckooFilter(table=np.frombuffer(v, np.uint32).reshape(-1, SLOTS)) for k, v in filters.items()}

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        shard = keys[:, 0] % self.shards
        for k, own in self.filters.items():
            rows = np.flatnonzero(shard == k)
            found[rows] = own.contains(keys[rows])
        return found


def drop_common_lines(docs: DataFrame, table: DataFrame, settings: LineSettings = DEFAULTS,
                      carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents of ``table`` contain.

    Returns the columns ``carry``, the new ``text`` (what is left, joined by line
    feeds), ``n_lines`` before and ``n_dropped``.  Every occurrence of a common line
    goes, none of any other; blank lines stay.  A null text is one empty line.  The
    table is read several times and should be stored.
    """
    common = table.where(F.col("n_docs") >= settings.min_docs)
    n_common = common.count()
    docs = docs.select(*{"text": 0} | dict.fromkeys(carry))
    if n_common * 4 * SLOTS > settings.broadcast_bytes:
        return _drop_by_join(docs, common, carry)
    shards = -(-n_common // settings.shard_keys) or 1
    own = ShardedFilter({r.shard: bytes(r.filter) for r in build_filters(common, shards).collect()}, shards)
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(own)

    def mistaken(batches):
        for batch in batches:
            keys = np.column_stack([batch.column("key_high"), batch.column("key_low")])
            yield batch.filter(pa.array(sent.value.contains(keys)))

    # About one rare key in 500 million is taken for a common one.
    rare = table.where(F.col("n_docs") < settings.min_docs).select("key_high", "key_low")
    exceptions = {tuple(r) for r in rare.mapInArrow(mistaken, KEY).take(MOST_EXCEPTIONS + 1)}
    if len(exceptions) > MOST_EXCEPTIONS:
        return _drop_by_join(docs, common, carry)

    def run(batch: pa.RecordBatch) -> dict:
        texts = [split_lines(t) for t in batch.column("text").to_pylist()]
        keys = [line_keys(lines) for lines in texts]
        numbers = as_numbers([k for own in keys for k in own])
        gone = sent.value.contains(numbers) & numbers.any(1)
        for i in np.flatnonzero(gone) if exceptions else ():
            gone[i] = tuple(numbers[i]) not in exceptions
        ends = np.cumsum([len(lines) for lines in texts])
        return without(texts, np.split(gone, ends[:-1]))

    return map_batches(docs, run, CLEANED, carry=carry)


def without(texts: list[list[bytes]], gone: list) -> dict:
    """The columns of ``CLEANED`` for texts whose lines are marked in ``gone``."""
    return {"text": [b"\n".join(x for x, g in zip(lines, marks) if not g).decode() for lines, marks in zip(texts, gone)],
            "n_lines": [len(lines) for lines in texts], "n_dropped": [int(sum(marks)) for marks in gone]}


def _drop_by_join(docs: DataFrame, common: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The same by a shuffle of line keys, for any number of common keys.

    Rows are known by a hash of their text: equal texts lose the same lines.
    """
    def keys_of(batch: pa.RecordBatch) -> dict:
        rows = [(t, i, k) for t in set(batch.column("text").to_pylist())
                for i, k in enumerate(line_keys(split_lines(t))) if k != BLANK]
        numbers = as_numbers([k for *_, k in rows])
        return {"hash": [xxhash.xxh3_128_digest((t or "").encode()) for t, *_ in rows], "line": [i for _, i, _ in rows],
                "key_high": numbers[:, 0], "key_low": numbers[:, 1]}

    def run(batch: pa.RecordBatch) -> dict:
        texts = [split_lines(t) for t in batch.column("text").to_pylist()]
        lost = [set(x or ()) for x in batch.column("lost").to_pylist()]
        return without(texts, [[i in own for i in range(len(lines))] for lines, own in zip(texts, lost)])

    lines = map_groups(docs.select("text"), keys_of, f"hash binary, line int, {KEY}")
    lost = lines.join(common, ["key_high", "key_low"], "left_semi").groupBy("hash").agg(F.collect_set("line").alias("lost"))
    hashed = map_batches(docs, lambda b: {"hash": [xxhash.xxh3_128_digest((t or "").encode())
                                                   for t in b.column("text").to_pylist()]},
                         "hash binary", carry=docs.columns)
    return map_batches(hashed.join(lost, "hash", "left"), run, CLEANED, carry=carry)
