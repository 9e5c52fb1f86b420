"""Removal of repeated byte strings with suffix arrays.

A window of bytes is repeated if it also starts anywhere else, in the same document or
another.  Documents are cut into runs of neighbouring windows that share an anchor, so
that equal windows always lie under equal anchors (``anchors``).  An anchor that occurs
once has no repeats.  Where all runs under an anchor are the same text, all its windows
are repeated.  The other runs are gathered in shards by anchor, each text once with its
number of copies, and a shard's suffix array and common prefixes show which windows
occur twice.

An anchor with very many different texts, such as the edge of a passage that countless
documents quote, is not gathered: its windows are counted one by one across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.anchors import anchored_runs
from stockroom.llm.batches import map_batches, map_groups, store
from stockroom.llm.suffixes import common_prefixes, suffix_order

RUN = "doc bigint, anchor bigint, content bigint, start int, starts int"
SPANS = "anchor bigint, content bigint, spans array<struct<first: int, last: int>>"


@dataclass(frozen=True)
class RepeatSettings:
    """``window`` bytes make a repeat; a suffix array covers about ``shard_bytes``.

    An anchor with over ``gathered`` different texts is counted window by window.
    """

    window: int = 200
    shard_bytes: int = 4 << 20
    gathered: int = 20_000


DEFAULTS = RepeatSettings()


def find_runs(docs: DataFrame, window: int) -> DataFrame:
    """The anchored runs of every text of ``docs`` (``doc``, ``text``), with a hash of each run's bytes."""
    def run(batch: pa.RecordBatch) -> dict:
        out = {"doc": [], "anchor": [], "content": [], "start": [], "starts": []}
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
            data = (text or "").encode()
            anchor, start, starts = anchored_runs(np.frombuffer(data, np.uint8), window)
            ends = (start + starts + window - 1).tolist()
            out["content"] += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends)]
            out["doc"].append(np.full(len(start), doc))
            for name, values in (("anchor", anchor.view(np.int64)), ("start", start), ("starts", starts)):
                out[name].append(values)
        return {k: np.array(v, np.uint64).view(np.int64) if k == "content" else np.concatenate(v) for k, v in out.items()}

    return map_groups(docs, run, RUN)


def spans_of(flags: np.ndarray) -> list[dict]:
    """First and last places of the rows of true ``flags``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def repeated_starts(texts: list[bytes], copies: list[int], window: int) -> list[np.ndarray]:
    """For each text which of its windows occur twice, in any texts or in several copies of one."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    whole = np.ones(len(data) + 1, bool)  # windows that do not reach into the next text
    for back in range(1, window):
        whole[ends - back] = False
    ordered = suffix_order(data, window)
    ordered = ordered[whole[ordered]]
    shared = common_prefixes(data, ordered, window)[ordered] >= window
    found = np.zeros(len(data), bool)
    found[ordered[shared]] = True
    found[ordered[:-1][shared[1:]]] = True
    return [np.full(len(own) - window + 1, True) if n > 1 else own[:len(own) - window + 1]
            for own, n in zip(np.split(found, ends[:-1]), copies)]


def sort_shards(texts: DataFrame, parts: int, settings: RepeatSettings) -> DataFrame:
    """``SPANS`` of repeated windows in ``texts`` (``anchor``, ``content``, ``copies``, ``bytes``)."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    def run(batches):
        shard, size, last = [], 0, None

        def solve():
            flags = repeated_starts([r["bytes"] for r in shard], [r["copies"] for r in shard], settings.window)
            return pa.RecordBatch.from_pylist([{"anchor": r["anchor"], "content": r["content"], "spans": spans_of(f)}
                                               for r, f in zip(shard, flags)], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if size > settings.shard_bytes and row["anchor"] != last:
                    yield solve()
                    shard, size = [], 0
                shard.append(row)
                size, last = size + len(row["bytes"]), row["anchor"]
        if shard:
            yield solve()

    return texts.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def count_windows(texts: DataFrame, window: int) -> DataFrame:
    """The same ``SPANS`` by counting every window, with no anchor in one place."""
    def run(batch: pa.RecordBatch) -> dict:
        rows = [(r["anchor"], r["content"], i, r["copies"], xxhash.xxh3_128_digest(r["bytes"][i:i + window]))
                for r in batch.to_pylist() for i in range(len(r["bytes"]) - window + 1)]
        return dict(zip(("anchor", "content", "place", "copies", "hash"), zip(*rows))) if rows else {
            k: [] for k in ("anchor", "content", "place", "copies", "hash")}

    windows = map_groups(texts, run, "anchor bigint, content bigint, place int, copies bigint, hash binary", text="bytes")
    twice = windows.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    places = windows.join(twice, "hash", "left_semi").select("anchor", "content", F.struct(
        F.col("place").alias("first"), F.col("place").alias("last")).alias("span"))
    found = places.groupBy("anchor", "content").agg(F.collect_set("span").alias("spans"))
    none = F.array().cast("array<struct<first: int, last: int>>")
    return texts.select("anchor", "content").distinct().join(found, ["anchor", "content"], "left").withColumn(
        "spans", F.coalesce("spans", none))


def remove_repeats(docs: DataFrame, folder: str, settings: RepeatSettings = DEFAULTS) -> DataFrame:
    """Every document without the bytes covered by repeated windows.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed parts) and
    ``kept``, the remaining bytes, which may cut a character in two.  All occurrences of
    a repeated window go, the first too, as judged on the texts given.  A null text is
    empty and texts shorter than a window stay whole.  Rows that are equal in id and text
    are repeats of each other.  ``folder`` is a new one for the tables of this run.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    runs = store(find_runs(docs.select("doc", "text"), settings.window), f"{folder}/runs")
    anchors = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = store(runs.join(anchors, "anchor", "left_semi"), f"{folder}/repeated")
    contents = repeated.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc", "start", "starts")))
    several = contents.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    unlike = store(contents.join(several, "anchor"), f"{folder}/unlike")

    def cut(batch: pa.RecordBatch) -> dict:
        out = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = (text or "").encode()
            out += [w | {"bytes": data[w["start"]:w["start"] + w["starts"] + settings.window - 1]} for w in wanted]
        return {k: [w[k] for w in out] for k in ("anchor", "content", "copies", "texts", "bytes")}

    wanted = unlike.groupBy("doc").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "texts", "start", "starts")).alias("wanted"))
    texts = map_groups(docs.select("doc", "text").join(wanted, "doc"), cut,
                       "anchor bigint, content bigint, copies bigint, texts bigint, bytes binary")
    large = unlike.where(F.col("texts") > settings.gathered).limit(1).count()
    if large:
        texts = store(texts, f"{folder}/texts")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                unlike.count() * 2 * settings.window // settings.shard_bytes // 4)
    found = sort_shards(texts.where(F.col("texts") <= settings.gathered), parts, settings)
    if large:
        found = found.union(count_windows(texts.where(F.col("texts") > settings.gathered), settings.window))
    # Under an anchor with one text only, all of its windows are repeated.
    entire = F.array(F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).alias("last")))
    marked = repeated.join(store(found, f"{folder}/found"), ["anchor", "content"], "left").withColumn(
        "spans", F.coalesce("spans", entire)).where(F.size("spans") > 0)
    gone = marked.groupBy("doc").agg(F.collect_list(F.struct("start", "spans")).alias("gone"))

    def remove(batch: pa.RecordBatch) -> dict:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            data = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for own in gone or ():
                for span in own["spans"]:
                    change[own["start"] + span["first"]] += 1
                    change[own["start"] + span["last"] + settings.window] -= 1
            covered = np.cumsum(change[:-1]) > 0
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(covered.sum()))
            out["n_spans"].append(int(np.sum(covered[1:] & ~covered[:-1])) + int(covered[:1].any()))
            out["kept"].append(data[~covered].tobytes())
        return out

    return map_batches(docs.join(gone, "doc", "left").select("doc_id", "text", "gone"), remove,
                       "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
