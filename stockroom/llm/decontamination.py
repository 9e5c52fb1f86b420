"""Finding benchmark items in training text with BM25 and block-max WAND.

The test items form an inverted index.  Every passage of every document is a query:
windows of twice the longest item's length, each overlapping the next by half, so an
item in the text lies whole in one of them.  A score is the BM25 weight of the item's
words found in the passage, as a share of the item's whole weight; 1 is every word.

Items stand in blocks, and the index keeps each word's largest weight in each block.
As in WAND, the sum of these over a passage's words bounds the scores in the block,
and only blocks whose bound reaches the threshold are scored item by item.  Bounds are
worked out for many passages at once.  All items above the threshold are retrieved, and
kept if enough of their question and of their answer stands in the passage word for word.
An answer so short that one other word in it could hide a leak does not decide alone: then
enough of the whole item will do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import map_batches, map_groups

# Bytes to lower case, ASCII marks to spaces; all other characters belong to words.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LEAKS = "array<struct<item_id: {}, score: double, question_found: double, answer_found: double>>"


@dataclass(frozen=True)
class LeakSettings:
    """``threshold`` of the BM25 share, ``overlap`` of the question's and the answer's word sequences.

    An overlap counts sequences of ``shingle`` words.  ``index_items`` items are held
    by an executor at once; more take further passes over the documents.
    """

    threshold: float = 0.6
    overlap: float = 0.6
    shingle: int = 3
    k1: float = 1.2
    b: float = 0.75
    block: int = 8
    index_items: int = 4096


DEFAULTS = LeakSettings()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def with_answer(items: DataFrame) -> DataFrame:
    """``items`` (``item_id``, ``text``) as ``question`` and ``answer``, which is the last sentence of several."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    answer = F.regexp_extract("text", parts, 2)
    return items.select("item_id", F.when(answer != "", F.regexp_extract("text", parts, 1)).otherwise(F.col("text"))
                        .alias("question"), answer.alias("answer"))


def shingles(words: list[bytes], n: int) -> set[tuple]:
    return set(zip(*(words[i:] for i in range(min(n, len(words)))))) if words else set()


class ItemIndex:
    """Inverted index of some items, with the weights of words relative to the whole item."""

    def __init__(self, items: list[tuple], documents: dict[bytes, int], total: int, mean: float, settings: LeakSettings):
        self.settings = settings
        split = [(i, words_of(q), words_of(a)) for i, q, a in items]
        # Items of like length together: short ones have large weights.
        self.items = sorted((x for x in split if x[1] or x[2]), key=lambda x: (len(x[1]) + len(x[2]), x[0] is None, x[0]))
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=1)
        self.term = {t: i for i, t in enumerate(sorted({w for _, q, a in self.items for w in q + a}))}
        blocks = -(-len(self.items) // settings.block)
        self.weights = np.zeros((len(self.term), blocks * settings.block), np.float32)
        for k, (_, question, answer) in enumerate(self.items):
            length = settings.k1 * (1 - settings.b + settings.b * (len(question) + len(answer)) / mean)
            found, counts = np.unique([self.term[w] for w in question + answer], return_counts=True)
            self.weights[found, k] = counts * (settings.k1 + 1) / (counts + length)
        seen = np.array([documents[t] for t in self.term], float)
        self.weights *= np.log(1 + (total - seen + 0.5) / (seen + 0.5))[:, None]
        self.weights /= np.maximum(self.weights.sum(0), 1e-9)
        self.most = self.weights.reshape(len(self.term), blocks, settings.block).max(2)
        self.parts = [tuple(shingles(x, settings.shingle) for x in (q, a, q + a)) for _, q, a in self.items]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text its items, each once with its best passage, best score first."""
        step, out = self.longest, [{} for _ in texts]
        documents = [words_of(t) for t in texts]
        if not self.items:
            return [[] for _ in texts]
        keys, origin = [], []
        for d, words in enumerate(documents):
            ids = np.fromiter(map(self.term.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(ids >= 0)
            window, count = at // step, max(1, -(-len(words) // step))
            keys += [(len(origin) + window) * len(self.term) + ids[at],
                     ((len(origin) + window - 1) * len(self.term) + ids[at])[window > 0]]
            origin += [(d, k * step) for k in range(count)]
        # The distinct known words of each passage, one passage after the other.
        passage, term = np.divmod(np.unique(np.concatenate(keys)), len(self.term))
        if not len(passage):
            return [[] for _ in texts]
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(starts[1:], len(passage))
        size = self.settings.block
        for first in range(0, self.most.shape[1], 64):
            bounds = np.add.reduceat(self.most[term, first:first + 64], starts, axis=0)
            for row, block in zip(*np.nonzero(bounds >= self.settings.threshold)):
                block = int(block) + first
                scores = self.weights[term[starts[row]:ends[row]], block * size:(block + 1) * size].sum(0)
                for k in np.flatnonzero(scores >= self.settings.threshold):
                    d, begin = origin[passage[starts[row]]]
                    self._verify(block * size + int(k), float(scores[k]), documents[d][begin:begin + 2 * step], out[d])
        return [sorted(found.values(), key=lambda x: -x["score"]) for found in out]

    def _verify(self, item: int, score: float, words: list[bytes], found: dict) -> None:
        shares = []
        for part in self.parts[item]:
            n = len(next(iter(part), ()))
            shares.append(len(part & shingles(words, n)) / len(part) if part and len(words) >= n else float(not part))
        question, answer, whole = shares
        least, sequences = self.settings.overlap, len(self.parts[item][1])
        short = sequences - self.settings.shingle < least * sequences  # one other word changes so many sequences
        if (min(question, answer) >= least or short and whole >= least) and score > found.get(item, {"score": 0})["score"]:
            found[item] = {"item_id": self.items[item][0], "score": score,
                           "question_found": question, "answer_found": answer}


def build_indexes(items: DataFrame, settings: LeakSettings = DEFAULTS) -> list[ItemIndex]:
    """Indexes of ``items`` (``item_id``, ``question``, ``answer``), of about ``index_items`` each.

    Word statistics are those of all items.  Items without words are in no index.
    """
    parts = -(-items.count() // settings.index_items)
    items = items.withColumn("part", F.pmod(F.xxhash64(*items.columns), F.lit(max(parts, 1))))

    def words(batch: pa.RecordBatch) -> dict:
        columns = (batch.column(c).to_pylist() for c in ("part", "question", "answer"))
        rows = [(p, words_of(q) + words_of(a)) for p, q, a in zip(*columns)]
        flat = [(p, w) for p, own in rows for w in set(own)]
        return {"part": [p for p, _ in flat], "word": [w for _, w in flat]}

    used = map_groups(items, words, "part bigint, word binary", text="question")
    seen = used.groupBy("word").agg(F.count("*").alias("items"))
    lengths = map_groups(items, lambda b: {"n": [len(words_of(q)) + len(words_of(a)) for q, a in zip(
        b.column("question").to_pylist(), b.column("answer").to_pylist())]}, "n bigint", text="question")
    total, mean = lengths.where("n > 0").agg(F.count("n"), F.avg("n")).first()
    indexes = []
    for k in range(parts):
        documents = {bytes(w): n for w, n in used.where(F.col("part") == k).select("word").distinct().join(seen, "word").collect()}
        own = items.where(F.col("part") == k).select("item_id", "question", "answer").collect()
        indexes.append(ItemIndex([tuple(r) for r in own], documents, total, mean or 1.0, settings))
    return indexes


def find_leaks(docs: DataFrame, items: DataFrame, settings: LeakSettings = DEFAULTS,
               carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and ``leaks``: the ``items`` in each document, empty if there are none.

    Each leak has ``item_id``, the BM25 ``score`` and the shares of the question's and
    the answer's word sequences found, of the best passage.  Null and empty texts have
    no leaks, no items leave all documents clean, and repeated rows stay.
    """
    kind = LEAKS.format(items.schema["item_id"].dataType.simpleString())
    docs = docs.select(*{"text": 0} | dict.fromkeys(carry))
    found = docs.withColumn("leaks", F.array().cast(kind))
    for index in build_indexes(items, settings):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batch: pa.RecordBatch, sent=sent) -> dict:
            return {"more": sent.value.search(batch.column("text").to_pylist())}

        found = map_batches(found, run, f"more {kind}", carry=found.columns).withColumn(
            "leaks", F.concat("leaks", "more")).drop("more")
    return found.select(*carry, "leaks")
