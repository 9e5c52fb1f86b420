"""Byte-pair encoding and decoding of whole texts.

A word's parts lie in one list and the merge ranks of neighbouring parts in
another.  The smallest rank is looked for again and again; its boundary is
deleted and the two ranks beside it are refreshed.  Such a scan is the fastest
way for short words.  Words of more than ``LONG`` bytes, where scanning again for
each merge would take quadratic time, keep their ranks in a heap.  Encoded words
are remembered, since most words of a corpus are common ones.
"""

from __future__ import annotations

import heapq
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.batches import map_batches
from stockroom.llm.vocabulary import CHUNK, Memo, Vocabulary, load, words

LONG = 400
NEVER = 1 << 40


def merge_short(ids: list[int], vocab: Vocabulary) -> list[int]:
    """Merge byte ids by scanning the ranks of adjacent parts."""
    rank_of, joined = vocab.merges.get, vocab.joined
    ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
    while ranks:
        best = min(ranks)
        if best == NEVER:
            break
        at = ranks.index(best)
        ids[at] = joined[best]
        del ids[at + 1], ranks[at]
        if at:
            ranks[at - 1] = rank_of((ids[at - 1], ids[at]), NEVER)
        if at < len(ranks):
            ranks[at] = rank_of((ids[at], ids[at + 1]), NEVER)
    return ids


def merge_long(ids: list[int], vocab: Vocabulary) -> list[int]:
    """The same merges in n log n steps, for words of any length."""
    rank_of, n = vocab.merges.get, len(ids)
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    heap = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if ids[i] < 0 or j >= n or rank_of((ids[i], ids[j])) != rank:
            continue  # one of the two parts has changed since
        ids[i], ids[j], after[i] = vocab.joined[rank], -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (new := rank_of((ids[a], ids[b]))) is not None:
                heapq.heappush(heap, (new, a))
    return [x for x in ids if x >= 0]


class Codec:
    """Turns texts into packed token ids (little-endian unsigned 32-bit) and back."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.chunks = Memo(lambda chunk: pack(self.encode_chunk(chunk)))

    def encode_word(self, word: str) -> list[int]:
        ids = [self.vocab.byte_id[b] for b in word.encode()]
        return (merge_short if len(ids) <= LONG else merge_long)(ids, self.vocab)

    def encode_chunk(self, chunk: str) -> list[int]:
        """The ids of a text without special tokens, not remembered."""
        return [i for word in words(chunk) for i in self.encode_word(word)]

    def encode(self, text: str) -> bytes:
        out = []
        for k, section in enumerate(self.vocab.sections(text)):
            if k % 2:
                out.append(pack([self.vocab.special[section]]))
            else:
                out += map(self.chunks.__getitem__, CHUNK.findall(section))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.vocab.token.__getitem__, memoryview(packed).cast("I"))).decode(errors="replace")


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    return Codec(load(path))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as packed little-endian 32-bit numbers.

    ``vocabulary`` is the path of a tokenizers file, readable on every executor.
    Special tokens written out in a text get their ids, none are added.  A null or
    empty text has no ids; repeated rows and null ids of documents stay as they are.
    Other columns are left out.
    """
    def run(batch: pa.RecordBatch) -> dict:
        own = codec(vocabulary)
        return {"ids": [own.encode(t or "") for t in batch.column("text").to_pylist()]}

    return map_batches(docs.select("doc_id", "text"), run, "ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with its decoded ``text``; null ids give an empty text."""
    def run(batch: pa.RecordBatch) -> dict:
        own = codec(vocabulary)
        return {"text": [own.decode(x or b"") for x in batch.column("ids").to_pylist()]}

    return map_batches(encoded.select("doc_id", "ids"), run, "text string", text="ids", carry=("doc_id", "ids"))
