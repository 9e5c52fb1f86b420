"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once.  The top bits of the hash choose a bin, and a bin
keeps its smallest hash.  An empty bin borrows from a full one, which it finds in a
fixed random order of its own (optimal densification): any two documents look for
lenders in the same order, so the share of equal bins stays an unbiased estimate of
the likeness of their shingle sets.  A fingerprint holds only the low bits of each bin.
Bins of unlike documents then agree by chance, and ``likeness`` corrects for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.batches import map_batches

SHINGLE = 5
BINS = 256
LOW_BITS = 4
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# For each bin the order in which it asks all bins for a hash.
LENDERS = np.random.default_rng(BINS).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
NONE = np.uint64(2 ** 64 - 1)
SALTS = np.arange(BINS, dtype=np.uint64) * FACTOR
POWERS = FACTOR ** np.arange(1, 4097, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word: its bytes weighted by their places, summed and mixed."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64)
    places = np.arange(len(data)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat((data + np.uint64(1)) * POWERS[places & (len(POWERS) - 1)], starts))


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words, A-Z in lower case; of all words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes, n = word_hashes(words), min(SHINGLE, len(words))
    sums = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        sums = sums * FACTOR + hashes[i:len(hashes) - n + 1 + i]
    return mixed(sums)


@lru_cache(maxsize=8)
def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text in hexadecimal digits; empty if it has no words."""
    hashes = shingle_hashes(text or "")
    if not len(hashes):
        return ""
    least = np.full(BINS, NONE)
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    np.minimum.at(least, bins, hashes)
    full = np.zeros(BINS, bool)
    full[bins] = True
    if not full.all():
        for asked in (12, BINS):  # most bins find a lender soon
            empty = np.flatnonzero(~full & (least == NONE))
            answers = full[LENDERS[empty, :asked]]
            least[empty] = np.where(answers.any(1), least[LENDERS[empty, answers.argmax(1)]], NONE)
    # Mixed with the bin's number, a hash lent to many bins has other low bits in each.
    low = (mixed(least ^ SALTS) & np.uint64((1 << LOW_BITS) - 1)).astype(np.uint8)
    return (low[::2] << LOW_BITS | low[1::2]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The estimated share of shingles that two texts have in common, from their fingerprints.

    Texts without words are like each other and unlike all others.
    """
    if not a or not b:
        return float(a == b)
    equal = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    chance = 2.0 ** -LOW_BITS
    return max(0.0, float(equal - chance) / (1 - chance))


def fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and, for each column of ``texts``, its fingerprint and likeness to the first.

    The new columns are named ``<text>_fingerprint`` and ``<text>_likeness``.  A null
    text has no words; repeated rows stay.
    """
    def run(batch: pa.RecordBatch) -> dict:
        rows = [[fingerprint(t) for t in row] for row in zip(*(batch.column(c).to_pylist() for c in texts))]
        out = {f"{c}_fingerprint": [r[i] for r in rows] for i, c in enumerate(texts)}
        return out | {f"{c}_likeness": [likeness(r[0], r[i]) for r in rows] for i, c in enumerate(texts)}

    schema = ", ".join(f"{c}_fingerprint string, {c}_likeness double" for c in texts)
    return map_batches(docs.select(*dict.fromkeys([*texts, *carry])), run, schema, text=texts[0], carry=carry)
