"""Content-defined runs of byte windows, so that equal windows can meet in one place."""

from __future__ import annotations

import numpy as np

from stockroom.llm.minhash import mixed

GRAM = 32
PLACE = np.uint64((1 << 20) - 1)
SECTION = 1 << 19


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place of ``data``, by doubling their length."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    return mixed(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``data`` in runs that share an anchor: anchor hash, first start, number of starts.

    The anchor of a window is its gram with the smallest hash, the last of equal ones.
    Equal windows have equal anchors, whatever stands around them.
    """
    if len(data) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, span = gram_hashes(data), window - GRAM + 1
    places = []
    # Ties need places that fit beside the hash, so long data is ranked in sections.
    for first in range(0, len(data) - window + 1, SECTION):
        own = hashes[first:first + SECTION + span - 1]
        ranked = (own & ~PLACE) | (PLACE - np.arange(len(own), dtype=np.uint64))
        places.append(first + (PLACE - (sliding_minimum(ranked, span) & PLACE)).astype(np.int64))
    place = np.concatenate(places)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return hashes[place[starts]], starts, np.diff(starts, append=len(place))
