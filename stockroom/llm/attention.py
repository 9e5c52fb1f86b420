"""A small causal self-attention network in numpy that weighs styles of text.

For each subword of a text the network reads the ones before it and gives the chance
of each style.  One head of attention looks back from the last subword; besides the
subwords it may look at nothing, so little context means little confidence.
"""

from __future__ import annotations

import numpy as np


class StyleAttention:
    def __init__(self, features: int, styles: int, width: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)

        self.weights = {"embed": normal(features, width) * np.float32(features ** 0.5 * 0.3), "query": normal(width, width),
                        "key": normal(width, width), "value": normal(width, width), "out": normal(width, styles),
                        "prior": np.zeros(styles, np.float32)}

    def packed(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, row: np.ndarray) -> None:
        """Take the weights from such a row."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(row, ends))}

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each feature what it asks, what it answers to and what it says of the styles, with a last column of ones.

        A last row of zeros stands for places without text.
        """
        w = self.weights
        embed = with_nothing(w["embed"])
        told = np.ones((len(embed), w["out"].shape[1] + 1), embed.dtype)
        told[:, :-1] = embed @ (w["value"] @ w["out"])
        told[-1] = 0
        return embed @ w["query"] * embed.dtype.type(w["query"].shape[0] ** -0.5), embed @ w["key"], told

    def attend(self, asks: np.ndarray, keys: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, ...]:
        """How much each scored place looks at each place before it, what it hears, and the style chances.

        What it hears is a mean over these places; the weight of each is to be multiplied by ``share``.
        """
        scored, n = asks.shape[1], keys.shape[1]
        weigh = asks @ np.ascontiguousarray(keys.transpose(0, 2, 1))
        np.exp(np.minimum(weigh, 30, out=weigh), out=weigh)
        weigh *= np.tri(scored, n, n - scored - 1, dtype=weigh.dtype)
        heard = weigh @ told
        share = 1 / (1 + heard[:, :, -1:])
        heard = heard[:, :, :-1] * share
        chance = np.exp(heard + self.weights["prior"])
        chance /= row_sums(chance)
        return weigh, share, heard, chance

    def chances(self, tables: tuple, ids: np.ndarray, mask: np.ndarray, scored: int) -> np.ndarray:
        """Style chances for the last ``scored`` places of each window ``ids``, from the network's ``tables``.

        ``mask`` is true where a window has text.  A place sees only places before it.
        """
        query, key, told = tables
        ids = np.where(mask, ids, len(key) - 1)
        return self.attend(query.take(ids[:, -scored - 1:-1], 0), key.take(ids, 0), told.take(ids, 0))[-1]

    def gradients(self, ids: np.ndarray, mask: np.ndarray, likely: np.ndarray, real: np.ndarray) -> tuple[float, dict]:
        """Mean surprise (natural log) over the places ``real`` and its gradients.

        ``likely`` has each style's probability of the subword in each scored place.  The
        errors are traced to the embedding in each place and only then summed per feature.
        """
        w, scored = self.weights, likely.shape[1]
        query, key, told = self.tables()
        ids = np.where(mask, ids, len(key) - 1)
        asks, keys, told = query.take(ids[:, -scored - 1:-1], 0), key.take(ids, 0), told.take(ids, 0)
        weigh, share, heard, chance = self.attend(asks, keys, told)
        joint = chance * likely
        total = row_sums(joint)
        joint /= total
        d_logits = chance - joint
        d_logits *= (real / real.sum()).astype(likely.dtype)[:, :, None]

        # The last column takes off what a place would change by being looked at at all.
        d_heard = np.concatenate([d_logits, -row_sums(d_logits * heard)], axis=2) * share
        d_told = flat(weigh.transpose(0, 2, 1) @ d_heard)[:, :-1]
        weigh *= d_heard @ np.ascontiguousarray(told.transpose(0, 2, 1))
        d_asks = flat(weigh @ keys) * key.dtype.type(key.shape[1] ** -0.5)
        d_keys = flat(weigh.transpose(0, 2, 1) @ asks)
        d_embed = d_keys @ w["key"].T
        d_embed += d_told @ (w["value"] @ w["out"]).T
        d_embed.reshape(keys.shape)[:, -scored - 1:-1] += (d_asks @ w["query"].T).reshape(asks.shape)
        used, summed = sum_by(ids.ravel(), d_embed)
        by_feature = np.zeros_like(key)
        by_feature[used] = summed
        embed = with_nothing(w["embed"]).take(ids, 0)
        styles = flat(embed).T @ d_told
        loss = -float((np.log(total[:, :, 0]) * real).sum() / real.sum())
        return loss, {"embed": by_feature[:-1], "query": flat(embed[:, -scored - 1:-1]).T @ d_asks,
                      "key": flat(embed).T @ d_keys, "value": styles @ w["out"].T, "out": w["value"].T @ styles,
                      "prior": d_logits.sum((0, 1))}

    def train(self, batches, rate: float = 0.01) -> list[float]:
        """Adam over ``batches`` of arguments for ``gradients``; the loss at each step."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step, batch in enumerate(batches, 1):
            loss, grads = self.gradients(*batch)
            losses.append(loss)
            for k, g in grads.items():
                mean[k] *= 0.9
                mean[k] += 0.1 * g
                square[k] *= 0.99
                square[k] += 0.01 * g * g
                spread = np.sqrt(square[k] / (1 - 0.99 ** step))
                spread += 1e-8
                self.weights[k] -= (rate / (1 - 0.9 ** step) * mean[k] / spread).astype(np.float32)
        return losses


def with_nothing(rows: np.ndarray) -> np.ndarray:
    """``rows`` and one of zeros."""
    return np.concatenate([rows, np.zeros_like(rows[:1])])


def flat(rows: np.ndarray) -> np.ndarray:
    """The rows of all windows below each other."""
    return rows.reshape(-1, rows.shape[-1])


def row_sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; for short rows a product with ones is faster than a sum."""
    return (rows @ np.ones(rows.shape[-1], rows.dtype))[..., None]


def sum_by(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in order, and the sum of the ``rows`` of each."""
    order = np.argsort(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids, kind="stable")
    ordered = ids[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.add.reduceat(np.ascontiguousarray(rows.take(order, 0).T), first, axis=1).T


def windows(sizes: np.ndarray, length: int, scored: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``sizes`` subwords that lie one after another.

    Returns places [window, length] and whether each is inside its text.  The last
    ``scored`` places of all windows cover every subword exactly once.
    """
    count = -(-sizes // scored)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    inside = (number * scored)[:, None] + np.arange(scored - length, scored)
    first = (np.cumsum(sizes) - sizes)[text][:, None]
    real = (inside >= 0) & (inside < sizes[text][:, None])
    return np.where(real, first + inside, 0), real
