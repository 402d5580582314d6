"""Scaled forward-backward recursions of linear chains, over many sequences at once.

The sequences of a batch are walked position by position, all of them in one
step, so the work per step is a small matrix product.
"""

from __future__ import annotations

import numpy as np


class Walk:
    """Order in which the positions of a batch of sequences are visited.

    ``at`` holds, for every visit, the position in the concatenated sequences,
    ``seq`` the sequence's rank by length, ``steps`` the slice of each step.
    """

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        falling = sizes[self.order]
        starts = (np.cumsum(sizes) - sizes)[self.order]
        longest = int(falling[0]) if len(falling) else 0
        live = np.searchsorted(-falling, -np.arange(longest), side="left")
        ends = np.cumsum(live)
        self.steps = list(zip((ends - live).tolist(), ends.tolist(), strict=True))
        step = np.repeat(np.arange(longest), live)
        self.seq = np.arange(len(step)) - np.repeat(ends - live, live)
        self.at = starts[self.seq] + step

    def per_sequence(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each visit by sequence, in the sequences' own order."""
        out = np.zeros(len(self.order))
        out[self.order] = np.bincount(self.seq, values, minlength=len(self.order))
        return out


def forward(weights: np.ndarray, walk: Walk, start: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward values and scales per visit; ``weights`` (visits x states) becomes the former.

    The logarithms of a sequence's scales sum up to that of its total weight.
    """
    scales, ones, last = np.empty(len(weights)), np.ones(len(start)), None
    for a, b in walk.steps:
        now = weights[a:b]
        now *= start if last is None else last[: b - a] @ step
        scales[a:b] = total = now @ ones
        now /= total[:, None]
        last = now
    return weights, scales


def backward(ahead: np.ndarray, scales: np.ndarray, weights: np.ndarray, walk: Walk,
             step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each state per visit, and expected counts of each pair of adjacent states.

    ``ahead`` and ``scales`` come from :func:`forward`; ``ahead`` becomes the posteriors.
    """
    pairs, later, reach = np.zeros_like(step), None, None
    for a, b in reversed(walk.steps):
        back = np.ones((b - a, len(step)))
        if later is not None:
            c, d = later
            onward = weights[c:d] * reach / scales[c:d, None]
            pairs += ahead[a : a + d - c].T @ onward
            back[: d - c] = onward @ step.T
        ahead[a:b] *= back
        later, reach = (a, b), back
    return ahead, pairs * step
