"""Run-length grammars by recompression, and the longest common extensions that they answer.

A sequence of symbols is compressed in turns.  Block compression replaces each
run of one symbol by a new symbol; pair compression splits the symbols into two
sides and replaces each pair that goes from the left side to the right.  Equal
stretches are compressed alike but for their ends, so two positions are compared
by climbing from level to level while their symbols agree, and stepping down
again where they differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """One compressed form of the sequence.

    ``up`` has each symbol's place on the next level, ``down`` each next-level
    symbol's first place here, and one more entry for the end.
    """

    symbols: np.ndarray
    up: np.ndarray
    down: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(self.symbols[::-1], len(self.down) - 2 - self.up[::-1], len(self.symbols) - self.down[::-1], self.blocks)


def _named(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    distinct, names = np.unique(keys, return_inverse=True)
    return names + first, first + len(distinct)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of a sequence of non-negative numbers, down to one symbol."""
    levels: list[Level] = []
    fresh = int(symbols.max(initial=0)) + 1
    sides = np.random.default_rng(0)
    blocks = True
    while len(symbols) > 1:
        if blocks:
            joins = symbols[1:] == symbols[:-1]
        else:
            right = (symbols * (int(sides.integers(1 << 62)) | 1)) >> 40 & 1 == 1
            joins, back = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
            if np.count_nonzero(back) > np.count_nonzero(joins):
                joins = back
        if joins.any():
            heads = np.concatenate(([True], ~joins))
            down = np.append(np.flatnonzero(heads), len(symbols))
            above = symbols[down[:-1]]
            sizes = np.diff(down)
            made = np.flatnonzero(sizes > 1)
            second = sizes[made] if blocks else symbols[down[made] + 1]
            above[made], fresh = _named(above[made] * (int(second.max()) + 1) + second, fresh)
            levels.append(Level(symbols, np.cumsum(heads) - 1, down, blocks))
            symbols = above
        blocks = not blocks
    return levels


def extend(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length of the longest common stretch that begins at ``i`` and at ``j``, for many different pairs at once.

    The sequence must hold symbols that occur once, so that no stretch reaches its end.
    """
    start, waiting, who = i, [], np.arange(len(i))
    for level in levels:
        same = level.symbols[i] == level.symbols[j]
        over, over_i, over_j = who[~same], i[~same], j[~same]
        who, i, j = who[same], i[same], j[same]
        # Inside a block or pair: walk to its end, which both reach at once unless the blocks' rests differ.
        up_i, up_j = level.up[i], level.up[j]
        inside = (level.down[up_i] != i) | (level.down[up_j] != j)
        rest_i, rest_j = level.down[up_i + 1] - i, level.down[up_j + 1] - j
        step = np.where(inside, np.minimum(rest_i, rest_j), 0)
        i, j = i + step, j + step
        stop = inside & (rest_i != rest_j)
        waiting.append((np.concatenate((over, who[stop])), np.concatenate((over_i, i[stop])), np.concatenate((over_j, j[stop]))))
        who, i, j = who[~stop], level.up[i[~stop]], level.up[j[~stop]]
    for level, (met, met_i, met_j) in zip(reversed(levels), reversed(waiting), strict=True):
        # Different symbols above: their parts agree in the shorter block, or in the first of a pair.
        first_i, first_j = level.down[i], level.down[j]
        common = np.minimum(level.down[i + 1] - first_i, level.down[j + 1] - first_j) if level.blocks else 1
        step = np.where(level.symbols[first_i] == level.symbols[first_j], common, 0)
        who = np.concatenate((who, met))
        i, j = np.concatenate((first_i + step, met_i)), np.concatenate((first_j + step, met_j))
    length = np.empty(len(start), np.int64)
    length[who] = i
    return length - start
