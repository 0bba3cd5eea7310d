"""Edit distances of many pairs at once."""

from __future__ import annotations

import numpy as np


def within_edits(a: list[np.ndarray], b: list[np.ndarray], most: int) -> np.ndarray:
    """Whether each pair of sequences is at most ``most`` (up to 20) edits apart.

    Bit-parallel within a band: bit k of a word stands for the cell ``most``
    rows above the diagonal plus k, so one column of every pair's table costs
    a few operations on whole arrays.
    """
    swap = np.array([len(x) < len(y) for x, y in zip(a, b)], bool)
    a, b = [y if s else x for x, y, s in zip(a, b, swap)], [x if s else y for x, y, s in zip(a, b, swap)]
    long_, short = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    out = long_ - short <= most
    rows = np.flatnonzero(out)
    rows = rows[np.argsort(-short[rows], kind="stable")]
    if not len(rows):
        return out
    width = 3 * most + 2
    columns = int(short[rows[0]])
    tall = np.full((len(rows), columns + 2 * width), -1, np.int64)
    wide = np.full((len(rows), columns), -2, np.int64)
    for k, r in enumerate(rows):
        tall[k, most : most + len(a[r])] = a[r]
        wide[k, : len(b[r])] = b[r]
    one, shift = np.uint64(1), np.arange(width, dtype=np.uint64)
    plus = np.full(len(rows), sum(1 << k for k in range(most, width)), np.uint64)
    minus = np.zeros(len(rows), np.uint64)
    gap = long_[rows] - short[rows]
    distance, track = gap.copy(), (gap + most).astype(np.uint64)
    height = short[rows]
    for j in range(columns):
        n = int(np.searchsorted(-height, -j))  # pairs with more than j columns come first
        equal = ((tall[:n, j : j + width] == wide[:n, j : j + 1]).astype(np.uint64) << shift).sum(1, dtype=np.uint64)
        p, m = plus[:n], minus[:n]
        diagonal = (((equal & p) + p) ^ p) | equal | m
        up, down = m | ~(diagonal | p), diagonal & p
        distance[:n] += 1 - ((diagonal >> track[:n]) & one).astype(np.int64)
        next_ = diagonal >> one
        plus[:n], minus[:n] = down | ~(next_ | up), next_ & up
    out[rows] = distance <= most
    return out


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest edits between ``item`` and any part of ``text``, and where that part ends."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, x in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != x))
        new[0] = k
        row = np.minimum.accumulate(new - places) + places
    end = int(row.argmin())
    return int(row[end]), end
