"""The cutting-stock problem by column generation.

Pieces come in a few hundred sizes with a count each.  A pattern is a set of pieces that fits
into one sequence.  A linear program chooses how often to use each pattern; a knapsack over
its dual prices proposes the next pattern, until none would help.  The size of the problem
depends on the number of sizes alone, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern with the highest total price (an unbounded knapsack)."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    packs = []
    for i in np.flatnonzero(prices > 1e-12):
        copies = 1
        while copies * sizes[i] <= capacity:
            weight = int(copies * sizes[i])
            offer = value[:-weight] + copies * prices[i]
            better = offer > value[weight:] + 1e-12
            if better.any():
                value[weight:][better] = offer[better]
                last[weight:][better] = len(packs)
            packs.append((i, copies, weight))
            copies *= 2
    pattern, room = np.zeros(len(sizes), np.int64), int(np.argmax(value))
    while last[room] >= 0:
        i, copies, weight = packs[last[room]]
        pattern[i] += copies
        room -= weight
    return float(prices @ pattern), pattern


def longest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern filled with the longest pieces left that still fit."""
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for i in np.flatnonzero(left > 0)[::-1]:
        pattern[i] = min(np.ceil(left[i]), room // sizes[i])
        room -= pattern[i] * sizes[i]
    return pattern


def _exchange(inverse: np.ndarray, change: np.ndarray, leaves: int) -> None:
    """Updates the inverse of a matrix for a new column at `leaves`; `change` is the inverse times that column."""
    row = inverse[leaves] / change[leaves]
    inverse -= np.outer(change, row)
    inverse[leaves] = row


def relaxed_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, in fractions, to place exactly `counts` pieces.

    Starts from longest-first patterns, each of which uses up a size, and stops when the
    number of sequences is proven to be within `gap` of the least possible.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used, left = np.zeros(len(sizes)), counts.astype(float)
    while (left > 1e-9).any():
        pattern = longest_first(sizes, np.where(left > 1e-9, left, 0), capacity)
        times = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        ends = int(np.argmin(times))
        patterns[:, ends], used[ends] = pattern, times[ends]
        _exchange(inverse, (inverse * pattern).sum(axis=1), ends)
        left = np.maximum(left - pattern * times[ends], 0)
        left[ends] = 0
    least = sizes @ counts / capacity
    while used.sum() > (1 + gap) * least:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, capacity)
        least = max(least, used.sum() / value)
        change = (inverse * pattern).sum(axis=1)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratio))
        if value <= 1 + 1e-9 or not np.isfinite(ratio[leaves]):
            break
        used = np.maximum(used - ratio[leaves] * change, 0)
        used[leaves] = ratio[leaves]
        patterns[:, leaves] = pattern
        _exchange(inverse, change, leaves)
    return patterns.astype(np.int64), used


def cut_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, number of sequences) that place every piece once; `sizes` ascend and none exceeds `capacity`."""
    counts = counts.astype(np.int64)
    held = np.flatnonzero(counts)
    chosen: list[tuple[np.ndarray, int]] = []
    left = counts.copy()

    def use(pattern: np.ndarray, times: int) -> None:
        if times > 0:
            chosen.append((pattern, times))
            left[:] -= pattern * times

    if len(held):
        patterns, used = relaxed_patterns(sizes[held], counts[held].astype(float), capacity)
        for column, times in zip(patterns.T, np.floor(used + 1e-9).astype(np.int64), strict=True):
            pattern = np.zeros(len(sizes), np.int64)
            pattern[held] = column
            fits = left[held][column > 0] // column[column > 0]
            use(pattern, min(int(times), int(fits.min(initial=times))))
    # What rounding down leaves over is placed longest first.
    while left.any():
        pattern = longest_first(sizes, left, capacity)
        use(pattern, int((left[pattern > 0] // pattern[pattern > 0]).min()))
    return chosen
