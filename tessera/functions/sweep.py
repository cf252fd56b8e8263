"""Pairs of boxes that touch, in memory that grows with their number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Pairs looked at together.
BLOCK = 1 << 20


def touching_boxes(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays (i, j) of the boxes (n, 2 corners each) that share a point, a block at a time.

    Boxes stand side by side in horizontal strips, each swept from left to right. A pair comes once in either order,
    or several times if both boxes reach through several strips."""
    if not len(low):
        return
    low, high = low - low.min(axis=0), high - low.min(axis=0)
    strip = 2 * (high[:, 1] - low[:, 1]).mean() or 1.0
    first = np.floor(low[:, 1] / strip).astype(np.int64)
    times = np.floor(high[:, 1] / strip).astype(np.int64) - first + 1
    who = np.repeat(np.arange(len(low)), times)
    row = first[who] + np.arange(len(who)) - np.repeat(np.cumsum(times) - times, times)
    width = 2 * high[:, 0].max() or 1.0
    order = np.argsort(row * width + low[who, 0], kind="stable")
    who, row = who[order], row[order]
    # the key of a box's right side is rounded up, lest a touch be lost
    start_key = row * width + low[who, 0]
    end_key = np.nextafter(row * width + high[who, 0], np.inf)
    reach = np.searchsorted(start_key, end_key, side="right") - np.arange(len(who)) - 1
    start, total = 0, np.cumsum(reach)
    while start < len(who):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + BLOCK, side="right")))
        count = reach[start:end]
        i = np.repeat(np.arange(start, end), count)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
        i, j = who[i], who[j]
        near = ((low[i] <= high[j]) & (low[j] <= high[i])).all(axis=1)
        yield i[near], j[near]
        start = end
