"""Suffix sorting in two stages, and the repeated strings that it shows."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte array by the ``depth`` bytes that start there.

    A suffix is small if it sorts before the one that starts a byte later. Small suffixes are sorted
    directly. The others follow from a scan through the result, byte by byte: when a suffix gets
    its place, the one a byte longer goes to the next free place among those with its first byte.
    """
    n = len(data)
    change = data.astype(np.int16) - np.append(data[1:].astype(np.int16), -1)
    decided = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    large = change[decided] > 0
    small = np.flatnonzero(~large)
    padded = np.append(data, np.zeros(depth, np.uint8))
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[small]
    small = small[np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")]
    borders = np.searchsorted(data[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    found = []

    def place(block: np.ndarray, byte: int) -> np.ndarray:
        """Puts a finished block into the result and the longer suffixes in line; returns those due at once."""
        found.append(block)
        longer = block[block > 0] - 1
        longer = longer[large[longer]]
        first = data[longer]
        later = longer[first != byte]
        later = later[np.argsort(data[later], kind="stable")]
        firsts, starts = np.unique(data[later], return_index=True)
        for value, part in zip(firsts, np.split(later, starts[1:])):
            waiting[value].append(part)
        return longer[first == byte]

    for byte in range(256):
        block = np.concatenate(waiting[byte]) if waiting[byte] else small[:0]
        while len(block):
            block = place(block, byte)
        if borders[byte] < borders[byte + 1]:
            place(small[borders[byte]:borders[byte + 1]], byte)
    return np.concatenate(found)


def equal_groups(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A group number for each of ``starts``: equal if the ``length`` bytes from there on are."""
    chosen = np.full(len(data), -1)
    chosen[starts] = np.arange(len(starts))
    order = chosen[suffix_order(data, length)]
    order = order[order >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    group = np.zeros(len(starts), np.int64)
    last = 0
    for begin in range(0, len(order) - 1, 50_000):
        part = order[begin:begin + 50_001]
        # Neighbours in suffix order whose common prefix has the whole length.
        apart = (windows[starts[part[1:]]] != windows[starts[part[:-1]]]).any(axis=1)
        group[part[1:]] = last + np.cumsum(apart)
        last += int(apart.sum())
    return group
