"""Hashes of all runs of a fixed length in a sequence, and their winnowed anchors."""

from __future__ import annotations

import numpy as np

# An odd factor has an inverse modulo 2**64, so that prefix sums give every run's hash.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(factor: int, n: int) -> np.ndarray:
    factors = np.full(n, factor, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` symbols (64-bit hashes themselves), by start."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * _powers(FACTOR, len(symbols)), dtype=np.uint64)))
    hashes = (sums[length:] - sums[:n]) * _powers(INVERSE, n)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def second_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hashes like ``run_hashes`` that collide independently of them; both together make 128 bits."""
    return run_hashes((symbols ^ (symbols >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93), length)


def run_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, from those of runs that double in length."""
    count, span = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span :])


def anchored_runs(seeds: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: its hash, the first and the last window.

    ``seeds`` are hashes of all runs of ``seed`` symbols. A window's anchor is the smallest inside
    it, so equal windows have equal anchors.
    """
    anchors = run_minima(seeds, window - seed + 1)
    # A run ends where a smaller hash comes in or its anchor drops out.
    starts = np.ones(len(anchors), bool)
    starts[1:] = (anchors[1:] != anchors[:-1]) | (seeds[: len(anchors)][:-1] == anchors[:-1])
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(anchors)) - 1 if len(first) else first
    return anchors[first], first, last
