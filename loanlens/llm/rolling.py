"""64-bit hashes of any slices of a byte or code-point array, from one running sum."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_tables = {"up": np.ones(1, "u8"), "down": np.ones(1, "u8")}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_tables["up"]) < n:
        size = max(n, 1 << 16, 2 * len(_tables["up"]))
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, "u8")
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"], _tables["down"]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHashes:
    """Hashes of slices of ``values``: equal slices have equal hashes wherever they lie."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, "u8")
        np.cumsum((values.astype("u8") + np.uint64(1)) * up[:len(values)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self._sums[end] - self._sums[start]) * self._down[start]
                        + (end - start).astype("u8"))

    def every(self, width: int) -> np.ndarray:
        """The hash of each slice of ``width`` values, by its start."""
        n = len(self._sums) - width
        return scramble((self._sums[width:] - self._sums[:n]) * self._down[:n] + np.uint64(width))
