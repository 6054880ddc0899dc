"""Fingerprints of any stretch of a run of bytes, in constant time each after one pass over the bytes."""

from __future__ import annotations

import numpy as np

_CODES = np.random.default_rng(1).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Polynomial fingerprints (64 bits); equal stretches have equal ones, wherever they lie and whoever computes them."""

    def __init__(self) -> None:
        self.up = self.down = self.total = np.empty(0, np.uint64)

    def read(self, data: np.ndarray) -> None:
        self.read_codes(_CODES[data])

    def read_codes(self, codes: np.ndarray) -> None:
        """Take in symbols of any alphabet, each given as a random 64-bit number of its own."""
        if len(codes) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(codes) + 1), _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=self.total[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.total[ends] - self.total[starts]) * self.down[: len(self.total)][starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))
