"""Prefix polynomial hashes over the bytes of a text, in numpy.

``prefix_hashes`` sums byte codes times powers of an odd base modulo 2**64.
The hash of any stretch of the text then takes one subtraction and one product,
so words, shingles and windows of a text are hashed without a Python loop.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def gap_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the bytes that separate words."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


SPACE = gap_table((0x20, 0x20), (0x09, 0x0D))

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            grown = np.full(size, base, dtype=np.uint64)
            grown[0] = 1
            _powers[i] = np.multiply.accumulate(grown)
    return _powers[0], _powers[1]


def byte_array(text: str | None, lower: bool = False) -> np.ndarray:
    """UTF-8 bytes of a text, null as empty; ``lower`` turns A-Z to a-z and nothing else."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``starts`` .. ``ends``, equal wherever the bytes are equal."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(data: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gaps[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, gaps: np.ndarray = SPACE) -> np.ndarray:
    starts, ends = word_bounds(data, gaps)
    return stretch_hashes(prefix_hashes(data), starts, ends)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    n = len(words) - length + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(length if n > 0 else 0):
        total = mix(total * np.uint64(BASE) + words[i : i + n])
    return total
