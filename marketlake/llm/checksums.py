"""Masked CRC-32C checksums of many byte strings at once, in numpy.

A CRC is linear: each byte adds a value that depends only on the byte and its
distance from the end. The values of a block are looked up together, and blocks are then
moved to their distance from the end in steps of doubled length.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, bits reversed
MASK_DELTA = 0xA282EAD8  # added to stored checksums, so that data may hold checksums itself
BLOCK = 64
BLOCKS_AT_ONCE = 1 << 14
ALL_ONES = np.uint32(0xFFFFFFFF)


def _byte_values() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(POLYNOMIAL), values >> 1)
    return values


LAST_BYTE = _byte_values()


def _one_byte_on(states: np.ndarray) -> np.ndarray:
    return (states >> 8) ^ LAST_BYTE[states & 0xFF]


def _block_table() -> np.ndarray:
    """Value of every byte at every place of a block."""
    rows = [LAST_BYTE]
    for _ in range(BLOCK - 1):
        rows.append(_one_byte_on(rows[-1]))
    return np.stack(rows[::-1])


BLOCK_TABLE, PLACES = _block_table(), np.arange(BLOCK)


def _move(states: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """States after as many zero bytes as ``steps``, a table for each of their four bytes, stands for."""
    moved = steps[0][states & 0xFF]
    for i in range(1, 4):
        moved ^= steps[i][(states >> (8 * i)) & 0xFF]
    return moved


def _first_steps() -> np.ndarray:
    states = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK):
        states = _one_byte_on(states)
    return states


_steps = [_first_steps()]  # for one block, two, four, ...


def masked_checksums(strings: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each byte string."""
    if not strings:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.array([len(s) for s in strings])
    ends = np.cumsum(np.maximum(-(-lengths // BLOCK), 1))
    data = np.zeros(ends[-1] * BLOCK, dtype=np.uint8)  # zeros in front change nothing
    for string, end in zip(strings, (ends * BLOCK).tolist()):
        start = end - len(string)
        data[start:end] = np.frombuffer(string, dtype=np.uint8)
        data[start : min(start + 4, end)] ^= 0xFF  # a checksum starts from four bytes of ones
    blocks = data.reshape(-1, BLOCK)
    values = np.empty(len(blocks), dtype=np.uint32)
    for i in range(0, len(blocks), BLOCKS_AT_ONCE):
        part = BLOCK_TABLE[PLACES, blocks[i : i + BLOCKS_AT_ONCE]]
        values[i : i + BLOCKS_AT_ONCE] = np.bitwise_xor.reduce(part, axis=1)
    sizes = np.diff(ends, prepend=0)
    behind = np.repeat(ends, sizes) - 1 - np.arange(len(blocks))
    for i in range(int(behind.max()).bit_length()):
        if i == len(_steps):
            _steps.append(_move(_steps[-1], _steps[-1]))
        far = np.flatnonzero(behind >> i & 1)
        values[far] = _move(values[far], _steps[i])
    unused = ALL_ONES >> (8 * np.minimum(lengths, 4)).astype(np.uint64)  # of these four, behind shorter strings
    crc = (np.bitwise_xor.reduceat(values, ends - sizes) ^ unused ^ ALL_ONES).astype(np.uint32)
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)
