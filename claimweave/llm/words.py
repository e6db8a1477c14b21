"""Hashing the words of a text with numpy.

A word's hash is a sum over its bytes, each byte's number times a power of an
odd factor; running sums over the whole text give every word at once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15
# Bytes hashed at once; a longer word is hashed on its own.
BLOCK = 1 << 18
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(inverse: bool) -> np.ndarray:
    factor = pow(_FACTOR, -1, 1 << 64) if inverse else _FACTOR
    row = np.full(BLOCK + 1, factor, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: bytes, separators: np.ndarray = WHITE) -> np.ndarray:
    """A 64-bit hash for each run of bytes that are no separators, in order."""
    raw, found, at = np.frombuffer(data, np.uint8), [np.empty(0, np.uint64)], 0
    while at < len(raw):
        block = raw[at:at + BLOCK]
        if at + BLOCK < len(raw):
            gaps = np.flatnonzero(separators[block])
            if not len(gaps):
                after = np.flatnonzero(separators[raw[at:]])
                end = at + int(after[0]) if len(after) else len(raw)
                found.append(np.array([xxhash.xxh64_intdigest(raw[at:end].tobytes())], np.uint64))
                at = end
                continue
            block = block[:gaps[-1] + 1]
        edges = np.diff(np.concatenate(([True], separators[block], [True])).view(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTES[block] * _powers(False)[:len(block)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _powers(True)[starts]))
        at += len(block)
    return np.concatenate(found)


def window_hashes(hashes: np.ndarray, width: int, factor: int = _FACTOR) -> np.ndarray:
    """Hash of each ``width`` consecutive numbers; empty if there are fewer.

    Windows of doubling widths are joined, so the work grows with the
    logarithm of ``width``.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, covered, block, step = np.zeros(count, np.uint64), 0, hashes, 1
    while True:
        power = np.uint64(pow(factor, step, 1 << 64))
        if width & step:
            out = out * power + block[covered:covered + count]
            covered += step
        if covered == width:
            return mix(out)
        block = block[:-step] * power + block[step:]
        step *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive numbers; empty if there are fewer."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:count], values[width - step:width - step + count])
