"""Hashes of byte buffers and comparisons of sets, vectorised with numpy.

A hash of the bytes ``[i, i + 2**k)`` is built by doubling: two neighbouring
hashes of half the length make one of the full length. All functions are pure
and depend only on the bytes, so equal strings hash alike in every task.
"""

from __future__ import annotations

import numpy as np

BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LEVEL_FACTORS = np.random.default_rng(7).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    return out


def doubling_hashes(data: np.ndarray, levels: int) -> list[np.ndarray]:
    """Hashes of all substrings of length 1, 2, 4, ... ``2**levels``, one array per length.

    Entry ``i`` of an array belongs to the substring starting at ``i``; arrays
    get shorter as substrings get longer, and are empty if none fits.
    """
    out = [BYTE_CODES[data]]
    for level in range(levels):
        step, last = 1 << level, out[-1]
        size = max(0, len(last) - step)
        out.append(last[:size] * LEVEL_FACTORS[level] + (last[step:] ^ (last[step:] >> np.uint64(31))))
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[: len(out) - span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def overlap_counts(owner: np.ndarray, value: np.ndarray, sets: int) -> np.ndarray:
    """How many values each two of ``sets`` sets have in common; ``value[i]`` is in set ``owner[i]``."""
    common = np.zeros((sets, sets), np.float32)  # exact: sums of ones far below 2**24
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    if not shared.any():
        return common
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1, width):
        first, last = np.searchsorted(column, [low, low + width])
        held = np.zeros((sets, min(width, int(column[-1]) + 1 - low)), np.float32)
        held[owner[first:last], column[first:last] - low] = 1
        common += held @ held.T
    return common


def reachable(near: np.ndarray) -> np.ndarray:
    """The first row that each row can reach through a symmetric matrix of links."""
    first = np.arange(len(near))
    while True:
        least = np.minimum(first, np.where(near, first[None, :], len(near)).min(axis=1))
        least = least[least]
        if (least == first).all():
            return first
        first = least
