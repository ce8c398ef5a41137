"""Content-defined blocks of text whose repeats give away every long repeated string.

A *window* is a string of ``length`` bytes. The smallest hash among the
fixed-size strings, or *seeds*, inside a window depends only on the window's bytes, so
equal windows, wherever they stand, have equal smallest hashes. A block is a
maximal run of window starts with the same smallest hash, its *key*.
"""

from __future__ import annotations

import numpy as np

from navpulse.llm.shingles import BYTE_CODES, mix64, powers

SLICE_BYTES = 1 << 20
_U64 = np.uint64
_MULT = 0xC2B2AE3D27D4EB4F
_POWERS = powers(_MULT, SLICE_BYTES + 4097)
_INVERSES = powers(pow(_MULT, -1, 1 << 64), SLICE_BYTES + 4097)


def prefix_sums(part: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring of ``part`` follows; see ``substring_hashes``."""
    sums = np.zeros(len(part) + 1, dtype=_U64)
    np.cumsum(BYTE_CODES[part] * _POWERS[: len(part)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mix64((sums[stop] - sums[start]) * _INVERSES[start] + (stop - start).astype(_U64))


def all_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all substrings of ``length`` bytes, in order."""
    n = len(sums) - length
    return mix64((sums[length:] - sums[:n]) * _INVERSES[:n] + _U64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
