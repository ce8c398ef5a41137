"""Vectorised hashing of words and word shingles in UTF-8 text.

Runs inside Python tasks, on a list of documents at a time. Short texts are
hashed together and long ones in slices, so numpy always works on arrays of
about a megabyte. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 19
_U64 = np.uint64
_WORD_MULT = 0x9E3779B97F4A7C15
_SHINGLE_MULT = 0xD1342543DE82EF95


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def powers(mult: int, n: int) -> np.ndarray:
    """mult ** 0 .. mult ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), _U64(mult), dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


BYTE_CODES = mix64(np.arange(1, 257, dtype=_U64))
_POWERS = powers(_WORD_MULT, SLICE_BYTES + 1)
_INVERSES = powers(pow(_WORD_MULT, -1, 1 << 64), SLICE_BYTES + 1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def _words_of_slice(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in at most SLICE_BYTES bytes; A-Z count as a-z."""
    edges = np.zeros(len(part) + 2, dtype=bool)
    edges[1:-1] = ~_BLANK[part]
    edges = np.flatnonzero(edges[1:] != edges[:-1])
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(part) + 1, dtype=_U64)
    np.cumsum(_LOWER_CODES[part] * _POWERS[: len(part)], out=sums[1:])
    return first, mix64((sums[last] - sums[first]) * _INVERSES[first] + (last - first).astype(_U64))


def _words_of_long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of a text longer than a slice, cut at blanks."""
    found, start = [], 0
    while start < len(data):
        part = data[start : start + SLICE_BYTES]
        if start + len(part) < len(data):
            blanks = np.flatnonzero(_BLANK[part])
            if len(blanks):
                part = part[: blanks[-1] + 1]
            else:  # a word longer than a slice: hash its pieces, then their sequence
                rest = _BLANK[data[start:]]
                stop = start + (int(rest.argmax()) if rest.any() else len(rest))
                pieces = [_words_of_slice(data[i : min(i + SLICE_BYTES, stop)])[1] for i in range(start, stop, SLICE_BYTES)]
                total = np.zeros(1, dtype=_U64)
                for piece in pieces:
                    total = mix64(total * _U64(_SHINGLE_MULT) + piece)
                found.append(total)
                start = stop
                continue
        found.append(_words_of_slice(part)[1])
        start += len(part)
    return np.concatenate(found)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1 if size else 0, dtype=_U64)
    for i in range(size):
        total = total * _U64(_SHINGLE_MULT) + words[i : i + len(total)]
    return mix64(total)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles.

    Words are runs of characters other than space and the control characters
    from tab to carriage return; A-Z count as a-z. A text with fewer words than
    ``size`` has its whole word sequence as its one shingle; a text without
    words has none.
    """
    group: list[bytes] = []
    held = 0
    for text in texts:
        data = utf8(text)
        if held + len(data) + 1 > SLICE_BYTES:
            yield from _sets_of_group(group, size)
            group, held = [], 0
        if len(data) >= SLICE_BYTES:
            yield _distinct(_shingles(_words_of_long_text(np.frombuffer(data, dtype=np.uint8)), size))
        else:
            group.append(data)
            held += len(data) + 1
    yield from _sets_of_group(group, size)


def _sets_of_group(group: list[bytes], size: int) -> Iterator[np.ndarray]:
    if not group:
        return
    starts, words = _words_of_slice(np.frombuffer(b"\n".join(group), dtype=np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(data) + 1 for data in group]))
    runs = _shingles(words, size) if len(words) >= size else words[:0]
    begin = 0
    for end in ends.tolist():
        yield _distinct(runs[begin : end - size + 1] if end - begin >= size else _shingles(words[begin:end], size))
        begin = end


def signature(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Minimum of each of ``len(multipliers)`` hash functions over a non-empty set of 64-bit hashes."""
    low, high = values.astype(np.uint32), (values >> _U64(32)).astype(np.uint32)
    best = np.full(len(multipliers), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        hashed = low[at : at + 1024, None] * multipliers
        hashed ^= high[at : at + 1024, None]
        hashed *= np.uint32(0x9E3779B1)
        np.minimum(best, hashed.min(axis=0), out=best)
    return best
