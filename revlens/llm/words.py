"""Words and word hashes of many texts at once, as numpy arrays.

Texts are joined into one buffer of lower-cased UTF-8 bytes and handled in
slices of about `SLICE_BYTES`, so that memory follows the longest text, not
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

_codes = np.arange(256)
#: Bytes of words that end at ASCII white space only.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
WORD_BYTES = (((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A))
              | (_codes >= 0x80))


class Words(NamedTuple):
    """Words of consecutive texts. `first` has one more entry than there are texts."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray   # index of each text's first word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any of them can serve as a key."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_power_tables: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n bytes."""
    if not _power_tables or len(_power_tables[0]) < n:
        _power_tables.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _power_tables.append(np.cumprod(steps, dtype=np.uint64))
    return _power_tables


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about SLICE_BYTES together, each with its first index."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 1
        if size >= SLICE_BYTES:
            yield start, [t or b"" for t in texts[start:i + 1]]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, [t or b"" for t in texts[start:]]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts, A-Z in lower case, each followed by a line break; and where each starts."""
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that `inside` marks."""
    mask = inside[data]
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    if len(mask) and mask[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


def hash_stems(texts: list[bytes], inside: np.ndarray, lengths: list[int | None]) -> list[Words]:
    """64-bit hashes of each word's first bytes, for each length; None stands for the whole word."""
    data, starts = joined(texts)
    if not len(data):
        return [Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)) for _ in lengths]
    begin, end = spans(data, inside)
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    first = np.searchsorted(begin, starts)
    stop = [end if n is None else np.minimum(end, begin + n) for n in lengths]
    return [Words(mix((sums[e] - sums[begin]) * inverse[begin]), first) for e in stop]


def hash_words(texts: list[bytes], inside: np.ndarray) -> Words:
    """64-bit hashes of the words of each text, in order."""
    return hash_stems(texts, inside, [None])[0]


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive words, by the index of the first; shorter by k - 1."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)
