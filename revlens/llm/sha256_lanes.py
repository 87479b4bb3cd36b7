"""SHA-256 over whole 64-byte blocks, for many messages at once, with states that can be kept.

hashlib can copy a hash state but not store it. Here a state is 8 numbers that
fit a table, so that hashing can go on later and on another machine.
"""

from __future__ import annotations

from itertools import count, islice
from math import isqrt

import numpy as np

#: Lanes handled together, so that their words stay in the processor's cache.
LANES = 8192
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _cube_root(n: int) -> int:
    """The whole part of n's cube root."""
    root = round(n ** (1 / 3))
    while root ** 3 > n:
        root -= 1
    while (root + 1) ** 3 <= n:
        root += 1
    return root


_PRIMES = list(islice((n for n in count(2) if all(n % d for d in range(2, isqrt(n) + 1))), 64))
#: The first 32 bits of the fractions of the primes' cube roots, and of the first eight square roots.
_ROUND = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES], np.uint32)
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)


def _turn(x: np.ndarray, *bits: int) -> np.ndarray:
    """x turned right by each number of bits, combined by exclusive or."""
    out = None
    for n in bits:
        turned = (x >> np.uint32(n)) | (x << np.uint32(32 - n))
        out = turned if out is None else out ^ turned
    return out


def _add_block(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    words = list(np.ascontiguousarray(blocks.view(">u4").astype(np.uint32).T))
    for t in range(16, 64):
        early, late = words[t - 15], words[t - 2]
        words.append(words[t - 16] + (_turn(early, 7, 18) ^ (early >> np.uint32(3)))
                     + words[t - 7] + (_turn(late, 17, 19) ^ (late >> np.uint32(10))))
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for word, constant in zip(words, _ROUND):
        first = h + _turn(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + constant + word
        second = _turn(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], 1)


def add_block(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block (n, 64 bytes) each."""
    parts = [_add_block(states[i:i + LANES], np.ascontiguousarray(blocks[i:i + LANES]))
             for i in range(0, len(states), LANES)]
    return np.concatenate(parts) if parts else states


def finish(states: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Digests as lower-case hexadecimal text (n, 64 bytes) of messages of so many whole blocks."""
    last = np.zeros((len(states), 64), np.uint8)
    last[:, 0] = 0x80
    last[:, 56:] = (n_blocks.astype(np.int64) * 512).astype(">i8").view(np.uint8).reshape(-1, 8)
    digest = add_block(states, last).astype(">u4").view(np.uint8).reshape(-1, 32)
    return _HEX[np.stack([digest >> 4, digest & 15], 2)].reshape(-1, 64)
