"""Words of a text and hashes of word runs, as numpy arrays.

Words are runs of bytes other than space and the control characters tab to
carriage return.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(11)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Powers of the base and of its inverse, as far as a text has needed them.
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    while len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            have = _powers[name]
            _powers[name] = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x *= _STEP
    return x ^ (x >> np.uint64(32))


def spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text; ``lower`` reads A-Z as a-z."""
    starts, ends = spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    numbers = np.frombuffer(data, np.uint8)
    up, down = _upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[numbers] if lower else numbers] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += words[i : i + count]
    return mix(out)


def shingle_set(text: str, length: int) -> np.ndarray:
    """Distinct hashes of the runs of ``length`` words in lower case, or of all words where there are fewer."""
    words = word_hashes(text.encode(), lower=True)
    return np.unique(run_hashes(words, min(length, max(1, len(words)))))
