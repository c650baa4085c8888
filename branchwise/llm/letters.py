"""Texts as arrays of small letter numbers, for models over character n-grams."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 to 255 for its lower-case form.

    Latin letters with and without accents get numbers of their own; the letters
    of other scripts share the numbers.
    """
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low if low < 256 else 1 + low % 255
    return table


def letters(text: str) -> np.ndarray:
    """Letter numbers of a text between two 0s; each run of other characters becomes one 0."""
    numbers = letter_table()[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    stays = numbers != 0
    stays[1:] |= numbers[:-1] != 0
    stays[0] = True
    return numbers[stays]


def ngrams(numbers: np.ndarray, n: int) -> np.ndarray:
    """Each n-gram (n up to 8) as one unsigned number, 8 bits a letter."""
    count = len(numbers) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64 if n > 4 else np.uint32)
    wide = numbers.astype(np.uint64 if n > 4 else np.uint32)
    out = wide[:count].copy()
    for i in range(1, n):
        out <<= 8
        out |= wide[i : i + count]
    return out
