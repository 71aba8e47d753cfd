"""Binary Golay code: the codewords near a 23-bit word.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.
A word three bits away from it also has five codewords at four bits.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each single bit; by remainder: the nearest pattern, the five next ones."""
    bits = np.zeros(LENGTH, np.int64)
    for position in range(LENGTH):
        value = 1 << position
        for shift in range(position - 11, -1, -1):
            if value >> (shift + 11) & 1:
                value ^= GENERATOR << shift
        bits[position] = value
    nearest = np.zeros(2048, np.int64)
    next_ones = np.zeros((2048, 5), np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            remainder = int(np.bitwise_xor.reduce(bits[list(places)])) if places else 0
            pattern = sum(1 << place for place in places)
            if weight <= 3:
                nearest[remainder] = pattern
            else:
                next_ones[remainder, filled[remainder]] = pattern
                filled[remainder] += 1
    return bits, nearest, next_ones


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords near each word, and which of them count.

    Returns arrays of shape (n, 6): the nearest codeword first, then the five at
    four bits, which count only for words that are three bits off.
    """
    bits, nearest, next_ones = _tables()
    words = words.astype(np.int64)
    remainder = np.zeros_like(words)
    for position in range(LENGTH):
        remainder ^= (words >> position & 1) * bits[position]
    patterns = np.concatenate([nearest[remainder][:, None], next_ones[remainder]], axis=1)
    counts = np.ones(patterns.shape, bool)
    counts[:, 1:] = next_ones[remainder][:, :1] > 0
    return (words[:, None] ^ patterns) >> 11, counts
