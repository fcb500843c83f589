"""Fuzzy keys from the perfect binary Golay code of length 23.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. The
keys of a word are the indices of the codewords that it, or the word with any one
bit flipped, decodes to: one or six, its own first. Two words at most 2 bits apart
have a word in between that both reach by one flip, so they share a key; of two
words one bit apart, each has the other's own key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word's polynomial by the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """The error of weight 3 or less behind each syndrome."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)])
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    errors[syndrome(patterns)] = patterns
    return errors


@cache
def _near(width: int) -> np.ndarray:
    """Per syndrome, the differences to the codewords reached with up to one flip in the low ``width`` bits; -1 pads."""
    errors, size = _errors(), 1 << CHECK_BITS
    reached = [errors]
    for bit in range(width):
        flip = np.array([1 << bit])
        reached.append(errors[np.arange(size) ^ syndrome(flip)[0]] ^ flip)
    rows = [np.array(list(dict.fromkeys(row))) for row in np.stack(reached, axis=1).tolist()]
    near = np.full((size, max(map(len, rows))), -1, np.int64)
    for row, found in zip(near, rows, strict=True):
        row[: len(found)] = found
    return near


def keys(words: np.ndarray, width: int = LENGTH) -> np.ndarray:
    """One row of codeword indices (12 bits, -1 pads) per word of ``width`` used bits."""
    near = _near(width)[syndrome(words)]
    return np.where(near >= 0, (words[:, None] ^ near) >> CHECK_BITS, -1)
