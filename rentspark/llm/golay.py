"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4096 codewords. Decoding a
word and all its one-bit neighbours yields either one or six codewords. Two words within distance 2 are both within
distance 1 of a common word, so they share a codeword (Berkovich and El-Qawasmeh, "Reversing the error-correction
scheme for a fault-tolerant indexing", 2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its size parameters.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS, _CHECK_BITS, _MOST_NEARBY = 23, 11, 6

# The three segments of a fingerprint, as (bit offset, bit width).
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for count in range(max_flips + 1)
        for positions in combinations(range(width), count)
    ]


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row of nearby codeword indices per word. A single codeword is repeated to fill its row."""
    return (words[:, None] ^ _correction_table()[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return one row of keys per fingerprint. Fingerprints within Hamming distance `max_distance` share a key.

    Each key combines a segment with the next one. Up to distance 2, at least one segment is identical, so it is matched
    exactly and the next fuzzily. At larger distances, two segments still differ by at most two bits each, and both are
    matched fuzzily. A row may contain duplicate keys.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments] if max_distance <= 2 else codewords
    )
    keys = [
        (index << _WORD_BITS | prefix[:, :, None]) << _WORD_BITS
        | codewords[(index + 1) % len(segments)][:, None, :]
        for index, prefix in enumerate(prefixes)
    ]
    return np.concatenate(keys, axis=1).reshape(len(fingerprints), -1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit) * (_GENERATOR_POLYNOMIAL << bit - _CHECK_BITS)
    return words


@cache
def _correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to the XOR masks that map a word to its nearby codewords."""
    error_patterns = np.array(bit_flip_masks(_WORD_BITS, 3))
    error_patterns = error_patterns[np.argsort(_syndromes(error_patterns))]
    neighbour_masks = np.array(bit_flip_masks(_WORD_BITS, 1))
    corrections = (
        neighbour_masks
        ^ error_patterns[_syndromes(error_patterns[:, None] ^ neighbour_masks)]
    )
    return np.array([np.resize(np.unique(row), _MOST_NEARBY) for row in corrections])
