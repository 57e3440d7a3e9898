"""Statistical randomness tests that distinguish generated keys from words and identifiers.

A token is interpreted in the smallest encoding that could have produced it. Each test returns a z-score that is
approximately standard normal if the symbols were drawn uniformly and independently.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Minimum per-symbol deviation of human-written text from randomness, measured as the sum of squared z-scores.
ORDINARY_DEVIATION = 0.6


@dataclass(frozen=True)
class Encoding:
    """An alphabet, divided into character classes such as digits and uppercase letters."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def values(self) -> dict[str, int]:
        """The numeric value of each symbol."""
        return {symbol: value for value, symbol in enumerate("".join(self.classes))}

    @cached_property
    def class_of(self) -> dict[str, int]:
        """The character class index of each symbol."""
        return {
            symbol: index
            for index, symbols in enumerate(self.classes)
            for symbol in symbols
        }

    @cached_property
    def shares(self) -> list[float]:
        """The fraction of the alphabet in each character class."""
        return [len(symbols) / len(self.values) for symbols in self.classes]


# Common text encodings for keys, smallest alphabet first.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("upper hex", (digits, "ABCDEF")),
    Encoding("base32", ("234567", ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("upper base36", (digits, ascii_uppercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (digits + "+/", ascii_uppercase, ascii_lowercase)),
    Encoding("base64url", (digits + "-_", ascii_uppercase, ascii_lowercase)),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding containing all the token's symbols, if any. Plain numbers and words return None."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (encoding for encoding in ENCODINGS if symbols <= encoding.values.keys()), None
    )


def symbol_uniformity(token: str, encoding: Encoding) -> float:
    """Return the chi-squared z-score of the symbol counts. The mean and variance are exact, even for short tokens."""
    length = len(token)
    alphabet_size = len(encoding.values)
    statistic = (
        alphabet_size / length * sum(count**2 for count in Counter(token).values())
        - length
    )
    return (statistic - (alphabet_size - 1)) / math.sqrt(
        2 * (alphabet_size - 1) * (1 - 1 / length)
    )


def class_uniformity(token: str, encoding: Encoding) -> float:
    """Return the chi-squared z-score of the character class counts, using the Wilson-Hilferty cube root transform."""
    counts = Counter(encoding.class_of[symbol] for symbol in token)
    expected = [len(token) * share for share in encoding.shares]
    statistic = sum(
        (counts[index] - mean) ** 2 / mean for index, mean in enumerate(expected)
    )
    degrees_of_freedom = len(expected) - 1
    variance = 2 / (9 * degrees_of_freedom)
    return (math.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(
        variance
    )


def runs(token: str, encoding: Encoding) -> float:
    """Return the z-score of the number of runs of symbols in the same character class."""
    p_same_pair, p_same_triple = (
        sum(share**power for share in encoding.shares) for power in (2, 3)
    )
    n_pairs = len(token) - 1
    transitions = sum(
        encoding.class_of[left] != encoding.class_of[right]
        for left, right in pairwise(token)
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (transitions - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)


def serial_correlation(token: str, encoding: Encoding) -> float:
    """Return the z-score of the lag-1 autocorrelation of the symbol values."""
    size = len(encoding.values)
    centred = (encoding.values[symbol] - (size - 1) / 2 for symbol in token)
    return (
        sum(left * right for left, right in pairwise(centred))
        * 12
        / (size**2 - 1)
        / math.sqrt(len(token) - 1)
    )


RANDOMNESS_TESTS = (symbol_uniformity, class_uniformity, runs, serial_correlation)


def ordinary_p_value(token: str) -> float | None:
    """Return the probability that ordinary text of this length looks as random as `token`, or None if no encoding fits.

    Randomness tests have little power on short tokens, so the null hypothesis is that the token is ordinary text. The
    sum of squared z-scores is then noncentral chi-squared, with a noncentrality that grows with length. Sankaran's
    approximation gives the lower tail.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    shift = (len(RANDOMNESS_TESTS) - 1) / 2
    observed = math.sqrt(
        max(sum(test(token, encoding) ** 2 for test in RANDOMNESS_TESTS) - shift, 0)
    )
    expected = math.sqrt(ORDINARY_DEVIATION * len(token) + shift)
    return math.erfc((expected - observed) / math.sqrt(2)) / 2
