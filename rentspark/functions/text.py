"""Column functions for trimming, extracting and matching text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
)

from rentspark.functions.columns import ColumnOrName, any_of, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Title keywords indicating that a flat is only offered in exchange for another.
SWAP_WORDS = ("tausch", "swap")

# Skip single ASCII spaces, which avoids nearly all replacements.
_IRREGULAR_WHITESPACE = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return ~as_column(text).rlike(r"\P{IsWhite_Space}")


def first_token(text: ColumnOrName) -> Column:
    """Return the substring before the first ASCII space."""
    return substring_index(text, " ", 1)


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return F.trim(regexp_replace(lower(text), _IRREGULAR_WHITESPACE, " "))


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words as a case-sensitive substring."""
    return any_of(text.contains(word) for word in words)


def mentions_swap(title: ColumnOrName) -> Column:
    """Check whether the title contains a swap keyword, ignoring case. Null input returns null."""
    return as_column(title).rlike("(?iu)" + "|".join(SWAP_WORDS))


def digest(text: ColumnOrName) -> Column:
    """Compute a 32-byte SHA-256 digest so that full texts can be compared without shuffling them."""
    return unhex(sha2(text, 256))
