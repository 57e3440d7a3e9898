"""Helpers for parsing JSON and casting its values to strings, floats and integers."""

import json
import math
import re
import sys
from decimal import Decimal

# Python treats these four control characters as whitespace, but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(sys.maxunicode))
    if char.isspace() and char not in _SEPARATORS
)


class RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def parse_object(body):
    """Parse `body` into a dict, or return None if it is not a valid JSON object."""
    try:
        document = json.loads(
            body or "",
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get(value, *keys):
    """Return the nested value at `keys`, or None if a key is missing or its parent is not an object."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def list_or_empty(value):
    return value if isinstance(value, list) else []


def trim(value):
    return None if value is None else value.strip(WHITE_SPACE)


def text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def number(value):
    if isinstance(value, bool):
        return float(value)
    if not isinstance(value, str) or not re.fullmatch(r"[+\-.0-9a-zA-Z]+", trim(value)):
        return None
    try:
        return float(trim(value))
    except ValueError:
        return None


def integer(value, bits=64):
    if isinstance(value, bool | RawJsonNumber):
        parsed = int(Decimal(value))
    elif isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", trim(value)):
        parsed = int(trim(value))
    else:
        return None
    return parsed if -(2 ** (bits - 1)) <= parsed < 2 ** (bits - 1) else None


def is_finite(value):
    return value is not None and math.isfinite(value)


def contains_any(value, *substrings):
    return value is not None and any(substring in value for substring in substrings)
