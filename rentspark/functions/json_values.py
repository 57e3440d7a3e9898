"""Parsers for loosely typed JSON, where any key may hold any type.

A document is parsed once into a struct of string tokens. On its own, this would conflate 5.9 with "5.9", true with
"true" and [] with "[]", and reformat 12.50 as 12.5. The affected values are therefore rewritten before parsing as
strings prefixed with a type marker, which the functions below interpret.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    json_object_keys,
    lit,
    regexp_replace,
    substr,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rentspark.functions.columns import ColumnOrName, as_column, decode
from rentspark.functions.numbers import integer, number

# Schemas for an object and an array whose members are all parsed as string tokens.
JSON_OBJECT_TYPE = MapType(StringType(), StringType())
JSON_ARRAY_TYPE = ArrayType(StringType())

# A Unicode noncharacter.
_TYPE_MARKER = chr(0xFDD0)

_STRING_CONTENT = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_VALUE_END = r"(?=\s*+[,}\]])"

_PLAIN_STRING = rf'"(?![\[{{{_TYPE_MARKER}]|\\u(?i:005b|007b|fdd0)){_STRING_CONTENT}"'
_PUNCTUATION_OR_NULL = r'(?>[^"\dtf-]+)'
_PLAIN_INTEGER = rf"(?:0|-?[1-9]\d{{0,17}}+){_VALUE_END}"
_KEY = rf'"{_STRING_CONTENT}"(?=\s*+:)'
_NUMBER_OR_BOOLEAN = r"true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Group 1 captures the text to leave unchanged. Group 2 or 3 captures the next value that needs a type marker.
_UP_TO_NEXT_MARKER = (
    rf"\G((?:{_PLAIN_STRING}|{_PUNCTUATION_OR_NULL}|{_PLAIN_INTEGER}|{_KEY})*+)"
    rf'(?:({_NUMBER_OR_BOOLEAN}){_VALUE_END}|"({_STRING_CONTENT})")'
)


def add_type_markers(body: ColumnOrName) -> Column:
    """Add type markers to JSON text so it can be parsed as string tokens. Invalid JSON stays invalid."""
    return regexp_replace(body, _UP_TO_NEXT_MARKER, f'$1"{_TYPE_MARKER}$2$3"')


def object_schema(*keys: str, **nested: DataType) -> StructType:
    """Build the schema for a JSON object, with `keys` as string tokens and `nested` as explicitly typed fields."""
    field_types = dict.fromkeys(keys, StringType()) | nested
    return StructType(
        [StructField(key, data_type) for key, data_type in field_types.items()]
    )


def object_array_schema(*keys: str, **nested: DataType) -> ArrayType:
    """Build the schema for a JSON array of objects."""
    return ArrayType(object_schema(*keys, **nested))


def missing_keys(body: ColumnOrName, keys: Iterable[str]) -> Column:
    """Return the `keys` missing from a JSON object string. A key with a null value counts as present."""
    return array_except(lit(list(keys)), json_object_keys(body))


def is_scalar(token: ColumnOrName) -> Column:
    """Check whether the token is a string, number or boolean, not an array or object. Null input returns null."""
    return ~substring(token, 1, 1).isin("[", "{")


def json_text(token: ColumnOrName) -> Column:
    """Return a string's value or the original text of a number or boolean, otherwise null."""
    token = as_column(token)
    return when(token.startswith(_TYPE_MARKER), _strip_marker(token)).when(
        is_scalar(token), token
    )


def json_number(token: ColumnOrName) -> Column:
    """Convert a number, boolean (1 or 0) or numeric string to a double."""
    token = as_column(token)
    raw_text = when(token.startswith(_TYPE_MARKER), _strip_marker(token)).otherwise(
        token
    )
    return coalesce(
        number(raw_text),
        decode(token, {f"{_TYPE_MARKER}true": 1.0, f"{_TYPE_MARKER}false": 0.0}),
    )


def json_integer(token: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Convert a number (truncated toward zero), boolean (1 or 0) or integer string to an integer."""
    token = as_column(token)
    marked_value = when(
        token.startswith(_TYPE_MARKER),
        try_variant_get(try_parse_json(_strip_marker(token)), "$", sql_type),
    )
    return coalesce(integer(token, sql_type), marked_value)


def json_typed(token: ColumnOrName, sql_type: str) -> Column:
    """Convert the token using the parser for `sql_type`."""
    if sql_type == "string":
        return json_text(token)
    return json_number(token) if sql_type == "double" else json_integer(token, sql_type)


def _strip_marker(token: Column) -> Column:
    return substr(token, lit(2))
