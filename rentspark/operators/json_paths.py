"""List the path and type of every value, at any depth, in the JSON objects of a `body` column.

A path is '$' followed by '.key' for each object member and '[]' for each array level.
"""

import json
import re
import sys
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    isnull,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from rentspark.functions.columns import decode, evaluate_once, first_matching_label
from rentspark.operators.json_documents import with_variant

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Slightly below the nesting limit of Spark's JSON parser.
_MAX_PARSER_DEPTH = 990

_PATH_TYPES_SCHEMA = "array<struct<json_path string, json_type string>>"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(rf"({_STRING}|{_NUMBER}|true|false|null|[{{\[])|[^ \t\n\r]")
# JSON types by Spark type name and by a token's first character. Anything unlisted is a number.
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_path_types(df: DataFrame) -> DataFrame:
    """Replace `body` with `shape`, its distinct (json_path, json_type) pairs. Drop rows that are not JSON objects.

    Spark's parser rejects documents nested about 1,000 levels deep. Only rejected bodies with that many brackets
    fall back to Python. Their paths can be very long, so the fallback emits one row per pair.
    """
    # String values dominate body size but do not affect its shape. Group 1 keeps keys; group 2 empties values.
    stripped_body = regexp_replace(
        "body", rf'({_STRING})(?=\s*+:)|(?=(")){_STRING}', "$1$2$2"
    )
    bracket_count = regexp_count("body", lit(r"[\[{]"))
    parsed = with_variant(df, "root", stripped_body).drop("body")
    shallow = parsed.filter(_members(col("root")).isNotNull()).withColumn(
        "shape", evaluate_once(_collect_path_types("root"))
    )
    shallow = shallow.drop("root")
    rejected = with_variant(
        df.filter(bracket_count >= _MAX_PARSER_DEPTH), "root", stripped_body
    ).filter(isnull("root"))
    return shallow.union(
        rejected.drop("root").mapInArrow(_collect_deep_path_types, shallow.schema)
    )


def _members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _elements(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _collect_path_types(root_col: str) -> Column:
    """Collect distinct paths and types breadth-first, using the bracket count as an upper bound on depth."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        members = transform(
            map_entries(_members(parent.value)),
            lambda member: make_node(
                concat(parent.path, lit("."), member.key), member.value
            ),
        )
        elements = transform(
            _elements(parent.value),
            lambda x: make_node(concat(parent.path, lit("[]")), x),
        )
        return coalesce(members, elements, array())

    def get_path_type(node: Column) -> Column:
        container_checks = {
            "object": _members(node.value).isNotNull(),
            "array": _elements(node.value).isNotNull(),
        }
        scalar_type = decode(
            schema_of_variant(node.value), _SCALAR_TYPES, otherwise="number"
        )
        return struct(
            node.path, first_matching_label(container_checks, otherwise=scalar_type)
        )

    def visit_level(state: Column, _: Column) -> Column:
        found = array_union(
            state.found, transform(state.level, get_path_type).cast(_PATH_TYPES_SCHEMA)
        )
        next_state = struct(
            flatten(transform(state.level, get_children)).alias("level"),
            found.alias("found"),
        )
        return when(size(state.level) > 0, next_state).otherwise(state)

    initial = struct(get_children(make_node(lit("$"), col(root_col))), array())
    initial = initial.cast(
        f"struct<level array<struct<path string, value variant>>, found {_PATH_TYPES_SCHEMA}>"
    )
    levels = array_repeat(lit(0), regexp_count(to_json(root_col), lit(r"[\[{]")))
    return sort_array(aggregate(levels, initial, visit_level).found)


def _collect_deep_path_types(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, body in enumerate(batch["body"].to_pylist()):
            if not _is_object(body):
                continue
            other_columns = batch.slice(row_index, 1).drop_columns("body")
            seen = set()
            for segments, json_type in _iter_path_types(body):
                path = "$" + "".join(segments)
                if (
                    segments
                    and (dedup_key := (sha256(path.encode()).digest(), json_type))
                    not in seen
                ):
                    seen.add(dedup_key)
                    yield other_columns.append_column(
                        "shape",
                        pa.array([[{"json_path": path, "json_type": json_type}]]),
                    )


def _is_object(body: str) -> bool:
    try:
        return [json_type for _, json_type in _iter_path_types(body)][0] == "object"
    except ValueError:
        return False


def _iter_path_types(body: str) -> Iterator[tuple[list[str], str]]:
    """Yield the path segments and type of each value without recursion. Raise ValueError for invalid JSON."""
    segments = []
    bracket_stack = []
    expected = "value"
    can_close = False
    for match in _TOKEN.finditer(body):
        token, is_value = match[0], match[1] is not None
        if can_close and bracket_stack[-1:] == [token]:
            del segments[-1], bracket_stack[-1]
            expected = ","
        elif expected == "value" and is_value:
            yield segments, _TYPE_BY_FIRST_CHAR.get(token[0], "number")
            expected = {"{": "key", "[": "value"}.get(token, ",")
            can_close = True
            if token in ("{", "["):
                segments.append("[]")
                bracket_stack.append("}" if token == "{" else "]")
        elif expected == "key" and is_value and token.startswith('"'):
            segments[-1] = "." + json.loads(token).encode(errors="replace").decode()
            expected, can_close = ":", False
        elif token == expected and bracket_stack:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
            can_close = False
        else:
            raise ValueError(f"expected {expected} at {match.start()}")
    if bracket_stack or expected != ",":
        raise ValueError("the document is cut off")
