"""Parse the JSON documents in a `body` column."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from rentspark.functions.columns import ColumnOrName, evaluate_once
from rentspark.functions.json_values import object_schema, add_type_markers
from rentspark.session import set_defaults

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Randomised so that it cannot collide with a key in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"


def with_tokens(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `body` into a `tokens` column with the given schema, for the readers in `functions.json_values`."""
    return with_json(df, "tokens", add_type_markers("body"), schema)


def with_json(
    df: DataFrame, output_col: str, json_col: ColumnOrName, schema: StructType
) -> DataFrame:
    """Parse `json_col` into `output_col` using a schema whose leaf fields are strings.

    The result is null unless the input is exactly one JSON object. If the schema expects an object or array and the
    document has another type, only that field is null. For duplicate keys, the last value is used.
    """
    set_defaults(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF)
    values_type = ArrayType(StructType([*schema, *object_schema(_SENTINEL)]))
    parsed = from_json(
        _wrap_with_sentinels(json_col),
        object_schema("misfit", values=values_type),
        _STRICT_JSON_OPTIONS,
    )
    # `from_json` is fast, but cannot recover from a schema mismatch. Reparse those few records as VARIANT.
    corrupt_record = col("_parsed.misfit")
    reparsed = try_parse_json(corrupt_record).try_cast(
        object_schema(values=values_type)
    )
    document = _unwrap_if_intact("_values", col("_values")[_SENTINEL])
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(
            "_values",
            when(corrupt_record.isNull(), col("_parsed.values")).otherwise(
                reparsed["values"]
            ),
        )
        .withColumn(output_col, evaluate_once(document.dropFields(_SENTINEL)))
        .drop("_parsed", "_values")
    )


def with_variant(df: DataFrame, output_col: str, json_col: ColumnOrName) -> DataFrame:
    """Parse `json_col` into a VARIANT column. The result is null unless the input is exactly one JSON value."""
    set_defaults(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF)
    values = try_variant_get(
        try_parse_json(_wrap_with_sentinels(json_col)), "$.values", "array<variant>"
    )
    sentinels = transform(
        "_values", lambda value: try_variant_get(value, f"$.{_SENTINEL}", "string")
    )
    parsed = df.withColumn("_values", values)
    return parsed.withColumn(
        output_col, evaluate_once(_unwrap_if_intact("_values", sentinels))
    ).drop("_values")


def with_members(df: DataFrame, path: Column) -> DataFrame:
    """Add `members`: a key-to-token map of the object at a JSON path in `body`, or null if there is no such object."""
    members = try_variant_get("members", path, "map<string, string>")
    return with_variant(df, "members", add_type_markers("body")).withColumn(
        "members", evaluate_once(members)
    )


def _wrap_with_sentinels(json_col: ColumnOrName) -> Column:
    """Wrap the input in an array between two sentinels so that Spark detects trailing content.

    Spark otherwise stops after the first value. Input that closes the array separates the sentinels, even if it
    opens another.
    """
    sentinel = f'{{"{_SENTINEL}":1}}'
    return concat(lit(f'{{"values":[{sentinel},'), json_col, lit(f",{sentinel}]}}"))


def _unwrap_if_intact(values_col: str, sentinels: Column) -> Column:
    is_intact = (
        (size(values_col) == 3)
        & get(sentinels, 0).isNotNull()
        & get(sentinels, 2).isNotNull()
    )
    return when(is_intact, get(values_col, 1))
