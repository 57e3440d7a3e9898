"""Checks for missing keys, type coercion failures and schema drift in the portals' JSON responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    octet_length,
    transform_values,
    try_divide,
    when,
)

from rentspark.functions.json_values import json_integer, json_number
from rentspark.functions.numbers import is_finite
from rentspark.operators.json_documents import with_members
from rentspark.operators.json_paths import with_path_types
from rentspark.schemas import JSON_PORTALS, PORTAL_A
from rentspark.sources import portal_b
from rentspark.sources.required_keys import with_missing_keys
from rentspark.sources.tables import (
    deduplicate_responses,
    filter_ok_responses,
    read_table,
)

# Strings longer than this many bytes are almost always unique.
_SHORT_TEXT_LENGTH = 24


def required_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate JSON detail responses, returning one row per missing required key. Nulls count as present."""
    validated_df = with_missing_keys(_read_json_responses(spark, data_dir))
    return (
        validated_df.select(
            "fetch_id", explode_outer("missing_keys").alias("missing_key"), "site"
        )
        .dropna()
        .distinct()
    )


def scalar_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw values can be coerced to number and integer, and their range, per site and JSON key.

    Values are grouped first so that each distinct value is converted once. Long non-numeric strings are replaced
    with a single placeholder before any shuffle.
    """
    parent_path = when(col("site") == PORTAL_A, "$").otherwise(
        f"$.{portal_b.PARAMETERS_KEY}"
    )
    value_count = col("copies")
    is_finite_number = is_finite("number")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, value_count).otherwise(0))

    def replace_long_text(_: Column, token: Column) -> Column:
        return when(
            (octet_length(token) > _SHORT_TEXT_LENGTH) & json_number(token).isNull(),
            "prose",
        ).otherwise(token)

    responses_df = with_members(_read_json_responses(spark, data_dir), parent_path)
    responses_df = responses_df.select(
        "fetch_id",
        "site",
        transform_values("members", replace_long_text).alias("members"),
    )
    return (
        deduplicate_responses(responses_df)
        .select("site", explode("members").alias("json_key", "token"))
        .groupBy("site", "json_key", "token")
        .agg(count("*").alias("copies"))
        .withColumns({"number": json_number("token"), "integer": json_integer("token")})
        .groupBy("site", "json_key")
        .agg(
            F.sum(value_count).alias("present"),
            count_where(isnull("token")).alias("json_nulls"),
            count_where(isnotnull("number")).alias("as_number"),
            count_where(isnotnull("integer")).alias("as_integer"),
            F.min("integer").alias("min_integer"),
            F.max("integer").alias("max_integer"),
            try_divide(
                F.sum(when(is_finite_number, value_count * col("number"))),
                count_where(is_finite_number),
            ).alias("mean_number"),
        )
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response count and first-seen and last-seen timestamps per site, JSON path and type.

    A key that is added, removed or changes type produces a row that does not span the whole crawl. Responses are
    pre-aggregated by schema before each schema is exploded into its paths.
    """
    schema_stats_df = (
        with_path_types(
            _read_json_responses(spark, data_dir).select(
                "fetch_id", "site", "fetched_at", "body"
            )
        )
        .distinct()
        .groupBy("site", "shape")
        .agg(
            count("*").alias("count"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return (
        schema_stats_df.select("*", inline("shape"))
        .groupBy("site", "json_path", "json_type")
        .agg(
            F.sum("count").alias("responses"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )


def _read_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_ok_responses(
        read_table(spark, data_dir, "detail_docs"), *JSON_PORTALS
    )
