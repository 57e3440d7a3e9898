"""Schema conformance checks and column profiles for raw items and stored offers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from rentspark.functions.columns import alias_columns
from rentspark.functions.numbers import is_finite
from rentspark.functions.text import digest, is_blank
from rentspark.schemas import OFFER_SCHEMA
from rentspark.sources.tables import read_table

_DIGEST_BYTES = 32
# Fields of a struct that can represent a value from any offer column.
_CELL_SCHEMA = {
    "text": "binary",
    "is_blank": "boolean",
    "whole": "bigint",
    "real": "double",
}


def unknown_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields the strict offer schema would reject, with item counts and first-seen and last-seen timestamps."""
    return (
        read_table(spark, data_dir, "raw_items")
        .select(
            "site",
            "item_id",
            "scraped_at",
            inline("extra_fields").alias("field_name", "value"),
        )
        .filter(col("field_name").isNotNull())
        .groupBy("site", "field_name", "item_id", "scraped_at")
        .agg(bool_or(~is_blank("value")).alias("is_filled"))
        .groupBy("site", "field_name")
        .agg(
            count("*").alias("item_count"),
            count_if("is_filled").alias("with_value"),
            F.min("scraped_at").alias("first_at"),
            F.max("scraped_at").alias("last_at"),
        )
    )


def rental_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of null, blank, zero, non-finite and distinct values per site and offer column.

    All columns are profiled in one scan. Values are pre-aggregated before the shuffle, and long strings are replaced
    with SHA-256 digests to reduce shuffle size.
    """
    null_fields = {
        field_name: lit(None).cast(dtype) for field_name, dtype in _CELL_SCHEMA.items()
    }
    cell_structs = [
        struct(
            lit(column).alias("column_name"),
            *alias_columns(null_fields | _build_cell_fields(column, dtype))
        )
        for column, dtype in OFFER_SCHEMA.items()
        if column != "site"
    ]
    is_null = isnull("text") & isnull("whole") & isnull("real")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        read_table(spark, data_dir, "rental")
        .select("site", inline(array(*cell_structs)))
        .groupBy("site", "column_name", *_CELL_SCHEMA)
        .count()
        .groupBy("site", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(is_null).alias("nulls"),
            count_where(col("is_blank")).alias("blanks"),
            count_where((col("whole") == 0) | (col("real") == 0)).alias("zeros"),
            count_where(~is_finite("real")).alias("non_finite"),
            count_if(~is_null).alias("distinct_values"),
        )
    )


def _build_cell_fields(column: str, dtype: str) -> dict[str, Column]:
    value = col(column)
    if dtype == "string":
        bytes_or_digest = when(
            octet_length(value) < _DIGEST_BYTES, value.cast("binary")
        ).otherwise(digest(value))
        return {"text": bytes_or_digest, "is_blank": is_blank(value)}
    return {"real": value} if dtype == "double" else {"whole": value.cast("bigint")}
