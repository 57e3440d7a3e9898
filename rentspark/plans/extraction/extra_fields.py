"""Extraction of JSON portal offer fields that are not in the rental table schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    create_map,
    inline,
    lit,
    map_entries,
    map_filter,
)

from rentspark.functions.columns import last_element
from rentspark.functions.json_values import json_text
from rentspark.operators.json_documents import with_members
from rentspark.operators.ranking import last_per_key
from rentspark.schemas import OFFER_KEY, PORTAL_A, PORTAL_B
from rentspark.sources import portal_a, portal_b
from rentspark.sources.tables import RESPONSE_ORDER, filter_ok_responses, read_table

# Output field name for the sectioned portal's furnishing text.
FURNISHING_FIELD = "freetext_ausstattung"


def offer_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field in each offer's latest document that has no rental table column, as a string.

    This preserves amenities such as furnished or terrace, and the furnishing text. New keys added by a portal are
    picked up without code changes. Nulls, arrays and objects are excluded.
    """
    details = read_table(spark, data_dir, "detail_docs").dropna(subset="offer_id")
    flat_docs = with_members(filter_ok_responses(details, PORTAL_A), lit("$"))
    flat_docs = flat_docs.withColumn(
        "fields", _entries_excluding(portal_a.COLUMN_TO_KEY.values())
    )

    furnishing = create_map(
        lit(FURNISHING_FIELD),
        last_element(portal_b.sections_of_kind("furnishing"))["text"],
    )
    sectioned_docs = with_members(
        filter_ok_responses(details, PORTAL_B), lit(f"$.{portal_b.PARAMETERS_KEY}")
    )
    sectioned_docs = portal_b.with_sections(sectioned_docs).withColumn(
        "fields",
        concat(
            _entries_excluding(portal_b.COLUMN_TO_PARAMETER.values()),
            map_entries(furnishing),
        ),
    )

    columns = [*OFFER_KEY, *RESPONSE_ORDER, "fields"]
    documents = (
        flat_docs.select(*columns)
        .unionByName(sectioned_docs.select(*columns))
        .dropna(subset="fields")
    )
    return (
        last_per_key(documents, OFFER_KEY, RESPONSE_ORDER)
        .select(*OFFER_KEY, "fetch_id", inline("fields").alias("field_name", "value"))
        .withColumn("value", json_text("value"))
        .dropna(subset="value")
    )


def _entries_excluding(keys: Collection[str]) -> Column:
    return map_entries(map_filter("members", lambda key, _: ~key.isin(*keys)))
