"""Parser for portal A offer details, where each response is a flat JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, size
from pyspark.sql.types import StructType

from rentspark.functions.columns import any_of, decode, first_matching_label
from rentspark.functions.json_values import missing_keys, json_typed, object_schema
from rentspark.operators.json_documents import with_tokens
from rentspark.schemas import OFFER_SCHEMA, PORTAL_A
from rentspark.sources.tables import filter_ok_responses
from rentspark.sources.validity import value_failures

DETAIL_URL = "https://www.portal-a.example/api/offers/"

# Source JSON key for each offer column that the portal provides.
COLUMN_TO_KEY = {
    "title": "offer_title",
    "property_type": "category",
    "warmmiete": "total_costs",
    "kaltmiete": "rent_costs",
    "nebenkosten": "utility_costs",
    "kaution": "bond_costs",
    "area": "property_size",
    "num_rooms": "number_of_rooms",
    "address": "street",
    "postcode": "postcode",
    "geo_latitude": "geo_latitude",
    "geo_longitude": "geo_longitude",
    "offer_id": "offer_id",
    "balcony": "balcony",
    "energy_building_year": "energy_building_year",
    "kitchen_availability": "kitchen_availability",
    "cellar": "cellar",
    "energy_efficiency_class": "energy_efficiency_class",
    "energy_consumption": "energy_consumption",
    "elevator": "elevator",
    "floor_level": "floor_level",
    "garden": "garden",
    "handicap_accessible": "handicap_accessible",
    "freetext_property_description": "freetext_property_description",
    "freetext_area_description": "freetext_area_description",
    "freetext_other": "freetext_other",
    "heating": "heating",
    "available_from_date": "available_from_date",
}

# Code-to-value mapping for each categorical column; 0 always means unknown.
CODE_MAPPINGS = {
    "property_type": {0: None, 1: "Wohnung", 2: "Wohnung", 3: "Haus"},
    "kitchen_availability": {0: None, 1: 1, 2: 1, 3: 1, 4: 0},
    "handicap_accessible": {0: None, 1: 1, 2: 0},
    "heating": {
        0: None,
        1: "central_heating",
        2: "gas_heating",
        3: "self_contained_central_heating",
        4: "district_heating",
    },
}

_REQUIRED_VALUE_KEYS = [
    COLUMN_TO_KEY[column]
    for column in ("offer_id", "property_type", "kaltmiete", "area", "postcode")
]
_UNAVAILABLE_COLUMNS = ("image", "heizungskosten", "pets_allowed")


def parse_detail_documents(detail_docs: DataFrame, schema: StructType) -> DataFrame:
    """Return the portal's OK responses that have an offer id and a JSON object, parsed into `tokens` with `schema`."""
    responses = filter_ok_responses(detail_docs, PORTAL_A).filter(
        col("offer_id").isNotNull()
    )
    return with_tokens(responses, schema).filter(col("tokens").isNotNull())


def parse_offers(detail_docs: DataFrame) -> DataFrame:
    """Parse each OK response into typed offer columns, with a reject `reason` if invalid. Duplicates are kept."""
    responses = filter_ok_responses(detail_docs, PORTAL_A).withColumnRenamed(
        "offer_id", "requested_id"
    )
    column_types = OFFER_SCHEMA | dict.fromkeys(CODE_MAPPINGS, "int")
    typed_columns = {
        column: json_typed(f"tokens.{key}", column_types[column])
        for column, key in COLUMN_TO_KEY.items()
    }
    null_columns = {
        column: lit(None).cast(OFFER_SCHEMA[column]) for column in _UNAVAILABLE_COLUMNS
    }
    decoded_columns = {
        column: decode(col(column), mapping)
        for column, mapping in CODE_MAPPINGS.items()
    }
    return (
        with_tokens(responses, object_schema(*COLUMN_TO_KEY.values()))
        .withColumns(typed_columns | null_columns)
        .withColumns(decoded_columns | {"reason": _reject_reason()})
        .drop("tokens")
    )


def _reject_reason() -> Column:
    # A null token is either a missing key or a JSON null. Reparse the body only in that case to tell them apart.
    has_null = any_of(isnull(f"tokens.{key}") for key in _REQUIRED_VALUE_KEYS)
    failures = {
        "bad_json": isnull("tokens"),
        "missing_key": has_null
        & (size(missing_keys("body", _REQUIRED_VALUE_KEYS)) > 0),
        "bad_code": any_of(
            isnull(column) | ~col(column).isin(*mapping)
            for column, mapping in CODE_MAPPINGS.items()
        ),
    }
    return first_matching_label(failures | value_failures())
