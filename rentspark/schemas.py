"""Offer and input table schemas, as mappings from column name to SQL type."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

PORTAL_A = "portal_a"
PORTAL_B = "portal_b"
PORTAL_C = "portal_c"
JSON_PORTALS = (PORTAL_A, PORTAL_B)
PORTALS = (*JSON_PORTALS, PORTAL_C)

# Composite key, because offer ids are not unique across portals.
OFFER_KEY = ["site", "offer_id"]

# Strict offer schema (no extra columns allowed), in the column order of the rental table.
OFFER_SCHEMA = {
    "site": "string",
    "title": "string",
    "url": "string",
    "image": "string",
    "property_type": "string",
    "warmmiete": "double",
    "kaltmiete": "double",
    "nebenkosten": "double",
    "heizungskosten": "double",
    "kaution": "string",
    "area": "double",
    "num_rooms": "double",
    "address": "string",
    "postcode": "bigint",
    "geo_latitude": "double",
    "geo_longitude": "double",
    "offer_id": "bigint",
    "balcony": "int",
    "energy_building_year": "int",
    "kitchen_availability": "int",
    "cellar": "int",
    "pets_allowed": "int",
    "energy_efficiency_class": "string",
    "energy_consumption": "string",
    "elevator": "int",
    "floor_level": "int",
    "garden": "int",
    "handicap_accessible": "int",
    "freetext_property_description": "string",
    "freetext_area_description": "string",
    "freetext_other": "string",
    "heating": "string",
    "preis_qm_kalt": "double",
    "available_from_date": "string",
}

# Columns supplied by the sources; the price per square metre is derived during cleaning.
CRAWLED_OFFER_SCHEMA = {
    name: dtype for name, dtype in OFFER_SCHEMA.items() if name != "preis_qm_kalt"
}

# Quantities entered manually by advertisers (excludes coordinates).
AMOUNT_COLUMNS = (
    "warmmiete",
    "kaltmiete",
    "nebenkosten",
    "heizungskosten",
    "area",
    "num_rooms",
)

# Amenities stored as 1 for yes and 0 for no or unknown.
FLAG_COLUMNS = (
    "balcony",
    "kitchen_availability",
    "cellar",
    "pets_allowed",
    "elevator",
    "garden",
    "handicap_accessible",
)

_RESPONSE_SCHEMA = {
    "url": "string",
    "status": "int",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "body": "string",
}

TABLE_SCHEMAS = {
    "search_specs": {
        "search_id": "bigint",
        "site": "string",
        "base_url": "string",
        "categories": "array<string>",
        "page_count": "int",
        "page_size": "int",
    },
    "crawl_runs": {
        "run_id": "bigint",
        "search_id": "bigint",
        "site": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
    },
    "crawl_logs": {
        "run_id": "bigint",
        "line_no": "int",
        "line": "string",
        "landed_at": "timestamp",
    },
    "list_pages": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "site": "string",
        **_RESPONSE_SCHEMA,
    },
    "detail_docs": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "site": "string",
        "offer_id": "bigint",
        **_RESPONSE_SCHEMA,
    },
    "proxy_pages": {"fetch_id": "bigint", **_RESPONSE_SCHEMA},
    "raw_items": {
        "item_id": "bigint",
        "run_id": "bigint",
        "scraped_at": "timestamp",
        "landed_at": "timestamp",
        **dict.fromkeys(CRAWLED_OFFER_SCHEMA, "string"),
        "extra_fields": "array<struct<name: string, value: string>>",
    },
    "rental": {"rental_id": "bigint", **OFFER_SCHEMA, "loaded_at": "timestamp"},
    "postcode_geo": {
        "postcode": "bigint",
        "latitude": "double",
        "longitude": "double",
        "district": "string",
        "city": "string",
        "state_name": "string",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


class UnknownColumnsError(ValueError):
    """Raised when a DataFrame has columns that are not in the target schema."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def check_no_unknown_columns(df: DataFrame, known_columns: Collection[str]) -> None:
    """Raise UnknownColumnsError listing any columns of `df` that are not in `known_columns`."""
    if unknown_columns := [name for name in df.columns if name not in known_columns]:
        raise UnknownColumnsError(
            f"the target has no column for: {', '.join(unknown_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast and reorder columns to match `schema`, filling missing columns with null and raising on unknown ones."""
    check_no_unknown_columns(df, schema)
    source_dtypes = dict(df.dtypes)
    cast_columns = {
        name: (col(name) if name in source_dtypes else lit(None)).cast(dtype)
        for name, dtype in schema.items()
        if source_dtypes.get(name) != dtype
    }
    return df.withColumns(cast_columns).select(*schema)
