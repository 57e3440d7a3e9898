"""Parser for portal B offer details, where each JSON response has a list of typed sections and a parameters object."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from rentspark.functions.columns import decode, first_matching_label, last_element
from rentspark.functions.json_values import (
    is_scalar,
    json_number,
    json_text,
    json_typed,
    object_schema,
    object_array_schema,
)
from rentspark.functions.text import contains_any
from rentspark.operators.json_documents import with_tokens
from rentspark.schemas import FLAG_COLUMNS, OFFER_SCHEMA, PORTAL_B
from rentspark.sources.tables import filter_ok_responses
from rentspark.sources.validity import value_failures

DETAIL_URL = "https://api.portal-b.example/expose/"

PARAMETERS_KEY = "adTargetingParameters"

# Source parameter for each offer column.
COLUMN_TO_PARAMETER = {
    "property_type": "obj_immotype",
    "warmmiete": "obj_totalRent",
    "kaltmiete": "obj_baseRent",
    "nebenkosten": "obj_serviceCharge",
    "heizungskosten": "obj_heatingCosts",
    "area": "obj_livingSpace",
    "num_rooms": "obj_noRooms",
    "postcode": "obj_zipCode",
    "offer_id": "obj_scoutId",
    "balcony": "obj_balcony",
    "energy_building_year": "obj_yearConstructed",
    "kitchen_availability": "obj_hasKitchen",
    "cellar": "obj_cellar",
    "pets_allowed": "obj_petsAllowed",
    "energy_efficiency_class": "obj_energyEfficiencyClass",
    "energy_consumption": "obj_thermalChar",
    "elevator": "obj_lift",
    "floor_level": "obj_floor",
    "garden": "obj_garden",
    "handicap_accessible": "obj_barrierFree",
    "heating": "obj_heatingType",
}

# Value mappings for the flag parameters and the property type.
FLAG_VALUES = {"y": 1, "n": 0}
PROPERTY_TYPES = {"haus_miete": "Haus", "wohnung_miete": "Wohnung"}

# German and English keywords used to classify titles and labels. The first matching kind takes precedence.
TEXT_TITLES = {
    "description": ("Objektbeschreibung", "Property description"),
    "furnishing": ("Ausstattung", "Furnishing"),
    "location": ("Lage", "Location"),
    "notes": ("Sonstiges", "Further notes"),
}
LIST_TITLES = {
    "costs": ("Kosten", "Costs"),
    "criteria": ("Hauptkriterien", "Main criteria"),
}
ATTRIBUTE_LABELS = {
    "costs": {
        "deposit": ("Kaution", "Deposit"),
        "price_per_sqm": ("Preis/m", "Net Price/m"),
    },
    "criteria": {"vacancy": ("Bezugsfrei", "Vacant")},
}

# Placeholder that the portal returns when the street address is withheld.
WITHHELD_ADDRESS = "The full address is available from the agent."

_SECTIONS_LAYOUT = object_array_schema(
    "type",
    "title",
    "text",
    "addressLine1",
    "addressLine2",
    location=object_schema("lat", "lng"),
    attributes=object_array_schema("label", "text"),
)


def with_sections(responses: DataFrame, parameters: Iterable[str] = ()) -> DataFrame:
    """Add the parsed `tokens`, including the given parameters, and `sections` as an array of (kind, content)."""
    schema = object_schema(
        sections=_SECTIONS_LAYOUT, **{PARAMETERS_KEY: object_schema(*parameters)}
    )

    def with_kind(content: Column) -> Column:
        return struct(_section_kind(content).alias("kind"), content.alias("content"))

    return with_tokens(responses, schema).withColumn(
        "sections", transform("tokens.sections", with_kind)
    )


def sections_of_kind(kind: str) -> Column:
    """Return the contents of all `sections` of the given kind, in document order."""
    return F.filter("sections", lambda section: section["kind"] == kind)["content"]


def attribute_kind(section_kind: Column, label: Column) -> Column:
    """Classify an attribute by its section kind and label token, defaulting to 'other'."""
    kinds_by_section = {
        section: _classify_by_keywords(label, labels)
        for section, labels in ATTRIBUTE_LABELS.items()
    }
    return coalesce(decode(section_kind, kinds_by_section), lit("other"))


def parse_offers(detail_docs: DataFrame) -> DataFrame:
    """Parse each OK response into typed offer columns, with a reject `reason` if invalid. Duplicates are kept.

    If several sections contain a field, the last one takes precedence, even if its value is null.
    """
    responses = filter_ok_responses(detail_docs, PORTAL_B).withColumnRenamed(
        "offer_id", "requested_id"
    )
    text_tokens = {
        "title": last_element(_sections_of_type("TITLE"))["title"],
        "freetext_property_description": last_element(sections_of_kind("description"))[
            "text"
        ],
        "freetext_area_description": last_element(sections_of_kind("location"))["text"],
        "freetext_other": last_element(sections_of_kind("notes"))["text"],
        "kaution": last_element(_last_attributes("costs", "deposit"))["text"],
        "available_from_date": get(_last_attributes("criteria", "vacancy"), 0)["text"],
    }
    coordinates = last_element(array_compact("maps.location"))
    typed_columns = {
        **{column: json_text(column) for column in text_tokens},
        **{column: _parse_parameter(column) for column in COLUMN_TO_PARAMETER},
        "address": replace(
            _format_address(last_element("maps")), lit(WITHHELD_ADDRESS)
        ),
        "geo_latitude": json_number("pin.lat"),
        "geo_longitude": json_number("pin.lng"),
        "image": lit(None).cast("string"),
    }
    return (
        with_sections(responses, COLUMN_TO_PARAMETER.values())
        .withColumns(text_tokens | {"maps": _sections_of_type("MAP")})
        .withColumn("pin", coordinates)
        .withColumns(typed_columns)
        .withColumn("reason", _reject_reason())
        .drop("tokens", "sections", "maps", "pin")
    )


def _reject_reason() -> Column:
    failures = {
        "bad_json": isnull("tokens"),
        "missing_key": isnull("tokens.sections") | isnull(f"tokens.{PARAMETERS_KEY}"),
        "no_address_line": exists(
            "maps", lambda section: _format_address(section).isNull()
        ),
    }
    return first_matching_label(failures | value_failures())


def _sections_of_type(section_type: str) -> Column:
    return F.filter("tokens.sections", lambda section: section["type"] == section_type)


def _section_kind(section: Column) -> Column:
    title = section["title"]
    kinds = {
        "ATTRIBUTE_LIST": _classify_by_keywords(title, LIST_TITLES),
        "TEXT_AREA": _classify_by_keywords(title, TEXT_TITLES),
    }
    return decode(section["type"], kinds)


def _classify_by_keywords(
    token: Column, keyword_map: Mapping[str, Iterable[str]]
) -> Column:
    matched_kind = first_matching_label(
        {kind: contains_any(token, keywords) for kind, keywords in keyword_map.items()}
    )
    return when(is_scalar(token), matched_kind)


def _last_attributes(section_kind: str, kind: str) -> Column:
    """Return the attributes of the given kind from the last section that contains any."""

    def matches_kind(attribute: Column) -> Column:
        return (
            _classify_by_keywords(attribute["label"], ATTRIBUTE_LABELS[section_kind])
            == kind
        )

    per_section = transform(
        sections_of_kind(section_kind),
        lambda section: F.filter(section["attributes"], matches_kind),
    )
    return last_element(F.filter(per_section, lambda matches: size(matches) > 0))


def _parse_parameter(column: str) -> Column:
    token = col(f"tokens.{PARAMETERS_KEY}.{COLUMN_TO_PARAMETER[column]}")
    if column in FLAG_COLUMNS:
        return decode(token, FLAG_VALUES)
    if column == "property_type":
        return decode(token, PROPERTY_TYPES, otherwise=json_text(token))
    return json_typed(token, OFFER_SCHEMA[column])


def _format_address(section: Column) -> Column:
    return concat(
        json_text(section["addressLine1"]), lit(" "), json_text(section["addressLine2"])
    )
