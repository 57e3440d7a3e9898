"""Reference implementations of the jobs that process JSON detail responses."""

from collections import defaultdict
from statistics import fmean

from tests.by_hand.result_pages import get_request_candidates
from tests.by_hand.values import (
    RawJsonNumber,
    list_or_empty,
    get,
    contains_any,
    integer,
    is_finite,
    number,
    parse_object,
    text,
)
from tests.support.tables import group_rows, select_fields

FLAG_COLUMNS = [
    "balcony",
    "kitchen_availability",
    "cellar",
    "pets_allowed",
    "elevator",
    "garden",
    "handicap_accessible",
]
FREETEXT_COLUMNS = [
    "freetext_property_description",
    "freetext_area_description",
    "freetext_other",
]

A_TEXT_KEYS = {"title": "offer_title", "kaution": "bond_costs", "address": "street"} | {
    key: key
    for key in [
        "energy_efficiency_class",
        "energy_consumption",
        "available_from_date",
        *FREETEXT_COLUMNS,
    ]
}
A_NUMERIC_KEYS = {
    "warmmiete": "total_costs",
    "kaltmiete": "rent_costs",
    "nebenkosten": "utility_costs",
    "area": "property_size",
    "num_rooms": "number_of_rooms",
    "geo_latitude": "geo_latitude",
    "geo_longitude": "geo_longitude",
}
A_SMALL_INTEGER_KEYS = [
    "balcony",
    "garden",
    "cellar",
    "elevator",
    "floor_level",
    "energy_building_year",
]
A_CODE_MAPPINGS = {
    "category": [None, "Wohnung", "Wohnung", "Haus"],
    "kitchen_availability": [None, 1, 1, 1, 0],
    "handicap_accessible": [None, 1, 0],
    "heating": [
        None,
        "central_heating",
        "gas_heating",
        "self_contained_central_heating",
        "district_heating",
    ],
}
A_KEYS = [
    "offer_id",
    "postcode",
    *A_TEXT_KEYS.values(),
    *A_NUMERIC_KEYS.values(),
    *A_SMALL_INTEGER_KEYS,
    *A_CODE_MAPPINGS,
]

B_TEXT_KEYS = {
    "energy_efficiency_class": "obj_energyEfficiencyClass",
    "energy_consumption": "obj_thermalChar",
    "heating": "obj_heatingType",
    "property_type": "obj_immotype",
}
B_NUMERIC_KEYS = {
    "warmmiete": "obj_totalRent",
    "kaltmiete": "obj_baseRent",
    "nebenkosten": "obj_serviceCharge",
    "heizungskosten": "obj_heatingCosts",
    "area": "obj_livingSpace",
    "num_rooms": "obj_noRooms",
}
B_FLAG_KEYS = "obj_balcony obj_hasKitchen obj_cellar obj_petsAllowed obj_lift obj_garden obj_barrierFree".split()
B_PROPERTY_TYPES = {"haus_miete": "Haus", "wohnung_miete": "Wohnung"}
B_FREETEXT_TITLES = [
    ("freetext_property_description", "Objektbeschreibung", "Property description"),
    ("furnishing", "Ausstattung", "Furnishing"),
    ("freetext_area_description", "Lage", "Location"),
    ("freetext_other", "Sonstiges", "Further notes"),
]


def parse_flat_document(document):
    if any(
        key not in document
        for key in ["offer_id", "category", "rent_costs", "property_size", "postcode"]
    ):
        return "missing_key"
    if any(
        integer(document.get(key)) not in range(len(lookup))
        for key, lookup in A_CODE_MAPPINGS.items()
    ):
        return "bad_code"
    offer = {
        key: lookup[integer(document[key])] for key, lookup in A_CODE_MAPPINGS.items()
    }
    offer |= {
        "property_type": offer.pop("category"),
        "heizungskosten": None,
        "pets_allowed": None,
    }
    offer |= {column: text(document.get(key)) for column, key in A_TEXT_KEYS.items()}
    offer |= {
        column: number(document.get(key)) for column, key in A_NUMERIC_KEYS.items()
    }
    offer |= {key: integer(document.get(key), 32) for key in A_SMALL_INTEGER_KEYS}
    return offer | {key: integer(document[key]) for key in ["offer_id", "postcode"]}


def attribute_kind(title, label):
    if contains_any(title, "Kosten", "Costs"):
        if contains_any(label, "Kaution", "Deposit"):
            return "deposit"
        return (
            "price_per_sqm"
            if contains_any(label, "Preis/m", "Net Price/m")
            else "other"
        )
    is_vacancy = contains_any(
        title, "Hauptkriterien", "Main criteria"
    ) and contains_any(label, "Bezugsfrei", "Vacant")
    return "vacancy" if is_vacancy else "other"


def parse_sections(sections):
    columns = [
        "title",
        "address",
        "geo_latitude",
        "geo_longitude",
        "kaution",
        "available_from_date",
        *FREETEXT_COLUMNS,
    ]
    fields = dict.fromkeys(columns)
    for section in sections:
        section_type, title = get(section, "type"), text(get(section, "title"))
        if section_type == "TITLE":
            fields["title"] = title
        elif section_type == "MAP":
            lines = [
                text(section.get(key)) or "" for key in ("addressLine1", "addressLine2")
            ]
            fields["address"] = " ".join(lines).replace(
                "The full address is available from the agent.", ""
            )
            if isinstance(location := section.get("location"), dict):
                fields |= {
                    "geo_latitude": number(location.get("lat")),
                    "geo_longitude": number(location.get("lng")),
                }
        elif section_type == "TEXT_AREA":
            for column in [
                column
                for column, *keywords in B_FREETEXT_TITLES
                if contains_any(title, *keywords)
            ][:1]:
                fields[column] = text(section.get("text"))
        elif section_type == "ATTRIBUTE_LIST":
            texts = defaultdict(list)
            for attribute in list_or_empty(section.get("attributes")):
                texts[attribute_kind(title, text(get(attribute, "label")))].append(
                    text(get(attribute, "text"))
                )
            for column, kind, index in [
                ("kaution", "deposit", -1),
                ("available_from_date", "vacancy", 0),
            ]:
                if texts[kind]:
                    fields[column] = texts[kind][index]
    return fields


def parse_sectioned_document(document):
    sections = document.get("sections")
    parameters = document.get("adTargetingParameters")
    if not isinstance(sections, list) or not isinstance(parameters, dict):
        return "missing_key"
    map_sections = [section for section in sections if get(section, "type") == "MAP"]
    if any(
        text(section.get(line)) is None
        for section in map_sections
        for line in ("addressLine1", "addressLine2")
    ):
        return "no_address_line"
    offer = parse_sections(sections)
    offer.pop("furnishing", None)
    offer |= {column: text(parameters.get(key)) for column, key in B_TEXT_KEYS.items()}
    offer |= {
        column: number(parameters.get(key)) for column, key in B_NUMERIC_KEYS.items()
    }
    offer |= {
        column: int(parameters.get(key) == "y")
        for column, key in zip(FLAG_COLUMNS, B_FLAG_KEYS)
    }
    return offer | {
        "property_type": B_PROPERTY_TYPES.get(
            offer["property_type"], offer["property_type"]
        ),
        "offer_id": integer(parameters.get("obj_scoutId")),
        "postcode": integer(parameters.get("obj_zipCode")),
        "energy_building_year": integer(parameters.get("obj_yearConstructed"), 32),
        "floor_level": integer(parameters.get("obj_floor"), 32),
    }


def parse_offer(response):
    """Parse a response into an offer dict, or return the reject reason as a string."""
    document = parse_object(response["body"])
    if document is None:
        return "bad_json"
    offer = (
        parse_flat_document(document)
        if response["site"] == "portal_a"
        else parse_sectioned_document(document)
    )
    if isinstance(offer, str):
        return offer
    if offer["kaltmiete"] is None or not offer["area"]:
        return "bad_rent_or_area"
    if offer["offer_id"] is None or offer["offer_id"] != response["offer_id"]:
        return "bad_offer_id"
    if (offer["postcode"] or 0) < 10000:
        return "bad_postcode"
    return offer | {"site": response["site"], "url": response["url"], "image": None}


def clean_offer(offer, centroids):
    offer = offer | {
        column: offer[column] or 0 for column in [*FLAG_COLUMNS, "energy_building_year"]
    }
    if offer["geo_latitude"] is None or offer["geo_longitude"] is None:
        centroid = centroids.get(offer["postcode"], {})
        offer |= {
            "geo_latitude": centroid.get("latitude"),
            "geo_longitude": centroid.get("longitude"),
        }
    return offer | {
        "num_rooms": offer["num_rooms"] or 1.0,
        "preis_qm_kalt": offer["kaltmiete"] / offer["area"],
    }


def _load_offers(tables, site):
    candidate_ids = {
        row["offer_id"] for row in get_request_candidates(tables) if row["site"] == site
    }
    centroids = {row["postcode"]: row for row in tables.rows("postcode_geo")}
    offers = {}
    for response in tables.ok("detail_docs", site):
        if response["offer_id"] in candidate_ids and isinstance(
            offer := parse_offer(response), dict
        ):
            offers.setdefault(offer["offer_id"], clean_offer(offer, centroids))
    return list(offers.values())


def portal_a_load(tables):
    return _load_offers(tables, "portal_a")


def portal_b_load(tables):
    return _load_offers(tables, "portal_b")


def load_sources_by_name(tables):
    merged = tables.rows("rental") + portal_a_load(tables) + portal_b_load(tables)
    for key, rows in group_rows(merged, "site", "offer_id"):
        postcode = min(row["postcode"] for row in rows)
        yield key | {
            "stored_rows": len(rows),
            "is_new": "rental_id" not in rows[0],
            "postcode": postcode,
        }


def stream_rental_load(tables):
    stored_keys = tables.known_offers()
    for response in sorted(
        tables.ok("detail_docs", "portal_a", "portal_b"),
        key=lambda row: row["landed_at"],
    ):
        key = (response["site"], response["offer_id"])
        offer = parse_offer(response)
        if isinstance(offer, dict) and key not in stored_keys:
            stored_keys.add(key)
            offer = clean_offer(offer, {}) | {"fetch_id": response["fetch_id"]}
            yield select_fields(
                offer, "site offer_id fetch_id postcode kaltmiete area preis_qm_kalt"
            )


def _rejects(tables, site):
    for response in tables.ok("detail_docs", site):
        if isinstance(reason := parse_offer(response), str):
            yield {
                "fetch_id": response["fetch_id"],
                "offer_id": response["offer_id"],
                "reason": reason,
            }


def portal_a_rejects(tables):
    return _rejects(tables, "portal_a")


def portal_b_rejects(tables):
    return _rejects(tables, "portal_b")


def documents(tables, *sites):
    for response in tables.ok("detail_docs", *sites):
        if (document := parse_object(response["body"])) is not None:
            yield response, document


def search_predicate_filter(tables):
    latest = {
        response["offer_id"]: (response, document)
        for response, document in documents(tables, "portal_a")
    }
    for offer_id, (response, document) in latest.items():
        city, category, rent_type = (
            integer(document.get(key)) for key in ["city_id", "category", "rent_type"]
        )
        is_match = (
            (city, rent_type) == (8, 2)
            and category in (1, 2, 3)
            and list_or_empty(document.get("images"))
        )
        if offer_id is not None and is_match:
            title = text(document.get("offer_title"))
            yield {
                "offer_id": offer_id,
                "fetch_id": response["fetch_id"],
                "category": category,
                "title": title,
            }


def required_key_check(tables):
    for response, document in documents(tables, "portal_a", "portal_b"):
        if response["site"] == "portal_a":
            missing = [key for key in A_KEYS if key not in document]
        else:
            missing = [
                key
                for key in ["sections", "adTargetingParameters"]
                if key not in document
            ]
            for section_no, section in enumerate(
                list_or_empty(document.get("sections"))
            ):
                if not isinstance(section, dict) or "type" not in section:
                    missing.append(f"sections[{section_no}].type")
        yield from (
            {
                "fetch_id": response["fetch_id"],
                "missing_key": key,
                "site": response["site"],
            }
            for key in missing
        )


def scalar_coercion_audit(tables):
    values_by_key = defaultdict(list)
    for response, document in documents(tables, "portal_a", "portal_b"):
        fields = (
            document
            if response["site"] == "portal_a"
            else document.get("adTargetingParameters")
        )
        for key, value in fields.items() if isinstance(fields, dict) else ():
            values_by_key[response["site"], key].append(value)
    for (site, key), values in values_by_key.items():
        numbers = [value for value in map(number, values) if value is not None]
        integers = [value for value in map(integer, values) if value is not None]
        finite = list(filter(is_finite, numbers))
        yield {
            "site": site,
            "json_key": key,
            "present": len(values),
            "json_nulls": values.count(None),
            "as_number": len(numbers),
            "as_integer": len(integers),
            "min_integer": min(integers, default=None),
            "max_integer": max(integers, default=None),
            "mean_number": fmean(finite) if finite else None,
        }


def section_attribute_rows(tables):
    for response, document in documents(tables, "portal_b"):
        for section_no, section in enumerate(list_or_empty(document.get("sections"))):
            attributes = (
                list_or_empty(section.get("attributes"))
                if get(section, "type") == "ATTRIBUTE_LIST"
                else []
            )
            for attribute_no, attribute in enumerate(attributes):
                title = text(section.get("title"))
                label = text(get(attribute, "label"))
                yield {
                    "fetch_id": response["fetch_id"],
                    "section_no": section_no,
                    "attribute_no": attribute_no,
                    "section_title": title,
                    "label": label,
                    "attribute_text": text(get(attribute, "text")),
                    "kind": attribute_kind(title, label),
                }


def offer_extra_fields(tables):
    b_integer_keys = ["obj_scoutId", "obj_zipCode", "obj_yearConstructed", "obj_floor"]
    b_keys = [
        *B_TEXT_KEYS.values(),
        *B_NUMERIC_KEYS.values(),
        *B_FLAG_KEYS,
        *b_integer_keys,
    ]
    latest = {}
    for response, document in documents(tables, "portal_a", "portal_b"):
        if response["site"] == "portal_a":
            fields = {
                key: value for key, value in document.items() if key not in A_KEYS
            }
        elif isinstance(parameters := document.get("adTargetingParameters"), dict):
            fields = {
                key: value for key, value in parameters.items() if key not in b_keys
            }
            fields["freetext_ausstattung"] = parse_sections(
                list_or_empty(document.get("sections"))
            ).get("furnishing")
        else:
            continue
        latest[response["site"], response["offer_id"]] = response, fields
    for response, fields in latest.values():
        for name, value in fields.items():
            if response["offer_id"] is not None and text(value) is not None:
                yield select_fields(response, "site offer_id fetch_id") | {
                    "field_name": name,
                    "value": text(value),
                }


def _walk_json_paths(path, value):
    type_names = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    children = (
        [(f".{key}", item) for key, item in value.items()]
        if isinstance(value, dict)
        else []
    )
    for segment, item in children + [("[]", item) for item in list_or_empty(value)]:
        yield path + segment, type_names[type(item)]
        yield from _walk_json_paths(path + segment, item)


def json_key_drift(tables):
    fetch_times = defaultdict(list)
    for response, document in documents(tables, "portal_a", "portal_b"):
        for path, json_type in set(_walk_json_paths("$", document)):
            fetch_times[response["site"], path, json_type].append(
                response["fetched_at"]
            )
    for (site, path, json_type), timestamps in fetch_times.items():
        key = {"site": site, "json_path": path, "json_type": json_type}
        yield key | {
            "responses": len(timestamps),
            "first_at": min(timestamps),
            "last_at": max(timestamps),
        }
