"""Parser for portal C offer pages, where each response is an HTML document.

`parse_offer_pages` extracts the raw fields from each page. The other functions build column expressions over them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    replace,
    when,
)

from rentspark.functions.columns import any_of, first_match, first_matching_label
from rentspark.functions.numbers import parse_german_amount
from rentspark.functions.text import extract, first_token, trim
from rentspark.operators.html import JOINED_TEXT, ExtractionRule, extract_html
from rentspark.schemas import PORTAL_C
from rentspark.sources.tables import filter_ok_responses

DOMAIN = "portal-c.example"

_PARAGRAPH_SELECTOR = "div.section_content:first > p"

# Extraction rules for the raw fields of an offer page.
RULES = {
    "title": ExtractionRule("meta[property=og:title]", "@content"),
    "image": ExtractionRule("meta[property=og:image]", "@content"),
    "quick": ExtractionRule(
        "div.quickfacts",
        {
            "summary": ExtractionRule("h1"),
            "address": ExtractionRule("div.location:first span"),
            "facts": ExtractionRule("div.merkmale"),
        },
    ),
    "hard": ExtractionRule(
        "div.hardfacts",
        {
            "warm_rent": ExtractionRule("> div:first strong"),
            "cells": ExtractionRule("> div", many=True),
        },
    ),
    "costs": ExtractionRule(
        "h2:contains(Preise):first ~ div.datarow",
        {
            "label": ExtractionRule("div.datalabel", JOINED_TEXT),
            "plain": ExtractionRule("div.datacontent"),
            "strong": ExtractionRule("div.datacontent:first strong"),
        },
        many=True,
    ),
    "blocks": ExtractionRule(
        "div.section_wrapper",
        {
            "label": ExtractionRule("div.section_label", JOINED_TEXT),
            "own_texts": ExtractionRule(_PARAGRAPH_SELECTOR, many=True),
            "paragraphs": ExtractionRule(_PARAGRAPH_SELECTOR, JOINED_TEXT, many=True),
        },
        many=True,
    ),
}

# Target column in the rental table for each of the `typed_fields`. Fields mapped to None are dropped.
FIELD_TO_COLUMN = {
    "title": "title",
    "image": "image",
    "address": "address",
    "postcode": "postcode",
    "warmmiete": "warmmiete",
    "kaltmiete": "kaltmiete",
    "nebenkosten": "nebenkosten",
    "heizkosten": "heizungskosten",
    "kaution": "kaution",
    "area": "area",
    "num_rooms": "num_rooms",
    "building_year": "energy_building_year",
    "text_description": "freetext_property_description",
    "text_lage": "freetext_area_description",
    "text_sonstiges": "freetext_other",
    **dict.fromkeys(
        [
            "text_summary",
            "text_ausstattung",
            "facts",
            "keywords",
            "parking",
            "online_id",
        ]
    ),
}


def parse_offer_pages(
    detail_docs: DataFrame, fields: Iterable[str] = tuple(RULES)
) -> DataFrame:
    """Extract the given fields of RULES from the portal's OK responses into the `page` struct."""
    return extract_html(
        filter_ok_responses(detail_docs, PORTAL_C),
        "body",
        {field: RULES[field] for field in fields},
    )


def block_text(block: Column) -> Column:
    """Concatenate the text of a block's paragraphs, one text node per line."""
    return array_join(array_remove(block["paragraphs"], ""), "\n")


def block_text_by_label(keyword: str) -> Column:
    """Return the text of the first block whose label contains `keyword`, or '' if none does. Requires `page.blocks`."""
    return coalesce(block_text(_find_block(keyword)), lit(""))


def online_id() -> Column:
    """Extract the portal's own identifier for the offer. Requires `page.blocks`."""
    return replace(trim(_block_value(_find_block("Immobilie"))), lit("Online-ID: "))


def raw_amounts() -> dict[str, Column]:
    """Return the unparsed rent, service charge, area and room count. Requires `page.hard` and `page.costs`."""
    return {
        "kaltmiete": _find_cost_row("Kaltmiete")["strong"],
        "nebenkosten": _find_cost_row("Nebenkosten")["plain"],
        "area": get("page.hard.cells", 1),
        "num_rooms": get("page.hard.cells", 2),
    }


def feed_fields() -> dict[str, Column]:
    """Return the 21 string fields of the portal's feed. Requires all `page` fields."""
    amounts = raw_amounts()
    total_rent_row = _find_cost_row("Warmmiete")
    headline_rent = replace(first_token("page.hard.warm_rent"), lit("."))
    return {
        "url": col("url"),
        "title": col("page.title"),
        "image": col("page.image"),
        "warmmiete": when(total_rent_row.isNull(), headline_rent).otherwise(
            total_rent_row["plain"]
        ),
        "address": col("page.quick.address"),
        "kaltmiete": trim(first_token(amounts["kaltmiete"])),
        "nebenkosten": trim(first_token(amounts["nebenkosten"])),
        "kaution": first_token(trim(_block_value(_find_block("Kaution")))),
        "area": trim(first_token(amounts["area"])),
        "num_rooms": trim(amounts["num_rooms"]),
        "facts": col("page.quick.facts"),
        "heizkosten": _find_cost_row("Heizkosten")["plain"],
        "keywords": block_text_by_label("Stichworte"),
        "parking": block_text_by_label("KFZ Stellplatz"),
        "text_summary": col("page.quick.summary"),
        "text_description": block_text_by_label("Objektbeschreibung"),
        "text_ausstattung": block_text_by_label("Ausstattung"),
        "text_lage": block_text_by_label("Lagebeschreibung"),
        "text_sonstiges": block_text(_find_block("Sonstiges")),
        "building_year": trim(_block_value(_find_block("Wohnanlage"))),
        "online_id": online_id(),
    }


def postcode() -> Column:
    """Extract the five-digit postcode from the start of the address. Requires `page.quick`."""
    return extract(trim("page.quick.address"), r"^(\d{5})").cast("bigint")


def typed_fields() -> dict[str, Column]:
    """Return the postcode and all feed fields except url, with amounts and the building year parsed as numbers."""
    text_fields = {name: text for name, text in feed_fields().items() if name != "url"}
    total_rent_row = _find_cost_row("Warmmiete")
    total_rent = when(total_rent_row.isNull(), col("page.hard.warm_rent")).otherwise(
        total_rent_row["plain"]
    )
    amounts = raw_amounts() | {
        "warmmiete": total_rent,
        "heizkosten": text_fields["heizkosten"],
    }
    return {
        **text_fields,
        **{name: parse_german_amount(text) for name, text in amounts.items()},
        "building_year": extract(text_fields["building_year"], r"(\d{4})").cast("int"),
        "postcode": postcode(),
    }


def reject_reason() -> Column:
    """Return why a page is rejected from the feed, or null. Requires `page.hard`, `page.costs` and `page.blocks`."""
    hard_facts = (
        col("page.hard.warm_rent"),
        get("page.hard.cells", 1),
        get("page.hard.cells", 2),
    )
    rent = _find_cost_row("Kaltmiete")
    charge = _find_cost_row("Nebenkosten")
    deposit = _find_block("Kaution")
    prices = [
        (rent, rent["strong"]),
        (charge, charge["plain"]),
        (deposit, _block_value(deposit)),
    ]
    failures = {
        "no_hard_fact": any_of(fact.isNull() for fact in hard_facts),
        "no_price_text": any_of(
            element.isNotNull() & price.isNull() for element, price in prices
        ),
        "no_online_id": _block_value(_find_block("Immobilie")).isNull(),
        "no_building_year": _block_value(_find_block("Wohnanlage")).isNull(),
    }
    return first_matching_label(failures)


def _find_cost_row(keyword: str) -> Column:
    return first_match("page.costs", lambda row: row["label"].contains(keyword))


def _find_block(keyword: str) -> Column:
    return first_match("page.blocks", lambda block: block["label"].contains(keyword))


def _block_value(block: Column) -> Column:
    """Return the first non-null paragraph text, excluding text inside child elements."""
    return get(array_compact(block["own_texts"]), 0)
