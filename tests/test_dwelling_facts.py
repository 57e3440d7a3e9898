"""Tests for extracting dwelling facts from synthetic, hand-labelled descriptions."""

from datetime import date

import pytest

from rentspark.plans.extraction.dwelling_facts import (
    dwelling_facts_recognition,
    extract_dwelling_facts,
)
from tests.by_hand.html_pages import OfferPage
from tests.support.adverts import ADVERTS, SEEN_ON
from tests.support.tables import create_dataframe, collect_as_dicts

EXPECTED_FACTS_BY_TEXT = {
    "Etagenwohnung\n12. OG\nBezug: ab 1.6.2025": {
        "dwelling_type": "flat",
        "floor_level": 12,
        "move_in_on": date(2025, 6, 1),
    },
    "Maisonettewohnung im Hochparterre": {
        "dwelling_type": "maisonette",
        "floor_level": 0,
        "move_in_kind": "missing",
    },
    "Loft\nSouterrain\nBezug:  Sofort": {
        "floor_level": -1,
        "move_in_kind": "immediate",
        "move_in_on": date(2025, 11, 3),
    },
    "Studio on the 2nd floor, available from 2026-01-15": {
        "floor_level": 2,
        "move_in_on": date(2026, 1, 15),
    },
    "Bezug: Mitte März": {
        "move_in_kind": "approximate",
        "move_in_on": date(2026, 3, 15),
    },
    "Bezug: Ende Oktober": {"move_in_on": date(2025, 10, 28)},
    "Bezug: ab Mai 2027": {"move_in_on": date(2027, 5, 1)},
    "Bezug: nach Vereinbarung": {"move_in_kind": "by_arrangement", "move_in_on": None},
    "Bezug: 31.02.2025": {
        "move_in_kind": "other",
        "move_in_on": None,
        "floor_level": None,
    },
    "Dielen\nRollläden\nBlick über die Dächer": {
        "fittings": "cellar,floorboards,shutters",
        "view": "über die Dächer",
    },
    "Ohne Balkon, kein Aufzug, Kindergarten gegenüber": {
        "fittings": "cellar",
        "floor_level": None,
    },
    "Balkon: nein": {"fittings": "cellar"},
    "Aufzug nicht vorhanden": {"fittings": "cellar"},
    "ohne Balkon und Garten, aber mit Aufzug": {"fittings": "cellar,lift"},
    "Bezugsfrei ab 01.06.2025, Einbauküche": {
        "move_in_kind": "date",
        "move_in_on": date(2025, 6, 1),
    },
    "Bezug: sofort, 3. OG": {"move_in_kind": "immediate", "floor_level": 3},
    "Etage 3 von 5": {"floor_level": 3},
    "im dritten Stock": {"floor_level": 3},
    "Einfamilienhaus mit Einliegerwohnung": {"dwelling_type": "house"},
    "Einliegerwohnung im Einfamilienhaus": {"dwelling_type": "flat"},
    None: {
        "dwelling_type": "house",
        "floor_level": None,
        "fittings": "cellar",
        "view": None,
    },
}


@pytest.fixture(scope="module")
def recognised(spark):
    descriptions_df = create_dataframe(
        spark, "dwelling string", zip(EXPECTED_FACTS_BY_TEXT)
    ).selectExpr(
        "*",
        "'Helle 5-Zimmer-Haushälfte' AS title",
        "'Keller' AS features",
        "DATE '2025-11-03' AS seen_on",
    )
    return {
        row["dwelling"]: row
        for row in collect_as_dicts(extract_dwelling_facts(descriptions_df))
    }


@pytest.mark.parametrize("description", EXPECTED_FACTS_BY_TEXT)
def test_extracts_expected_facts(recognised, description):
    assert {
        name: recognised[description][name]
        for name in EXPECTED_FACTS_BY_TEXT[description]
    } == EXPECTED_FACTS_BY_TEXT[description]


@pytest.mark.parametrize(
    "field", ["dwelling_type", "floor_level", "move_in_on", "fittings"]
)
def test_accuracy_on_free_text_adverts(spark, field):
    descriptions_df = create_dataframe(
        spark, "dwelling string", [(advert.text,) for advert in ADVERTS]
    ).selectExpr(
        "*", "string(NULL) AS title", "'' AS features", f"DATE '{SEEN_ON}' AS seen_on"
    )
    actual = dict(
        extract_dwelling_facts(descriptions_df).select("dwelling", field).collect()
    )
    mismatches = {
        advert.text: actual[advert.text]
        for advert in ADVERTS
        if actual[advert.text] != getattr(advert, field)
    }
    assert len(mismatches) <= 0.15 * len(ADVERTS), mismatches


def test_extracts_complete_facts_for_at_least_95_percent_of_descriptions(spark, sample):
    pages = {
        row["fetch_id"]: OfferPage(row["body"])
        for row in sample.ok("detail_docs", "portal_c")
    }
    facts = dwelling_facts_recognition(spark, sample.data_dir).collect()
    assert len({row.url for row in facts}) == len(facts)
    rows_with_description = [
        row for row in facts if pages[row.fetch_id].block("Die Wohnung")
    ]
    complete_rows = [
        row
        for row in rows_with_description
        if row.dwelling_type and row.floor_level is not None and row.fittings
        if row.move_in_kind not in ("other", "missing")
    ]
    assert len(complete_rows) >= 0.95 * len(rows_with_description) > 0
