"""Synthetic, hand-labelled free-text adverts for evaluating the extraction patterns. Do not tune the patterns on them."""

from datetime import date
from typing import NamedTuple

SEEN_ON = date(2025, 4, 7)


class Advert(NamedTuple):
    text: str
    dwelling_type: str | None
    floor_level: int | None
    move_in_on: date | None
    fittings: str


def _make_advert(labels, text):
    dwelling_type, floor, move_in_on, fittings = (
        None if label == "-" else label for label in labels.split()
    )
    return Advert(
        text,
        dwelling_type,
        floor and int(floor),
        move_in_on and date.fromisoformat(move_in_on),
        fittings or "",
    )


ADVERTS = [
    _make_advert(*pair)
    for pair in [
        (
            "flat 2 2025-07-01 balcony",
            "Sonnige Altbauwohnung im 2. Obergeschoss mit Südbalkon. Frei ab 1. Juli 2025.",
        ),
        (
            "house - 2025-08-15 terrace,garden",
            "Reihenendhaus mit Terrasse und Garten, ab 15.08.2025 zu vermieten.",
        ),
        (
            "apartment 5 2025-04-07 lift",
            "Möbliertes Apartment, fünfte Etage, Fahrstuhl im Haus, sofort beziehbar.",
        ),
        (
            "attic_flat 4 - fitted_kitchen",
            "Gemütliche Dachgeschosswohnung (4. OG, leider kein Aufzug) mit neuer EBK.",
        ),
        (
            "flat 0 2025-05-01 garden,cellar",
            "Erdgeschosswohnung mit Gartenanteil und Kellerraum. Einzug zum 01.05.25",
        ),
        (
            "flat 3 2025-06-01 balcony,parquet",
            "Third-floor flat with parquet and a balcony. Available from 1 June.",
        ),
        (
            "penthouse 12 2025-04-07 terrace,lift",
            "Penthouse, 12th floor, private lift, roof terrace. Available now.",
        ),
        (
            "maisonette 1 - bathtub",
            "Maisonette, Eingang im ersten Stock. Bad mit Wanne. Bezug nach Absprache.",
        ),
        (
            "house - 2025-09-28 cellar,shutters",
            "Doppelhaushälfte, voll unterkellert, Rollläden. Ende September frei.",
        ),
        (
            "loft 1 2025-10-01 -",
            "Loft in alter Fabrik, 1. Etage. Weder Balkon noch Keller. Mietbeginn: 01.10.2025",
        ),
        (
            "flat -1 - tiles",
            "Kleine Wohnung im Souterrain eines Zweifamilienhauses, komplett gefliest.",
        ),
        (
            "flat 2 2025-05-15 lift",
            "2-Zi.-Whg., Etage: 2, Balkon: nein, Aufzug: ja, verfügbar ab 15.5.2025",
        ),
        (
            "house - 2025-07-15 garden",
            "Detached house with a large garden, no cellar. Move-in date: mid-July.",
        ),
        (
            "flat 1 - floorboards",
            "In einer Jugendstilvilla: Wohnung im 1.OG mit Stuck und abgezogenen Holzdielen.",
        ),
        (
            "apartment 0 2025-06-01 laminate",
            "Studio im Hochparterre, Laminatboden, ab Juni bezugsfertig.",
        ),
        (
            "flat 6 - balcony,lift",
            "Die Wohnung liegt im sechsten Stock und ist per Aufzug erreichbar. Zwei Balkone!",
        ),
        (
            "house - - terrace,underfloor_heating",
            "Ebenerdiger Bungalow mit Fußbodenheizung und Sonnenterrasse.",
        ),
        (
            "flat 3 2025-04-07 cellar",
            "Etagenwohnung, 3. Stock. Einen Aufzug gibt es nicht. Keller. Ab sofort frei.",
        ),
        (
            "flat 0 2025-12-01 terrace",
            "Ground floor flat with patio, without fitted kitchen; available 2025-12-01.",
        ),
        (
            "flat 4 2025-06-01 balcony",
            "Drei Zimmer, Küche, Bad unterm Dach, vier Treppen hoch, Loggia. Ab dem 1.6.",
        ),
        (
            "maisonette 3 2026-01-01 parquet",
            "Galeriewohnung im 3. OG, Eichenparkett. Bezugstermin: 1. Januar 2026",
        ),
        (
            "flat 1 2025-05-01 balcony",
            "Wohnung, 1. Stock, Balkon. Einbauküche bringt der Mieter mit. Frei ab Mai.",
        ),
        (
            "house - 2025-08-01 garden,radiators",
            "Cottage with garden and new radiators, available from August 2025.",
        ),
        (
            "flat 7 - lift,double_glazing",
            "Flat on the seventh floor, double-glazed windows, elevator, no balcony.",
        ),
    ]
]
