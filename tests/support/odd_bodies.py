"""Fuzzers for edge-case JSON and HTML response bodies. All bodies, including the malformed ones, are synthetic."""

import json
import random

from tests.by_hand.json_portals import (
    A_CODE_MAPPINGS,
    A_KEYS,
    B_FLAG_KEYS,
    B_NUMERIC_KEYS,
    B_TEXT_KEYS,
)
from tests.support.odd_values import HREFS, JSON_VALUES, POSTCODES

_ATTRIBUTE_LABELS = [
    "Kaution:",
    "Deposit",
    "kaution",
    "Preis/m² ohne Kaution",
    "Net Price/m²",
    "Bezugsfrei ab",
    "Vacant",
]
_SECTION_TYPES = [
    "TITLE",
    "MAP",
    "ATTRIBUTE_LIST",
    "ATTRIBUTE_LIST",
    "TEXT_AREA",
    "TEXT_AREA",
    "map",
]
_SECTION_TITLES = [
    *[
        "Kosten",
        "Main criteria",
        "Hauptkriterien & Costs",
        "Lage & Ausstattung",
        "Wohnanlage",
        "Location",
    ],
    *["Sonstiges / Objektbeschreibung", "Further notes"],
]
_BLOCK_LABELS = [
    *["Kaution", "Objektbeschreibung", "Ausstattung", " Sonstiges "],
    *["KFZ Stellplatz", "Stichworte", "Lagebeschreibung"],
]
_COST_LABELS = [
    "<strong>Kaltmiete</strong>",
    "<div>Nebenkosten</div>",
    "Heizkosten (ca.)",
    "Warmmiete",
]
_HTML_TEXTS = [
    *["1.234,50 €", "\n 3 ", " 45,5 m² ", "0", "1,2,3", "900&nbsp;€", " "],
    *["a &amp; b < c<br> d", "<b>bold", "x<!-- y -->z"],
]
_CELLS = [
    "192.0.2.1",
    " 8080 ",
    "",
    "<b>80</b>",
    "A &amp; B",
    "<table><tr><td>x<td>y<tr><td>z</table>",
]
_PAGE_FRAGMENTS = [
    *[
        "<nav><ul><li><a href='/a?b=1&amp;c'>a<li><a href=''>b</ul></nav>",
        "<article>",
        "</article>",
    ],
    *["<div class='x ad'>", "</div>", "<div class=advert>", "<p>", "</p>"],
    *["<title> Tom &amp; Ann </title>", '<script>"</p>"</script>'],
]


class BiasedRandom(random.Random):
    """Random generator with sampling helpers biased towards the common case."""

    def chance(self, probability):
        return self.random() < probability

    def maybe(self, value, alternative=None):
        return alternative if self.chance(0.1) else value

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]


class JsonFuzzer:
    """Generate random JSON documents as strings."""

    def __init__(self, rng):
        self.dice = rng

    def object(self, members, noise=0.06):
        """Build a JSON object string from keys and serialized values, randomly dropping members or replacing values."""
        fuzzed_members = {
            key: self.anything() if self.dice.chance(noise) else value
            for key, value in members.items()
        }
        colon, comma = self.dice.choice([(":", ","), (" : ", " ,\n ")])
        pairs = [
            f'"{key}"{colon}{value}'
            for key, value in fuzzed_members.items()
            if not self.dice.chance(noise / 3)
        ]
        return "{" + comma.join(pairs) + "}"

    def array(self, factory, max_count):
        return (
            "["
            + ",".join(
                self.dice.some(
                    lambda: self.dice.maybe(factory(), self.anything()), max_count
                )
            )
            + "]"
        )

    def one_of(self, *values):
        return json.dumps(self.dice.choice(values))

    def anything(self):
        return self.dice.choice(JSON_VALUES)

    def damaged(self, body):
        invalid_bodies = [
            None,
            "",
            "[]",
            "null",
            "<html>",
            body[: len(body) // 2],
            f"{body} x",
            f"{body},1",
            '{"a":01.5}',
        ]
        return self.dice.maybe(
            self.dice.choice([body, body, f" \n{body}\t"]),
            self.dice.choice(invalid_bodies),
        )

    def result_page(self, offer_id_factory):
        def make_id_json():
            return self.dice.choice(["{}", '"{}"', '" {} "', "{}.5"]).format(
                offer_id_factory()
            )

        def make_offer():
            title = self.one_of(
                "Helle Wohnung", "Haus", "Loft", "WohnungsTAUSCH", "Swap it", ""
            )
            return self.object(
                {"offer_id": make_id_json(), "offer_title": title, "id": "1"}
            )

        def make_marker():
            return self.object(
                {"objects": self.array(lambda: self.object({"id": make_id_json()}), 3)}
            )

        offers = self.object({"offers": self.array(make_offer, 6)})
        return self.object({"_embedded": offers, "markers": self.array(make_marker, 4)})

    def flat_offer(self, offer_id):
        members = {
            key: self.anything() for key in [*A_KEYS, "terrace", "Terrace", "[odd key]"]
        }
        members |= {
            key: self.one_of(*map(str, range(len(labels))), 1.5)
            for key, labels in A_CODE_MAPPINGS.items()
        }
        members |= {
            "offer_id": str(offer_id),
            "postcode": self.one_of(*POSTCODES, "01067"),
            "city_id": '"8"',
            "rent_type": "2",
            "rent_costs": self.one_of("700", 850.5),
            "property_size": "50.50",
            "images": self.one_of([], [None]),
            "offer_in_exchange": self.one_of("0", 1, 2),
        }
        return self.object(members)

    def section(self):
        def make_attribute():
            return self.object(
                {"label": self.one_of(*_ATTRIBUTE_LABELS), "text": self.anything()}
            )

        members = {
            "text": self.anything(),
            "addressLine1": self.anything(),
            "type": self.one_of(*_SECTION_TYPES),
            "title": self.one_of(*_SECTION_TITLES),
            "addressLine2": self.one_of(
                "10115 Mitte", "The full address is available from the agent. Mitte"
            ),
            "location": self.object({"lat": "52.50", "lng": '"13.4"'}, noise=0.3),
            "attributes": self.array(make_attribute, 4),
        }
        return self.object(members)

    def sectioned_offer(self, offer_id):
        unconstrained_keys = [
            *B_TEXT_KEYS.values(),
            *B_NUMERIC_KEYS.values(),
            "obj_floor",
            "obj_yearConstructed",
        ]
        parameters = {key: self.anything() for key in unconstrained_keys}
        parameters |= {key: self.one_of("y", "n", "Y", True) for key in B_FLAG_KEYS}
        parameters |= {
            "obj_scoutId": f'"{offer_id}"',
            "obj_zipCode": self.one_of(*POSTCODES, 9999),
            "obj_baseRent": '"900"',
            "obj_livingSpace": "60",
            "obj_immotype": self.one_of("haus_miete", "wohnung_miete", "Haus_Miete"),
        }
        return self.object(
            {
                "sections": self.array(self.section, 9),
                "adTargetingParameters": self.object(parameters),
            }
        )


class HtmlFuzzer:
    """Generate random HTML pages."""

    def __init__(self, rng):
        self.dice = rng

    def several(self, factory, max_count):
        return "".join(self.dice.some(factory, max_count))

    def text(self):
        return self.dice.choice(_HTML_TEXTS) if self.dice.chance(0.97) else ""

    def result_page(self, offer_id_factory):
        rng = self.dice

        def make_card():
            estate_id = rng.maybe(
                f"data-estateid='{rng.maybe(offer_id_factory(), 'ad')} '", ""
            )
            link = rng.maybe(
                f'<a name=x></a><A HREF="{rng.choice(HREFS)}">flat</a>', ""
            )
            inner = f'<a href="/agent"></a><div class="clear listitem"><b><a href="/deep"></a></b>{link}</div>'
            return f'<DIV class="a listitem_wrap" {estate_id}>{inner}</div>'

        cards = rng.some(make_card, 5)
        ids = rng.maybe(f'value="{",".join("1" * rng.maybe(len(cards), 9))}"', "")
        pager = self.several(
            lambda: f'<a href="?sort=new&amp;cp={rng.randint(1, 12)}#top">more</a>', 2
        )
        hidden = f"<!-- {make_card()} --><script>show(`{make_card()}`)</script>"
        listing = f"<div class=listitem_wrapper>{''.join(cards)}</div>"
        return f"<input id=estateIds {ids}>{hidden}{listing}<div class=pager>{pager}<a>"

    def cost_row(self):
        label = f"<div class=datalabel>{self.dice.choice(_COST_LABELS)}</div>"
        value = f'<div class="right datacontent">{self.text()}<strong>{self.text()}</strong></div>'
        return f'<div class="datarow">{label}{value}</div>'

    def block(self, label=None, prefix_html=""):
        heading = self.dice.maybe(
            f"<div class='section_label'>{label or self.dice.choice(_BLOCK_LABELS)}</div>",
            "",
        )
        paragraphs = self.several(
            lambda: f"<p>{self.text()}{self.dice.choice(['</p>', '</P>loose', ''])}", 3
        )
        content = f'<div class="section_content"><div><p>deep</p></div>{prefix_html}{paragraphs}</div>'
        return f'<DIV CLASS="section_wrapper">{heading}{content}</DIV>'

    def offer_page(self):
        rng = self.dice
        address = rng.choice(
            [" 10115 Mitte", "01067 Altstadt", "1011 Ort", "101157", ""]
        )
        location = f"<div class=location><span>{address}</span><span>Karte</span></div>"
        facts = f"<div><strong>{self.text()}</strong></div><div>{self.text()}</div><div>{self.text()}</div>"
        parts = [
            "<META content='Haus &amp; \"Hof\" > 1' property=og:title /><meta property='og:image' content=''>",
            f'<div class="left quickfacts"><h1>Haus</h1>{location}<div class=merkmale>{self.text()}</div></div>',
            f'<div class="hardfacts">{facts}</div><div><h2>Energie</h2>{self.cost_row()}</div>',
            f"<div>{rng.maybe('', self.cost_row())}<h2>Preise &amp; Kosten</h2>{self.several(self.cost_row, 4)}</div>",
            self.block("<h2>Immobilie</h2>", "<p></p><p> Online-ID: k1 </p>"),
            self.block("Wohnanlage", "<p>Baujahr: 1984 "),
            *rng.some(self.block, 5),
        ]
        return "<!DOCTYPE html><html><style>p > a {}</style>" + "".join(
            part for part in parts if rng.chance(0.96)
        )

    def table_row(self):
        rng = self.dice
        cells = self.several(
            lambda: f"<td>{rng.choice(_CELLS)}{rng.choice(['</td>', ''])}", 4
        )
        return f"<tr>{rng.maybe('', '<th>no.</th>')}{cells}{rng.choice(['</tr>', ''])}"

    def table_page(self):
        head = "<thead><tr><th>Address</th><th></th></thead>"
        table = f"<table id='proxylisttable'>{head}<tbody>{self.several(self.table_row, 9)}</table>"
        return f"<table class=menu>{self.table_row()}{self.table_row()}</table>{self.dice.maybe(table, '')}"

    def web_page(self):
        return "<HTML LANG=de>" + self.several(
            lambda: self.dice.choice(_PAGE_FRAGMENTS) + self.text(), 25
        )
