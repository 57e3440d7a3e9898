"""Reference implementations of the jobs that process HTML offer pages, tables and general web pages."""

import re

from tests.by_hand.json_portals import A_NUMERIC_KEYS, B_NUMERIC_KEYS
from tests.by_hand.markup import nth, parse_html
from tests.by_hand.result_pages import (
    list_entries,
    list_page_completeness,
    offsite_link_filter,
)
from tests.by_hand.values import get, contains_any, number, parse_object, text, trim
from tests.support.tables import select_fields

TEXT_BLOCK_LABELS = {
    "text_description": "Objektbeschreibung",
    "text_ausstattung": "Ausstattung",
    "parking": "KFZ Stellplatz",
    "keywords": "Stichworte",
    "text_lage": "Lagebeschreibung",
}


def _paragraphs(block):
    return block.first("div", "section_content").children("p")


def _block_text(block):
    return (
        "\n".join(
            line for paragraph in _paragraphs(block) for line in paragraph.lines()
        )
        if block
        else None
    )


def _first_token(value):
    return None if value is None else value.split(" ")[0]


def _price_per_sqm(rent, area):
    return rent / area if rent is not None and area else None


class OfferPage:
    """The raw fields of an offer page."""

    def __init__(self, body):
        self.root = parse_html(body)
        quick_facts = self.root.first("div", "quickfacts")
        hard_facts = self.root.first("div", "hardfacts").children("div")
        self.raw = {
            "title": self.root.first("meta", property="og:title").attributes.get(
                "content"
            ),
            "image": self.root.first("meta", property="og:image").attributes.get(
                "content"
            ),
            "text_summary": quick_facts.first("h1").own_text(),
            "address": quick_facts.first("div", "location").first("span").own_text(),
            "facts": quick_facts.first("div", "merkmale").own_text(),
            "warm_rent": nth(hard_facts, 0).first("strong").own_text(),
            "area": nth(hard_facts, 1).own_text(),
            "num_rooms": nth(hard_facts, 2).own_text(),
            "kaltmiete": self.cost("Kaltmiete")
            .first("div", "datacontent")
            .first("strong")
            .own_text(),
        }
        for label in ["Nebenkosten", "Heizkosten", "Warmmiete"]:
            self.raw[label.lower()] = (
                self.cost(label).first("div", "datacontent").own_text()
            )
        for name, label in {
            "kaution": "Kaution",
            "online_id": "Immobilie",
            "building_year": "Wohnanlage",
        }.items():
            non_empty = [
                node
                for node in _paragraphs(self.block(label))
                if node.own_text() is not None
            ]
            self.raw[name] = nth(non_empty, 0).own_text()

    def cost(self, label):
        heading = nth(
            [node for node in self.root.all("h2") if "Preise" in node.joined_text()], 0
        )
        rows = [
            row
            for row in self.root.all("div", "datarow")
            if row.parent is heading.parent
        ]
        return nth(
            [
                row
                for row in rows
                if contains_any(row.first("div", "datalabel").joined_text(), label)
            ],
            0,
        )

    def block(self, label):
        blocks = self.root.all("div", "section_wrapper")
        return nth(
            [
                block
                for block in blocks
                if contains_any(
                    block.first("div", "section_label").joined_text(), label
                )
            ],
            0,
        )

    def reason(self):
        raw = self.raw
        price_nodes = {
            "kaltmiete": self.cost("Kaltmiete"),
            "nebenkosten": self.cost("Nebenkosten"),
            "kaution": self.block("Kaution"),
        }
        failures = {
            "no_hard_fact": None in (raw["warm_rent"], raw["area"], raw["num_rooms"]),
            "no_price_text": any(
                node and raw[name] is None for name, node in price_nodes.items()
            ),
            "no_online_id": raw["online_id"] is None,
            "no_building_year": raw["building_year"] is None,
        }
        return next((reason for reason, failed in failures.items() if failed), None)

    def fields(self):
        raw = self.raw
        warm_rent = raw["warm_rent"] and _first_token(raw["warm_rent"]).replace(".", "")
        return {
            **select_fields(raw, "title image address facts heizkosten text_summary"),
            **{
                name: trim(_first_token(raw[name]))
                for name in ["area", "kaltmiete", "nebenkosten"]
            },
            **{
                name: _block_text(self.block(label)) or ""
                for name, label in TEXT_BLOCK_LABELS.items()
            },
            "text_sonstiges": _block_text(self.block("Sonstiges")),
            "warmmiete": raw["warmmiete"] if self.cost("Warmmiete") else warm_rent,
            "kaution": _first_token(trim(raw["kaution"])),
            "num_rooms": trim(raw["num_rooms"]),
            "building_year": trim(raw["building_year"]),
            "online_id": raw["online_id"]
            and trim(raw["online_id"]).replace("Online-ID: ", ""),
        }


def _parse_offer_pages(tables):
    return [
        (response, OfferPage(response["body"]))
        for response in tables.ok("detail_docs", "portal_c")
    ]


def portal_c_feed_export(tables):
    complete_pages = [
        page for page in list_page_completeness(tables) if page["verdict"] == "complete"
    ]
    run_ids = {page["fetch_id"]: page["run_id"] for page in complete_pages}
    links = {
        (run_ids.get(link["fetch_id"]), link["url"])
        for link in offsite_link_filter(tables)
        if link["allowed"]
    }
    for response, page in _parse_offer_pages(tables):
        if (key := (response["run_id"], response["url"])) in links:
            links.remove(key)
            if page.reason() is None:
                yield select_fields(response, "run_id url") | page.fields()


def portal_c_rejects(tables):
    for response, page in _parse_offer_pages(tables):
        if page.reason():
            yield select_fields(response, "fetch_id url") | {"reason": page.reason()}


def stream_portal_c_feed(tables):
    for response, page in _parse_offer_pages(tables):
        if page.raw["online_id"] is not None:
            offer = response | page.fields()
            yield select_fields(
                offer,
                "fetch_id run_id url online_id title image address facts text_description",
            )


def _parse_amount(value):
    return number(
        re.match("[0-9.,]*", trim(value or ""))[0].replace(".", "").replace(",", ".")
    )


def portal_c_typed_offers(tables):
    pages_with_id = [
        (response, page)
        for response, page in _parse_offer_pages(tables)
        if page.raw["online_id"] is not None
    ]
    latest = {response["url"]: (response, page) for response, page in pages_with_id}
    for response, page in latest.values():
        offer = {
            name: _parse_amount(page.raw[name])
            for name in ["kaltmiete", "nebenkosten", "area"]
        }
        postcode = re.match("[0-9]{5}", trim(page.raw["address"] or ""))
        yield select_fields(response, "url fetch_id") | offer | {
            "online_id": page.fields()["online_id"],
            "num_rooms": _parse_amount(page.raw["num_rooms"]) or 1.0,
            "preis_qm_kalt": _price_per_sqm(offer["kaltmiete"], offer["area"]),
            "postcode": postcode and int(postcode[0]),
        }


def portal_c_load(tables):
    complete_fetch_ids = {
        page["fetch_id"]
        for page in list_page_completeness(tables)
        if page["verdict"] == "complete"
    }
    offer_ids = {
        (entry["fetch_id"], entry["pos"]): entry["offer_id"]
        for entry in list_entries(tables)
    }
    links = [
        link
        for link in offsite_link_filter(tables)
        if link["allowed"] and link["fetch_id"] in complete_fetch_ids
    ]
    centroids = {row["postcode"]: row for row in tables.rows("postcode_geo")}
    seen_ids = {
        None,
        *(offer_id for site, offer_id in tables.known_offers() if site == "portal_c"),
    }
    for response, page in _parse_offer_pages(tables):
        raw = page.raw
        offer = {
            name: _parse_amount(raw[name])
            for name in ["kaltmiete", "nebenkosten", "area"]
        }
        postcode = int(re.match("[0-9]{5}|", trim(raw["address"] or ""))[0] or 0)
        if (
            page.reason()
            or postcode < 10000
            or (price := _price_per_sqm(offer["kaltmiete"], offer["area"])) is None
        ):
            continue
        offer |= {
            **select_fields(response, "site url"),
            **select_fields(raw, "title image address"),
            "postcode": postcode,
            "warmmiete": _parse_amount(
                raw["warmmiete"] if page.cost("Warmmiete") else raw["warm_rent"]
            ),
            "heizungskosten": _parse_amount(raw["heizkosten"]),
            "num_rooms": _parse_amount(raw["num_rooms"]) or 1.0,
            "preis_qm_kalt": price,
            "energy_building_year": int(
                [*re.findall("[0-9]{4}", raw["building_year"]), 0][0]
            ),
            "geo_latitude": centroids.get(postcode, {}).get("latitude"),
            "geo_longitude": centroids.get(postcode, {}).get("longitude"),
            "freetext_property_description": page.fields()["text_description"],
        }
        for offer_id in {
            offer_ids[link["fetch_id"], link["pos"]]
            for link in links
            if link["url"] == response["url"]
        } - seen_ids:
            seen_ids.add(offer_id)
            yield offer | {"offer_id": offer_id}


def all_sources_union(tables):
    common_fields = "kaltmiete nebenkosten area num_rooms"
    for response in tables.ok("detail_docs", "portal_a", "portal_b", "portal_c"):
        document = parse_object(response["body"])
        if response["site"] == "portal_a":
            keys = select_fields(A_NUMERIC_KEYS, common_fields) | {
                "postcode": "postcode"
            }
            fields = {name: text(get(document, key)) for name, key in keys.items()}
        elif response["site"] == "portal_b":
            keys = select_fields(B_NUMERIC_KEYS, f"{common_fields} heizungskosten") | {
                "postcode": "obj_zipCode"
            }
            fields = {
                name: text(get(document, "adTargetingParameters", key))
                for name, key in keys.items()
            }
        else:
            fields = select_fields(
                OfferPage(response["body"]).raw, f"{common_fields} image facts"
            )
        null_defaults = dict.fromkeys(["postcode", "heizungskosten", "image", "facts"])
        yield select_fields(response, "fetch_id site url") | null_defaults | fields


def html_labelled_blocks(tables):
    for response in tables.ok("detail_docs", "portal_c"):
        for block_no, block in enumerate(
            parse_html(response["body"]).all("div", "section_wrapper")
        ):
            yield {
                "fetch_id": response["fetch_id"],
                "block_no": block_no,
                "label": block.first("div", "section_label").joined_text(),
                "paragraphs": len(_paragraphs(block)),
                "block_text": _block_text(block),
            }


def html_table_cells(tables):
    for response in tables.ok("proxy_pages"):
        for table_no, table in enumerate(parse_html(response["body"]).all("table")):
            nested_rows = [
                row for inner in table.all("table") for row in inner.all("tr")
            ]
            rows = [
                row.children("td", "th")
                for row in table.all("tr")
                if row not in nested_rows
            ]
            for row_no, cells in enumerate(rows[1:], 1):
                for col_no, cell in enumerate(cells):
                    cell_key = {
                        "fetch_id": response["fetch_id"],
                        "table_no": table_no,
                        "row_no": row_no,
                        "col_no": col_no,
                    }
                    yield cell_key | {
                        "header": nth(rows[0], col_no).joined_text(),
                        "cell_text": cell.joined_text(),
                    }


def proxy_list_refresh(tables):
    for response in {
        response["url"]: response for response in tables.ok("proxy_pages")
    }.values():
        for row_no, row in enumerate(
            parse_html(response["body"]).first("table", id="proxylisttable").all("tr")
        ):
            cells = [nth(row.children("td"), index).own_text() for index in (0, 1)]
            if row_no and all(cells):
                yield select_fields(response, "url fetch_id") | {
                    "row_no": row_no,
                    "line": ":".join(cells),
                }


def html_rule_extraction(tables):
    for page in tables.rows("pages"):
        root = parse_html(page["html"])
        descendants = {
            ancestor_tag: [
                node
                for node in root.all(tag)
                if ancestor_tag in (ancestor.tag for ancestor in node.ancestors())
            ]
            for ancestor_tag, tag in [("nav", "a"), ("article", "p")]
        }
        matches_by_rule = {
            "title": [node.own_text() for node in root.all("title")],
            "language": [node.attributes.get("lang") for node in root.all("html")],
            "link": [node.attributes.get("href") for node in descendants["nav"]],
            "advert": [node.joined_text() for node in root.all("div", "ad")],
            "paragraph": [node.joined_text() for node in descendants["article"]],
        }
        for name, values in matches_by_rule.items():
            for match_no, value in enumerate(filter(None, values)):
                yield {
                    "page_id": page["page_id"],
                    "rule_name": name,
                    "match_no": match_no,
                    "extracted": value,
                }
