"""Reference implementations of the jobs that process crawled items."""

from importlib.resources import files

from rentspark.plans.loading.replays import RELAXED_RULES
from tests.by_hand.values import integer, is_finite, number, trim
from tests.support.tables import select_fields


def items_for_database(tables):
    stored_keys, inserted = tables.known_offers(), []
    for item in sorted(
        tables.rows("raw_items"), key=lambda item: (item["scraped_at"], item["item_id"])
    ):
        offer_id = integer(item["offer_id"])
        postcode = integer(item["postcode"]) or 0
        rent = number(item["kaltmiete"])
        area = number(item["area"])
        is_valid = (
            offer_id is not None
            and postcode >= 10000
            and is_finite(rent)
            and is_finite(area)
            and area != 0
        )
        if (
            is_valid
            and not item["extra_fields"]
            and (item["site"], offer_id) not in stored_keys
        ):
            stored_keys.add((item["site"], offer_id))
            values = {
                "offer_id": offer_id,
                "postcode": postcode,
                "kaltmiete": rent,
                "area": area,
            }
            inserted.append(
                select_fields(item, "site title")
                | values
                | {"preis_qm_kalt": rent / area}
            )
    return inserted


def _reject_reason(item, parse_number, lowest_postcode, ignored_fields=()):
    failures = {
        "bad_rent_or_area": parse_number(item["kaltmiete"]) is None
        or not parse_number(item["area"]),
        "bad_offer_id": integer(item["offer_id"]) is None,
        "bad_postcode": (integer(item["postcode"]) or 0) < lowest_postcode,
        "unknown_field": any(
            not field or field["name"] not in ignored_fields
            for field in item["extra_fields"] or []
        ),
    }
    return next((reason for reason, failed in failures.items() if failed), None)


def _parse_decimal_comma(text):
    return number(
        text.replace(".", "").replace(",", ".") if "," in (text or "") else text
    )


def quarantine_replay(tables):
    items_by_id = {item["item_id"]: item for item in tables.rows("raw_items")}
    items = sorted(
        items_by_id.values(), key=lambda item: (item["scraped_at"], item["item_id"])
    )
    valid_keys = {
        (item["site"], integer(item["offer_id"]))
        for item in items
        if not _reject_reason(item, number, 10000)
    }
    outcome_by_key = dict.fromkeys(tables.known_offers() | valid_keys, "already_stored")
    centroids = {
        row["postcode"]: (row["latitude"], row["longitude"])
        for row in tables.rows("postcode_geo")
    }
    for item in (item for item in items if _reject_reason(item, number, 10000)):
        key = (item["site"], integer(item["offer_id"]))
        values = [None] * 7
        outcome = _reject_reason(
            item, _parse_decimal_comma, 1000, RELAXED_RULES.dispensable_fields
        ) or outcome_by_key.get(key, "loaded")
        if outcome == "loaded":
            outcome_by_key[key], postcode = "later_version", integer(item["postcode"])
            raw = select_fields(
                item, "kaltmiete area num_rooms geo_latitude geo_longitude"
            )
            rent, area, rooms, *coordinates = map(_parse_decimal_comma, raw.values())
            coordinates = (
                centroids.get(postcode, (None, None))
                if None in coordinates
                else coordinates
            )
            values = [postcode, rent, area, rooms or 1.0, rent / area, *coordinates]
        columns = "site offer_id outcome postcode kaltmiete area num_rooms preis_qm_kalt geo_latitude geo_longitude"
        yield select_fields(item, "item_id") | dict(
            zip(columns.split(), [*key, outcome, *values])
        )


def rental_publish(tables):
    merged = tables.sql(
        files("rentspark.plans.loading").joinpath("rental_upsert.sql").read_text()
    )
    newest_first = sorted(merged, key=lambda row: -(row["old_rental_id"] or 0))
    for row in {(row["site"], row["offer_id"]): row for row in newest_first}.values():
        amounts = select_fields(row, "warmmiete kaltmiete area preis_qm_kalt")
        amounts = {
            name: value if is_finite(value) else None for name, value in amounts.items()
        }
        region = (
            f"{row['postcode']:05}"[:2] if 0 <= row["postcode"] <= 99999 else "other"
        )
        for feed_format in ("json", "csv"):
            destination = {
                "feed_format": feed_format,
                "folder": f"{feed_format}/region={region}",
            }
            yield select_fields(
                row, "site offer_id title postcode"
            ) | amounts | destination


def parse_german_number(written):
    """Parse a string with well-formed German thousands separators or a decimal comma; otherwise return None."""
    integer_part, comma, decimals = trim(written or "").partition(",")
    digits = integer_part.replace(".", "")
    if not all(
        part.isascii() and part.isdigit()
        for part in [digits, *([decimals] if comma else [])]
    ):
        return None
    is_well_formed = (
        f"{int(digits):,}".replace(",", ".") == integer_part
        if "." in integer_part
        else bool(comma)
    )
    return float(f"{digits}.{decimals}") if is_well_formed else None


def german_notation_check(tables):
    for item in {item["item_id"]: item for item in tables.rows("raw_items")}.values():
        for column, raw in select_fields(
            item, "warmmiete kaltmiete nebenkosten heizungskosten area num_rooms"
        ).items():
            if (german_value := parse_german_number(raw)) is not None:
                comparison = {
                    "column_name": column,
                    "written": raw,
                    "read_as": number(raw),
                    "meant": german_value,
                }
                yield select_fields(item, "item_id site") | comparison
