"""Reference implementations of the jobs that process search result pages."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.by_hand.markup import parse_html, resolve_url
from tests.by_hand.values import (
    list_or_empty,
    get,
    contains_any,
    integer,
    parse_object,
    text,
)
from tests.support.tables import group_rows, select_fields

JSON_PORTALS = ("portal_a", "portal_b")


def _extract_cards(page):
    return parse_html(page["body"]).all("div", "listitem_wrap")


def _extract_page_entries(page):
    document = parse_object(page["body"])
    if page["site"] == "portal_a":
        offers = list_or_empty(get(document, "_embedded", "offers"))
        entries = [
            (get(offer, "offer_id"), text(get(offer, "offer_title")))
            for offer in offers
        ]
    elif page["site"] == "portal_b":
        markers = list_or_empty(get(document, "markers"))
        entries = [
            (get(offer, "id"), None)
            for marker in markers
            for offer in list_or_empty(get(marker, "objects"))
        ]
    else:
        entries = [
            (card.attributes.get("data-estateid"), None)
            for card in _extract_cards(page)
        ]
    for pos, (raw_id, title) in enumerate(entries):
        is_swap = (
            None if title is None else contains_any(title.lower(), "tausch", "swap")
        )
        ids = {"raw_id": text(raw_id), "offer_id": integer(raw_id)}
        yield page | ids | {"pos": pos, "title": title, "is_swap": is_swap}


def _extract_entries(tables):
    return [
        entry
        for page in tables.ok("list_pages", *JSON_PORTALS, "portal_c")
        for entry in _extract_page_entries(page)
    ]


def sightings(tables):
    return [
        entry for entry in _extract_entries(tables) if entry["offer_id"] is not None
    ]


def _classify_entry(entry, known):
    if (
        entry["offer_id"] is None
        or entry["site"] == "portal_a"
        and entry["title"] is None
    ):
        return "unusable"
    if entry["is_swap"]:
        return "swaps"
    return "known" if (entry["site"], entry["offer_id"]) in known else "new_offers"


def get_request_candidates(tables):
    known = tables.known_offers()
    entries = [
        entry for entry in _extract_entries(tables) if entry["site"] in JSON_PORTALS
    ]
    return [entry for entry in entries if _classify_entry(entry, known) == "new_offers"]


def list_entries(tables):
    return [
        select_fields(entry, "fetch_id pos run_id site raw_id offer_id title is_swap")
        for entry in _extract_entries(tables)
    ]


def detail_request_queue(tables):
    base_urls = {
        "portal_a": "https://www.portal-a.example/api/offers/",
        "portal_b": "https://api.portal-b.example/expose/",
    }
    for key, rows in group_rows(
        get_request_candidates(tables), "run_id", "site", "offer_id"
    ):
        yield key | select_fields(rows[0], "fetch_id pos") | {
            "url": f"{base_urls[key['site']]}{key['offer_id']}"
        }


def stream_request_dedupe(tables):
    return [
        select_fields(request, "run_id site offer_id")
        for request in detail_request_queue(tables)
    ]


def new_offers_per_page(tables):
    known = tables.known_offers()
    for page in tables.ok("list_pages", *JSON_PORTALS):
        category_counts = Counter(
            _classify_entry(entry, known) for entry in _extract_page_entries(page)
        )
        yield select_fields(page, "fetch_id site") | {
            "entries": category_counts.total()
        } | select_fields(category_counts, "unusable swaps known new_offers")


def list_page_completeness(tables):
    for page in tables.ok("list_pages", "portal_c"):
        ids = (
            parse_html(page["body"])
            .first("input", id="estateIds")
            .attributes.get("value")
        )
        declared_count = None if ids is None else ids.count(",") + 1
        card_count = len(_extract_cards(page))
        status = (
            "no_ids"
            if ids is None
            else "complete" if declared_count == card_count else "incomplete"
        )
        yield select_fields(page, "fetch_id run_id") | {
            "declared": declared_count,
            "cards": card_count,
            "verdict": status,
        }


def offsite_link_filter(tables):
    for page in tables.ok("list_pages", "portal_c"):
        for pos, card in enumerate(_extract_cards(page)):
            links = [
                link
                for link in card.all("a")
                if link.parent in card.all("div", "listitem")
            ]
            href = next(
                (
                    link.attributes["href"]
                    for link in links
                    if "href" in link.attributes
                ),
                None,
            )
            url, host = resolve_url(page["url"], href)
            is_allowed = f".{host}".endswith(".portal-c.example")
            yield {
                "fetch_id": page["fetch_id"],
                "pos": pos,
                "href": href,
                "url": url,
                "host": host,
                "allowed": is_allowed,
            }


def pagination_reach(tables):
    for key, pages in group_rows(tables.ok("list_pages", "portal_c"), "run_id"):
        links = {page["url"]: set() for page in pages}
        for page in pages:
            anchors = [
                anchor
                for pager in parse_html(page["body"]).all("div", "pager")
                for anchor in pager.all("a")
            ]
            targets = {
                resolve_url(page["url"], anchor.attributes.get("href"))[0]
                for anchor in anchors
            }
            links[page["url"]] |= targets - {None}
        frontier, visited, hops = (
            {url for url in links if url.endswith("&cp=1")},
            set(),
            0,
        )
        while frontier:
            yield from (
                key | {"url": url, "hops": hops, "fetched": url in links}
                for url in frontier
            )
            visited |= frontier
            frontier, hops = {
                link for url in frontier for link in links.get(url, ())
            } - visited, hops + 1


def run_funnel(tables):
    listed_by_run = defaultdict(set)
    fetched_by_run = defaultdict(set)
    known = tables.known_offers()
    for offers_by_run, rows in [
        (listed_by_run, sightings(tables)),
        (fetched_by_run, tables.ok("detail_docs", *JSON_PORTALS)),
    ]:
        for row in rows:
            if row["offer_id"] is not None:
                offers_by_run[row["run_id"], row["site"]].add(
                    (row["site"], row["offer_id"])
                )
    for run in tables.rows("crawl_runs"):
        if run["site"] in JSON_PORTALS:
            listed = listed_by_run[run["run_id"], run["site"]]
            fetched = fetched_by_run[run["run_id"], run["site"]]
            yield select_fields(run, "run_id site") | {
                "listed": len(listed),
                "known": len(listed & known),
                "fetched": len((listed - known) & fetched),
                "missed": len(listed - known - fetched),
                "unlisted": len(fetched - listed),
                "stopped": run["finished_at"] is None,
            }


def search_run_diff(tables):
    sightings_by_run = group_rows(sightings(tables), "run_id")
    offers_by_run = {
        key["run_id"]: {(row["site"], row["offer_id"]) for row in rows}
        for key, rows in sightings_by_run
    }
    runs = [
        run
        for run in tables.rows("crawl_runs")
        if run["search_id"] is not None and run["run_id"] in offers_by_run
    ]
    for key, sorted_runs in group_rows(
        sorted(runs, key=lambda run: (run["started_at"], run["run_id"])), "search_id"
    ):
        for previous_run_id, run_id in pairwise(run["run_id"] for run in sorted_runs):
            for site, offer_id in (
                offers_by_run[previous_run_id] ^ offers_by_run[run_id]
            ):
                change = (
                    "added" if (site, offer_id) in offers_by_run[run_id] else "dropped"
                )
                offer = {"site": site, "offer_id": offer_id}
                yield key | offer | {
                    "run_id": run_id,
                    "previous_run_id": previous_run_id,
                    "change": change,
                }


def offer_time_on_market(tables):
    for key, rows in group_rows(sightings(tables), "site", "offer_id"):
        first_seen = rows[0]["fetched_at"]
        last_seen = rows[-1]["fetched_at"]
        yield key | {
            "first_seen": first_seen,
            "last_seen": last_seen,
            "days_listed": (last_seen.date() - first_seen.date()).days + 1,
            "sightings": len(rows),
            "runs": len({row["run_id"] for row in rows}),
            "best_pos": min(row["pos"] for row in rows),
        }


def daily_active_offers(tables):
    for key, offers in group_rows(offer_time_on_market(tables), "site"):
        start_dates, end_dates = (
            [offer[column].date() for offer in offers]
            for column in ("first_seen", "last_seen")
        )
        for day in (
            min(start_dates) + timedelta(days)
            for days in range((max(end_dates) - min(start_dates)).days + 1)
        ):
            active_count = sum(
                start <= day <= end for start, end in zip(start_dates, end_dates)
            )
            yield key | {
                "market_day": day,
                "active": active_count,
                "appeared": start_dates.count(day),
                "ended": end_dates.count(day),
            }


def stream_list_detail_match(tables):
    details_by_key = defaultdict(list)
    for detail in tables.ok("detail_docs", *JSON_PORTALS):
        details_by_key[detail["run_id"], detail["site"], detail["offer_id"]].append(
            detail
        )
    entries = [row for row in sightings(tables) if row["site"] in JSON_PORTALS]
    for _, (page, *_) in group_rows(entries, "fetch_id", "offer_id"):
        delays = (
            (
                detail["fetch_id"],
                (detail["fetched_at"] - page["fetched_at"]).total_seconds(),
            )
            for detail in details_by_key[page["run_id"], page["site"], page["offer_id"]]
        )
        fetch_id, delay_s = next(
            (
                (fetch_id, delay_s)
                for fetch_id, delay_s in delays
                if 0 <= delay_s <= 600
            ),
            (None, None),
        )
        match = {
            "list_fetch_id": page["fetch_id"],
            "detail_fetch_id": fetch_id,
            "wait_s": delay_s,
        }
        yield select_fields(page, "offer_id site") | match
