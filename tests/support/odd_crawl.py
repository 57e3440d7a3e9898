"""Generate a small crawl dataset consisting mostly of edge cases. All data, including corrupted text, is synthetic."""

import math
from datetime import UTC, datetime, timedelta

from rentspark.schemas import CRAWLED_OFFER_SCHEMA, FLAG_COLUMNS
from tests.support.odd_bodies import BiasedRandom, HtmlFuzzer, JsonFuzzer
from tests.support.odd_values import (
    DEPOSIT_EDGE_CASES,
    MOVE_IN_DATE_EDGE_CASES,
    NBSP,
    NUMERIC_TEXTS,
    EDGE_CASE_TEXTS,
    POSTCODES,
)

START = datetime(2025, 3, 29, 23, 58, tzinfo=UTC)

_SITES = ["portal_a", "portal_b", "portal_c"]
_LOG_LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL", "Error"]
_LOG_MESSAGES = [
    "Run closed (done)",
    "Run closed (a (b))",
    "Run closed ()",
    "Says ERROR: no",
    "",
]
_COORDINATES = [
    *[(52.53, 13.38), (52.535, 13.39), (0.0, 0.0), (-33.9, -70.6)],
    *[(10.0, 179.999), (10.0, -179.999), (89.999, 20.0)],
]
_LISTING_URL = "https://www.portal-c.example/liste/zone/mieten?sort=new"
_SAMPLE_DESCRIPTION = "Ein helles Zimmer mit Blick über die Dächer 🏡. " * 3


class CrawlFuzzer(BiasedRandom):
    """Generate all input tables from a seed. The data is skewed: one offer has a third of all responses and items."""

    def __init__(self, seed):
        super().__init__(seed)
        self.json, self.html = JsonFuzzer(self), HtmlFuzzer(self)

    def tables(self):
        return {
            "search_specs": [self.search(search_id) for search_id in range(30)],
            "crawl_runs": [self.run(run_id) for run_id in range(1, 24)],
            "crawl_logs": self.delivered(
                [
                    self.log_line(run_id, line_no)
                    for run_id in range(6)
                    for line_no in range(0, 40_000, 997)
                ]
            ),
            "list_pages": self.delivered(
                [self.list_page(fetch_id) for fetch_id in range(240)]
            ),
            "detail_docs": self.delivered(
                [self.detail(fetch_id) for fetch_id in range(900)]
            ),
            "proxy_pages": self.delivered(
                [self.proxy_page(fetch_id) for fetch_id in range(30)]
            ),
            "raw_items": self.delivered([self.item(item_id) for item_id in range(400)]),
            "rental": [
                self.stored_offer(rental_id)
                for rental_id in self.sample(range(1, 900), 400)
            ],
            "postcode_geo": [
                self.centre(postcode)
                for postcode in [*POSTCODES[:-1], *range(30000, 30020)]
            ],
            "pages": [
                {"page_id": page_id, "html": self.maybe(self.html.web_page())}
                for page_id in range(30)
            ],
        }

    def delivered(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def instant(self):
        seconds = self.choice(
            [0, 0, 1.5, 3, 60, 120, 180.000001, 600, 600.5, 3600, self.randrange(900)]
        )
        return START + timedelta(days=self.choice([0, 0, 0, 0, 1, 9]), seconds=seconds)

    def landing(self, event_time):
        return event_time + timedelta(
            seconds=self.choice([1, 1, 3600, 3601, 15 * 86400])
        )

    def offer_id(self):
        return 30 if self.chance(1 / 3) else self.randrange(70)

    def response(self, fetch_id):
        fetched_at = self.instant()
        status = self.maybe(200, self.choice([403, 429, 500]))
        return {
            "fetch_id": fetch_id,
            "status": status,
            "fetched_at": fetched_at,
            "landed_at": self.landing(fetched_at),
        }

    def run_and_site(self):
        run_id = self.randrange(12)
        return {
            "run_id": run_id,
            "site": self.maybe(_SITES[run_id % 3], self.choice([*_SITES, "portal_x"])),
        }

    def search(self, search_id):
        return {
            "search_id": search_id,
            "site": self.choice([*_SITES, "portal_x"]),
            "base_url": "https://search.example/?q=a%20b",
            "categories": self.maybe(
                self.some(lambda: self.choice(["1", "2", "a b&c", "", None]), 4)
            ),
            "page_count": self.choice([-1, 0, 1, 3]),
            "page_size": self.maybe(25),
        }

    def run(self, run_id):
        started_at = self.instant()
        duration = timedelta(seconds=self.choice([-5, 0, 0.5, 60, 60, 600, 4e6]))
        return {
            "run_id": run_id,
            "search_id": self.maybe(run_id % 2),
            "site": _SITES[run_id % 3],
            "started_at": started_at,
            "finished_at": None if self.chance(0.25) else started_at + duration,
        }

    def log_line(self, run_id, line_no):
        invalid_timestamps = ["2025-02-30 10:00:00", "2025-03-30 24:00:00"]
        timestamp = self.maybe(
            f"{self.instant():%Y-%m-%d %H:%M:%S}", self.choice(invalid_timestamps)
        )
        progress = f"Progress: {self.randrange(9)} pages, 0{line_no} items"
        record = f"{timestamp} [a.b] {self.choice(_LOG_LEVELS)}: {self.choice([progress, f'{progress}!', *_LOG_MESSAGES])}"
        continuation = self.choice(
            [
                "",
                NBSP,
                f"  {progress}",
                " KeyError : 'x': y",
                "Timeout",
                ": bare",
                f" {record}",
            ]
        )
        line = continuation if run_id == 5 or self.chance(0.2 * run_id) else record
        return {
            "run_id": run_id,
            "line_no": line_no,
            "line": line,
            "landed_at": self.instant(),
        }

    def list_page(self, fetch_id):
        page = (
            self.response(fetch_id)
            | self.run_and_site()
            | {"url": f"{_LISTING_URL}&cp={self.randint(1, 8)}"}
        )
        if page["site"] == "portal_c":
            return page | {"body": self.maybe(self.html.result_page(self.offer_id))}
        return page | {"body": self.json.damaged(self.json.result_page(self.offer_id))}

    def detail(self, fetch_id):
        detail = self.response(fetch_id) | self.run_and_site()
        offer_id = self.offer_id()
        if detail["site"] == "portal_c":
            url = f"https://www.portal-c.example/expose/{offer_id % 9}"
            return detail | {"url": url, "body": self.maybe(self.html.offer_page())}
        body = (
            self.json.flat_offer(offer_id)
            if detail["site"] == "portal_a"
            else self.json.sectioned_offer(offer_id)
        )
        url = f"https://offers.example/{offer_id}"
        return detail | {
            "offer_id": self.maybe(offer_id),
            "url": url,
            "body": self.json.damaged(body),
        }

    def proxy_page(self, fetch_id):
        body = self.html.table_page()
        url = f"https://lists.example/{fetch_id % 12}"
        return self.response(fetch_id) | {
            "url": url,
            "body": self.maybe(body, self.choice([None, ""])),
        }

    def extra_field(self):
        return {
            "name": self.choice(["attic", "Attic", "title", None]),
            "value": self.choice(["1", NBSP, None]),
        }

    def item(self, item_id):
        scraped_at = self.instant()
        values = {
            name: self.maybe(
                self.choice(EDGE_CASE_TEXTS if dtype == "string" else NUMERIC_TEXTS)
            )
            for name, dtype in CRAWLED_OFFER_SCHEMA.items()
        }
        valid_values = {
            "offer_id": self.choice(["{}", " 0{}"]).format(self.offer_id()),
            "kaltmiete": self.choice(["700", "700.0", "7e2", "750"]),
            "area": "50.5",
            "postcode": str(self.choice(POSTCODES)),
        }
        extra_fields = self.some(self.extra_field, 3)
        values |= {
            name: self.maybe(value, values[name])
            for name, value in valid_values.items()
        }
        return values | {
            "item_id": item_id,
            "run_id": self.randrange(4),
            "site": self.choice(_SITES[:2]),
            "url": f"https://offers.example/{item_id}",
            "scraped_at": scraped_at,
            "landed_at": self.landing(scraped_at),
            "extra_fields": self.choice([None, None, None, [], [], [], extra_fields]),
        }

    def stored_offer(self, rental_id):
        latitude, longitude = self.choice(
            _COORDINATES[:2] if self.chance(0.6) else _COORDINATES
        )
        jitter = self.choice([0, 0, 0.001, 0.02])
        latitude, longitude = (
            degrees + self.uniform(-jitter, jitter) for degrees in (latitude, longitude)
        )
        rent = self.choice([700.0, 700.0, 710.5, 720.0, 720.01, 9000.0])
        rent = self.maybe(rent, self.choice([0.0, -0.0, -5.0, math.inf, math.nan]))
        area = self.choice([39.0, 40.0, 40.0, 40.5, 80.0, self.uniform(20, 120)])
        addresses = [
            None,
            " ",
            "Äußere Straße 1",
            f" äußere{NBSP} straße 1\n",
            f"Weg {rental_id % 50}",
        ]
        return {flag: self.choice([0, 1, 1, 2]) for flag in FLAG_COLUMNS} | {
            "rental_id": rental_id,
            "site": self.choice(_SITES[:2]),
            "offer_id": self.maybe(2**60 + self.randrange(900), self.randrange(-3, 25)),
            "title": self.maybe(self.choice(EDGE_CASE_TEXTS)),
            "url": f"https://offers.example/{rental_id}",
            "property_type": self.maybe("Wohnung"),
            "warmmiete": [None, 801.0, 850.0, 600.0, math.nan][rental_id % 5],
            "kaltmiete": rent,
            "nebenkosten": [None, 100.0, 100.0][rental_id % 3],
            "heizungskosten": [None, 50.0][rental_id % 2],
            "area": area,
            "preis_qm_kalt": rent / area,
            "num_rooms": self.choice([2.0, 2.0, 2.5]),
            "postcode": self.choice([*POSTCODES, *POSTCODES[:1] * 4]),
            "geo_latitude": self.maybe(
                latitude, self.choice([None, math.nan, 91.0, math.inf])
            ),
            "geo_longitude": self.maybe(
                longitude, self.choice([None, math.nan, longitude])
            ),
            "address": self.choice(addresses),
            "freetext_property_description": self.choice(
                [None] * 9
                + [
                    _SAMPLE_DESCRIPTION,
                    _SAMPLE_DESCRIPTION.title(),
                    _SAMPLE_DESCRIPTION[:100],
                    _SAMPLE_DESCRIPTION[:99],
                ]
            ),
            "kaution": self.choice(DEPOSIT_EDGE_CASES),
            "available_from_date": self.choice(MOVE_IN_DATE_EDGE_CASES),
            "pets_allowed": 0,
            "energy_building_year": self.choice([0, 1905, 2015, 9999]),
            "loaded_at": START
            - timedelta(days=self.choice([0, 0, 29, 57, 120, 365, 394])),
        }

    def centre(self, postcode):
        latitude, longitude = self.choice(_COORDINATES[:5])
        return {
            "postcode": postcode,
            "latitude": self.maybe(
                latitude + postcode % 3 / 100, self.choice([None, math.nan])
            ),
            "longitude": self.maybe(longitude),
            "district": self.choice(["Mitte", "", None]),
            "city": self.choice(["Altstadt", "Neustadt", "unknown", None]),
            "state_name": self.choice(["Nord", "Süd", None]),
        }
