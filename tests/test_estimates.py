"""Tests that sketch-based jobs match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rentspark.plans.crawl.traffic import approx_frequent_offers
from rentspark.plans.market.listings import approx_distinct_offers
from rentspark.plans.market.rents import PERCENTILES, approx_rent_quantiles
from tests.by_hand.result_pages import sightings
from tests.by_hand.values import is_finite
from tests.support.odd_crawl import START
from tests.support.tables import Tables, append_to_tables, read_table_rows


@pytest.fixture(scope="module")
def many(tmp_path_factory):
    """Write multi-file tables with far more distinct IDs, prices and URLs than any sketch retains."""
    data_dir = append_to_tables(tmp_path_factory.mktemp("many"), postcode_geo=[])
    response = {"site": "portal_b", "status": 200, "fetched_at": START}
    for file_index in range(4):
        ids = range(file_index, 40_000, 4)
        objects = ",".join(f'{{"id": {i}}}' for i in ids)
        urls = (
            (
                "hot"
                if i % 3 == 0
                else "warm" if i % 61 == 0 else "mild" if i % 151 == 0 else i
            )
            for i in ids
        )
        append_to_tables(
            data_dir,
            list_pages=[
                response
                | {
                    "fetch_id": file_index,
                    "body": f'{{"markers": [{{"objects": [{objects}]}}]}}',
                }
            ],
            detail_docs=[
                response | {"fetch_id": i, "url": str(url)} for i, url in zip(ids, urls)
            ],
            rental=[
                {"rental_id": i, "preis_qm_kalt": 1.0 + i * 7919 % 40_000} for i in ids
            ],
        )
    return Tables(data_dir)


@pytest.fixture(params=["odd", "many", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_week_start(timestamp):
    return timestamp.date() - timedelta(timestamp.weekday())


def test_distinct_offer_counts_are_within_five_percent(spark, tables, tmp_path):
    ids_by_site_period = defaultdict(list)
    for row in sightings(tables):
        for period in (str(get_week_start(row["fetched_at"])), "all"):
            ids_by_site_period[row["site"], period].append(row["offer_id"])
    estimates = approx_distinct_offers(spark, tables.data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in ids_by_site_period.items()
    )
    for row in estimates:
        assert row.offers == pytest.approx(
            len(set(ids_by_site_period[row.site, row.period])), rel=0.05, abs=2
        )
    assert len(read_table_rows(spark, tmp_path / "weekly_offer_sketches")) == sum(
        period != "all" for _, period in ids_by_site_period
    )


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    cities = {row["postcode"]: row["city"] for row in tables.rows("postcode_geo")}
    prices = defaultdict(list)
    for row in tables.rows("rental"):
        if is_finite(row["preis_qm_kalt"]) and row["preis_qm_kalt"] > 0:
            prices[cities.get(row["postcode"]) or "unknown"].append(
                row["preis_qm_kalt"]
            )
    estimates = sorted(approx_rent_quantiles(spark, tables.data_dir).collect())
    expected = [
        (city, pct, len(prices[city])) for city in sorted(prices) for pct in PERCENTILES
    ]
    assert [row[:3] for row in estimates] == expected
    assert estimates == sorted(estimates, key=lambda row: (row.city, row.price))
    for row in estimates:
        sorted_prices = sorted(prices[row.city])
        target_rank = row.offers * row.pct / 100
        tolerance = row.offers / 100 + 1
        assert row.price in sorted_prices
        assert (
            bisect_left(sorted_prices, row.price) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_prices, row.price) + tolerance
        )


def test_reports_all_frequent_urls_and_excludes_rare_urls(spark, tables):
    counts_by_site_week = defaultdict(Counter)
    for row in tables.responses("detail_docs"):
        counts_by_site_week[row["site"], get_week_start(row["fetched_at"])][
            row["url"]
        ] += 1
    estimates = approx_frequent_offers(spark, tables.data_dir).collect()
    for row in estimates:
        url_counts = counts_by_site_week[row.site, row.week_start]
        assert row.week_responses == url_counts.total()
        assert (
            url_counts[row.url]
            >= 0.005 * url_counts.total()
            >= abs(row.responses - url_counts[row.url])
        )
    for site_week, url_counts in counts_by_site_week.items():
        frequent_urls = {
            (*site_week, url)
            for url, count in url_counts.most_common(100)
            if count > 0.01 * url_counts.total()
        }
        assert frequent_urls <= {row[:3] for row in estimates}
