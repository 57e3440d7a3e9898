"""End-to-end job tests on extreme synthetic data: long duplicate chains, skewed runs, dense locations, deep JSON."""

import random

import pytest

from rentspark.jobs import JOBS
from tests.support.jobs import REFERENCE_IMPLEMENTATIONS
from tests.support.odd_crawl import START
from tests.support.tables import (
    Tables,
    assert_same_rows,
    append_to_tables,
    collect_as_dicts,
)

BASE_RESPONSE = {"run_id": 1, "status": 200, "fetched_at": START, "landed_at": START}
BASE_FLAT = {
    "postcode": 10115,
    "num_rooms": 2.0,
    "area": 50.0,
    "geo_latitude": 52.5,
    "geo_longitude": 13.4,
}


def assert_job_matches_expected(spark, name, data_dir):
    assert_same_rows(
        collect_as_dicts(JOBS[name](spark, data_dir)),
        REFERENCE_IMPLEMENTATIONS[name](Tables(data_dir)),
    )


def test_long_chain_of_duplicates_forms_one_group(spark, tmp_path):
    rental = [
        BASE_FLAT
        | {
            "rental_id": i,
            "site": "portal_a",
            "offer_id": i // 2,
            "address": f"street {(i + 1) // 2}",
        }
        for i in range(2000)
    ]
    groups_df = (
        JOBS["same_flat_groups"](spark, append_to_tables(tmp_path, rental=rental))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert list(map(tuple, groups_df.collect())) == [(0, 2000, 2000)]


def test_pagination_traverses_all_pages_of_skewed_run(spark, tmp_path):
    def make_page(run_id, page_no):
        url = f"https://portal-c.example/list?q=1&cp={page_no}"
        links = "".join(
            f"<a href='?q=1&amp;cp={target}'>"
            for target in (1, page_no + 1, page_no + 2)
        )
        fields = {
            "fetch_id": 1000 * run_id + page_no,
            "run_id": run_id,
            "url": url,
            "body": f"<div class=pager>{links}</div>",
        }
        return BASE_RESPONSE | fields | {"site": "portal_c"}

    pages = [
        make_page(run_id, page_no)
        for run_id, count in enumerate([3, 900, 5])
        for page_no in range(1, count)
    ]
    assert_job_matches_expected(
        spark, "pagination_reach", append_to_tables(tmp_path, list_pages=pages)
    )


def test_finds_cross_portal_matches_in_dense_location(spark, tmp_path):
    rng = random.Random(1)
    rental = [
        BASE_FLAT
        | {
            "rental_id": i,
            "site": f"portal_{'ab'[i % 2]}",
            "kaltmiete": round(rng.gauss(800, 15), i % 3),
        }
        for i in range(2000)
    ]
    assert_job_matches_expected(
        spark, "cross_portal_matches", append_to_tables(tmp_path, rental=rental)
    )


@pytest.mark.parametrize("depth", [500, 997, 3000])
def test_extracts_all_deeply_nested_paths_and_skips_malformed_json(
    spark, tmp_path, depth
):
    def nest_json(inner):
        return '{"a":' + "[" * depth + inner + "]" * depth + "}"

    bodies = [
        nest_json('{"k":"x"},1,{"k":null},2'),
        nest_json("1,"),
        nest_json('{"k"}'),
        nest_json("1") + "]",
        nest_json("1")[:-1],
    ]
    details = [
        BASE_RESPONSE | {"fetch_id": i, "site": "portal_a", "body": body}
        for i, body in enumerate(bodies)
    ]
    drift_df = JOBS["json_key_drift"](
        spark, append_to_tables(tmp_path, detail_docs=details * 2)
    )
    innermost_path = "$.a" + "[]" * depth
    expected = [("$.a" + "[]" * level, "array") for level in range(depth)]
    expected += [
        (innermost_path, "object"),
        (innermost_path, "number"),
        (f"{innermost_path}.k", "string"),
        (f"{innermost_path}.k", "null"),
    ]
    actual = drift_df.select("json_path", "json_type", "responses").collect()
    assert sorted(map(tuple, actual)) == sorted((*entry, 1) for entry in expected)
