"""Tests for load job outputs: the rental table, quarantine tables, feeds and reports."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from rentspark.jobs import JOBS
from rentspark.plans.loading import exports, maintenance, publications, replays
from rentspark.plans.loading.batches import (
    WeeklyLoader,
    incremental_load,
    incremental_load_restart,
    stage_weeks,
)
from rentspark.schemas import OFFER_SCHEMA, TABLE_SCHEMAS
from rentspark.sinks.table import Table
from rentspark.sources.tables import read_table
from tests.support.jobs import REFERENCE_IMPLEMENTATIONS
from tests.support.odd_crawl import START
from tests.support.tables import (
    assert_same_rows,
    list_data_files,
    append_to_tables,
    read_lines,
    select_fields,
    read_records,
    collect_as_dicts,
    read_table_rows,
)

RENTAL_COLUMNS = " ".join(TABLE_SCHEMAS["rental"])


@pytest.mark.parametrize("site", ["portal_a", "portal_b", "portal_c"])
def test_rejects_are_quarantined_with_response_bodies(spark, odd, tmp_path, site):
    rejects = collect_as_dicts(
        JOBS[f"{site}_rejects"](spark, odd.data_dir, str(tmp_path))
    )
    bodies = {
        response["fetch_id"]: response["body"] for response in odd.rows("detail_docs")
    }
    expected = [reject | {"body": bodies[reject["fetch_id"]]} for reject in rejects]
    assert_same_rows(
        read_table_rows(spark, tmp_path / f"quarantine/{site}_details"), expected
    )


def test_reexport_overwrites_only_partitions_present_in_input(spark, tmp_path):
    for attempt, items in enumerate(
        [{1: "portal_a", 2: "portal_a", 3: "portal_b"}, {2: "portal_a"}]
    ):
        raw_items = [
            {"item_id": item_id, "site": site, "run_id": 1}
            for item_id, site in items.items()
        ]
        data_dir = append_to_tables(
            tmp_path / f"in{attempt}", raw_items=raw_items, crawl_runs=[]
        )
        exported_df = exports.run_items_export(spark, data_dir, str(tmp_path))
    assert sorted(row.item_id for row in exported_df.collect()) == [2, 3]
    records = list(read_records(tmp_path / "items_by_run"))
    assert [(record["in"], record["item_id"]) for record in records] == [
        ("site=portal_a/run_stamp=unknown", "2"),
        ("site=portal_b/run_stamp=unknown", "3"),
    ]
    assert set(OFFER_SCHEMA) - set(records[0]) == {"site", "preis_qm_kalt"}


def test_empty_input_writes_csv_header_but_no_json_feed(spark, empty, tmp_path):
    exports.feed_round_trip(spark, empty.data_dir, str(tmp_path))
    assert not (tmp_path / "feeds/items/json").exists()
    assert read_lines(tmp_path / "feeds/items/csv")[0].startswith("item_id,run_id,")


def test_compaction_preserves_landed_file_contents(spark, tmp_path):
    bodies = {
        "2025-03-01/7.html": "\N{BYTE ORDER MARK} <p>Größe\r\n\n",
        "2025-03-02/8.html": "x",
        "2025-03-02/9.html": "x",
    }
    for name, body in bodies.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(body.encode())
    documents = exports.compact_landed_files(
        spark, f"{tmp_path}/in box", str(tmp_path)
    ).collect()
    assert {row.relative_path: row.body for row in documents} == bodies
    assert all(
        row.relative_path == f"{row.fetch_day}/{row.fetch_id}.html" for row in documents
    )
    assert all(row.body_bytes == len(row.body.encode()) for row in documents)
    assert len(list_data_files(spark, tmp_path / "landed_documents")) == 1


def test_weekly_load_is_idempotent_when_restarted_at_every_step(spark, odd, tmp_path):
    def create_loader():
        return WeeklyLoader(spark, odd.data_dir, str(tmp_path))

    stage_weeks(read_table(spark, odd.data_dir, "raw_items"), str(tmp_path))
    weeks = create_loader().open_weeks()
    for completed_count, week in enumerate(weeks):
        create_loader().write(week)
        loader = create_loader()
        assert loader.open_weeks() == weeks[completed_count:]
        loader.write(week)
        loader.record(week)
    loader = create_loader()
    version = loader.target.version
    loader.finish()
    assert loader.target.version == version
    expected = REFERENCE_IMPLEMENTATIONS["incremental_load_restart"](odd)
    assert_same_rows(
        collect_as_dicts(
            loader.target.read().filter("item_id IS NOT NULL").select(*expected[0])
        ),
        expected,
    )


def test_initial_weekly_load_runs_without_rental_table_and_skips_incomplete_week(
    spark, tmp_path
):
    item = {
        "site": "portal_a",
        "scraped_at": START,
        "kaltmiete": "500",
        "area": "50",
        "postcode": "10115",
    }
    landing_times = [START, datetime.now(UTC) + timedelta(hours=1)]
    raw_items = [
        item | {"item_id": i, "offer_id": str(i), "landed_at": landed_at}
        for i, landed_at in enumerate(landing_times)
    ]
    loaded_df = incremental_load(
        spark, append_to_tables(tmp_path / "in", raw_items=raw_items), f"{tmp_path}/out"
    )
    assert [row.offer_id for row in loaded_df.collect()] == [0]
    assert len(list(tmp_path.glob("out/finished_weeks/*"))) == 1


def test_incomplete_week_stays_open_for_new_items(spark, tmp_path):
    item = {
        "site": "portal_a",
        "scraped_at": START,
        "kaltmiete": "500",
        "area": "50",
        "postcode": "10115",
    }
    for i in range(2):
        new_item = item | {
            "item_id": i,
            "offer_id": str(i),
            "landed_at": datetime.now(UTC) + timedelta(hours=1),
        }
        loaded_df = incremental_load_restart(
            spark,
            append_to_tables(tmp_path / "in", raw_items=[new_item]),
            f"{tmp_path}/out",
        )
    assert sorted(row.offer_id for row in loaded_df.collect()) == [0, 1]


def test_upsert_is_idempotent(spark, odd, tmp_path):
    maintenance.rental_upsert(spark, odd.data_dir, str(tmp_path))
    merged = read_table_rows(spark, tmp_path / "rental")
    rerun_df = maintenance.rental_upsert(spark, odd.data_dir, str(tmp_path))
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert_same_rows(read_table_rows(spark, tmp_path / "rental"), merged)
    assert len({row["rental_id"] for row in merged}) == len(merged)
    assert all(
        row["num_rooms"] and row["balcony"] is not None and row["url"] for row in merged
    )
    inserted = [row for row in merged if row["item_id"] is not None]
    assert {
        [row["geo_latitude"], row["geo_longitude"]].count(None) for row in inserted
    } == {0, 2}


def test_deduplication_splits_input_into_retained_and_removed_rows(
    spark, odd, tmp_path
):
    maintenance.rental_dedupe_compact(spark, odd.data_dir, str(tmp_path))
    rows = read_table_rows(spark, tmp_path / "rental_by_month") + read_table_rows(
        spark, tmp_path / "rental_removed"
    )
    assert_same_rows(
        [select_fields(row, RENTAL_COLUMNS) for row in rows], odd.rows("rental")
    )
    assert all(
        path.match("site=*/load_month=*/*")
        for path in list_data_files(spark, tmp_path / "rental_by_month")
    )


def test_geo_backfill_updates_only_coordinates(spark, odd, tmp_path):
    updates = collect_as_dicts(
        maintenance.geo_backfill(spark, odd.data_dir, str(tmp_path))
    )
    coordinates_by_id = {
        row["rental_id"]: select_fields(row, "geo_latitude geo_longitude")
        for row in updates
    }
    expected = [row | coordinates_by_id[row["rental_id"]] for row in odd.rows("rental")]
    assert_same_rows(
        [
            select_fields(row, RENTAL_COLUMNS)
            for row in read_table_rows(spark, tmp_path / "rental")
        ],
        expected,
    )


def test_replay_interrupted_before_quarantine_update_does_not_lose_or_duplicate_rows(
    spark, sample, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", interrupt)
        replays.quarantine_replay(spark, sample.data_dir, str(tmp_path))
    assert (
        replays.quarantine_replay(spark, sample.data_dir, str(tmp_path))
        .filter("outcome = 'loaded'")
        .isEmpty()
    )

    outcomes = {
        row["item_id"]: row["outcome"]
        for row in REFERENCE_IMPLEMENTATIONS["quarantine_replay"](sample)
    }
    replayed_ids = [
        row["item_id"]
        for row in read_table_rows(spark, tmp_path / "rental")
        if row["item_id"] in outcomes
    ]
    assert sorted(replayed_ids) == sorted(
        item_id for item_id, outcome in outcomes.items() if outcome == "loaded"
    )
    quarantined = sorted(
        (row["item_id"], row["reason"])
        for row in read_table_rows(spark, tmp_path / "quarantine/items")
    )
    assert quarantined == sorted(
        pair for pair in outcomes.items() if pair[1].startswith(("bad", "unknown"))
    )


def test_republishing_deduplicates_offers_and_removes_stale_records(spark, tmp_path):
    for attempt, postcodes in enumerate([(80331, 20095, 20095), (1067, 123456, -1)]):
        rows = [
            {"rental_id": i, "offer_id": min(i, 1), "postcode": code}
            for i, code in enumerate(postcodes)
        ]
        data_dir = append_to_tables(
            tmp_path / f"in{attempt}",
            rental=[row | {"site": "portal_a"} for row in rows],
        )
        publications.publish_offers(
            read_table(spark, data_dir, "rental"), f"{tmp_path}/out"
        )
    records = list(read_records(tmp_path / "out"))
    assert all(set(record) == {*OFFER_SCHEMA, "in"} for record in records)
    assert [(record["in"], int(record["postcode"])) for record in records] == [
        (f"{file_format}/region={region}", postcode)
        for file_format in ("csv", "json")
        for region, postcode in [("01", 1067), ("other", 123456)]
    ]
