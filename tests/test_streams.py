"""Tests that streaming results match a full batch run despite restarts, replays and out-of-order input."""

import json
from datetime import timedelta

import pytest

from rentspark.jobs import JOBS, STREAMS
from rentspark.streaming.monitoring import start_run_progress
from rentspark.streaming.writers import AVAILABLE_NOW
from tests.by_hand import json_portals
from tests.support.jobs import REFERENCE_IMPLEMENTATIONS
from tests.support.odd_crawl import START
from tests.support.tables import (
    assert_same_rows,
    append_to_tables,
    select_fields,
    collect_as_dicts,
    read_table_rows,
)

STREAMING_TABLES = ("list_pages", "detail_docs", "raw_items", "crawl_logs")


def run_with_batch_replay(spark, tables, work_dir, job_name):
    """Run a job on out-of-order rows in two halves, deleting the first batch's commit file to force a replay."""
    data_dir = append_to_tables(
        work_dir / "in",
        rental=tables.rows("rental"),
        postcode_geo=tables.rows("postcode_geo"),
    )
    append_to_tables(
        data_dir, **{table: tables.rows(table)[::2] for table in STREAMING_TABLES}
    )
    JOBS[job_name](spark, data_dir, f"{work_dir}/out")
    (commit_file,) = work_dir.glob("out/**/checkpoint/commits/0")
    commit_file.unlink()
    append_to_tables(
        data_dir, **{table: tables.rows(table)[1::2] for table in STREAMING_TABLES}
    )
    return collect_as_dicts(JOBS[job_name](spark, data_dir, f"{work_dir}/out"))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in REFERENCE_IMPLEMENTATIONS
        if name.startswith("stream_") and "rental" not in name
    ],
)
def test_result_is_independent_of_arrival_order_and_replays(spark, odd, tmp_path, name):
    assert_same_rows(
        run_with_batch_replay(spark, odd, tmp_path, name),
        REFERENCE_IMPLEMENTATIONS[name](odd),
    )


def test_each_offer_is_loaded_exactly_once_from_valid_response(spark, odd, tmp_path):
    loaded = run_with_batch_replay(spark, odd, tmp_path, "stream_rental_load")
    keys = (
        [select_fields(row, "site offer_id") for row in rows]
        for rows in (loaded, json_portals.stream_rental_load(odd))
    )
    assert_same_rows(*keys)

    offers = {
        row["fetch_id"]: json_portals.parse_offer(row)
        for row in odd.ok("detail_docs", "portal_a", "portal_b")
    }
    centroids = {row["postcode"]: row for row in odd.rows("postcode_geo")}
    expected = [
        json_portals.clean_offer(offers[row["fetch_id"]], centroids) for row in loaded
    ]
    appended = [
        row
        for row in read_table_rows(spark, tmp_path / "out/rental")
        if row["fetch_id"] is not None
    ]
    assert_same_rows(
        [select_fields(row, " ".join(expected[0])) for row in appended], expected
    )

    quarantined = read_table_rows(spark, tmp_path / "out/quarantine/streamed_details")
    invalid = [
        (fetch_id, reason)
        for fetch_id, reason in offers.items()
        if isinstance(reason, str)
    ]
    assert sorted((row["fetch_id"], row["reason"]) for row in quarantined) == sorted(
        invalid
    )


@pytest.mark.parametrize(
    "stream", ["rental_load", "request_dedupe", "crawl_sessions", "list_detail_match"]
)
def test_micro_batch_does_not_read_unaffected_historical_files(spark, tmp_path, stream):
    def ingest_offer(month):
        """Append one synthetic offer with IDs and a timestamp far from all others, then run the stream."""
        offer_id = month << 24
        timestamp = START + timedelta(days=30 * month)
        response = {
            "site": "portal_a",
            "status": 200,
            "run_id": month << 10,
            "fetched_at": timestamp,
            "landed_at": timestamp,
        }
        list_payload = {
            "_embedded": {"offers": [{"offer_id": offer_id, "offer_title": "flat"}]}
        }
        offer = dict.fromkeys(
            ["category", "kitchen_availability", "handicap_accessible", "heating"], 1
        )
        offer |= {
            "offer_id": offer_id,
            "rent_costs": 500,
            "property_size": 50,
            "postcode": 10115,
        }
        details = [
            response
            | {"fetch_id": (month << 20) + i, "offer_id": offer_id, "body": body}
            for i, body in enumerate([json.dumps(offer), "faulty"])
        ]
        append_to_tables(
            data_dir,
            list_pages=[
                response | {"fetch_id": month, "body": json.dumps(list_payload)}
            ],
            detail_docs=details,
        )
        job = STREAMS[stream](spark, data_dir, f"{tmp_path}/out", AVAILABLE_NOW)
        job.query.awaitTermination()
        return job

    data_dir = append_to_tables(
        tmp_path / "in",
        rental=[{"rental_id": 1, "site": "portal_a", "offer_id": 1}],
        postcode_geo=[],
    )
    ingest_offer(1)
    historical_files = {
        path: path.read_bytes()
        for path in [*tmp_path.glob("out/**/*.parquet"), *tmp_path.glob("in/rental*/*")]
    }
    ingest_offer(2)
    for path in historical_files:
        path.write_bytes(b"corrupted on purpose")
    job = ingest_offer(3)
    for path, content in historical_files.items():
        path.write_bytes(content)
    assert job.result().count() == 3


def test_stateful_stream_writes_one_file_per_partition(spark, tmp_path):
    response = {
        "site": "portal_a",
        "status": 200,
        "fetched_at": START,
        "landed_at": START,
    }
    details = [response | {"fetch_id": i, "run_id": i} for i in range(500)]
    sessions_df = JOBS["stream_crawl_sessions"](
        spark, append_to_tables(tmp_path / "in", detail_docs=details), f"{tmp_path}/out"
    )
    assert sorted(map(tuple, sessions_df.select("run_id", "responses").collect())) == [
        (i, 1) for i in range(500)
    ]
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("out/*/data/*/part=*")
    } == {1}


def test_running_stream_processes_appended_log_lines(spark, tmp_path):
    def append_log_line(line_no, message):
        line = {
            "run_id": 1,
            "line_no": line_no,
            "line": f"2025-03-03 10:00:00 [engine] INFO: {message}",
        }
        return append_to_tables(tmp_path / "in", crawl_logs=[line])

    data_dir = append_log_line(1, "Progress: 2 pages, 3 items")
    job = start_run_progress(
        spark, data_dir, f"{tmp_path}/out", {"processingTime": "1 second"}
    )
    try:
        job.query.processAllAvailable()
        assert tuple(job.result().first()) == (1, 1, 0, 2, 3, "running")
        append_log_line(2, "Run closed (finished)")
        job.query.processAllAvailable()
        assert tuple(job.result().first()) == (1, 2, 0, 2, 3, "finished")
        assert any(
            "rocksdb" in metric
            for metric in job.query.recentProgress[0].stateOperators[0].customMetrics
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        job.query.stop()
