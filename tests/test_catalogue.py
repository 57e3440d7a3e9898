"""Tests for running sources, jobs and streams by name, from Python and from the CLI."""

import pytest

from rentspark.cli import main
from rentspark.jobs import JOBS
from tests.by_hand.json_portals import portal_a_rejects, required_key_check
from tests.support.odd_crawl import START
from tests.support.tables import append_to_tables, select_fields, read_table_rows


@pytest.fixture
def data_dir(tmp_path):
    """Write three versions of one offer without coordinates. The first version is invalid."""
    item = {
        "site": "portal_a",
        "offer_id": "1",
        "scraped_at": START,
        "area": "50",
        "postcode": "10115",
    }
    return append_to_tables(
        tmp_path / "in",
        raw_items=[
            item | {"item_id": i, "kaltmiete": rent}
            for i, rent in enumerate(["?", "500", "600"])
        ],
        postcode_geo=[{"postcode": 10115, "latitude": 52.5, "longitude": 13.4}],
        rental=[],
    )


def test_cli_runs_source_with_overrides(spark, data_dir, tmp_path, capsys):
    overrides = ["--stage", "geocode=off", "--set", "keep_version=latest"]
    main(
        ["run", "items", "--input", data_dir, "--output", f"{tmp_path}/out", *overrides]
    )
    assert capsys.readouterr().out == "items: 1 rows stored\n"
    (offer,) = read_table_rows(spark, tmp_path / "out/rental")
    assert select_fields(offer, "kaltmiete geo_latitude") == {
        "kaltmiete": 600,
        "geo_latitude": None,
    }


@pytest.mark.parametrize(
    "mistake",
    [
        ["portal_z"],
        ["items", "--stage", "x=1"],
        ["items", "--stage", "geocode"],
        ["items", "--sink", "feeds"],
    ],
)
def test_cli_reports_invalid_arguments(spark, data_dir, tmp_path, capsys, mistake):
    with pytest.raises(SystemExit):
        main(["run", *mistake, "--input", data_dir, "--output", f"{tmp_path}/out"])
    assert "error:" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_saves_job_results_alongside_output_tables(spark, data_dir, tmp_path):
    main(
        [
            "job",
            "offer_rent_history",
            "unknown_field_check",
            "--input",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    history = read_table_rows(spark, tmp_path / "out/results/offer_rent_history")
    assert sorted(version["kaltmiete"] for version in history) == [500, 600]
    assert len(read_table_rows(spark, tmp_path / "out/rent_history")) == 2
    assert read_table_rows(spark, tmp_path / "out/results/unknown_field_check") == []


def test_cli_stream_once_processes_available_data(spark, data_dir, tmp_path):
    main(
        [
            "stream",
            "latest_offer_state",
            "--once",
            "--input",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    (offer,) = read_table_rows(spark, tmp_path / "out/offer_state")
    assert select_fields(offer, "first_rent kaltmiete") == {
        "first_rent": 500,
        "kaltmiete": 600,
    }


def test_cli_compacts_landed_files(spark, tmp_path):
    (tmp_path / "in/2025-03-01").mkdir(parents=True)
    (tmp_path / "in/2025-03-01/7.html").write_text("<p>")
    main(["compact", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
    assert [
        row["body"] for row in read_table_rows(spark, tmp_path / "out/landed_documents")
    ] == ["<p>"]
