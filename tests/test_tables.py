"""Tests for output tables, exports, file formats, and the shared directory."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor

from rentspark.schemas import UnknownColumnsError
from rentspark.session import resolve_output_dir, setting, get_shared_dir
from rentspark.sinks.export import Export, UnmanagedPathError
from rentspark.sinks.formats import CSV, JSON_LINES
from rentspark.sinks.table import ConcurrentWriteError, StateTable, Table
from tests.support.odd_values import EDGE_CASE_TEXTS
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    get_query_plan,
    read_records,
    collect_as_dicts,
)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_reopened_table_reflects_append_and_replace(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(2)).append(spark.range(2, 3))
    table = Table(spark, str(tmp_path))
    assert ids(table) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert ids(Table(spark, str(tmp_path))) == [1, 2]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stop'), id) AS id")
        )
    assert ids(Table(spark, str(tmp_path))) == [0, 1]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(1))
    assert ids(Table(spark, str(tmp_path))) == [0]


def test_fixed_schema_rejects_unknown_columns_and_fills_missing_with_null(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), {"name": "string", "id": "bigint"})
    with pytest.raises(UnknownColumnsError, match="attic"):
        table.append(spark.range(1).selectExpr("id", "1 AS attic"))
    assert not list(tmp_path.iterdir())
    assert collect_as_dicts(table.append(spark.range(1)).read()) == [
        {"name": None, "id": 0}
    ]


def test_writes_to_cloned_table_do_not_modify_source(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/origin")
    table = Table(spark, f"{tmp_path}/copy", {"id": "bigint"})
    table.start_from([f"{tmp_path}/origin"])
    assert ids(table.append(spark.range(5, 6))) == [0, 1, 5]
    assert ids(table.replace(spark.range(9, 10))) == [9]
    assert spark.read.parquet(f"{tmp_path}/origin").count() == 2


def test_upsert_replaces_all_rows_for_matching_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def upsert(*rows):
        table = StateTable(
            spark,
            str(tmp_path),
            {"key": "int", "id": "int"},
            ["key"],
            floor(col("key") / 10),
        )
        table.upsert(create_dataframe(spark, "key int, id int", rows))
        return table

    unchanged_dir = upsert((1, 1), (1, 2), (2, 3), (-5, 0)).folders[0]
    for rows in [[(1, 4)], [], [(30, 5), (30, 6)], [(30, 5), (30, 6)]]:
        table = upsert(*rows)
    assert ids(Table(spark, str(tmp_path))) == [0, 3, 4, 5, 6]
    assert len(table.folders) == 3 and unchanged_dir in table.folders
    assert "Exchange" not in get_query_plan(table.read())


def test_read_requires_only_table_path_and_latest_manifest(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for rows in [[("01", 1)], [("01", 3), ("02", 2)]]:
        table.replace(
            create_dataframe(spark, "day string, id int", rows), partition_by=["day"]
        )
    (tmp_path / "manifests/00000001.json").unlink()
    assert sorted(map(tuple, Table(spark, str(tmp_path)).read().collect())) == [
        ("01", 3),
        ("02", 2),
    ]


def test_export_keeps_current_rows_and_archives_replaced_rows(spark, tmp_path):
    def read_ids(subdir):
        return sorted(record["id"] for record in read_records(tmp_path / subdir))

    export = Export.named(spark, str(tmp_path), "days", JSON_LINES, ["day"])
    export.update(
        create_dataframe(spark, "day string, id int", [("0:1", 1), ("02", 2)])
    )
    updated_df = export.update(
        create_dataframe(spark, "day string, id int", [("0:1", 3), (None, 4)])
    )
    assert dict(updated_df.collect()) == {"0:1": 3, "02": 2, None: 4}
    assert (read_ids("days"), read_ids("_history")) == ([2, 3, 4], [1])
    export.replace(create_dataframe(spark, "day string, id int", [("09", 5)]))
    assert (read_ids("days"), read_ids("_history")) == ([5], [1, 2, 3, 4])


def test_failed_export_preserves_existing_data(spark, tmp_path):
    export = Export.named(spark, str(tmp_path), "ids", CSV)
    export.replace(spark.range(2))
    with pytest.raises(PySparkException):
        export.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stop'), id) AS id")
        )
    assert sorted(record["id"] for record in read_records(tmp_path / "ids")) == [
        "0",
        "1",
    ]


def test_export_does_not_modify_unmanaged_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep")
    with pytest.raises(UnmanagedPathError):
        Export.named(spark, str(tmp_path), "mine", CSV).replace(spark.range(2))
    assert [path.name for path in tmp_path.rglob("*")] == ["mine", "notes.txt"]


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_export_round_trips_edge_case_strings(spark, file_format):
    fragments = ["", *'"\\,\r\n #a\0\N{BYTE ORDER MARK}']
    texts = [
        *map("".join, product(fragments, repeat=4)),
        *EDGE_CASE_TEXTS,
        None,
        None,
        "long " * 50_000,
    ]
    input_df = create_dataframe(
        spark, "first string, last string", zip(texts, texts[1:])
    )
    exported_df = Export.named(
        spark, resolve_output_dir(spark), "feed", file_format
    ).replace(input_df)
    assert_same_rows(collect_as_dicts(exported_df), collect_as_dicts(input_df))


def test_output_dir_is_under_configured_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(resolve_output_dir(spark).removeprefix("file:")).is_relative_to(
        shared_dir
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_setting_restores_previous_value_on_exit(spark):
    with setting(spark, "spark.rentspark.test", "outer"):
        with setting(spark, "spark.rentspark.test", "inner"):
            assert spark.conf.get("spark.rentspark.test") == "inner"
        assert spark.conf.get("spark.rentspark.test") == "outer"
    assert spark.conf.get("spark.rentspark.test", None) is None
