"""Helpers for writing input tables as plain rows and comparing results."""

import csv
import io
import json
import math
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rentspark.schemas import TABLE_SCHEMAS
from rentspark.sinks.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name: string, value: string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}


def append_to_tables(data_dir, **tables):
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in TABLE_SCHEMAS[name].items()
            }
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


class Tables:
    """Cached reader for the Parquet tables in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = str(data_dir)
        self._read = cache(lambda name: pq.read_table(f"{data_dir}/{name}.parquet"))

    def rows(self, name):
        return self._read(name).to_pylist()

    def responses(self, name):
        """Return responses deduplicated by fetch_id and sorted by fetch time."""
        rows_by_fetch_id = {row["fetch_id"]: row for row in self.rows(name)}
        return sorted(
            rows_by_fetch_id.values(),
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )

    def ok(self, name, *sites):
        return [
            row
            for row in self.responses(name)
            if row["status"] == 200 and (not sites or row["site"] in sites)
        ]

    def known_offers(self):
        return {(row["site"], row["offer_id"]) for row in self.rows("rental")}

    def sql(self, statement):
        """Run a DuckDB query against the tables and return its rows."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                if name in statement:
                    connection.from_arrow(self._read(name)).create(name)
            return connection.sql(statement).to_arrow_table().to_pylist()


def create_dataframe(spark, columns, rows):
    """Create a DataFrame from a 'name type, name type' schema string and row tuples."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, columns.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_as_dicts(df):
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_table_rows(spark, table_path):
    """Read the rows of a Parquet table written by a job."""
    return collect_as_dicts(Table(spark, str(table_path)).read())


def list_data_files(spark, table_path):
    """List the data files in the current version of a table."""
    return sorted(
        path
        for folder in Table(spark, str(table_path)).folders
        for path in Path(folder).rglob("part-*")
    )


def read_lines(directory):
    """Read the lines of all part files under a directory, as an external tool would see them."""
    return [
        line
        for path in sorted(directory.rglob("part-*"))
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def read_records(directory):
    """Yield records from all JSON and CSV part files without Spark, adding each file's subdirectory as `in`."""
    for path in sorted(directory.rglob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            for record in (
                csv.DictReader(file) if path.suffix == ".csv" else map(json.loads, file)
            ):
                yield record | {"in": str(path.parent.relative_to(directory))}


def select_fields(row, names):
    return {name: row[name] for name in names.split()}


def group_rows(rows, *keys):
    """Group rows into (key dict, rows) pairs, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, values)), members) for values, members in groups.items()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(found, wanted) {differences} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] + expected[len(actual) :])[:3]}"


def _normalize_row(row):
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return {name: to_naive_utc(value) for name, value in sorted(row.items())}


def _row_sort_key(row):
    non_float_fields = [
        (name, repr(value))
        for name, value in row.items()
        if not isinstance(value, float)
    ]
    id_fields = [field for field in non_float_fields if field[0].endswith("_id")]
    return (
        id_fields,
        non_float_fields,
        [f"{value:.6g}" for value in row.values() if isinstance(value, float)],
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
