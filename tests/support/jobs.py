"""Reference implementations and result specs for jobs with exact expected output."""

import inspect
import tomllib
from pathlib import Path

import rentspark
from rentspark.jobs import JOBS
from tests.by_hand import html_pages, items, json_portals, places, result_pages


def _make_sql_reference(path):
    return lambda tables: tables.sql(path.read_text(encoding="utf-8"))


_SQL_FILES = sorted(Path(rentspark.__file__).parent.rglob("*.sql"))

REFERENCE_IMPLEMENTATIONS = {
    path.stem: _make_sql_reference(path) for path in _SQL_FILES if path.stem in JOBS
} | {
    name: function
    for module in (html_pages, items, json_portals, places, result_pages)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in JOBS
}

RESULT_SPECS = tomllib.loads(
    Path(__file__).with_name("results.toml").read_text(encoding="utf-8")
)


def assert_schema_and_unique_key(job_name, result_df, rows):
    """Assert that `result_df` has the declared column names, types and order, and that `rows` have unique keys."""
    spec = RESULT_SPECS[job_name]
    assert result_df.dtypes == [
        tuple(column.split()) for column in spec["columns"].split(",")
    ]
    assert len(
        {tuple(row[column] for column in spec["key"].split(", ")) for row in rows}
    ) == len(rows)
