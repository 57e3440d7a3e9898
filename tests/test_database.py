"""Tests for the JDBC sink, using the embedded Derby database that ships with Spark."""

import os
import uuid

import pytest
from rentspark.schemas import UnknownColumnsError
from rentspark.session import ConfigurationError, setting
from rentspark.sinks.database import URL_SETTING, URL_ENV_VAR, Database
from rentspark.sources.tables import read_table
from tests.support.tables import create_dataframe


@pytest.fixture(scope="module")
def url(spark):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, url):
    with setting(spark, URL_SETTING, url):
        yield Database.from_configuration(spark)


def test_insert_deduplicates_rows_from_retried_task(spark, database):
    database.create(
        "numbers",
        create_dataframe(spark, "name string, value int", [("a", 1)]),
        ["name"],
    )
    batch_df = create_dataframe(
        spark, "value bigint, name string", [(9, "a"), (2, "b")]
    )
    assert database.insert_missing("numbers", batch_df.union(batch_df), ["name"]) == 1
    assert sorted(map(tuple, database.read("numbers", "value", (0, 9)).collect())) == [
        ("a", 1),
        ("b", 2),
    ]


def test_discovers_schema_and_rejects_unknown_columns(spark, database):
    database.create(
        "narrow", create_dataframe(spark, "name string, value int", []), ["name"]
    )
    assert database.columns("narrow") == {"name": "string", "value": "int"}
    with pytest.raises(UnknownColumnsError, match="attic"):
        database.insert_missing(
            "narrow",
            create_dataframe(spark, "name string, attic int", [("a", 1)]),
            ["name"],
        )


def test_connection_requires_configuration_and_repr_hides_password(spark, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError, match=URL_ENV_VAR):
        Database.from_configuration(spark)
    # The URL and password are dummy test values.
    monkeypatch.setenv(
        URL_ENV_VAR, "jdbc:postgresql://db.example/offers?password=made-up"
    )
    database = Database.from_configuration(spark)
    assert "made-up" in database.url
    assert "made-up" not in repr(database)
