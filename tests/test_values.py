"""Tests for scalar conversions against the Python reference implementation."""

from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, length, lit

from rentspark.functions import dates
from rentspark.functions.columns import decode
from rentspark.functions.json_values import (
    missing_keys,
    json_integer,
    json_number,
    json_text,
    object_schema,
)
from rentspark.functions.numbers import parse_german_amount, integer, number
from rentspark.functions.text import WHITE_SPACE, is_blank, trim
from rentspark.operators.json_documents import with_members, with_tokens
from rentspark.operators.json_paths import with_path_types
from tests.by_hand import values
from tests.support.odd_values import JSON_VALUES, NUMERIC_TEXTS, EDGE_CASE_TEXTS
from tests.support.tables import assert_same_rows, create_dataframe, collect_as_dicts

# Each example is a whole DataFrame, so a few examples cover many values.
few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)

NUMBER_LIKE = st.text("0123456789+-.,eEdfxinaINF_ \t\N{NO-BREAK SPACE}", max_size=6)
JSON_FRAGMENTS = [
    '"a"',
    '"[',
    '"',
    "\\",
    ":",
    ",",
    "{",
    "}",
    "[",
    "]",
    "1",
    "0",
    ".50",
    "e2",
    "-",
    "true",
    "null",
    " ",
]
JSON_LIKE = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join)


@few_large_examples
@given(st.lists(NUMBER_LIKE, min_size=150, max_size=150))
def test_string_conversions_match_python_reference(spark, generated):
    texts = [*generated, *NUMERIC_TEXTS, *EDGE_CASE_TEXTS, None]
    conversions = {
        "number": number("text"),
        "long": integer("text"),
        "int": integer("text", "int"),
        "trimmed": trim("text"),
    }
    expected = [
        {
            "text": text,
            "number": values.number(text),
            "long": values.integer(text),
            "int": values.integer(text, 32),
            "trimmed": values.trim(text),
        }
        for text in texts
    ]
    assert_same_rows(
        collect_as_dicts(
            create_dataframe(spark, "text string", zip(texts)).withColumns(conversions)
        ),
        expected,
    )


@few_large_examples
@given(st.lists(JSON_LIKE, min_size=150, max_size=150))
def test_json_parsing_matches_python_reference(spark, generated):
    bodies = [
        f'{{"[a]": 1.0, "a": {value}}}'
        for value in [*generated, *JSON_VALUES, "NaN", "'x'", '1, "a": 2']
    ]
    conversions = {
        "valid": isnotnull("tokens"),
        "text": json_text("tokens.a"),
        "number": json_number("tokens.a"),
        "integer": json_integer("tokens.a"),
    }
    expected = []
    for body in bodies:
        document = values.parse_object(body)
        converted = {
            name: getattr(values, name)(values.get(document, "a"))
            for name in ("text", "number", "integer")
        }
        expected.append({"body": body, "valid": document is not None} | converted)
    parsed_df = with_tokens(
        create_dataframe(spark, "body string", zip(bodies)), object_schema("a")
    )
    assert_same_rows(
        collect_as_dicts(parsed_df.withColumns(conversions).drop("tokens")), expected
    )


def test_json_object_with_trailing_content_is_rejected(spark):
    invalid_suffixes = [
        "]}",
        "]} rubbish",
        '],"x":[1',
        '],"values":[{},{"a":2}',
        ",{}]}",
        ",{}",
        "{}",
        ",",
        " x",
    ]
    documents_df = create_dataframe(
        spark,
        "body string",
        [('{"a": 1}' + suffix,) for suffix in [" \n", *invalid_suffixes]],
    )
    assert with_tokens(documents_df, object_schema("a")).dropna().count() == 1
    assert with_members(documents_df, lit("$")).dropna().count() == 1
    assert with_path_types(documents_df).count() == 1


def test_large_json_document_is_parsed_without_truncation(spark):
    body = (
        '{"text": "'
        + 'a\\n\\"' * 200_000
        + '", "list": ['
        + "1," * 200_000
        + '1], "a": 2.50}'
    )
    parsed_df = with_tokens(
        create_dataframe(spark, "body string", [(body,)]), object_schema("text", "a")
    )
    assert tuple(
        parsed_df.select(length("tokens.text"), json_text("tokens.a")).first()
    ) == (600_000, "2.50")


def test_missing_keys_distinguishes_null_values_from_absent_keys(spark):
    documents_df = create_dataframe(spark, "body string", [('{"a": null}',)])
    assert documents_df.select(missing_keys("body", ["a", "A"])).first()[0] == ["A"]


def test_whitespace_matches_unicode_property(spark):
    assert WHITE_SPACE == values.WHITE_SPACE
    assert (
        spark.range(1)
        .select(is_blank(lit(WHITE_SPACE)) & ~is_blank(lit(chr(0x200B))))
        .first()[0]
    )


def test_decode_supports_edge_case_strings_as_keys_and_values(spark):
    mapping = dict(zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)))
    codes_df = create_dataframe(spark, "code string", zip(mapping))
    assert (
        dict(codes_df.select("code", decode(col("code"), mapping)).collect()) == mapping
    )


def test_parses_german_amounts(spark):
    amounts = {
        "1.234,50 €": 1234.5,
        " 962,- €": 962.0,
        "33,8m²": 33.8,
        "1,2,3": None,
        "ca. 5": None,
        "...": None,
    }
    parsed_df = create_dataframe(spark, "text string", zip(amounts)).select(
        "text", parse_german_amount("text")
    )
    assert dict(parsed_df.collect()) == amounts


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 8, 31, 23, 5, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    date_columns = [
        function("at")
        for function in (
            dates.utc_day,
            dates.utc_week,
            dates.utc_month,
            dates.run_stamp,
        )
    ]
    assert list(
        map(
            tuple,
            create_dataframe(spark, "at timestamp", zip(timestamps))
            .select(*date_columns)
            .collect(),
        )
    ) == [
        (date(2025, 8, 31), date(2025, 8, 25), date(2025, 8, 1), "250831_2305"),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), "691231_2359"),
    ]
