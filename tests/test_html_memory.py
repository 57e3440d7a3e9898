"""Tests that a task parses HTML in small chunks, regardless of how many pages it receives."""

import pytest

from rentspark.jobs import JOBS
from rentspark.operators import html
from rentspark.operators.html import ExtractionRule, extract_html
from rentspark.operators.html_batch import Pages
from rentspark.schemas import TABLE_SCHEMAS
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    append_to_tables,
    collect_as_dicts,
)

MB = 1 << 20


@pytest.fixture(scope="module")
def padded_crawl(odd, tmp_path_factory):
    """Copy the edge-case crawl, padding each table's HTML to about 8 MB with synthetic comments."""
    tables = {name: [dict(row) for row in odd.rows(name)] for name in TABLE_SCHEMAS}
    for name in ("list_pages", "detail_docs"):
        pages = [
            row for row in tables[name] if row["site"] == "portal_c" and row["body"]
        ]
        for page in pages:
            page["body"] = (
                f"<!--{page['fetch_id']:{8 * MB // len(pages)}}-->{page['body']}"
            )
    return append_to_tables(tmp_path_factory.mktemp("padded"), **tables)


@pytest.mark.parametrize(
    "name", ["html_labelled_blocks", "pagination_reach", "dwelling_facts_recognition"]
)
def test_job_returns_same_rows_without_copying_entire_batch(
    spark, odd, padded_crawl, monkeypatch, name
):
    def parse_with_size_limit(sources):
        if sources.get_total_buffer_size() > 2 * MB:
            raise MemoryError(
                f"a copy of {sources.get_total_buffer_size()} bytes of pages"
            )
        return Pages(sources)

    expected = collect_as_dicts(JOBS[name](spark, odd.data_dir))
    assert expected
    monkeypatch.setattr(html, "Pages", parse_with_size_limit)
    assert_same_rows(collect_as_dicts(JOBS[name](spark, padded_crawl)), expected)


def test_large_and_duplicate_pages_are_fully_parsed_and_aligned_with_rows(spark):
    texts = ["a", "ü" * MB, None, "b" * MB, "a", "c", "ü" * MB, None]
    pages_df = create_dataframe(
        spark,
        "id int, body string",
        [(i, text and f"<p>{text}") for i, text in enumerate(texts)],
    )
    result_df = extract_html(
        pages_df.coalesce(1), "body", {"text": ExtractionRule("p")}
    ).select("id", "page.text")
    assert dict(result_df.collect()) == dict(enumerate(texts))
