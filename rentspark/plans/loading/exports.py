"""Jobs that export or stage raw records without cleaning them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rentspark.functions.columns import alias_columns
from rentspark.functions.json_values import json_text, object_schema
from rentspark.operators.json_documents import with_tokens
from rentspark.schemas import CRAWLED_OFFER_SCHEMA, PORTAL_A, PORTAL_B
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.export import Export
from rentspark.sinks.feeds import with_run_stamp
from rentspark.sinks.formats import CSV, JSON_LINES, FileFormat, repartition_for_write
from rentspark.sinks.table import Table
from rentspark.sources import portal_a, portal_b, portal_c
from rentspark.sources.landed_files import read_landed_files
from rentspark.sources.tables import (
    deduplicate_responses,
    filter_ok_responses,
    read_table,
)

_STAGED_JSON_FIELDS = ("kaltmiete", "nebenkosten", "area", "num_rooms", "postcode")


def run_items_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all items, including invalid ones, as CSV partitioned by site and run stamp, and read the export back."""
    items = (
        read_table(spark, data_dir, "raw_items")
        .select("item_id", "run_id", *CRAWLED_OFFER_SCHEMA)
        .dropDuplicates(["item_id"])
    )
    stamped_items = with_run_stamp(items, read_table(spark, data_dir, "crawl_runs"))
    export = Export.named(
        spark,
        resolve_output_dir(spark, output_dir),
        "items_by_run",
        CSV,
        ["site", "run_stamp"],
    )
    output_columns = (
        "offer_id",
        "title",
        "kaltmiete",
        "postcode",
        "freetext_property_description",
    )
    return export.update(repartition_for_write(stamped_items, export.by)).select(
        "item_id", *export.by, "run_id", *output_columns
    )


def feed_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all items to JSON and CSV feeds, then read both back with their declared schema and return the union.

    Both formats distinguish null, '' and the string NULL, and preserve quotes, line breaks, padding and microseconds.
    Empty input produces a header-only CSV feed and no JSON feed.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    with cached(
        read_table(spark, data_dir, "raw_items")
        .drop("extra_fields")
        .dropDuplicates(["item_id"])
    ) as items:
        feeds = _round_trip_feed(items, output_dir, CSV)
        if not items.isEmpty():
            feeds = feeds.unionByName(_round_trip_feed(items, output_dir, JSON_LINES))
    output_columns = (
        "title",
        "address",
        "postcode",
        "kaltmiete",
        "kaution",
        "freetext_property_description",
    )
    return feeds.select("feed_format", "item_id", "scraped_at", *output_columns)


def all_sources_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the raw text fields of all portals' detail documents into one staging table. Missing fields are null."""
    detail_docs = read_table(spark, data_dir, "detail_docs")
    combined = (
        _stage_portal_a(detail_docs)
        .unionByName(_stage_portal_b(detail_docs), allowMissingColumns=True)
        .unionByName(_stage_portal_c(detail_docs), allowMissingColumns=True)
    )
    staging_table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/staging")
    return staging_table.replace(
        deduplicate_responses(combined), partition_by=["site"]
    ).read()


def compact_landed_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a directory of single-document files into a table of a few large files, preserving each source path."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/landed_documents")
    return table.replace(read_landed_files(spark, landing_dir).hint("rebalance")).read()


def _round_trip_feed(
    items: DataFrame, output_dir: str, file_format: FileFormat
) -> DataFrame:
    feed = Export.named(
        items.sparkSession, output_dir, f"feeds/items/{file_format.name}", file_format
    )
    return feed.replace(items).withColumn("feed_format", lit(file_format.name))


def _stage_portal_a(detail_docs: DataFrame) -> DataFrame:
    json_keys = {name: portal_a.COLUMN_TO_KEY[name] for name in _STAGED_JSON_FIELDS}
    documents = with_tokens(
        filter_ok_responses(detail_docs, PORTAL_A), object_schema(*json_keys.values())
    )
    return _staged(
        documents, {name: json_text(f"tokens.{key}") for name, key in json_keys.items()}
    )


def _stage_portal_b(detail_docs: DataFrame) -> DataFrame:
    parent_key = portal_b.PARAMETERS_KEY
    json_keys = {
        name: portal_b.COLUMN_TO_PARAMETER[name]
        for name in (*_STAGED_JSON_FIELDS, "heizungskosten")
    }
    documents = with_tokens(
        filter_ok_responses(detail_docs, PORTAL_B),
        object_schema(**{parent_key: object_schema(*json_keys.values())}),
    )
    return _staged(
        documents,
        {
            name: json_text(f"tokens.{parent_key}.{key}")
            for name, key in json_keys.items()
        },
    )


def _stage_portal_c(detail_docs: DataFrame) -> DataFrame:
    pages = portal_c.parse_offer_pages(detail_docs, ["image", "quick", "hard", "costs"])
    return _staged(
        pages,
        portal_c.raw_amounts()
        | {"image": col("page.image"), "facts": col("page.quick.facts")},
    )


def _staged(responses: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return responses.select("fetch_id", "site", "url", *alias_columns(fields))
