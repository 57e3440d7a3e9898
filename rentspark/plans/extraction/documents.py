"""Jobs that flatten repeated elements of ingested documents into rows."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
)

from rentspark.functions.json_values import json_text
from rentspark.operators.html import JOINED_TEXT, OWN_TEXT, ExtractionRule, extract_html
from rentspark.schemas import PORTAL_B
from rentspark.sources import portal_b, portal_c
from rentspark.sources.html_tables import table_cells
from rentspark.sources.tables import (
    deduplicate_responses,
    filter_ok_responses,
    read_table,
)

# Default rules for exploring sites that have no site-specific rules yet.
GENERAL_RULES = {
    "title": ExtractionRule("title", OWN_TEXT),
    "language": ExtractionRule("html", "@lang"),
    "link": ExtractionRule("nav a", "@href"),
    "advert": ExtractionRule("div.ad", JOINED_TEXT),
    "paragraph": ExtractionRule("article p", JOINED_TEXT),
}


def section_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the sectioned portal's attribute lists into one row per attribute, mapping each label to a `kind`."""
    return (
        portal_b.with_sections(
            filter_ok_responses(read_table(spark, data_dir, "detail_docs"), PORTAL_B)
        )
        .select("fetch_id", posexplode_outer("sections").alias("section_no", "section"))
        .filter(col("section.content.type") == "ATTRIBUTE_LIST")
        .select(
            "*",
            posexplode("section.content.attributes").alias("attribute_no", "attribute"),
        )
        .select(
            "fetch_id",
            "section_no",
            "attribute_no",
            json_text("section.content.title").alias("section_title"),
            json_text("attribute.label").alias("label"),
            json_text("attribute.text").alias("attribute_text"),
            portal_b.attribute_kind(col("section.kind"), col("attribute.label")).alias(
                "kind"
            ),
        )
        .distinct()
    )


def html_labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled block of the HTML offer pages, including blocks not mapped to a feed column."""

    def build_block_struct(block: Column, index: Column) -> Column:
        return struct(
            index.alias("block_no"),
            block["label"].alias("label"),
            size(block["paragraphs"]).alias("paragraphs"),
            portal_c.block_text(block).alias("block_text"),
        )

    pages = portal_c.parse_offer_pages(
        read_table(spark, data_dir, "detail_docs"), ["blocks"]
    )
    page_blocks = pages.select(
        "fetch_id", transform("page.blocks", build_block_struct).alias("blocks")
    )
    return deduplicate_responses(page_blocks).select("fetch_id", inline("blocks"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per HTML table cell in `proxy_pages`, labelled with its column header."""
    return table_cells(read_table(spark, data_dir, "proxy_pages"))


def html_rule_extraction(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, ExtractionRule] = GENERAL_RULES,
) -> DataFrame:
    """Apply text and attribute extraction rules to raw web pages, returning one row per non-empty match."""
    indexed_rules = {
        f"rule_{index}": replace(rule, many=True)
        for index, rule in enumerate(rules.values())
    }
    matches_by_rule = map_from_arrays(
        lit(list(rules)), array(*(f"page.{field}" for field in indexed_rules))
    )
    non_empty_matches = F.filter("found", lambda value: value != "")
    return (
        extract_html(read_table(spark, data_dir, "pages"), "html", indexed_rules)
        .select("page_id", explode(matches_by_rule).alias("rule_name", "found"))
        .select(
            "page_id",
            "rule_name",
            posexplode(non_empty_matches).alias("match_no", "extracted"),
        )
    )
