"""Jobs that analyse the entries, links and pagination of ingested result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from rentspark.functions.columns import first_matching_label
from rentspark.operators.hops import shortest_path_lengths
from rentspark.schemas import JSON_PORTALS, PORTAL_A
from rentspark.session import checkpoint
from rentspark.sources.result_pages import (
    extract_card_links,
    parse_card_pages,
    extract_entries,
    extract_pager_links,
)
from rentspark.sources.stored_offers import with_known_flag
from rentspark.sources.tables import deduplicate_responses, read_table

_FIRST_PAGE_PARAM = "&cp=1"


def list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per result-page entry across all portals, with swap offers flagged."""
    entries = extract_entries(read_table(spark, data_dir, "list_pages"), once=True)
    return entries.select(
        "fetch_id", "pos", "run_id", "site", "raw_id", "offer_id", "title", "is_swap"
    )


def new_offers_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unusable, swap, known and new entries on each JSON result page, including empty pages."""
    entries = extract_entries(
        read_table(spark, data_dir, "list_pages"),
        JSON_PORTALS,
        once=True,
        keep_empty_pages=True,
    )
    is_missing_title = (col("site") == PORTAL_A) & isnull("title")
    label_conditions = {
        "unusable": isnotnull("pos") & (isnull("offer_id") | is_missing_title),
        "swaps": col("is_swap"),
        "known": col("is_known"),
        "new_offers": isnotnull("pos"),
    }
    return (
        with_known_flag(entries, read_table(spark, data_dir, "rental"))
        .withColumn("fate", first_matching_label(label_conditions))
        .groupBy("fetch_id", "site")
        .agg(
            count("pos").alias("entries"),
            *(count_if(col("fate") == label).alias(label) for label in label_conditions)
        )
    )


def list_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each HTML result page's card count matches its number of declared ids."""
    pages = parse_card_pages(read_table(spark, data_dir, "list_pages"))
    return pages.select("fetch_id", "run_id", "declared", "cards", "verdict").distinct()


def offsite_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer card's absolute URL and whether it is within the portal's domain."""
    pages = parse_card_pages(read_table(spark, data_dir, "list_pages")).select(
        "fetch_id", "url", "card_ids", "hrefs"
    )
    links = extract_card_links(deduplicate_responses(pages))
    return links.select(
        "fetch_id", "pos", "href", col("link").alias("url"), "host", "allowed"
    )


def pagination_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's pagination link depth from the run's first result page, and whether the run fetched it."""
    links = checkpoint(
        extract_pager_links(read_table(spark, data_dir, "list_pages")).distinct()
    )
    pages = links.select("run_id", "url").distinct()
    start_nodes = pages.filter(col("url").endswith(_FIRST_PAGE_PARAM)).toDF(
        "run_id", "target"
    )
    edges = links.filter(col("link").isNotNull()).toDF("run_id", "source", "target")
    return (
        shortest_path_lengths(
            edges.unionByName(start_nodes, allowMissingColumns=True), "run_id"
        )
        .withColumnRenamed("node", "url")
        .join(pages.withColumn("fetched", lit(True)), ["run_id", "url"], "left")
        .fillna({"fetched": False})
    )
