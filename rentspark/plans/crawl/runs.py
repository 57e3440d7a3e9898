"""Funnel metrics, duplicate fetches and overlap detection for crawl runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from rentspark.functions.text import digest
from rentspark.operators.intervals import find_overlapping_pairs
from rentspark.operators.joins import lookup_join
from rentspark.operators.windows import ChunkedWindow
from rentspark.schemas import JSON_PORTALS, OFFER_KEY
from rentspark.session import checkpoint
from rentspark.sources.result_pages import extract_sightings
from rentspark.sources.stored_offers import with_known_flag
from rentspark.sources.tables import RESPONSE_ORDER, filter_ok_responses, read_table


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed offers (split into known, fetched and missed) and unlisted fetches for each JSON portal run."""
    request_keys = ["run_id", *OFFER_KEY]
    listed_offers = extract_sightings(
        read_table(spark, data_dir, "list_pages"), JSON_PORTALS
    )
    details = filter_ok_responses(
        read_table(spark, data_dir, "detail_docs"), *JSON_PORTALS
    ).dropna(subset="offer_id")
    offers = (
        listed_offers.select(*request_keys, lit(True).alias("on_list"))
        .unionByName(details.select(*request_keys, lit(False).alias("on_list")))
        .groupBy(*request_keys)
        .agg(
            bool_or("on_list").alias("is_listed"),
            bool_or(~col("on_list")).alias("is_fetched"),
        )
    )
    is_listed = col("is_listed")
    is_known = col("is_known")
    is_fetched = col("is_fetched")
    funnel_steps = {
        "listed": is_listed,
        "known": is_listed & is_known,
        "fetched": is_listed & ~is_known & is_fetched,
        "missed": is_listed & ~is_known & ~is_fetched,
        "unlisted": ~is_listed,
    }
    funnel = (
        with_known_flag(offers, read_table(spark, data_dir, "rental"))
        .groupBy("run_id", "site")
        .agg(
            *(
                count_if(condition).alias(step)
                for step, condition in funnel_steps.items()
            )
        )
    )
    return (
        read_table(spark, data_dir, "crawl_runs")
        .filter(col("site").isin(*JSON_PORTALS))
        .join(funnel, ["run_id", "site"], "left")
        .fillna(0, list(funnel_steps))
        .select(
            "run_id",
            "site",
            *funnel_steps,
            col("finished_at").isNull().alias("stopped")
        )
    )


def refetched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs fetched more than once, with the number of times their response body changed.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    responses = (
        filter_ok_responses(read_table(spark, data_dir, "detail_docs"))
        .select(
            "site",
            "url",
            "run_id",
            *RESPONSE_ORDER,
            digest(coalesce("body", lit(""))).alias("content")
        )
        .distinct()
    )
    return (
        ChunkedWindow(responses, ["site", "url"], RESPONSE_ORDER)
        .with_neighbours(previous={"content_before": "content"})
        .rows()
        .withColumn("is_change", col("content") != col("content_before"))
        .groupBy("site", "url")
        .agg(
            count("*").alias("responses"),
            count_distinct("run_id").alias("runs"),
            count_distinct("content").alias("bodies"),
            count_if("is_change").alias("changes"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .filter(col("responses") >= 2)
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of concurrent runs of the same search and count the URLs that both fetched.

    Concurrent runs start from the same snapshot of known ids, which causes duplicate stored offers. An unfinished
    run's end time is the time of its last detail response.
    """
    details = read_table(spark, data_dir, "detail_docs")
    runs = checkpoint(
        _get_run_intervals(read_table(spark, data_dir, "crawl_runs"), details)
    )
    run_sizes = runs.select("id", "size")
    pairs = lookup_join(find_overlapping_pairs(runs, "search_id"), run_sizes, ["id"])
    pairs = checkpoint(
        lookup_join(pairs, run_sizes.toDF("other_id", "other_size"), ["other_id"])
    )
    return pairs.join(
        _count_shared_urls(pairs, details), ["id", "other_id"], "left"
    ).select(
        col("id").alias("run_id"),
        col("other_id").alias("other_run_id"),
        "search_id",
        "overlap_s",
        zeroifnull("count").alias("shared_urls"),
    )


def _count_shared_urls(pairs: DataFrame, detail_docs: DataFrame) -> DataFrame:
    """Count each pair's shared URLs by semi-joining the smaller run's URLs to those of the larger run.

    Joining on URL alone would produce a Cartesian product of all runs that fetched a promoted offer.
    """
    is_smaller = col("size") <= col("other_size")
    run_id = col("id")
    other_id = col("other_id")
    ids_by_size = {
        "smaller": when(is_smaller, run_id).otherwise(other_id),
        "larger": when(is_smaller, other_id).otherwise(run_id),
    }
    urls = filter_ok_responses(detail_docs).select("run_id", "url").distinct()
    return (
        pairs.withColumns(ids_by_size)
        .join(urls.toDF("smaller", "url"), "smaller")
        .join(urls.toDF("larger", "url"), ["larger", "url"], "left_semi")
        .groupBy("id", "other_id")
        .count()
    )


def _get_run_intervals(crawl_runs: DataFrame, detail_docs: DataFrame) -> DataFrame:
    """Return saved-search runs as (search_id, id, start, end), with their detail response count as `size`."""
    fetch_stats = detail_docs.groupBy("run_id").agg(
        F.max("fetched_at").alias("last_fetch"), count("*").alias("size")
    )
    return (
        crawl_runs.dropna(subset="search_id")
        .join(fetch_stats, "run_id", "left")
        .select(
            "search_id",
            col("run_id").alias("id"),
            col("started_at").alias("start"),
            coalesce("finished_at", "last_fetch").alias("end"),
            zeroifnull("size").alias("size"),
        )
    )
