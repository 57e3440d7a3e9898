"""Offer lifecycle analytics: new listings, rent changes and delistings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    equal_null,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from rentspark.functions.columns import decode
from rentspark.functions.dates import utc_day, utc_week
from rentspark.operators.joins import lookup_join
from rentspark.operators.ranking import top_per_key
from rentspark.operators.windows import ChunkedWindow
from rentspark.schemas import OFFER_KEY
from rentspark.session import checkpoint, resolve_output_dir
from rentspark.sinks.table import Table
from rentspark.sources.items import ITEM_ORDER, rent_observations
from rentspark.sources.result_pages import extract_sightings
from rentspark.sources.tables import read_table

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def newest_offers_paged(
    spark: SparkSession, data_dir: str, pages: int = 2, page_size: int = 100
) -> DataFrame:
    """Paginate the most recently loaded offers for each site, city and property type."""
    cities = read_table(spark, data_dir, "postcode_geo").select("postcode", "city")
    offers = lookup_join(
        read_table(spark, data_dir, "rental"), cities, ["postcode"], "left"
    )
    group_keys = ["site", "city", "property_type"]
    latest_offers = top_per_key(
        offers,
        group_keys,
        [desc("loaded_at"), desc("rental_id")],
        pages * page_size,
        rank="place",
    )
    row_offset = col("place") - 1
    return latest_offers.select(
        "rental_id",
        *group_keys,
        "offer_id",
        "loaded_at",
        (floor(row_offset / page_size) + 1).cast("int").alias("page_no"),
        (row_offset % page_size).alias("pos"),
    )


def offer_rent_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each offer's asking rent history as numbered SCD Type 2 versions.

    Each version is valid until the next begins. Consecutive items with the same rent form one version; reverting to
    an earlier rent starts a new one.
    """
    items = rent_observations(read_table(spark, data_dir, "raw_items"))
    is_version_start = ~equal_null("rent_before", "kaltmiete")
    is_version_end = ~equal_null("rent_after", "kaltmiete")
    history = (
        ChunkedWindow(items, OFFER_KEY, ITEM_ORDER)
        .with_neighbours(
            {"rent_before": "kaltmiete"},
            following={"rent_after": "kaltmiete", "next_at": "scraped_at"},
        )
        .with_running("version_no", F.sum, is_version_start.cast("int"))
        .rows()
        .groupBy(*OFFER_KEY, col("version_no").cast("int").alias("version_no"))
        .agg(
            F.min("kaltmiete").alias("kaltmiete"),
            F.max(when(is_version_start, col("rent_before"))).alias("previous_rent"),
            count("*").alias("item_count"),
            F.min("scraped_at").alias("valid_from"),
            F.max(when(is_version_end, col("next_at"))).alias("valid_to"),
        )
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/rent_history")
        .replace(history)
        .read()
    )


def search_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers 'added' or 'dropped' between consecutive runs of a search, ignoring runs with no sightings.

    Each sighting contributes +1 to its own run and -1 to the next, so an offer present in both runs nets to zero.
    """

    def build_delta(earlier_col: str, later_col: str, delta: int) -> Column:
        return struct(
            col(earlier_col).alias("earlier"),
            col(later_col).alias("later"),
            lit(delta).alias("count"),
        )

    sightings = checkpoint(
        extract_sightings(read_table(spark, data_dir, "list_pages"))
        .select("run_id", *OFFER_KEY)
        .distinct()
    )
    runs = (
        read_table(spark, data_dir, "crawl_runs")
        .dropna(subset="search_id")
        .drop("site")
    )
    runs = runs.join(sightings.select("run_id").distinct(), "run_id", "left_semi")
    runs = (
        ChunkedWindow(runs, ["search_id"], ["started_at", "run_id"])
        .with_neighbours(
            previous={"run_before": "run_id"}, following={"run_after": "run_id"}
        )
        .rows()
    )
    deltas = array(
        build_delta("run_before", "run_id", 1), build_delta("run_id", "run_after", -1)
    )
    return (
        lookup_join(sightings, runs, ["run_id"])
        .select(*OFFER_KEY, "search_id", inline(deltas))
        .dropna(subset=["later", "earlier"])
        .groupBy(
            col("later").alias("run_id"),
            *OFFER_KEY,
            "search_id",
            col("earlier").alias("previous_run_id"),
        )
        .agg(decode(F.sum("count"), {1: "added", -1: "dropped"}).alias("change"))
        .dropna(subset="change")
    )


def offer_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's first and last sighting, days listed, sighting and run counts, and best result position."""
    first_seen = F.min("fetched_at")
    last_seen = F.max("fetched_at")
    sightings = extract_sightings(read_table(spark, data_dir, "list_pages"), once=True)
    return sightings.groupBy(*OFFER_KEY).agg(
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        (datediff(utc_day(last_seen), utc_day(first_seen)) + 1).alias("days_listed"),
        count("*").alias("sightings"),
        count_distinct("run_id").alias("runs"),
        F.min("pos").alias("best_pos"),
    )


def daily_active_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active offers per site and day, including days without a crawl.

    An offer is active from its first to its last sighting, and contributes one start event and one end event. The
    running total is computed over daily aggregates rather than individual offers.
    """
    daily_events = (
        extract_sightings(read_table(spark, data_dir, "list_pages"))
        .groupBy(*OFFER_KEY)
        .agg(array(F.min("fetched_at"), F.max("fetched_at")).alias("stay"))
        .select("site", posexplode("stay").alias("edge", "at"))
        .groupBy("site", utc_day("at").alias("day"))
        .agg(
            count_if(col("edge") == 0).alias("appeared"),
            count_if(col("edge") == 1).alias("ended"),
        )
    )
    site_window = Window.partitionBy("site").orderBy("day")
    is_gap_day = col("market_day") > col("day")
    return (
        daily_events.withColumn(
            "staying", F.sum(col("appeared") - col("ended")).over(site_window)
        )
        .withColumn(
            "quiet_until", coalesce(date_sub(lead("day").over(site_window), 1), "day")
        )
        .withColumn("market_day", explode(sequence("day", "quiet_until")))
        .withColumns(
            {
                name: when(is_gap_day, 0).otherwise(col(name))
                for name in ("appeared", "ended")
            }
        )
        .select(
            "site",
            "market_day",
            (col("staying") + col("ended")).alias("active"),
            "appeared",
            "ended",
        )
    )


def approx_distinct_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct offers each site listed per week and overall (period 'all').

    One HyperLogLog sketch is stored per site and week. The total merges these sketches instead of rescanning the pages.
    """
    weekly_sketches = (
        extract_sightings(read_table(spark, data_dir, "list_pages"), once=True)
        .groupBy("site", utc_week("fetched_at").alias("week"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("offer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    stored_sketches = (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/weekly_offer_sketches")
        .replace(weekly_sketches)
        .read()
    )
    return (
        stored_sketches.withColumn(
            "period", explode(array(col("week").cast("string"), lit("all")))
        )
        .groupBy("site", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("offers"),
        )
    )
