"""Jobs that rewrite the rental table atomically. An interrupted job leaves either the old version or the new one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnan,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rentspark.functions.columns import any_of, first_matching_label
from rentspark.functions.dates import utc_day
from rentspark.operators.joins import salted_join, flag_candidate_matches
from rentspark.operators.ranking import last_per_key
from rentspark.plans.loading.cleaning import (
    fill_defaults,
    with_centre_where,
    without_half_pairs,
)
from rentspark.schemas import OFFER_KEY
from rentspark.session import cached, checkpoint, resolve_output_dir
from rentspark.sinks.rental import (
    as_rental_rows,
    highest_rental_id,
    offer_columns,
    open_rental,
)
from rentspark.sinks.table import Table
from rentspark.sources.items import ITEM_ORDER, parse_items
from rentspark.sources.stored_offers import new_offers
from rentspark.sources.tables import read_table
from rentspark.sources.validity import has_finite_price, valid

# Columns of a stored offer that a later crawl overwrites, even when the new value is null.
_UPDATE_COLUMNS = ("title", "warmmiete", "kaltmiete", "area", "preis_qm_kalt")


def get_latest_valid_offers(raw_items: DataFrame) -> DataFrame:
    """Clean and return each offer's latest item with a valid id, postcode, rent and area."""
    items = parse_items(raw_items, refuse_unknown_fields=False)
    latest_items = last_per_key(
        valid(items).filter(has_finite_price()), OFFER_KEY, ITEM_ORDER
    )
    return checkpoint(offer_columns(without_half_pairs(fill_defaults(latest_items))))


def merge_offers(rental: DataFrame, offers: DataFrame, max_rental_id: int) -> DataFrame:
    """Upsert cleaned, deduplicated `offers` into the rental rows, updating prices and adding new offers.

    Rows that cannot match any offer bypass the join to avoid a shuffle.
    """
    updates = offers.select(*OFFER_KEY, struct(*_UPDATE_COLUMNS).alias("fresh"))
    new_values = col("fresh")
    update_exprs = {
        column: when(new_values.isNull(), col(column)).otherwise(new_values[column])
        for column in _UPDATE_COLUMNS
    }
    flagged = flag_candidate_matches(rental, offers, OFFER_KEY)
    updated_candidates = salted_join(
        flagged.filter("suspect"), updates, OFFER_KEY, "left", "rental_id"
    ).withColumns(update_exprs)
    existing_rows = (
        flagged.filter(~col("suspect"))
        .unionByName(updated_candidates.drop("fresh"))
        .drop("suspect")
    )
    return existing_rows.unionByName(
        as_rental_rows(new_offers(offers, rental), max_rental_id),
        allowMissingColumns=True,
    )


def rental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each offer's latest valid item into the rental table.

    Returns every row of the merged table with its `action`: 'updated', 'inserted' or 'kept'.
    """
    offers = get_latest_valid_offers(read_table(spark, data_dir, "raw_items"))
    target = open_rental(spark, data_dir, resolve_output_dir(spark, output_dir))
    max_rental_id = highest_rental_id(target.read())
    merged = target.replace(merge_offers(target.read(), offers, max_rental_id)).read()

    crawled_keys = offers.select(*OFFER_KEY, lit(True).alias("was_crawled"))
    is_new = col("rental_id") > max_rental_id
    return salted_join(merged, crawled_keys, OFFER_KEY, "left", "rental_id").select(
        *OFFER_KEY,
        when(~is_new, col("rental_id")).alias("old_rental_id"),
        first_matching_label(
            {"inserted": is_new, "updated": col("was_crawled")}, otherwise="kept"
        ).alias("action"),
        "title",
        "postcode",
        "warmmiete",
        "kaltmiete",
        "area",
        "preis_qm_kalt",
    )


def rental_dedupe_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate offers into a table partitioned by site and month, keeping each offer's first-loaded row.

    Removed duplicates are written to a separate table. The row to keep is chosen from the key columns alone, and only
    duplicated offers are joined back to the wide rows.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    rental = read_table(spark, data_dir, "rental")
    first_loaded_id = min_by("rental_id", struct("loaded_at", "rental_id"))
    duplicate_keys = (
        rental.groupBy(*OFFER_KEY)
        .agg(count("*").alias("copies"), first_loaded_id.alias("kept_id"))
        .filter(col("copies") > 1)
    )
    duplicate_keys = (
        Table(spark, f"{output_dir}/repeated_offers").replace(duplicate_keys).read()
    )
    with cached(
        salted_join(rental, duplicate_keys, OFFER_KEY, "left", "rental_id")
    ) as joined:
        duplicates = joined.filter(col("rental_id") != col("kept_id")).select(
            *rental.columns, "kept_id"
        )
        Table(spark, f"{output_dir}/rental_removed").replace(duplicates)
        deduplicated = joined.filter(
            col("rental_id") == coalesce("kept_id", "rental_id")
        ).select(
            *rental.columns,
            coalesce("copies", lit(1)).alias("copies"),
            date_format(utc_day("loaded_at"), "yyyy-MM").alias("load_month"),
        )
        compacted_table = Table(spark, f"{output_dir}/rental_by_month").replace(
            deduplicated, partition_by=["site", "load_month"]
        )
    return compacted_table.read().select(
        *OFFER_KEY, "rental_id", "kaltmiete", "loaded_at", "load_month", "copies"
    )


def repair_coordinates(rental: DataFrame, postcode_geo: DataFrame) -> DataFrame:
    """Replace coordinate pairs containing a null or NaN with the postcode centre, and add `geo_source`.

    Both coordinates are set to null if no centre is available.
    """
    centres = postcode_geo.filter(~_has_missing_coordinate("latitude", "longitude"))
    flagged = rental.withColumn(
        "had_gap", _has_missing_coordinate("geo_latitude", "geo_longitude")
    )
    source_conditions = {
        "own": ~col("had_gap"),
        "postcode": col("geo_latitude").isNotNull(),
    }
    repaired = with_centre_where(flagged, centres, col("had_gap"))
    return repaired.withColumn(
        "geo_source", first_matching_label(source_conditions, otherwise="none")
    ).drop("had_gap")


def geo_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing coordinates in the rental table, and return each row's coordinates and their source."""
    target = open_rental(spark, data_dir, resolve_output_dir(spark, output_dir))
    repaired = repair_coordinates(
        target.read(), read_table(spark, data_dir, "postcode_geo")
    )
    target.replace(repaired.drop("geo_source"))
    return repaired.select(
        "rental_id", "postcode", "geo_latitude", "geo_longitude", "geo_source"
    )


def _has_missing_coordinate(*coordinates: str) -> Column:
    return any_of(isnull(coordinate) | isnan(coordinate) for coordinate in coordinates)
