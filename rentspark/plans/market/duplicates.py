"""Entity resolution for offers that advertise the same flat."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    when,
)

from rentspark.functions.columns import ColumnOrName
from rentspark.functions.numbers import is_finite
from rentspark.functions.text import digest, normalise_text
from rentspark.operators.components import with_component
from rentspark.operators.joins import lookup_join
from rentspark.operators.tolerance import match_within_tolerance
from rentspark.schemas import PORTAL_A, PORTAL_B
from rentspark.session import checkpoint
from rentspark.sources.stored_offers import filter_valid_coordinates
from rentspark.sources.tables import read_table

# Maximum differences between two offers for the same flat, in euros, square metres and degrees.
TOLERANCES = {
    "kaltmiete": 20.0,
    "area": 1.0,
    "geo_latitude": 0.001,
    "geo_longitude": 0.001,
}

# Shorter descriptions can match by coincidence.
_MIN_DESCRIPTION_LENGTH = 100


def cross_portal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each portal A offer to the portal B offer most likely to be for the same flat.

    A match must have the same postcode and room count and be within TOLERANCES. Candidates are ranked by rent
    difference, then by area difference.
    """
    valid_offers = (
        filter_valid_coordinates(read_table(spark, data_dir, "rental"))
        .filter(is_finite("kaltmiete") & is_finite("area"))
        .withColumnRenamed("rental_id", "id")
    )
    offers = valid_offers.filter(col("site") == PORTAL_A)
    candidates = valid_offers.filter(col("site") == PORTAL_B)
    matched = match_within_tolerance(
        offers, candidates, ["postcode", "num_rooms"], TOLERANCES, ["kaltmiete", "area"]
    )
    return matched.select(
        col("id").alias("rental_id"),
        col("match.id").alias("match_rental_id"),
        "postcode",
        col("match.kaltmiete").alias("match_kaltmiete"),
        col("match.area").alias("match_area"),
    )


def same_flat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rental rows for the same flat into connected components, including transitive matches.

    Rows match on site and offer id, or on postcode and room count plus either area and address or a long description.
    Rows sharing a match key are linked only to the smallest id with that key, rather than pairwise.
    """
    rental = read_table(spark, data_dir, "rental").withColumnRenamed(
        "rental_id", "node"
    )
    match_keys = checkpoint(_build_match_keys(rental))
    key_stats = match_keys.groupBy("trait").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = lookup_join(
        match_keys, key_stats.filter(col("holders") > 1), ["trait"]
    ).filter(col("node") != col("other"))
    labelled_nodes = with_component(
        rental.select("node"), edges.select("node", "other")
    )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(labelled_nodes, groups, ["component"])
    return grouped.select(col("node").alias("rental_id"), "group_id", "group_size")


def _build_match_keys(rental: DataFrame) -> DataFrame:
    # Adding zero normalises -0.0 to 0.0, so equal numbers have the same string representation.
    rooms = col("num_rooms") + 0.0
    area = col("area") + 0.0
    has_long_description = length("description") >= _MIN_DESCRIPTION_LENGTH
    match_keys = array(
        _hash_match_key("offer", "offer_id", "site"),
        when(
            col("address") != "",
            _hash_match_key("address", "postcode", rooms, area, "address"),
        ),
        when(
            has_long_description,
            _hash_match_key("description", "postcode", rooms, "description"),
        ),
    )
    return (
        rental.withColumn("address", normalise_text("address"))
        .withColumn("description", normalise_text("freetext_property_description"))
        .select("node", explode(match_keys).alias("trait"))
        .filter(col("trait").isNotNull())
    )


def _hash_match_key(key_type: str, *values: ColumnOrName) -> Column:
    return digest(concat_ws(" ", lit(key_type), *values))
