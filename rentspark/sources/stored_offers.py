"""Common filters and lookups on the rental table and the postcode lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rentspark.functions.geo import is_valid_coordinate
from rentspark.functions.numbers import is_finite
from rentspark.operators.joins import lookup_join
from rentspark.schemas import OFFER_KEY


def filter_valid_prices(rental: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive price per square metre."""
    return rental.filter((col("preis_qm_kalt") > 0) & is_finite("preis_qm_kalt"))


def filter_valid_coordinates(rental: DataFrame) -> DataFrame:
    """Return the rows with a valid latitude and longitude."""
    return rental.filter(is_valid_coordinate("geo_latitude", "geo_longitude"))


def known_offers(rental: DataFrame) -> DataFrame:
    """Return the distinct (site, offer_id) keys in the rental table."""
    return rental.select(*OFFER_KEY).distinct()


def exclude_known_offers(df: DataFrame, rental: DataFrame) -> DataFrame:
    """Return the rows whose offer key is not yet in the rental table."""
    return lookup_join(df, known_offers(rental), OFFER_KEY, "left_anti")


def new_offers(offers: DataFrame, rental: DataFrame) -> DataFrame:
    """Like `exclude_known_offers`, for deduplicated offers. With no key skew, the join reuses their partitioning."""
    return offers.join(known_offers(rental), OFFER_KEY, "left_anti")


def with_known_flag(df: DataFrame, rental: DataFrame) -> DataFrame:
    """Add an `is_known` flag indicating whether the row's offer key is in the rental table."""
    known_keys = known_offers(rental).withColumn("is_known", lit(True))
    return lookup_join(df, known_keys, OFFER_KEY, "left").fillna({"is_known": False})


def with_region(df: DataFrame, postcode_geo: DataFrame, *columns: str) -> DataFrame:
    """Left join the given `postcode_geo` columns on postcode, filling nulls with 'unknown'."""
    regions = postcode_geo.select("postcode", *columns)
    return lookup_join(df, regions, ["postcode"], "left").fillna(
        "unknown", list(columns)
    )
