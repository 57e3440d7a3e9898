"""Parse amounts and dates from free-text fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when

from rentspark.functions.columns import alias_columns
from rentspark.functions.dates import utc_day
from rentspark.functions.numbers import parse_german_amount
from rentspark.functions.offer_terms import (
    deposit_amount,
    deposit_kind,
    move_in_kind,
    parse_available_date,
)
from rentspark.functions.text import trim
from rentspark.operators.ranking import last_per_key
from rentspark.plans.loading.cleaning import derived_values
from rentspark.sources import portal_c
from rentspark.sources.tables import RESPONSE_ORDER, read_table


def portal_c_typed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest version of each HTML offer page into numeric columns comparable with the rental table."""
    amounts = {
        name: parse_german_amount(text) for name, text in portal_c.raw_amounts().items()
    }
    pages = portal_c.parse_offer_pages(
        read_table(spark, data_dir, "detail_docs"), ["quick", "hard", "costs", "blocks"]
    )
    offers = pages.select(
        "url",
        *RESPONSE_ORDER,
        portal_c.online_id().alias("online_id"),
        *alias_columns(amounts),
        portal_c.postcode().alias("postcode"),
    )
    return (
        last_per_key(offers.dropna(subset="online_id"), ["url"], RESPONSE_ORDER)
        .withColumns(derived_values())
        .select("url", "fetch_id", "online_id", *amounts, "preis_qm_kalt", "postcode")
    )


def deposit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored offer's deposit in euros, parsed from either an amount or a number of monthly rents."""
    text = col("text")
    return (
        read_table(spark, data_dir, "rental")
        .withColumn("text", trim("kaution"))
        .withColumn("kind", deposit_kind(text))
        .select(
            "rental_id",
            "kind",
            deposit_amount(text, col("kind"), col("kaltmiete")).alias("deposit"),
        )
    )


def available_from_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored offer's move-in date and its lead time in days from the load date.

    Offers that are available immediately use the load date as their move-in date.
    """
    text = col("text")
    stated_date = col("stated")
    load_date = utc_day("loaded_at")
    return (
        read_table(spark, data_dir, "rental")
        .withColumn("text", trim("available_from_date"))
        .withColumn("stated", parse_available_date(text))
        .withColumn("kind", move_in_kind(text, stated_date))
        .withColumn(
            "available_on",
            when(col("kind") == "immediate", load_date).otherwise(stated_date),
        )
        .select(
            "rental_id",
            "kind",
            "available_on",
            datediff("available_on", load_date).alias("lead_days"),
        )
    )
