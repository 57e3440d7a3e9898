"""Reject reports for landed detail responses. Each job validates a portal's responses and quarantines the failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentspark.functions.columns import evaluate_once
from rentspark.session import resolve_output_dir
from rentspark.sinks.quarantine import quarantine
from rentspark.sources import portal_a, portal_b, portal_c
from rentspark.sources.tables import read_table


def portal_a_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid portal A (flat JSON) responses, with the requested id and first reject reason.

    The reasons are bad_json, missing_key, bad_code, bad_rent_or_area, bad_offer_id and bad_postcode.
    """
    offers_df = portal_a.parse_offers(read_table(spark, data_dir, "detail_docs"))
    return _quarantine_json_rejects(
        offers_df, resolve_output_dir(spark, output_dir), "portal_a_details"
    )


def portal_b_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid portal B (sectioned JSON) responses, with the requested id and first reject reason.

    The reasons are bad_json, missing_key, no_address_line, bad_rent_or_area, bad_offer_id and bad_postcode.
    """
    offers_df = portal_b.parse_offers(read_table(spark, data_dir, "detail_docs"))
    return _quarantine_json_rejects(
        offers_df, resolve_output_dir(spark, output_dir), "portal_b_details"
    )


def portal_c_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return portal C (HTML) offer pages rejected from the feed, with the URL and first reject reason.

    The reasons are no_hard_fact, no_price_text, no_online_id and no_building_year.
    """
    pages_df = portal_c.parse_offer_pages(
        read_table(spark, data_dir, "detail_docs"), ["hard", "costs", "blocks"]
    )
    validated_df = pages_df.select(
        "fetch_id",
        "url",
        evaluate_once(portal_c.reject_reason()).alias("reason"),
        "body",
    )
    return (
        quarantine(
            validated_df, resolve_output_dir(spark, output_dir), "portal_c_details"
        )
        .read()
        .drop("body")
    )


def _quarantine_json_rejects(
    offers_df: DataFrame, output_dir: str, name: str
) -> DataFrame:
    validated_df = offers_df.select(
        "fetch_id",
        col("requested_id").alias("offer_id"),
        evaluate_once("reason").alias("reason"),
        "body",
    )
    return quarantine(validated_df, output_dir, name).read().drop("body")
