"""Publish stored offers for downstream applications as JSON and CSV files partitioned by postal region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, substring, when

from rentspark.functions.numbers import is_finite
from rentspark.operators.ranking import first_per_key
from rentspark.plans.loading.maintenance import get_latest_valid_offers, merge_offers
from rentspark.schemas import OFFER_SCHEMA, OFFER_KEY
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.export import Export
from rentspark.sinks.formats import CSV, JSON_LINES, FileFormat, repartition_for_write
from rentspark.sinks.rental import highest_rental_id
from rentspark.sources.tables import read_table


def publish_offers(
    rental: DataFrame, publish_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Overwrite the files in `<publish_dir>/json/region=R` and `<publish_dir>/csv/region=R`, and return their records.

    Offers are deduplicated by keeping the row with the smallest id, and NaN and infinite values become null. R is the
    first two digits of the five-digit postcode, or 'other'. The previous publication is archived in `history_dir`,
    which defaults to `<publish_dir>.history`.
    """
    history_dir = history_dir or f"{publish_dir.rstrip('/')}.history"
    finite_columns = {
        name: when(is_finite(name), col(name))
        for name, dtype in OFFER_SCHEMA.items()
        if dtype == "double"
    }
    postcode_prefix = substring(lpad("postcode", 5, "0"), 1, 2)
    region = when(col("postcode").between(0, 99_999), postcode_prefix).otherwise(
        "other"
    )
    offers = (
        first_per_key(rental, OFFER_KEY, ["rental_id"])
        .select(*OFFER_SCHEMA)
        .withColumns(finite_columns | {"region": region})
    )

    with cached(repartition_for_write(offers, ["region"])) as offers_by_region:

        def publish_feed(file_format: FileFormat) -> DataFrame:
            name = file_format.name
            export = Export(
                rental.sparkSession,
                f"{publish_dir}/{name}",
                f"{history_dir}/{name}",
                file_format,
                ["region"],
            )
            metadata_columns = {
                "feed_format": lit(name),
                "folder": concat(lit(f"{name}/region="), "region"),
            }
            return export.replace(offers_by_region).withColumns(metadata_columns)

        return publish_feed(JSON_LINES).union(publish_feed(CSV))


def rental_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored offers, then republish them with the latest crawled items merged in.

    Returns summary columns for every published record. The rental table is not modified.
    """
    publish_dir = resolve_output_dir(spark, output_dir)
    rental = read_table(spark, data_dir, "rental")
    publish_offers(rental, publish_dir)
    offers = get_latest_valid_offers(read_table(spark, data_dir, "raw_items"))
    records = publish_offers(
        merge_offers(rental, offers, highest_rental_id(rental)), publish_dir
    )
    output_columns = (
        "title",
        "postcode",
        "warmmiete",
        "kaltmiete",
        "area",
        "preis_qm_kalt",
    )
    return records.select("feed_format", *OFFER_KEY, "folder", *output_columns)
