"""Checks for misparsed or inconsistent amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull

from rentspark.functions.columns import first_matching_label
from rentspark.functions.numbers import normalise_german_number, is_finite, number
from rentspark.schemas import AMOUNT_COLUMNS, OFFER_KEY
from rentspark.sources.tables import read_table


def german_notation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item amounts in German number format, with their default-parsed and intended values.

    By default, loads parse '1.200' as 1.2 and '2,5' as null. Set notation=german to load the intended value.
    """
    return (
        read_table(spark, data_dir, "raw_items")
        .unpivot(["item_id", "site"], list(AMOUNT_COLUMNS), "column_name", "written")
        .withColumn("plain", normalise_german_number("written"))
        .filter(col("plain") != col("written"))
        .distinct()
        .withColumns({"read_as": number("written"), "meant": number("plain")})
        .drop("plain")
    )


def rent_consistency_check(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Return stored offers whose total rent differs from the sum of its components by more than `tolerance` euros.

    The `finding` column is 'below_base_rent', 'excludes_heating' (the total matches without heating),
    'unlisted_costs' (the total is higher and the service charge is null), or 'unexplained' for any other
    `difference`. Null heating costs and service charges are treated as 0.
    """
    total_rent = col("warmmiete")
    base_rent = col("kaltmiete")
    heating_cost = zeroifnull("heizungskosten")
    difference = total_rent - base_rent - zeroifnull("nebenkosten") - heating_cost
    finding_conditions = {
        "below_base_rent": total_rent < base_rent,
        "excludes_heating": F.abs(difference + heating_cost) <= tolerance,
        "unlisted_costs": isnull("nebenkosten") & (difference > 0),
    }
    return (
        read_table(spark, data_dir, "rental")
        .filter(is_finite(difference) & (F.abs(difference) > tolerance))
        .select(
            "rental_id",
            *OFFER_KEY,
            total_rent,
            difference.alias("difference"),
            first_matching_label(finding_conditions, otherwise="unexplained").alias(
                "finding"
            ),
        )
    )
