"""Reprocess quarantined items after the validation rules have been relaxed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, translate, when

from rentspark.functions.columns import first_matching_label
from rentspark.operators.ranking import first_per_key
from rentspark.plans.loading.cleaning import fill_defaults, geocode
from rentspark.plans.loading.loads import item_clean_load
from rentspark.schemas import CRAWLED_OFFER_SCHEMA, OFFER_KEY
from rentspark.session import checkpoint, resolve_output_dir
from rentspark.sinks.quarantine import open_quarantine
from rentspark.sinks.rental import append_offers, offer_columns, open_rental
from rentspark.sources.items import ITEM_ORDER, parse_items, raw_items_in
from rentspark.sources.stored_offers import with_known_flag
from rentspark.sources.tables import read_table
from rentspark.sources.validity import LOWEST_POSTCODE, valid

_STORED_COLUMNS = (
    "postcode",
    "kaltmiete",
    "area",
    "num_rooms",
    "preis_qm_kalt",
    "geo_latitude",
    "geo_longitude",
)


@dataclass(frozen=True)
class ItemValidationRules:
    """Rules for parsing and validating items. The defaults match the standard load."""

    lowest_postcode: int = LOWEST_POSTCODE
    # Whether to parse numbers containing a comma in German format: '1.200,50' becomes 1200.5, while '1.200' stays 1.2.
    decimal_commas: bool = False
    # Fields outside the schema that may be dropped without rejecting the item.
    dispensable_fields: tuple[str, ...] = ()

    def parse(self, raw_items: DataFrame) -> DataFrame:
        """Parse raw items into typed columns, setting `reason` on those that fail validation."""
        normalised_numbers = {
            name: _normalise_decimal_comma(name)
            for name, dtype in CRAWLED_OFFER_SCHEMA.items()
            if dtype == "double"
        }
        unknown_fields = F.filter(
            "extra_fields",
            lambda field: ~field["name"]
            .isin(*self.dispensable_fields)
            .eqNullSafe(True),
        )
        preprocessed = raw_items.withColumns(
            {"extra_fields": unknown_fields}
            | (normalised_numbers if self.decimal_commas else {})
        )
        return parse_items(preprocessed, lowest_postcode=self.lowest_postcode)


# Also accept postcodes with a leading zero, German number formats and the amenity fields that crawlers often add.
RELAXED_RULES = ItemValidationRules(
    lowest_postcode=1000,
    decimal_commas=True,
    dispensable_fields=(
        "dishwasher",
        "washing_machine",
        "terrace",
        "furnished",
        "bike_cellar",
        "available_to_date",
        "freetext_ausstattung",
    ),
)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ItemValidationRules = RELAXED_RULES,
) -> DataFrame:
    """Load the quarantined items that pass `rules`, leaving only those that still fail in quarantine.

    If the output has no item quarantine yet, the standard load runs first. Returns each item's `outcome`: its current
    rejection reason, 'already_stored', 'loaded' (with the stored values), or 'later_version' of an offer just loaded.

    Offers are written before they are removed from quarantine, so a retry after an interruption finds them already
    stored.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if not open_quarantine(spark, output_dir, "items").version:
        item_clean_load(spark, data_dir, output_dir)
    quarantine = open_quarantine(spark, output_dir, "items")
    target = open_rental(spark, data_dir, output_dir)

    items = checkpoint(
        with_known_flag(rules.parse(raw_items_in(quarantine.read())), target.read())
    )
    offers = first_per_key(
        valid(items).filter(~col("is_known")).drop("is_known"), OFFER_KEY, ITEM_ORDER
    )
    offers = geocode(fill_defaults(offers), read_table(spark, data_dir, "postcode_geo"))
    loaded = append_offers(target, offer_columns(offers)).read_last_write()
    quarantine.replace(items.filter(isnotnull("reason")).select(*quarantine.schema))

    outcome_conditions = {
        "already_stored": col("is_known"),
        "loaded": isnotnull("rental_id"),
    }
    outcome = coalesce(
        "reason", first_matching_label(outcome_conditions, otherwise="later_version")
    )
    return (
        items.select("item_id", *OFFER_KEY, "reason", "is_known")
        .join(
            loaded.select("item_id", "rental_id", *_STORED_COLUMNS), "item_id", "left"
        )
        .select("item_id", *OFFER_KEY, outcome.alias("outcome"), *_STORED_COLUMNS)
    )


def _normalise_decimal_comma(column_name: str) -> Column:
    text = col(column_name)
    return when(text.contains(","), translate(text, ",.", ".")).otherwise(text)
