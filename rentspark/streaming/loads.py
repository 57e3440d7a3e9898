"""Loading and feeding offers as their documents land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by, struct

from rentspark.operators.ranking import first_per_key
from rentspark.plans.loading.cleaning import fill_defaults, geocode
from rentspark.schemas import OFFER_KEY
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.formats import JSON_LINES
from rentspark.sinks.quarantine import quarantine_folder
from rentspark.sinks.rental import OfferKeys, append_offers, offer_columns, open_rental
from rentspark.sinks.table import StateTable
from rentspark.sources import portal_a, portal_b, portal_c
from rentspark.sources.items import ITEM_ORDER, rent_observations
from rentspark.sources.stored_offers import new_offers
from rentspark.sources.tables import (
    RESPONSE_ORDER,
    deduplicate_responses,
    read_stream,
    read_table,
)
from rentspark.sources.validity import valid, without_valid_bodies
from rentspark.streaming.writers import (
    AVAILABLE_NOW,
    EVERY_TEN_SECONDS,
    OFFER_BITS,
    RESPONSE_BITS,
    RunningJob,
    Trigger,
    append_to_files,
    for_each_batch,
    id_range_partition,
    upsert_to_table,
)

_QUARANTINE_SCHEMA = {
    "fetch_id": "bigint",
    "site": "string",
    "url": "string",
    "reason": "string",
    "body": "string",
}


def start_rental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Store each new offer of the JSON portals from its first valid detail to arrive, and quarantine invalid ones.

    Every batch skips what the rental table holds by then, so late and repeated rows and replayed batches add nothing.
    It looks that up in a copy of the table's keys, which it first brings up to date, also with what other jobs added.
    """
    target = open_rental(spark, data_dir, output_dir)
    stored = OfferKeys(
        spark, f"{target.root}/keys", id_range_partition("offer_id", OFFER_BITS)
    )
    folder = quarantine_folder(output_dir, "streamed_details")
    set_aside = StateTable(
        spark,
        folder,
        _QUARANTINE_SCHEMA,
        ["fetch_id"],
        id_range_partition("fetch_id", RESPONSE_BITS),
    )

    def load(batch: DataFrame) -> None:
        nonlocal target
        if not target.is_current():
            target = open_rental(spark, data_dir, output_dir)
        stored.catch_up(target.folders)
        with cached(batch) as records:
            set_aside.upsert(
                deduplicate_responses(
                    records.filter(isnotnull("reason")).select(*_QUARANTINE_SCHEMA)
                )
            )
            firsts = first_per_key(
                valid(records), OFFER_KEY, ["landed_at", *RESPONSE_ORDER]
            )
            offers = fill_defaults(new_offers(firsts, stored.among(valid(records))))
            append_offers(
                target,
                offer_columns(
                    geocode(offers, read_table(spark, data_dir, "postcode_geo"))
                ),
            )

    def loaded() -> DataFrame:
        rental = (
            open_rental(spark, data_dir, output_dir).read().dropna(subset="fetch_id")
        )
        return rental.select(
            *OFFER_KEY, "fetch_id", "postcode", "kaltmiete", "area", "preis_qm_kalt"
        )

    details = read_stream(spark, data_dir, "detail_docs")
    parsed = without_valid_bodies(
        portal_a.parse_offers(details).unionByName(portal_b.parse_offers(details))
    )
    return RunningJob(
        for_each_batch(parsed, f"{output_dir}/rental", trigger, load), loaded
    )


def stream_rental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the details that have landed, and return the key facts of the offers stored from details."""
    return start_rental_load(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def start_portal_c_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Append each HTML offer page that has an online id to a JSON feed, once however often it is delivered."""
    pages = portal_c.parse_offer_pages(
        read_stream(spark, data_dir, "detail_docs"),
        ["title", "image", "quick", "blocks"],
    )
    offers = pages.select(
        "fetch_id",
        "run_id",
        "url",
        portal_c.online_id().alias("online_id"),
        "page.title",
        "page.image",
        "page.quick.address",
        "page.quick.facts",
        portal_c.block_text_by_label("Objektbeschreibung").alias("text_description"),
    )
    fed = deduplicate_responses(offers.dropna(subset="online_id"))
    return append_to_files(
        fed, f"{output_dir}/feeds/portal_c_live", trigger, JSON_LINES
    )


def stream_portal_c_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Feed the HTML offer pages that have landed, and return the feed."""
    return start_portal_c_feed(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def start_latest_offer_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Keep each offer's latest item, first rent and range of rents up to date, in whatever order items land."""
    items = rent_observations(read_stream(spark, data_dir, "raw_items"))
    latest = F.max(struct(*ITEM_ORDER, "title", "kaltmiete"))
    offers = items.groupBy(*OFFER_KEY).agg(
        *(
            latest[column].alias(column)
            for column in ("item_id", "scraped_at", "title", "kaltmiete")
        ),
        min_by("kaltmiete", struct(*ITEM_ORDER)).alias("first_rent"),
        F.min("kaltmiete").alias("min_rent"),
        F.max("kaltmiete").alias("max_rent"),
        count("*").alias("item_count"),
    )
    return upsert_to_table(
        offers,
        f"{output_dir}/offer_state",
        trigger,
        OFFER_KEY,
        id_range_partition("offer_id", OFFER_BITS),
    )


def stream_latest_offer_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take in the items that have landed, and return the state of every offer."""
    return start_latest_offer_state(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()
