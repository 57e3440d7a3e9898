"""Streaming jobs that derive detail requests from result pages and match them to their responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, struct, unix_micros, when

from rentspark.functions.dates import HOUR, MICROS_PER_SECOND, MINUTE
from rentspark.operators.joins import filter_by_batch_keys
from rentspark.operators.windows import ChunkedWindow
from rentspark.schemas import JSON_PORTALS
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.rental import OfferKeys
from rentspark.sinks.table import StateTable
from rentspark.sources.result_pages import extract_sightings, get_request_candidates
from rentspark.sources.stored_offers import exclude_known_offers
from rentspark.sources.tables import (
    filter_ok_responses,
    read_stream,
    resolve_table_paths,
)
from rentspark.streaming.writers import (
    AVAILABLE_NOW,
    EVERY_TEN_SECONDS,
    OFFER_BITS,
    RUN_BITS,
    RunningJob,
    Trigger,
    for_each_batch,
    id_range_partition,
)

_QUEUE_SCHEMA = {"run_id": "bigint", "site": "string", "offer_id": "bigint"}
_REQUEST_KEY = list(_QUEUE_SCHEMA)

_MAX_WAIT_MICROS = 10 * MINUTE * MICROS_PER_SECOND

_MATCH_SCHEMA = {
    "list_fetch_id": "bigint",
    "offer_id": "bigint",
    "site": "string",
    "detail_fetch_id": "bigint",
    "wait_s": "double",
}


def start_request_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Enqueue each run's detail requests exactly once, excluding swap offers and offers already stored at startup.

    The queue table serves as the deduplication state. Streaming `dropDuplicates` would send every sighting of a
    promoted offer to one task, whereas deduplicating within a micro-batch drops duplicates before the shuffle.
    """
    queue = StateTable(
        spark,
        f"{output_dir}/request_queue",
        _QUEUE_SCHEMA,
        _REQUEST_KEY,
        id_range_partition("run_id", RUN_BITS),
    )
    stored_keys = OfferKeys(
        spark, f"{queue.root}/stored_offers", id_range_partition("offer_id", OFFER_BITS)
    )
    stored_keys.catch_up(resolve_table_paths(spark, data_dir, "rental"))

    def enqueue(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as requests:
            queue.upsert(exclude_known_offers(requests, stored_keys.among(requests)))

    candidates = get_request_candidates(
        read_stream(spark, data_dir, "list_pages")
    ).select(*_REQUEST_KEY)
    return RunningJob(
        for_each_batch(candidates, queue.root, trigger, enqueue), queue.read
    )


def stream_request_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue requests from the available result pages and return the queue."""
    return start_request_dedupe(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def start_list_detail_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Match each offer on a JSON result page to the run's first OK detail response in the next ten minutes, if any.

    Spark's stream-stream outer join requires a watermark, which would drop late rows, and it pairs every page with
    every detail response of a promoted offer. Both streams are therefore unioned into one event table. Each micro-batch
    recomputes the matches of the affected requests, reading only the hourly partitions needed to do so.
    """
    pages = extract_sightings(read_stream(spark, data_dir, "list_pages"), JSON_PORTALS)
    details = filter_ok_responses(
        read_stream(spark, data_dir, "detail_docs"), *JSON_PORTALS
    ).dropna(subset="offer_id")
    events = _to_events(pages, is_page=True).unionByName(
        _to_events(details, is_page=False)
    )

    micros = col("micros")
    history = StateTable(
        spark,
        f"{output_dir}/request_events",
        dict(events.dtypes),
        events.columns,
        _hour_bucket(micros),
    )
    key_columns = ["list_fetch_id", "offer_id"]
    state_schema = _MATCH_SCHEMA | {"micros": "bigint"}
    matches = StateTable(
        spark,
        f"{output_dir}/list_detail_matches",
        state_schema,
        key_columns,
        _hour_bucket(micros),
    )

    def update_matches(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as new_events:
            hours = history.upsert(new_events) | history.parts_of(
                new_events.withColumn("micros", micros - _MAX_WAIT_MICROS)
            )
            candidates = history.read_parts(hours | {hour + 1 for hour in hours})
            pages = _match_next_details(
                filter_by_batch_keys(candidates, new_events, _REQUEST_KEY)
            ).filter(_hour_bucket(micros).isin(*hours))
            matches.upsert(pages.select(*state_schema))

    query = for_each_batch(events, matches.root, trigger, update_matches)
    return RunningJob(query, lambda: matches.read().select(*_MATCH_SCHEMA))


def stream_list_detail_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the available result pages and detail responses, and return one row per page and listed offer."""
    return start_list_detail_match(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def _hour_bucket(micros: Column) -> Column:
    return floor(micros / (HOUR * MICROS_PER_SECOND))


def _to_events(df: DataFrame, is_page: bool) -> DataFrame:
    micros = unix_micros("fetched_at").alias("micros")
    return df.select(*_REQUEST_KEY, "fetch_id", micros, lit(is_page).alias("is_page"))


def _match_next_details(events: DataFrame) -> DataFrame:
    """Match each page to the earliest detail response at or after its timestamp (a forward as-of join)."""
    detail = when(~col("is_page"), struct("micros", "fetch_id"))
    wait_micros = col("next.micros") - col("micros")
    return (
        ChunkedWindow(events, _REQUEST_KEY, [desc("micros"), "is_page", "fetch_id"])
        .with_running("next", F.min, detail)
        .rows()
        .filter("is_page")
        .withColumnRenamed("fetch_id", "list_fetch_id")
        .withColumn(
            "detail_fetch_id",
            when(wait_micros <= _MAX_WAIT_MICROS, col("next.fetch_id")),
        )
        .withColumn(
            "wait_s",
            when(wait_micros <= _MAX_WAIT_MICROS, wait_micros / MICROS_PER_SECOND),
        )
    )
