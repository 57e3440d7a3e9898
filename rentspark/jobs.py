"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentspark.models import rent, segments, swaps
from rentspark.plans.crawl import logs, requests, result_pages, runs, traffic
from rentspark.plans.extraction import (
    documents,
    dwelling_facts,
    extra_fields,
    typed_values,
)
from rentspark.plans.loading import (
    batches,
    exports,
    loads,
    maintenance,
    publications,
    replays,
)
from rentspark.plans.market import duplicates, listings, places, rents
from rentspark.plans.quality import amounts, json_shapes, profiles, rejects
from rentspark.sinks.table import Table
from rentspark.streaming import loads as streamed_loads
from rentspark.streaming import monitoring
from rentspark.streaming import requests as streamed_requests
from rentspark.streaming.writers import RunningJob

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loads.portal_a_load,
        loads.portal_b_load,
        loads.portal_c_load,
        loads.portal_c_feed_export,
        loads.proxy_list_refresh,
        loads.item_clean_load,
        loads.load_sources_by_name,
        loads.load_items_into_database,
        batches.incremental_load,
        batches.incremental_load_restart,
        replays.quarantine_replay,
        maintenance.rental_upsert,
        maintenance.rental_dedupe_compact,
        maintenance.geo_backfill,
        publications.rental_publish,
        exports.run_items_export,
        exports.feed_round_trip,
        exports.all_sources_union,
        requests.request_manifest,
        requests.known_ids_snapshot,
        requests.detail_request_queue,
        requests.detail_retry_queue,
        requests.search_predicate_filter,
        result_pages.list_entries,
        result_pages.new_offers_per_page,
        result_pages.list_page_completeness,
        result_pages.offsite_link_filter,
        result_pages.pagination_reach,
        runs.run_funnel,
        runs.refetched_offers,
        runs.overlapping_runs,
        traffic.request_delay_audit,
        traffic.refusal_episodes,
        traffic.approx_frequent_offers,
        logs.crawl_log_stats,
        logs.log_error_groups,
        documents.section_attribute_rows,
        documents.html_labelled_blocks,
        documents.html_table_cells,
        documents.html_rule_extraction,
        extra_fields.offer_extra_fields,
        typed_values.portal_c_typed_offers,
        typed_values.deposit_amounts,
        typed_values.available_from_dates,
        dwelling_facts.dwelling_facts_recognition,
        rejects.portal_a_rejects,
        rejects.portal_b_rejects,
        rejects.portal_c_rejects,
        json_shapes.required_key_check,
        json_shapes.scalar_coercion_audit,
        json_shapes.json_key_drift,
        profiles.unknown_field_check,
        profiles.rental_column_profile,
        amounts.german_notation_check,
        amounts.rent_consistency_check,
        listings.newest_offers_paged,
        listings.offer_rent_history,
        listings.search_run_diff,
        listings.offer_time_on_market,
        listings.daily_active_offers,
        listings.approx_distinct_offers,
        rents.rent_by_postcode,
        rents.rent_region_rollup,
        rents.monthly_rent_trend,
        rents.amenity_premiums,
        rents.rent_outliers,
        rents.approx_rent_quantiles,
        places.rent_map_grid,
        places.nearest_postcode_check,
        places.comparable_offers,
        places.dense_offer_areas,
        duplicates.cross_portal_matches,
        duplicates.same_flat_groups,
        rent.rent_model,
        swaps.swap_offer_classifier,
        segments.market_segments,
        streamed_loads.stream_rental_load,
        streamed_loads.stream_portal_c_feed,
        streamed_loads.stream_latest_offer_state,
        streamed_requests.stream_request_dedupe,
        streamed_requests.stream_list_detail_match,
        monitoring.stream_hourly_responses,
        monitoring.stream_crawl_sessions,
        monitoring.stream_run_progress,
    )
}

STREAMS: dict[str, Callable[..., RunningJob]] = {
    "rental_load": streamed_loads.start_rental_load,
    "portal_c_feed": streamed_loads.start_portal_c_feed,
    "latest_offer_state": streamed_loads.start_latest_offer_state,
    "request_dedupe": streamed_requests.start_request_dedupe,
    "list_detail_match": streamed_requests.start_list_detail_match,
    "hourly_responses": monitoring.start_hourly_responses,
    "crawl_sessions": monitoring.start_crawl_sessions,
    "run_progress": monitoring.start_run_progress,
}


def run_job(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> Table:
    """Run a job and write its result to the table results/NAME, alongside any other job output."""
    job = JOBS[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return Table(spark, f"{output_dir}/results/{name}").replace(result_df)
