"""Crawl traffic metrics: request rates, blocked responses and frequently requested URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, when

from rentspark.functions.dates import seconds_between, utc_week
from rentspark.operators.quantiles import exact_quantiles
from rentspark.operators.windows import ChunkedWindow
from rentspark.sources.tables import BLOCKED_STATUSES, RESPONSE_ORDER, read_table

# Expected delay between crawler requests, in seconds.
REQUEST_DELAY_S = 3

# Tracking this many URLs keeps the sketch error below 0.1% of responses. A 0.75% threshold therefore includes every
# URL above 1% and none below 0.5%. Fewer than 200 URLs can reach that share.
_MAX_TRACKED_URLS = 4000
_MIN_REPORTED_SHARE = 0.0075
_MAX_REPORTED_URLS = 200


def request_delay_audit(
    spark: SparkSession, data_dir: str, delay_s: float = REQUEST_DELAY_S
) -> DataFrame:
    """Compute each run's minimum, median and maximum gap between responses, and count gaps below `delay_s`."""
    responses = (
        _build_timeline_window(spark, data_dir)
        .with_neighbours(previous={"before": "fetched_at"})
        .rows()
    )
    gap_stats = exact_quantiles(
        responses,
        ["run_id"],
        seconds_between("before", "fetched_at"),
        {"min_gap_s": 0, "median_gap_s": 0.5, "max_gap_s": 1},
        sums={"too_fast": lambda gap: when(gap < delay_s, 1).otherwise(0)},
    )
    return gap_stats.withColumnRenamed("row_count", "responses")


def refusal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's consecutive blocked responses to show when and for how long a portal blocked the crawler.

    `answers_before` counts the run's preceding non-blocked responses. `resumed_at` is the time of the next
    non-blocked response, or null if there is none.
    """
    is_blocked = col("status").isin(*BLOCKED_STATUSES)
    non_blocked_flag = (~is_blocked).cast("int")
    blocked_at = when(is_blocked, col("fetched_at"))
    responses = (
        _build_timeline_window(spark, data_dir)
        .with_running("answers_so_far", F.sum, non_blocked_flag)
        .rows()
    )
    return (
        responses.groupBy(
            "run_id", (col("answers_so_far") - non_blocked_flag).alias("answers_before")
        )
        .agg(
            count(blocked_at).alias("refusals"),
            F.min(blocked_at).alias("first_at"),
            F.max(blocked_at).alias("last_at"),
            F.max(when(~is_blocked, col("fetched_at"))).alias("resumed_at"),
        )
        .filter(col("refusals") > 0)
    )


def approx_frequent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for more than 1% of a site's weekly detail requests, using a frequent-items sketch."""
    top_urls = call_function(
        "approx_top_k", "url", lit(_MAX_REPORTED_URLS), lit(_MAX_TRACKED_URLS)
    )
    return (
        read_table(spark, data_dir, "detail_docs")
        .select("fetch_id", "site", "url", utc_week("fetched_at").alias("week_start"))
        .distinct()
        .groupBy("site", "week_start")
        .agg(count("*").alias("week_responses"), top_urls.alias("frequent"))
        .select("*", inline("frequent").alias("url", "responses"))
        .filter(col("responses") > col("week_responses") * _MIN_REPORTED_SHARE)
        .select("site", "week_start", "url", "week_responses", "responses")
    )


def _build_timeline_window(spark: SparkSession, data_dir: str) -> ChunkedWindow:
    """Build a time-ordered window over each run's deduplicated result-page and detail responses.

    The same fetch_id may appear in both tables.
    """
    columns = ["run_id", *RESPONSE_ORDER, "status"]
    pages = read_table(spark, data_dir, "list_pages").select(
        *columns, lit(False).alias("is_detail")
    )
    details = read_table(spark, data_dir, "detail_docs").select(
        *columns, lit(True).alias("is_detail")
    )
    return ChunkedWindow(
        pages.unionByName(details).distinct(),
        ["run_id"],
        [*RESPONSE_ORDER, "is_detail"],
    )
