"""Streaming jobs that monitor a running crawl."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    zeroifnull,
)

from rentspark.functions.dates import DAY, HOUR, seconds_between, time_bucket, utc_hour
from rentspark.operators.joins import filter_by_batch_keys
from rentspark.session import cached, resolve_output_dir
from rentspark.sinks.table import StateTable
from rentspark.sources.logs import is_error, last_logged, parse_lines
from rentspark.sources.tables import (
    HTTP_OK,
    BLOCKED_STATUSES,
    deduplicate_responses,
    read_stream,
)
from rentspark.streaming.writers import (
    AVAILABLE_NOW,
    EVERY_TEN_SECONDS,
    RUN_BITS,
    RunningJob,
    Trigger,
    for_each_batch,
    id_range_partition,
    upsert_to_table,
)

# An inactivity gap longer than this many seconds ends a session.
SESSION_GAP_S = 60

_SESSION_SCHEMA = {
    "run_id": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "responses": "bigint",
    "failures": "bigint",
}


def start_hourly_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Aggregate detail responses by site and fetch hour: total, OK, blocked and late (over an hour) counts, and bytes."""
    responses = read_stream(spark, data_dir, "detail_docs").select(
        "fetch_id",
        "site",
        "status",
        "fetched_at",
        "landed_at",
        zeroifnull(octet_length("body")).alias("size"),
    )
    hourly_stats = (
        deduplicate_responses(responses)
        .groupBy("site", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if(col("status") == HTTP_OK).alias("ok_responses"),
            count_if(col("status").isin(*BLOCKED_STATUSES)).alias("refused"),
            count_if(seconds_between("fetched_at", "landed_at") > HOUR).alias("late"),
            F.sum("size").alias("body_bytes"),
        )
    )
    partition_expr = time_bucket("hour_start", 30 * DAY)
    return upsert_to_table(
        hourly_stats,
        f"{output_dir}/hourly_responses",
        trigger,
        ["site", "hour_start"],
        partition_expr,
    )


def stream_hourly_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available detail responses and return all hourly aggregates."""
    return start_hourly_responses(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def start_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Sessionize each run's detail responses to show where the crawl stalled.

    The stream only pre-aggregates responses by run and time slot of SESSION_GAP_S seconds, since a session boundary
    cannot fall within a slot. This distributes a skewed run across many tasks. Each micro-batch then recomputes and
    replaces the sessions of the affected runs, so a late response can merge two sessions into one.
    """
    responses = read_stream(spark, data_dir, "detail_docs").select(
        "fetch_id", "run_id", "status", "fetched_at"
    )
    activity = (
        deduplicate_responses(responses)
        .groupBy("run_id", time_bucket("fetched_at", SESSION_GAP_S).alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("responses"),
            count_if(col("status") != HTTP_OK).alias("failures"),
        )
    )
    partition_expr = id_range_partition("run_id", RUN_BITS)
    slots = StateTable(
        spark,
        f"{output_dir}/crawl_activity",
        dict(activity.dtypes),
        ["run_id", "slot"],
        partition_expr,
    )
    sessions = StateTable(
        spark,
        f"{output_dir}/crawl_sessions",
        _SESSION_SCHEMA,
        ["run_id"],
        partition_expr,
    )

    def update_sessions(batch_df: DataFrame) -> None:
        with cached(batch_df) as changed_slots:
            candidate_slots = slots.read_parts(slots.upsert(changed_slots))
            sessions.upsert(
                _merge_slots_into_sessions(
                    filter_by_batch_keys(candidate_slots, changed_slots, ["run_id"])
                )
            )

    return RunningJob(
        for_each_batch(activity, sessions.root, trigger, update_sessions), sessions.read
    )


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available detail responses and return the sessions of all runs."""
    return start_crawl_sessions(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def start_run_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> RunningJob:
    """Maintain one status row per run from its log: last line, errors, counters, and 'running' or the finish reason."""
    lines = parse_lines(read_stream(spark, data_dir, "crawl_logs"))
    runs = lines.groupBy("run_id").agg(
        F.max("line_no").alias("last_line_no"),
        count_if(is_error()).alias("errors"),
        zeroifnull(last_logged("progress")["pages"]).alias("pages"),
        zeroifnull(last_logged("progress")["items"]).alias("items"),
        coalesce(last_logged("finish_reason"), lit("running")).alias("run_state"),
    )
    return upsert_to_table(
        runs,
        f"{output_dir}/run_status",
        trigger,
        ["run_id"],
        id_range_partition("run_id", RUN_BITS),
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available log lines and return the status of every run."""
    return start_run_progress(
        spark, data_dir, resolve_output_dir(spark, output_dir), AVAILABLE_NOW
    ).final_result()


def _merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    """Merge slots into sessions. A run has at most one slot per minute, so its slots fit in one task at any volume."""
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap_s = seconds_between(lag("last_at").over(run_window), "first_at")
    return (
        slots.withColumn("follows_a_break", gap_s > SESSION_GAP_S)
        .withColumn("session_no", count_if("follows_a_break").over(run_window))
        .groupBy("run_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("responses").alias("responses"),
            F.sum("failures").alias("failures"),
        )
        .drop("session_no")
    )
