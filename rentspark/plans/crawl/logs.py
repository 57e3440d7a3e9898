"""Run statistics and error summaries from crawler logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    substring_index,
    when,
)

from rentspark.functions.dates import seconds_between
from rentspark.functions.text import is_blank, trim
from rentspark.operators.joins import lookup_join
from rentspark.operators.windows import ChunkedWindow
from rentspark.session import resolve_output_dir
from rentspark.sinks.feeds import write_report
from rentspark.sources.logs import is_error, last_logged, parse_lines
from rentspark.sources.tables import read_table


def crawl_log_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute log statistics per run: size, time span, warning and error counts, final counters and finish reason.

    The statistics are also written as a JSON report, one object per run.
    """
    first_at = F.min("logged_at")
    last_at = F.max("logged_at")
    lines = parse_lines(read_table(spark, data_dir, "crawl_logs"))
    statistics = lines.groupBy("run_id").agg(
        count("*").alias("line_count"),
        count("logged_at").alias("records"),
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        seconds_between(first_at, last_at).cast("bigint").alias("runtime_s"),
        count_if(col("level") == "WARNING").alias("warnings"),
        count_if(is_error()).alias("errors"),
        last_logged("progress")["pages"].alias("pages"),
        last_logged("progress")["items"].alias("items"),
        last_logged("finish_reason").alias("finish_reason"),
    )
    return write_report(
        statistics, resolve_output_dir(spark, output_dir), "run_statistics"
    )


def extract_error_records(crawl_logs: DataFrame) -> DataFrame:
    """Return each error record's run_id, logged_at, message and error_type (parsed from the last traceback line)."""
    is_record_start = col("logged_at").isNotNull()
    lines = parse_lines(crawl_logs.filter(~is_blank("line"))).select(
        "run_id",
        "line_no",
        when(is_record_start, col("line_no")).alias("starts_record"),
        when(is_error(), struct("message", "logged_at")).alias("error"),
        when(~is_record_start, substring_index("line", ":", 1)).alias("trace"),
    )
    log_window = ChunkedWindow(lines, ["run_id"], ["line_no"]).with_running(
        "record_no", F.max, "starts_record"
    )
    return (
        log_window.rows()
        .filter(isnotnull("error") | isnotnull("trace"))
        .groupBy("run_id", "record_no")
        .agg(
            F.max("error").alias("error"),
            trim(last_logged("trace")).alias("error_type"),
        )
        .filter(isnotnull("error"))
        .select("run_id", "error.*", "error_type")
        .fillna({"error_type": "none"})
    )


def log_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate error records by site, message and error type (parsed from the last traceback line)."""
    errors = extract_error_records(read_table(spark, data_dir, "crawl_logs"))
    run_sites = read_table(spark, data_dir, "crawl_runs").select("run_id", "site")
    return (
        lookup_join(errors, run_sites, ["run_id"], "left")
        .fillna({"site": "unknown"})
        .groupBy("site", "message", "error_type")
        .agg(
            count("*").alias("records"),
            count_distinct("run_id").alias("runs"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
