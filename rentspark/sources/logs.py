"""Parser for crawler logs.

A log record is a line `yyyy-mm-dd hh:mm:ss [component] LEVEL: message` with a valid UTC timestamp. Any other line is
a continuation of the previous record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, regexp_extract, struct, when

from rentspark.functions.text import extract

_RECORD_PATTERN = r"(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \[[^\]]*\] (DEBUG|INFO|WARNING|ERROR|CRITICAL): (.*)"
_PROGRESS_PATTERN = r"^Progress: (\d+) pages, (\d+) items\z"
_RUN_CLOSED_PATTERN = r"(?s)^Run closed \((.*)\)\z"


def parse_lines(crawl_logs: DataFrame) -> DataFrame:
    """Deduplicate log lines and parse logged_at, level and message from those that are log records.

    Progress records also get `progress`, a struct of pages and items, and "Run closed" records get `finish_reason`.
    """
    is_record = col("logged_at").isNotNull()
    message = col("message")
    counters = struct(
        regexp_extract(message, _PROGRESS_PATTERN, 1).try_cast("bigint").alias("pages"),
        regexp_extract(message, _PROGRESS_PATTERN, 2).try_cast("bigint").alias("items"),
    )
    return (
        crawl_logs.select("run_id", "line_no", "line")
        .dropDuplicates(["run_id", "line_no"])
        .withColumn(
            "logged_at",
            concat(extract("line", _RECORD_PATTERN), lit("Z")).try_cast("timestamp"),
        )
        .withColumn(
            "level", when(is_record, regexp_extract("line", _RECORD_PATTERN, 2))
        )
        .withColumn(
            "message", when(is_record, regexp_extract("line", _RECORD_PATTERN, 3))
        )
        .withColumn("progress", when(message.rlike(_PROGRESS_PATTERN), counters))
        .withColumn(
            "finish_reason",
            when(
                message.rlike(_RUN_CLOSED_PATTERN),
                regexp_extract(message, _RUN_CLOSED_PATTERN, 1),
            ),
        )
    )


def is_error() -> Column:
    """Check whether a parsed line has log level ERROR or CRITICAL."""
    return col("level").isin("ERROR", "CRITICAL")


def last_logged(column: str) -> Column:
    """Return an aggregate expression for the column's last non-null value, ordered by line number."""
    return max_by(column, when(col(column).isNotNull(), col("line_no")))
