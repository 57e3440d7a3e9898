"""Find overlapping intervals per key with a bucketed range join instead of comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from rentspark.functions.columns import first_match
from rentspark.functions.dates import seconds_between

# Time bucket sizes in seconds, from one second to more than the maximum difference between two timestamps.
_BUCKET_SECONDS = [8.0**power for power in range(16)]


def find_overlapping_pairs(intervals: DataFrame, key: str) -> DataFrame:
    """Find pairs of rows (`key`, id, start, end) that overlap in time. Sharing only an endpoint does not count.

    Returns `key`, id, other_id (the larger id) and overlap_s. When two intervals overlap, the later one starts
    inside the earlier one. Each interval is therefore joined to the start times in the one or two buckets it spans,
    using the smallest bucket size that is at least its duration. Short intervals are only compared with nearby ones.
    """
    valid_intervals = intervals.select(key, "id", "start", "end").filter(
        col("end") > col("start")
    )
    bucket_sizes = lit(_BUCKET_SECONDS)
    interval_buckets = valid_intervals.withColumn(
        "slot_length",
        first_match(bucket_sizes, lambda size: size >= seconds_between("start", "end")),
    ).withColumn(
        "slot", explode(sequence(_bucket_index("start"), _bucket_index("end")))
    )
    start_buckets = (
        valid_intervals.toDF(key, "later_id", "later_start", "later_end")
        .withColumn("slot_length", explode(bucket_sizes))
        .withColumn("slot", _bucket_index("later_start"))
    )
    starts_later = struct("later_start", "later_id") > struct("start", "id")
    return (
        interval_buckets.join(start_buckets, [key, "slot_length", "slot"])
        .filter(starts_later & (col("later_start") < col("end")))
        .select(
            key,
            least("id", "later_id").alias("id"),
            greatest("id", "later_id").alias("other_id"),
            seconds_between("later_start", least("end", "later_end")).alias(
                "overlap_s"
            ),
        )
    )


def _bucket_index(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / col("slot_length"))
