"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lpad,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from rentspark.functions.columns import ColumnOrName

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return timestamp_seconds(time_bucket(instant, HOUR) * HOUR)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def run_stamp(instant: ColumnOrName) -> Column:
    """Format the timestamp as yyMMdd_HHmm, used to name a run's export directory."""
    hhmm = pmod(time_bucket(instant, HOUR), 24) * 100 + pmod(
        time_bucket(instant, MINUTE), 60
    )
    return concat(
        date_format(utc_day(instant), "yyMMdd_"), lpad(hhmm.cast("string"), 4, "0")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
