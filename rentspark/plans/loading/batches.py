"""Resumable incremental loading of items in weekly batches."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from rentspark.functions.dates import utc_week
from rentspark.operators.ranking import first_per_key
from rentspark.plans.loading.cleaning import fill_defaults, without_half_pairs
from rentspark.schemas import OFFER_KEY
from rentspark.session import resolve_output_dir
from rentspark.sinks.folder import Folder
from rentspark.sinks.rental import append_offers, offer_columns, open_rental
from rentspark.sinks.table import Table
from rentspark.sources.items import ITEM_ORDER, parse_items
from rentspark.sources.stored_offers import new_offers
from rentspark.sources.tables import read_table
from rentspark.sources.validity import valid


def stage_weeks(raw_items: DataFrame, output_dir: str) -> None:
    """Clean and stage the earliest valid item per offer and landing week as batches for `WeeklyLoader`.

    The input is scanned once and written partitioned by week, so each batch reads only its own partition.
    """
    items = valid(parse_items(raw_items)).withColumn(
        "batch_week", utc_week("landed_at")
    )
    earliest_items = first_per_key(items, ["batch_week", *OFFER_KEY], ITEM_ORDER)
    offers = offer_columns(without_half_pairs(fill_defaults(earliest_items)))
    _open_staging_table(raw_items.sparkSession, output_dir).replace(
        offers, partition_by=["batch_week"]
    )


class WeeklyLoader:
    """Loads staged weekly batches into the rental table. All state is in `output_dir`, so a new instance can resume."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.target = open_rental(spark, data_dir, output_dir)
        self._staged = _open_staging_table(spark, output_dir).read()
        self._finished = Folder(spark, f"{output_dir}/finished_weeks")

    def open_weeks(self) -> list[date]:
        """Return the sorted start dates (Mondays) of the batches not yet marked as finished."""
        weeks = sorted(
            row.batch_week
            for row in self._staged.select("batch_week").distinct().collect()
        )
        return [week for week in weeks if not self._finished.has(week.isoformat())]

    def write(self, week: date) -> None:
        """Append the batch's offers that are not yet in the target table. This is idempotent."""
        batch = self._staged.filter(col("batch_week") == week)
        append_offers(self.target, new_offers(batch, self.target.read()))

    def record(self, week: date) -> None:
        """Mark the batch as finished, unless its week is still in progress and may receive more items."""
        if week + timedelta(weeks=1) <= datetime.now(UTC).date():
            self._finished.create(
                week.isoformat(), f"rental version {self.target.version}\n"
            )

    def load(self, weeks: Iterable[date]) -> None:
        """Write the given batches sequentially, recording progress after each one."""
        for week in weeks:
            self.write(week)
            self.record(week)

    def finish(self) -> None:
        """Load all pending batches."""
        self.load(self.open_weeks())

    def loaded(self) -> DataFrame:
        """Return summary columns for the offers in the target table that were loaded by weekly batches."""
        appended = self.target.read().filter(col("batch_week").isNotNull())
        return appended.select(
            *OFFER_KEY, "item_id", "batch_week", "postcode", "kaltmiete", "area"
        )


def incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the items of all past weeks not yet loaded, and return every offer loaded by a weekly batch."""
    output_dir = resolve_output_dir(spark, output_dir)
    is_past_week = utc_week("landed_at") < utc_week(current_timestamp())
    stage_weeks(
        read_table(spark, data_dir, "raw_items").filter(is_past_week), output_dir
    )
    loader = WeeklyLoader(spark, data_dir, output_dir)
    loader.finish()
    return loader.loaded()


def incremental_load_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly load with a simulated failure and restart, and return the appended offers from the target table.

    The first loader stops halfway at the critical point, after writing a batch but before marking it as finished.
    A second loader then resumes, skipping the finished batches and replaying the interrupted one.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    stage_weeks(read_table(spark, data_dir, "raw_items"), output_dir)

    interrupted_loader = WeeklyLoader(spark, data_dir, output_dir)
    if weeks := interrupted_loader.open_weeks():
        midpoint = len(weeks) // 2
        interrupted_loader.load(weeks[:midpoint])
        interrupted_loader.write(weeks[midpoint])

    resumed_loader = WeeklyLoader(spark, data_dir, output_dir)
    resumed_loader.finish()
    return resumed_loader.loaded()


def _open_staging_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/staged_weeks")
