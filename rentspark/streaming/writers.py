"""Idempotent stream writers: replaying a micro-batch produces no duplicates."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentspark.session import setting, checkpoint_to_parquet
from rentspark.sinks.formats import FileFormat
from rentspark.sinks.table import StateTable

# The keyword arguments of `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}
EVERY_TEN_SECONDS: Trigger = {"processingTime": "10 seconds"}

# A state table partition covers a range of 2 ** bits offer, response or run IDs.
OFFER_BITS, RESPONSE_BITS, RUN_BITS = 20, 16, 7
# Caps the partition count of an ID-partitioned table, however sparse the IDs are.
_MAX_PARTITIONS = 4096

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def final_result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.result()


def for_each_batch(
    df: DataFrame,
    root: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent to handle replays."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return _start_query(df.sparkSession, writer, root, trigger)


def id_range_partition(column: str, bits: int) -> Column:
    """Partition by ranges of 2 ** `bits` IDs. IDs increase monotonically, so a batch touches few partitions."""
    return pmod(shiftright(column, bits), lit(_MAX_PARTITIONS))


def upsert_to_table(
    df: DataFrame,
    root: str,
    trigger: Trigger,
    key_columns: Sequence[str],
    partition_expr: Column,
) -> RunningJob:
    """Upsert a streaming aggregation by `key_columns` into a table partitioned by `partition_expr`."""
    table = StateTable(
        df.sparkSession, root, dict(df.dtypes), key_columns, partition_expr
    )
    # Spark cannot cache a micro-batch that an aggregation emits sorted, so materialize the changes first.
    return RunningJob(
        for_each_batch(
            df,
            root,
            trigger,
            lambda changes: table.upsert(checkpoint_to_parquet(changes)),
        ),
        table.read,
    )


def append_to_files(
    df: DataFrame, root: str, trigger: Trigger, file_format: FileFormat
) -> RunningJob:
    """Append rows using Spark's file sink, whose metadata log hides files from uncommitted batches."""
    path = f"{root}/data"
    writer = df.writeStream.format(file_format.name).options(
        path=path, **file_format.write_options
    )
    query = _start_query(df.sparkSession, writer, root, trigger)
    return RunningJob(
        query, lambda: file_format.read(df.sparkSession, dict(df.dtypes), [path])
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: Trigger
) -> StreamingQuery:
    """Start the query with RocksDB state unless the session overrides it. A query captures its settings at startup."""
    with ExitStack() as settings:
        for name, default in _ROCKSDB_STATE_SETTINGS.items():
            settings.enter_context(setting(spark, name, spark.conf.get(name, default)))
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )
