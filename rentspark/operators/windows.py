"""Window functions for skewed keys that may have too many rows for one task.

A standard window sorts all rows of a hot key in a single task. Here the rows are range-partitioned into chunks of
roughly equal size, regardless of key or time skew, and each chunk is processed independently. Only a key's boundary
rows (its first and last in each chunk) are shuffled to one task to propagate values between chunks. The query plan
does not branch, so every step sees the same partition boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from rentspark.functions.columns import ColumnOrName
from rentspark.session import get_shuffle_partitions

Aggregate = Callable[[ColumnOrName], Column]

_CHUNKS_PER_PARTITION = 4

# Merge the aggregate of all preceding chunks with the current chunk's running aggregate. Either may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda preceding, current: coalesce(preceding + current, preceding, current),
    F.min: least,
    F.max: greatest,
}


class ChunkedWindow:
    """Builder for window columns partitioned by `keys` and sorted by `order_by`, which must have no ties.

    Chain the `with_*` methods, then call `rows` to get the result.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ):
        self._in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
        self._across_chunks = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
        boundary_flags = {
            "_opens": lag(lit(False), default=True).over(self._in_chunk),
            "_closes": lead(lit(False), default=True).over(self._in_chunk),
        }
        # A key's boundary rows share one window partition (null `_lane`); other rows stay partitioned by chunk.
        subpartition = when(~(col("_opens") | col("_closes")), col("_chunk"))
        chunked = df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
        self._rows = chunked.withColumns(boundary_flags).withColumn(
            "_lane", subpartition
        )

    def with_neighbours(
        self,
        previous: Mapping[str, ColumnOrName] | None = None,
        following: Mapping[str, ColumnOrName] | None = None,
    ) -> Self:
        """Add `lag` and `lead` columns. `previous` and `following` map output names to source columns."""
        shifts = {
            name: (lag(value), "_opens") for name, value in (previous or {}).items()
        }
        shifts |= {
            name: (lead(value), "_closes") for name, value in (following or {}).items()
        }
        in_chunk_cols = {
            name: shift.over(self._in_chunk) for name, (shift, _) in shifts.items()
        }
        cross_chunk_cols = {
            name: when(col(boundary_flag), shift.over(self._across_chunks)).otherwise(
                col(name)
            )
            for name, (shift, boundary_flag) in shifts.items()
        }
        self._rows = self._rows.withColumns(in_chunk_cols).withColumns(cross_chunk_cols)
        return self

    def with_running(self, name: str, agg_func: Aggregate, value: ColumnOrName) -> Self:
        """Add the running `F.sum`, `F.min` or `F.max` of `value` per key, including the current row."""
        running_window = self._in_chunk.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self._across_chunks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        chunk_total = when(col("_closes"), col("_so_far"))
        self._rows = (
            self._rows.withColumn("_so_far", agg_func(value).over(running_window))
            .withColumn("_earlier", agg_func(chunk_total).over(preceding_window))
            .withColumn(
                name,
                _MERGE_FUNCTIONS[agg_func](
                    first("_earlier").over(running_window), col("_so_far")
                ),
            )
            .drop("_so_far", "_earlier")
        )
        return self

    def rows(self) -> DataFrame:
        """Return the DataFrame with the window columns added and the helper columns dropped."""
        return self._rows.drop("_chunk", "_opens", "_closes", "_lane")


def with_quantile_chunks(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a chunk number by binning a numeric column of unknown distribution at its approximate quantiles.

    This scans the column once. The splits are then fixed, so all branches of a query plan get the same chunk numbers.
    """
    num_chunks = _CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        input_col, [i / num_chunks for i in range(1, num_chunks)], 0.25 / num_chunks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
