"""Select the top-k rows per key.

Spark pushes a `row_number` filter down into each map task, so a hot key shuffles at most `k` rows per task. This
applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rentspark.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by` and numbered from 1 in the `rank` column.

    Only exact duplicates may tie on `order_by`, so that results are deterministic across task retries.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`."""
    return top_per_key(df, keys, order_by, 1, rank="_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key when sorted by `order_by`."""
    return first_per_key(df, keys, [desc(column) for column in order_by])
