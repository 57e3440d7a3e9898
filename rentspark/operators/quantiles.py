"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module uses a histogram to find
the narrow bins containing the target ranks, and sorts only those bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from rentspark.functions.columns import ColumnOrName, any_of, as_column

Term = Callable[[Column], Column]

# Values within a bin differ by about 0.1%, so a group has a few thousand bins regardless of its row count.
_BIN_WIDTH = 0.001
_NULL_BIN = 2**31


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Term] | None = None,
) -> DataFrame:
    """Return one row per key with `row_count` and the named quantiles of a column of finite numbers.

    Quantile q of n sorted values is linearly interpolated at position q(n-1). Null values only count towards
    `row_count`. `sums` maps output columns to functions of the value to sum per key. Keys must not be null.
    """
    sums = sums or {}
    positions = {
        name: (col("_values") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    value_counts = (
        df.groupBy(*keys, as_column(value_col).alias("_value"))
        .agg(count("*").alias("_copies"))
        .withColumn("_band", _bin_index("_value"))
    )
    start_rank = col("_below")
    end_rank = col("_below") + col("_rows")
    contains_quantile = any_of(
        (position > start_rank - 1) & (position < end_rank)
        for position in positions.values()
    )
    target_bins = _histogram(value_counts, keys, sums).filter(
        contains_quantile | (col("_values") == 0)
    )

    bin_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        value_counts.join(target_bins, [*keys, "_band"])
        .withColumn("_rank", start_rank + F.sum("_copies").over(bin_window))
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("row_count", *sums)),
            *(
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _bin_index(value_col: str) -> Column:
    return coalesce(
        floor(signum(value_col) * log1p(F.abs(value_col)) / _BIN_WIDTH), lit(_NULL_BIN)
    )


def _histogram(
    value_counts: DataFrame, keys: Sequence[str], sums: Mapping[str, Term]
) -> DataFrame:
    """Return one row per key and bin with its row count, the row count of all lower bins, and the key's totals."""
    key_window = Window.partitionBy(*keys)
    bins = value_counts.groupBy(*keys, "_band").agg(
        F.sum("_copies").alias("_rows"),
        *(
            F.sum(term(col("_value")) * col("_copies")).alias(name)
            for name, term in sums.items()
        ),
    )
    return bins.withColumns(
        {
            "_below": F.sum("_rows").over(key_window.orderBy("_band")) - col("_rows"),
            "_values": F.sum(
                when(col("_band") == _NULL_BIN, 0).otherwise(col("_rows"))
            ).over(key_window),
            "row_count": F.sum("_rows").over(key_window),
            **{name: F.sum(name).over(key_window) for name in sums},
        }
    )


def _interpolate_at(position: Column) -> Column:
    lower = F.min(when(col("_rank") > floor(position), col("_value")))
    upper = F.min(when(col("_rank") > ceil(position), col("_value")))
    return lower + (upper - lower) * F.max(position - floor(position))
