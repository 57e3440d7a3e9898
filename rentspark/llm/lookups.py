"""Constant array lookups implemented with native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def long_array(values: list[int]) -> Column:
    """Build a constant bigint array from a single literal, regardless of its length."""
    return from_json(lit(str(values)), "array<bigint>")


def count_at_most(boundaries: list[int], value: Column) -> Column:
    """Count the sorted `boundaries` that are at most `value`, using binary search. Return 0 if `value` is null."""
    steps = long_array(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(long_array(boundaries), count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
