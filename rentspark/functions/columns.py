"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, try_element_at, when

ColumnOrName = Column | str
Scalar = str | int | float | None


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def first_matching_label(
    conditions: Mapping[Scalar, Column], otherwise: Column | Scalar = None
) -> Column:
    """Return the label of the first true condition."""
    return _case_when(
        ((condition, label) for label, condition in conditions.items()), otherwise
    )


def decode(
    code: Column,
    mapping: Mapping[Scalar, Column | Scalar],
    otherwise: Column | Scalar = None,
) -> Column:
    """Look up `code` in `mapping`, falling back to `otherwise`."""
    return _case_when(
        ((code == key, value) for key, value in mapping.items()), otherwise
    )


def first_match(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null if there is none."""
    return get(F.filter(array, predicate), 0)


def last_element(array: ColumnOrName) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(array, lit(-1))


def evaluate_once(expr: ColumnOrName) -> Column:
    """Wrap an expensive expression in an optimizer barrier. Use at most one per `select`.

    Predicate pushdown inlines a column's definition into every filter, which would reparse a document for each
    condition on it. The optimizer does not inline through a generator.
    """
    return explode(F.array(expr))


def _case_when(
    branches: Iterable[tuple[Column, Column | Scalar]], otherwise: Column | Scalar
) -> Column:
    first, *rest = branches
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)
