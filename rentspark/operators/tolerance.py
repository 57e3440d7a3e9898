"""Nearest-match join with per-column tolerances on multiple numeric columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    sequence,
    struct,
)

from rentspark.functions.columns import all_of
from rentspark.operators.joins import lookup_join
from rentspark.operators.ranking import first_per_key
from rentspark.session import checkpoint_to_parquet

# Fractions of the first ranking column's tolerance to search in successive passes.
_WIDENING_FACTORS = (1 / 256, 1 / 16, 1)
# Grid cell width as a multiple of the tolerance, so a query probes a second cell only half the time.
_CELL_WIDTH = 4
# Probe slightly beyond the tolerance so that rounding errors cannot exclude a candidate in an adjacent cell.
_PROBE_WIDTH = 1.001


def match_within_tolerance(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    rank_by: Sequence[str],
) -> DataFrame:
    """Add a `match` struct with the id and numeric values of each row's best candidate, dropping unmatched rows.

    Both inputs have an id, the equi-join `keys`, and finite numeric columns that may differ by their `tolerances`.
    Candidates are ranked by absolute difference in the `rank_by` columns, in order, then by smallest id.

    Both sides are deduplicated on keys and values, keeping the smallest candidate id, and joined on neighbouring
    grid cells only. The search starts with exact matches and widens only for unmatched rows, since a more distant
    candidate cannot outrank an existing match. Dense regions are therefore resolved with small cells, and large
    cells are probed only from sparse regions.
    """
    match_cols = [*keys, *tolerances]
    queries = checkpoint_to_parquet(df.select(*match_cols).distinct())
    candidates = checkpoint_to_parquet(
        candidates.groupBy(*match_cols).agg(F.min("id").alias("id"))
    )
    matched_dfs = []
    for step_tolerances in _widening_steps(tolerances, rank_by):
        results = checkpoint_to_parquet(
            queries.join(
                _find_best_matches(queries, candidates, keys, step_tolerances, rank_by),
                match_cols,
                "left",
            )
        )
        matched_dfs.append(results.filter(isnotnull("match")))
        queries = results.filter(isnull("match")).drop("match")
    return lookup_join(df, reduce(DataFrame.unionByName, matched_dfs), match_cols)


def _widening_steps(
    tolerances: Mapping[str, float], rank_by: Sequence[str]
) -> list[Mapping[str, float]]:
    primary_col = rank_by[0]
    exact_steps = [
        {**tolerances, **dict.fromkeys(rank_by[:count], 0.0)}
        for count in range(len(rank_by), 0, -1)
    ]
    return exact_steps + [
        {**tolerances, primary_col: tolerances[primary_col] * factor}
        for factor in _WIDENING_FACTORS
    ]


def _find_best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    rank_by: Sequence[str],
) -> DataFrame:
    match_cols = [*keys, *tolerances]
    binned_candidates = candidates.select(
        *keys, *_cells(tolerances), struct("id", *tolerances).alias("match")
    )
    abs_diffs = {name: F.abs(col(name) - col(f"match.{name}")) for name in tolerances}
    pairs = (
        _with_probed_cells(queries, tolerances)
        .join(binned_candidates, [*keys, *(f"{name}_cell" for name in tolerances)])
        .filter(
            all_of(
                abs_diffs[name] <= tolerance for name, tolerance in tolerances.items()
            )
        )
    )
    return first_per_key(
        pairs.select(*match_cols, "match"),
        match_cols,
        [*(abs_diffs[name] for name in rank_by), "match.id"],
    )


def _with_probed_cells(
    queries: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    for name, tolerance in tolerances.items():
        value = col(name)
        radius = tolerance * _PROBE_WIDTH
        probed_cells = sequence(
            _cell(value - radius, tolerance), _cell(value + radius, tolerance)
        )
        queries = queries.withColumn(
            f"{name}_cell", explode(probed_cells) if tolerance else value
        )
    return queries


def _cells(tolerances: Mapping[str, float]) -> list[Column]:
    return [
        _cell(col(name), tolerance).alias(f"{name}_cell")
        for name, tolerance in tolerances.items()
    ]


def _cell(value: Column, tolerance: float) -> Column:
    return floor(value / (_CELL_WIDTH * tolerance)) if tolerance else value
