"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only native Spark expressions.

Each document's sort key is its text hash followed by its id hash. Each pass counts the exact bytes between probes in
the key space, and the next pass refines the intervals where a splitter is still too far from its target. The same
passes find the splitters between tasks, so a shard or a large group of duplicates is spread across many tasks. The
full rows are shuffled only once, at the end.
"""

from bisect import bisect_right
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from rentspark.functions.columns import alias_columns
from rentspark.llm.lookups import count_at_most, long_array
from rentspark.llm.tasks import null_to_empty
from rentspark.session import get_shuffle_partitions, checkpoint_to_parquet

# Key bits taken from the text hash and the id hash. Each pass splits an interval into 2 ** _PROBE_BITS buckets, so
# the text bits are exhausted before a probe can separate identical texts.
_TEXT_BITS, _ID_BITS, _PROBE_BITS = 40, 20, 10


class _Probe(NamedTuple):
    """A candidate splitter key, with the cumulative byte size and row count of all documents with smaller keys."""

    key: int
    size: int
    rows: int


class _SplitTarget(NamedTuple):
    """The target for a splitter: its `measure` ("size" or "rows") should be within `slack` of `amount`."""

    measure: str
    amount: float
    slack: float


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.005) -> DataFrame:
    """Add `size` (text bytes plus one), `shard` and `slot` (a consecutive, zero-based index within the shard).

    Each shard boundary is within `tolerance` times the mean shard size of its target, or as close as whole rows allow.
    Identical texts are adjacent and only split across shards to meet the tolerance. Rows with the same id and text
    share a shard but get distinct slots. Null ids are treated like any other id. Small inputs may leave shards empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(null_to_empty("text")).cast("bigint") + 1
    # Alias the input columns by position to avoid name collisions while still allowing column pruning.
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    keyed_df = docs.select("*", "doc_id", size, _key()).toDF(
        *aliases, "doc_id", "size", "key"
    )

    keys_df = checkpoint_to_parquet(keyed_df.select("key", "size"))
    shift = _TEXT_BITS + _ID_BITS - _PROBE_BITS
    probes = _refine_probes(keys_df, [_Probe(0, 0, 0)], shift)
    start = probes[0]
    total = probes[-1]
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    targets = _even_targets(total, "size", shards, tolerance)
    targets += [
        target
        for measure in ("size", "rows")
        for target in _even_targets(total, measure, num_tasks, 0.5)
    ]
    splitters = _find_splitters(keys_df, probes, shift, targets)

    # A cell is the key range between adjacent shard or task splitters, so it lies in one shard at a known slot offset.
    shard_starts = [start, *splitters[: shards - 1]]
    cells = sorted({start, *splitters})
    shard_by_cell = [bisect_right(shard_starts, cell) - 1 for cell in cells]
    slot_offsets = [
        cell.rows - shard_starts[shard].rows
        for cell, shard in zip(cells, shard_by_cell)
    ]
    ranked_df = (
        keyed_df.withColumn(
            "cell", count_at_most([cell.key for cell in cells[1:]], col("key"))
        )
        .repartitionById(len(cells), "cell")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("cell").orderBy("key", "doc_id")) - 1,
        )
    )
    shard_cols = {
        "size": col("size"),
        "shard": get(long_array(shard_by_cell), "cell").cast("int"),
        "slot": get(long_array(slot_offsets), "cell") + col("place"),
    }
    input_cols = {
        name: col(alias)
        for name, alias in zip(docs.columns, aliases)
        if name.lower() not in shard_cols
    }
    return ranked_df.select(*alias_columns(input_cols | shard_cols))


def write_shards(
    docs: DataFrame, output_dir: str, shards: int, tolerance: float = 0.005
) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard. `output_dir` must not already exist."""
    assign_shards(docs, shards, tolerance).write.partitionBy("shard").parquet(
        output_dir
    )


def _key() -> Column:
    text_hash = shiftrightunsigned(xxhash64(null_to_empty("text")), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )


def _even_targets(
    total: _Probe, measure: str, num_partitions: int, tolerance: float
) -> list[_SplitTarget]:
    per_partition = getattr(total, measure) / num_partitions
    return [
        _SplitTarget(measure, per_partition * i, per_partition * tolerance)
        for i in range(1, num_partitions)
    ]


def _find_splitters(
    keys_df: DataFrame, probes: list[_Probe], shift: int, targets: list[_SplitTarget]
) -> list[_Probe]:
    """Refine `probes`, spaced 2 ** `shift` apart, until each target is met or its interval cannot be split further."""
    while True:
        splitters, unresolved = [], set()
        for target in targets:
            get_measure = attrgetter(target.measure)
            lower_index = bisect_right(probes, target.amount, key=get_measure) - 1
            bounds = probes[lower_index : lower_index + 2]
            error, probe = min(
                (abs(get_measure(probe) - target.amount), probe) for probe in bounds
            )
            splitters.append(probe)
            if error > target.slack and bounds[-1].rows - bounds[0].rows > 1:
                unresolved.add(bounds[0])
        if not unresolved or shift == 0:
            return splitters
        shift -= _PROBE_BITS
        probes = sorted({*probes, *_refine_probes(keys_df, list(unresolved), shift)})


def _refine_probes(
    keys_df: DataFrame, starts: list[_Probe], shift: int
) -> list[_Probe]:
    """Split the intervals at `starts` into buckets of 2 ** `shift` keys and probe both ends of each non-empty one."""
    running_totals = {start.key >> (shift + _PROBE_BITS): start for start in starts}
    in_range_df = keys_df.filter(
        shiftright("key", shift + _PROBE_BITS).isin(*running_totals)
    )
    histogram_df = in_range_df.groupBy(shiftright("key", shift)).agg(
        F.sum("size"), count("*")
    )
    probes = set(starts)
    for bucket, size, rows in sorted(histogram_df.collect()):
        low = running_totals[bucket >> _PROBE_BITS]._replace(key=bucket << shift)
        high = running_totals[bucket >> _PROBE_BITS] = _Probe(
            (bucket + 1) << shift, low.size + size, low.rows + rows
        )
        probes |= {low, high}
    return sorted(probes)
