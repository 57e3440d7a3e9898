"""Pack documents into training sequences that each mix the sources in their target proportions.

Each source is a token queue, with its documents ordered by a hash of their ids and lengths. Queues are bucketed by hash
range (the `lane` column), so a source of any size is distributed across all tasks. A bucket's offset is the cumulative
token count of the preceding buckets. `mixture` then determines each token's output position.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    inline,
    lit,
    repeat,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from rentspark.llm import arrays, bpe
from rentspark.llm.mixture import DeficitRoundRobin
from rentspark.llm.tasks import batch_udf_column
from rentspark.session import get_shuffle_partitions, checkpoint_to_parquet

SEQUENCE_TOKENS = 2048
MAX_QUEUES = 256

_WEIGHT_UNITS = 1 << 30
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    boosts: Mapping[str, float] | None = None,
    sequences_per_round: int = 1,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenize documents (doc_id, text, source), append `end_id`, and split them into pieces that fill sequences.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit `ids`.
    It is placed at `offset` in `sequence_id`. Every token is in exactly one piece, and only the last sequence may be
    partial.

    Until a source is exhausted, its target proportion is its share of all tokens times its factor in `boosts`, if any.
    Targets are met within every `sequences_per_round` sequences; higher values mean fewer splits. Boosted sources and
    the `max_queues` largest get dedicated queues. All other sources, and rows with a null source, share one queue.

    Null or empty text yields only `end_id`. Duplicate rows and rows with null ids are packed like any other. The result
    does not depend on how the input is partitioned.
    """
    id_dtype = (
        "<u2" if max(bpe.max_token_id(tokenizer_path), end_id) < 1 << 16 else "<u4"
    )

    def append_end_token(token_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(token_lists)
        ids = arrays.binary_array(
            np.insert(ids.astype(id_dtype), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets) + 1, ids], ["doc_tokens", "ids"]
        )

    encoded = batch_udf_column(
        append_end_token,
        "struct<doc_tokens bigint, ids binary>",
        bpe.encode("text", tokenizer_path),
    )
    tokenized = checkpoint_to_parquet(
        docs.select("doc_id", "source", inline(array(encoded)))
    )
    queue, schedule = _assign_queues(
        tokenized, boosts or {}, max_queues, sequence_tokens * sequences_per_round
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queues, positions, sizes = (
                batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
            )
            breaks = (
                np.flatnonzero(
                    (queues[1:] != queues[:-1])
                    | (positions[1:] != positions[:-1] + sizes[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *breaks, len(batch)]):
                yield _split_into_pieces(
                    batch[start:end], schedule, sequence_tokens, id_dtype
                )

    return _with_queue_position(tokenized.withColumn("queue", queue)).mapInArrow(
        split_batches, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, the `offsets` of its pieces, and their concatenated `ids`.

    A partial sequence is padded to `sequence_tokens`, unless its length is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def _assign_queues(
    tokenized: DataFrame,
    boosts: Mapping[str, float],
    max_queues: int,
    round_tokens: int,
) -> tuple[Column, DeficitRoundRobin]:
    """Return a column with each row's queue index, and the schedule for those queues."""
    if any(factor <= 0 for factor in boosts.values()):
        raise ValueError(
            "boosts must be positive; filter out a source that is not wanted"
        )
    totals = (
        tokenized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .filter(col("source").isNotNull())
    )
    ranked_sources = totals.orderBy(
        ~col("source").isin(*boosts), desc("tokens"), "source"
    )
    token_counts = dict(ranked_sources.take(max_queues + len(boosts)))
    token_counts[None] = (tokenized.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        token_counts.values()
    )

    sources = sorted(token_counts, key=lambda source: -boosts.get(source, 1))
    boosted_counts = np.array(
        [token_counts[source] * boosts.get(source, 1) for source in sources], float
    )
    weights = (
        (boosted_counts / (boosted_counts.sum() or 1) * _WEIGHT_UNITS)
        .round()
        .astype(int)
        .clip(1)
        .tolist()
    )
    map_args = [
        lit(value)
        for index, source in enumerate(sources)
        if source is not None
        for value in (source, index)
    ]
    queue = coalesce(
        create_map(*map_args).cast("map<string, int>")[col("source")],
        lit(sources.index(None)),
    )
    return queue, DeficitRoundRobin(
        [token_counts[source] for source in sources], weights, round_tokens
    )


def _with_queue_position(docs: DataFrame) -> DataFrame:
    """Add `position`, each document's token offset in its queue. Each bucket's rows are contiguous and sorted."""
    bucket_bits = get_shuffle_partitions(docs.sparkSession).bit_length()
    sort_key = xxhash64("doc_id", "doc_tokens")
    docs = docs.withColumns(
        {"lot": sort_key, "lane": shiftright(sort_key, 64 - bucket_bits)}
    )
    bucket_totals = docs.groupBy("queue", "lane").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    prior_buckets = (
        Window.partitionBy("queue")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A row with a null sort key comes first in its bucket and seeds the running total, which avoids a join.
    offset_rows = bucket_totals.withColumn(
        "doc_tokens", coalesce(F.sum("doc_tokens").over(prior_buckets), lit(0))
    )
    bucket_window = Window.partitionBy("queue", "lane").orderBy(
        "lot", "doc_id", "source", "ids"
    )
    position = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_position = docs.unionByName(offset_rows, allowMissingColumns=True).withColumn(
        "position", position
    )
    return with_position.filter(col("lot").isNotNull()).drop("lot", "lane")


def _split_into_pieces(
    docs: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    sequence_tokens: int,
    id_dtype: str,
) -> pa.RecordBatch:
    """Split consecutive documents from one queue at every document, turn and sequence boundary."""
    ids = arrays.flatten_bytes(docs["ids"])[0].view(id_dtype)
    positions = docs["position"].to_numpy()
    start, end = positions[0], positions[0] + len(ids)
    turn_starts, output_offsets = schedule.turns(docs["queue"][0].as_py(), start, end)

    first_split = -output_offsets % sequence_tokens
    n_splits = -(-(np.diff(turn_starts, append=end) - first_split) // sequence_tokens)
    sequence_starts = (turn_starts + first_split).repeat(
        n_splits
    ) + sequence_tokens * arrays.concat_ranges(0, n_splits)
    splits = np.sort(
        np.concatenate([positions, turn_starts, sequence_starts]).clip(start)
    )
    splits = splits[arrays.run_starts(splits)]

    doc_idx = np.searchsorted(positions, splits, "right") - 1
    turn_idx = np.searchsorted(turn_starts, splits, "right") - 1
    sequence_id, offset = np.divmod(
        output_offsets[turn_idx] + splits - turn_starts[turn_idx], sequence_tokens
    )
    columns = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "source": docs["source"].take(doc_idx),
        "start": splits - positions[doc_idx],
        "length": np.diff(splits, append=end),
        "doc_tokens": docs["doc_tokens"].take(doc_idx),
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": arrays.binary_array(ids.astype("<u4"), np.append(splits, end) - start),
    }
    return pa.record_batch(columns)
