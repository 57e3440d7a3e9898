"""Similarity digests from statistically improbable features (Roussev, "Data fingerprinting with similarity digests").

Each sliding window of a text is ranked by how rare its entropy is in a corpus. A window that is the rarest in enough
consecutive neighbourhoods is selected as a feature, so selection depends on content rather than position. Features are
inserted into a chain of small Bloom filters, and digests are compared by the bit overlap of their filters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentspark.functions.columns import ColumnOrName
from rentspark.llm import arrays
from rentspark.llm.tasks import (
    null_to_empty,
    batch_udf_column,
    text_udf_column,
    prepare_workers,
)

# A feature is a WINDOW-byte window with the lowest rank in at least POPULARITY neighbourhoods of NEIGHBOURHOOD windows.
WINDOW, NEIGHBOURHOOD, POPULARITY = 32, 24, 10
ENTROPY_CLASSES = 250
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

# Windows in lower entropy classes are padding or separator lines, which are uninformative even when rare.
_MIN_INFORMATIVE_CLASS = 25
# Sentinel class and rank for a window that extends past the end of its text.
_OUT_OF_BOUNDS_CLASS = 255
# Two filters are treated as unrelated if their normalised overlap is at or below this value.
_NOISE_THRESHOLD = 0.1

# c * log2(c) for a byte that occurs c times in a window. Fixed-point integers avoid rounding drift in the rolling sum.
_ENTROPY_TERMS = np.round(
    4096 * np.arange(WINDOW + 1) * np.log2(np.arange(WINDOW + 1).clip(1))
).astype(np.int32)


def compute_entropy_ranks(docs: DataFrame) -> list[int]:
    """Rank the entropy classes by frequency across all corpus windows, 0 for the rarest; ties go to the lower class.

    Store the ranks alongside the digests: only digests built with the same ranks are comparable.
    """
    prepare_workers(docs.sparkSession)
    counts_df = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        _count_classes, "class bigint, windows bigint"
    )
    window_counts = dict(counts_df.groupBy("class").agg(F.sum("windows")).collect())
    sorted_classes = sorted(
        range(ENTROPY_CLASSES),
        key=lambda c: (c < _MIN_INFORMATIVE_CLASS, window_counts.get(c, 0)),
    )
    return np.argsort(sorted_classes).tolist()


def digest(text: ColumnOrName, ranks: Sequence[int]) -> Column:
    """Compute the binary similarity digest of the full text, using 256 bytes per roughly 4000 bytes of input.

    A text shorter than one window is hashed as a single feature. A null or empty text produces an empty digest.
    """
    rank_by_class = np.array(ranks, np.uint8)

    def compute_digests(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        return _build_bloom_filter_chains(
            *_extract_features(data, offsets, rank_by_class), len(texts)
        )

    return text_udf_column(compute_digests, "binary", text)


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score the similarity of two digests from 0 to 1, roughly the fraction of content their texts share.

    Equal digests score 1, an empty digest scores 0 against any non-empty one, and a null input returns null.
    """

    def compute_similarities(
        left_digests: pa.Array, right_digests: pa.Array
    ) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [None if None in pair else _similarity_score(*pair) for pair in pairs],
            pa.float64(),
        )

    return batch_udf_column(compute_similarities, "double", left, right)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], ranks: Sequence[int]
) -> DataFrame:
    """Add `text_digest`, plus NAME_digest and NAME_likeness (similarity to `text`) for each NAME in `other_cols`.

    Rows are scored independently, so ids and duplicate rows do not affect the result.
    """
    digests_df = df.withColumns(
        {f"{name}_digest": digest(name, ranks) for name in ("text", *other_cols)}
    )
    return digests_df.withColumns(
        {
            f"{name}_likeness": digest_similarity("text_digest", f"{name}_digest")
            for name in other_cols
        }
    )


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_OUT_OF_BOUNDS_CLASS + 1, np.int64)
    for batch in batches:
        for chunk in arrays.overlapping_chunks(
            _entropy_classes(*arrays.flatten_bytes(batch["text"])), 1
        ):
            counts += np.bincount(chunk, minlength=len(counts))
    yield pa.record_batch(
        {"class": np.arange(ENTROPY_CLASSES), "windows": counts[:ENTROPY_CLASSES]}
    )


def _entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte."""
    chunk_classes = [
        _rolling_entropy(chunk) for chunk in arrays.overlapping_chunks(data, WINDOW)
    ]
    classes = np.concatenate(
        [*chunk_classes, np.zeros(min(len(data), WINDOW - 1), np.uint8)]
    )
    tail_lengths = np.diff(offsets).clip(max=WINDOW - 1)
    classes[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        _OUT_OF_BOUNDS_CLASS
    )
    return classes


def _rolling_entropy(chunk: np.ndarray) -> np.ndarray:
    """Compute window entropy classes incrementally: each step changes only the incoming and outgoing byte counts."""
    matches_before, matches_after = np.zeros((2, len(chunk)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (chunk[distance:] == chunk[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    term_deltas = np.diff(_ENTROPY_TERMS)
    sum_deltas = term_deltas.take(matches_before)
    sum_deltas[WINDOW:] -= term_deltas.take(matches_after[:-WINDOW])
    entropy = _ENTROPY_TERMS[-1] - np.cumsum(sum_deltas, dtype=np.int32)[WINDOW - 1 :]
    return (entropy * (ENTROPY_CLASSES - 1) // _ENTROPY_TERMS[-1]).astype(np.uint8)


def _extract_features(
    data: np.ndarray, offsets: np.ndarray, rank_by_class: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of each text in order of occurrence, as (text indices, hashes)."""
    rank_by_class = np.pad(
        rank_by_class,
        (0, _OUT_OF_BOUNDS_CLASS + 1 - ENTROPY_CLASSES),
        constant_values=_OUT_OF_BOUNDS_CLASS,
    )
    ranks = np.pad(
        rank_by_class[_entropy_classes(data, offsets)],
        NEIGHBOURHOOD,
        constant_values=_OUT_OF_BOUNDS_CLASS,
    )

    # A neighbourhood is narrower than the gap between the valid windows of two texts. Ties keep the current minimum.
    min_ranks = arrays.sliding_min(ranks, NEIGHBOURHOOD)
    run_starts = arrays.run_starts(min_ranks)
    run_starts = run_starts[
        (np.diff(run_starts, append=len(min_ranks)) >= POPULARITY)
        & (min_ranks[run_starts] != _OUT_OF_BOUNDS_CLASS)
    ]
    feature_starts = (
        run_starts
        + sliding_window_view(ranks, NEIGHBOURHOOD)[run_starts].argmin(axis=1)
        - NEIGHBOURHOOD
    )

    lengths = np.diff(offsets)
    short_indices = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    short_hashes = np.array(
        [xxh64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in short_indices],
        np.uint64,
    )
    text_indices = np.concatenate(
        [np.searchsorted(offsets, feature_starts, "right") - 1, short_indices]
    )
    hashes = np.concatenate(
        [arrays.window_hashes(data, WINDOW, feature_starts), short_hashes]
    )

    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    unique_indices = unique_indices[
        np.argsort(text_indices[unique_indices], kind="stable")
    ]
    return text_indices[unique_indices], hashes[unique_indices]


def _build_bloom_filter_chains(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    feature_counts = np.bincount(text_indices, minlength=n_texts)
    chain_offsets = arrays.lengths_to_offsets(-(-feature_counts // FILTER_FEATURES))
    filter_indices = (
        chain_offsets[text_indices]
        + (
            np.arange(len(text_indices))
            - arrays.lengths_to_offsets(feature_counts)[text_indices]
        )
        // FILTER_FEATURES
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return arrays.binary_array(np.packbits(bits), chain_offsets * (FILTER_BITS // 8))


def _similarity_score(left: bytes, right: bytes) -> float:
    """Average each filter's best overlap with the other chain, weighted by its number of set bits.

    Overlap is normalised from 0 (expected by chance) to 1 (all set bits match).
    """
    if left == right or not left or not right:
        return float(left == right)
    chains = (
        np.frombuffer(buffer, np.uint64).reshape(-1, FILTER_BITS // 64)
        for buffer in (left, right)
    )
    shorter, longer = sorted(chains, key=len)
    shorter_bits = np.bitwise_count(shorter).sum(axis=1)
    longer_bits = np.bitwise_count(longer).sum(axis=1)
    shorter_scores = np.zeros(len(shorter))
    longer_scores = np.zeros(len(longer))
    for index, (bloom_filter, set_bits) in enumerate(zip(shorter, shorter_bits)):
        expected_overlap = set_bits * longer_bits / FILTER_BITS
        excess_overlap = (
            np.bitwise_count(bloom_filter & longer).sum(axis=1) - expected_overlap
        )
        shorter_scores[index] = (excess_overlap / (set_bits - expected_overlap)).max()
        longer_scores = np.maximum(
            longer_scores, excess_overlap / (longer_bits - expected_overlap)
        )
    scores = np.concatenate([shorter_scores, longer_scores])
    set_bits = np.concatenate([shorter_bits, longer_bits])
    return float((scores * set_bits)[scores > _NOISE_THRESHOLD].sum() / set_bits.sum())
