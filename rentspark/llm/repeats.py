"""Exact substring deduplication: remove long substrings found in an earlier document, using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is partitioned by content. Every minimum-length
window has an anchor (a minimizer): the smallest hash among the short substrings within a lookahead of its start.
Adjacent windows usually share an anchor, and together form a passage. Documents are hash-partitioned into blocks, which
is the only shuffle of full texts. Each search pass then has three steps:

1. Count anchor hashes across blocks to find those that occur more than once. No other text is shuffled again.
2. Repartition the passages of those anchors by anchor. Each task indexes them, streams their matching statistics, and
   marks the windows that occur in an earlier document.
3. Shuffle the marks back to their blocks.

Passages overlap by one window, so short passages inflate the data. The first pass therefore uses a long lookahead to
mark most long duplicates cheaply. The second pass handles the unmarked windows, which include every first occurrence.
Its anchors lie inside the windows, so identical windows always land in the same partition.

For a hot anchor, each block emits every distinct passage once (as individual windows in the second pass), keyed by its
own content hash. This prevents duplicates and common phrases from causing partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from rentspark.llm import arrays
from rentspark.llm.run_length_index import RunLengthIndex
from rentspark.llm.tasks import null_to_empty, prepare_workers

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20
# An anchor is hot if it has at least this many passages, or if its uint8 count saturates in any one block.
HOT_ANCHOR_THRESHOLD = 4096

_UNIQUE, _SHARED, _CROWDED = range(3)
_UINT8_MAX = 255
_LONG_REACH_WINDOWS = 5
_BLOCKS_PER_COUNT_BUCKET = 2
_INDEX_BYTES = 1 << 18
_MAX_ID = np.iinfo(np.int64).max

# Positions are byte offsets into a block's concatenated texts. [start, stop) is a range of window start positions.
# A mark with a non-null `like` is unresolved: its windows inherit the marks of the identical windows at that position.
_ANCHORS_SCHEMA = (
    "tally bigint, block bigint, marked binary, hashes binary, counts binary"
)
_VERDICTS_SCHEMA = "tally bigint, block bigint, marked binary, verdicts binary"
_PASSAGES_SCHEMA = "anchor bigint, passage binary, owner bigint, block bigint, start bigint, stop bigint, like bigint"
_MARKS_SCHEMA = "block bigint, start bigint, stop bigint, like bigint"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    whole_characters: bool = False,
) -> DataFrame:
    """Return every row with `text` replaced by `n_bytes`, the `removed` spans (start, end) and the `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a window of `min_bytes` bytes (at least 16) that also occurs in a
    document with a smaller id. Matches never cross document boundaries and are evaluated against the original input.
    Spans are maximal and sorted. A span may split a multi-byte character, which is why `kept` is binary. With
    `whole_characters`, such characters are kept intact.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. `block_bytes` and `hot_threshold` control the work per task and never affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    prepare_workers(docs.sparkSession)
    text = null_to_empty("text").cast("binary")
    n_blocks = (
        docs.agg(F.sum(length(text) + min_bytes)).first()[0] or 0
    ) // block_bytes + 1
    keyed_docs = docs.select(
        pmod(xxhash64("doc_id", text), lit(n_blocks)).alias("block"),
        coalesce("doc_id", lit(_MAX_ID)).alias("owner"),
        text.alias("text"),
        struct("*").dropFields("text").alias("row"),
    )
    by_block = keyed_docs.groupBy("block")

    marks = docs.sparkSession.range(0).selectExpr(
        "id AS block", "id AS start", "id AS stop", "id AS like"
    )
    for lookahead in (_LONG_REACH_WINDOWS * min_bytes, min_bytes // 2):
        marks = _AnchorSearch(
            min_bytes,
            lookahead,
            hot_threshold,
            tallies=-(-n_blocks // _BLOCKS_PER_COUNT_BUCKET),
        ).extend(by_block, marks)

    new_fields = StructType.fromDDL(
        "n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    )
    deduplicated = by_block.cogroup(marks.groupBy("block")).applyInArrow(
        lambda block, block_marks: _remove_marked_spans(
            _Block(block), block_marks, min_bytes, whole_characters
        ),
        StructType([keyed_docs.schema["row"], *new_fields]),
    )
    row = col("row")
    for name in new_fields.names:
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the characters fully covered by `remove_duplicate_substrings`, so that `text` stays valid UTF-8.

    All rows and other columns are preserved, and null text stays null.
    """
    empty_text_row = struct("*").withField("text", substring("text", 1, 0))
    deduplicated = remove_duplicate_substrings(
        docs.select("doc_id", "text", empty_text_row.alias("row")),
        min_bytes,
        whole_characters=True,
    )
    updated_row = col("row").withField(
        "text", concat("row.text", col("kept").cast("string"))
    )
    return deduplicated.select(updated_row.alias("row")).select("row.*")


class _Block:
    """The documents of one block, sorted deterministically regardless of input order."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.data, self.bounds = arrays.flatten_bytes(self.docs["text"])

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def rows(
        self,
        anchors: np.ndarray,
        passages: pa.Array,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Table:
        """Build a table of passages with their document ids and positions."""
        doc_ids = self.docs["owner"].take(self.doc_at(starts))
        block_ids = np.full(len(starts), self.number)
        names = ["anchor", "passage", "owner", "block", "start", "stop"]
        return _with_null_duplicate_ref(
            pa.table(
                [anchors.view(np.int64), passages, doc_ids, block_ids, starts, stops],
                names,
            )
        )

    def marks(
        self, starts: np.ndarray, stops: np.ndarray, like: np.ndarray | None = None
    ) -> pa.Table:
        """Encode marks as rows with a null `passage`, so they can be shuffled together with the passages."""
        rows = self.rows(
            starts + (self.number << 32),
            pa.nulls(len(starts), pa.binary()),
            starts,
            stops,
        )
        return (
            rows
            if like is None
            else rows.drop_columns("like").append_column("like", pa.array(like))
        )

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which may overlap."""
        lengths = ends - starts
        max_length = lengths.max(initial=1)
        padded = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)[
            starts
        ]
        return arrays.binary_array(
            padded[np.arange(max_length) < lengths[:, None]],
            arrays.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class _AnchorSearch:
    """One search pass, in which a window's anchor starts less than `reach` bytes (the lookahead) after its start."""

    min_bytes: int
    reach: int
    crowd: int
    tallies: int

    @property
    def _anchor_bytes(self) -> int:
        return self.min_bytes - self.min_bytes // 2 + 1

    @property
    def _sight(self) -> int:
        """The number of bytes that determine a window's anchor."""
        return self.reach + self._anchor_bytes - 1

    def extend(self, by_block: GroupedData, marks: DataFrame) -> DataFrame:
        """Return the existing marks plus those found by this pass."""
        with_marks = by_block.cogroup(marks.groupBy("block"))
        anchors = with_marks.applyInArrow(
            lambda docs, block_marks: self._count_anchors(_Block(docs), block_marks),
            _ANCHORS_SCHEMA,
        )
        statuses = anchors.groupBy("tally").applyInArrow(
            lambda bucket: self._judge_anchors(bucket), _VERDICTS_SCHEMA
        )
        with_statuses = by_block.cogroup(statuses.groupBy("block"))
        passages = with_statuses.applyInArrow(
            lambda docs, status_rows: self._send_passages(_Block(docs), status_rows),
            _PASSAGES_SCHEMA,
        )
        return (
            passages.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(self._match_passages, _MARKS_SCHEMA)
        )

    def _count_anchors(self, block: _Block, marks: pa.Table) -> pa.Table:
        """Count each anchor in the block, packed into one row per count bucket. A final row holds the block's marks."""
        marked = np.array(_merge_marked_windows(marks))
        keys, counts = np.unique(
            self._tally_keys(self._passages(block, marked)[0]), return_counts=True
        )
        bucket_starts = arrays.run_starts(keys >> 32)
        offsets = np.append(bucket_starts, [len(keys)] * 2)
        columns = {
            "tally": np.append(keys[bucket_starts] >> 32, block.number % self.tallies),
            "block": np.full(len(bucket_starts) + 1, block.number),
            "marked": [b""] * len(bucket_starts) + [marked.tobytes()],
            "hashes": arrays.binary_array(keys.astype(np.uint32), offsets),
            "counts": arrays.binary_array(
                counts.clip(max=_UINT8_MAX).astype(np.uint8), offsets
            ),
        }
        return pa.table(columns)

    def _judge_anchors(self, bucket: pa.Table) -> pa.Table:
        """Classify each row's anchors as unique, shared or hot. Hash collisions only cause extra work."""
        counts, offsets = arrays.flatten_bytes(bucket["counts"])
        anchor_idx = np.unique(
            arrays.flatten_bytes(bucket["hashes"])[0].view(np.uint32),
            return_inverse=True,
        )[1]
        totals = np.bincount(
            anchor_idx, np.where(counts == _UINT8_MAX, np.int64(self.crowd), counts)
        )[anchor_idx]
        statuses = np.select(
            [totals >= self.crowd, totals > 1], [_CROWDED, _SHARED], _UNIQUE
        ).astype(np.uint8)
        status_rows = bucket.drop_columns(["hashes", "counts"])
        return status_rows.append_column(
            "verdicts", arrays.binary_array(statuses, offsets)
        )

    def _send_passages(self, block: _Block, status_rows: pa.Table) -> pa.Table:
        """Return the block's candidate duplicate passages and its existing marks."""
        marked = (
            arrays.flatten_bytes(status_rows["marked"])[0].view(np.int64).reshape(2, -1)
        )
        anchors, starts, stops = self._passages(block, marked)
        statuses, _ = arrays.flatten_bytes(status_rows.sort_by("tally")["verdicts"])
        statuses = statuses[
            np.unique(self._tally_keys(anchors), return_inverse=True)[1]
        ]
        is_shared = statuses == _SHARED
        is_hot = statuses == _CROWDED
        passages = block.substrings(
            starts[is_shared], stops[is_shared] + self.min_bytes - 1
        )
        shared_rows = block.rows(
            anchors[is_shared], passages, starts[is_shared], stops[is_shared]
        )
        hot_tables = self._dispersed(block, starts[is_hot], stops[is_hot])
        return pa.concat_tables([shared_rows, *hot_tables, block.marks(*marked)])

    def _dispersed(
        self, block: _Block, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield each distinct hot passage keyed by its content hash, and marks for its duplicates within the block."""
        passages = block.substrings(
            starts, stops + self.min_bytes - 1
        ).dictionary_encode()
        hashes = np.fromiter(
            map(xxh64_intdigest, passages.dictionary.to_pylist()), np.uint64
        )
        codes = passages.indices.to_numpy()
        doc_ids = block.docs["owner"].to_numpy()[block.doc_at(starts)]
        unique_idx = np.unique(codes, return_index=True)[1]
        first_idx = unique_idx[codes]
        in_later_doc = doc_ids > doc_ids[first_idx]
        in_same_doc = (doc_ids == doc_ids[first_idx]) & (starts > starts[first_idx])
        yield block.marks(
            *arrays.merge_intervals(starts[in_later_doc], stops[in_later_doc])
        )
        yield block.marks(
            starts[in_same_doc], stops[in_same_doc], like=starts[first_idx[in_same_doc]]
        )
        if self._sight > self.min_bytes:
            yield block.rows(
                hashes, passages.dictionary, starts[unique_idx], stops[unique_idx]
            )
            return
        starts = arrays.concat_ranges(starts[unique_idx], (stops - starts)[unique_idx])
        hashes = arrays.window_hashes(block.data, self.min_bytes, starts)
        windows = block.rows(
            hashes,
            block.substrings(starts, starts + self.min_bytes),
            starts,
            starts + 1,
        )
        distinct, duplicates = _split_duplicate_passages(windows)
        yield from (distinct, block.marks(*_merge_marked_windows(duplicates)))

    def _match_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield marks for the duplicate windows in the passages, which must be sorted by anchor."""
        buffered = []
        for batch in batches:
            rows = pa.concat_tables(
                [*buffered, pa.table(batch).filter(batch["passage"].is_valid())]
            )
            last_group_start = arrays.run_starts(rows["anchor"].to_numpy()).max(
                initial=0
            )
            yield from self._repeated_windows(rows[:last_group_start])
            # The last anchor may span any number of batches, so buffer only its distinct passages.
            distinct, duplicates = _split_duplicate_passages(rows[last_group_start:])
            buffered = [distinct]
            marks = pa.concat_tables(
                [pa.table(batch).filter(batch["passage"].is_null()), duplicates]
            )
            yield from marks.select(["block", "start", "stop", "like"]).to_batches()
        for rows in buffered:
            yield from self._repeated_windows(rows)

    def _repeated_windows(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows by indexing complete anchor groups in size-bounded chunks.

        Anchors with a single document id cannot have a match and are skipped.
        """
        group_starts = arrays.run_starts(rows["anchor"].to_numpy())
        doc_ids = rows["owner"].to_numpy()
        sizes = np.diff(group_starts, append=len(rows))
        is_multi_doc = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
            doc_ids, group_starts
        )
        rows = rows.filter(is_multi_doc.repeat(sizes))
        group_offsets = arrays.lengths_to_offsets(sizes[is_multi_doc])
        for group_slice in arrays.slices_by_size(
            arrays.flatten_bytes(rows["passage"])[1][group_offsets], _INDEX_BYTES
        ):
            chunk = rows[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            index = RunLengthIndex(*arrays.flatten_bytes(chunk["passage"]))
            doc_ids = chunk["owner"].to_numpy()
            passage_idx = arrays.parent_indices(index.bounds)
            is_duplicate = (
                index.least_labels(doc_ids, self.min_bytes) < doc_ids[passage_idx]
            )
            starts, stops = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
            )
            shift = (chunk["start"].to_numpy() - index.bounds[:-1])[passage_idx[starts]]
            block_ids = chunk["block"].to_numpy()[passage_idx[starts]]
            yield _with_null_duplicate_ref(
                pa.record_batch(
                    {"block": block_ids, "start": starts + shift, "stop": stops + shift}
                )
            )

    def _passages(
        self, block: _Block, marked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchors, starts and stops of passages that cover every unmarked window exactly once."""
        run_starts, anchors = self._anchor_runs(block.data)
        cross_doc_ranges = (
            np.maximum(block.bounds[1:] - self.min_bytes + 1, block.bounds[:-1]),
            block.bounds[1:],
        )
        skipped = np.column_stack(
            arrays.merge_intervals(*np.hstack([marked, cross_doc_ranges]))
        ).ravel()
        splits = np.sort(np.concatenate([run_starts, skipped]))
        starts, stops = splits[:-1], splits[1:]
        is_valid = (starts < stops) & (
            np.searchsorted(skipped, starts, "right") % 2 == 0
        )
        starts, stops = starts[is_valid], stops[is_valid]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]

        # In periodic text an anchor's run can be arbitrarily long, so split it into passages of at most `reach` windows.
        n_parts = -(-(stops - starts) // self.reach)
        starts = starts.repeat(n_parts) + self.reach * arrays.concat_ranges(0, n_parts)
        return (
            anchors.repeat(n_parts),
            starts,
            np.minimum(starts + self.reach, stops.repeat(n_parts)),
        )

    def _anchor_runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and anchor of each run of windows that share an anchor."""
        positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        offset = 0
        for chunk in arrays.overlapping_chunks(
            np.pad(data, (0, self._sight)), self._sight
        ):
            min_hashes = arrays.sliding_min(
                arrays.window_hashes(chunk, self._anchor_bytes), self.reach
            )
            run_starts = arrays.run_starts(min_hashes)
            positions.append(run_starts + offset)
            anchors.append(min_hashes[run_starts])
            offset += len(min_hashes)
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchors)
        run_starts = arrays.run_starts(anchors)
        return positions[run_starts], anchors[run_starts]

    def _tally_keys(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's count bucket (high 32 bits) and truncated hash (low 32 bits) into one key."""
        return ((anchors >> 32) % self.tallies << 32 | anchors & 0xFFFFFFFF).view(
            np.int64
        )


def _split_duplicate_passages(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows into those with the smallest document id for their passage, and the remaining exact duplicates."""
    passages = rows["passage"].combine_chunks().dictionary_encode()
    doc_ids = rows["owner"].to_numpy()
    codes = passages.indices.to_numpy()
    min_doc_ids = np.full(len(passages.dictionary), _MAX_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    return rows.filter(~is_duplicate), rows.filter(is_duplicate)


def _with_null_duplicate_ref[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Rows:
    return rows.append_column("like", pa.nulls(len(rows), pa.int64()))


def _merge_marked_windows(marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's marked windows into maximal intervals, including marks inherited through `like` references."""
    resolved = marks.filter(marks["like"].is_null())
    starts, stops = arrays.merge_intervals(
        resolved["start"].to_numpy(), resolved["stop"].to_numpy()
    )
    start, stop, like = (
        marks.drop_null()[name].to_numpy() for name in ("start", "stop", "like")
    )
    first_overlap = np.searchsorted(stops, like, "right")
    n_overlaps = np.searchsorted(starts, like + stop - start) - first_overlap
    target = np.arange(len(like)).repeat(n_overlaps)
    source = arrays.concat_ranges(first_overlap, n_overlaps)
    inherited = (
        np.array([starts[source], stops[source]]) + (start - like)[target]
    ).clip(start[target], stop[target])
    return arrays.merge_intervals(*np.hstack([(starts, stops), inherited]))


def _trim_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to exclude partial characters. A UTF-8 character has up to three continuation bytes (10xxxxxx)."""
    is_continuation = np.pad(data, (0, 1)) >> 6 == 0b10
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, ends


def _remove_marked_spans(
    block: _Block, marks: pa.Table, min_bytes: int, whole_characters: bool
) -> pa.Table:
    offsets, (starts, stops) = block.bounds, _merge_marked_windows(marks)
    # Shift positions by their document index so that spans in adjacent documents are not merged.
    doc_idx = block.doc_at(starts)
    starts, ends = arrays.merge_intervals(
        starts + doc_idx, stops + min_bytes - 1 + doc_idx
    )
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    doc_idx = arrays.parent_indices(span_offsets)
    starts, ends = starts - doc_idx, ends - doc_idx
    if whole_characters:
        starts, ends = _trim_to_char_boundaries(block.data, starts, ends)

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    ]
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return (
        block.docs.select(["row"])
        .append_column("n_bytes", pa.array(np.diff(offsets)))
        .append_column("removed", arrays.list_array(removed_spans, span_offsets))
        .append_column(
            "kept",
            arrays.binary_array(
                kept_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        )
    )
