"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event (conv_id, turn, seq, kind, role, text) updates the message at one turn of a conversation; `seq` is its
sequence number in that conversation's log.

| kind | effect |
|---|---|
| message | adds a message with `role` and `text` |
| delta | appends `text`, as in a streamed response |
| edit | replaces the text |
| regenerate | replaces the text and discards previously logged events for all later turns |
| delete | removes the message |

Logs are partitioned by conversation and by blocks of turns, so long conversations are distributed across tasks.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from rentspark.llm.tasks import null_to_empty, prepare_workers

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
BLOCK_TURNS = 256
PART_CHARS = 1 << 20

# Synthetic event that marks a multi-block conversation and propagates the latest regeneration from earlier blocks.
_CARRY_KIND = "carry"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class _Event(NamedTuple):
    conv_id: int | None
    block: int | None
    turn: int | None
    seq: int | None
    kind: str
    role: str
    text: str


@dataclass
class _Message:
    role: str
    pieces: list[str]


def escape(text: str) -> str:
    """Escape potential control tokens by inserting an extra backslash between `<` and `|`."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_messages(rendered: str) -> list[tuple[str, str]]:
    """Parse rendered text into (role, text) pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one message event per row, including duplicate rows."""
    null_seq = lit(None).cast("bigint").alias("seq")
    return turns.select(
        "conv_id", "turn", null_seq, lit(MESSAGE).alias("kind"), "role", "text"
    )


def format_conversations(
    events: DataFrame,
    loss_roles: Iterable[str] = ("assistant",),
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Replay events and render the final messages as (conv_id, block, part, whole, text, loss_spans).

    To reassemble a conversation, concatenate its texts ordered by `block` and `part`. Most fit in one block and one
    part, which is marked `whole` and needs no regrouping. A part ends at the first message boundary at or after
    `part_chars` characters. `loss_spans` are the (start, end) code point offsets of the texts from `loss_roles`.

    Null roles and texts are treated as empty. Null `turn` and `seq` sort first, ties are broken by kind, role and text,
    and rows with a null `conv_id` form one conversation. Redelivered events with the same non-null `seq` are
    deduplicated. Updating a turn that has no message creates one. Unknown event kinds are ignored, and a conversation
    with no final messages produces no rows.
    """
    prepare_workers(events.sparkSession)
    loss_roles = frozenset(loss_roles)
    log_df = events.where(col("kind").isin(*KINDS)).select(
        "conv_id",
        floor(col("turn") / block_turns).alias("block"),
        "turn",
        "seq",
        "kind",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        event_stream = (
            _Event(*values)
            for batch in batches
            for values in zip(*batch.to_pydict().values())
        )
        for (conv_id, block), block_events in groupby(
            event_stream, attrgetter("conv_id", "block")
        ):
            first_event = next(block_events)
            rendered = _render_messages(
                _replay_events(chain([first_event], block_events)),
                loss_roles,
                part_chars,
            )
            for part, ((text, spans), next_part) in enumerate(
                pairwise(chain(rendered, [None]))
            ):
                is_whole = (
                    first_event.kind != _CARRY_KIND and part == 0 and next_part is None
                )
                rows.append(
                    dict(
                        zip(
                            _PARTS_SCHEMA.names,
                            (conv_id, block, part, is_whole, text, spans),
                        )
                    )
                )
                buffered_chars += len(text)
                if buffered_chars >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)

    log_df = log_df.unionByName(
        _build_carry_events(log_df), allowMissingColumns=True
    ).repartition("conv_id", "block")
    sorted_df = log_df.sortWithinPartitions(
        "conv_id", "block", col("kind") != _CARRY_KIND, *_Event._fields[2:]
    )
    return sorted_df.mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))


def _build_carry_events(log_df: DataFrame) -> DataFrame:
    """Build one carry event for each block of a multi-block conversation.

    The event has no turn, and its `seq` is that of the latest regeneration in the preceding blocks.
    """
    last_regen_seq = F.max(when(col("kind") == REGENERATE, col("seq")))
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    preceding = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    adjacent = conv_window.rowsBetween(-1, 1)
    blocks_df = log_df.groupBy("conv_id", "block").agg(last_regen_seq.alias("seq"))
    kind = when(count("*").over(adjacent) > 1, _CARRY_KIND)
    return blocks_df.withColumns(
        {"seq": F.max("seq").over(preceding), "kind": kind}
    ).dropna(subset="kind")


def _replay_events(events: Iterable[_Event]) -> Iterator[_Message]:
    """Replay events sorted by `turn` and `seq`, and yield the final messages."""
    last_regen_seq = None
    for _, turn_events in groupby(events, attrgetter("turn")):
        cutoff_seq = last_regen_seq
        message = None
        previous_event = None
        for event in turn_events:
            is_duplicate = event.seq is not None and event == previous_event
            previous_event = event
            if (
                is_duplicate
                or cutoff_seq is not None
                and (event.seq is None or event.seq < cutoff_seq)
            ):
                continue
            if event.kind in (REGENERATE, _CARRY_KIND):
                last_regen_seq = event.seq
            if event.kind == MESSAGE and message:
                yield message
            message = _apply_event(message, event)
        if message:
            yield message


def _apply_event(message: _Message | None, event: _Event) -> _Message | None:
    if event.kind in (DELETE, _CARRY_KIND):
        return None
    if event.kind == MESSAGE or message is None:
        return _Message(event.role, [event.text])
    if event.kind == DELTA:
        message.pieces.append(event.text)
        return message
    return _Message(message.role, [event.text])


def _render_messages(
    messages: Iterable[_Message], loss_roles: frozenset[str], part_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, spans, offset = [], [], 0
    for message in messages:
        header = f"{TURN_START}{quote(message.role)}\n"
        body = escape("".join(message.pieces))
        if message.role in loss_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        fragments += [header, body, TURN_END]
        offset += len(header) + len(body) + len(TURN_END)
        if offset >= part_chars:
            yield "".join(fragments), spans
            fragments, spans, offset = [], [], 0
    if fragments:
        yield "".join(fragments), spans
