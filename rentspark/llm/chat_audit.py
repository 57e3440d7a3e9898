"""Parse rendered conversations to verify that the chat template and loss mask neither drop nor add content."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from rentspark.llm.chat import parse_messages, unescape
from rentspark.llm.tasks import batch_udf_column

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Return one audit row per conversation in the output of `format_conversations`.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline, and `loss_sha256` hashes the
    unescaped text in the loss spans. Single-part conversations are audited map-side, so only their results are
    shuffled. SHA-256 is sequential, so each multi-part conversation is streamed through one task, one batch at a time.
    """
    schema = from_arrow_schema(_AUDIT_SCHEMA)
    content = struct("conv_id", "text", "loss_spans")
    partially_audited_df = parts.select(
        "conv_id",
        "block",
        "part",
        batch_udf_column(
            _audit_whole_conversations,
            schema.simpleString(),
            when(col("whole"), content),
        ).alias("audit"),
        when(~col("whole"), content).alias("unread"),
    )
    return (
        partially_audited_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(_audit_batches, schema)
    )


def _audit_whole_conversations(conversations: pa.Array) -> pa.Array:
    audits = [
        row and _audit_conversation(row["conv_id"], [row])
        for row in conversations.to_pylist()
    ]
    return pa.array(audits, pa.struct(_AUDIT_SCHEMA))


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        audit or _audit_conversation(conv_id, map(itemgetter("unread"), conv_rows))
        for (conv_id, audit), conv_rows in groupby(rows, itemgetter("conv_id", "audit"))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), _AUDIT_SCHEMA)
        for chunk in batched(audits, 10_000)
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        messages = parse_messages(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(messages)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return dict(
        zip(
            _AUDIT_SCHEMA.names,
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )
