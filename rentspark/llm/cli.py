"""Apply a corpus operator to a Parquet table and write the result to a new directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rentspark.llm import bpe, chat
from rentspark.llm.digests import digest, compute_entropy_ranks
from rentspark.llm.exact_dedup import drop_exact_duplicates
from rentspark.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from rentspark.llm.quality import THRESHOLD, drop_low_quality, fit_quality_model
from rentspark.llm.repeats import cut_repeats
from rentspark.llm.secret_scan import redact_secrets
from rentspark.llm.sharding import assign_shards
from rentspark.llm.simhash import drop_near_duplicates
from rentspark.session import get_application_session


def _filter_quality(
    docs: DataFrame, examples: str, labels: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Train a quality model on the `examples` and `labels` (doc_id, quality) tables, then filter by `threshold`."""
    read_parquet = docs.sparkSession.read.parquet
    return drop_low_quality(
        docs, fit_quality_model(read_parquet(examples), read_parquet(labels)), threshold
    )


def _add_digests(docs: DataFrame, ranked_by: str) -> DataFrame:
    """Add a similarity `digest` column. Digests are comparable only if built with the same `ranked_by` corpus."""
    return docs.withColumn(
        "digest",
        digest(
            "text", compute_entropy_ranks(docs.sparkSession.read.parquet(ranked_by))
        ),
    )


def _format_chats(rows: DataFrame) -> DataFrame:
    """Render events (conv_id, turn, seq, kind, role, text), or completed turns if there is no `kind` column."""
    return chat.format_conversations(
        rows if "kind" in rows.columns else chat.turns_to_events(rows)
    )


def _encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the `text` column with token `ids`, encoded using the `tokenizer` file."""
    return docs.withColumn("ids", bpe.encode("text", tokenizer)).drop("text")


def _decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the token `ids` column with `text`, decoded using the `tokenizer` file."""
    return rows.withColumn("text", bpe.decode("ids", tokenizer)).drop("ids")


def _pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    sequences_per_round: int = 1,
) -> DataFrame:
    """Pack documents into sequences that preserve the source proportions of the corpus.

    `end_id` terminates each document and pads the last sequence.
    """
    pieces_df = pack_documents(
        docs,
        tokenizer,
        end_id,
        sequence_tokens,
        sequences_per_round=sequences_per_round,
    )
    return assemble_sequences(pieces_df, end_id, sequence_tokens)


# Maps each command to its summary and handler. The handler's int, float and str parameters become CLI options.
COMMANDS: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "filter-quality": (
        "drop the documents that a learned network rejects",
        _filter_quality,
    ),
    "drop-copies": ("keep one of equal texts", drop_exact_duplicates),
    "drop-near-copies": ("keep one of similar texts", drop_near_duplicates),
    "cut-repeats": ("cut out the passages that an earlier document has", cut_repeats),
    "mask-secrets": ("mask passwords, keys and random tokens", redact_secrets),
    "digest": ("add a similarity digest to every text", _add_digests),
    "format-chats": (
        "turn chat logs into training text with a loss mask",
        _format_chats,
    ),
    "encode": ("turn texts into token ids", _encode),
    "decode": ("turn token ids into texts", _decode),
    "pack": ("pack documents into training sequences", _pack),
    "shard": ("divide documents into folders of nearly equal size", assign_shards),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    name, input_path, output_path = (
        options.pop(key) for key in ("command", "input", "output")
    )
    _, handler = COMMANDS[name]
    input_df = get_application_session().read.parquet(input_path)
    handler(input_df, **options).write.parquet(
        output_path, partitionBy="shard" if name == "shard" else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m rentspark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (summary, handler) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(handler)
        )
        subparser.add_argument("--input", required=True, help="Parquet file or folder")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.annotation in (int, float, str):
                optional_kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=parameter.annotation,
                    **kwargs,
                )
    return parser
