"""Encode text to token ids and decode them, using a byte-level BPE tokenizer in the `tokenizers` file format."""

import json
import os
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from rentspark.functions.columns import ColumnOrName
from rentspark.llm import arrays
from rentspark.llm.codec import Codec, validate_tokenizer_config
from rentspark.llm.tasks import batch_udf_column, text_udf_column

# Larger slices have fewer distinct words per byte but use more memory.
_SLICE_BYTES = 5 << 20
_SLICE_IDS = 1 << 18


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Encode the full text as an int array of token ids. Null or empty text returns an empty array.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    definition = _broadcast_tokenizer(tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _get_codec(definition.value).encode(texts)

    return text_udf_column(encode_batch, "array<int>", text, _SLICE_BYTES)


def decode(ids: ColumnOrName, tokenizer_path: str) -> Column:
    """Decode token ids, keeping special tokens. Null and unknown ids are skipped; a null array is treated as empty.

    If the tokenizer has no decoder, the raw tokens are joined with spaces.
    """
    definition = _broadcast_tokenizer(tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = arrays.slices_by_size(id_lists.offsets.to_numpy(), _SLICE_IDS)
        return pa.concat_arrays(
            [_get_codec(definition.value).decode(id_lists[rows]) for rows in slices]
        )

    return batch_udf_column(decode_batch, "string", ids)


def token_checksums(ids: ColumnOrName, tokenizer_path: str) -> Column:
    """Return a struct of `n_tokens`, `ids_sha256` and `decoded_sha256` for verifying that two tokenisations match.

    Ids are hashed as little-endian unsigned 32-bit integers, and the `decode` output as UTF-8. When applied directly
    to `encode`, this runs in the same worker, so neither the ids nor the text are sent back to the JVM.
    """
    definition = _broadcast_tokenizer(tokenizer_path)

    def compute_hex_digests(values: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
        )

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        results = []
        for rows in arrays.slices_by_size(id_lists.offsets.to_numpy(), _SLICE_IDS):
            values, offsets = arrays.flatten_lists(id_lists[rows])
            hash_inputs = arrays.binary_array(
                values.astype("<u4"), offsets
            ), _get_codec(definition.value).decode(id_lists[rows])
            columns = [np.diff(offsets), *map(compute_hex_digests, hash_inputs)]
            results.append(
                pa.StructArray.from_arrays(
                    columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
                )
            )
        return pa.concat_arrays(results)

    return batch_udf_column(
        compute_checksums,
        "struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>",
        ids,
    )


def max_token_id(tokenizer_path: str) -> int:
    """Return the largest token id in the vocabulary, including added tokens."""
    config = json.loads(Path(tokenizer_path).read_bytes())
    return max(
        [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
    )


@lru_cache(maxsize=2)
def _get_codec(definition: str) -> Codec:
    """Build the codec once per worker and cache it across tasks."""
    return Codec(definition)


def _broadcast_tokenizer(tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer JSON so executors need no local copy. It scales with the vocabulary, not the corpus."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer_config(json.loads(definition))
    return SparkSession.active().sparkContext.broadcast(definition)
