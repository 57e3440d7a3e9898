"""A vectorised byte-level BPE tokenizer for Arrow arrays.

Texts are split at guaranteed word boundaries, and each distinct segment is encoded once. A segment of plain letters is
a single word. All others go through the tokenizer file's normaliser and pre-tokenizer, so their Unicode tables apply.
"""

import json
import re
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentspark.llm import arrays
from rentspark.llm.merges import Merges

# `_safe_split_offsets` is valid for these normalisers and this word pattern, as well as the built-in ByteLevel pattern.
_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACELESS_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
)
_BYTE_TO_CHAR = [chr(code) for code in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]

_IS_LETTER = bytes(chr(byte) in ascii_letters for byte in range(256))
_IS_SPACE = bytes(chr(byte) in whitespace for byte in range(256))
# Flags the bytes that cannot start a whitespace character in UTF-8.
_STARTS_NON_SPACE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
# Letters from the Latin blocks, which are defined in every Unicode version.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]

_WORDS_PER_STEP = 1 << 15


class Codec:
    """A BPE encoder and decoder built from the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_count = max((vocabulary | added_tokens).values()) + 1
        self._merges = Merges(np.array(merges, np.int64).reshape(-1, 3), id_count)

        pipeline = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalise = (
            pipeline.normalizer.normalize_str
            if pipeline.normalizer is not None
            else str
        )
        self._pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str
        self._plain = f"^ ?[{''.join(letter for letter in _LATIN_LETTERS if self._normalise(letter) == letter)}]+$"
        self._keeps_spaces = config["pre_tokenizer"]["type"] == "ByteLevel"

        # Represent each added token as a single-symbol word, numbered above the byte range.
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._added_symbols = {
            token: chr(code) for code, token in enumerate(added_tokens, 256)
        }
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(vocabulary[char + token_suffix] for char in _BYTE_TO_CHAR),
                    *added_tokens.values(),
                ]
            )
            for token_suffix in ("", suffix)
        )

        has_byte_decoder = config["decoder"] is not None
        self._separator = b"" if has_byte_decoder else b" "
        id_to_bytes = {
            token_id: (
                token.translate(_CHAR_TO_BYTE).encode("latin-1")
                if has_byte_decoder
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self._written = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(id_count + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. `texts` must not contain nulls."""
        data, offsets = arrays.flatten_bytes(texts)
        split_offsets = _safe_split_offsets(data, offsets)
        segments = arrays.binary_array(data, split_offsets).dictionary_encode()
        distinct = segments.dictionary
        is_plain = pc.match_substring_regex(
            distinct.view(pa.string()), self._plain
        ).to_numpy(zero_copy_only=False)
        non_plain_ids = self._encode_others(distinct.filter(~is_plain))
        encoded = pa.concat_arrays(
            [non_plain_ids, self._encode_plain(distinct.filter(is_plain))]
        )
        encoded_indices = (
            np.where(
                is_plain, len(non_plain_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        id_lists = encoded.take(encoded_indices).take(segments.indices)
        return arrays.list_array(
            id_lists.values,
            id_lists.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._written) - 1
        tokens = self._written.take(
            np.where(ids < 0, unknown_id, ids.clip(max=unknown_id))
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            arrays.list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_plain(self, segments: pa.Array) -> pa.ListArray:
        words = (
            segments if self._keeps_spaces else pc.replace_substring(segments, " ", "")
        )
        return self._encode_words(*arrays.flatten_bytes(words))

    def _encode_others(self, segments: pa.Array) -> pa.ListArray:
        words, segment_offsets = [], [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            for part in self._added.split(segment.decode(errors="replace")):
                if part in self._added_symbols:
                    words.append(self._added_symbols[part])
                else:
                    pre_tokens = self._pre_tokenize(self._normalise(part))
                    words += [word.translate(_CHAR_TO_BYTE) for word, _ in pre_tokens]
            segment_offsets.append(len(words))
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids_by_word = self._encode_words(
            symbols, arrays.lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        )
        return arrays.list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[segment_offsets]
        )

    def _encode_words(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        ids = self._inner_ids[symbols]
        ids[offsets[1:] - 1] = self._final_ids[symbols[offsets[1:] - 1]]
        encoded = []
        for start in range(0, len(offsets), _WORDS_PER_STEP):
            batch_offsets = offsets[start : start + _WORDS_PER_STEP + 1]
            tokens, token_offsets = self._merges.encode(
                ids[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            encoded.append(arrays.list_array(tokens.astype(np.int32), token_offsets))
        return pa.concat_arrays(encoded)


def validate_tokenizer_config(config: dict) -> None:
    """Raise `ValueError` if the codec cannot reproduce this tokenizer's token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normaliser = config["normalizer"]
    *split_steps, byte_level_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "a token for every byte": all(
            char + suffix in model["vocab"]
            for char in _BYTE_TO_CHAR
            for suffix in suffixes
        ),
        "a byte-level pre-tokenizer with a known word pattern": byte_level_step.get(
            "type"
        )
        == "ByteLevel"
        and not byte_level_step["add_prefix_space"]
        and split_steps
        == ([] if byte_level_step["use_regex"] else [_SPACELESS_PRE_TOKENIZER])
        and (byte_level_step is pre_tokenizer) == byte_level_step["use_regex"],
        "no normalisers but NFC, lower case and single spaces": normaliser is None
        or all(
            step in _NORMALISERS for step in normaliser.get("normalizers", [normaliser])
        ),
        "a byte-level decoder or none": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens like <|name|> that are matched as written": all(
            re.fullmatch(r"<\|[a-zA-Z_]+\|>", token["content"])
            and not any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            for token in config["added_tokens"]
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer needs {' and '.join(missing)}")


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are word boundaries in any context and never fall inside an added token."""
    raw = data.tobytes()
    is_letter, is_space, starts_non_space = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_LETTER, _IS_SPACE, _STARTS_NON_SPACE)
    )
    next_byte = data[1:]
    is_last_space = is_space[:-1] & starts_non_space[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_letter[:-1]
        & ~is_letter[1:]
        & (next_byte < 0x80)
        & (next_byte != ord("|"))
        & (next_byte != ord("_"))
    )
    is_split[1:-1] |= is_last_space & (data[:-1] != ord(" "))
    is_split[:-2] |= is_last_space
    is_split[offsets] = True
    return np.flatnonzero(is_split)
