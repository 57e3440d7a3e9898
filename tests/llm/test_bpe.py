"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentspark.llm import arrays, bpe
from rentspark.llm.codec import Codec
from rentspark.llm.jobs import PACKING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from rentspark.llm.merges import Merges
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\x00",
    ],
    *[
        "a",
        "the",
        "The",
        "ing",
        "'s",
        "'ll",
        "'",
        "I'M",
        ".",
        "!!",
        "_",
        "|",
        "<",
        "7",
        "42",
        "²",
        "½",
    ],
    *["é", "e\u0301", "\u0301", "ß", "İ", "ΟΔΟΣ", "ª", "µ", "中文", "😀"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return bpe.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def apply_merges_sequentially(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        (_, merged_id), pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_flags_only_incorrect_merge_proposals_and_corrects_them(seed):
    rng = random.Random(seed)
    pairs = {}
    while len(pairs) < 25:
        pairs.setdefault(
            tuple(int(rng.random() ** 3 * (3 + len(pairs))) for _ in range(2)),
            3 + len(pairs),
        )
    merge_table = [(*pair, merged_id) for pair, merged_id in pairs.items()]
    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 5, 9, 48, 130])) for _ in range(80)
    ]
    expected = [apply_merges_sequentially(word, merge_table) for word in words]

    merges = Merges(np.array(merge_table), 28)
    symbols, offsets = arrays.flatten_lists(pa.array(words))
    assert arrays.list_array(*merges.encode(symbols, offsets)).to_pylist() == expected
    proposed = merges.propose(symbols, offsets)
    proposals = [
        [token for token in word if token >= 0]
        for word in arrays.list_array(proposed, offsets).to_pylist()
    ]
    mismatched_indices = [
        i for i, proposal in enumerate(proposals) if proposal != expected[i]
    ]
    assert merges.failing_words(proposed, offsets).tolist() == mismatched_indices


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_reference_on_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)), min_size=1)
)
def test_decode_matches_reference_on_arbitrary_ids(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_encodes_very_long_words(codec, library):
    texts = [
        "a" * 20_001,
        generate_text(1, 5000).replace(" ", ""),
        " " * 3000 + "x",
        "-" * 4097,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, path, library):
    docs_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("ids", bpe.encode("text", path))
    rows = docs_df.withColumn("decoded", bpe.decode("ids", path)).collect()
    expected = encode_with_library(library, [row.text for row in rows])
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_handles_null_ids_and_empty_input(spark, path):
    ids_df = spark.createDataFrame([(None,), ([None, -5, 0],)], "ids array<int>")
    assert collect_tuples(ids_df.select(bpe.decode("ids", path))) == sort_rows(
        [("",), ("!",)]
    )
    assert (
        make_documents_df(spark, [])
        .select(bpe.decode(bpe.encode("text", path), path))
        .collect()
        == []
    )


def test_rejects_unsupported_pre_tokenizer(path):
    config = json.loads(Path(path).read_bytes()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level pre-tokenizer"):
        Codec(json.dumps(config))


def test_round_trip_job_matches_reference_on_sample(spark, sample, sample_rows):
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(WORD_TOKENIZER))
    doc_ids, texts = zip(*sample_rows)
    expected = (
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, encode_with_library(tokenizer, texts))
    )
    assert collect_tuples(bpe_round_trip(spark, sample.data_dir)) == sort_rows(expected)
