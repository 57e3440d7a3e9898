"""Tests for sequence packing with deficit round-robin scheduling."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from rentspark.llm.bpe import resolve_tokenizer_path
from rentspark.llm.jobs import PACKING_TOKENIZER, packed_pieces
from rentspark.llm.mixture import DeficitRoundRobin
from rentspark.llm.packing import assemble_sequences, pack_documents
from rentspark.session import setting
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def mixed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "books", "code", "rare", None], [60, 20, 10, 1, 9], k=300
    )
    return [
        (doc_id, generate_text(doc_id, rng.randrange(120)), source)
        for doc_id, source in enumerate(sources)
    ]


def run_packing(spark, rows, **options):
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(3)
    return pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID, **options
    )


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by `key_col` in `offset_col` order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def get_full_sequences(pieces, sequence_length):
    """Return the pieces of each sequence except the last, asserting those sequences are full and numbered from 0."""
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    *full_sequences, last_sequence = (
        sequences[sequence_id] for sequence_id in range(len(sequences))
    )
    assert all(
        sum(piece.length for piece in sequence) == sequence_length
        for sequence in full_sequences
    )
    assert 0 < sum(piece.length for piece in last_sequence) <= sequence_length
    return full_sequences


def count_tokens_by_source(pieces):
    return Counter(piece.source for piece in pieces for _ in range(piece.length))


def simulate_deficit_round_robin(token_counts, weights, tokens_per_round):
    """Return each output token's queue, carrying deficits over until a queue has under `tokens_per_round` left."""
    remaining = list(token_counts)
    deficits = [0] * len(token_counts)
    output = []
    while min(remaining) >= tokens_per_round:
        capacity = tokens_per_round
        for queue, weight in enumerate(weights):
            allocated, deficits[queue] = divmod(
                deficits[queue] + capacity * weight, sum(weights[queue:])
            )
            output += [queue] * allocated
            capacity, remaining[queue] = (
                capacity - allocated,
                remaining[queue] - allocated,
            )
    return output


@pytest.mark.parametrize("seed", range(25))
def test_schedule_matches_simulation_and_emits_every_token_once(seed):
    rng = random.Random(seed)
    token_counts, weights = (
        [rng.randint(1, upper_bound) for _ in range(5)] for upper_bound in (400, 50)
    )
    schedule = DeficitRoundRobin(
        token_counts, weights, round_tokens=rng.choice([2, 16])
    )
    queue_by_position = {}
    for queue, count in enumerate(token_counts):
        starts, positions = schedule.turns(queue, 0, count)
        for position, length in zip(positions, np.diff(starts, append=count)):
            queue_by_position |= dict.fromkeys(
                range(position, position + length), queue
            )
    output = [queue_by_position[position] for position in range(sum(token_counts))]
    expected = simulate_deficit_round_robin(
        token_counts, weights, schedule.round_tokens
    )
    assert output[: len(expected)] == expected


def test_schedule_scales_to_tens_of_trillions_of_tokens():
    schedule = DeficitRoundRobin([3 * 10**13, 10**13], [3 << 28, 1 << 28], 2048)
    starts, positions = schedule.turns(1, 10**13 - 1000, 10**13)
    assert positions[-1] + 10**13 - starts[-1] == 4 * 10**13


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"boosts": {"code": 3, "web": 0.5}, "sequences_per_round": 4, "max_queues": 1},
    ],
)
def test_every_token_is_packed_once(spark, mixed_rows, ids_of, options):
    pieces = run_packing(spark, mixed_rows, sequence_tokens=128, **options).collect()
    get_full_sequences(pieces, 128)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text, _ in mixed_rows:
        assert np.frombuffer(
            b"".join(piece.ids for piece in pieces_by_doc[doc_id]), "<u4"
        ).tolist() == ids_of(text)


def test_full_sequences_match_target_source_proportions(spark, mixed_rows):
    pieces = run_packing(spark, mixed_rows, sequence_tokens=512).collect()
    totals = count_tokens_by_source(pieces)
    for sequence in get_full_sequences(pieces, 512):
        source_counts = count_tokens_by_source(sequence)
        assert all(
            abs(source_counts[source] - 512 * count / totals.total()) < 3
            for source, count in totals.items()
        )


def test_boosted_source_gets_larger_share_until_exhausted(spark, mixed_rows):
    pieces = run_packing(
        spark, mixed_rows, sequence_tokens=512, boosts={"code": 4}
    ).collect()
    totals = count_tokens_by_source(pieces)
    sequences = get_full_sequences(pieces, 512)
    expected_tokens = 512 * 4 * totals["code"] / (totals.total() + 3 * totals["code"])
    assert count_tokens_by_source(sequences[0])["code"] == pytest.approx(
        expected_tokens, abs=1
    )
    assert count_tokens_by_source(sequences[-1])["code"] == 0


def test_packing_is_independent_of_row_order_and_partitioning(spark, mixed_rows):
    expected = collect_tuples(run_packing(spark, mixed_rows))
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert collect_tuples(run_packing(spark, mixed_rows[::-1])) == expected


@pytest.mark.parametrize(("tokens", "last_size"), [(21, 16), (20, 4)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokens, last_size):
    pieces_df = run_packing(
        spark, [(doc_id, "", "web") for doc_id in range(tokens)], sequence_tokens=16
    )
    first, last = (
        assemble_sequences(pieces_df, pad_id=70_000, sequence_tokens=16)
        .orderBy("sequence_id")
        .collect()
    )
    assert (first.n_tokens, first.offsets) == (16, list(range(16)))
    assert (
        np.frombuffer(last.ids, "<u4").tolist()
        == ([EOS_TOKEN_ID] * (tokens - 16) + [70_000] * 16)[:last_size]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, ids_of):
    docs_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumn("source", expr("string(doc_id % 2)"))
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    ).collect()
    get_full_sequences(pieces, 2048)
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in make_edge_case_rows()
        for indexed_token in enumerate(ids_of(text))
    )


def test_handles_empty_input(spark):
    assert run_packing(spark, []).collect() == []


def test_packed_pieces_job_matches_reference_on_sample(
    spark, sample, sample_rows, ids_of
):
    pieces = packed_pieces(spark, sample.data_dir).collect()
    get_full_sequences(pieces, 2048)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in sample_rows:
        ids = np.array(ids_of(text), "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
