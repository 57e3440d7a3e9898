"""Tests for similarity digests."""

import math
from collections import Counter

import pytest

from rentspark.llm import digests
from rentspark.llm.digests import digest, compute_entropy_ranks, digest_similarity
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_entropy_ranks(
        make_documents_df(
            spark, [(doc_id, generate_text(doc_id, 500)) for doc_id in range(20)]
        )
    )


def compute_similarities(spark, ranks, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            digest_similarity(digest("one", ranks), digest("other", ranks))
        ).collect()
    ]


def test_entropy_classes_are_ranked_by_window_frequency(spark):
    texts = [generate_text(1, 9000), "abcd" * 300, "too short"]
    counts = Counter()
    for text in map(str.encode, texts):
        for start in range(len(text) - digests.WINDOW + 1):
            probabilities = [
                count / digests.WINDOW
                for count in Counter(text[start : start + digests.WINDOW]).values()
            ]
            entropy = -sum(p * math.log(p, digests.WINDOW) for p in probabilities)
            counts[int(entropy * (digests.ENTROPY_CLASSES - 1))] += 1
    ranks = compute_entropy_ranks(make_documents_df(spark, list(enumerate(texts))))
    assert [
        counts[entropy_class] for entropy_class in sorted(counts, key=ranks.__getitem__)
    ] == sorted(counts.values())


@pytest.mark.parametrize("words", [300, 6000])
def test_similarity_approximates_overlap_ratio(spark, ranks, words):
    text = generate_text(100, words)
    other_text = generate_text(101, words)
    overlap_ratios = [1, 0.75, 0.5, 0.25, 0]
    pairs = [
        (
            text,
            text[: int(ratio * len(text))] + other_text[int(ratio * len(other_text)) :],
        )
        for ratio in overlap_ratios
    ]
    scores = compute_similarities(spark, ranks, pairs)
    assert scores == pytest.approx(overlap_ratios, abs=0.12)
    assert (scores[0], scores[-1]) == (1, 0)
    assert compute_similarities(
        spark, ranks, [pair[::-1] for pair in pairs]
    ) == pytest.approx(scores)


def test_similarity_is_robust_to_reordering_and_insertion(spark, ranks):
    text = generate_text(100, 400)
    assert (
        min(
            compute_similarities(
                spark,
                ranks,
                [(text, text[900:] + text[:900]), (text, "a new start " + text)],
            )
        )
        > 0.85
    )


def test_handles_short_empty_and_null_texts(spark, ranks):
    pairs = [
        ("short", "short"),
        ("short", "other"),
        ("", None),
        ("", "short"),
        ("ab" * 500, "ab" * 700),
    ]
    assert compute_similarities(spark, ranks, pairs) == [1, 0, 1, 0, 1]
    null_digest_df = spark.createDataFrame([(None, b"")], "one binary, other binary")
    assert collect_tuples(null_digest_df.select(digest_similarity("one", "other"))) == [
        (None,)
    ]


def test_digest_is_independent_of_row_order_and_partitioning(spark, ranks):
    def collect_digests(docs_df):
        return collect_tuples(docs_df.select("doc_id", "text", digest("text", ranks)))

    single_partition_rows = collect_digests(
        with_clashing_columns(
            make_documents_df(spark, make_edge_case_rows()).coalesce(1)
        )
    )
    assert single_partition_rows == collect_digests(
        make_documents_df(spark, make_edge_case_rows()[::-1]).repartition(7)
    )
    assert all(
        (len(digest_bytes) > 0) == bool(text)
        for _, text, digest_bytes in single_partition_rows
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        docs_df.select(digest("text", compute_entropy_ranks(docs_df))).collect() == []
    )
