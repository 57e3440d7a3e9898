"""Tests for SimHash near-duplicate clustering against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rentspark.llm import golay
from rentspark.llm.jobs import simhash_near_duplicates
from rentspark.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    collect_tuples,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    components = find_components(
        nodes, (pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 2)
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = (
            other_id
            for other_id, other in fingerprints
            if other in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    assert {len(set(row)) for row in golay.nearby_codewords(words).tolist()} == {1, 6}


@pytest.mark.parametrize("max_distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_share_a_key(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = np.resize(
        rng.permutation(np.array(golay.bit_flip_masks(64, max_distance), np.uint64)),
        6000,
    ).view(np.int64)
    fingerprints = rng.integers(-(2**63), 2**63 - 1, len(flip_masks))
    keys = golay.fuzzy_keys(fingerprints, max_distance)
    flipped_keys = golay.fuzzy_keys(fingerprints ^ flip_masks, max_distance)
    assert all(
        set(left) & set(right)
        for left, right in zip(keys.tolist(), flipped_keys.tolist())
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 1000), (2, 4), (1, 4), (3, 30)]
)
def test_edges_yield_exact_components_even_with_oversized_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(400)
    )
    nodes = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    edges = collect_tuples(find_fingerprint_edges(nodes_df, max_distance, bucket_size))
    assert edges and all(hamming_distance(*edge) <= max_distance for edge in edges)
    reference_edges = (
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert find_components(nodes, edges) == find_components(nodes, reference_edges)


def test_job_matches_reference_on_sample(spark, sample, sample_rows):
    expected = (
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in cluster_brute_force(sample_rows)
    )
    assert collect_tuples(simhash_near_duplicates(spark, sample.data_dir)) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    actual = (
        (doc_id, signed_hash % 2**64, cluster_id)
        for doc_id, signed_hash, cluster_id in near_duplicate_groups(docs_df).collect()
    )
    assert sort_rows(actual) == sort_rows(cluster_brute_force(make_edge_case_rows()))

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (1, None, 4, 5, 6, 6, 7, -9, 2**62)
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
