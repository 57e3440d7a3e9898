"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy keys to find candidate pairs.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Duplicate groups are the connected
components of the similarity graph.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    count,
    explode,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rentspark.functions.columns import ColumnOrName
from rentspark.llm import golay
from rentspark.llm.arrays import list_array
from rentspark.llm.lookups import long_array
from rentspark.llm.tasks import null_to_empty, batch_udf_column, text_udf_column
from rentspark.operators.components import with_component
from rentspark.operators.joins import lookup_join, flag_candidate_matches
from rentspark.operators.ranking import first_per_key
from rentspark.session import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum number of fingerprints per key to compare pairwise. Larger buckets are split.
BUCKET_SIZE = 64

_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint fingerprint of the bits set in over half of the shingles' XXH64 hashes, counting repeats.

    The text is tokenised on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return text_udf_column(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Null and blank texts form an ordinary group.
    Duplicate rows are preserved. Null ids are grouped as usual, but `component_id` is null only if all of the
    group's ids are null.
    """
    fingerprints_df = checkpoint_to_parquet(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    return _with_group_size_and_first(fingerprints_df, "doc_id", max_distance).select(
        "doc_id", col("node").alias("fingerprint"), col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the `near_duplicate_groups`: the smallest id, with nulls last.

    Documents with no duplicates are not shuffled.
    """
    identity = struct(isnull("doc_id"), "doc_id", xxhash64(null_to_empty("text")))
    identity = identity.cast(
        "struct<unnamed boolean, doc_id bigint, content bigint>"
    ).alias("identity")
    fingerprints_df = checkpoint_to_parquet(
        docs.select(identity, simhash("text", shingle_words).alias("node"))
    )
    duplicates_df = checkpoint_to_parquet(
        _with_group_size_and_first(fingerprints_df, "identity", max_distance).filter(
            col("size") > 1
        )
    )
    drop_keys_df = duplicates_df.filter(col("identity") != col("first")).select(
        "identity"
    )

    flagged_df = flag_candidate_matches(
        docs.select(struct("*").alias("row"), identity), duplicates_df, ["identity"]
    )
    deduped_df = lookup_join(
        flagged_df.filter("suspect"), drop_keys_df.distinct(), ["identity"], "left_anti"
    )
    deduped_df = first_per_key(deduped_df, ["identity"], ["row.text"])
    return (
        flagged_df.filter(~col("suspect"))
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def find_fingerprint_edges(
    nodes_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return enough (node, other) edges to connect all distinct fingerprints in `node` within `max_distance`."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = golay.fuzzy_keys(fingerprints.to_numpy(), max_distance)
        return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    keyed_df = nodes_df.select(
        "node",
        explode(
            array_distinct(batch_udf_column(compute_keys, "array<bigint>", "node"))
        ).alias("key"),
    )
    collisions_df = checkpoint_to_parquet(
        lookup_join(
            keyed_df, keyed_df.groupBy("key").count().filter(col("count") > 1), ["key"]
        )
    )

    small_buckets_df = collisions_df.filter(col("count") <= bucket_size).select(
        "key", "node"
    )
    pairs_df = (
        small_buckets_df.join(small_buckets_df.toDF("key", "other"), "key")
        .filter(col("node") < col("other"))
        .drop("key")
    )
    hot_key_nodes_df = (
        collisions_df.filter(col("count") > bucket_size).select("node").distinct()
    )
    pairs_df = pairs_df.union(_find_midpoint_edges(hot_key_nodes_df, max_distance))
    return pairs_df.filter(
        bit_count(col("node").bitwiseXOR(col("other"))).between(1, max_distance)
    ).distinct()


def _find_midpoint_edges(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate edges in oversized buckets by regrouping fingerprints on their Hamming-space midpoints.

    Each fingerprint is paired only with the one nearest the midpoint. This preserves connectivity: if two are within
    `max_distance` via the midpoint, both are within `max_distance` of the nearest one. The cost is linear, and each
    midpoint has a fixed number of neighbours.
    """
    flip_masks = (
        np.array(golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    exploded_df = nodes_df.select("node", explode(long_array(flip_masks)).alias("flip"))
    midpoint_window = Window.partitionBy(col("node").bitwiseXOR(col("flip")))
    nearest = F.min(struct(bit_count("flip"), "node")).over(midpoint_window)
    return exploded_df.select("node", nearest["node"].alias("other"))


def _with_group_size_and_first(
    df: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Add the row count of each row's near-duplicate group as `size`, and its minimum `order_col` as `first`."""
    nodes_df = checkpoint_to_parquet(
        df.groupBy("node").agg(
            F.min(order_col).alias("first"), count("*").alias("size")
        )
    )
    nodes_df = with_component(
        nodes_df, find_fingerprint_edges(nodes_df.select("node"), max_distance)
    )
    groups_df = nodes_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    node_groups_df = lookup_join(
        nodes_df.select("node", "component"), groups_df, ["component"]
    ).drop("component")
    return lookup_join(df, node_groups_df, ["node"])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )
