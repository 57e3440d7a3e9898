"""Unweighted shortest path lengths in directed graphs of any size and depth."""

import heapq
import math
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnull,
    length,
    lit,
    spark_partition_id,
)

from rentspark.session import get_shuffle_partitions, checkpoint_to_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of edges per block.
BLOCK_EDGES = 100_000
# Number of edges converted to Python objects at a time.
_CHUNK_EDGES = 2_000


def shortest_path_lengths(
    links: DataFrame, key: str, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Return the minimum hop count (`key`, node, hops) of every reachable node, with one directed graph per `key`.

    `links` holds edges (`key`, source, target) with string node ids; a null source marks the target as a start node.

    Edges from all graphs are range-partitioned into evenly sized blocks. Each iteration fully traverses each block
    from the frontier (the nodes whose distance just improved), until the frontier is empty. The sort order keeps
    sequentially numbered pages adjacent, so a long pagination chain advances by a whole block per iteration.
    """
    node_keys = [key, "node"]
    starts_df = links.filter(isnull("source")).select(
        key, col("target").alias("node"), lit(0).alias("hops")
    )
    edges_df = links.dropna(subset="source").select(key, "source", "target")
    num_blocks = max(
        get_shuffle_partitions(links.sparkSession),
        math.ceil(edges_df.count() / edges_per_block),
    )
    edges_df = edges_df.repartitionByRange(
        num_blocks, key, length("source"), "source", "target"
    )
    edges_df = checkpoint_to_parquet(edges_df.withColumn("block", spark_partition_id()))
    node_blocks_df = checkpoint_to_parquet(
        edges_df.select(key, col("source").alias("node"), "block").distinct()
    )

    distances_df = frontier_df = checkpoint_to_parquet(starts_df.distinct())
    while not frontier_df.isEmpty():
        entry_nodes_df = checkpoint_to_parquet(
            frontier_df.join(node_blocks_df, node_keys)
        )
        active_edges_df = edges_df.join(
            entry_nodes_df.select("block").distinct(), "block", "left_semi"
        )
        active_edges_df = active_edges_df.toDF("own_block", "graph", "source", "target")
        updates_df = (
            active_edges_df.groupBy("own_block")
            .cogroup(entry_nodes_df.groupBy("block"))
            .applyInArrow(_traverse_block, starts_df.schema)
        )
        merged_df = checkpoint_to_parquet(
            updates_df.unionByName(
                distances_df.withColumn("before", col("hops")), allowMissingColumns=True
            )
            .groupBy(*node_keys)
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        distances_df = merged_df.drop("before")
        frontier_df = merged_df.filter(~equal_null("hops", "before")).drop("before")
    return distances_df


def _traverse_block(links: pa.Table, entrances: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over one block's edges, starting from the frontier nodes in `entrances`."""
    adjacency, interned_names = defaultdict(list), {}
    for batch in links.to_batches(_CHUNK_EDGES):
        for _, graph, source, target in zip(*batch.to_pydict().values()):
            # Many edges share a target, so intern node names to save memory.
            adjacency[graph, source].append(interned_names.setdefault(target, target))
    queue = sorted(
        (hops, graph, node)
        for graph, node, hops, _ in zip(*entrances.to_pydict().values())
    )
    distances = {(graph, node): hops for hops, graph, node in reversed(queue)}
    while queue:
        hops, graph, node = heapq.heappop(queue)
        for target in adjacency.pop((graph, node), ()):
            if hops + 1 < distances.get((graph, target), math.inf):
                distances[graph, target] = hops + 1
                heapq.heappush(queue, (hops + 1, graph, target))
    return pa.table(
        [*zip(*distances), [*distances.values()]],
        schema=entrances.drop_columns("block").schema,
    )
