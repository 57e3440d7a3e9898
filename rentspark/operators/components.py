"""Connected components in graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rentspark.operators.joins import lookup_join
from rentspark.session import checkpoint_to_parquet


def with_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node`. An isolated node forms its own component."""
    labelled_df = lookup_join(
        nodes_df, connected_components(edges_df), ["node"], "left"
    )
    return labelled_df.withColumn("component", coalesce("component", "node"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) labels for the undirected edges (node, other) in `edges_df`, both bigint.

    The label is an arbitrary node of the component. The graph is contracted with joins until no edges remain: each
    node merges into its neighbour with the smallest hash, which shrinks long paths by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Labels are then propagated back
    through the merges in reverse order.
    """
    edges_df = checkpoint_to_parquet(edges_df)
    merges = []
    while not edges_df.isEmpty():
        merges.append(
            checkpoint_to_parquet(_choose_merge_targets(edges_df, seed=len(merges)))
        )
        edges_df = checkpoint_to_parquet(_contract_edges(edges_df, merges[-1]))
    labels_df = (merges.pop() if merges else edges_df).toDF("node", "component")
    for merge_targets_df in reversed(merges):
        joined_df = lookup_join(
            merge_targets_df,
            labels_df.withColumnRenamed("node", "target"),
            ["target"],
            "left",
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "target").alias("component")
        )
    return checkpoint_to_parquet(labels_df) if merges else labels_df


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates_df = edges_df.select(
        min_hash_node.alias("target"), explode(array("node", "other")).alias("end")
    )
    return candidates_df.groupBy(col("end").alias("node")).agg(
        min_by("target", hash_node("target")).alias("target")
    )


def _contract_edges(edges_df: DataFrame, merge_targets_df: DataFrame) -> DataFrame:
    remapped_df = lookup_join(edges_df, merge_targets_df, ["node"])
    remapped_df = lookup_join(
        remapped_df, merge_targets_df.toDF("other", "other_target"), ["other"]
    )
    return (
        remapped_df.filter(col("target") != col("other_target"))
        .select(
            least("target", "other_target").alias("node"),
            greatest("target", "other_target").alias("other"),
        )
        .distinct()
    )
