"""Tests for shard assignment using histogram sort."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from rentspark.llm.jobs import balanced_shards
from rentspark.llm.lookups import count_at_most
from rentspark.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_edge_case_rows,
    make_documents_df,
    get_executed_plan,
    sort_rows,
    collect_tuples,
    with_clashing_columns,
)


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def make_numbered_docs(spark, num_rows, text_expr):
    return spark.range(num_rows).select(
        col("id").alias("doc_id"), expr(text_expr).alias("text")
    )


@pytest.mark.parametrize("cuts", [[], [3], [1, 1, 4, 7], list(range(9))])
def test_binary_search_over_literals_matches_linear_count(spark, cuts):
    counts_df = spark.range(-1, 10).select("id", count_at_most(cuts, col("id")))
    assert dict(counts_df.collect()) == {
        value: sum(boundary <= value for boundary in cuts) for value in range(-1, 10)
    }


def test_job_balances_sample_with_one_exchange_and_no_python_udfs(
    spark, sample, sample_rows
):
    sharded_df = balanced_shards(spark, sample.data_dir)
    plan = get_executed_plan(sharded_df)
    assert plan.count("Exchange") == 1
    assert "column_1#" not in plan, "the text is not needed after the scan"
    assert "Python" not in plan and "Arrow" not in plan
    doc_sizes = [len(text.encode()) + 1 for _, text in sample_rows]
    shard_sizes = get_shard_sizes(sharded_df.collect())
    assert sorted(shard_sizes) == list(range(8)) and shard_sizes.total() == sum(
        doc_sizes
    )
    assert all(
        abs(size - sum(doc_sizes) / 8) <= max(doc_sizes)
        for size in shard_sizes.values()
    )


@pytest.mark.parametrize("shards", [1, 7])
def test_large_duplicate_group_is_split_to_meet_tolerance(spark, shards):
    docs_df = make_numbered_docs(
        spark, 30_000, "if(id % 3 = 0, 'the same', string(id))"
    )
    sizes = get_shard_sizes(assign_shards(docs_df, shards, tolerance=0.001).collect())
    assert all(
        size == pytest.approx(sizes.total() / shards, rel=0.002)
        for size in sizes.values()
    )


@pytest.mark.parametrize("copied", ["''", "repeat('long', 100)"])
def test_skewed_text_is_spread_across_partitions(spark, copied):
    sharded_df = assign_shards(
        make_numbered_docs(
            spark, 30_000, f"if(id % 3 = 0, {copied}, repeat(string(id), 20))"
        ),
        1,
    )
    rows_per_partition = [
        count
        for _, count in sharded_df.groupBy(spark_partition_id())
        .agg(F.count("slot"))
        .collect()
    ]
    assert max(rows_per_partition) < 0.25 * sum(rows_per_partition)


def test_small_duplicate_groups_are_colocated_regardless_of_input_partitioning(spark):
    docs_df = make_numbered_docs(spark, 20_000, "string(id % 5000)")
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.select("text", "shard").distinct().count() == 5000
    assert collect_tuples(sharded_df) == collect_tuples(
        assign_shards(docs_df.repartition(5), 8)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())), 8
    )
    assert set(get_shard_sizes(sharded_df.collect())) <= set(range(8))
    assert collect_tuples(sharded_df, "doc_id", "size", "key") == sort_rows(
        (doc_id, len((text or "").encode()) + 1, "key")
        for doc_id, text in make_edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 8).isEmpty()


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs_df = make_numbered_docs(spark, 600, "string(id)")
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == collect_tuples(docs_df)
