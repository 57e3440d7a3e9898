"""Tests that results are unchanged when recomputed after executor loss."""

import pytest

from rentspark.llm import jobs
from tests.llm.support import sort_rows


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "packed_pieces", "balanced_shards", "exact_duplicates"],
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, sample, name):
    result_df = getattr(jobs, name)(spark, sample.data_dir)
    expected = sort_rows(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows(result_df.collect()) == expected
