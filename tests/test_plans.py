"""Tests for physical query plans and recovery from executor loss."""

import inspect
import re

import pytest

from rentspark.jobs import JOBS
from rentspark.session import setting
from rentspark.sources.tables import read_table
from tests.support.jobs import REFERENCE_IMPLEMENTATIONS
from tests.support.tables import assert_same_rows, get_query_plan, collect_as_dicts

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_non_arrow_udf(
    spark, odd, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(JOBS[name](spark, odd.data_dir))
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "request_delay_audit",
        "detail_retry_queue",
        "rent_outliers",
        "newest_offers_paged",
    ],
)
def test_unused_large_text_columns_are_pruned(spark, odd, name):
    schemas = re.findall(
        "ReadSchema: .*", get_query_plan(JOBS[name](spark, odd.data_dir), "formatted")
    )
    assert schemas
    assert not re.findall("body|freetext", "".join(schemas))


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, "formatted")
    )
    assert exchange_inputs
    return set(re.findall(r"\w+#\d+", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "name",
    ["same_flat_groups", "comparable_offers", "pagination_reach", "refetched_offers"],
)
def test_job_recovers_from_loss_of_shuffle_files_and_cached_blocks(spark, odd, name):
    result_df = JOBS[name](spark, odd.data_dir)
    collect_as_dicts(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(collect_as_dicts(result_df), REFERENCE_IMPLEMENTATIONS[name](odd))
