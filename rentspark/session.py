"""Spark session configuration and shared storage for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Without its native library, Hadoop spawns a subprocess for every permission change and symlink check on the
# local file system. These settings avoid most of those calls. They are not intended for clusters.
_LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Worker memory usage is several times the Arrow batch size, and Spark's default limit is eight times this value.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class ConfigurationError(RuntimeError):
    """Raised when settings are missing or incompatible."""


def create_local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, pass your own session to the jobs instead."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **_LOCAL_DISK_SETTINGS,
        **(overrides or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("rentspark")
        .config(map=options)
        .getOrCreate()
    )


def get_application_session() -> SparkSession:
    """Return the session configured by `spark-submit`, falling back to the active session or a new local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("rentspark").getOrCreate()
    return SparkSession.getActiveSession() or create_local_session()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rentspark-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but use Parquet for compact storage, column pruning and accurate size statistics.

    Use this in iterative jobs. A regular checkpoint inherits its plan's size estimate, which repeated joins multiply
    until query planning stalls.
    """
    spark = rows.sparkSession
    checkpoint_dir = resolve_output_dir(spark)
    rows.write.parquet(checkpoint_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(checkpoint_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
