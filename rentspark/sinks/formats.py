"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rentspark.schemas import conform_to_schema, to_ddl
from rentspark.session import setting


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to a new directory, failing if the path already exists."""
        # Even tiny files are costly to open, so avoid coalescing small partitions into a single task.
        min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        with setting(
            df.sparkSession,
            min_size_key,
            "1k" if partition_by else df.sparkSession.conf.get(min_size_key),
        ):
            df.write.save(
                path, self.name, partitionBy=list(partition_by), **self.write_options
            )

    def read(
        self, spark: SparkSession, schema: Mapping[str, str], paths: Sequence[str]
    ) -> DataFrame:
        """Read zero or more directories with an explicit schema."""
        if not paths:
            return conform_to_schema(spark.range(0).drop("id"), schema)
        # By default, partition discovery launches one listing task per subdirectory.
        parallelism = str(spark.sparkContext.defaultParallelism)
        with setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            df = spark.read.load(
                list(paths), self.name, to_ddl(schema), **self.read_options
            )
        return df if df.columns == list(schema) else df.select(*schema)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition `df` to reduce the number of files per output partition.

    With adaptive query execution (AQE), the rebalance hint also splits skewed partitions across tasks. Without AQE,
    as in stateful streaming micro-batches, Spark ignores the hint, so an explicit repartition is needed to stop
    every task from writing a file to every partition directory.
    """
    if not partition_by:
        return df
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        df.hint("rebalance", *partition_by)
        if aqe_enabled
        else df.repartition(*partition_by)
    )


_TEXT_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_RFC_4180_OPTIONS = {
    **_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and the empty string as "". Spark's CSV reader parses both as null unless
# `nullValue` is set to another string, so use a sentinel built from Unicode noncharacters.
_NULL_SENTINEL = chr(0xFFFE) + "null" + chr(0xFFFF)

PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")
JSON_LINES = FileFormat(
    "json",
    {**_TEXT_OPTIONS, "ignoreNullFields": "false"},
    {**_TEXT_OPTIONS, "mode": "FAILFAST"},
)
CSV = FileFormat(
    "csv",
    _RFC_4180_OPTIONS,
    {
        **_RFC_4180_OPTIONS,
        "multiLine": "true",
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    },
)
