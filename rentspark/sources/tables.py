"""Readers for the input tables. Each is stored in the data directory as NAME.parquet, a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentspark.schemas import TABLE_SCHEMAS, to_ddl
from rentspark.sinks.table import Table

# Sort key for ordering responses chronologically.
RESPONSE_ORDER = ("fetched_at", "fetch_id")

# HTTP status codes for a successful response, a blocked crawler and a page that no longer exists.
HTTP_OK = 200
BLOCKED_STATUSES = (403, 429)
GONE_STATUSES = (404, 410)


def resolve_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's data paths. A version that jobs committed in `data_dir` takes precedence over NAME.parquet."""
    return Table(spark, f"{data_dir}/{name}").folders or [f"{data_dir}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        *resolve_table_paths(spark, data_dir, name)
    )


def read_table_infer_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(*resolve_table_paths(spark, data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so that the path can also match a single file, which the file source would otherwise reject.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def filter_ok_responses(responses: DataFrame, *sites: str) -> DataFrame:
    """Return the HTTP 200 responses, optionally filtered by site. Other statuses can also have a valid-looking body."""
    ok_responses = responses.filter(col("status") == HTTP_OK)
    return ok_responses.filter(col("site").isin(*sites)) if sites else ok_responses


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Deduplicate by fetch_id. Call this after parsing and dropping the bodies to keep them out of the shuffle."""
    return df.dropDuplicates(["fetch_id"])
