"""Reader for landed documents, stored one per file as DAY/FETCH_ID.html."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from rentspark.functions.text import extract


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file: fetch_id, fetch_day, relative_path, body_bytes and the full, unmodified UTF-8 body."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter="*.html")
        .load(folder)
    )
    relative_path = substring_index("path", "/", -2)
    return files.select(
        extract(relative_path, r"/(.*)\.html").try_cast("bigint").alias("fetch_id"),
        substring_index(relative_path, "/", 1).try_cast("date").alias("fetch_day"),
        relative_path.alias("relative_path"),
        col("length").alias("body_bytes"),
        col("content").cast("string").alias("body"),
    )
