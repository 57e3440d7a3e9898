"""Running this package's array code on the executors."""

import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import rentspark
from rentspark.functions.columns import ColumnOrName
from rentspark.llm.arrays import flatten_bytes, slices_by_size
from rentspark.session import SMALL_ARROW_BATCH_SETTINGS, set_defaults


def prepare_workers(spark: SparkSession) -> None:
    """Bound the Arrow batches, and hand the library to Spark's file distribution, so that executors need no copy."""
    set_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
    archive = Path(SparkFiles.getRootDirectory(), "packed", "rentspark-shipped.zip")
    if archive.exists():
        return
    package = Path(rentspark.__file__).parent
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w") as packed:
        for module in package.rglob("*.py"):
            packed.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive))


def batch_udf_column(
    function: Callable[..., pa.Array], returns: str, *columns: ColumnOrName
) -> Column:
    """The column that `function` computes from whole Arrow batches of `columns`."""
    prepare_workers(SparkSession.active())
    return arrow_udf(function, returns)(*columns)


def text_udf_column(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    text: ColumnOrName,
    slice_bytes: int = 1 << 20,
) -> Column:
    """The column that `function` computes from whole texts in UTF-8, given about `slice_bytes` of them at a time."""

    def sliced(texts: pa.Array) -> pa.Array:
        _, bounds = flatten_bytes(texts)
        return pa.concat_arrays(
            [function(texts[rows]) for rows in slices_by_size(bounds, slice_bytes)]
        )

    sliced.__name__ = function.__name__
    return batch_udf_column(sliced, returns, null_to_empty(text).cast("binary"))


def null_to_empty(text: ColumnOrName) -> Column:
    """The text, or the empty one for null."""
    return coalesce(text, lit(""))
