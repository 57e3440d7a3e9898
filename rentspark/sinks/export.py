"""Export plain files to a fixed path for downstream tools that do not use this library."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentspark.sinks.folder import Folder
from rentspark.sinks.formats import FileFormat

# Empty file that marks a directory as an export. Spark and Hive ignore files with a leading underscore.
_MARKER_FILE = "_EXPORT"


class UnmanagedPathError(FileExistsError):
    """Raised when the target path exists but was not created by an export. The path is left unchanged."""


@dataclass(frozen=True)
class Export:
    """A file export in `folder`, partitioned by the columns in `by`.

    New files are staged and then moved into place, so readers never see a partially written directory. Nothing is
    deleted: replaced files are archived under `history`, which must be on the same file system. A failure between
    archiving and publishing leaves the directory missing until the next export.
    """

    spark: SparkSession
    folder: str
    history: str
    file_format: FileFormat
    by: Sequence[str] = ()

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        output_dir: str,
        name: str,
        file_format: FileFormat,
        partition_by: Sequence[str] = (),
    ) -> "Export":
        """Return the export at `<output_dir>/<name>`, with its archive at `<output_dir>/_history/<name>`."""
        return cls(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/_history/{name}",
            file_format,
            partition_by,
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire export with `df` and read back the result."""
        return self._publish(df, keep_others=False)

    def update(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` and read back the entire export."""
        return self._publish(df, keep_others=True)

    def read(self, schema: Mapping[str, str]) -> DataFrame:
        """Read all exported files with the given schema."""
        return self.file_format.read(self.spark, schema, [self.folder])

    def _publish(self, df: DataFrame, keep_others: bool) -> DataFrame:
        target_dir = Folder(self.spark, self.folder)
        if target_dir.exists() and not target_dir.has(_MARKER_FILE):
            raise UnmanagedPathError(self.folder)
        attempt_path = (
            f"{self.history}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = Folder(self.spark, f"{attempt_path}/staged")
        archive_dir = Folder(self.spark, f"{attempt_path}/replaced")
        self.file_format.write(df, f"{attempt_path}/staged", self.by)
        staging_dir.create(_MARKER_FILE, "")

        for relative_path in (
            staging_dir.subfolders(len(self.by))
            if keep_others and target_dir.exists()
            else ["."]
        ):
            if target_dir.has(relative_path):
                target_dir.move(relative_path, archive_dir)
            staging_dir.move(relative_path, target_dir)
        return self.read(dict(df.dtypes))
