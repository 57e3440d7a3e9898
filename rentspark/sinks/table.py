"""Parquet tables with atomic, manifest-based commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes partial writes
after a failure. Each write therefore goes to a new folder under `data/`, and only becomes visible once the next
versioned manifest under `manifests/` lists it. Reads scan the listed folders. Replaced ones stay on disk, unreferenced.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from rentspark.operators.joins import lookup_join
from rentspark.schemas import conform_to_schema
from rentspark.session import cached
from rentspark.sinks.folder import Folder
from rentspark.sinks.formats import PARQUET, repartition_for_write


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this one opened it. The write was not committed; rerun the job."""


class Table:
    """A snapshot of a table at the time it was opened, plus this instance's own writes.

    If `schema` is given, it is enforced and rows with other columns are rejected. Otherwise it is inferred from the
    first write. `notes` holds small metadata values that a writer commits atomically with its rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: Mapping[str, str] | None = None
    ):
        self.spark, self.root = spark, root
        self._manifests = Folder(spark, f"{root}/manifests")
        latest_file = self._manifests.last("*.json")
        manifest = json.loads(self._manifests.read(latest_file)) if latest_file else {}
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.schema = schema or manifest.get("schema")
        self.notes: Mapping[str, Any] = manifest.get("notes", {})
        self._origin: list[str] = manifest.get("origin", [])
        self._writes: list[str] = list(manifest.get("writes", []))

    @property
    def folders(self) -> list[str]:
        """The table's data folders, oldest first."""
        return [*self._origin, *map(self._folder, self._writes)]

    def is_current(self) -> bool:
        """Return True if no other writer has committed since the table was opened."""
        return not self._manifests.has(self._next_manifest())

    def start_from(self, folders: Sequence[str]) -> None:
        """Initialize a new table as a shallow clone of existing files, which are referenced but never modified."""
        if not self.version:
            self._commit([Folder(self.spark, folder).url for folder in folders], [])

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given `folders`."""
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        return PARQUET.read(
            self.spark, self.schema, self.folders if folders is None else folders
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows of the most recent write."""
        return self.read(self.folders[-1:])

    def append(self, df: DataFrame, **notes: Any) -> Self:
        """Append `df` to the table."""
        return self._commit(
            self._origin, [*self._writes, self._write(self._conformed(df))], **notes
        )

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> Self:
        """Deduplicate `df` by `key` and append only rows with new keys, making the write idempotent."""
        df = df.dropDuplicates(list(key))
        return self.append(
            df.join(self.read(), list(key), "left_anti") if self.folders else df
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        """Overwrite the table with `df`, which may be derived from it. Partitioned tables do not support appends."""
        return self._commit([], [self._write(self._conformed(df), partition_by)])

    def _folder(self, write_path: str) -> str:
        return f"{self.root}/data/{write_path}"

    def _next_manifest(self) -> str:
        return f"{self.version + 1:08}.json"

    def _conformed(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or dict(df.dtypes)
        return (
            df
            if df.dtypes == list(self.schema.items())
            else conform_to_schema(df, self.schema)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        write_path = f"{self.version + 1:08}-{uuid.uuid4().hex[:12]}"
        PARQUET.write(
            repartition_for_write(df, partition_by),
            self._folder(write_path),
            partition_by,
        )
        return write_path

    def _commit(self, origin: list[str], writes: list[str], **notes: Any) -> Self:
        manifest = {
            "schema": self.schema,
            "notes": notes,
            "origin": origin,
            "writes": writes,
        }
        try:
            self._manifests.create(
                self._next_manifest(), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.root) from error
        self.version, self.notes, self._origin, self._writes = (
            self.version + 1,
            notes,
            origin,
            writes,
        )
        return self


class StateTable(Table):
    """A table upserted by `key` and partitioned by the integer expression `part`, which must depend only on the key.

    An upsert reads and rewrites only the affected partitions, so its cost does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Mapping[str, str],
        key: Sequence[str],
        part: Column,
    ):
        super().__init__(spark, root, schema)
        self._key, self._part = key, part

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition ids of the rows in `df`."""
        return {
            partition_id
            for (partition_id,) in df.select(self._part).distinct().collect()
        }

    def read_parts(self, partition_ids: Collection[int]) -> DataFrame:
        """Read the current rows of the given partitions."""
        return self.read(
            [
                self._folder(path)
                for path in self._writes
                if _parse_partition_id(path) in partition_ids
            ]
        )

    def upsert(self, df: DataFrame, **notes: Any) -> set[int]:
        """Upsert `df`, replacing all stored rows with matching keys, and return the affected partition ids."""
        with cached(self._conformed(df)) as updates:
            partition_ids = self.parts_of(updates)
            writes = [
                path
                for path in self._writes
                if _parse_partition_id(path) not in partition_ids
            ]
            if len(writes) < len(self._writes):
                keys = updates.select(*self._key).distinct()
                updates = updates.unionByName(
                    lookup_join(
                        self.read_parts(partition_ids), keys, self._key, "left_anti"
                    )
                )
            if partition_ids:
                write_path = self._write(
                    updates.withColumn("part", self._part), ["part"]
                )
                writes += [
                    f"{write_path}/part={partition_id}"
                    for partition_id in sorted(partition_ids)
                ]
            if partition_ids or notes:
                self._commit([], writes, **notes)
        return partition_ids


def get_appended_folders(
    folders: Sequence[str], last_seen: str | None
) -> Sequence[str]:
    """Return the `folders` appended after `last_seen`, or all of them if it is not listed, e.g. after an overwrite."""
    return folders[folders.index(last_seen) + 1 :] if last_seen in folders else folders


def _parse_partition_id(write_path: str) -> int:
    return int(write_path.rpartition("=")[2])
