"""Manage small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of small, write-once text files, each created atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The directory's fully qualified URL, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether `name` exists in this directory."""
        return self._files.exists(self._make_path(self._path, name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._make_path(self._path, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths of the COLUMN=VALUE partition directories at the given depth."""
        statuses = self._files.globStatus(
            self._make_path(self._path, "/".join(["*=*"] * depth))
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def move(self, name: str, destination: "Folder") -> None:
        """Move `name` ('.' for this directory) to the same relative path in `destination`. The target must not exist."""
        source, target = (
            folder._path if name == "." else self._make_path(folder._path, name)
            for folder in (self, destination)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a new file. Raise FileExistsError if it already exists."""
        temp_path = self._make_path(self._path, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name}")
