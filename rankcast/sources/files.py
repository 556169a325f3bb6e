"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from rankcast.errors import MissingInputError, RankcastError


class StoragePath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def count(self, *patterns: str) -> int:
        """Count the entries in this directory that match any of the glob patterns."""
        glob_filter = self._hadoop.GlobFilter(f"{{{','.join(patterns)}}}")
        return len(self._fs.listStatus(self._path, glob_filter)) if self.exists() else 0

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the name, size and modification time of all files at the path."""
        files_df = self._spark.read.load(
            str(self), "binaryFile", recursiveFileLookup=True
        )
        summary_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return " ".join(map(str, (self, *summary_df.first())))

    def touch(self) -> None:
        """Create an empty marker file. Because it is empty, it cannot be partially written."""
        self._fs.createNewFile(self._path)

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def fill_if_empty(self, content: bytes) -> None:
        """Write ``content`` to this file only if it is currently empty."""
        if not self._fs.getFileStatus(self._path).getLen():
            with closing(self._fs.create(self._path, True)) as stream:
                stream.write(content)

    def rename(self, new_name: str) -> None:
        """Rename this file within its directory, failing if the target already exists."""
        target = self._hadoop.Path(self._path.getParent(), new_name)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise RankcastError(f"Cannot rename {self} to {new_name}")

    def require(self, description: str) -> StoragePath:
        """Return this path, or raise ``MissingInputError`` if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"Missing input: {description} not found at {self}")
        return self


class ManagedFolder(StoragePath):
    """A directory created by the current run. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise RankcastError(f"{self} exists already")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
