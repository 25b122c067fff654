"""Small-file I/O and directory listings through the session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from kickstand.session import new_scratch_dir


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob in sort order, fetching only that one from the JVM."""
        sorted_matches = self._system.globStatus(self._path(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)


@contextmanager
def scratch_copy(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``rows``, read through ``spark`` and deleted on exit."""
    scratch_fs = FileSystem(spark, new_scratch_dir(spark))
    rows.write.partitionBy(*partition_by).parquet(scratch_fs.root)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_fs.root)
    finally:
        scratch_fs._system.delete(scratch_fs._path(scratch_fs.root), True)
