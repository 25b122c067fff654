"""Versioned output directories with atomic multi-table commits.

A job first *stages* its results as plain Parquet in new directories, then *publishes* them by
writing one small manifest that records the location of each table::

    <root>/<table>/<random name>/part-*.parquet
    <root>/_versions/00000002.json

Readers use the latest version. A job that fails midway publishes nothing, a rerun supersedes the
previous result, and files are never overwritten, so any version can be restored.
Only one job may write to a store at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from kickstand.schema import DECLARED_TYPES, STAR_TABLES
from kickstand.session import new_scratch_dir
from kickstand.sources.files import FileSystem
from kickstand.sources.pointers import TableViews
from kickstand.sources.stored import Stored

# Every version of a table is retained, so compression savings add up.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

_PART = "part"


@dataclass(frozen=True)
class Version:
    """A published snapshot of a store. Version 0 is the empty store."""

    number: int
    tables: dict[str, Stored]
    notes: dict[str, int | str]


class Store:
    """A versioned output directory. ``root`` defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._files = FileSystem(spark, str(root or new_scratch_dir(spark)))
        self.root = self._files.root
        self.pointers = TableViews(spark, self.root)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        if number is None:
            number = self._current_number()
        if number == 0:
            return Version(0, {}, {})
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        tables = {name: Stored(**entry) for name, entry in manifest["tables"].items()}
        return Version(number, tables, manifest["notes"])

    def tables(self) -> dict[str, Stored]:
        """Return the current tables. Unpublished inputs fall back to ``<table>.parquet``."""
        defaults = {
            name: Stored([self._plain(name)], types)
            for name, types in DECLARED_TYPES.items()
        }
        return defaults | self.version().tables

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.version(version).tables[name].read(self.spark)

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for new files of table ``name``."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def owns(self, name: str, table: Stored) -> bool:
        """Return True if the table's files were staged here as ``name``, and so are immutable."""
        return all(path.startswith(f"{self.root}/{name}/") for path in table.paths)

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> Stored:
        """Write rows to a new directory that is invisible to readers until published."""
        folder = self.new_folder(name)
        rows.write.options(**PARQUET_WRITE_OPTIONS | options).partitionBy(
            *partition_by
        ).parquet(folder)
        has_files = not partition_by or self._files.last_name(f"{folder}/*=*")
        return Stored([folder] if has_files else [], dict(rows.dtypes))

    def stage_parts(
        self, name: str, rows: DataFrame, partition_col: Column
    ) -> dict[str, Stored]:
        """Stage rows in a single pass as one table per value of ``partition_col``.

        Values must be simple words or numbers. A value with no rows maps to an empty table.
        """
        types = dict(rows.dtypes)
        partitions = defaultdict(lambda: Stored([], types))
        for folder in self.stage(
            name, rows.withColumn(_PART, partition_col), [_PART]
        ).paths:
            for entry in self._files.names_in(folder):
                column, _, value = entry.partition("=")
                if column == _PART:
                    partitions[value] = Stored([f"{folder}/{entry}"], types)
        return partitions

    def stage_document(self, name: str, file_name: str, text: str) -> Stored:
        """Stage a small human-readable text file."""
        path = f"{self.new_folder(name)}/{file_name}"
        self._files.create_text(path, text)
        return Stored([path], {"value": "string"}, "text")

    def publish(
        self,
        tables: Mapping[str, Stored],
        *,
        drop: Collection[str] = (),
        **notes: int | str,
    ) -> Version:
        """Atomically commit staged tables as a new version, with ``notes`` as commit metadata.

        Other tables carry over unless listed in ``drop``. Existing SQL views are refreshed.
        """
        current = self.version()
        retained = {
            name: table for name, table in current.tables.items() if name not in drop
        }
        version = Version(current.number + 1, {**retained, **tables}, notes)
        manifest = json.dumps(asdict(version), indent=1)
        self._files.create_text(self._version_file(version.number), manifest)
        if STAR_TABLES.keys() & {*tables, *drop} and self.pointers.exist():
            self.pointers.point_at(self._plain_star() | version.tables)
        return version

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage and publish one table, then read it back from storage."""
        stored = self.stage(name, rows)
        self.publish({name: stored})
        return stored.read(self.spark)

    def restore(self, number: int) -> Version:
        """Roll back by republishing the tables of an earlier version."""
        return self.publish(
            self.version(number).tables, drop=self.tables(), restored=number
        )

    def _plain(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _plain_star(self) -> dict[str, Stored]:
        """Return the unversioned star schema tables. A table that is missing has no paths."""
        return {
            name: Stored(
                list(filter(self._files.exists, [self._plain(name)])), table.types
            )
            for name, table in STAR_TABLES.items()
        }

    def _current_number(self) -> int:
        """Return the highest version number. Earlier versions may have been expired."""
        name = self._files.last_name(f"{self.root}/_versions/[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:08d}.json"
