"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder breaks concurrent readers and loses data if the job fails. Instead, Spark always
writes to a new folder, and a small metadata file then lists the folders that make up the table, along with
the files in them that have been logically removed::

    <table>/data/<write id>/part-....parquet
    <table>/versions/0000000003.json

Data files are immutable, and versions share the files that a write did not touch.
"""

import dataclasses
import logging
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import pairwise
from posixpath import basename
from urllib.parse import unquote
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, substring_index
from pyspark.sql.types import StructType

from smeltery.sources.filesystem import FileSystem
from smeltery.sources.versions import SchemaError, Version, VersionFolder, folder_of

log = logging.getLogger(__name__)

# Operations that change no data, and operations that never update or delete existing rows.
NO_DATA_CHANGE_OPERATIONS = ("COMPACT", "TAG", "EXPIRE")
ROW_PRESERVING_OPERATIONS = ("CREATE", "APPEND", *NO_DATA_CHANGE_OPERATIONS)


class UnknownVersionError(LookupError):
    """The version was never committed or has expired."""


class Table:
    """A versioned table stored at a path.

    Rows with the same ``cluster_by`` values are written to the same files, in ``sort_by`` order. Scans can then
    skip most files using Parquet statistics, and an update rewrites only a few. Spark splits large
    clusters across multiple files and coalesces small ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.cluster_by = tuple(cluster_by)
        self.row_order = (*cluster_by, *sort_by)
        self.storage = FileSystem(spark, path)
        self._versions = VersionFolder(self.storage, f"{self.path}/versions")
        self.written_here: set[str] = set()
        """The data folders written by this instance."""
        self._listed: dict[str, dict[str, int]] = {}

    def latest(self) -> Version:
        """Return the current version, or an empty version if the table does not exist."""
        return self._versions.latest()

    def version(self, number: int) -> Version:
        """Return the readable version with the given number."""
        if number not in self._readable_numbers():
            raise UnknownVersionError(f"{self.name} has no readable version {number}")
        return self._versions.load(number)

    def versions(self) -> list[Version]:
        """Return all readable versions, oldest first."""
        numbers = self._readable_numbers()
        if not numbers:
            raise UnknownVersionError(f"there is no table at {self.path}")
        return [self._versions.load(number) for number in numbers]

    def version_at(self, timestamp: datetime) -> Version | None:
        """Return the latest readable version committed at or before ``timestamp``, if any."""
        numbers = self._readable_numbers()
        index = bisect_right(
            numbers,
            timestamp,
            key=lambda number: self._versions.load(number).committed_at,
        )
        return self._versions.load(numbers[index - 1]) if index else None

    def version_as_of(self, as_of: int | datetime | None) -> Version:
        """Resolve a version number or timestamp to a readable version, or raise. ``None`` selects the latest."""
        if isinstance(as_of, int):
            return self.version(as_of)
        version = self.version_at(as_of) if as_of else self.latest()
        if version is None:
            raise UnknownVersionError(
                f"{self.name} has no readable version as of {as_of}"
            )
        return version

    def version_named_in(self, versions_by_table: Mapping[str, int]) -> Version:
        """Return the version recorded in another table's ``progress`` or ``built_from``; empty if expired or unset."""
        number = versions_by_table.get(self.name, -1)
        return (
            self._versions.load(number)
            if number in self._readable_numbers()
            else Version()
        )

    def read(
        self, version: Version | None = None, paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), or only the given paths using that version's schema."""
        version = version or self.latest()
        if not version.exists:
            raise UnknownVersionError(f"there is no table at {self.path}")
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in version.columns.items()
        )
        paths = self.paths(version) if paths is None else paths
        return self.spark.read.schema(schema).parquet(
            *map(self.file_path, paths), recursiveFileLookup=True
        )

    def read_unshared(self, version: Version, other: Version) -> DataFrame:
        """Read the files that are in ``version`` but not in ``other``. Only their rows can differ."""
        return self.read(version, self.paths(version, other))

    def read_added(self, version: Version, since: Version) -> DataFrame:
        """Like :meth:`read_unshared`, but for append-only tables, exclude old rows rewritten by compaction."""
        if not since.exists:
            return self.read(version)
        appended_folders: set[str] = set()
        for previous, current in pairwise(
            map(self._versions.load, range(since.number, version.number + 1))
        ):
            if current.operation not in ROW_PRESERVING_OPERATIONS:
                return self.read_unshared(version, since)
            if current.operation == "APPEND":
                appended_folders |= current.folders.keys() - previous.folders.keys()
        return self.read(version, appended_folders)

    def files_holding(
        self, version: Version, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the files containing rows that match ``filter_rows``. Only the columns it uses are scanned."""
        return self.files_of(version, filter_rows(self.read_traced(version)))

    def read_traced(self, version: Version) -> DataFrame:
        """Read a version, adding ``_file``: a checksum of file name and size, cheaper in a join than a path."""
        return self.read(version).withColumn(
            "_file", expr("crc32(_metadata.file_name) + _metadata.file_size")
        )

    def files_of(self, version: Version, traced_df: DataFrame) -> list[str]:
        """Return the source files of :meth:`read_traced` rows. False positives are possible, false negatives not."""
        file_ids = {
            file_id for (file_id,) in traced_df.select("_file").distinct().collect()
        }
        return [
            file
            for file, size in self.files(version).items()
            if crc32(basename(file).encode()) + size in file_ids
        ]

    def paths(self, version: Version, other: Version = Version()) -> list[str]:
        """Return the folder and file paths that cover exactly the data in ``version`` but not in ``other``."""
        added_folders = version.folders.keys() - other.folders.keys()
        dropped_files = set(version.dropped)
        partial_folders = added_folders.intersection(map(folder_of, dropped_files))
        dropped_by_other = (
            file for file in other.dropped if folder_of(file) in version.folders
        )
        return sorted(
            (added_folders - partial_folders)
            | ({*self._list(partial_folders), *dropped_by_other} - dropped_files)
        )

    def files(self, version: Version) -> dict[str, int]:
        """Return the size in bytes of each data file in a version."""
        dropped_files = set(version.dropped)
        return {
            file: size
            for file, size in self._list(version.folders).items()
            if file not in dropped_files
        }

    def listing(self, folders: Collection[str]) -> DataFrame:
        """List each ``file`` in the given data folders with its ``bytes`` and ``modified_at``, without opening it."""
        files_df = self.spark.read.load(
            list(map(self.file_path, folders)), "binaryFile", recursiveFileLookup=True
        )
        relative_path = substring_index("path", "/data/", -1)
        return files_df.select(relative_path, "length", "modificationTime").toDF(
            "file", "bytes", "modified_at"
        )

    def file_path(self, file: str) -> str:
        """Return the full path of a data file."""
        return f"{self.path}/data/{file}"

    def declare(self, schema: StructType, required: Sequence[str] = ()) -> Version:
        """Set the schema of an empty table. Without this, the first write determines the schema."""
        base = self.latest()
        columns = {column.name: column.dataType.simpleString() for column in schema}
        if base.folders or (list(base.columns.items()), base.required) == (
            list(columns.items()),
            list(required),
        ):
            return base
        return self.commit(
            base.successor("CREATE", columns=columns, required=list(required))
        )

    def replace(self, rows: DataFrame, **options) -> Version:
        """Overwrite the table with ``rows``, preserving tags. ``options`` are passed to :meth:`draft`."""
        base = self.latest()
        return self.commit(
            self.draft(base, "REPLACE", rows, replaces=base.folders, **options)
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table using :meth:`replace` and read the result back."""
        return self.read(self.replace(rows))

    def append(
        self,
        rows: DataFrame,
        progress: Mapping[str, int] | None = None,
        allow_new_columns: bool = False,
        **options,
    ) -> Version:
        """Append rows that match the table schema, unless their ``progress`` has already been committed.

        :param allow_new_columns: add any extra columns to the table schema. They are null for existing rows.
        """
        base = self.latest()
        if progress and base.has_applied(progress):
            return base
        base.check_fit(rows, allow_new_columns)
        aligned_df = rows.selectExpr(
            *(f"`{name}`" for name in base.columns | dict(rows.dtypes))
        )
        return self.commit(
            self.draft(base, "APPEND", aligned_df, progress=progress, **options)
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version as a new commit, without copying data.

        Progress is not rolled back, so the next run does not reapply the reverted load.
        """
        target = self.version(number)
        snapshot = {
            "columns": target.columns,
            "folders": target.folders,
            "dropped": target.dropped,
        }
        return self.commit(
            self.latest().successor("RESTORE", built_from=target.built_from, **snapshot)
        )

    def tag(self, column: str, tags: Mapping[str, str]) -> Version:
        """Attach tags to a column."""
        base = self.latest()
        if column not in base.columns:
            raise SchemaError(f"{self.name} has no column {column}")
        return self.commit(
            base.successor(
                "TAG", tags={**base.tags, column: {**base.tags.get(column, {}), **tags}}
            )
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort the rows to match the table's clustering."""
        if not self.cluster_by:
            return rows
        return rows.hint("rebalance", *self.cluster_by).sortWithinPartitions(
            *self.row_order
        )

    def draft(
        self,
        base: Version,
        operation: str,
        rows: DataFrame,
        *,
        replaces: Collection[str] = (),
        progress: Mapping[str, int] | None = None,
        built_from: Mapping[str, int] | None = None,
        count: Mapping[str, Column] | None = None,
        summarize: Mapping[str, Column] | None = None,
        omit: Sequence[str] = (),
        only: str = "true",
        files_by: str | None = None,
        arranged: bool = False,
    ) -> Version:
        """Stage the data files for the version after ``base``. They are invisible to readers until :meth:`commit`.

        :param replaces: folders and files in ``base`` that the rows replace.
        :param progress: input positions that the new version has consumed.
        :param built_from: upstream table versions that the new data reflects; defaults to those of ``base``.
        :param count: named predicates whose matching rows are counted during the write.
        :param summarize: named integer or string aggregates to compute during the write.
        :param omit: columns that are available to ``count`` and ``summarize`` but are not written.
        :param only: SQL predicate selecting the rows to write. Other rows only feed ``count`` and ``summarize``.
        :param files_by: column to partition the output files by; see :func:`file_group`.
        :param arranged: skip :meth:`arrange` and write the partitions as they are.
        """
        if not arranged:
            rows = self.arrange(rows)
        null_checks = {
            f"null {name}": expr(only) & isnull(name) for name in base.required
        }
        conditions = {"written": expr(only), **null_checks, **(count or {})}
        metrics = {
            name: count_if(condition) for name, condition in conditions.items()
        } | dict(summarize or {})
        # Metrics observed in the write stage stay exact when tasks are retried.
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        rows = rows.filter(only).drop(*omit)
        folder = self._write_folder(rows, files_by)
        observed = observation.get
        violations = {name: observed[name] for name in null_checks if observed[name]}
        if violations or not observed["written"]:
            self.discard([folder])
        if violations:
            raise SchemaError(
                f"{self.name} refuses rows that lack required values: {violations}"
            )
        new_folders = (
            {folder: self.storage.measure(self.file_path(folder))}
            if observed["written"]
            else {}
        )
        retained = self.without(base, replaces)
        return retained.successor(
            operation if base.exists else "CREATE",
            columns=dict(rows.dtypes),
            folders=retained.folders | new_folders,
            counts={name: observed[name] for name in conditions},
            summary={name: observed[name] for name in summarize or ()},
            progress={**base.progress, **(progress or {})},
            built_from=dict(base.built_from if built_from is None else built_from),
        )

    def without(self, version: Version, paths: Collection[str]) -> Version:
        """Return a copy of ``version`` with the given folders and files removed."""
        files = [path for path in paths if path not in version.folders]
        sizes = self._list(set(map(folder_of, files)))
        return version.without(set(paths), {file: sizes[file] for file in files})

    def commit(self, draft: Version, at: datetime | None = None) -> Version:
        """Commit a draft atomically. ``at`` sets the timestamp for a backfill; commit timestamps never decrease."""
        version = dataclasses.replace(
            draft, committed_at=max(at or datetime.now(UTC), draft.committed_at)
        )
        self._versions.publish(version)
        log.info(
            "%s: version %d, %s %s",
            self.name,
            version.number,
            version.operation,
            version.counts,
        )
        return version

    def discard(self, paths: Iterable[str]) -> set[str]:
        """Delete and return the given paths that this instance wrote. Other paths are left untouched."""
        owned_paths = {path for path in paths if folder_of(path) in self.written_here}
        for path in owned_paths:
            self.storage.remove(self.file_path(path))
        return owned_paths

    def _list(self, folders: Collection[str]) -> dict[str, int]:
        """Return the size in bytes of each file in ``folders``. Folders never gain files, so listings are cached."""
        if new_listings := {
            folder: {} for folder in folders if folder not in self._listed
        }:
            for file, size in (
                self.listing(new_listings).select("file", "bytes").collect()
            ):
                new_listings[folder_of(file)][file] = size
            self._listed |= new_listings
        return {
            file: size
            for folder in folders
            for file, size in self._listed[folder].items()
        }

    def _readable_numbers(self) -> range:
        latest = self.latest()
        return range(latest.oldest_readable, latest.number + 1)

    def _write_folder(self, rows: DataFrame, files_by: str | None) -> str:
        folder = uuid4().hex
        writer = rows.write
        if files_by:
            # Partitioning by a copy keeps the column in the files, so compaction may later mix its values.
            writer = rows.withColumn("file_group", col(files_by)).write.partitionBy(
                "file_group"
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(self.file_path(folder))
        self.written_here.add(folder)
        return folder


def file_group(file: str) -> str:
    """Return the partition value, as a string, of a file written with ``files_by``."""
    return unquote(file.split("/")[1].removeprefix("file_group="))
