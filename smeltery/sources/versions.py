"""Table version metadata. Each version is a small JSON file that lists the table's data folders."""

import dataclasses
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from smeltery.sources.filesystem import FileSystem


class SchemaError(ValueError):
    """The data does not match the table's column names, types or not-null constraints."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Rerunning the job starts from that writer's version."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. The defaults describe a table that does not exist yet."""

    number: int = -1
    operation: str = ""
    committed_at: datetime = datetime.min.replace(tzinfo=UTC)
    columns: dict[str, str] = field(default_factory=dict)
    """SQL type by column name."""
    required: list[str] = field(default_factory=list)
    """Non-nullable columns."""
    folders: dict[str, list[int]] = field(default_factory=dict)
    """Active data folders, each with the count and total size in bytes of its active files."""
    dropped: list[str] = field(default_factory=list)
    """Files in those folders that have since been replaced, as paths relative to the data folder."""
    counts: dict[str, int] = field(default_factory=dict)
    """Row counts from the write that created this version."""
    summary: dict[str, int | str] = field(default_factory=dict)
    """Additional metrics collected during the write, so downstream jobs can avoid a scan."""
    progress: dict[str, int] = field(default_factory=dict)
    """Last consumed position of each input. Committed with the data, so a restart cannot write duplicates."""
    built_from: dict[str, int] = field(default_factory=dict)
    """The version of each upstream table that this data reflects, so a refresh can detect changes."""
    tags: dict[str, dict[str, str]] = field(default_factory=dict)
    """Tags by column name, for access policies."""
    oldest_readable: int = 0

    @property
    def exists(self) -> bool:
        return self.number >= 0

    @property
    def file_count(self) -> int:
        return sum(count for count, _ in self.folders.values())

    @property
    def size_in_bytes(self) -> int:
        return sum(size for _, size in self.folders.values())

    def successor(self, operation: str, **changes) -> "Version":
        """Return the next version, not yet committed."""
        changes = {"counts": {}, "summary": {}, **changes}
        return dataclasses.replace(
            self, number=self.number + 1, operation=operation, **changes
        )

    def without(
        self, folders: Collection[str], file_sizes: Mapping[str, int]
    ) -> "Version":
        """Return a copy with the given folders and files removed. ``file_sizes`` maps each file to its bytes."""
        remaining = {
            folder: stats
            for folder, stats in self.folders.items()
            if folder not in folders
        }
        for file, size in file_sizes.items():
            count, total_bytes = remaining[folder_of(file)]
            remaining[folder_of(file)] = [count - 1, total_bytes - size]
        remaining = {folder: stats for folder, stats in remaining.items() if stats[0]}
        dropped = sorted(
            file
            for file in (*self.dropped, *file_sizes)
            if folder_of(file) in remaining
        )
        return dataclasses.replace(self, folders=remaining, dropped=dropped)

    def has_applied(self, progress: Mapping[str, int]) -> bool:
        """Return whether every input in ``progress`` has been consumed up to the given position."""
        return all(
            self.progress.get(source, -1) >= position
            for source, position in progress.items()
        )

    def check_fit(self, df: DataFrame, allow_new_columns: bool = False) -> None:
        """Raise :class:`SchemaError` unless ``df`` matches this version's column names and types."""
        incoming = dict(df.dtypes)
        is_compatible = (
            incoming.items() >= self.columns.items()
            if allow_new_columns
            else incoming == self.columns
        )
        if self.exists and not is_compatible:
            raise SchemaError(
                f"the table has the columns {self.columns}, but the rows have {incoming}"
            )


def folder_of(file: str) -> str:
    """Return the top-level folder (the write ID) of a data file."""
    return file.partition("/")[0]


class VersionFolder:
    """A table's commit log: a folder of version files numbered consecutively from 0."""

    def __init__(self, storage: FileSystem, path: str):
        self.storage = storage
        self.path = path
        self._newest_seen = Version()

    def latest(self) -> Version:
        """Find the latest version by exponential search, since streaming creates too many versions to list."""
        number, step = self._newest_seen.number, 1
        while step:
            if self.storage.exists(self._file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._newest_seen = latest = self.load(number)
        return latest

    def load(self, number: int) -> Version:
        """Load a committed version, even if it has since expired."""
        cached_version = self._newest_seen
        if number == cached_version.number:
            return cached_version
        metadata = json.loads(self.storage.read_text(self._file(number)))
        return Version(
            **{
                **metadata,
                "committed_at": datetime.fromisoformat(metadata["committed_at"]),
            }
        )

    def publish(self, version: Version) -> None:
        """Write a version file atomically. Raise :class:`ConcurrentWriteError` if its number already exists."""
        payload = json.dumps(vars(version), default=datetime.isoformat)
        try:
            self.storage.publish_text(self._file(version.number), payload)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version.number}"
            ) from exc
        self._newest_seen = version

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:010}.json"
