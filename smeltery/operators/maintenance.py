"""Table maintenance: commit history, small-file compaction and version expiry."""

import logging
import math
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    lit,
    substring_index,
)

from smeltery.operators.joins import lookup, anti_join
from smeltery.session import small_frame
from smeltery.sources.scratch import materialize_measured
from smeltery.sources.table import Table
from smeltery.sources.versions import Version, folder_of

log = logging.getLogger(__name__)

MIN_FILE_BYTES = 2**20
MAX_FILE_BYTES = 2**30
RETENTION = timedelta(days=30)

COMMIT_COLUMNS = (
    "version_no int, operation string, committed_at timestamp, data_files bigint, "
    "written_rows bigint, inserted_rows bigint, updated_rows bigint"
)


def describe_commits(table: Table) -> DataFrame:
    """Return one row of commit metadata per readable version, without reading any data files."""
    rows = []
    for version in table.versions():
        counts = (
            version.counts.get(name, 0) for name in ("written", "inserted", "updated")
        )
        rows.append(
            (
                version.number,
                version.operation,
                version.committed_at,
                version.file_count,
                *counts,
            )
        )
    return small_frame(table.spark, rows, COMMIT_COLUMNS)


def compact(table: Table, target_file_bytes: int | None = None) -> Version:
    """Compact small files that can be combined within the target size. Larger files and row data are unchanged.

    The default target is the largest size up to 1 GB that still yields one file per core.
    """
    base = table.latest()
    bytes_per_core = math.ceil(
        base.size_in_bytes / table.spark.sparkContext.defaultParallelism
    )
    target_bytes = target_file_bytes or min(
        max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES
    )
    file_sizes = table.files(base)
    min_size = min(file_sizes.values(), default=0)
    small_files = {
        file: size
        for file, size in file_sizes.items()
        if size + min_size <= target_bytes
    }
    if len(small_files) < 2:
        return base
    if table.cluster_by:
        repartitioned = table.read(base, small_files).repartitionByRange(
            math.ceil(sum(small_files.values()) / target_bytes), *table.row_order
        )
        df = repartitioned.sortWithinPartitions(*table.row_order)
    else:
        df = Table(
            _create_compaction_session(table.spark, target_bytes), table.path
        ).read(base, small_files)
    return table.commit(
        table.draft(base, "COMPACT", df, replaces=small_files, arranged=True)
    )


def _create_compaction_session(
    spark: SparkSession, max_partition_bytes: int
) -> SparkSession:
    """Create a session whose scans bin-pack files by size. ``coalesce`` groups by count, giving uneven sizes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@dataclass(frozen=True)
class ExpiryResult:
    """The result of :func:`expire_versions`."""

    retired: list[Version]
    kept: list[Version]
    unneeded: DataFrame
    """Each ``file`` not referenced by a retained version, with its size in ``bytes``, the last ``version_no`` to
    reference it (if known), and whether it was ``removed`` or only listed for cleanup."""


def expire_versions(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> ExpiryResult:
    """Expire versions committed more than ``retention`` ago. The latest version is always retained.

    Orphan files from aborted writes are also eligible for cleanup once they are older than ``retention``.

    The expiry is committed before any file is deleted, so an interruption leaves every readable version intact.
    Unreferenced files written by this run are deleted. The library never deletes files from earlier runs:
    they are listed under ``<table>/unneeded/`` for the storage system's own cleanup tools.
    """
    now = now or datetime.now(UTC)
    versions = table.versions()
    # EXPIRE commits change no data, so always retain the latest non-EXPIRE version.
    latest_data_index = max(
        (i for i, version in enumerate(versions) if version.operation != "EXPIRE"),
        default=0,
    )
    expired = [
        version
        for version in versions[:latest_data_index]
        if version.committed_at < now - retention
    ]
    retained = versions[len(expired) :]
    unreferenced, file_counts = materialize_measured(
        _find_unreferenced_files(
            table, expired, retained, abandoned_before=now - retention
        ),
        removed=count_if("removed"),
        listed=count_if(~col("removed")),
    )
    if expired or any(file_counts.values()):
        expiry_version = table.commit(
            retained[-1].successor("EXPIRE", oldest_readable=retained[0].number), at=now
        )
        table.discard(
            row.file for row in unreferenced.filter("removed").toLocalIterator()
        )
        if file_counts["listed"]:
            paths = unreferenced.filter("NOT removed").select(
                concat(lit(table.file_path("")), "file")
            )
            paths.write.text(f"{table.path}/unneeded/{expiry_version.number:010}")
    log.info(
        "%s: retired %d versions; unneeded files: %s",
        table.name,
        len(expired),
        file_counts,
    )
    return ExpiryResult(expired, retained, unreferenced)


def _find_unreferenced_files(
    table: Table,
    expired: list[Version],
    retained: list[Version],
    abandoned_before: datetime,
) -> DataFrame:
    """Return files no retained version references. Skip recent untracked files, which an active write may own."""
    table.storage.make_folder(table.file_path(""))
    all_files = table.listing([""]).withColumn(
        "folder", substring_index("file", "/", 1)
    )
    candidates = anti_join(
        all_files, _find_last_version_per_file(all_files, retained), "file"
    )
    unreferenced = lookup(
        candidates, _find_last_version_per_file(candidates, expired), "file"
    )
    unreferenced = unreferenced.filter(
        isnotnull("version_no") | (col("modified_at") < abandoned_before)
    )
    current_run_folders = small_frame(
        table.spark,
        [(folder, True) for folder in table.written_here],
        "folder string, removed boolean",
    )
    return (
        lookup(unreferenced, current_run_folders, "folder")
        .select("file", "bytes", "version_no", "removed")
        .fillna({"removed": False})
    )


def _find_last_version_per_file(files: DataFrame, versions: list[Version]) -> DataFrame:
    """Return each ``file`` referenced by the given consecutive versions, with the last ``version_no`` to use it.

    A file's last version is the one just before its folder is removed or the file itself is dropped. Files are
    therefore joined with these few removal events rather than with every version.
    """
    removals, exclusions = [], []
    for version, next_version in pairwise([*versions, Version()]):
        removed_folders = version.folders.keys() - next_version.folders.keys()
        newly_dropped = {
            file for file in next_version.dropped if folder_of(file) in version.folders
        } - set(version.dropped)
        removals += [
            (path, version.number) for path in (*removed_folders, *newly_dropped)
        ]
        exclusions += [
            (file, version.number)
            for file in version.dropped
            if folder_of(file) in removed_folders
        ]
    paths = files.select("file", explode(array("folder", "file")).alias("path"))
    file_removals = paths.join(
        small_frame(files.sparkSession, removals, "path string, version_no int"), "path"
    )
    already_dropped = small_frame(
        files.sparkSession, exclusions, "file string, version_no int"
    )
    references = anti_join(file_removals, already_dropped, "file", "version_no")
    return references.groupBy("file").agg(F.max("version_no").alias("version_no"))
