from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from smeltery.operators.maintenance import compact, describe_commits, expire_versions
from smeltery.sources.table import Table, UnknownVersionError
from tests.comparison import tuples

NOW = datetime(2026, 3, 1, tzinfo=UTC)


@pytest.fixture
def aged(spark, table):
    """Return a table with two old versions (1 overwrites 0) and a recent append (version 2)."""
    for value, (operation, age_days) in enumerate(
        [("REPLACE", 60), ("REPLACE", 40), ("APPEND", 5)]
    ):
        base = table.latest()
        replaced_folders = base.folders if operation == "REPLACE" else ()
        draft = table.draft(
            base,
            operation,
            spark.range(value, value + 1, numPartitions=1),
            replaces=replaced_folders,
        )
        table.commit(draft, at=NOW - timedelta(days=age_days))
    return table


@pytest.mark.parametrize("cluster_by", [[], ["day"]])
def test_compaction_reduces_file_count_and_preserves_rows(spark, tmp_path, cluster_by):
    table = Table(spark, str(tmp_path / "things"), cluster_by)
    df = spark.range(60, numPartitions=1).selectExpr(
        "id DIV 12 AS value", "nullif(id % 6, 0) AS day"
    )
    assert table.append(df, files_by="day").file_count == 6
    compacted = compact(table)
    assert compacted.file_count == 1
    assert tuples(table.read()) == tuples(df)
    assert compact(table) == compacted


def test_compaction_skips_large_files(spark, table):
    large_files = table.files(table.append(spark.range(50_000, numPartitions=1)))
    table.append(spark.range(3, numPartitions=3))
    compacted = compact(table, target_file_bytes=20_000)
    assert compacted.file_count == 2
    assert large_files.keys() < table.files(compacted).keys()


def test_compaction_merges_two_files_that_fit_target_size(spark, table):
    file_sizes = table.files(table.append(spark.range(5, numPartitions=5))).values()
    assert compact(table, target_file_bytes=sum(sorted(file_sizes)[:2])).file_count < 5


def test_incremental_read_does_not_treat_compacted_rows_as_new(spark, table):
    last_read_version = table.append(spark.range(3, numPartitions=3))
    table.append(spark.range(3, 4))
    assert tuples(table.read_added(compact(table), since=last_read_version)) == [(3,)]


def test_commit_history_is_built_from_version_metadata(aged):
    history = tuples(
        describe_commits(aged), "version_no", "operation", "data_files", "written_rows"
    )
    assert history == [(0, "CREATE", 1, 1), (1, "REPLACE", 1, 1), (2, "APPEND", 2, 1)]


def test_expiry_deletes_only_files_unreferenced_by_retained_versions(aged):
    ((expired_file, size),) = aged.files(aged.version(0)).items()
    result = expire_versions(aged, now=NOW)
    assert [version.number for version in result.retired] == [0, 1]
    assert tuples(result.unneeded) == [(expired_file, size, 0, True)]
    assert len(list(Path(aged.path).rglob("*.parquet"))) == 2
    assert tuples(aged.read(aged.version(2))) == tuples(aged.read()) == [(1,), (2,)]
    with pytest.raises(UnknownVersionError):
        aged.version(1)
    assert expire_versions(aged, now=NOW).unneeded.isEmpty()


def test_expiry_lists_files_from_previous_runs_without_deleting_them(spark, aged):
    ((expired_file, size),) = aged.files(aged.version(0)).items()
    assert tuples(expire_versions(Table(spark, aged.path), now=NOW).unneeded) == [
        (expired_file, size, 0, False)
    ]
    assert tuples(spark.read.text(f"{aged.path}/unneeded/*")) == [
        (aged.file_path(expired_file),)
    ]
    assert Path(aged.file_path(expired_file)).exists()


def test_file_expires_with_last_referencing_version(spark, table):
    initial_version = table.append(spark.range(3, numPartitions=3))
    first_file, second_file, third_file = sorted(table.files(initial_version))
    for files in ([first_file], [second_file]):
        table.commit(table.without(table.latest(), files).successor("DELETE"))
    table.restore(1)
    table.replace(spark.range(1))
    result = expire_versions(table, now=datetime.now(UTC) + timedelta(days=31))
    assert tuples(result.unneeded, "file", "version_no") == [
        (first_file, 0),
        (second_file, 3),
        (third_file, 3),
    ]


def test_orphan_files_are_deleted_after_retention_period(spark, table):
    table.append(spark.range(3))
    orphan_files = table.files(
        table.draft(
            table.latest(), "REPLACE", spark.range(5), replaces=table.latest().folders
        )
    )
    assert expire_versions(table).unneeded.isEmpty()
    result = expire_versions(table, now=datetime.now(UTC) + timedelta(days=31))
    assert tuples(result.unneeded, "file", "removed") == [
        (file, True) for file in sorted(orphan_files)
    ]
    assert table.read().count() == 3


def test_latest_version_never_expires(aged):
    expire_versions(aged, now=NOW + timedelta(days=999))
    assert tuples(aged.read(aged.version(2))) == [(1,), (2,)]
