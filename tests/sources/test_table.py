from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import upper

from smeltery.sources.table import Table, UnknownVersionError, file_group
from smeltery.sources.versions import ConcurrentWriteError, SchemaError, Version
from tests.comparison import tuples

COLUMNS = "id int, name string"


def january(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=UTC)


def test_missing_table_cannot_be_read(table):
    assert not table.latest().exists
    with pytest.raises(UnknownVersionError):
        table.read()


def test_replacing_table_from_itself_preserves_reader_snapshot(table, frame):
    snapshot_df = table.store(frame([(1, "a")], COLUMNS))
    table.replace(snapshot_df.withColumn("name", upper("name")))
    assert tuples(table.read()) == [(1, "A")]
    assert tuples(snapshot_df) == tuples(table.read(table.version(0))) == [(1, "a")]


def test_append_matches_columns_by_name(table, frame):
    table.append(frame([(1, "a")], COLUMNS))
    table.append(frame([("b", 2)], "name string, id int"))
    assert tuples(table.read()) == [(1, "a"), (2, "b")]
    assert [version.operation for version in table.versions()] == ["CREATE", "APPEND"]


@pytest.mark.parametrize(
    "columns", ["id int", "id bigint, name string", "id int, name string, extra int"]
)
def test_append_rejects_schema_mismatch(table, frame, columns):
    table.declare(frame([], COLUMNS).schema)
    with pytest.raises(SchemaError):
        table.append(frame([], columns))


def test_null_in_required_column_aborts_entire_write(table, frame):
    df = frame([(1, "a"), (None, "b")], COLUMNS)
    initial_version = table.declare(df.schema, required=["id"])
    with pytest.raises(SchemaError, match="required"):
        table.append(df)
    assert table.latest() == initial_version
    assert not list(Path(table.path).rglob("*.parquet"))


def test_append_is_idempotent_per_source_offset(table, frame):
    for offset in (0, 0, 1, 0):
        table.append(frame([(offset, "a")], COLUMNS), progress={"feed": offset})
    assert tuples(table.read(), "id") == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    initial_version = table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(0, 100, numPartitions=4).selectExpr("1 DIV (99 - id) AS id")
        )
    assert table.latest() == initial_version
    assert tuples(table.read()) == [(0,), (1,), (2,)]


def test_stale_commit_raises_concurrent_write_error(spark, table, frame):
    stale_draft = table.draft(table.latest(), "APPEND", frame([(1, "slow")], COLUMNS))
    Table(spark, table.path).append(frame([(2, "quick")], COLUMNS))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_draft)
    assert tuples(table.read()) == [(2, "quick")]


def test_exactly_one_concurrent_writer_commits(spark, table):
    writers = [Table(spark, table.path) for _ in range(4)]
    barrier = Barrier(len(writers))

    def try_commit(writer: Table) -> list[str]:
        draft = writer.latest().successor(f"WRITER {id(writer)}")
        barrier.wait()
        with suppress(ConcurrentWriteError):
            return [writer.commit(draft).operation]
        return []

    with ThreadPoolExecutor(len(writers)) as pool:
        for _ in range(50):
            assert sum(pool.map(try_commit, writers), []) == [table.latest().operation]


def test_new_reader_finds_latest_version_for_any_history_length(spark, table, frame):
    table.declare(frame([], COLUMNS).schema)
    for revision in range(1, 20):
        committed = table.tag("name", {"revision": str(revision)})
        assert Table(spark, table.path).latest() == committed


def test_version_lookup_by_number_and_timestamp(table):
    for day in (1, 3, 3, 5):
        table.commit(table.latest().successor("REPLACE"), at=january(day))
    assert [table.version_at(january(day)).number for day in (1, 2, 3, 9)] == [
        0,
        0,
        2,
        3,
    ]
    assert table.version_at(datetime(2025, 1, 1, tzinfo=UTC)) is None
    for unknown_version in (-1, 4):
        with pytest.raises(UnknownVersionError):
            table.version(unknown_version)


def test_commit_times_never_decrease(table):
    first = table.commit(Version().successor("CREATE"), at=january(5))
    assert table.commit(
        first.successor("REPLACE"), at=january(2)
    ).committed_at == january(5)


def test_restore_creates_new_version_and_preserves_history(table, frame):
    table.replace(
        frame([(1, "good")], COLUMNS), progress={"feed": 0}, built_from={"input": 0}
    )
    table.replace(
        frame([(1, "bad")], COLUMNS), progress={"feed": 1}, built_from={"input": 1}
    )
    restored = table.restore(0)
    assert (restored.number, restored.progress, restored.built_from) == (
        2,
        {"feed": 1},
        {"input": 0},
    )
    assert tuples(table.read()) == [(1, "good")]
    assert tuples(table.read(table.version(1))) == [(1, "bad")]


def test_replace_preserves_column_tags(table, frame):
    table.replace(frame([(1, "a")], COLUMNS))
    table.tag("name", {"personal": ""})
    assert table.replace(frame([], COLUMNS)).tags == {"name": {"personal": ""}}
    with pytest.raises(SchemaError):
        table.tag("nickname", {"personal": ""})


def test_file_lookup_handles_special_characters_in_paths(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "data" / "my shop+50%" / "things"))
    version = table.append(frame([(1, "a b:c"), (2, "d")], COLUMNS), files_by="name")
    matching_files = table.files_holding(version, lambda df: df.filter("id = 1"))
    assert list(map(file_group, matching_files)) == ["a b:c"]
    assert tuples(table.read(version, matching_files)) == [(1, "a b:c")]


def test_version_metadata_lists_only_folders_and_removed_files(spark, table):
    previous = table.append(spark.range(30, numPartitions=30))
    removed_file, *retained_files = sorted(table.files(previous))
    latest = table.commit(
        table.draft(
            previous, "UPDATE", spark.range(5, numPartitions=5), replaces=[removed_file]
        )
    )
    (new_folder,) = latest.folders.keys() - previous.folders.keys()
    assert (
        Path(table.path, "versions", "0000000001.json").read_text().count(".parquet")
        == 1
    )
    reopened = Table(spark, table.path)
    assert reopened.paths(latest) == sorted([new_folder, *retained_files])
    assert (reopened.paths(latest, previous), reopened.paths(previous, latest)) == (
        [new_folder],
        [removed_file],
    )
    assert (latest.file_count, latest.size_in_bytes) == (
        34,
        sum(reopened.files(latest).values()),
    )


def test_discard_never_deletes_files_from_previous_run(spark, table, frame):
    version = table.replace(frame([(1, "a")], COLUMNS))
    assert (
        Table(spark, table.path).discard([*version.folders, *table.files(version)])
        == set()
    )
    assert tuples(table.read()) == [(1, "a")]
