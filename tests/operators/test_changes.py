import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from smeltery.operators.changes import (
    apply_change_log,
    change_feed,
    merge_scd2_snapshot,
    build_scd2_from_log,
    signed_changes,
    diff_snapshots,
    build_scd2_from_changes,
)
from tests.comparison import assert_same_rows, tuples

RNG = random.Random(11)
INITIAL = [(1, "a"), (2, None), (9, "untouched")]
LOG = [
    (
        RNG.choice([1, 1, 1, 2, 3, 4]),
        seq,
        seq // 3,
        RNG.random() < 0.2,
        RNG.choice(["a", "a", "b", None]),
    )
    for seq in range(200)
]
DAYS = [date(2026, 1, day) for day in (1, 8, 15, 22)]
# One character per snapshot: a space means the key is absent and "?" means its value is null.
SNAPSHOT_STATES_BY_KEY = {1: "aaaa", 2: "abba", 3: "a  a", 4: "  ??", 5: "?a  "}


@pytest.fixture
def initial(frame):
    return frame(INITIAL, "id int, name string")


@pytest.fixture
def log(frame):
    return frame(
        LOG[::-1] + LOG[::7], "id int, seq int, at int, deletes boolean, name string"
    )


@pytest.fixture
def snapshots(frame):
    rows = [
        (key, day, state)
        for key, states in SNAPSHOT_STATES_BY_KEY.items()
        for day, state in zip(DAYS, states, strict=True)
    ]
    return (
        frame(rows, "id int, day date, name string")
        .filter("name != ' '")
        .replace("?", None)
    )


def replayed_history() -> list[tuple]:
    versions = {key: [[name, None, None, None]] for key, name in INITIAL}
    for key, seq, event_time, is_delete, name in LOG:
        key_versions = versions.setdefault(key, [])
        is_open = key_versions and key_versions[-1][3] is None
        if is_open and not is_delete and key_versions[-1][0] == name:
            continue
        if is_open:
            key_versions[-1][3] = event_time
        if not is_delete:
            key_versions.append([name, seq, event_time, None])
    return [
        (key, number, *version)
        for key in sorted(versions)
        for number, version in enumerate(versions[key], 1)
    ]


@pytest.mark.parametrize("min_slice_rows", [5, 1000], ids=["sliced", "whole"])
def test_scd2_history_matches_log_replay(initial, log, min_slice_rows):
    history_df = build_scd2_from_log(
        initial, log, "id", ["name"], "seq", "at", col("deletes"), min_slice_rows
    )
    assert tuples(history_df.drop("end_seq", "deleted")) == replayed_history()
    log_events = {
        (seq, event_time, is_delete) for _, seq, event_time, is_delete, _ in LOG
    }
    assert set(tuples(history_df, "end_seq", "end_at", "deleted")) - log_events == {
        (None, None, None)
    }


def test_sliced_scd2_build_scans_log_once(spark, initial, log):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tracked_df = log.mapInArrow(count_rows, log.schema)
    build_scd2_from_log(
        initial,
        tracked_df,
        "id",
        ["name"],
        "seq",
        "at",
        col("deletes"),
        min_slice_rows=5,
    ).collect()
    assert rows_read.value == log.count()


def test_apply_change_log_matches_current_scd2_records(initial, log):
    expected = [
        (key, name) for key, _, name, *_, end_at in replayed_history() if end_at is None
    ]
    assert (
        tuples(
            apply_change_log(initial, log, "id", "seq", col("deletes")), "id", "name"
        )
        == expected
    )


def test_replaying_diffs_reconstructs_each_snapshot(snapshots):
    changes = tuples(diff_snapshots(snapshots, "id", "day"))
    snapshot_rows = tuples(snapshots)
    state = {}
    for snapshot_day in DAYS:
        for _, key, operation, name in (
            change for change in changes if change[0] == snapshot_day
        ):
            assert (operation == "INSERT") == (key not in state)
            if operation == "DELETE":
                assert state.pop(key) == name
            else:
                assert state.get(key, "absent") != name
                state[key] = name
        assert state == {
            key: name for key, day, name in snapshot_rows if day == snapshot_day
        }


def test_reinserted_key_or_reverted_value_opens_new_scd2_record(snapshots):
    history_df = build_scd2_from_changes(
        diff_snapshots(snapshots, "id", "day"), "id", "day"
    ).filter("id IN (1, 2, 3)")
    first_day, second_day, _, last_day = DAYS
    assert tuples(history_df, "id", "start_at", "end_at", "name") == [
        (1, first_day, None, "a"),
        (2, first_day, second_day, "a"),
        (2, second_day, last_day, "b"),
        (2, last_day, None, "a"),
        (3, first_day, second_day, "a"),
        (3, last_day, None, "a"),
    ]


def test_incremental_scd2_merge_matches_full_rebuild(table, snapshots):
    for day in [*DAYS, DAYS[1]]:
        merge_scd2_snapshot(
            table, snapshots.filter(col("day") == day).drop("day"), "id", day
        )
    assert table.latest().number == len(DAYS) - 1
    assert_same_rows(
        table.read(),
        build_scd2_from_changes(diff_snapshots(snapshots, "id", "day"), "id", "day"),
    )


def test_change_feed_and_signed_changes_between_versions(table, frame):
    old_version = table.replace(
        frame([(1, 10), (2, None), (3, 30)], "id int, size int")
    )
    new_version = table.replace(
        frame([(1, 10), (2, 25), (4, None)], "id int, size int")
    )
    assert tuples(change_feed(table, old_version, new_version, ["id"])) == [
        ("delete", 3, 30),
        ("insert", 4, None),
        ("update_after", 2, 25),
        ("update_before", 2, None),
    ]
    assert tuples(
        signed_changes(table, old_version, new_version).selectExpr(
            "sum(sign)", "sum(sign * size)"
        )
    ) == [(0, -5)]
