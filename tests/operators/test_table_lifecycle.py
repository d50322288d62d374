"""Apply every write operation in random order and check each table version against an in-memory model."""

import random

import pytest
from pyspark.sql.functions import col

from smeltery.operators.changes import find_changed_groups
from smeltery.operators.maintenance import compact
from smeltery.operators.merge import delete_matching, merge, update, update_from
from smeltery.session import temporary_settings
from smeltery.sources.table import Table
from tests.comparison import tuples

SCHEMA = "id int, day int"


@pytest.mark.parametrize(("seed", "broadcast_threshold"), [(1, "1m"), (2, "-1")])
def test_every_version_matches_reference_model(
    spark, frame, tmp_path, seed, broadcast_threshold
):
    rng = random.Random(seed)
    table = Table(spark, str(tmp_path / "things"), cluster_by=["day"], sort_by=["id"])
    state = {key: key % 8 or None for key in range(40)}
    snapshots = {
        table.append(frame(list(state.items()), SCHEMA), files_by="day").number: state
    }

    operations = [
        "merge",
        "merge",
        "merge",
        "correct",
        "postpone",
        "delete",
        "compact",
        "restore",
    ]
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        for operation in rng.sample(operations, len(operations)):
            batch = {
                key: rng.choice([None, 1, 2, 9]) for key in rng.sample(range(50), 4)
            }
            batch_df = frame(list(batch.items()), SCHEMA)
            if operation == "merge":
                merge(table, batch_df, ["id"])
                state = state | batch
            elif operation == "correct":
                update_from(table, batch_df, "id")
                state = {key: batch.get(key, day) for key, day in state.items()}
            elif operation == "postpone":
                update(table, col("day") == 2, {"day": col("day") + 1})
                state = {key: 3 if day == 2 else day for key, day in state.items()}
            elif operation == "delete":
                delete_matching(table, batch_df, "id")
                state = {key: day for key, day in state.items() if key not in batch}
            elif operation == "compact":
                compact(table)
            else:
                version_number = rng.choice(list(snapshots))
                table.restore(version_number)
                state = snapshots[version_number]
            snapshots[table.latest().number] = state

    reopened = Table(spark, table.path)
    assert {
        version.number: tuples(reopened.read(version))
        for version in reopened.versions()
    } == {
        version_number: sorted(snapshot.items())
        for version_number, snapshot in snapshots.items()
    }
    changed_df = find_changed_groups(
        reopened, reopened.version(0), reopened.latest(), "day", ["id", "day"]
    )
    assert {day for (day,) in changed_df.collect()} == {
        day for _, day in snapshots[0].items() ^ state.items()
    }
