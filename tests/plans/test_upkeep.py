from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest

from smeltery.operators.maintenance import expire_versions
from smeltery.operators.merge import delete_matching
from smeltery.plans.upkeep.guards import append_valid_batches, merge_if_unique_keys
from smeltery.plans.upkeep.housekeeping import (
    compact_bronze_files,
    describe_expiry,
    expire_old_versions,
)
from smeltery.plans.upkeep.time_travel import (
    LOAD_TIMES,
    describe_history,
    read_timestamp_as_of,
    read_version_as_of,
    replay_loads,
)
from smeltery.sources.table import Table, UnknownVersionError
from smeltery.sources.versions import SchemaError
from smeltery.sql_specs import sql_spec
from tests.comparison import run_sql, tuples
from tests.tables import RAW_LINES_SCHEMA, raw_line


def test_strict_merge_requires_unique_source_keys(table, frame):
    initial_version = table.replace(frame([(1, "a")], "id int, name string"))
    duplicates_df = merge_if_unique_keys(
        table, frame([(1, "b"), (1, "b"), (2, "c")], "id int, name string"), ["id"]
    )
    assert (tuples(duplicates_df), table.latest()) == ([(1, 2, True)], initial_version)
    assert merge_if_unique_keys(
        table, frame([(2, "c")], "id int, name string"), ["id"]
    ).isEmpty()
    assert tuples(table.read()) == [(1, "a"), (2, "c")]


def test_type_mismatch_raises_before_batch_validation(table, frame):
    table.declare(frame([], "batch int, amount int").schema, required=["amount"])
    with pytest.raises(SchemaError):
        append_valid_batches(
            table, frame([(1, "5")], "batch int, amount string"), "batch"
        )


def test_compaction_report_shows_fewer_files(spark, odd_shop):
    daily_stats = compact_bronze_files(spark, odd_shop).collect()
    assert {(row.files_before, row.files_after) for row in daily_stats} == {
        (len(daily_stats), 1)
    }


def test_expiry_reclaims_old_versions_and_leaves_newer_ones_readable(spark, odd_shop):
    versions = expire_old_versions(spark, odd_shop).orderBy("version_no").collect()
    for version in versions:
        assert version.kept == (
            versions[-1].committed_at - version.committed_at <= timedelta(days=30)
        )
        assert (
            version.kept
            == (version.line_items is not None)
            == (version.bytes_reclaimed == 0)
        )
    totals = run_sql(sql_spec("current_lines"), odd_shop)["line_total"].to_pylist()
    assert [version.kept for version in versions] == [False, False, False, True, True]
    assert (versions[-1].line_items, versions[-1].revenue) == (len(totals), sum(totals))


def test_expiry_report_includes_undeleted_files_from_previous_run(spark, frame):
    fact = replay_loads(
        [frame([raw_line(quantity=quantity)], RAW_LINES_SCHEMA) for quantity in "12"],
        LOAD_TIMES,
    )
    size = fact.version(0).size_in_bytes
    reopened = Table(spark, fact.path)
    assert tuples(
        describe_expiry(reopened, expire_versions(reopened)).drop("committed_at")
    ) == [
        (0, False, None, None, 1, size),
        (1, True, 1, 20, 0, 0),
    ]


def test_history_scans_data_files_only_for_non_load_writes(frame):
    fact = replay_loads(
        [
            frame([raw_line(1), raw_line(2)], RAW_LINES_SCHEMA),
            frame([raw_line(2, quantity="3")], RAW_LINES_SCHEMA),
        ]
    )
    with mock.patch.object(fact, "read", side_effect=AssertionError):
        assert tuples(describe_history(fact), "total_rows", "revenue") == [
            (2, 20),
            (2, 40),
        ]
    delete_matching(fact, frame([(1,)], "order_id bigint"), "order_id")
    replay_loads([frame([raw_line(3)], RAW_LINES_SCHEMA)], fact=fact)
    assert tuples(describe_history(fact), "version_no", "total_rows", "revenue")[
        2:
    ] == [(2, 1, 30), (3, 2, 40)]


def test_expiry_of_empty_table_reclaims_no_files(spark, empty_shop):
    assert {
        version.files_reclaimed
        for version in expire_old_versions(spark, empty_shop).collect()
    } == {0}


def test_time_travel_before_first_export_returns_no_rows(spark, odd_shop):
    assert read_timestamp_as_of(
        spark, odd_shop, datetime(2020, 1, 1, tzinfo=UTC)
    ).isEmpty()


def test_time_travel_to_unknown_version_raises(spark, odd_shop):
    with pytest.raises(UnknownVersionError):
        read_version_as_of(spark, odd_shop, version_no=1, load_ends=())
