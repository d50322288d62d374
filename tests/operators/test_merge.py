import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, upper

from smeltery.operators.merge import (
    MergeKeyError,
    SourceTransforms,
    delete_matching,
    draft_merge,
    merge,
    find_merge_conflicts,
    replace_where,
    update,
    update_from,
)
from smeltery.session import temporary_settings
from smeltery.sources.versions import SchemaError
from tests.comparison import tuples

SCHEMA = "id int, name string"


@pytest.fixture
def filled(table, frame):
    """Return a table with ids 1, 2 and 3, each in a separate data file."""
    table.append(
        frame([(1, "a"), (2, "b"), (3, None)], SCHEMA).repartitionByRange(3, "id")
    )
    return table


@pytest.mark.parametrize("search_files", [False, True])
def test_merge_upserts_without_deleting(filled, frame, search_files):
    merged = merge(
        filled,
        frame([(2, None), (3, "c"), (4, "d")], SCHEMA),
        ["id"],
        search_files=search_files,
    )
    assert tuples(filled.read()) == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    assert (merged.counts["inserted"], merged.counts["updated"]) == (1, 2)


@pytest.mark.parametrize(("ids", "untouched"), [([1, 3], 1), ([9], 3), ([], 3)])
def test_merge_rewrites_only_files_with_matching_keys(filled, frame, ids, untouched):
    before = filled.latest()
    after = merge(filled, frame([(key, "new") for key in ids], SCHEMA), ["id"])
    assert len(filled.files(before).keys() & filled.files(after).keys()) == untouched
    assert tuples(filled.read(), "id") == [(key,) for key in sorted({1, 2, 3, *ids})]


@pytest.mark.parametrize(
    "ids", [[1, 1], [7, 7], [None]], ids=["matched twice", "inserted twice", "null"]
)
def test_merge_fails_atomically_on_duplicate_or_null_source_keys(filled, frame, ids):
    before = filled.latest()
    with pytest.raises(MergeKeyError):
        merge(filled, frame([(key, "x") for key in [2, *ids]], SCHEMA), ["id"])
    assert filled.latest() == before


def test_merge_passes_signed_changes_to_callback(filled, frame):
    changes = []
    source_df = frame([(1, "a"), (2, "new"), (4, "d")], SCHEMA)
    merge(
        filled,
        source_df,
        ["id"],
        on_changes=lambda changes_df: changes.extend(tuples(changes_df)),
    )
    assert changes == [(2, "b", -1), (2, "new", 1), (4, "d", 1)]


def test_merge_cleans_up_materialized_source(filled, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "smeltery.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    merge(filled, frame([(1, "new")], SCHEMA), ["id"])
    assert not list((tmp_path / "shared").iterdir())


def test_initial_load_rejects_duplicate_keys(table, frame):
    with pytest.raises(MergeKeyError):
        merge(table, frame([(1, "a"), (1, "a")], SCHEMA), ["id"])
    assert not table.latest().exists


def test_find_merge_conflicts_returns_duplicate_keys(filled, frame):
    source_df = frame(
        [(1, "x"), (1, "y"), (2, "z"), (7, "x"), (7, "x"), (7, "x")], SCHEMA
    )
    assert tuples(find_merge_conflicts(filled, source_df, ["id"])) == [
        (1, 2, True),
        (7, 3, False),
    ]


def test_uncommitted_merge_is_invisible_and_can_be_retried(filled, frame):
    source_df = frame([(1, "new")], SCHEMA)
    draft_merge(filled, source_df, ["id"])
    assert tuples(filled.read()) == [(1, "a"), (2, "b"), (3, None)]
    merge(filled, source_df, ["id"])
    assert tuples(filled.read()) == [(1, "new"), (2, "b"), (3, None)]


def test_schema_evolution_requires_allow_new_columns(filled, frame):
    source_df = frame([(1, "a", "gold")], "id int, name string, tier string")
    with pytest.raises(SchemaError):
        merge(filled, source_df, ["id"])
    merge(filled, source_df, ["id"], allow_new_columns=True)
    assert tuples(filled.read()) == [(1, "a", "gold"), (2, "b", None), (3, None, None)]


def test_merge_with_precedence_is_order_independent_and_idempotent(table, frame):
    rng = random.Random(2)
    batches = [
        [(key, rng.choice([None, 1, 2, 3])) for key in rng.sample(range(30), 18)]
        for _ in range(3)
    ]
    for batch_index in (2, 0, 1, 0):
        merge(
            table,
            frame(batches[batch_index], "id int, revision int"),
            ["id"],
            precedence=["revision"],
        )
    latest_revisions = dict(sorted(sum(batches, []), key=lambda row: row[1] or 0))
    assert tuples(table.read()) == sorted(latest_revisions.items())


def test_update_changes_only_matching_rows_and_skips_commit_if_none_match(filled):
    before = filled.latest()
    updated = update(
        filled, col("name") == "a", {"name": upper("name"), "id": col("id") + 10}
    )
    assert tuples(filled.read()) == [(2, "b"), (3, None), (11, "A")]
    assert len(filled.files(before).keys() & filled.files(updated).keys()) == 2
    assert update(filled, col("name") == "a", {"name": lit("x")}) == updated


def test_update_rejects_column_type_change(filled):
    with pytest.raises(SchemaError):
        update(filled, lit(True), {"id": lit(0.5)})


def test_update_from_applies_null_values_and_does_not_insert(filled, frame):
    update_from(filled, frame([(1, None), (3, "c"), (4, "d")], SCHEMA), "id")
    assert tuples(filled.read()) == [(1, None), (2, "b"), (3, "c")]


def test_delete_matching_ignores_null_keys(filled, frame):
    delete_matching(filled, frame([("a",), ("a",), (None,)], "name string"), "name")
    assert tuples(filled.read()) == [(2, "b"), (3, None)]


def test_replace_where_keeps_rows_when_predicate_is_null(table, frame):
    table.replace(frame([(1, "a"), (2, "b"), (3, None)], SCHEMA).coalesce(1))
    replace_where(table, col("name") == "a", frame([(8, "a"), (9, "a")], SCHEMA))
    assert tuples(table.read()) == [(2, "b"), (3, None), (8, "a"), (9, "a")]


def test_merge_without_file_pruning_rewrites_only_changed_files_but_counts_all_matches(
    filled, frame
):
    source_df = frame([(1, "a"), (2, "new"), (3, None), (4, "d")], SCHEMA)
    before = filled.latest()
    first_merge, second_merge = (
        merge(filled, source_df, ["id"], search_files=False) for _ in range(2)
    )
    assert len(filled.files(before).keys() & filled.files(first_merge).keys()) == 2
    assert filled.files(second_merge) == filled.files(first_merge)
    assert first_merge.counts == {
        "written": 2,
        "inserted": 1,
        "updated": 3,
        "bad_keys": 0,
    }
    assert second_merge.counts == {
        "written": 0,
        "inserted": 0,
        "updated": 4,
        "bad_keys": 0,
    }
    assert tuples(filled.read()) == tuples(source_df)


@pytest.mark.parametrize("search_files", [False, True])
def test_merge_preserves_duplicate_and_null_target_keys(table, frame, search_files):
    table.declare(frame([], SCHEMA).schema, required=["name"])
    table.append(
        frame(
            [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")], SCHEMA
        ).coalesce(1)
    )
    merged = merge(table, frame([(1, "b")], SCHEMA), ["id"], search_files=search_files)
    assert tuples(table.read()) == [
        (None, "d"),
        (1, "b"),
        (1, "b"),
        (1, "b"),
        (2, "c"),
        (2, "c"),
    ]
    assert merged.counts["updated"] == 3


def test_merge_without_file_pruning_rejects_duplicate_keys_in_unchanged_rows(
    filled, frame
):
    with pytest.raises(MergeKeyError):
        merge(filled, frame([(1, "a"), (1, "a")], SCHEMA), ["id"], search_files=False)


def test_initial_load_with_change_callback_evaluates_source_once(spark, table):
    rows_computed = spark.sparkContext.accumulator(0)
    changes = []

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    source_df = (
        spark.range(10, numPartitions=1)
        .mapInArrow(count_rows, "id bigint")
        .withColumn("name", lit("a"))
    )
    merge(
        table,
        source_df,
        ["id"],
        on_changes=lambda changes_df: changes.extend(tuples(changes_df)),
    )
    assert rows_computed.value == len(changes) == table.read().count() == 10


@pytest.mark.parametrize(
    ("scanned", "untouched"), [([2, 4], 2), ([2, 2, 3, 4, 9, None], 1)]
)
def test_key_scan_can_be_superset_of_source_keys(filled, frame, scanned, untouched):
    before = filled.latest()
    keys_df = frame([(key,) for key in scanned], "id int")
    merged = merge(
        filled, frame([(2, "new"), (4, "d")], SCHEMA), ["id"], key_scan=keys_df
    )
    assert tuples(filled.read()) == [(1, "a"), (2, "new"), (3, None), (4, "d")]
    assert (merged.counts["inserted"], merged.counts["updated"]) == (1, 1)
    assert len(filled.files(before).keys() & filled.files(merged).keys()) == untouched


@pytest.mark.parametrize(
    "ids", [[1, 1], [7, 7], [None]], ids=["matched twice", "inserted twice", "null"]
)
def test_merge_with_key_scan_rejects_duplicate_or_null_source_keys(filled, frame, ids):
    source_df = frame([(key, "x") for key in ids], SCHEMA)
    with pytest.raises(MergeKeyError):
        merge(filled, source_df, ["id"], key_scan=source_df)


def test_initial_load_reports_changes_without_shuffle(spark, table):
    source_df = spark.range(100).withColumn("name", lit("a"))
    partition_ids = []

    def record_partition_ids(df):
        partition_ids.extend(
            row.task
            for row in df.withColumn("task", spark_partition_id())
            .orderBy("id")
            .collect()
        )

    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        merge(
            table,
            source_df.repartitionByRange(4, "id"),
            ["id"],
            on_changes=record_partition_ids,
        )
    assert len(partition_ids) == 100
    assert len(list(groupby(partition_ids))) == len(set(partition_ids)) == 4


@pytest.mark.parametrize("ids", [[1, 1], [None]], ids=["twice", "null"])
def test_initial_load_with_change_callback_rejects_duplicate_or_null_keys(
    table, frame, ids
):
    with pytest.raises(MergeKeyError):
        merge(
            table,
            frame([(key, "x") for key in [2, *ids]], SCHEMA),
            ["id"],
            on_changes=tuples,
        )
    assert not table.latest().exists


def named(rows):
    return rows.filter("name IS NOT NULL")


GREATEST_NAME = SourceTransforms(
    lambda rows: named(rows).groupBy("id").agg(F.max("name").alias("name")), named
)


@pytest.mark.parametrize(
    ("threshold", "search_files"),
    [("10m", True), ("24", True), ("-1", True), ("10m", False)],
)
def test_source_transforms_handle_duplicate_existing_and_new_keys(
    spark, table, frame, threshold, search_files
):
    first_batch = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (9, None), (None, None)]
    second_batch = [
        (1, "new"),
        (2, "x"),
        (2, "y"),
        (3, None),
        (4, "d"),
        (5, "e"),
        (5, "f"),
        (6, "g"),
        (6, None),
    ]
    options = {"recipe": GREATEST_NAME, "search_files": search_files}
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        versions = [
            merge(table, frame(rows, SCHEMA), ["id"], **options)
            for rows in (first_batch, second_batch)
        ]
    assert tuples(table.read(versions[0])) == [(1, "a"), (2, "b"), (3, "c")]
    assert tuples(table.read()) == [
        (1, "new"),
        (2, "y"),
        (3, "c"),
        (4, "d"),
        (5, "f"),
        (6, "g"),
    ]
    assert [
        (version.counts["inserted"], version.counts["updated"]) for version in versions
    ] == [(3, 0), (3, 2)]


def test_merge_with_source_transforms_rejects_null_key(filled, frame):
    with pytest.raises(MergeKeyError):
        merge(filled, frame([(None, "x")], SCHEMA), ["id"], recipe=GREATEST_NAME)
