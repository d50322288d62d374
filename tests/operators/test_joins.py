import pytest

from smeltery.operators.joins import (
    many_to_many_join,
    lookup,
    left_join_lookup,
    matching,
    anti_join,
    sift,
)
from smeltery.session import temporary_settings
from tests.comparison import assert_same_rows, tuples


@pytest.fixture
def rows(frame):
    return frame([(1, "a"), (2, "a"), (3, "A"), (4, None)], "id int, code string")


@pytest.fixture
def options(frame):
    return frame([("a", "x"), ("a", "y"), (None, "z")], "code string, name string")


def test_lookup_preserves_all_rows_and_does_not_match_null_keys(rows, options):
    joined_df = lookup(rows, options.filter("name != 'y'"), "code")
    assert tuples(joined_df) == [
        (1, "a", "x"),
        (2, "a", "x"),
        (3, "A", None),
        (4, None, None),
    ]


def test_left_join_lookup_repeats_row_for_each_match(rows, options):
    joined_df = left_join_lookup(rows, options, "code")
    assert tuples(joined_df, "id", "name") == [
        (1, "x"),
        (1, "y"),
        (2, "x"),
        (2, "y"),
        (3, None),
        (4, None),
    ]


def test_semi_join_and_anti_join_are_complementary(rows, options):
    assert tuples(matching(rows, options, "code")) == [(1, "a"), (2, "a")]
    assert tuples(anti_join(rows, options, "code")) == [(3, "A"), (4, None)]


def test_many_to_many_join_matches_inner_join(spark):
    left_df = spark.range(60).selectExpr(
        "nullif(id DIV 25, 2) AS key", "id DIV 2 AS member"
    )
    right_df = spark.range(-9, 27).selectExpr(
        "nullif(floor(id / 25), -1) AS key", "id AS right"
    )
    assert_same_rows(
        many_to_many_join(left_df, right_df, "key", cell_rows=4),
        left_df.join(right_df, "key"),
    )


def test_lookup_supports_self_join_with_aggregate(rows):
    assert tuples(lookup(rows, rows.groupBy("code").count(), "code"), "count") == [
        (None,),
        (1,),
        (2,),
        (2,),
    ]


def test_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError, match="id"):
        lookup(rows, spark.range(3), "id")


def test_dense_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(60_000)
    keys_df = spark.range(0, 60_000, 10)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "24000"}):
        candidate_ids, unmatched_ids = (
            [row.id for row in split_df.collect()]
            for split_df in sift(df, keys_df, "id")
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(60_000))
    assert all(key % 10 for key in unmatched_ids)
    assert sum(key % 10 > 0 for key in candidate_ids) < 0.03 * 54_000
