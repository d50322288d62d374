import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from smeltery.operators.windows import (
    SlicedWindow,
    as_of,
    hot_key_slices,
    rank_descending,
)
from tests.comparison import assert_same_rows, tuples


@pytest.fixture
def skewed(frame):
    rng = random.Random(8)
    keys = ["hot"] * 6 + ["warm"] * 3 + ["a", "b", None]
    rows = [
        (rng.choice(keys), position, rng.randrange(-9, 99)) for position in range(400)
    ]
    return frame([("hot", None, 1), *rows], "key string, place int, value int")


def test_only_hot_keys_are_split_into_balanced_slices(skewed):
    sliced_df = skewed.withColumn(
        "slice", hot_key_slices(skewed, "key", "place", min_slice_rows=10)
    )
    slice_counts = (
        sliced_df.filter("slice IS NOT NULL").groupBy("key", "slice").count().collect()
    )
    assert {row["key"] for row in slice_counts} == {"hot", "warm"}
    assert max(row["count"] for row in slice_counts) <= 400 / 8


@pytest.mark.parametrize("min_slice_rows", [10, 1000], ids=["sliced", "whole"])
def test_sliced_window_matches_native_window(skewed, min_slice_rows):
    value = col("value")
    native_window = Window.partitionBy("key").orderBy("place")
    window = SlicedWindow(
        ["key"], "place", hot_key_slices(skewed, "key", "place", min_slice_rows)
    )
    scans = {
        lag: window.previous,
        lead: window.following,
        F.sum: window.running_sum,
        F.max: window.running_max,
    }
    assert_same_rows(
        window.with_columns(
            skewed,
            **{function.__name__: scan(value) for function, scan in scans.items()},
        ),
        skewed.withColumns(
            {
                function.__name__: function(value).over(native_window)
                for function in scans
            }
        ),
    )


def test_as_of_join_matches_brute_force_lookup(skewed, frame):
    rng = random.Random(9)
    change_points = [
        (rng.choice(["hot", "warm", "a", None]), rng.randrange(400)) for _ in range(60)
    ]
    states = [
        ("hot", None, -1),
        *((key, pos, pos + rng.randrange(80)) for key, pos in change_points),
    ]

    def get_state_at(key, pos):
        if key is None or pos is None:
            return None
        return max(
            (
                state
                for k, valid_from, state in states
                if k == key and (valid_from or 0) <= pos
            ),
            default=None,
        )

    df = as_of(
        skewed,
        frame(states, "key string, place int, state int"),
        "key",
        "place",
        "state",
        min_slice_rows=10,
    )
    assert tuples(df) == [
        (key, pos, value, get_state_at(key, pos)) for key, pos, value in tuples(skewed)
    ]


def test_rank_equals_one_plus_count_of_greater_values(frame):
    rng = random.Random(10)
    cents = [
        0,
        0,
        1,
        -1,
        10**30,
        10**30 + 1,
        -(10**30),
        *(rng.randrange(99_900, 100_300) for _ in range(300)),
    ]
    values = [Decimal(f"{amount}E-2") for amount in cents]
    ranked_df = rank_descending(
        frame([(value,) for value in [None, *values]], "value decimal(38,2)"),
        "value",
        "rank",
    )
    expected = [
        (value, 1 + sum(other > value for other in values)) for value in sorted(values)
    ]
    assert tuples(ranked_df) == [(None, None), *expected]
