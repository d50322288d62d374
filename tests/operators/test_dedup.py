from pyspark.sql.functions import asc, desc

from smeltery.operators.dedup import (
    keep_greatest,
    keep_least,
    find_duplicate_keys,
    top_n_per_key,
)
from tests.comparison import tuples

SCHEMA = "note string, id int, size int"
ROWS = [
    ("z", 1, None),
    ("b", 1, 2),
    ("a", 1, 2),
    ("c", 1, 5),
    ("d", 1, 5),
    ("e", None, 1),
    ("f", None, 3),
    (None, 2, None),
]


def test_keep_greatest_returns_full_row_and_ranks_nulls_last(frame):
    deduped_df = keep_greatest(frame(ROWS, SCHEMA), ["id"], ["size"])
    assert tuples(deduped_df) == [(None, 2, None), ("d", 1, 5), ("f", None, 3)]


def test_keep_least_returns_full_row_and_ranks_nulls_last(frame):
    deduped_df = keep_least(frame(ROWS, SCHEMA), ["id"], ["size", "note"])
    assert tuples(deduped_df) == [(None, 2, None), ("a", 1, 2), ("e", None, 1)]


def test_strings_are_compared_by_code_point(frame):
    df = frame(
        [(1, "\U0001f600"), (1, "～"), (1, "a"), (1, "Z")], "id int, text string"
    )
    assert tuples(keep_least(df, ["id"])) == [(1, "Z")]
    assert tuples(keep_greatest(df, ["id"], ["text"])) == [(1, "\U0001f600")]


def test_top_n_per_key_assigns_unique_row_numbers(frame):
    top_df = top_n_per_key(
        frame(ROWS, SCHEMA).filter("id = 1"),
        ["id"],
        [desc("size"), asc("note")],
        3,
        "place",
    )
    assert tuples(top_df, "place", "note") == [(1, "c"), (2, "d"), (3, "a")]


def test_find_duplicate_keys_ignores_null_keys(frame):
    assert tuples(find_duplicate_keys(frame(ROWS, SCHEMA), ["id"])) == [(1, 5)]
