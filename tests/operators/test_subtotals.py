from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smeltery.operators.subtotals import subtotals
from tests.comparison import tuples

LEVELS = {"both": ["shop", "aisle"], "aisle": ["aisle"], "total": []}


def test_level_name_distinguishes_null_keys_from_subtotals(frame):
    df = frame(
        [("a", "x", 1), (None, "x", 2), (None, None, 4)],
        "shop string, aisle string, sold int",
    )
    assert tuples(subtotals(df, LEVELS, F.sum("sold"))) == [
        ("aisle", None, None, 4),
        ("aisle", None, "x", 3),
        ("both", None, None, 4),
        ("both", None, "x", 2),
        ("both", "a", "x", 1),
        ("total", None, None, 7),
    ]


def test_empty_input_produces_no_grand_total(frame):
    assert subtotals(
        frame([], "shop string, aisle string"), LEVELS, count("*")
    ).isEmpty()
