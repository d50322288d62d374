import random
from collections import Counter
from itertools import combinations

import pytest

from smeltery.operators.baskets import frequent_pairs
from tests.comparison import tuples


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(3, 100), (3, 4), (2, 7), (1, 4)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    frame, min_baskets, block_items
):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 25, 25, 20, 12, 8, *[1, 2, 3, 4, 5] * 8]
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    baskets_df = frame(
        [(i, item) for i, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert tuples(frequent_pairs(baskets_df, min_baskets, block_items)) == expected


def test_counts_large_basket_without_enumerating_billions_of_pairs(spark, frame):
    small_baskets_df = frame(
        [(1, 5), (1, 6), (1, 7), (2, 5), (2, 6)], "basket bigint, item bigint"
    )
    baskets_df = small_baskets_df.union(spark.range(100_000).selectExpr("0", "id"))
    assert tuples(frequent_pairs(baskets_df, 3)) == [(5, 6, 3)]
