"""Exact item co-occurrence counts, without enumerating all pairs in the largest baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    posexplode,
    size,
    sort_array,
)

from smeltery.operators.dedup import top_n_per_key
from smeltery.operators.joins import lookup, anti_join
from smeltery.sizing import get_shuffle_partitions
from smeltery.sources.scratch import materialize

# Target number of items per block during pair generation. Larger baskets are treated as bulk baskets.
BLOCK_ITEMS = 256


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` found in at least ``min_baskets`` baskets, with the count as ``shared``.

    ``basket_items`` has one row per ``basket`` and ``item``, without nulls, and should be cheap to rescan.
    Infrequent items are pruned before pairing.

    A pair that shares n baskets is still found when each item skips its n - 1 largest baskets (prefix
    filtering; Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
    Each item's largest bulk baskets are therefore deferred, and the very largest generate no candidates.
    Deferred baskets are then counted for the remaining candidates by lookups, which keeps counts exact.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    bulk_sizes = materialize(basket_sizes.filter(col("size") > block_size))
    infrequent_items = (
        basket_items.groupBy("item").count().filter(col("count") < min_baskets)
    )
    regular_items = anti_join(
        anti_join(basket_items, bulk_sizes, "basket"), infrequent_items, "item"
    )
    regular_pairs = _pairs_in_blocks(_collect_item_blocks(regular_items, "basket"))
    if bulk_sizes.isEmpty():
        return _count_pairs(regular_pairs).filter(col("shared") >= min_baskets)

    bulk_items = materialize(
        lookup(basket_items, bulk_sizes, "basket")
        .filter("size IS NOT NULL")
        .hint("rebalance")
    )
    deferred = top_n_per_key(
        bulk_items, ["item"], [desc("size"), asc("basket")], min_baskets - 1, "place"
    )
    bulk_pairs = _generate_bulk_basket_pairs(
        anti_join(bulk_items, deferred, "basket", "item"), block_size
    )
    candidates = _count_pairs(regular_pairs.unionByName(bulk_pairs))
    return _add_deferred_basket_counts(
        candidates, deferred, bulk_items, min_baskets
    ).filter(col("shared") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))


def _collect_item_blocks(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_in_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("place", "item_a"))
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _generate_bulk_basket_pairs(bulk_items: DataFrame, block_size: int) -> DataFrame:
    """Generate candidate pairs from bulk baskets, hashing each basket into blocks to spread it across tasks."""
    block_id = expr(f"pmod(xxhash64(item), ceil(size / {block_size}))")
    blocks = _collect_item_blocks(
        bulk_items.withColumn("block", block_id), "basket", "block"
    )
    replicated_blocks = blocks.filter("block > 0").selectExpr(
        "basket", "items AS others", "explode(sequence(0, block - 1)) AS block"
    )
    # Each block pair is a small row that is expensive to explode, so partition by row count rather than size.
    cross_block_pairs = (
        blocks.join(replicated_blocks, ["basket", "block"])
        .repartition(get_shuffle_partitions(bulk_items.sparkSession))
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
    return _pairs_in_blocks(blocks).unionByName(cross_block_pairs)


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred: DataFrame, bulk_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each candidate's count the baskets that contain both items and were deferred for either one."""
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("baskets")
    )
    for side in "ab":
        candidates = lookup(
            candidates,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
        )
    candidate_baskets = (
        candidates.withColumn(
            "open",
            expr("array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"),
        )
        .filter(col("shared") + size("open") >= min_baskets)
        .select("item_a", "item_b", "shared", explode_outer("open").alias("basket"))
    )
    for side in "ab":
        membership = bulk_items.selectExpr(
            "basket", f"item AS item_{side}", f"true AS holds_{side}"
        )
        candidate_baskets = lookup(
            candidate_baskets, membership, "basket", f"item_{side}"
        )
    return candidate_baskets.groupBy("item_a", "item_b").agg(
        expr("max(shared) + count_if(holds_a AND holds_b) AS shared")
    )
