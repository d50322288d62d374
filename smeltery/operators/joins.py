"""Joins that tolerate skewed keys.

No input table is given a broadcast hint. Spark broadcasts the lookup side while its size is below
``spark.sql.autoBroadcastJoinThreshold``. Above that, both sides are shuffled and adaptive query execution
(AQE) splits skewed partitions across tasks.

AQE can only split a join that reads directly from two shuffles. A side that was just deduplicated or
aggregated by the join key would reuse its partitioning instead, leaving the hot key in one task.
Adding a hash of the key to the join condition forces a new shuffle on both sides.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from smeltery.sizing import get_broadcast_threshold, get_shuffle_partitions

# Target rows per side in each grid cell of a salted join, giving about a million output rows per cell.
CELL_ROWS = 1000
# Size of one Bloom filter row: a 64-bit word and its index.
WORD_BYTES = 24
# Bits set per key within its word. With only one, the false positive rate grows linearly with the key count.
BITS_PER_KEY = 3


def lookup(rows: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left join a dimension that has one row per key. Null or unmatched keys get null dimension columns."""
    return _splittable_join(rows, dimension, keys, "left")


def left_join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a one-to-many lookup table, which must have few rows per key. Unmatched rows get nulls.

    With an inner join, Spark may broadcast ``rows`` instead, concentrating all output in the few tasks
    that scan the lookup table.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    values_by_key = lookup_df.groupBy(key).agg(
        collect_list(struct(*value_cols)).alias("_options")
    )
    return lookup(rows, values_by_key, key).select(
        *rows.columns, inline_outer("_options")
    )


def matching(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``others`` (left semi join). Null keys never match."""
    return _splittable_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``others``."""
    return _splittable_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def sift(rows: DataFrame, others: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``others`` and definite non-matches.

    Key hashes are broadcast as a Bloom filter sized to fit the broadcast threshold. Key types must match, and
    null is treated as a key value. More keys only add false positives, so the first result needs an exact join.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // WORD_BYTES
    if num_words < 1:
        return rows, rows.limit(0)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = broadcast(
        others.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to handle many rows on both sides.

    AQE detects skew by input size, so it would leave the much larger output of such a key to one task.
    Each hot key is instead salted into a grid: left rows are hashed to a grid row and replicated across
    its columns, and vice versa for right rows. The cells are then distributed across all tasks.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        expr(f"ceil(count_if(_left) / {cell_rows}) AS _rows"),
        expr(f"ceil(count_if(NOT _left) / {cell_rows}) AS _columns"),
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt_exprs = {
            salt_col: pmod(xxhash64(*df.columns), expr(f"coalesce({salt_col}s, 1)")),
            replica_col: expr(f"explode(sequence(0, coalesce({replica_col}s, 1) - 1))"),
        }
        salted = (
            lookup(df, grid_sizes.filter("_rows * _columns > 1"), key)
            .withColumns(salt_exprs)
            .drop("_rows", "_columns")
        )
        return salted.repartition(num_partitions, key, "_row", "_column")

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), [key, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def _splittable_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    """Equi-join on columns of the same name and type, allowing AQE to split skewed partitions."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides of the join differ in the type of {', '.join(mismatched_keys)}"
        )
    key_hash = F.hash(*keys)
    right_aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumn("_key_hash", key_hash).withColumnsRenamed(right_aliases)
    # Compute the hash inline to avoid shuffling an extra column with every row of the large side.
    hashes_match = key_hash == col("_key_hash")
    condition = (
        expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in right_aliases.items())
        )
        & hashes_match
    )
    return left.join(right, condition, how).drop("_key_hash", *right_aliases.values())
