"""Deduplication by key, using an explicit ordering so that reruns keep the same row.

Each operator reduces its input both before and after the shuffle. A task therefore shuffles only its
top rows per key, regardless of how many duplicates the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``. Null is treated as a key value."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``by`` values per key, breaking ties on the other columns. Nulls rank last.

    Entire rows are compared, so select only the required columns first. ``aggregates`` are computed over all
    rows of each key and appended as columns.
    """
    sort_cols = [*by, *(name for name in rows.columns if name not in (*keys, *by))]
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = rows.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_best"), *agg_exprs
    )
    return aggregated.selectExpr(
        *(f"`{name}`" if name in keys else f"_best.`{name}`" for name in rows.columns),
        *aggregates,
    )


def keep_least(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the row with the smallest ``by`` values (default: all non-key columns) per key. Nulls rank last."""
    by = by or [name for name in rows.columns if name not in keys]
    return top_n_per_key(
        rows, keys, [asc_nulls_last(name) for name in by], 1, "_rank"
    ).drop("_rank")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Keys containing nulls are ignored."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
