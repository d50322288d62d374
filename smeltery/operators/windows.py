"""Skew-resistant window functions that spread each hot key across tasks.

A standard window function sorts all rows of a key in a single task. Here a hot key is range-partitioned
into slices that are processed in parallel. Each slice is also aggregated to one summary row, and a
small window over those summaries carries values over from the preceding or following slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from smeltery.operators.joins import lookup
from smeltery.sizing import get_shuffle_partitions
from smeltery.sources.scratch import materialize

# A task sorts this many rows in well under a second, so keys with fewer rows are never worth slicing.
MIN_SLICE_ROWS = 50_000


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four parts so that it can run over slices."""

    within: Column
    """The partial result within a single slice."""
    summary: Column
    """The aggregate that summarizes a slice."""
    across: Callable[[Column], Column]
    """Computes a slice's carry-over value from the summaries of the key's other slices."""
    combine: Callable[[Column, Column], Column]
    """Combines ``within`` and ``across`` into the final result."""


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and ordered by one column, nulls first.

    ``slice_no`` must be non-decreasing in each key's sort order. It is null for keys that are not sliced.
    """

    keys: Sequence[str]
    order: str
    slice_no: Column

    def with_columns(
        self, rows: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function."""
        sliced_df = rows.withColumn("_slice", self.slice_no)
        slice_keys = [*self.keys, "_slice"]
        carryover_df = (
            sliced_df.filter(isnotnull("_slice"))
            .groupBy(*slice_keys)
            .agg(*(func.summary.alias(name) for name, func in window_funcs.items()))
            .select(
                *slice_keys,
                *(
                    func.across(col(name)).alias(f"_carried_{name}")
                    for name, func in window_funcs.items()
                ),
            )
        )
        result_columns = (
            func.combine(func.within, col(f"_carried_{name}")).alias(name)
            for name, func in window_funcs.items()
        )
        return sliced_df.join(carryover_df, slice_keys, "left").select(
            *rows.columns, *result_columns
        )

    def previous(self, value: Column) -> SlicedWindowFunction:
        """Return the previous row's value (``lag``). Values must not be null, and the order must have no ties."""
        last_value = F.max(struct(self.order, value.alias("value")))["value"]
        return SlicedWindowFunction(
            lag(value).over(self._rows),
            last_value,
            lambda summary: lag(summary).over(self._slices),
            coalesce,
        )

    def following(self, value: Column) -> SlicedWindowFunction:
        """Return the next row's value (``lead``), with the same requirements as :meth:`previous`."""
        first_value = F.min(struct(self.order, value.alias("value")))["value"]
        return SlicedWindowFunction(
            lead(value).over(self._rows),
            first_value,
            lambda summary: lead(summary).over(self._slices),
            coalesce,
        )

    def running_sum(self, value: Column) -> SlicedWindowFunction:
        """Return the cumulative sum of non-null values through the current row, including ties."""
        return self._running(
            F.sum,
            value,
            lambda partial_sum, carryover: partial_sum + coalesce(carryover, lit(0)),
        )

    def running_max(self, value: Column) -> SlicedWindowFunction:
        """Return the cumulative maximum through the current row, including ties."""
        return self._running(F.max, value, greatest)

    def _running(
        self,
        agg_func: Callable,
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> SlicedWindowFunction:
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        within = agg_func(value).over(self._rows)
        return SlicedWindowFunction(
            within,
            agg_func(value),
            lambda summary: agg_func(summary).over(preceding_slices),
            combine,
        )

    @property
    def _rows(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(self.order)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def hot_key_slices(
    rows: DataFrame, key: str, order_col: str, min_slice_rows: int = MIN_SLICE_ROWS
) -> Column:
    """Build a ``slice_no`` that splits each key larger than an average partition at quantiles of ``order_col``.

    The numbers of hot keys and of boundaries are both limited by the shuffle partition count. Slicing
    affects only parallelism, never results, so ``rows`` may be a cheaper approximation of the real input.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    skew_threshold = greatest(
        rows.agg(count("*") / num_partitions).scalar(), lit(min_slice_rows)
    )
    hot_key_counts = dict(
        rows.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    )
    if not hot_key_counts:
        return lit(None).cast("int")

    is_hot = col(key).isin(*hot_key_counts)
    num_slices = min(
        num_partitions, math.ceil(sum(hot_key_counts.values()) / min_slice_rows)
    )
    quantiles = percentile_approx(
        order_col,
        [i / num_slices for i in range(1, num_slices)],
        max(10 * num_slices, 1000),
    )
    # Collect as strings so that timestamps are not converted to the Python process's time zone.
    boundary_values = (
        rows.filter(is_hot).agg(quantiles.cast("array<string>")).first()[0] or []
    )
    boundaries = lit(boundary_values).cast(f"array<{dict(rows.dtypes)[order_col]}>")

    def binary_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= col(order_col), index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(num_slices.bit_length()))]
    return when(is_hot, aggregate(lit(steps), lit(0), binary_search))


def as_of(
    rows: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """As-of join each row to the maximum ``state_col`` of its key at or before the row's ``time_col``.

    ``states_df`` must have the three named columns; a state with a null time applies from the beginning. Rows
    with a null key or time get null. Both sides are sorted into one timeline, so the cost grows with the sum
    of their sizes rather than the product, as in a range join. The timeline is deduplicated by key and time
    because slicing cannot split ties. The states are then joined back to the rows, as a join can split them.
    """
    combined_df = (
        rows.select(key, time_col)
        .dropna()
        .unionByName(
            states_df.select(key, time_col, state_col), allowMissingColumns=True
        )
    )
    timeline_df = materialize(
        combined_df.groupBy(key, time_col).agg(F.max(state_col).alias("_change"))
    )
    window = SlicedWindow(
        [key], time_col, hot_key_slices(timeline_df, key, time_col, min_slice_rows)
    )
    as_of_df = window.with_columns(
        timeline_df, **{state_col: window.running_max(col("_change"))}
    )
    return lookup(rows, as_of_df.drop("_change"), key, time_col)


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by a numeric column, descending. Ties share a rank and leave a gap; nulls get a null rank.

    Ties are counted before sorting. Distinct values are sliced on a logarithmic scale in
    steps of 0.1 percent, which covers the full decimal range with fewer than 200,000 slices.
    """
    counts_df = (
        rows.filter(isnotnull(value_col))
        .groupBy(value_col)
        .agg(count("*").alias("_ties"))
    )
    counts_df = counts_df.withColumn("_descending", -col(value_col))
    window = SlicedWindow(
        [],
        "_descending",
        expr("floor(sign(_descending) * log1p(abs(_descending)) * 1000)"),
    )
    cumulative_df = window.with_columns(
        counts_df, _reached=window.running_sum(col("_ties"))
    )
    return lookup(
        rows,
        cumulative_df.select(value_col, expr("_reached - _ties + 1").alias(rank_col)),
        value_col,
    )
