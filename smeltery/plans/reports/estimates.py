"""Approximate aggregations using bounded-size sketches to avoid a full sort or a count of every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    exists,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)

from smeltery.environment import Environment
from smeltery.operators.joins import lookup
from smeltery.operators.subtotals import subtotals
from smeltery.plans.access.audit import LOOK_BACK, deduplicate_events
from smeltery.plans.silver.layer import open_silver
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize_measured

# 2 ** 14 buckets give a standard error of 0.8 percent, in at most 16 KB per sketch.
SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
LINE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch stores doubles, which preserve cent precision for amounts below this limit.
DOUBLE_PRECISION_LIMIT = 10**13

PERIOD_LEVELS = {
    "month_category": ["order_month", "category_name"],
    "month": ["order_month"],
    "category": ["category_name"],
    "total": [],
}


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order and customer IDs per date and category."""
    return lines.groupBy("order_date", "category_name").agg(
        hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        # Add a prefix because the sketch ignores empty strings, which are valid customer IDs.
        hll_sketch_agg(concat(lit("#"), "customer_id"), SKETCH_BITS).alias("customers"),
    )


def distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_sketches` to estimate distinct orders and customers by month, category, both and overall."""
    return subtotals(
        sketches.withColumn("order_month", trunc("order_date", "month")),
        PERIOD_LEVELS,
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def line_total_quantiles(lines: DataFrame, group_column: str) -> DataFrame:
    """Return the line count and approximate ``line_total`` quantiles per group. Each quantile is an observed value."""
    sketch = percentile_approx(
        col("line_total").cast("double"),
        list(LINE_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    aggregated = lines.groupBy(group_column).agg(
        count("*").alias("line_items"), sketch.alias("estimates")
    )
    exceeds_precision = exists(
        "estimates", lambda value: F.abs(value) >= DOUBLE_PRECISION_LIMIT
    )
    groups, metrics = materialize_measured(
        aggregated, inexact=count_if(exceeds_precision)
    )
    estimates = {
        name: col("estimates")[index] for index, name in enumerate(LINE_QUANTILES)
    }
    if not metrics["inexact"]:
        amounts = (
            value.cast("decimal(28,2)").alias(name) for name, value in estimates.items()
        )
        return groups.select(group_column, "line_items", *amounts)

    # Recover the exact decimal for each double in a second pass. The struct makes the join key null-safe.
    join_key = struct(group_column).alias("key")
    candidates = lookup(
        lines.select(join_key, group_column, "line_total"),
        groups.select(join_key, "estimates"),
        "key",
    )
    total = col("line_total")
    amounts = (
        F.min(when(total.cast("double") == value, total)).alias(name)
        for name, value in estimates.items()
    )
    return candidates.groupBy(group_column).agg(
        count("*").alias("line_items"), *amounts
    )


def hot_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return the non-null values that occur in at least ``min_share`` of the rows, per string column.

    The first pass finds candidates using ``2 / min_share`` counters per column, with no false negatives.
    The second counts only those candidates to remove false positives.
    """
    candidates = df.stat.freqItems(list(columns), min_share / 2).first()
    # Null out non-candidates so they form one group and the total row count comes from the same pass.
    masked = df.withColumns(
        {
            name: when(col(name).isin(candidates[f"{name}_freqItems"]), col(name))
            for name in columns
        }
    )
    counts = (
        masked.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .count()
    )
    shares = counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    )
    frequent_keys = shares.filter(isnotnull("key_value") & (col("share") >= min_share))
    return frequent_keys.selectExpr("column_name", "key_value", "count AS approx_rows")


def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers over longer periods, since Gold's daily counts are not additive."""
    lines = open_silver(spark, data_dir).lines(
        "order_date", "category_name", "order_id", "customer_id"
    )
    sketches = daily_sketches(lines.filter("order_date IS NOT NULL"))
    return distinct_counts_by_period(
        Environment.scratch(spark).table("gold_daily_sketches").store(sketches)
    )


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line totals per category."""
    return line_total_quantiles(
        open_silver(spark, data_dir).lines("category_name", "line_total"),
        "category_name",
    )


def approx_audit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audit log latency per action and count the events that arrive too late for the lookback window."""
    events = deduplicate_events(
        read_raw(spark, data_dir, "audit_events"),
        "action_name",
        "event_time",
        "logged_at",
    )
    delays = events.selectExpr(
        "action_name",
        "bigint(floor(CAST(logged_at - event_time AS decimal(20,6)))) AS seconds",
    )
    quantiles = percentile_approx("seconds", [0.5, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("action_name").agg(
        count("*").alias("event_count"),
        count_if(col("seconds") > LOOK_BACK.total_seconds()).alias("over_15_minutes"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p99_seconds"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find product and customer IDs frequent enough in the order lines to skew a join or window."""
    return hot_keys(
        open_silver(spark, data_dir).raw("order_items"),
        ["product_id", "customer_id"],
        min_share,
    )
