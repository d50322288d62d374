"""Quarantine and reconciliation of raw order lines that do not reach the fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, expr, try_divide

from smeltery.environment import Environment
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import (
    ACCEPTED_CONDITION,
    LINE_KEY,
    clean_lines,
    rejected_lines,
    with_parsed_numbers,
)
from smeltery.sources.scratch import cached


def store_accepted_and_rejected(env: Environment, raw: DataFrame) -> DataFrame:
    """Write accepted and rejected rows to separate tables, and return the rejected rows."""
    with cached(with_parsed_numbers(raw)) as parsed:
        env.table("silver_accepted_order_items").replace(clean_lines(parsed))
        return env.table("silver_order_items_quarantine").store(rejected_lines(parsed))


def count_dropped_rows_per_day(raw: DataFrame) -> DataFrame:
    """Count raw rows, rejected rows and rows superseded by a duplicate or correction, per landing date."""
    flagged = with_parsed_numbers(raw).withColumn("accepted", expr(ACCEPTED_CONDITION))
    deliveries = flagged.groupBy(*LINE_KEY, "accepted", "landing_date").agg(
        count("*").alias("copies")
    )
    # Aggregation leaves at most one row per landing date in each window partition, so hot keys cannot cause skew.
    is_latest = col("landing_date") == F.max("landing_date").over(
        Window.partitionBy(*LINE_KEY, "accepted")
    )
    return (
        deliveries.withColumn("winners", is_latest.cast("int"))
        .groupBy("landing_date")
        .agg(
            expr("sum(copies) AS raw_rows"),
            expr("sum(IF(accepted, 0, copies)) AS rejected_rows"),
            expr("sum(IF(accepted, copies - winners, 0)) AS superseded_rows"),
        )
    )


def reconcile(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile daily raw row counts with dropped and loaded counts. Evaluating an unbalanced day raises an error."""
    loaded_counts = lines.groupBy("landing_date").agg(count("*").alias("loaded_rows"))
    daily_counts = (
        count_dropped_rows_per_day(raw)
        .join(loaded_counts, "landing_date", "full")
        .fillna(0)
    )
    is_balanced = expr("raw_rows = rejected_rows + superseded_rows + loaded_rows")
    error_message = expr("'the row counts do not balance on ' || landing_date")
    reconciled = daily_counts.filter(assert_true(is_balanced, error_message).isNull())
    return reconciled.withColumn("reject_rate", try_divide("rejected_rows", "raw_rows"))


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the order lines that Silver rejects, with raw values and rejection reasons for repair."""
    return store_accepted_and_rejected(
        Environment.scratch(spark), open_silver(spark, data_dir).raw("order_items")
    )


def reconcile_fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw order line as rejected, superseded or loaded, per daily file."""
    silver = open_silver(spark, data_dir)
    return reconcile(silver.raw("order_items"), silver.lines("landing_date"))
