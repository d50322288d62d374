"""Updates and deletes on the fact table, each returning a summary of its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from smeltery.functions.text import folded
from smeltery.functions.totals import sum_money
from smeltery.operators.merge import delete_matching, update
from smeltery.plans.history.customers import IS_DELETE, latest_changes
from smeltery.plans.silver.fact import load_lines, new_fact_table
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize
from smeltery.sources.table import Table


def repair_channels(fact: Table) -> DataFrame:
    """Trim and lowercase channel labels where needed. Return totals per normalized channel."""
    before_df = fact.read()
    after_df = fact.read(
        update(
            fact, col("channel") != folded("channel"), {"channel": folded("channel")}
        )
    )
    # A normalized label never loses rows, so the increase in its count is the number of rows updated.
    channel_totals_df = _compare_totals(before_df, after_df, "channel").filter(
        "lines_after > 0"
    )
    return channel_totals_df.selectExpr(
        "channel",
        "lines_after AS line_items",
        "lines_after - lines_before AS updated_lines",
        "revenue_after AS revenue",
    )


def erase_closed_accounts(fact: Table, customer_changes_df: DataFrame) -> DataFrame:
    """Delete the lines of customers whose latest change is a delete. Return a summary per order date.

    The lines remain in Bronze and in earlier versions, so run this again after a full refresh of Silver.
    """
    before_df = fact.read()
    latest_changes_df = latest_changes(
        customer_changes_df.select("customer_id", "change_seq", "operation")
    )
    closed_accounts_df = materialize(
        latest_changes_df.filter(IS_DELETE).select("customer_id")
    )
    after_df = fact.read(delete_matching(fact, closed_accounts_df, "customer_id"))
    return _compare_totals(before_df, after_df, "order_date").selectExpr(
        "order_date",
        "lines_before",
        "lines_before - lines_after AS lines_deleted",
        "lines_after",
        "revenue_after",
    )


def _compare_totals(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    df = after_df.selectExpr(key, "true AS is_after", "line_total").union(
        before_df.selectExpr(key, "false", "NULL")
    )
    return df.groupBy(key).agg(
        expr("count_if(NOT is_after) AS lines_before"),
        expr("count_if(is_after) AS lines_after"),
        sum_money("line_total").alias("revenue_after"),
    )


def update_channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and normalize its channel labels in place."""
    fact = new_fact_table(spark)
    load_lines(fact, read_raw(spark, data_dir, "raw_order_items"))
    return repair_channels(fact)


def delete_closed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and delete the lines of accounts closed in the source system."""
    fact = new_fact_table(spark)
    load_lines(fact, read_raw(spark, data_dir, "raw_order_items"))
    return erase_closed_accounts(fact, read_raw(spark, data_dir, "customer_updates"))
