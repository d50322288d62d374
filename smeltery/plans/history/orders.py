"""Order status transitions between nightly extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, lag

from smeltery.functions.text import folded
from smeltery.operators.dedup import keep_greatest
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.orders import HEADER_PRECEDENCE


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration in days of each status transition, ignoring case and surrounding whitespace."""
    raw_orders = open_silver(spark, data_dir).raw("orders")
    extracts = keep_greatest(
        raw_orders, ["order_id", "extract_date"], HEADER_PRECEDENCE
    )
    # After deduplication each order has at most one row per extract, so no order can skew the window.
    order_window = Window.partitionBy("order_id").orderBy("extract_date")
    status_pairs = extracts.select(
        lag(folded("status")).over(order_window).alias("from_status"),
        folded("status").alias("to_status"),
        datediff("extract_date", lag("extract_date").over(order_window)).alias("days"),
    )
    transitions = status_pairs.filter(
        "days IS NOT NULL AND NOT from_status <=> to_status"
    )
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"),
        avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
