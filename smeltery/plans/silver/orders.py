"""Order headers, deduplicated to the latest record per order."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.environment import Environment
from smeltery.operators.dedup import keep_greatest
from smeltery.sources.raw import read_raw

HEADER_PRECEDENCE = ("extract_date", "amount", "order_time", "status", "customer_id")


def current_orders(raw: DataFrame) -> DataFrame:
    """Return the latest record for each order, if its amount is positive.

    The filter runs after deduplication, so an order updated to zero does not fall back to an older record.
    """
    return keep_greatest(raw, ["order_id"], HEADER_PRECEDENCE).filter("amount > 0")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest header for each order, keeping only those with a positive amount."""
    orders = current_orders(read_raw(spark, data_dir, "raw_orders"))
    return Environment.scratch(spark).table("silver_orders").store(orders)
