"""Gold tables built from order headers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.environment import Environment
from smeltery.functions.totals import MONEY_TYPE
from smeltery.plans.loads import BACKFILL_END
from smeltery.plans.silver.orders import current_orders
from smeltery.sources.raw import read_raw

DAILY_SALES = """
    SELECT CAST(order_time AS date) AS order_date, CAST(sum(amount) AS decimal(38,2)) AS revenue
    FROM {orders}
    GROUP BY ALL
"""


def refresh_daily_sales(env: Environment) -> DataFrame:
    """Rebuild the Silver orders table from Bronze, then rebuild and return the Gold daily sales table."""
    orders = env.table("silver_orders").store(
        current_orders(env.table("bronze_orders").read())
    )
    return env.table("gold_daily_sales").store(
        env.spark.sql(DAILY_SALES, orders=orders)
    )


def revenue_per_customer(orders: DataFrame) -> DataFrame:
    """Sum order amounts per customer. Orders with a null customer ID form a single group."""
    return orders.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_TYPE).alias("revenue")
    )


def orders_daily_sales(
    spark: SparkSession, data_dir: str, backfill_end: date = BACKFILL_END
) -> DataFrame:
    """Append the extracts to Bronze as a backfill and an incremental load, then return daily sales."""
    env = Environment.scratch(spark)
    extracts = read_raw(spark, data_dir, "raw_orders")
    in_backfill = col("extract_date") < backfill_end
    for load_filter in (in_backfill, ~in_backfill):
        env.table("bronze_orders").append(extracts.filter(load_filter))
    return refresh_daily_sales(env)


def completed_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's revenue from orders whose latest status is completed."""
    completed_orders = current_orders(read_raw(spark, data_dir, "raw_orders")).filter(
        "status = 'completed'"
    )
    return (
        Environment.scratch(spark)
        .table("gold_customer_revenue")
        .store(revenue_per_customer(completed_orders))
    )
