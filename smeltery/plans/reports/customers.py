"""Customer reports: revenue ranking, purchase behaviour and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from smeltery.operators.windows import rank_descending
from smeltery.plans.gold.order_sales import revenue_per_customer
from smeltery.plans.silver.dimensions import conform_customers
from smeltery.plans.silver.layer import Silver, open_silver
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.orders import current_orders
from smeltery.sizing import compute_with_small_partitions


def purchases(silver: Silver, *columns: str) -> DataFrame:
    """Return order lines with a non-null ``customer_id`` and ``order_date``, plus the requested columns."""
    lines = silver.lines("customer_id", "order_date", *columns)
    return lines.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total order amount, descending. Ties share a rank."""
    revenue = revenue_per_customer(
        current_orders(open_silver(spark, data_dir).raw("orders"))
    )
    return rank_descending(revenue, "revenue", "revenue_rank")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's region, first and last order date, order count, revenue, top category and longest gap.

    The first aggregation sums each customer's lines by order, by date and by category; the second reduces
    those subtotals to one row. Per-customer state is thus bounded by distinct dates, not by line count.
    """
    silver = open_silver(spark, data_dir)
    group_columns = ["order_id", "order_date", "category_name"]
    totals = (
        purchases(silver, "order_id", "category_name", "line_total")
        .groupingSets(
            [["customer_id", column] for column in group_columns],
            "customer_id",
            *group_columns
        )
        .agg(F.sum("line_total").alias("spent"))
    )
    customer_metrics = totals.groupBy("customer_id").agg(
        expr("sort_array(collect_list(order_date)) AS dates"),
        expr("count(order_id) AS orders"),
        expr("sum(spent) FILTER (WHERE order_id IS NOT NULL) AS revenue"),
        expr(
            "min(struct(-spent, category_name)) FILTER (WHERE category_name IS NOT NULL) AS favourite"
        ),
    )
    regions = conform_customers(silver.dimension("customers")).select(
        "customer_id", "region"
    )
    summary = customer_metrics.join(regions, "customer_id", "left").selectExpr(
        "customer_id",
        "region",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
        "orders",
        "revenue",
        "favourite.category_name AS top_category",
        "array_max(transform(dates, (day, place) -> datediff(get(dates, place + 1), day))) AS longest_gap_days",
    )
    return compute_with_small_partitions(silver.line_scan(), lambda: summary)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for customer cohorts defined by week of first purchase."""
    lines = purchases(open_silver(spark, data_dir), "line_total")
    weekly_spend = lines.groupBy(
        "customer_id", trunc("order_date", "week").alias("week")
    ).agg(F.sum("line_total").alias("spent"))
    with_cohort = weekly_spend.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    weeks_since = expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since")
    activity = with_cohort.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_customers"), F.sum("spent").alias("revenue")
    )
    # Every customer is active in their cohort's first week, so the maximum active count is the cohort size.
    with_size = activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    retention = expr("active_customers / cohort_size AS retention")
    return with_size.select(
        "cohort_week",
        "weeks_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )
