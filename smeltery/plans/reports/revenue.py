"""Revenue by category, product, period and channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    trunc,
    try_divide,
    unix_date,
)

from smeltery.functions.text import folded
from smeltery.functions.totals import MONEY_TYPE, money_or_zero, sum_money
from smeltery.operators.dedup import top_n_per_key
from smeltery.operators.joins import lookup
from smeltery.operators.subtotals import subtotals
from smeltery.plans.silver.layer import open_silver
from smeltery.sizing import compute_with_small_partitions

ROLLUP_LEVELS = {
    "total": [],
    "quarter": ["year", "quarter"],
    "category": ["year", "quarter", "category_name"],
    "brand": ["year", "quarter", "category_name", "brand_name"],
}
# Four grouping sets with two distinct counts expand each input row into twelve.
ROLLUP_PARTITION_FRACTION = 1 / 24


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, revenue share, line count and distinct order count per category.

    Reads the order lines rather than Gold, where an order with two brands would be counted twice.
    """
    lines = open_silver(spark, data_dir).lines(
        "category_name", "order_id", "line_total"
    )
    categories = lines.groupBy("category_name").agg(
        F.sum("line_total").alias("revenue"),
        count("*").alias("line_items"),
        count_distinct("order_id").alias("orders"),
    )
    # The unpartitioned window covers only one row per category and avoids a second scan of the lines.
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return categories.withColumn(
        "revenue_share", try_divide(col("revenue").cast("double"), total_revenue)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue at the grand total, quarter, category and brand levels, with exact distinct counts."""
    silver = open_silver(spark, data_dir)
    lines = silver.lines(
        "order_date",
        "category_name",
        "brand_name",
        "order_id",
        "customer_id",
        "line_total",
    )
    rollup = subtotals(
        lookup(
            lines,
            silver.dimension("dates").select("order_date", "year", "quarter"),
            "order_date",
        ),
        ROLLUP_LEVELS,
        F.sum("line_total").alias("revenue"),
        count("*").alias("line_items"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    return compute_with_small_partitions(
        silver.line_scan(), lambda: rollup, ROLLUP_PARTITION_FRACTION
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by revenue for each month and category."""
    silver = open_silver(spark, data_dir)
    lines = silver.lines("order_date", "product_id", "quantity", "line_total")
    valid_lines = lines.filter("order_date IS NOT NULL AND product_id IS NOT NULL")
    monthly = valid_lines.groupBy(
        trunc("order_date", "month").alias("order_month"), "product_id"
    ).agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    enriched = silver.assortment().enrich(monthly, ("category_name",))
    group_columns = ["order_month", "category_name"]
    ranked = top_n_per_key(
        enriched,
        group_columns,
        [desc("revenue"), asc("product_id")],
        limit,
        "product_rank",
    )
    return ranked.select(
        *group_columns, "product_rank", "product_id", "revenue", "units"
    )


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each category and date that has order lines. Lines with a null date are excluded."""
    lines = open_silver(spark, data_dir).lines(
        "category_name", "order_date", "line_total"
    )
    dated_lines = lines.filter("order_date IS NOT NULL")
    return dated_lines.groupBy("category_name", "order_date").agg(
        F.sum("line_total").alias("revenue")
    )


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its rolling 7-day sum, running total and week-over-week change."""
    window = Window.partitionBy("category_name").orderBy(unix_date("order_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return money_or_zero(
            F.sum("revenue").over(window.rangeBetween(start_offset, end_offset))
        )

    return daily_category_revenue(spark, data_dir).withColumns(
        {
            "revenue_7d": sum_revenue_between(-6, 0),
            "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
            "week_change": (col("revenue") - sum_revenue_between(-7, -7)).cast(
                MONEY_TYPE
            ),
        }
    )


def channel_weekday_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app, web and other revenue, and total and discounted line counts, by category and weekday."""
    silver = open_silver(spark, data_dir)
    lines = silver.lines(
        "category_name", "order_date", "channel", "discount_pct", "line_total"
    )
    daily = lines.groupBy(
        "category_name", "order_date", folded("channel").alias("channel")
    ).agg(
        expr("sum(line_total) AS revenue"),
        expr("count(*) AS lines"),
        expr("count_if(discount_pct > 0) AS discounted"),
    )
    with_weekday = lookup(
        daily, silver.dimension("dates").select("order_date", "day_name"), "order_date"
    )
    return with_weekday.groupBy("category_name", "day_name").agg(
        sum_money(expr("IF(channel = 'app', revenue, 0)")).alias("app_revenue"),
        sum_money(expr("IF(channel = 'web', revenue, 0)")).alias("web_revenue"),
        sum_money(expr("IF(channel IN ('app', 'web'), 0, revenue)")).alias(
            "other_revenue"
        ),
        F.sum("lines").alias("line_items"),
        F.sum("discounted").alias("discounted_lines"),
    )
