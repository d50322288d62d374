"""Revision history of daily revenue caused by late-arriving order lines and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from smeltery.operators.dedup import keep_greatest
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import LINE_KEY, clean_lines


def build_signed_revisions(raw_df: DataFrame) -> DataFrame:
    """Emit each line version with ``sign`` 1 when it landed and -1 when it was superseded, dated by ``known_on``."""
    value_cols = ["line_total", "order_date"]
    clean_df = clean_lines(raw_df).select(*LINE_KEY, "landing_date", *value_cols)
    versions = keep_greatest(clean_df, [*LINE_KEY, "landing_date"], value_cols)
    # Deduplication leaves at most one row per line and landing date, so hot keys cannot skew the window.
    replaced_on = lead("landing_date").over(
        Window.partitionBy(*LINE_KEY).orderBy("landing_date")
    )
    stack_expr = "stack(2, landing_date, 1, replaced_on, -1) AS (known_on, sign)"
    return (
        versions.withColumn("replaced_on", replaced_on)
        .selectExpr(*value_cols, stack_expr)
        .filter("known_on IS NOT NULL")
    )


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue change and running total per order date for each delivery that changed it.

    Useful for explaining restated dashboard figures and measuring how long a day's revenue takes to stabilize.
    """
    by_delivery = build_signed_revisions(
        open_silver(spark, data_dir).raw("order_items")
    ).groupBy("order_date", "known_on")
    changes = by_delivery.agg(expr("sum(sign * line_total) AS revenue_change")).filter(
        "revenue_change != 0"
    )
    cumulative_window = Window.partitionBy("order_date").orderBy("known_on")
    return changes.withColumn(
        "revenue", F.sum("revenue_change").over(cumulative_window)
    )
