"""Completeness, timeliness and schema drift checks for the daily order line files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    every,
    expr,
    isnotnull,
    lag,
    lit,
    when,
)

from smeltery.functions.dates import iso_date
from smeltery.plans.silver.layer import open_silver
from smeltery.plans.silver.lines import LINE_KEY, NUMERIC_COLUMNS
from smeltery.sizing import repartition_by_key

BIGINT_TEXT = r"^ *[+-]?\d{1,18} *\z"
DOUBLE_TEXT = r"^ *[+-]?\d+(\.\d+)? *\z"


def completeness_per_day(raw_df: DataFrame) -> DataFrame:
    """Count total, undated, late and resent rows for every day from the first landing date to the last."""
    with_lateness = raw_df.withColumn(
        "days_late", datediff("landing_date", iso_date("dt"))
    )
    deliveries = with_lateness.groupBy(*LINE_KEY, "landing_date").agg(
        expr("count(*) AS row_count"),
        expr("count_if(days_late IS NULL) AS undated_rows"),
        expr("count_if(days_late > 0) AS late_rows"),
        expr("greatest(max(days_late), 0) AS max_days_late"),
    )
    # Aggregation leaves at most one row per key and landing date, so hot keys cannot skew the window.
    seen_before = col("landing_date") > F.min("landing_date").over(
        Window.partitionBy(*LINE_KEY)
    )
    flagged = deliveries.withColumn(
        "resent", isnotnull("order_id") & isnotnull("item_seq") & seen_before
    )
    daily_stats = flagged.groupBy("landing_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "undated_rows", "late_rows")
        ),
        expr("max(max_days_late) AS max_days_late"),
        expr("sum(IF(resent, row_count, 0)) AS resent_rows"),
    )
    date_spine = raw_df.selectExpr(
        "explode(sequence(min(landing_date), max(landing_date))) AS landing_date"
    )
    gap_filled = date_spine.join(daily_stats, "landing_date", "left").fillna(0)
    lateness_cols = ("undated_rows", "late_rows", "max_days_late")
    return gap_filled.selectExpr(
        "landing_date",
        "row_count",
        "row_count = 0 AS file_missing",
        *lateness_cols,
        "resent_rows",
    )


def infer_types_per_day(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Infer the narrowest type per column and landing date, and flag changes from the previous landing date."""
    values = raw_df.unpivot("landing_date", columns, "column_name", "value").distinct()
    is_date = when(isnotnull("value"), iso_date("value").isNotNull())
    inferred_type = (
        when(every(col("value").rlike(BIGINT_TEXT)), "bigint")
        .when(every(col("value").rlike(DOUBLE_TEXT)), "double")
        .when(every(is_date), "date")
        .otherwise("string")
    )
    daily_types = values.groupBy("landing_date", "column_name").agg(
        inferred_type.alias("inferred_type")
    )
    previous_type = lag("inferred_type").over(
        Window.partitionBy("column_name").orderBy("landing_date")
    )
    return daily_types.withColumn(
        "type_changed", coalesce(col("inferred_type") != previous_type, lit(False))
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, late-arriving rows and resent keys per calendar day."""
    return completeness_per_day(open_silver(spark, data_dir).raw("order_items"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's inferred type per landing date and whether it changed since the previous delivery."""
    return infer_types_per_day(
        open_silver(spark, data_dir).raw("order_items"), ["dt", *NUMERIC_COLUMNS]
    )


def distinct_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows, adding each row's occurrence count and its first and last landing dates."""
    raw_df = open_silver(spark, data_dir).raw("order_items")
    data_cols = raw_df.drop("landing_date").columns
    return (
        repartition_by_key(raw_df, raw_df, *data_cols)
        .groupBy(*data_cols)
        .agg(
            count("*").alias("copies"),
            F.min("landing_date").alias("first_landed"),
            F.max("landing_date").alias("last_landed"),
        )
    )
